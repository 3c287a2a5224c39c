"""Parquet layers and CSV serving tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table.

    With a schema, partition columns keep their declared type and the columns
    come back in the schema's order (Spark otherwise appends partition
    columns at the end).
    """
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any previous table there.

    With ``partition_by`` the table gets one folder per distinct value (null
    values go to Spark's default-partition folder and read back as null).
    Rows are first rebalanced by the partition columns: with adaptive
    execution on, Spark shuffles them so each task holds few partition
    values, splits the partitions of a value that holds a large share of
    the rows (one category may hold a third of them) and merges small ones.
    Files then come out near the advisory partition size, instead of one
    small file per task and value, or one task writing a whole hot value.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_category(spark: SparkSession, root: str, schema: T.StructType, category: str) -> DataFrame:
    """Rows of one category from a category-partitioned layout.

    The equality on the partition column becomes a partition filter, so only
    that category's folder is listed and scanned. Category text is compared
    exactly (``Computing`` does not match ``COMPUTING``).
    """
    if category is None:
        raise ValueError("category must be a non-null text")
    return read_table(spark, root, schema).filter(F.col("category") == F.lit(category))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a serving table as CSV with a header, replacing previous output.

    White space inside text cells is kept, and quotes are doubled (RFC 4180),
    so the table reads back with :func:`read_csv` exactly as written.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a serving table written by :func:`write_csv` with its schema."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )

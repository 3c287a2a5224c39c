"""The sales CSV export.

The export has a header line followed by one line per sale. Cells are bound to
:data:`~flowmetrics.schemas.SALES_RAW_SCHEMA` by position (the header text is
not trusted) and the reader is permissive: an empty cell or one that does not
convert to its declared type becomes null, e.g. quantity ``2.0`` or price
``USD 49.90``. Text cells are kept byte for byte, white space included.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetrics.schemas import SALES_RAW_SCHEMA

# How numbers are written. Spark's own conversion also takes 1e3, +3, 1.5d and Infinity.
_NUMBER_TEXT = {
    "double": r"^(-?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN)\z",
    "integer": r"^-?[0-9]+\z",
}

# An export is compressed, and a compressed file is read by one task: so many lines keep its part small.
EXPORT_FILE_LINES = 250_000

# RFC 4180 quoting: a quote inside a quoted cell is written twice.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw sales export (one file or a folder of CSV files).

    Only the first line of each file is skipped as its header; a header line
    repeated inside the data is an ordinary row (its numeric cells are null).
    Files are split across tasks, so the scan parallelises with the export.
    """
    as_text = T.StructType([T.StructField(name, T.StringType()) for name in SALES_RAW_SCHEMA.fieldNames()])
    cells = spark.read.schema(as_text).options(**_CSV_OPTIONS).option("enforceSchema", "true").csv(path)
    return cells.select(*[_typed(f).alias(f.name) for f in SALES_RAW_SCHEMA.fields])


def _typed(field: T.StructField) -> Column:
    cell = F.col(field.name)
    if field.dataType.typeName() in _NUMBER_TEXT:
        return F.when(cell.rlike(_NUMBER_TEXT[field.dataType.typeName()]), cell.try_cast(field.dataType))
    return cell


def write_sales_csv(df: DataFrame, path: str) -> None:
    """Write text cells as a sales CSV export: gzip files, each with a header line.

    Null and empty cells are both written as an empty cell, which the reader
    turns back into null. White space is preserved.
    """
    (
        df.write.mode("errorifexists")
        .options(**_CSV_OPTIONS)
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", EXPORT_FILE_LINES)
        .csv(path)
    )

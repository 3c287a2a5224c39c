"""Adds sales exports to the layers of the sales pipeline, without reading earlier exports again.

Nothing that is already stored is rewritten. Each load gets a folder of its own::

    arrived              the export after cleaning
    rows                 those of its rows that were not stored yet
    category_revenue     \\
    product_quantity      } sums and counts over all rows so far, this load included
    customer_totals      /

A load counts once its row is in the log of loads, which is written last; what a
failed load leaves behind is never read. The sums of a new load are those of the
one before plus its own rows, so its cost follows the export and the number of
customers, not the history. A new run of the sales pipeline starts a new log.
Run one load at a time.
"""

import uuid
from dataclasses import dataclass
from hashlib import sha1

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flowmetrics.operators import cleaning, sales
from flowmetrics.plans.sales_layout import SalesLayout
from flowmetrics.schemas import SALES_CLEAN_SCHEMA, SALES_COLUMNS, flat_schema
from flowmetrics.sources import read_sales_csv, read_table

_LOADS = flat_schema("number BIGINT, path STRING")

# Kept per key: sums and counts, which can be added up when more rows arrive.
_TOTALS = {
    "category_revenue": ("category", {"total_revenue": "sum(total_amount)"}),
    "product_quantity": ("product", {"total_quantity": "sum(quantity)"}),
    "customer_totals": ("customer_id", {"total_amount": "sum(total_amount)", "purchases": "count(1)"}),
}


@dataclass(frozen=True)
class AddedExport:
    """What a load found: lines in the export, clean rows among them, and those not stored before."""

    raw_count: int
    clean_count: int
    added_count: int


def _log(spark: SparkSession, root: str) -> str:
    """Folder of the loads that were added to the present clean layer."""
    clean = read_table(spark, SalesLayout(root).clean, SALES_CLEAN_SCHEMA)
    # Spark names the files of each write anew, so a file's name tells one pipeline run from the next.
    return SalesLayout(root).increments(sha1(min(clean.inputFiles()).rsplit("/", 1)[-1].encode()).hexdigest()[:16])


def _loads(spark: SparkSession, log: str) -> list[str]:
    """Folders of all loads, oldest first."""
    try:
        rows = spark.read.schema(_LOADS).parquet(f"{log}/loads").orderBy("number").collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [row["path"] for row in rows]


def added_rows(spark: SparkSession, root: str) -> DataFrame | None:
    """Clean rows that were added since the last run of the sales pipeline; None if there were no loads."""
    loads = _loads(spark, _log(spark, root))
    return spark.read.schema(SALES_CLEAN_SCHEMA).parquet(*[f"{path}/rows" for path in loads]) if loads else None


def current_clean(spark: SparkSession, root: str) -> DataFrame:
    """The whole clean layer: the pipeline's table and all rows added since."""
    loads = _loads(spark, _log(spark, root))
    return spark.read.schema(SALES_CLEAN_SCHEMA).parquet(SalesLayout(root).clean, *[f"{path}/rows" for path in loads])


def _totals(rows: DataFrame, name: str) -> DataFrame:
    key, sums = _TOTALS[name]
    return rows.groupBy(key).agg(*[F.expr(sql).alias(column) for column, sql in sums.items()])


def _new_rows(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``arrived`` that equal no stored row in any of the export's columns, null equal to null.

    Stored rows that arrived again are looked up first. That is a filter on the large
    table: it is scanned for the days of the export only, and not shuffled if the
    export is small enough to be sent to all tasks. A larger export is shuffled once for
    both joins, since both take the same columns of it; line totals are worked out again.
    """
    arrived = arrived.select(*SALES_COLUMNS)

    def same(a: DataFrame, b: DataFrame) -> list:
        return [a[c].eqNullSafe(b[c]) for c in SALES_COLUMNS]

    first, last = arrived.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    stored = stored.where(F.col("transaction_date").between(F.lit(first), F.lit(last))).select(*SALES_COLUMNS)
    again = stored.join(arrived, same(stored, arrived), "left_semi")
    return arrived.join(again, same(arrived, again), "left_anti").transform(cleaning.with_total_amount)


def add_sales_export(spark: SparkSession, csv_path: str, root: str) -> AddedExport:
    """Clean a new export and add the rows that the lake under ``root`` does not hold yet.

    The lake must hold the clean layer of ``run_sales_pipeline``. An export that was
    added before changes nothing, and corrections that share only an id with a
    stored row are added.
    """
    log = _log(spark, root)
    loads = _loads(spark, log)
    path = f"{log}/{len(loads) + 1:06d}-{uuid.uuid4().hex}"
    clean, audited = cleaning.audited_clean_sales(read_sales_csv(spark, csv_path))
    clean.write.parquet(f"{path}/arrived")
    arrived = read_table(spark, f"{path}/arrived", SALES_CLEAN_SCHEMA)

    counted = Observation("added_rows")
    new = _new_rows(arrived, current_clean(spark, root)).observe(counted, F.count(F.lit(1)).alias("count"))
    new.write.parquet(f"{path}/rows")
    result = AddedExport(audited().raw_count, audited().clean_count, int(counted.get["count"]))
    if result.added_count:
        rows = read_table(spark, f"{path}/rows", SALES_CLEAN_SCHEMA)
        for name, (key, sums) in _TOTALS.items():
            before = spark.read.parquet(f"{loads[-1]}/{name}") if loads else _totals(current_clean(spark, root), name)
            both = before.unionByName(_totals(rows, name)).groupBy(key)
            both.agg(*[F.sum(column).alias(column) for column in sums]).write.parquet(f"{path}/{name}")
        load = spark.createDataFrame([(len(loads) + 1, path)], _LOADS)
        load.coalesce(1).write.mode("append").parquet(f"{log}/loads")
    return result


def read_curated(spark: SparkSession, root: str, name: str, top_n: int = 5) -> DataFrame:
    """A curated table (category_revenue, top_products or avg_transaction) with all added exports in it."""
    loads = _loads(spark, _log(spark, root))
    if not loads:
        return spark.read.parquet(SalesLayout(root).curated(name))
    if name == "category_revenue":
        return spark.read.parquet(f"{loads[-1]}/category_revenue")
    if name == "top_products":
        return sales.largest_products(spark.read.parquet(f"{loads[-1]}/product_quantity"), top_n)
    if name == "avg_transaction":
        totals = spark.read.parquet(f"{loads[-1]}/customer_totals")
        return totals.select("customer_id", (F.col("total_amount") / F.col("purchases")).alias("avg_transaction_value"))
    raise ValueError(f"no curated table is named {name}")

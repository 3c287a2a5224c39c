"""The sales batch pipeline and KPI publishing.

Layout under a caller-given lake root::

    clean/parquet                     clean rows
    clean/partitioned_by_category     the same rows, one folder per category
    curated/category_revenue          revenue per category (unordered)
    curated/top_products              top 5 products by quantity
    curated/avg_transaction           mean line total per customer
    serving/{total_revenue,top_products,category_revenue,avg_transaction}  CSV

The raw export is scanned and deduplicated exactly once: the clean table is
written first and every later output reads that written table back, which
also cuts the lineage so a lost executor never forces the cleaning to rerun.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.operators import cleaning, sales
from flowmetrics.operators.cleaning import CleaningAudit
from flowmetrics.plans.sales_increments import added_rows, current_clean
from flowmetrics.plans.sales_layout import SalesLayout
from flowmetrics.schemas import SALES_CLEAN_SCHEMA, flat_schema
from flowmetrics.sources import read_category, read_csv, read_sales_csv, read_table, write_csv, write_table

LOG = logging.getLogger(__name__)

CURATED_TOP_N = 5
SERVING_TOP_N = 10


def run_sales_pipeline(spark: SparkSession, csv_path: str, root: str) -> CleaningAudit:
    """Read the CSV export, clean it, and publish the clean and curated layers.

    Row counts for the audit are gathered with ``observe`` while the clean
    table is written, so counting costs no extra pass over the data.
    """
    layout = SalesLayout(root)
    raw = read_sales_csv(spark, csv_path)
    clean_rows, audited = cleaning.audited_clean_sales(raw)
    write_table(clean_rows, layout.clean)

    clean = read_table(spark, layout.clean, SALES_CLEAN_SCHEMA)
    write_table(clean, layout.clean_by_category, partition_by=("category",))
    write_table(sales.category_revenue(clean), layout.curated("category_revenue"))
    write_table(sales.top_products(clean, CURATED_TOP_N), layout.curated("top_products"))
    write_table(sales.avg_transaction(clean), layout.curated("avg_transaction"))
    result = audited()
    LOG.info(
        "sales cleaning: %d raw lines, %d clean rows, %d removed",
        result.raw_count,
        result.clean_count,
        result.removed_count,
    )
    return result


def read_clean(spark: SparkSession, root: str) -> DataFrame:
    """The clean layer, added exports included, read back and normalised as the KPI job uses it."""
    return current_clean(spark, root).transform(cleaning.normalize_measures)


SERVING_SCHEMAS = {
    "total_revenue": "total_revenue double",
    "top_products": "product string, total_quantity bigint",
    "category_revenue": "category string, category_revenue double",
    "avg_transaction": "customer_id string, avg_transaction_value double",
}


def publish_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Publish the four serving KPI tables as CSV with headers, replacing old output.

    Returns the published values in long form ``(kpi, key, value)``, read back from those files.
    """
    layout = SalesLayout(root)
    clean = read_clean(spark, root)
    write_csv(sales.total_revenue(clean), layout.serving("total_revenue"))
    write_csv(sales.top_products(clean, SERVING_TOP_N), layout.serving("top_products"))
    write_csv(
        sales.category_revenue(clean, alias="category_revenue", ordered=True),
        layout.serving("category_revenue"),
    )
    write_csv(sales.avg_transaction(clean), layout.serving("avg_transaction"))
    published = None
    for name in SERVING_SCHEMAS:
        table = read_serving(spark, root, name)
        key = F.lit(None) if len(table.columns) == 1 else F.col(table.columns[0])
        rows = table.select(
            F.lit(name).alias("kpi"), key.cast("string").alias("key"), F.col(table.columns[-1]).cast("double").alias("value")
        )
        published = rows if published is None else published.unionByName(rows)
    return published


def read_serving(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A published KPI table, from its CSV files; rankings come back largest first."""
    table = read_csv(spark, SalesLayout(root).serving(name), flat_schema(SERVING_SCHEMAS[name]))
    if name in ("top_products", "category_revenue"):
        return table.orderBy(F.col(table.columns[1]).desc(), F.col(table.columns[0]).asc_nulls_first())
    return table


def category_chart_data(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per category for the category chart, largest first.

    The chart recomputes each line total as ``price * quantity`` from the
    clean layer rather than trusting the stored ``total_amount``; the
    aggregate is tiny (one row per category), so it is what a plotting
    client should collect.
    """
    clean = current_clean(spark, root).transform(cleaning.with_total_amount)
    return sales.category_revenue(clean, alias="revenue", ordered=True)


def read_clean_category(spark: SparkSession, root: str, category: str) -> DataFrame:
    """Clean rows of one category, reading only that category's folder and what was added since."""
    rows = read_category(spark, SalesLayout(root).clean_by_category, SALES_CLEAN_SCHEMA, category)
    added = added_rows(spark, root)
    return rows if added is None else rows.union(added.where(F.col("category") == category))

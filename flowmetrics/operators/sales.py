"""Sales KPIs over clean rows (see :func:`flowmetrics.operators.cleaning.clean_sales`).

Groups compare keys by exact text and a null key is a group of its own.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def total_revenue(clean: DataFrame) -> DataFrame:
    """One row: ``total_revenue = sum(total_amount)``; null when there are no rows."""
    return clean.agg(F.sum("total_amount").alias("total_revenue"))


def category_revenue(clean: DataFrame, alias: str = "total_revenue", ordered: bool = False) -> DataFrame:
    """Revenue per category.

    The curated layer stores it unordered as ``total_revenue``; the serving
    layer publishes it largest first as ``category_revenue`` (ties by
    category, null first).
    """
    out = clean.groupBy("category").agg(F.sum("total_amount").alias(alias))
    if ordered:
        out = out.orderBy(F.col(alias).desc(), F.col("category").asc_nulls_first())
    return out


def avg_transaction(clean: DataFrame) -> DataFrame:
    """Mean line total per customer, every clean row counted."""
    return clean.groupBy("customer_id").agg(
        F.avg("total_amount").alias("avg_transaction_value")
    )


def top_products(clean: DataFrame, n: int) -> DataFrame:
    """The ``n`` products with the largest summed quantity (ties by product, null first).

    Ranked by quantity, not revenue. Planned as a partial/final aggregate
    followed by a top-k, so no full sort of the groups is needed.
    """
    return largest_products(clean.groupBy("product").agg(F.sum("quantity").cast("bigint").alias("total_quantity")), n)


def largest_products(totals: DataFrame, n: int) -> DataFrame:
    """The ``n`` largest of (product, total_quantity), ties by product, null first."""
    return totals.orderBy(F.col("total_quantity").desc(), F.col("product").asc_nulls_first()).limit(n)


def monthly_growth(clean: DataFrame) -> DataFrame:
    """Revenue per category and calendar month, beside that of the month before.

    ``previous_revenue`` and ``ratio`` are null if the category sold nothing in
    the month directly before. A null category is a group of its own.
    """
    months = clean.groupBy(F.trunc("transaction_date", "month").alias("month"), "category").agg(
        F.sum("total_amount").alias("revenue")
    )
    # One row per month and category, so a category's window is a few hundred rows at most.
    by_month = Window.partitionBy("category").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    return months.withColumn("previous_revenue", F.when(follows, F.lag("revenue").over(by_month))).withColumn(
        "ratio", F.try_divide("revenue", "previous_revenue")
    )

"""Purchase metrics over purchase records (see ``flowmetrics.sources.events``).

Purchases carry no quantity, so revenue is the sum of prices. Breakdowns drop
records whose key is null; headline totals keep them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions import newest_purchase_order
from flowmetrics.operators.timeseries import latest, resample

TREND_WIDTH = "10 seconds"


def _revenue():
    return F.coalesce(F.sum("price"), F.lit(0.0))


def filter_city(df: DataFrame, city: str | None = None) -> DataFrame:
    """Keep records of one city (exact text) or, with ``None``, all records."""
    if city is None:
        return df
    return df.filter(F.col("city") == F.lit(city))


def purchase_kpis(df: DataFrame) -> DataFrame:
    """One row: purchases, revenue (0 if no price), mean price, distinct non-null cities."""
    return df.agg(
        F.count(F.lit(1)).alias("n_purchases"),
        _revenue().alias("total_revenue"),
        F.avg("price").alias("avg_price"),
        F.count_distinct("city").alias("n_cities"),
    )


def distinct_cities(df: DataFrame) -> DataFrame:
    """Distinct non-null cities, sorted by byte order."""
    return df.select("city").filter(F.col("city").isNotNull()).distinct().orderBy("city")


def revenue_per_product(df: DataFrame) -> DataFrame:
    """Revenue per non-null product, smallest first (ties by product)."""
    return (
        df.filter(F.col("product").isNotNull())
        .groupBy("product")
        .agg(_revenue().alias("revenue"))
        .orderBy(F.col("revenue").asc(), F.col("product").asc())
    )


def with_share(per_city: DataFrame) -> DataFrame:
    """Add each row's share of the summed revenue (null when that sum is 0).

    The window spans the whole per-city aggregate, which holds one row per
    city, so the single window partition stays small.
    """
    total = F.sum("revenue").over(Window.partitionBy())
    return per_city.withColumn("share", F.try_divide(F.col("revenue"), total))


def revenue_per_city(df: DataFrame) -> DataFrame:
    """Revenue and revenue share per non-null city."""
    per_city = df.filter(F.col("city").isNotNull()).groupBy("city").agg(_revenue().alias("revenue"))
    return with_share(per_city)


def revenue_trend(df: DataFrame, width: str = TREND_WIDTH, fill: bool = True) -> DataFrame:
    """Revenue per time bucket; records without a time are left out; empty buckets 0."""
    return resample(
        df, "timestamp", width, {"revenue": _revenue()}, {"revenue": 0.0} if fill else None
    )


def kpis_per_city(df: DataFrame) -> DataFrame:
    """Headline KPIs for every non-null city at once (each row equals the filtered KPIs)."""
    return (
        df.filter(F.col("city").isNotNull())
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("n_purchases"),
            _revenue().alias("total_revenue"),
            F.avg("price").alias("avg_price"),
        )
    )


def trend_per_city(df: DataFrame, width: str = TREND_WIDTH) -> DataFrame:
    """The gap-filled revenue trend of every non-null city, each over its own span."""
    return resample(
        df.filter(F.col("city").isNotNull()),
        "timestamp",
        width,
        {"revenue": _revenue()},
        {"revenue": 0.0},
        keys=("city",),
    )


def latest_purchases(df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest purchases, newest first (null times last, full tie-break)."""
    return latest(df, n, newest_purchase_order())

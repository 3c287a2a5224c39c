"""Exact quantiles per key, also of keys that hold a large share of all rows.

No task sorts or gathers the values of a key. The range in which a quantile can
lie is cut into bins, the rows in each bin are counted with map-side partial
counts, and the bin that holds the quantile becomes the next range. Once few
rows are left in it, they are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.sources.scratch import saved

BINS = 1000
# So many values of a range are sorted at once; more are narrowed down first.
FEW = 10_000


def exact_quantiles(rows: DataFrame, key: str, value: str, probabilities: Sequence[float]) -> DataFrame:
    """(key, quantiles): one double per probability, in order, for every key with a value.

    A quantile at ``p`` lies at position ``p * (n - 1)`` of the ascending values,
    counted from 0, interpolated linearly. Null and NaN values and null keys are
    left out. ``rows`` is read several times, so it should be a stored table.
    """
    rows = rows.select(F.col(key).alias("key"), F.col(value).cast("double").alias("value"))
    rows = rows.where(F.col("key").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))
    sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("count"), F.min("value").alias("low"), F.max("value").alias("high"))
    sizes = saved(sizes, "quantile-sizes")

    def position(p: float) -> Column:
        return F.lit(float(p)) * (F.col("count") - 1)

    ranks = F.array_distinct(F.flatten(F.array(*[F.array(F.floor(position(p)), F.ceil(position(p))) for p in probabilities])))
    ranges = sizes.select("key", F.explode(ranks).alias("rank"), "count", "low", "high", F.lit(0).cast("long").alias("before"))
    while ranges.where((F.col("count") > FEW) & (F.col("low") < F.col("high"))).limit(1).count():
        ranges = saved(_narrowed(rows, ranges), "quantile-ranges")
    found = _picked(rows, ranges).groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))

    def quantile(p: float) -> Column:
        low, high = F.col("at")[F.floor(position(p))], F.col("at")[F.ceil(position(p))]
        return low + (high - low) * (position(p) - F.floor(position(p)))

    return found.join(sizes, "key").select(F.col("key").alias(key), F.array(*[quantile(p) for p in probabilities]).alias("quantiles"))


def _narrowed(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each range cut down to the bin that holds its rank, bounded by the values found there."""
    share = (F.col("value") - F.col("low")) / (F.col("high") - F.col("low"))
    # Lowest and highest value never share a bin, so every pass leaves fewer values.
    place = F.when(F.col("high") > F.col("low"), F.least(F.floor(share * BINS), F.lit(BINS - 1))).otherwise(0)
    inside = rows.join(ranges.drop("count"), "key").where(F.col("value").between(F.col("low"), F.col("high")))
    bins = inside.groupBy("key", "rank", "before", place.alias("bin")).agg(
        F.count(F.lit(1)).alias("count"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    below = F.sum("count").over(Window.partitionBy("key", "rank").orderBy("bin")) - F.col("count") + F.col("before")
    holds = (F.col("rank") >= F.col("below")) & (F.col("rank") < F.col("below") + F.col("count"))
    return bins.withColumn("below", below).where(holds).select("key", "rank", "count", "low", "high", F.col("below").alias("before"))


def _picked(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """(key, rank, value): what lies at each rank of its range."""
    known = ranges.where("low = high").select("key", "rank", F.col("low").alias("value"))
    few = ranges.where("low < high").drop("count")
    inside = rows.join(few, "key").where(F.col("value").between(F.col("low"), F.col("high")))
    values = inside.groupBy("key", "rank", "before").agg(F.sort_array(F.collect_list("value")).alias("values"))
    return known.union(values.select("key", "rank", F.get("values", (F.col("rank") - F.col("before")).cast("int"))))

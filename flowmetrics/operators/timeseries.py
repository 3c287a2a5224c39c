"""Time buckets with gap filling, and "latest n" selection.

A bucket is ``[start, start + width)``, labelled by its start and aligned to
the epoch (for widths that divide a day this equals midnight alignment in
UTC). The filled form has one row for every bucket from the first to the last
occupied one, empty buckets holding the fill value; the sparse form lists only
occupied buckets.

Gap filling adds the empty buckets between consecutive occupied ones. Their
number grows with the covered time span, not with the number of rows, and they
are generated in two steps (days, then buckets of each day) after spreading
the day rows over the cluster, so no array or task holds more than one day of
buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions import bucket_start, width_seconds
from flowmetrics.functions.timebuckets import SECONDS_PER_DAY


def bucketed(
    df: DataFrame,
    ts_col: str,
    width: str | int,
    aggs: Mapping[str, Column],
    keys: Sequence[str] = (),
    bucket_col: str = "window_start",
) -> DataFrame:
    """Aggregate rows with a non-null ``ts_col`` per (keys, bucket): the sparse form."""
    return (
        df.filter(F.col(ts_col).isNotNull())
        .groupBy(*[F.col(k) for k in keys], bucket_start(F.col(ts_col), width).alias(bucket_col))
        .agg(*[agg.alias(name) for name, agg in aggs.items()])
    )


def fill_gaps(
    agg: DataFrame,
    width: str | int,
    fill: Mapping[str, object],
    keys: Sequence[str] = (),
    bucket_col: str = "window_start",
) -> DataFrame:
    """Add the empty buckets between each key's first and last occupied bucket.

    ``agg`` holds one row per (keys, bucket); columns named in ``fill`` take
    that value in added buckets (and where they are null), other columns are
    null there.

    Each occupied bucket looks up the next occupied one of its key and emits
    itself followed by the empty buckets up to that one. The next bucket is
    found within the day, so no task orders more than the buckets of a day; only the
    first buckets of the days, one row for each, are put in order across days.
    The range is cut into days before its buckets are generated, and the day
    rows are spread over the cluster first, so no array or task holds more
    than a day of buckets even after a long gap.
    """
    w = width_seconds(width)
    day = F.lit(SECONDS_PER_DAY).cast("bigint")
    step = F.lit(w).cast("bigint")
    key_cols = [F.col(k) for k in keys]
    value_cols = [c for c in agg.columns if c not in keys and c != bucket_col]
    secs = F.unix_seconds(F.col(bucket_col))
    own_day = secs - F.pmod(secs, day)
    rows = agg.select(*key_cols, *[F.col(c) for c in value_cols], secs.alias("_at"), own_day.alias("_own_day"))
    # Whole rows are compared, though only the time is used: so both uses of ``agg`` read the
    # same columns, and Spark aggregates the input once for the two.
    first = F.min(F.struct("_at", *value_cols))["_at"].alias("_first")
    firsts = rows.groupBy(*key_cols, "_own_day").agg(first)
    firsts = firsts.select(
        *[F.col(k).alias(f"_key_{k}") for k in keys],
        F.col("_own_day").alias("_day_before"),
        F.lead("_first").over(Window.partitionBy(*key_cols).orderBy("_own_day")).alias("_next_day"),
    )
    # Null-safe for the day too: a plain equality adds a filter to one of the two uses.
    same_day = F.col("_own_day").eqNullSafe(F.col("_day_before"))
    for k in keys:
        same_day = same_day & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    within_day = F.lead("_at").over(Window.partitionBy(*key_cols, "_own_day").orderBy("_at"))
    ranges = rows.withColumn("_following", within_day).join(firsts, same_day).select(
        *key_cols,
        *[F.col(c) for c in value_cols],
        "_at",
        F.coalesce(F.coalesce("_following", "_next_day") - step, "_at").alias("_until"),
    )
    days = ranges.select(
        "*",
        F.explode(
            F.sequence(
                F.col("_at") - F.pmod("_at", day), F.col("_until") - F.pmod("_until", day), day
            )
        ).alias("_day"),
    )
    partitions = int(agg.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    days = days.repartition(partitions, *key_cols, F.col("_day"))
    buckets = days.select(
        "*",
        F.explode(
            F.sequence(
                F.greatest(F.col("_day"), F.col("_at")),
                F.least(F.col("_day") + day - step, F.col("_until")),
                step,
            )
        ).alias("_start"),
    )
    occupied = F.col("_start") == F.col("_at")

    def value(c: str) -> Column:
        dtype = agg.schema[c].dataType
        if c in fill:
            filler = F.lit(fill[c]).cast(dtype)
            return F.when(occupied, F.coalesce(F.col(c), filler)).otherwise(filler).alias(c)
        return F.when(occupied, F.col(c)).otherwise(F.lit(None).cast(dtype)).alias(c)

    return buckets.select(
        *key_cols,
        F.timestamp_seconds(F.col("_start")).alias(bucket_col),
        *[value(c) for c in value_cols],
    )


def resample(
    df: DataFrame,
    ts_col: str,
    width: str | int,
    aggs: Mapping[str, Column],
    fill: Mapping[str, object] | None = None,
    keys: Sequence[str] = (),
    bucket_col: str = "window_start",
) -> DataFrame:
    """Bucket and aggregate; with ``fill`` also emit empty buckets with those values."""
    sparse = bucketed(df, ts_col, width, aggs, keys, bucket_col)
    if fill is None:
        return sparse
    return fill_gaps(sparse, width, fill, keys, bucket_col)


def latest(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows of ``order`` (newest first), returned in that order.

    Planned as a top-k (each task keeps its best ``n`` rows), so the whole
    input is never sorted or gathered in one place.
    """
    return df.orderBy(*order).limit(n)

"""Live metrics: dashboard results kept current as event files stream in.

Instead of reloading the whole history at every refresh, each live metric keeps
a small additive state per key in Spark's checkpointed state store (counts,
sums and maxima per location, vehicle type, hour, city, product or time
bucket) and, after every micro-batch, turns that state into the finished
result, which is published atomically (``flowmetrics.streaming.publish``). Of a time
series, only the buckets that changed are written; readers fill the gaps.
State is bounded by the number of distinct keys, not by the number of rows,
and no watermark is used, so late records always count. Once the input is
drained each result equals its batch counterpart in ``flowmetrics.operators``.

The newest-n tables cannot be expressed as an additive state; they merge each
micro-batch's own top n into the previously published top n.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flowmetrics.functions import newest_purchase_order, newest_trip_order
from flowmetrics.operators import purchases, trips
from flowmetrics.operators.timeseries import bucketed, fill_gaps, latest
from flowmetrics.schemas import PURCHASE_SCHEMA, TRIP_SCHEMA, flat_schema
from flowmetrics.streaming.publish import KEEP_SECONDS, Publisher, read_published


@dataclass(frozen=True)
class LiveMetric:
    """A live result: per-key streaming ``state`` and the ``finalize`` step applied to it.

    With ``keys``, the columns that tell the rows of the state apart, only the rows
    that a micro-batch changes are written, and ``finalize`` is applied on reading. That
    suits states that grow with time; ``schema`` is then that of the state too.
    """

    state: Callable[[DataFrame], DataFrame]
    finalize: Callable[[DataFrame], DataFrame]
    schema: T.StructType
    keys: tuple[str, ...] = ()


def _schema(columns: str) -> T.StructType:
    return flat_schema(columns)


# A micro-batch opens and commits the state of every partition, however few rows are in it.
STATE_PARTITIONS = 16


@contextmanager
def state_partitions(spark: SparkSession, most: int = STATE_PARTITIONS) -> Iterator[None]:
    """Streams started within keep their state in ``most`` partitions, or in fewer if the session shuffles to fewer.

    A stream keeps the number it was first started with, after a restart too.
    Take more partitions where state has many millions of keys.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), most)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def start_live(
    metric: LiveMetric,
    records: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
    keep_seconds: float = KEEP_SECONDS,
    partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Start maintaining ``metric`` over a streaming record DataFrame.

    Each micro-batch publishes a new version of the result: the finished result
    made from the whole state, or the changed rows of a metric with ``keys``.
    Readers can go on with a version for ``keep_seconds`` after it was replaced.
    The state is kept in ``partitions`` partitions at most (:func:`state_partitions`).
    """
    publisher = Publisher(records.sparkSession, out_dir, keep_seconds)

    def on_batch(state: DataFrame, batch_id: int) -> None:
        state.persist()
        try:
            if metric.keys:
                publisher.publish_changes(state, metric.keys, batch_id)
            else:
                publisher.publish(metric.finalize(state), batch_id)
        finally:
            state.unpersist()

    writer = (
        metric.state(records)
        .writeStream.outputMode("update" if metric.keys else "complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    with state_partitions(records.sparkSession, partitions):
        return writer.start()


def read_live(spark: SparkSession, metric: LiveMetric, out_dir: str) -> DataFrame:
    """The current published result of a live metric."""
    rows = read_published(spark, out_dir, metric.schema, keys=metric.keys)
    return metric.finalize(rows) if metric.keys else rows


# Trips -------------------------------------------------------------------

TRIP_METRICS = LiveMetric(
    state=trips.location_totals,
    finalize=trips.metrics_from_location_totals,
    schema=_schema("total_trips BIGINT, total_fare BIGINT, top_location STRING"),
)

TRIP_LOCATION_FARES = LiveMetric(
    state=trips.location_totals,
    finalize=trips.rank_location_fares,
    schema=_schema("location STRING, total_fare BIGINT"),
)

TRIP_VEHICLE_COUNTS = LiveMetric(
    state=trips.vehicle_counts,
    finalize=trips.rank_vehicle_counts,
    schema=_schema("vehicle_type STRING, trips BIGINT"),
)

TRIP_PEAK_HOUR = LiveMetric(
    state=trips.hourly_trips,
    finalize=trips.pick_peak_hour,
    schema=_schema("hour INT, trips BIGINT"),
)

def running_totals(keys: Sequence[str], value: str, schema: T.StructType) -> LiveMetric:
    """Live per-key totals of one column: ``rows``, ``values`` (non-null), ``total`` and ``maximum``.

    The general form of the dashboard breakdowns: any grouping of records
    whose state is additive. A null key is kept as its own group; filter it
    out downstream where a breakdown should leave it out.
    """
    return LiveMetric(
        state=lambda records: records.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(value).alias("values"),
            F.sum(value).alias("total"),
            F.max(value).alias("maximum"),
        ),
        finalize=lambda state: state,
        schema=schema,
    )


def windowed_metric(
    width: str,
    aggs: Callable[[], Mapping[str, Column]],
    fill: Mapping[str, object],
    schema: T.StructType,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
    ts_col: str = "timestamp",
) -> LiveMetric:
    """A live gap-filled time series: ``aggs()`` per ``width`` bucket of ``ts_col``.

    State is one row per occupied bucket and is never dropped, so a record
    that lands days late still updates its old bucket. For a bounded state
    on an endless stream, use :func:`watermarked_traffic`-style append mode.
    """
    return LiveMetric(
        state=lambda records: bucketed(keep(records), ts_col, width, aggs()),
        finalize=lambda state: fill_gaps(state, width, fill),
        schema=schema,
        keys=("window_start",),
    )


TRIP_TRAFFIC = windowed_metric(
    trips.TRAFFIC_WIDTH,
    lambda: {"trips": F.count(F.lit(1))},
    {"trips": 0},
    _schema("window_start TIMESTAMP, trips BIGINT"),
    keep=trips.valid_trips,
)

TRIP_FARE_TREND = windowed_metric(
    trips.TREND_WIDTH,
    lambda: {"fare": F.coalesce(F.sum("fare"), F.lit(0)).cast("bigint")},
    {"fare": 0},
    _schema("window_start TIMESTAMP, fare BIGINT"),
    keep=trips.valid_trips,
)

TRIP_ALERTS = LiveMetric(
    state=trips.alert_stats,
    finalize=trips.alerts_from_stats,
    schema=_schema("alert STRING, observed BIGINT, threshold BIGINT"),
)


# Purchases ---------------------------------------------------------------


def _city_totals(records: DataFrame) -> DataFrame:
    return records.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("price").alias("revenue"),
        F.count("price").alias("priced"),
    )


def _kpis_from_city_totals(state: DataFrame) -> DataFrame:
    return state.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.try_divide(F.sum("revenue"), F.sum("priced")).alias("avg_price"),
        F.count("city").cast("bigint").alias("n_cities"),
    )


def _kpis_per_city_from_totals(state: DataFrame) -> DataFrame:
    return state.filter(F.col("city").isNotNull()).select(
        "city",
        F.col("n").cast("bigint").alias("n_purchases"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.try_divide(F.col("revenue"), F.col("priced")).alias("avg_price"),
    )


def _city_share_from_totals(state: DataFrame) -> DataFrame:
    per_city = state.filter(F.col("city").isNotNull()).select(
        "city", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue")
    )
    return purchases.with_share(per_city)


def _product_totals(records: DataFrame) -> DataFrame:
    return records.groupBy("product").agg(F.sum("price").alias("revenue"))


def _rank_products(state: DataFrame) -> DataFrame:
    return (
        state.filter(F.col("product").isNotNull())
        .select("product", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"))
        .orderBy(F.col("revenue").asc(), F.col("product").asc())
    )


PURCHASE_KPIS = LiveMetric(
    state=_city_totals,
    finalize=_kpis_from_city_totals,
    schema=_schema("n_purchases BIGINT, total_revenue DOUBLE, avg_price DOUBLE, n_cities BIGINT"),
)

PURCHASE_KPIS_PER_CITY = LiveMetric(
    state=_city_totals,
    finalize=_kpis_per_city_from_totals,
    schema=_schema("city STRING, n_purchases BIGINT, total_revenue DOUBLE, avg_price DOUBLE"),
)

PURCHASE_CITY_SHARE = LiveMetric(
    state=_city_totals,
    finalize=_city_share_from_totals,
    schema=_schema("city STRING, revenue DOUBLE, share DOUBLE"),
)

PURCHASE_PRODUCT_REVENUE = LiveMetric(
    state=_product_totals,
    finalize=_rank_products,
    schema=_schema("product STRING, revenue DOUBLE"),
)

PURCHASE_REVENUE_TREND = windowed_metric(
    purchases.TREND_WIDTH,
    lambda: {"revenue": F.coalesce(F.sum("price"), F.lit(0.0))},
    {"revenue": 0.0},
    _schema("window_start TIMESTAMP, revenue DOUBLE"),
)


# Newest rows -------------------------------------------------------------


@dataclass(frozen=True)
class LiveLatest:
    """The ``n`` newest rows of a stream in ``order``, restricted by ``keep``."""

    n: int
    order: Callable[[], Sequence[Column]]
    schema: T.StructType
    keep: Callable[[DataFrame], DataFrame] = lambda df: df


TRIP_LATEST = LiveLatest(n=50, order=newest_trip_order, schema=TRIP_SCHEMA, keep=trips.valid_trips)
PURCHASE_LATEST = LiveLatest(n=20, order=newest_purchase_order, schema=PURCHASE_SCHEMA)


def start_live_latest(
    spec: LiveLatest,
    records: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
    keep_seconds: float = KEEP_SECONDS,
) -> StreamingQuery:
    """Keep the newest ``spec.n`` rows current.

    Each micro-batch is first reduced to its own top n with a distributed
    top-k, then merged with the version published by the previous batch. A
    replayed batch merges with the same previous version, so the result does
    not depend on failures; a late row enters only if it is among the newest.
    """

    publisher = Publisher(records.sparkSession, out_dir, keep_seconds)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id == 0:  # nothing can have been published before the first batch
            previous = spark.createDataFrame([], spec.schema)
        else:
            previous = read_published(spark, out_dir, spec.schema, before_batch=batch_id)
        current = latest(spec.keep(batch), spec.n, spec.order())
        merged = latest(previous.unionByName(current), spec.n, spec.order())
        publisher.publish(merged, batch_id)

    writer = (
        records.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_live_latest(spark: SparkSession, spec: LiveLatest, out_dir: str) -> DataFrame:
    """The current newest rows, newest first."""
    return latest(read_published(spark, out_dir, spec.schema), spec.n, spec.order())


# Append-only feeds -------------------------------------------------------


def anomaly_feed(records: DataFrame, threshold: int = trips.ANOMALY_FARE) -> DataFrame:
    """Stateless stream of fare anomalies among valid trips."""
    return trips.fare_anomalies(records, threshold)


def watermarked_traffic(
    records: DataFrame, width: str = trips.TRAFFIC_WIDTH, delay: str = "10 minutes"
) -> DataFrame:
    """Per-bucket trip counts with an event-time watermark (append mode).

    A bucket is emitted once the watermark (newest event time seen minus
    ``delay``) passes its end; trips arriving after that are dropped, and the
    state of closed buckets is freed, so state stays bounded on an endless
    stream. Without the watermark every late trip counts (see ``TRIP_TRAFFIC``).
    """
    return (
        trips.valid_trips(records)
        .withWatermark("timestamp", delay)
        .groupBy(F.window("timestamp", width))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(F.col("window.start").alias("window_start"), "trips")
    )

"""Trip metrics over trip records (see ``flowmetrics.sources.events``).

Every metric here is defined over *valid* trips, those whose event time could
be read; each operator applies :func:`valid_trips` itself (a repeated filter
is merged away by the optimizer). Keys compare by exact text; ties in a ranking
go to the smallest key; breakdowns leave out a null key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions import newest_trip_order, utc_hour
from flowmetrics.operators.timeseries import latest, resample

ANOMALY_FARE = 80_000
ALERT_MAX_TRIPS = 50
ALERT_MAX_FARE = 100_000
TRAFFIC_WIDTH = "1 minute"
TREND_WIDTH = "10 seconds"
SAMPLE_SIZE = 1000


def _fare_sum() -> Column:
    return F.coalesce(F.sum("fare"), F.lit(0)).cast("bigint")


def valid_trips(df: DataFrame) -> DataFrame:
    """Drop records whose event time could not be read."""
    return df.filter(F.col("timestamp").isNotNull())


def fare_anomalies(df: DataFrame, threshold: int = ANOMALY_FARE) -> DataFrame:
    """Whole valid rows whose fare is strictly above ``threshold``."""
    return valid_trips(df).filter(F.col("fare") > F.lit(threshold))


def location_totals(df: DataFrame) -> DataFrame:
    """Valid trips and summed fare per location, null location included: ``(location, trips, fare)``."""
    return valid_trips(df).groupBy("location").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("fare")
    )


def metrics_from_location_totals(per_location: DataFrame) -> DataFrame:
    """Reduce ``(location, trips, fare)`` rows to the one-row headline metrics."""
    per_location = per_location.withColumn("fare", F.coalesce(F.col("fare"), F.lit(0)))
    rank = F.when(
        F.col("location").isNotNull(), F.struct((-F.col("fare")).alias("neg_fare"), F.col("location"))
    )
    return per_location.agg(
        F.coalesce(F.sum("trips"), F.lit(0)).cast("bigint").alias("total_trips"),
        F.coalesce(F.sum("fare"), F.lit(0)).cast("bigint").alias("total_fare"),
        F.coalesce(F.min_by("location", rank), F.lit("-")).alias("top_location"),
    )


def trip_metrics(df: DataFrame) -> DataFrame:
    """One row: ``total_trips``, ``total_fare`` and ``top_location``.

    ``top_location`` has the largest summed fare (not trip count), ties going
    to the smallest text; ``'-'`` when there is none. Both levels are plain
    aggregates: per location with a map-side partial step, then a single-row
    reduction over the small per-location table. No join is needed.
    """
    return metrics_from_location_totals(location_totals(df))


def hourly_trips(df: DataFrame) -> DataFrame:
    """Valid trips per UTC hour of day, pooled over all dates."""
    return valid_trips(df).groupBy(utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def pick_peak_hour(per_hour: DataFrame) -> DataFrame:
    """The hour with the most trips from ``(hour, trips)``; ties to the smallest hour."""
    return per_hour.orderBy(F.col("trips").desc(), F.col("hour").asc()).limit(1)


def peak_hour(df: DataFrame) -> DataFrame:
    """One row ``(hour, trips)`` for the busiest UTC hour of day; no row without trips."""
    return pick_peak_hour(hourly_trips(df))


def rank_location_fares(per_location: DataFrame) -> DataFrame:
    """``(location, total_fare)`` for non-null locations of ``(location, fare)``, largest first."""
    return (
        per_location.filter(F.col("location").isNotNull())
        .select("location", F.coalesce(F.col("fare"), F.lit(0)).cast("bigint").alias("total_fare"))
        .orderBy(F.col("total_fare").desc(), F.col("location").asc())
    )


def fare_per_location(df: DataFrame) -> DataFrame:
    """Summed fare per non-null location, largest first (ties by location)."""
    per_location = (
        valid_trips(df)
        .filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.sum("fare").alias("fare"))
    )
    return rank_location_fares(per_location)


def rank_vehicle_counts(per_vehicle: DataFrame) -> DataFrame:
    """Non-null rows of ``(vehicle_type, trips)``, largest first (ties by vehicle type)."""
    return per_vehicle.filter(F.col("vehicle_type").isNotNull()).orderBy(
        F.col("trips").desc(), F.col("vehicle_type").asc()
    )


def vehicle_counts(df: DataFrame) -> DataFrame:
    """Valid trips per vehicle type, null included: ``(vehicle_type, trips)``."""
    return valid_trips(df).groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("trips"))


def vehicle_distribution(df: DataFrame) -> DataFrame:
    """Valid trips per non-null vehicle type, largest first (ties by vehicle type)."""
    return rank_vehicle_counts(
        vehicle_counts(valid_trips(df).filter(F.col("vehicle_type").isNotNull()))
    )


def alerts_from_stats(
    stats: DataFrame, max_trips: int = ALERT_MAX_TRIPS, max_fare: int = ALERT_MAX_FARE
) -> DataFrame:
    """Fired alerts from a one-row ``(trips, max_fare)`` table, in rule order."""
    rules = F.array(
        F.struct(
            F.lit("high_volume").alias("alert"),
            F.col("trips").cast("bigint").alias("observed"),
            F.lit(max_trips).cast("bigint").alias("threshold"),
        ),
        F.struct(
            F.lit("high_fare").alias("alert"),
            F.col("max_fare").cast("bigint").alias("observed"),
            F.lit(max_fare).cast("bigint").alias("threshold"),
        ),
    )
    return stats.select(F.inline(rules)).filter(F.col("observed") > F.col("threshold"))


def alerts(df: DataFrame, max_trips: int = ALERT_MAX_TRIPS, max_fare: int = ALERT_MAX_FARE) -> DataFrame:
    """Whole-history alerts: ``high_volume`` (trips > max_trips), then ``high_fare``
    (largest fare > max_fare). Zero to two rows ``(alert, observed, threshold)``."""
    return alerts_from_stats(alert_stats(df), max_trips, max_fare)


def alert_stats(df: DataFrame) -> DataFrame:
    """One row ``(trips, max_fare)`` over valid trips: what the alert rules look at."""
    return valid_trips(df).agg(F.count(F.lit(1)).alias("trips"), F.max("fare").alias("max_fare"))


def traffic_per_window(df: DataFrame, width: str = TRAFFIC_WIDTH, fill: bool = True) -> DataFrame:
    """Valid trips per time bucket ``(window_start, trips)``; empty buckets 0 when filled."""
    return resample(
        valid_trips(df),
        "timestamp",
        width,
        {"trips": F.count(F.lit(1))},
        {"trips": 0} if fill else None,
    )


def mobility_trend(df: DataFrame, width: str = TREND_WIDTH, fill: bool = True) -> DataFrame:
    """Summed fare per time bucket ``(window_start, fare)``; empty buckets 0 when filled."""
    return resample(
        valid_trips(df), "timestamp", width, {"fare": _fare_sum()}, {"fare": 0} if fill else None
    )


def latest_trips(df: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest valid trips, newest first, with a full tie-break."""
    return latest(valid_trips(df), n, newest_trip_order())


def latest_anomalies(df: DataFrame, n: int = 10, threshold: int = ANOMALY_FARE) -> DataFrame:
    """The ``n`` newest fare anomalies taken from the whole history."""
    return latest(fare_anomalies(df, threshold), n, newest_trip_order())


def recent_fare_per_location(df: DataFrame, n: int = SAMPLE_SIZE) -> DataFrame:
    """Summed fare per location over the ``n`` newest valid trips only."""
    return fare_per_location(latest_trips(df, n))


def recent_vehicle_distribution(df: DataFrame, n: int = SAMPLE_SIZE) -> DataFrame:
    """Trips per vehicle type over the ``n`` newest valid trips only."""
    return vehicle_distribution(latest_trips(df, n))


def fare_series(df: DataFrame, n: int = SAMPLE_SIZE) -> DataFrame:
    """Per-trip ``(timestamp, trip_id, fare)`` of the ``n`` newest valid trips, newest first."""
    return latest_trips(df, n).select("timestamp", "trip_id", "fare")

"""Purchase and trip reports computed straight from tables of landed files.

A table of landed files has one row per file (``file_name``, ``landed_at``,
``body``), as an archive of a landing folder would keep them. Parsing the
bodies in batch gives exactly the records the streaming ingest would append
to its sink, so these jobs answer the dashboard questions over the whole
history without running the stream first. Each function takes the session and
the folder holding ``purchase_files.parquet`` / ``trip_files.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.operators import activity, outliers, purchases, trips
from flowmetrics.plans.reports import trip_headline, trip_panels
from flowmetrics.sources import (
    purchase_records_from_files,
    trip_records_from_files,
    unread_purchase_values,
    unread_trip_values,
)

PURCHASE_FILES = "purchase_files.parquet"
TRIP_FILES = "trip_files.parquet"


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """A table of landed files, parsed where it is read: raw bodies are never shuffled."""
    return spark.read.parquet(path)


def purchase_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All purchase records parsed from the landed purchase files."""
    return purchase_records_from_files(read_landed_files(spark, f"{tables_dir}/{PURCHASE_FILES}"))


def trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All trip records parsed from the landed trip files."""
    return trip_records_from_files(read_landed_files(spark, f"{tables_dir}/{TRIP_FILES}"))


# Purchases ---------------------------------------------------------------


def purchases_all_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.filter_city(purchase_records(spark, tables_dir), None)


def purchase_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.purchase_kpis(purchase_records(spark, tables_dir))


def purchase_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.distinct_cities(purchase_records(spark, tables_dir))


def purchase_revenue_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.revenue_per_product(purchase_records(spark, tables_dir))


def purchase_revenue_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.revenue_per_city(purchase_records(spark, tables_dir))


def purchase_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.revenue_trend(purchase_records(spark, tables_dir))


def latest_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.latest_purchases(purchase_records(spark, tables_dir))


def purchase_kpis_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.kpis_per_city(purchase_records(spark, tables_dir))


def purchase_trend_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.trend_per_city(purchase_records(spark, tables_dir))


# Trips -------------------------------------------------------------------


def valid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.valid_trips(trip_records(spark, tables_dir))


def trip_fare_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.fare_anomalies(trip_records(spark, tables_dir))


def trip_fare_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.fare_outliers(trip_records(spark, tables_dir))


def trip_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.trip_metrics(trip_records(spark, tables_dir))


def trip_peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.peak_hour(trip_records(spark, tables_dir))


def trip_fare_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.fare_per_location(trip_records(spark, tables_dir))


def trip_vehicle_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.vehicle_distribution(trip_records(spark, tables_dir))


def trip_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.alerts(trip_records(spark, tables_dir))


def trip_traffic_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.traffic_per_window(trip_records(spark, tables_dir))


def trip_traffic_sparse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.traffic_per_window(trip_records(spark, tables_dir), fill=False)


def trip_fare_per_10s(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.mobility_trend(trip_records(spark, tables_dir))


def latest_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.latest_trips(trip_records(spark, tables_dir))


def latest_trip_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.latest_anomalies(trip_records(spark, tables_dir))


def recent_fare_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.recent_fare_per_location(trip_records(spark, tables_dir))


def recent_vehicle_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.recent_vehicle_distribution(trip_records(spark, tables_dir))


def recent_trip_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.fare_series(trip_records(spark, tables_dir))


def trip_dashboard_headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_headline(trip_records(spark, tables_dir))


def trip_full_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_panels(trip_records(spark, tables_dir))


# Both --------------------------------------------------------------------


def city_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.city_hourly_activity(purchase_records(spark, tables_dir), trip_records(spark, tables_dir))


def landing_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line or value that the ingest cannot read, to be repaired and sent again."""
    purchase_faults = unread_purchase_values(read_landed_files(spark, f"{tables_dir}/{PURCHASE_FILES}"))
    trip_faults = unread_trip_values(read_landed_files(spark, f"{tables_dir}/{TRIP_FILES}"))
    return purchase_faults.select(F.lit("purchases").alias("source"), "*").unionByName(
        trip_faults.select(F.lit("trips").alias("source"), "*")
    )

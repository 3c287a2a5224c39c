"""One refresh of the purchase and trip dashboards, as lazy DataFrames.

Each report is built over one snapshot DataFrame (see
:func:`flowmetrics.sources.read_snapshot`), so all of its outputs describe the
same set of files. Only small results (KPI rows, top-k tables, per-key
breakdowns, bucketed series) are meant to leave the cluster.

The whole history is read once per report, for totals by place, product and time
that are written to the folder the cluster shares. All figures follow from them.
They also tell since when the newest rows arrived, so that the tables of newest
rows read only the end of the history.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions import bucket_start, utc_hour
from flowmetrics.operators import purchases, trips
from flowmetrics.operators.timeseries import fill_gaps
from flowmetrics.sources import write_table
from flowmetrics.sources.scratch import saved

LATEST_TRIPS = 50  # rows of the table of newest trips
LATEST_ANOMALIES = 10


def _since(buckets: DataFrame, count: str, n: int) -> Column:
    """Whether ``timestamp`` lies in the newest buckets that hold ``n`` rows together; true if all hold fewer.

    An occupied bucket holds a row at least, so the ``n`` newest of them are enough.
    """
    occupied = buckets.where(F.col(count) > 0).orderBy(F.desc("window_start")).limit(n)
    rows = 0
    for start, held in occupied.select(F.unix_seconds("window_start"), count).collect():
        rows += held
        if rows >= n:
            return F.col("timestamp") >= F.timestamp_seconds(F.lit(start))
    return F.lit(True)


def _purchase_totals(records: DataFrame, city: str | None) -> DataFrame:
    """``(part, city, product, window_start, purchases, priced, revenue)`` in one pass over ``records``.

    ``part`` names the column that a row is the total of. Only purchases of
    ``city`` are counted, though all cities are listed.
    """
    counted = F.lit(True) if city is None else F.coalesce(F.col("city") == F.lit(city), F.lit(False))
    price = F.when(counted, F.col("price"))
    keys = ["city", "product", "window_start"]
    part = F.when(F.grouping("city") == 0, "city").when(F.grouping("product") == 0, "product").otherwise("time")
    bucketed = records.withColumn("window_start", bucket_start(F.col("timestamp"), purchases.TREND_WIDTH))
    return bucketed.groupingSets([[key] for key in keys], *keys).agg(
        part.alias("part"),
        F.count_if(counted).alias("purchases"),
        F.count(price).alias("priced"),
        F.coalesce(F.sum(price), F.lit(0.0)).alias("revenue"),
    )


def purchase_report(records: DataFrame, city: str | None = None, latest_n: int = 20) -> dict[str, DataFrame]:
    """The purchase dashboard: KPIs plus breakdowns, trend and newest rows.

    The city list is taken before the city filter; every other output is
    filtered by ``city`` when one is given.
    """
    totals = saved(_purchase_totals(records, city), "purchase-totals")
    cities = totals.where("part = 'city'")
    counted = totals.where("purchases > 0")
    per_city = counted.where("part = 'city'")
    per_product = counted.where("part = 'product' AND product IS NOT NULL").select("product", "revenue")
    trend = counted.where("part = 'time' AND window_start IS NOT NULL").select("window_start", "purchases", "revenue")
    kept = purchases.filter_city(records, city)
    return {
        "kpis": per_city.agg(
            F.coalesce(F.sum("purchases"), F.lit(0)).alias("n_purchases"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
            F.try_divide(F.sum("revenue"), F.sum("priced")).alias("avg_price"),
            F.count("city").alias("n_cities"),
        ),
        "cities": cities.where("city IS NOT NULL").select("city").orderBy("city"),
        "revenue_per_product": per_product.orderBy("revenue", "product"),
        "revenue_per_city": purchases.with_share(per_city.where("city IS NOT NULL").select("city", "revenue")),
        "revenue_trend": fill_gaps(trend.drop("purchases"), purchases.TREND_WIDTH, {"revenue": 0.0}),
        "latest": purchases.latest_purchases(kept.where(_since(trend, "purchases", latest_n)), latest_n),
    }


def _panel(
    name: str,
    df: DataFrame,
    item: Column | None = None,
    at: Column | None = None,
    value: Column | None = None,
    value_type: str = "double",
) -> DataFrame:
    """Rows of one dashboard panel as ``(panel, item, event_time, value)``; what a panel lacks is null."""
    columns = {"item": (item, "string"), "event_time": (at, "timestamp"), "value": (value, value_type)}
    return df.select(
        F.lit(name).alias("panel"),
        *[(F.lit(None) if column is None else column).cast(kind).alias(label) for label, (column, kind) in columns.items()],
    )


def purchase_city_panels(records: DataFrame, city: str) -> DataFrame:
    """All panels of :func:`purchase_report` for one city in one table ``(panel, item, event_time, value)``."""
    outputs = purchase_report(records, city)
    kpis = outputs["kpis"]
    pairs = F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in kpis.columns])
    per_city, trend = outputs["revenue_per_city"], outputs["revenue_trend"]
    panels = [
        _panel("kpis", kpis.select(F.inline(pairs)), F.col("item"), value=F.col("value")),
        _panel("cities", outputs["cities"], F.col("city")),
        _panel("products", outputs["revenue_per_product"], F.col("product"), value=F.col("revenue")),
        _panel("city_revenue", per_city, F.col("city"), value=F.col("revenue")),
        _panel("city_share", per_city, F.col("city"), value=F.col("share")),
        _panel("trend", trend, at=F.col("window_start"), value=F.col("revenue")),
        _panel("latest", outputs["latest"], F.col("product"), F.col("timestamp"), F.col("price")),
    ]
    return reduce(DataFrame.unionByName, panels)


def write_report(outputs: dict[str, DataFrame], out_dir: str) -> None:
    """Write every output of a report as a table of its own under ``out_dir``."""
    for name, df in outputs.items():
        write_table(df, f"{out_dir}/{name}")


def trip_headline(records: DataFrame) -> DataFrame:
    """One row: ``total_trips``, ``total_fare``, ``top_location`` and ``peak_hour``, in one pass over ``records``."""
    return _headline(_trip_totals(records))


def _trip_totals(records: DataFrame) -> DataFrame:
    """Valid trips per location and minute: their number, fares, largest fare and anomalies."""
    start = bucket_start(F.col("timestamp"), trips.TRAFFIC_WIDTH).alias("window_start")
    return trips.valid_trips(records).groupBy("location", start).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("fare"), F.lit(0)).alias("fare"),
        F.max("fare").alias("max_fare"),
        F.count_if(F.col("fare") > trips.ANOMALY_FARE).alias("anomalies"),
    )


def _headline(totals: DataFrame) -> DataFrame:
    """The headline row from totals per location and minute.

    Grouping sets give per-location and per-hour totals of that table in one
    pass, and a final single-row aggregate picks the totals, the location with
    the largest fare and the busiest hour (ties to the smallest key).
    """
    hourly = totals.select("location", utc_hour(F.col("window_start")).alias("hour"), "trips", "fare")
    sets = hourly.groupingSets([["location"], ["hour"]], "location", "hour").agg(
        F.grouping("hour").alias("per_location"),
        F.sum("trips").alias("trips"),
        F.sum("fare").alias("fare"),
    )
    is_location: Column = F.col("per_location") == 1
    top_rank = F.when(
        is_location & F.col("location").isNotNull(),
        F.struct((-F.col("fare")).alias("neg_fare"), F.col("location")),
    )
    peak_rank = F.when(~is_location, F.struct((-F.col("trips")).alias("neg_trips"), F.col("hour")))
    return sets.agg(
        F.coalesce(F.sum(F.when(is_location, F.col("trips"))), F.lit(0)).cast("bigint").alias("total_trips"),
        F.coalesce(F.sum(F.when(is_location, F.col("fare"))), F.lit(0)).cast("bigint").alias("total_fare"),
        F.coalesce(F.min_by("location", top_rank), F.lit("-")).alias("top_location"),
        F.min_by("hour", peak_rank).cast("int").alias("peak_hour"),
    )


def trip_report(records: DataFrame, sample: int = trips.SAMPLE_SIZE) -> dict[str, DataFrame]:
    """The trip dashboard: headline metrics, alerts, traffic, anomalies and the recent sample.

    Headline, alerts, traffic and anomalies use the whole history; the
    per-location fares, vehicle counts and fare series use the ``sample``
    newest valid trips only.
    """
    valid = trips.valid_trips(records)
    totals = saved(_trip_totals(valid), "trip-totals")
    minutes = totals.groupBy("window_start").agg(F.sum("trips").alias("trips"), F.sum("anomalies").alias("anomalies"))
    is_recent = _since(minutes, "trips", max(sample, LATEST_TRIPS))
    is_recent_anomaly = (F.col("fare") > trips.ANOMALY_FARE) & _since(minutes, "anomalies", LATEST_ANOMALIES)
    newest = saved(valid.where(is_recent | is_recent_anomaly), "newest-trips")
    return {
        "headline": _headline(totals),
        "alerts": trips.alerts_from_stats(totals.agg(F.sum("trips").alias("trips"), F.max("max_fare").alias("max_fare"))),
        "traffic_per_minute": fill_gaps(minutes.drop("anomalies"), trips.TRAFFIC_WIDTH, {"trips": 0}),
        "latest_anomalies": trips.latest_anomalies(newest, LATEST_ANOMALIES),
        "latest_trips": trips.latest_trips(newest, LATEST_TRIPS),
        "recent_fare_per_location": trips.recent_fare_per_location(newest, sample),
        "recent_vehicle_distribution": trips.recent_vehicle_distribution(newest, sample),
        "fare_series": trips.fare_series(newest, sample),
    }


def trip_panels(records: DataFrame) -> DataFrame:
    """All panels of :func:`trip_report` in one table ``(panel, item, event_time, value)``."""
    outputs = trip_report(records)
    panel = partial(_panel, value_type="bigint")
    headline = outputs["headline"]
    totals = F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).alias("value")) for c in ("total_trips", "total_fare")])

    def per_trip(name: str, df: DataFrame) -> DataFrame:
        return panel(name, df, F.col("trip_id"), F.col("timestamp"), F.col("fare"))

    panels = [
        panel("metrics", headline.select(F.inline(totals)), F.col("item"), value=F.col("value")),
        panel("top_location", headline, F.col("top_location")),
        panel("peak_hour", headline.filter(F.col("peak_hour").isNotNull()), value=F.col("peak_hour")),
        panel("alerts", outputs["alerts"], F.col("alert"), value=F.col("observed")),
        panel("traffic", outputs["traffic_per_minute"], at=F.col("window_start"), value=F.col("trips")),
        per_trip("anomalies", outputs["latest_anomalies"]),
        per_trip("latest", outputs["latest_trips"]),
        per_trip("fares", outputs["fare_series"]),
        panel("locations", outputs["recent_fare_per_location"], F.col("location"), value=F.col("total_fare")),
        panel("vehicles", outputs["recent_vehicle_distribution"], F.col("vehicle_type"), value=F.col("trips")),
    ]
    return reduce(DataFrame.unionByName, panels)

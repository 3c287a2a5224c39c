"""Reference SQL (DuckDB dialect) for the reports in ``landed_tables``.

Each constant states one report over the raw ``purchase_files`` /
``trip_files`` tables, independently of the Spark code, so tests can compare
the two. ``PURCHASE_RECORDS`` and ``TRIP_RECORDS`` restate the line parser:
a field keeps its value only when the JSON value has the declared type, a line
that is not a JSON object gives nulls, and times must read
``yyyy-MM-dd HH:mm:ss`` (or with ``T``) as a real UTC time.
"""

_EVENT_TIME = r"""CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(j, '$.timestamp'),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
     THEN try_strptime(replace(json_extract_string(j, '$.timestamp'), 'T', ' '), '%Y-%m-%d %H:%M:%S') END"""


def _string(field: str) -> str:
    return f"CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' THEN json_extract_string(j, '$.{field}') END"


def _int(field: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{field}') IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST(json_extract_string(j, '$.{field}') AS INTEGER) IS NOT NULL "
        f"THEN CAST(json_extract_string(j, '$.{field}') AS INTEGER) END"
    )


def _double(field: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{field}') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') "
        f"THEN CAST(json_extract_string(j, '$.{field}') AS DOUBLE) END"
    )


def _records(table: str, columns: str) -> str:
    return f"""
SELECT {columns}
FROM (
    SELECT CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line::JSON END AS j
    FROM (SELECT unnest(regexp_split_to_array(body, '\\r\\n|\\r|\\n')) AS line FROM {table})
    WHERE length(line) > 0
)"""


# Every purchase record parsed from the landed purchase files.
PURCHASE_RECORDS = _records(
    "purchase_files",
    f"""{_int('user_id')} AS user_id, {_string('product')} AS product, {_double('price')} AS price,
       {_string('city')} AS city, {_EVENT_TIME} AS "timestamp\"""",
)

# Purchase records with redelivered files counted once.
DISTINCT_PURCHASE_RECORDS = PURCHASE_RECORDS.replace("FROM purchase_files", "FROM (SELECT DISTINCT body FROM purchase_files)")

# Every trip record parsed from the landed trip files.
TRIP_RECORDS = _records(
    "trip_files",
    f"""{_string('trip_id')} AS trip_id, {_string('vehicle_type')} AS vehicle_type,
       {_string('location')} AS location, {_double('distance')} AS distance, {_int('fare')} AS fare,
       {_EVENT_TIME} AS "timestamp\"""",
)

PURCHASE_KPIS = """
SELECT count(*)::BIGINT AS n_purchases, coalesce(sum(price), 0)::DOUBLE AS total_revenue,
       avg(price)::DOUBLE AS avg_price, count(DISTINCT city)::BIGINT AS n_cities
FROM purchase_records"""

PURCHASE_CITIES = "SELECT DISTINCT city FROM purchase_records WHERE city IS NOT NULL ORDER BY city"

PURCHASE_REVENUE_PER_PRODUCT = """
SELECT product, coalesce(sum(price), 0)::DOUBLE AS revenue
FROM purchase_records WHERE product IS NOT NULL GROUP BY product ORDER BY revenue, product"""

PURCHASE_REVENUE_PER_CITY = """
SELECT city, revenue, CASE WHEN sum(revenue) OVER () = 0 THEN NULL ELSE revenue / sum(revenue) OVER () END AS share
FROM (SELECT city, coalesce(sum(price), 0)::DOUBLE AS revenue
      FROM purchase_records WHERE city IS NOT NULL GROUP BY city)"""

PURCHASE_REVENUE_TREND = """
WITH b AS (SELECT time_bucket(INTERVAL 10 second, "timestamp") AS window_start, coalesce(sum(price), 0)::DOUBLE AS revenue
           FROM purchase_records WHERE "timestamp" IS NOT NULL GROUP BY 1),
     spine AS (SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 10 second)) AS window_start FROM b)
SELECT spine.window_start, coalesce(b.revenue, 0)::DOUBLE AS revenue FROM spine LEFT JOIN b USING (window_start)"""

LATEST_PURCHASES = """
SELECT * FROM purchase_records
ORDER BY "timestamp" DESC NULLS LAST, user_id ASC NULLS FIRST, product ASC NULLS FIRST,
         price ASC NULLS FIRST, city ASC NULLS FIRST
LIMIT 20"""

PURCHASE_KPIS_PER_CITY = """
SELECT city, count(*)::BIGINT AS n_purchases, coalesce(sum(price), 0)::DOUBLE AS total_revenue, avg(price)::DOUBLE AS avg_price
FROM purchase_records WHERE city IS NOT NULL GROUP BY city"""

PURCHASE_TREND_PER_CITY = """
WITH b AS (SELECT city, time_bucket(INTERVAL 10 second, "timestamp") AS window_start, coalesce(sum(price), 0)::DOUBLE AS revenue
           FROM purchase_records WHERE "timestamp" IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2),
     bounds AS (SELECT city, min(window_start) AS lo, max(window_start) AS hi FROM b GROUP BY city),
     spine AS (SELECT city, unnest(generate_series(lo, hi, INTERVAL 10 second)) AS window_start FROM bounds)
SELECT spine.city, spine.window_start, coalesce(b.revenue, 0)::DOUBLE AS revenue
FROM spine LEFT JOIN b USING (city, window_start)"""

VALID_TRIPS = 'SELECT * FROM trip_records WHERE "timestamp" IS NOT NULL'

TRIP_FARE_ANOMALIES = VALID_TRIPS + " AND fare > 80000"

TRIP_METRICS = """
WITH valid AS (SELECT * FROM trip_records WHERE "timestamp" IS NOT NULL)
SELECT (SELECT count(*) FROM valid)::BIGINT AS total_trips,
       (SELECT coalesce(sum(fare), 0) FROM valid)::BIGINT AS total_fare,
       coalesce((SELECT location FROM valid WHERE location IS NOT NULL GROUP BY location
                 ORDER BY coalesce(sum(fare), 0) DESC, location LIMIT 1), '-') AS top_location"""

TRIP_PEAK_HOUR = """
SELECT hour("timestamp")::INTEGER AS hour, count(*)::BIGINT AS trips
FROM trip_records WHERE "timestamp" IS NOT NULL GROUP BY 1 ORDER BY trips DESC, hour LIMIT 1"""

TRIP_FARE_PER_LOCATION = """
SELECT location, coalesce(sum(fare), 0)::BIGINT AS total_fare
FROM trip_records WHERE "timestamp" IS NOT NULL AND location IS NOT NULL
GROUP BY location ORDER BY total_fare DESC, location"""

TRIP_VEHICLE_DISTRIBUTION = """
SELECT vehicle_type, count(*)::BIGINT AS trips
FROM trip_records WHERE "timestamp" IS NOT NULL AND vehicle_type IS NOT NULL
GROUP BY vehicle_type ORDER BY trips DESC, vehicle_type"""

TRIP_ALERTS = """
WITH s AS (SELECT count(*)::BIGINT AS n, max(fare)::BIGINT AS m FROM trip_records WHERE "timestamp" IS NOT NULL)
SELECT 'high_volume' AS alert, n AS observed, 50::BIGINT AS threshold FROM s WHERE n > 50
UNION ALL
SELECT 'high_fare', m, 100000::BIGINT FROM s WHERE m > 100000"""

TRIP_TRAFFIC_PER_MINUTE = """
WITH b AS (SELECT time_bucket(INTERVAL 1 minute, "timestamp") AS window_start, count(*)::BIGINT AS trips
           FROM trip_records WHERE "timestamp" IS NOT NULL GROUP BY 1),
     spine AS (SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 minute)) AS window_start FROM b)
SELECT spine.window_start, coalesce(b.trips, 0)::BIGINT AS trips FROM spine LEFT JOIN b USING (window_start)"""

TRIP_TRAFFIC_SPARSE = """
SELECT time_bucket(INTERVAL 1 minute, "timestamp") AS window_start, count(*)::BIGINT AS trips
FROM trip_records WHERE "timestamp" IS NOT NULL GROUP BY 1"""

TRIP_FARE_PER_10S = """
WITH b AS (SELECT time_bucket(INTERVAL 10 second, "timestamp") AS window_start, coalesce(sum(fare), 0)::BIGINT AS fare
           FROM trip_records WHERE "timestamp" IS NOT NULL GROUP BY 1),
     spine AS (SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 10 second)) AS window_start FROM b)
SELECT spine.window_start, coalesce(b.fare, 0)::BIGINT AS fare FROM spine LEFT JOIN b USING (window_start)"""

_NEWEST_TRIPS = """ORDER BY "timestamp" DESC, trip_id DESC NULLS LAST, vehicle_type ASC NULLS FIRST,
         location ASC NULLS FIRST, distance ASC NULLS FIRST, fare ASC NULLS FIRST"""

LATEST_TRIPS = VALID_TRIPS + "\n" + _NEWEST_TRIPS + " LIMIT 50"

LATEST_TRIP_ANOMALIES = TRIP_FARE_ANOMALIES + "\n" + _NEWEST_TRIPS + " LIMIT 10"

_SAMPLE = f"(SELECT * FROM ({VALID_TRIPS}\n{_NEWEST_TRIPS} LIMIT 1000))"

RECENT_FARE_PER_LOCATION = f"""
SELECT location, coalesce(sum(fare), 0)::BIGINT AS total_fare FROM {_SAMPLE}
WHERE location IS NOT NULL GROUP BY location ORDER BY total_fare DESC, location"""

RECENT_VEHICLE_DISTRIBUTION = f"""
SELECT vehicle_type, count(*)::BIGINT AS trips FROM {_SAMPLE}
WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type ORDER BY trips DESC, vehicle_type"""

RECENT_TRIP_FARES = f"""
SELECT "timestamp", trip_id, fare FROM ({VALID_TRIPS}\n{_NEWEST_TRIPS} LIMIT 1000)"""

TRIP_DASHBOARD_HEADLINE = f"""
SELECT m.*, (SELECT hour FROM ({TRIP_PEAK_HOUR})) AS peak_hour FROM ({TRIP_METRICS}) AS m"""

# Report name -> its reference SQL.
CITY_HOURLY_ACTIVITY = """
SELECT city, date_trunc('hour', timestamp) AS hour_start, sum(p)::BIGINT AS purchases, sum(revenue) AS revenue,
       sum(t)::BIGINT AS trips, sum(fare)::BIGINT AS total_fare
FROM (
    SELECT city, timestamp, 1 AS p, coalesce(price, 0) AS revenue, 0 AS t, 0 AS fare FROM purchase_records
    UNION ALL
    SELECT location, timestamp, 0, 0, 1, coalesce(fare, 0) FROM trip_records
)
WHERE city IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL"""

TRIP_FULL_REPORT = f"""
SELECT 'metrics' AS panel, 'total_trips' AS item, NULL::TIMESTAMP AS event_time, total_trips::BIGINT AS value FROM ({TRIP_METRICS})
UNION ALL SELECT 'metrics', 'total_fare', NULL, total_fare FROM ({TRIP_METRICS})
UNION ALL SELECT 'top_location', top_location, NULL, NULL FROM ({TRIP_METRICS})
UNION ALL SELECT 'peak_hour', NULL, NULL, hour FROM ({TRIP_PEAK_HOUR})
UNION ALL SELECT 'alerts', alert, NULL, observed FROM ({TRIP_ALERTS})
UNION ALL SELECT 'traffic', NULL, window_start, trips FROM ({TRIP_TRAFFIC_PER_MINUTE})
UNION ALL SELECT 'anomalies', trip_id, timestamp, fare FROM ({LATEST_TRIP_ANOMALIES})
UNION ALL SELECT 'latest', trip_id, timestamp, fare FROM ({LATEST_TRIPS})
UNION ALL SELECT 'fares', trip_id, timestamp, fare FROM ({RECENT_TRIP_FARES})
UNION ALL SELECT 'locations', location, NULL, total_fare FROM ({RECENT_FARE_PER_LOCATION})
UNION ALL SELECT 'vehicles', vehicle_type, NULL, trips FROM ({RECENT_VEHICLE_DISTRIBUTION})"""

# Each vehicle type's least-squares line, then the fence above the quartiles of what exceeds it.
TRIP_FARE_OUTLIERS = """
WITH priced AS (
    SELECT * FROM trip_records
    WHERE timestamp IS NOT NULL AND vehicle_type IS NOT NULL AND distance IS NOT NULL AND fare IS NOT NULL
), lines AS (
    SELECT vehicle_type, regr_slope(fare, distance) AS slope, regr_intercept(fare, distance) AS intercept
    FROM priced GROUP BY vehicle_type HAVING min(distance) < max(distance)
), expected AS (
    SELECT priced.*, intercept + slope * distance AS expected_fare FROM priced JOIN lines USING (vehicle_type)
), quartiles AS (
    SELECT vehicle_type, quantile_cont(fare - expected_fare, 0.25) AS q1, quantile_cont(fare - expected_fare, 0.75) AS q3
    FROM expected GROUP BY vehicle_type
)
SELECT trip_id, vehicle_type, location, distance, fare, timestamp, expected_fare
FROM expected JOIN quartiles USING (vehicle_type)
WHERE fare - expected_fare > greatest(1, q3 + 3 * (q3 - q1))"""

REPORTS = {
    "purchases_all_cities": "SELECT * FROM purchase_records",
    "purchase_kpis": PURCHASE_KPIS,
    "purchase_cities": PURCHASE_CITIES,
    "purchase_revenue_per_product": PURCHASE_REVENUE_PER_PRODUCT,
    "purchase_revenue_per_city": PURCHASE_REVENUE_PER_CITY,
    "purchase_revenue_trend": PURCHASE_REVENUE_TREND,
    "latest_purchases": LATEST_PURCHASES,
    "purchase_kpis_per_city": PURCHASE_KPIS_PER_CITY,
    "purchase_trend_per_city": PURCHASE_TREND_PER_CITY,
    "valid_trips": VALID_TRIPS,
    "trip_fare_anomalies": TRIP_FARE_ANOMALIES,
    "trip_fare_outliers": TRIP_FARE_OUTLIERS,
    "trip_metrics": TRIP_METRICS,
    "trip_peak_hour": TRIP_PEAK_HOUR,
    "trip_fare_per_location": TRIP_FARE_PER_LOCATION,
    "trip_vehicle_distribution": TRIP_VEHICLE_DISTRIBUTION,
    "trip_alerts": TRIP_ALERTS,
    "trip_traffic_per_minute": TRIP_TRAFFIC_PER_MINUTE,
    "trip_traffic_sparse": TRIP_TRAFFIC_SPARSE,
    "trip_fare_per_10s": TRIP_FARE_PER_10S,
    "latest_trips": LATEST_TRIPS,
    "latest_trip_anomalies": LATEST_TRIP_ANOMALIES,
    "recent_fare_per_location": RECENT_FARE_PER_LOCATION,
    "recent_vehicle_distribution": RECENT_VEHICLE_DISTRIBUTION,
    "recent_trip_fares": RECENT_TRIP_FARES,
    "trip_dashboard_headline": TRIP_DASHBOARD_HEADLINE,
    "trip_full_report": TRIP_FULL_REPORT,
    "city_hourly_activity": CITY_HOURLY_ACTIVITY,
}


def with_records(query: str) -> str:
    """``query`` made self-contained over the raw tables by defining the record views."""
    return (
        f"WITH purchase_records AS ({PURCHASE_RECORDS}),\n"
        f"     trip_records AS ({TRIP_RECORDS})\nSELECT * FROM (\n{query}\n)"
    )

"""Parsing of landed event files. The event bodies, including the cut-off ones, are made up for the test."""

import datetime as dt

from flowmetrics.sources import purchase_records_from_files, trip_records_from_files

UTC = dt.timezone.utc


def files(spark, bodies):
    rows = [(f"landing/x/{i}.json", dt.datetime(2024, 3, 1, tzinfo=UTC), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, body string")


def test_purchase_fields_take_declared_types_only(spark):
    bodies = [
        '{"user_id": 7, "product": "Mouse", "price": 75, "city": "Northport", "timestamp": "2024-03-01 10:00:07"}',
        '{"user_id": "u123", "product": "Mouse", "price": "75", "city": "Northport ", "timestamp": "2024-03-01T10:00:07", "coupon": "X"}',
        '{"user_id": 3000000000, "price": 12.5, "timestamp": "2024-02-30 10:00:00"}',
        '{"user_id": 1, "product": "Mon',
        "",
        '{"user_id": 2, "timestamp": "n/a"}\n{"user_id": 3, "timestamp": ""}',
    ]
    rows = purchase_records_from_files(files(spark, bodies)).collect()
    assert len(rows) == 6  # the empty body gives nothing, the two-line body two records
    first, second, third, truncated = rows[0], rows[1], rows[2], rows[3]
    assert first.timestamp == dt.datetime(2024, 3, 1, 10, 0, 7) and first.price == 75.0
    assert second.user_id is None and second.price is None and second.city == "Northport "
    assert second.timestamp == dt.datetime(2024, 3, 1, 10, 0, 7)
    assert third.user_id is None and third.price == 12.5 and third.timestamp is None
    assert all(v is None for v in truncated)
    assert [r.user_id for r in rows[4:]] == [2, 3] and rows[4].timestamp is None


def test_event_time_ignores_session_zone(spark):
    bodies = ['{"trip_id": "TRIP-0001", "fare": 45000, "timestamp": "2024-03-01 23:30:00"}']
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = trip_records_from_files(files(spark, bodies)).selectExpr("unix_seconds(timestamp) AS s").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0].s == int(dt.datetime(2024, 3, 1, 23, 30, tzinfo=UTC).timestamp())


def test_text_fields_take_only_json_strings(spark):
    bodies = ['{"trip_id": 17, "vehicle_type": ["Car"], "location": {"x": 1}, "fare": 5, "timestamp": "2024-03-01 10:00:00"}']
    row = trip_records_from_files(files(spark, bodies)).collect()[0]
    assert (row.trip_id, row.vehicle_type, row.location, row.fare) == (None, None, None, 5)


def test_trip_fare_must_be_whole_json_number(spark):
    bodies = [
        '{"trip_id": "TRIP-0001", "fare": 1.5, "distance": "4.2", "timestamp": "2024-03-01 10:00:00"}',
        '{"trip_id": "TRIP-0001", "fare": "45000", "distance": 4, "timestamp": "2024-03-01 10:00:00"}',
        '{"trip_id": "TRIP-0002", "fare": -15000, "distance": -1.0, "timestamp": "2024-03-01 10:00:00"}',
    ]
    rows = trip_records_from_files(files(spark, bodies)).collect()
    assert [(r.fare, r.distance) for r in rows] == [(None, None), (None, 4.0), (-15000, -1.0)]

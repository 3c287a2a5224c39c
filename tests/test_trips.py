"""Trip metrics. All trips here are made up for the test."""

import datetime as dt

import pytest

from flowmetrics.operators import trips
from flowmetrics.plans.reports import trip_headline, trip_report
from flowmetrics.schemas import TRIP_SCHEMA


def ts(h, m=0, s=0, day=1):
    return dt.datetime(2024, 3, day, h, m, s)


def trips_df(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def trip(i, loc="A", fare=10, when=None, vehicle="Car"):
    return (f"TRIP-{i:04d}", vehicle, loc, 1.0, fare, when or ts(8))


def test_top_location_is_by_fare_with_smallest_key_on_ties(spark):
    df = trips_df(spark, [trip(1, "A", 10), trip(2, "A", 10), trip(3, "A", 10), trip(4, "B", 50)])
    assert trips.trip_metrics(df).collect()[0].top_location == "B"
    tie = trips_df(spark, [trip(1, "B", 30), trip(2, "A", 30), trip(3, None, 99), trip(4, "C", None)])
    row = trips.trip_metrics(tie).collect()[0]
    assert (row.total_trips, row.total_fare, row.top_location) == (4, 159, "A")


def test_empty_input_defaults(spark):
    df = trips_df(spark, [trip(1, when=None)]).filter("false")
    assert tuple(trips.trip_metrics(df).collect()[0]) == (0, 0, "-")
    assert trips.peak_hour(df).count() == 0
    assert trips.alerts(df).count() == 0
    assert trips.traffic_per_window(df).count() == 0
    headline = trip_headline(df).collect()[0]
    assert tuple(headline) == (0, 0, "-", None)


def test_invalid_times_are_left_out(spark):
    df = trips_df(spark, [trip(1), ("TRIP-0002", "Car", "A", 1.0, 999999, None)])
    assert trips.valid_trips(df).count() == 1
    assert trips.trip_metrics(df).collect()[0].total_fare == 10


def test_peak_hour_pools_dates_and_breaks_ties_low(spark):
    df = trips_df(spark, [trip(1, when=ts(8, day=1)), trip(2, when=ts(8, day=2)), trip(3, when=ts(9))])
    assert tuple(trips.peak_hour(df).collect()[0]) == (8, 2)
    tie = trips_df(spark, [trip(1, when=ts(9)), trip(2, when=ts(8))])
    assert trips.peak_hour(tie).collect()[0].hour == 8


@pytest.mark.parametrize("count,top_fare,expected", [
    (50, 100000, []),
    (51, 100000, ["high_volume"]),
    (50, 100001, ["high_fare"]),
    (51, 100001, ["high_volume", "high_fare"]),
])
def test_alert_boundaries(spark, count, top_fare, expected):
    rows = [trip(i, fare=10) for i in range(count - 1)] + [trip(999, fare=top_fare)]
    out = trips.alerts(trips_df(spark, rows)).collect()
    assert [r.alert for r in out] == expected
    for r in out:
        assert r.observed == (count if r.alert == "high_volume" else top_fare)


def test_anomaly_threshold_is_strict(spark):
    df = trips_df(spark, [trip(1, fare=80000), trip(2, fare=80001), trip(3, fare=None)])
    assert [r.fare for r in trips.fare_anomalies(df).collect()] == [80001]


def test_gap_fill_emits_empty_buckets_as_zero(spark):
    df = trips_df(spark, [trip(1, fare=1, when=ts(8, 0, 7)), trip(2, fare=2, when=ts(8, 0, 10)), trip(3, fare=3, when=ts(8, 0, 35))])
    rows = sorted(trips.mobility_trend(df, "10 seconds").collect())
    assert [(r.window_start.second, r.fare) for r in rows] == [(0, 1), (10, 2), (20, 0), (30, 3)]
    sparse = sorted(trips.mobility_trend(df, "10 seconds", fill=False).collect())
    assert [r.fare for r in sparse] == [1, 2, 3]


def test_gap_fill_spans_days_without_gaps_or_repeats(spark):
    df = trips_df(spark, [trip(1, when=ts(23, 58, day=1)), trip(2, when=ts(0, 1, day=3))])
    rows = trips.traffic_per_window(df).collect()
    starts = sorted(r.window_start for r in rows)
    assert len(starts) == len(set(starts)) == 2 + 24 * 60 + 2
    assert sum(r.trips for r in rows) == 2


def test_latest_is_deterministic_and_newest_first(spark):
    rows = [trip(i % 3, loc=f"L{i % 4}", fare=i, when=ts(8, i % 2)) for i in range(40)]
    df = trips_df(spark, rows)
    first = [tuple(r) for r in trips.latest_trips(df, 7).collect()]
    again = [tuple(r) for r in trips.latest_trips(df.repartition(7), 7).collect()]
    assert first == again
    assert first[0][5] == ts(8, 1) and first[0][0] == "TRIP-0002"


def test_old_anomaly_is_in_history_but_not_in_sample(spark):
    old = trip(1, loc="Z", fare=90000, when=ts(1, day=1))
    recent = [trip(i, loc="A", fare=100, when=ts(10, day=2)) for i in range(2, 12)]
    report = trip_report(trips_df(spark, [old, *recent]), sample=5)
    assert [r.location for r in report["latest_anomalies"].collect()] == ["Z"]
    assert {r.location for r in report["recent_fare_per_location"].collect()} == {"A"}
    assert sum(r.trips for r in report["recent_vehicle_distribution"].collect()) == 5
    assert len(report["fare_series"].collect()) == 5

"""Faults of landed files, and the trip sink rewritten by day. All records and file names are made up for the test."""

import datetime as dt

import pytest

from flowmetrics.plans.compaction import compact_trips
from flowmetrics.schemas import TRIP_SCHEMA
from flowmetrics.sources import purchase_records_from_files, unread_purchase_values, unread_trip_values


def purchase(**changed):
    fields = {"user_id": "1", "product": '"Pen"', "price": "2.5", "city": '"Northport"', "timestamp": '"2024-03-01 10:00:00"'} | changed
    return "{" + ", ".join(f'"{k}": {v}' for k, v in fields.items() if v) + "}"


@pytest.mark.parametrize("line,faults", [
    (purchase(), []),
    (purchase(price="null", city="", coupon='"X"'), []),
    ("{}", []),
    (purchase(price='"75"'), ["price"]),
    (purchase(price='"NaN"', user_id="1.5"), ["user_id", "price"]),
    (purchase(timestamp='"n/a"', product="{}", city="7"), ["product", "city", "timestamp"]),
    (purchase(product='""'), []),
    (purchase()[:-5], [None]),
    (purchase() + " more", [None]),
    (purchase() + purchase(), [None]),
    (purchase() + "] more", [None]),
    (purchase() + ', "x": {}', [None]),
    (purchase().replace('"', "'"), [None]),
    ("[1]", [None]),
    ("[]", [None]),
    ("null", [None]),
    ("7", [None]),
    ("  ", [None]),
])
def test_unread_values(spark, line, faults):
    files = spark.createDataFrame([("a.json", f"\n{purchase()}\r\n{line}\n"), ("empty.json", ""), ("none.json", None)], "file_name string, body string")
    got = unread_purchase_values(files).collect()
    assert [r["field"] for r in got] == faults
    assert all(tuple(r)[:3] == ("a.json", 3, "bad_field" if r["field"] else "bad_line") and r["line"] == line for r in got)
    assert purchase_records_from_files(files).count() == 2


def test_unread_trip_values(spark):
    files = spark.createDataFrame([("t.json", '{"trip_id": "T", "fare": 1.5}')], "file_name string, body string")
    assert [tuple(r)[:4] for r in unread_trip_values(files).collect()] == [("t.json", 1, "bad_field", "fare")]


def test_trips_by_day(spark, tmp_path):
    sink = str(tmp_path / "sink")

    def arrive(*times):
        rows = [("T", "Car", "A", 1.0, 5, t) for t in times]
        spark.createDataFrame(rows, TRIP_SCHEMA).write.mode("append").parquet(sink)

    late = dt.datetime(2024, 3, 1, 23, 59, 59)
    arrive(late, late, None, dt.datetime(2024, 3, 2), dt.datetime(1969, 12, 31, 23))
    out = str(tmp_path / "by day")
    first = compact_trips(spark, sink, out)
    days = sorted(str(r["event_date"]) for r in first.collect())
    assert days == ["1969-12-31", "2024-03-01", "2024-03-01", "2024-03-02", "None"]
    assert first.columns == [*TRIP_SCHEMA.fieldNames(), "event_date"]
    assert sorted(compact_trips(spark, sink, out).inputFiles()) == sorted(first.inputFiles())
    arrive(late, None)
    second = compact_trips(spark, sink, out)
    assert second.where("event_date = date'2024-03-01'").count() == 3 and second.count() == 7
    assert second.where("event_date IS NULL").count() == 2
    # Only the two days with new records were written again; earlier readers keep theirs.
    kept = {file.split("event_date=")[1].split("/")[0] for file in set(first.inputFiles()) & set(second.inputFiles())}
    assert kept == {"1969-12-31", "2024-03-02"} and first.count() == 5


def test_trips_by_day_of_a_missing_sink(spark, tmp_path):
    assert compact_trips(spark, str(tmp_path / "none"), str(tmp_path / "out")).count() == 0

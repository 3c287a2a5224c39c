"""Streaming ingest and live metrics. The landed files, including the empty and cut-off ones, are made up for the test."""

import datetime as dt
import json
import os

from flowmetrics.operators import trips
from flowmetrics.schemas import flat_schema
from flowmetrics.sources import trip_records_from_files
from flowmetrics.streaming import ingest_purchases, trip_stream
from flowmetrics.streaming import live

DRAIN = {"availableNow": True}
BASE = dt.datetime(2024, 3, 1, 8, 0, 0, tzinfo=dt.timezone.utc)


def land(folder, name, body, minutes):
    """Write one landed file; its modification time orders the stream."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(body)
    stamp = (BASE + dt.timedelta(minutes=minutes)).timestamp()
    os.utime(path, (stamp, stamp))


def trip_body(i, fare, when="2024-03-01 08:00:00"):
    return json.dumps({"trip_id": f"TRIP-{i:04d}", "vehicle_type": "Car", "location": f"L{i % 3}",
                       "distance": 2.5, "fare": fare, "timestamp": when})


def drain(query):
    query.awaitTermination()
    assert query.exception() is None
    return query


def test_throttle_admits_at_most_max_files(spark, tmp_path):
    landing = str(tmp_path / "landing")
    for i in range(3):
        body = json.dumps({"user_id": i, "product": "P", "price": 10, "city": "X", "timestamp": "2024-03-01 08:00:00"})
        land(landing, f"{i}.json", body, i)
    query = drain(ingest_purchases(spark, landing, str(tmp_path / "sink"), str(tmp_path / "ckpt"), trigger=DRAIN, max_files=1))
    sizes = [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]]
    assert sizes == [1, 1, 1]


def test_live_metrics_equal_batch_and_survive_restart(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    fares = [30000, 120000, 5000, 90000, None, 70000]
    for i, fare in enumerate(fares[:4]):
        land(landing, f"{i}.json", trip_body(i, fare), i)
    drain(live.start_live(live.TRIP_METRICS, trip_stream(spark, landing, max_files=2), out, ckpt, trigger=DRAIN))
    for i, fare in enumerate(fares[4:], start=4):
        land(landing, f"{i}.json", trip_body(i, fare, "2024-03-01 07:59:59"), i)
    drain(live.start_live(live.TRIP_METRICS, trip_stream(spark, landing, max_files=2), out, ckpt, trigger=DRAIN))
    got = tuple(live.read_live(spark, live.TRIP_METRICS, out).collect()[0])
    records = trip_records_from_files(
        spark.createDataFrame(
            [(trip_body(i, f, "2024-03-01 08:00:00" if i < 4 else "2024-03-01 07:59:59"),) for i, f in enumerate(fares)],
            "body string",
        )
    )
    assert got == tuple(trips.trip_metrics(records).collect()[0])


def test_live_latest_and_alerts(spark, tmp_path):
    landing = str(tmp_path / "landing")
    for i in range(6):
        land(landing, f"{i}.json", trip_body(i, 1000 * i, f"2024-03-01 08:00:0{i}"), i)
    land(landing, "late.json", trip_body(9, 150000, "2024-02-28 00:00:00"), 10)
    out = str(tmp_path / "latest")
    drain(live.start_live_latest(live.TRIP_LATEST, trip_stream(spark, landing, max_files=3), out, str(tmp_path / "c1"), trigger=DRAIN))
    newest = [r.trip_id for r in live.read_live_latest(spark, live.TRIP_LATEST, out).collect()]
    assert newest[:3] == ["TRIP-0005", "TRIP-0004", "TRIP-0003"] and newest[-1] == "TRIP-0009"
    alerts_out = str(tmp_path / "alerts")
    drain(live.start_live(live.TRIP_ALERTS, trip_stream(spark, landing, max_files=3), alerts_out, str(tmp_path / "c2"), trigger=DRAIN))
    assert [tuple(r) for r in live.read_live(spark, live.TRIP_ALERTS, alerts_out).collect()] == [("high_fare", 150000, 100000)]


def test_watermark_drops_rows_after_their_minute_closed(spark, tmp_path):
    # Spark drops a row when it is older than the watermark of the batch
    # before it, so the late trip lands two batches after 09:00 was seen.
    landing = str(tmp_path / "landing")
    land(landing, "0.json", trip_body(1, 10, "2024-03-01 08:00:00"), 0)
    land(landing, "1.json", trip_body(2, 10, "2024-03-01 09:00:00"), 1)
    land(landing, "2.json", trip_body(3, 10, "2024-03-01 09:30:00"), 2)
    land(landing, "3.json", trip_body(4, 10, "2024-03-01 08:00:30"), 3)  # lands late
    land(landing, "4.json", trip_body(5, 10, "2024-03-01 10:00:00"), 4)
    query = (
        live.watermarked_traffic(trip_stream(spark, landing, max_files=1), delay="10 minutes")
        .writeStream.format("parquet").option("path", str(tmp_path / "traffic"))
        .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(**DRAIN).start()
    )
    drain(query)
    counts = {r.window_start: r.trips for r in spark.read.parquet(str(tmp_path / "traffic")).collect()}
    assert counts[dt.datetime(2024, 3, 1, 8, 0)] == 1
    dropped = sum(op["numRowsDroppedByWatermark"] for p in query.recentProgress for op in p["stateOperators"])
    assert dropped == 1


def test_running_totals_equal_the_batch_aggregate(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    fares = [100, None, 300, 400, 500]
    for i, fare in enumerate(fares):
        land(landing, f"{i}.json", trip_body(i, fare), i)
    schema = flat_schema("location STRING, rows BIGINT, values BIGINT, total BIGINT, maximum INT")
    metric = live.running_totals(["location"], "fare", schema)
    drain(live.start_live(metric, trip_stream(spark, landing, max_files=2), out, str(tmp_path / "ckpt"), trigger=DRAIN))
    got = {r.location: tuple(r)[1:] for r in live.read_live(spark, metric, out).collect()}
    assert got == {"L0": (2, 2, 500, 400), "L1": (2, 1, 500, 500), "L2": (1, 1, 300, 300)}


def test_live_state_is_kept_in_few_partitions(spark, tmp_path):
    landing = str(tmp_path / "landing")
    for i in range(3):
        land(landing, f"{i}.json", trip_body(i, 100), i)
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "40")
    try:
        out = str(tmp_path / "out")
        query = drain(live.start_live(live.TRIP_VEHICLE_COUNTS, trip_stream(spark, landing), out, str(tmp_path / "ckpt"), trigger=DRAIN))
        assert spark.conf.get(name) == "40"
    finally:
        spark.conf.set(name, before)
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == live.STATE_PARTITIONS
    assert [tuple(row) for row in live.read_live(spark, live.TRIP_VEHICLE_COUNTS, out).collect()] == [("Car", 3)]

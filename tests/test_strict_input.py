"""Numbers and JSON lines are read only as they are defined to be written. All values here are made up."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from flowmetrics.operators import sales
from flowmetrics.plans import reports
from flowmetrics.sources import read_sales_csv
from flowmetrics.sources.events import parse_purchase_lines, purchase_records_from_files
from flowmetrics.streaming.publish import publish_version, read_published

GOOD = '{"user_id": 1, "product": "Pen", "price": 2.5, "city": "Northport", "timestamp": "2024-03-01 10:00:00"}'


def test_odd_json_gives_nulls(spark):
    lines = {
        GOOD: (1, 2.5),
        GOOD.replace("2.5", '"NaN"'): (1, None),
        GOOD.replace("2.5", '"Infinity"'): (1, None),
        GOOD.replace("2.5", "NaN"): (None, None),
        GOOD + " trailing": (None, None),
        GOOD + GOOD: (None, None),
        GOOD + "] more": (None, None),
        GOOD + "}": (None, None),
        GOOD + ',"end":1': (None, None),
        GOOD + ', "x": {"end": 1}': (None, None),
        GOOD + '], "x": [{}': (None, None),
        GOOD[:-1] + ', "coupon": {"a": {"b": "}"}}}  ': (1, 2.5),
        GOOD + "," + GOOD: (None, None),
        GOOD.replace('"', "'"): (None, None),
        GOOD[:40]: (None, None),
    }
    for line, expected in lines.items():
        table = spark.createDataFrame([(line,)], "value string")
        for rows in (parse_purchase_lines(table).collect(), purchase_records_from_files(table, "value").collect()):
            assert len(rows) == 1
            price = rows[0]["price"]
            assert price == expected[1], line
            assert rows[0]["user_id"] == expected[0] or expected[0] is None, line


def test_sales_numbers(spark, tmp_path):
    prices = {"1e3": None, "+3": None, "1.5d": None, "0x1p3": None, " 12.5 ": None, "Infinity": None, "-15.5": -15.5, "899": 899.0}
    text = "a,b,c,d,e,f,g\n" + "".join(f"T,C,P,K,{p},+2,2024-01-01\n" for p in [*prices, "NaN"])
    (tmp_path / "sales.csv").write_text(text)
    rows = read_sales_csv(spark, str(tmp_path / "sales.csv")).collect()
    assert [r["price"] for r in rows[:-1]] == list(prices.values())
    assert math.isnan(rows[-1]["price"]) and rows[0]["quantity"] is None


def test_a_restarted_metric_replaces_the_old_result(spark, tmp_path):
    out = str(tmp_path)
    for batch, value in ((0, "old"), (7, "older run, later batch"), (0, "new run")):
        publish_version(spark.createDataFrame([(value,)], "v string"), out, batch)
    schema = spark.createDataFrame([("",)], "v string").schema
    assert [r["v"] for r in read_published(spark, out, schema).collect()] == ["new run"]


def test_city_panels(spark):
    rows = [(1, "Pen", 2.0, "Northport", 0), (2, "Ink", 3.0, "Northport", 21), (3, "Pen", 9.0, "NORTHPORT", 0), (4, "Pen", 9.0, "Northport ", 0)]
    records = spark.createDataFrame(rows, "user_id int, product string, price double, city string, at long").select(
        "user_id", "product", "price", "city", F.timestamp_seconds("at").alias("timestamp")
    )
    found = {}
    for r in reports.purchase_city_panels(records, "Northport").collect():
        found.setdefault(r["panel"], []).append((r["item"], r["value"]))
    assert dict(found["kpis"]) == {"n_purchases": 2.0, "total_revenue": 5.0, "avg_price": 2.5, "n_cities": 1.0}
    assert len(found["cities"]) == 3 and found["city_share"][0][0] == "Northport"
    assert sorted(found["products"]) == [("Ink", 3.0), ("Pen", 2.0)]
    assert [v for _, v in sorted(found["trend"], key=str)] == [0.0, 2.0, 3.0] and len(found["latest"]) == 2


def test_monthly_growth_skips_no_month(spark):
    rows = [("2023-12-05", "A", 10.0), ("2024-01-01", "A", 5.0), ("2024-01-31", "A", 10.0), ("2024-03-01", "A", 1.0), ("2024-01-01", None, 2.0)]
    clean = spark.createDataFrame(rows, "d string, category string, total_amount double").withColumn("transaction_date", F.to_date("d"))
    got = {(str(r["month"]), r["category"]): tuple(r)[2:] for r in sales.monthly_growth(clean).collect()}
    assert got == {
        ("2023-12-01", "A"): (10.0, None, None),
        ("2024-01-01", "A"): (15.0, 10.0, 1.5),
        ("2024-03-01", "A"): (1.0, None, None),
        ("2024-01-01", None): (2.0, None, None),
    }

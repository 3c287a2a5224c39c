"""Purchase metrics. All purchases here are made up for the test."""

import datetime as dt

from flowmetrics.operators import purchases
from flowmetrics.plans.reports import purchase_report
from flowmetrics.schemas import PURCHASE_SCHEMA


def df(spark, rows):
    return spark.createDataFrame(rows, PURCHASE_SCHEMA)


T0 = dt.datetime(2024, 3, 1, 10, 0, 0)
ROWS = [
    (1, "Mouse", 10.0, "Northport", T0),
    (2, "Mouse", 30.0, "Northport ", T0 + dt.timedelta(seconds=25)),
    (3, "Laptop", None, "NORTHPORT", None),
    (4, None, 60.0, None, T0 + dt.timedelta(seconds=5)),
]


def test_kpis_count_every_record_but_ignore_null_cities(spark):
    row = purchases.purchase_kpis(df(spark, ROWS)).collect()[0]
    assert tuple(row) == (4, 100.0, 100.0 / 3, 3)
    empty = purchases.purchase_kpis(df(spark, ROWS).filter("false")).collect()[0]
    assert tuple(empty) == (0, 0.0, None, 0)


def test_city_filter_is_exact(spark):
    kept = purchases.filter_city(df(spark, ROWS), "Northport").collect()
    assert [r.user_id for r in kept] == [1]
    assert purchases.filter_city(df(spark, ROWS), None).count() == 4


def test_city_list_and_shares(spark):
    data = df(spark, ROWS)
    assert [r.city for r in purchases.distinct_cities(data).collect()] == ["NORTHPORT", "Northport", "Northport "]
    shares = {r.city: (r.revenue, r.share) for r in purchases.revenue_per_city(data).collect()}
    assert shares == {"Northport": (10.0, 0.25), "Northport ": (30.0, 0.75), "NORTHPORT": (0.0, 0.0)}
    zero = df(spark, [(1, "a", None, "X", T0)])
    assert purchases.revenue_per_city(zero).collect()[0].share is None


def test_per_product_ascending_and_trend(spark):
    data = df(spark, ROWS)
    assert [(r.product, r.revenue) for r in purchases.revenue_per_product(data).collect()] == [
        ("Laptop", 0.0),
        ("Mouse", 40.0),
    ]
    trend = sorted(purchases.revenue_trend(data).collect())
    assert [r.revenue for r in trend] == [70.0, 0.0, 30.0]


def test_per_city_equals_filtered(spark):
    data = df(spark, ROWS)
    per_city = {r.city: tuple(r)[1:] for r in purchases.kpis_per_city(data).collect()}
    for city, values in per_city.items():
        one = purchases.purchase_kpis(purchases.filter_city(data, city)).collect()[0]
        assert values == tuple(one)[:3]
    trends = purchases.trend_per_city(data).collect()
    assert {r.city for r in trends} == {"Northport", "Northport "}


def test_latest_puts_null_times_last(spark):
    report = purchase_report(df(spark, ROWS))
    latest = [r.user_id for r in report["latest"].collect()]
    assert latest == [2, 4, 1, 3]
    assert report["cities"].count() == 3

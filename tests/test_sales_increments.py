"""Exports added one by one against one run over all lines. All sales lines are made up for the test."""

import random

import pytest

from flowmetrics.operators import cleaning
from flowmetrics.plans import sales_increments as inc
from flowmetrics.plans import sales_jobs
from flowmetrics.schemas import SALES_CLEAN_SCHEMA
from flowmetrics.sources import read_sales_csv, write_sales_csv

COLUMNS = "transaction_id string, customer_id string, product string, category string, price string, quantity string, transaction_date string"


def made_up_lines(seed, n=250):
    rng = random.Random(seed)
    rows = [
        (
            f"T{rng.randint(1, n // 2)}",
            rng.choice(["GUEST", "C1", "C2", "c2", None]),
            rng.choice(["Laptop", "laptop", None, "Möbel"]),
            rng.choice(["Computing", None, "Home"]),
            rng.choice(["10.5", "3", "NaN", "-1", "USD 3"]),
            rng.choice(["1", "2", "0", "2.0"]),
            rng.choice(["2024-01-05", "2024-02-29", "2023-02-29", "2023-12-31"]),
        )
        for _ in range(n)
    ]
    return rows + rng.choices(rows, k=60)  # exact copies


def export(spark, rows, path):
    write_sales_csv(spark.createDataFrame(rows, COLUMNS), path)
    return path


def layers(spark, root):
    """The clean rows and the curated tables, with sums rounded."""
    clean = sorted(map(repr, sales_jobs.read_clean(spark, root).collect()))
    curated = {
        name: [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in inc.read_curated(spark, root, name).collect()]
        for name in ("category_revenue", "top_products", "avg_transaction")
    }
    return clean, {name: rows if name == "top_products" else sorted(rows, key=repr) for name, rows in curated.items()}


@pytest.mark.parametrize("cuts", [(150, 151), (0, 310), (100, 200)])
def test_any_division_of_the_lines_equals_one_run(spark, tmp_path, cuts):
    lines = made_up_lines(cuts[0])
    random.Random(1).shuffle(lines)
    whole, lake = str(tmp_path / "whole"), str(tmp_path / "lake")
    sales_jobs.run_sales_pipeline(spark, export(spark, lines, str(tmp_path / "all")), whole)
    parts = [lines[: cuts[0]], lines[cuts[0] : cuts[1]], lines[cuts[1] :]]
    paths = [export(spark, part, str(tmp_path / f"part{i}")) for i, part in enumerate(parts)]
    sales_jobs.run_sales_pipeline(spark, paths[0], lake)
    for path in paths[1:]:
        inc.add_sales_export(spark, path, lake)
    assert layers(spark, lake) == layers(spark, whole)
    for path in paths:  # all of it is known by now
        assert inc.add_sales_export(spark, path, lake).added_count == 0
    assert layers(spark, lake) == layers(spark, whole)


def test_corrections_stay_and_a_new_pipeline_run_starts_anew(spark, tmp_path):
    sale = ("T1", "C1", "Laptop", None, "900.5", "2", "2024-02-29")
    lake = str(tmp_path / "lake")
    first = export(spark, [sale], str(tmp_path / "first"))
    sales_jobs.run_sales_pipeline(spark, first, lake)
    second = export(spark, [sale, (*sale[:4], "850", *sale[5:]), ("T2", *sale[1:5], "0", sale[6])], str(tmp_path / "second"))
    assert inc.add_sales_export(spark, second, lake) == inc.AddedExport(3, 2, 1)
    assert sorted(r.price for r in sales_jobs.read_clean(spark, lake).collect()) == [850.0, 900.5]
    sales_jobs.publish_kpis(spark, lake)
    assert sales_jobs.read_serving(spark, lake, "total_revenue").first().total_revenue == 3501.0
    sales_jobs.run_sales_pipeline(spark, first, lake)
    assert sales_jobs.read_clean(spark, lake).count() == 1
    assert inc.read_curated(spark, lake, "category_revenue").first().total_revenue == 1801.0


def test_a_load_that_failed_midway_is_not_read(spark, tmp_path, monkeypatch):
    lines = made_up_lines(5)
    lake = str(tmp_path / "lake")
    sales_jobs.run_sales_pipeline(spark, export(spark, lines[:100], str(tmp_path / "a")), lake)
    before = layers(spark, lake)
    second = export(spark, lines[100:], str(tmp_path / "b"))
    with monkeypatch.context() as patch:
        patch.setitem(inc._TOTALS, "customer_totals", ("customer_id", {"total_amount": "no_such_function(1)"}))
        with pytest.raises(Exception):
            inc.add_sales_export(spark, second, lake)
    assert layers(spark, lake) == before
    assert inc.add_sales_export(spark, second, lake).added_count > 0


def test_stored_rows_outside_the_days_of_the_export_are_not_scanned(spark, tmp_path):
    lake = str(tmp_path / "lake")
    sales_jobs.run_sales_pipeline(spark, export(spark, made_up_lines(2), str(tmp_path / "a")), lake)
    stored = inc.current_clean(spark, lake)
    arrived = stored.where("transaction_date = '2024-02-29'")
    plan = inc._new_rows(arrived, stored)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(transaction_date,2024-02-29)" in plan


def test_a_large_export_is_shuffled_once_to_find_its_new_rows(spark, tmp_path, capsys):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    clean = {name: str(tmp_path / name) for name in ("arrived", "stored")}
    for name, path in clean.items():
        cleaning.clean_sales(read_sales_csv(spark, export(spark, made_up_lines(7), f"{path}-csv"))).write.parquet(path)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        new = inc._new_rows(*[spark.read.parquet(clean[name]) for name in ("arrived", "stored")])
        assert new.columns == SALES_CLEAN_SCHEMA.fieldNames() and new.count() == 0
        new.explain()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") - plan.count("ReusedExchange") == 2

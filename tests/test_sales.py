"""Sales reading, cleaning and KPI jobs. All sales lines here are made up for the test."""

import contextlib
import datetime as dt
import io
import math
import os


from flowmetrics.operators import cleaning, sales
from flowmetrics.plans import sales_jobs
from flowmetrics.schemas import SALES_COLUMNS, SALES_RAW_SCHEMA
from flowmetrics.sources import read_sales_csv, write_sales_csv

HEADER = ",".join(SALES_COLUMNS)


def plan_text(df):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def write_csv(tmp_path, lines, name="export.csv"):
    path = os.path.join(tmp_path, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join([HEADER, *lines]) + "\n")
    return path


def raw(spark, rows):
    return spark.createDataFrame(rows, SALES_RAW_SCHEMA)


def test_csv_reader_binds_by_position_and_nulls_bad_cells(spark, tmp_path):
    path = write_csv(
        tmp_path,
        [
            'T1,C1 ,"Monitor 24""",Displays,899.5,2,2024-01-05',
            HEADER,
            "T2,,p,,NaN,2.0,2024-1-5",
            "T3,C3,p,c,USD 49.90,40000000000,2024-02-29",
            "T4,C4,p,c,\"1.299,00\",-1,2024-02-29",
            "T5,C5,p,c,-15.5,3,",
        ],
    )
    rows = read_sales_csv(spark, path).collect()
    assert len(rows) == 6
    first = rows[0]
    assert (first.customer_id, first.product, first.price, first.quantity) == ("C1 ", 'Monitor 24"', 899.5, 2)
    header_row = rows[1]
    assert header_row.transaction_id == "transaction_id"
    assert header_row.price is None and header_row.quantity is None
    assert rows[2].customer_id is None and math.isnan(rows[2].price) and rows[2].quantity is None
    assert rows[3].price is None and rows[3].quantity is None
    assert rows[4].price is None and rows[4].quantity == -1
    assert rows[5].price == -15.5 and rows[5].transaction_date is None


def test_exact_duplicates_only(spark):
    rows = [
        ("T1", "C1", "p", "c", 10.0, 1, "2024-01-01"),
        ("T1", "C1", "p", "c", 10.0, 1, "2024-01-01"),
        ("T1", "C1", "p", "c", 12.0, 1, "2024-01-01"),
        ("T2", None, None, None, float("nan"), None, None),
        ("T2", None, None, None, float("nan"), None, None),
    ]
    assert cleaning.drop_exact_duplicates(raw(spark, rows)).count() == 3


def test_required_and_positive(spark):
    rows = [
        ("T1", "C1", None, None, 10.0, 1, "2024-01-01"),
        ("T2", "C1", "p", "c", None, 1, "2024-01-01"),
        ("T3", "C1", "p", "c", float("nan"), 1, "2024-01-01"),
        ("T4", "C1", "p", "c", 0.0, 1, "2024-01-01"),
        ("T5", "C1", "p", "c", -1.0, 1, "2024-01-01"),
        ("T6", "C1", "p", "c", 5.0, 0, "2024-01-01"),
        (None, "C1", "p", "c", 5.0, 1, "2024-01-01"),
    ]
    df = raw(spark, rows)
    assert [r.transaction_id for r in cleaning.require(df).collect()] == ["T1", "T4", "T5", "T6"]
    assert [r.transaction_id for r in cleaning.keep_positive(df).collect()] == ["T1", None]


def test_strict_dates(spark):
    texts = ["2024-02-29", "2023-02-29", "2024/01/05", "2024-1-5", "2024-01-05 10:00:00", "", None, "2024-13-01"]
    rows = [(f"T{i}", "C", "p", "c", 1.0, 1, t) for i, t in enumerate(texts)]
    kept = cleaning.parse_dates(raw(spark, rows)).collect()
    assert [r.transaction_date for r in kept] == [dt.date(2024, 2, 29)]


def test_audit_and_rejects_add_up(spark):
    rows = [
        ("T1", "C1", "p", "c", 10.0, 2, "2024-01-01"),
        ("T1", "C1", "p", "c", 10.0, 2, "2024-01-01"),
        ("T2", None, "p", "c", 10.0, 2, "2024-01-01"),
        ("T3", "C1", "p", "c", -1.0, 2, "2024-01-01"),
        ("T4", "C1", "p", "c", 1.0, 2, "2024-1-1"),
        ("T5", "C1", None, None, 2.5, 4, "2024-02-29"),
    ]
    df = raw(spark, rows)
    audit = cleaning.cleaning_audit(df).collect()[0]
    assert (audit.raw_count, audit.clean_count, audit.removed_count) == (6, 2, 4)
    rejects = {r.rule: r.removed_rows for r in cleaning.rejects_by_rule(df).collect()}
    assert rejects == {"duplicate": 1, "missing_required": 1, "not_positive": 1, "bad_date": 1}
    clean = cleaning.clean_sales(df)
    assert sorted(r.total_amount for r in clean.collect()) == [10.0, 20.0]


def test_kpis_keep_null_groups_and_rank_ties(spark):
    rows = [
        ("T1", "C1", "b", None, 10.0, 3, "2024-01-01"),
        ("T2", "C1", "a", "x", 1.0, 3, "2024-01-01"),
        ("T3", "C2", None, "x", 2.0, 3, "2024-01-01"),
        ("T4", "C2", "c", "x", 2.0, 1, "2024-01-01"),
    ]
    clean = cleaning.clean_sales(raw(spark, rows))
    assert sales.total_revenue(clean).collect()[0][0] == 41.0
    cats = {r.category: r.total_revenue for r in sales.category_revenue(clean).collect()}
    assert cats == {None: 30.0, "x": 11.0}
    top = [(r.product, r.total_quantity) for r in sales.top_products(clean, 3).collect()]
    assert top == [(None, 3), ("a", 3), ("b", 3)]
    avg = {r.customer_id: r.avg_transaction_value for r in sales.avg_transaction(clean).collect()}
    assert avg == {"C1": 16.5, "C2": 4.0}
    ordered = sales.category_revenue(clean, alias="category_revenue", ordered=True).collect()
    assert [r.category for r in ordered] == [None, "x"]


def test_pipeline_layers_rerun_and_pruning(spark, tmp_path):
    path = write_csv(
        tmp_path,
        [
            "T1,C1,Laptop,Computing,900.5,2,2024-02-29",
            "T1,C1,Laptop,Computing,900.5,2,2024-02-29",
            "T2,C2,Laptop,COMPUTING,100,1,2024-03-01",
            "T3,C2,Mouse,,10,3,2024-03-01",
            "T4,C3,Mouse,Accessories,10,0,2024-03-01",
        ],
    )
    root = str(tmp_path / "lake")
    for _ in range(2):  # a rerun replaces every table
        audit = sales_jobs.run_sales_pipeline(spark, path, root)
        assert (audit.raw_count, audit.clean_count, audit.removed_count) == (5, 3, 2)
    layout = sales_jobs.SalesLayout(root)
    assert spark.read.parquet(layout.clean).count() == 3
    folders = sorted(os.listdir(layout.clean_by_category))
    assert "category=COMPUTING" in folders and "category=Computing" in folders
    assert any("__HIVE_DEFAULT_PARTITION__" in f for f in folders)
    only = sales_jobs.read_clean_category(spark, root, "Computing")
    assert [r.transaction_id for r in only.collect()] == ["T1"]
    plan = plan_text(only)
    assert "PartitionFilters: [isnotnull(category" in plan
    assert spark.read.parquet(layout.curated("top_products")).count() == 2
    long_form = sales_jobs.publish_kpis(spark, root)
    values = {(r.kpi, r.key): r.value for r in long_form.collect()}
    total = values[("total_revenue", None)]
    assert total == 1801.0 + 100.0 + 30.0
    assert sum(v for (k, _), v in values.items() if k == "category_revenue") == total
    header = open(
        [os.path.join(layout.serving("category_revenue"), f) for f in os.listdir(layout.serving("category_revenue")) if f.endswith(".csv")][0]
    ).readline()
    assert header.strip() == "category,category_revenue"


def test_normalize_measures_drops_null_totals(spark):
    df = spark.createDataFrame([("1.5", "2"), (None, "3"), ("x", "4")], "total_amount string, quantity string")
    out = cleaning.normalize_measures(df).collect()
    assert [(r.total_amount, r.quantity) for r in out] == [(1.5, 2)]
    assert dict(cleaning.normalize_measures(df).dtypes) == {"total_amount": "double", "quantity": "int"}


def test_export_is_compressed_and_still_read_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("flowmetrics.sources.sales_csv.EXPORT_FILE_LINES", 3)
    names = ["transaction_id", "customer_id", "product", "category", "price", "quantity", "transaction_date"]
    rows = [(f"T{i}", "C", 'a "b",', " x ", "1.5", "2", "2024-03-01") for i in range(10)]
    out = str(tmp_path / "export")
    write_sales_csv(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)).coalesce(1), out)
    files = [path.name for path in (tmp_path / "export").iterdir() if path.name.startswith("part-")]
    assert len(files) == 4 and all(name.endswith(".csv.gz") for name in files)
    assert sorted(r.transaction_id for r in read_sales_csv(spark, out).collect()) == [row[0] for row in rows]

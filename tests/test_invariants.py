"""Invariants that must hold on any input, checked on the smallest sample tables."""

import math
import os

from pyspark.sql import functions as F

from flowmetrics.operators import cleaning, purchases, sales, trips
from flowmetrics.plans import landed_tables
from flowmetrics.schemas import SALES_RAW_SCHEMA
from flowmetrics.sources import read_sales_csv, write_sales_csv


def sales_lines(spark, tables_dir, tmp_path):
    export = str(tmp_path / "export")
    write_sales_csv(spark.read.parquet(os.path.join(tables_dir, "shop_transactions.parquet")), export)
    return read_sales_csv(spark, export)


def test_csv_round_trip_keeps_every_line(spark, tables_dir, tmp_path):
    cells = spark.read.parquet(os.path.join(tables_dir, "shop_transactions.parquet"))
    lines = sales_lines(spark, tables_dir, tmp_path)
    assert lines.count() == cells.count()
    text_columns = ["transaction_id", "customer_id", "product", "category", "transaction_date"]
    expected = cells.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in text_columns])
    assert expected.exceptAll(lines.select(*text_columns)).count() == 0


def test_cleaning_is_idempotent_and_totals_add_up(spark, tables_dir, tmp_path):
    lines = sales_lines(spark, tables_dir, tmp_path)
    clean = cleaning.clean_sales(lines)
    again = cleaning.clean_sales(
        clean.select(
            *[F.col(c).cast(SALES_RAW_SCHEMA[c].dataType).alias(c) for c in SALES_RAW_SCHEMA.fieldNames()]
        ).withColumn("transaction_date", F.date_format("transaction_date", "yyyy-MM-dd"))
    )
    assert again.exceptAll(clean).count() == 0 and clean.exceptAll(again).count() == 0
    total = sales.total_revenue(clean).collect()[0][0]
    per_category = sum(r.total_revenue for r in sales.category_revenue(clean).collect())
    assert math.isclose(total, per_category, rel_tol=1e-9)
    audit = cleaning.cleaning_audit(lines).collect()[0]
    rejects = sum(r.removed_rows for r in cleaning.rejects_by_rule(lines).collect())
    assert audit.removed_count == rejects and audit.clean_count == clean.count()


def test_series_and_breakdowns_add_up(spark, tables_dir):
    records = landed_tables.trip_records(spark, tables_dir)
    valid = trips.valid_trips(records).count()
    metrics = trips.trip_metrics(records).collect()[0]
    assert metrics.total_trips == valid
    traffic = trips.traffic_per_window(records).agg(F.sum("trips"), F.count("*"), F.countDistinct("window_start")).collect()[0]
    assert traffic[0] == valid and traffic[1] == traffic[2]
    fare = trips.mobility_trend(records).agg(F.sum("fare")).collect()[0][0]
    assert fare == metrics.total_fare
    purchase_records = landed_tables.purchase_records(spark, tables_dir)
    shares = purchases.revenue_per_city(purchase_records).agg(F.sum("share")).collect()[0][0]
    assert math.isclose(shares, 1.0, rel_tol=1e-9)
    trend = purchases.revenue_trend(purchase_records).agg(F.sum("revenue")).collect()[0][0]
    timed = purchase_records.filter(F.col("timestamp").isNotNull()).agg(F.sum("price")).collect()[0][0]
    assert math.isclose(trend, timed, rel_tol=1e-9)

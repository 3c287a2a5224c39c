"""Physical plan properties: pruning, pushdown, top-k, and no Python in the hot path."""

import contextlib
import io

from flowmetrics.operators import trips
from flowmetrics.plans import landed_tables
from tests.compare_rows import diff


def assert_same_rows(one, other):
    assert one.columns == other.columns
    extra, missing = diff(one.collect(), other.collect())
    assert not extra and not missing


def plan_text(df):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_newest_rows_use_top_k(spark, tables_dir):
    plan = plan_text(landed_tables.latest_trips(spark, tables_dir))
    assert "TakeOrderedAndProject" in plan


def test_reports_run_without_python_evaluation(spark, tables_dir):
    for name in ("trip_metrics", "trip_traffic_per_minute", "purchase_revenue_per_city", "recent_fare_per_location"):
        plan = plan_text(getattr(landed_tables, name)(spark, tables_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_landed_files_are_parsed_without_a_shuffle(spark, tables_dir):
    plan = plan_text(landed_tables.trip_records(spark, tables_dir))
    assert "Exchange" not in plan


def test_gap_filling_orders_buckets_within_days_and_reads_the_input_once(spark, tables_dir):
    df = landed_tables.trip_traffic_per_minute(spark, tables_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Scan parquet") == 1 and "ReusedExchange" in plan
    # What is gathered in one task are the first buckets of the days.
    assert [after.splitlines()[1].count("key=[_own_day#") for after in plan.split("Exchange SinglePartition")[1:]] == [1]

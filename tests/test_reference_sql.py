"""The landed-file reports against their reference SQL, on the smallest sample tables
and on the odd copy (nulls, repeated rows and repeated keys)."""

import os

import duckdb
import pytest

from flowmetrics.plans import landed_tables
from flowmetrics.plans.landed_tables_sql import REPORTS, with_records

from tests.compare_rows import diff

SAMPLES = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=SAMPLES)
def sample(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("purchase_files", "trip_files"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, sample, name):
    folder, duck = sample
    got = getattr(landed_tables, name)(spark, folder).collect()
    want = duck.execute(with_records(REPORTS[name])).fetchall()
    extra, missing = diff(got, want)
    assert not extra and not missing, (name, list(extra)[:3], list(missing)[:3])

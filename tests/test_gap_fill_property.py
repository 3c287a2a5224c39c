"""Gap filling checked against a brute-force Python version on generated series."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowmetrics.operators.timeseries import resample

EPOCH = dt.datetime(1970, 1, 1)
START = int((dt.datetime(2024, 3, 1) - EPOCH).total_seconds())

events = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 3 * 86400), st.integers(-5, 5)),
    min_size=0,
    max_size=25,
)


def brute_force(rows, width, keyed):
    per_key = {}
    for key, offset, value in rows:
        key = key if keyed else None
        bucket = (START + offset) // width * width
        per_key.setdefault(key, Counter())[bucket] += value
    out = set()
    for key, sums in per_key.items():
        for bucket in range(min(sums), max(sums) + width, width):
            out.add((key, EPOCH + dt.timedelta(seconds=bucket), sums.get(bucket, 0)))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events, width=st.sampled_from([10, 60, 3600]), keyed=st.booleans())
def test_filled_series_matches_brute_force(spark, rows, width, keyed):
    data = [(k, EPOCH + dt.timedelta(seconds=START + o), v) for k, o, v in rows]
    df = spark.createDataFrame(data, "k string, ts timestamp, v int")
    keys = ("k",) if keyed else ()
    filled = resample(df, "ts", width, {"v": F.coalesce(F.sum("v"), F.lit(0))}, {"v": 0}, keys=keys)
    got = [((r.k if keyed else None), r.window_start, r.v) for r in filled.collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows, width, keyed)

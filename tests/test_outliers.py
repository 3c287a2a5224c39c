"""Quantiles and fare outliers against plain computations. The trips are made up for the test."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

from flowmetrics.operators import outliers, quantiles
from flowmetrics.schemas import TRIP_SCHEMA

NOON = dt.datetime(2024, 3, 1, 12)


@pytest.mark.parametrize("few, bins", [(10_000, 1000), (5, 4), (1, 2)])
def test_quantiles_equal_sorting_all_values(spark, monkeypatch, few, bins):
    monkeypatch.setattr(quantiles, "FEW", few)
    monkeypatch.setattr(quantiles, "BINS", bins)
    rng = random.Random(bins)
    values = {
        "hot": [rng.choice([rng.gauss(0, 1), 0.25, 0.25]) for _ in range(600)],
        "far": [rng.gauss(0, 1) for _ in range(50)] + [1e12, -1e300],
        "one": [3.5],
        "equal": [7.0] * 40,
    }
    rows = [(k, v) for k, vs in values.items() for v in vs] + [("hot", None), ("hot", float("nan")), (None, 1.0), ("none", None)]
    ps = (0.0, 0.25, 0.5, 0.77, 1.0)
    got = quantiles.exact_quantiles(spark.createDataFrame(rows, "kind string, x double"), "kind", "x", ps).collect()
    assert {r.kind for r in got} == set(values)
    for r in got:
        assert r.quantiles == pytest.approx(np.quantile(values[r.kind], ps).tolist(), rel=1e-12)


def plain_outliers(rows):
    found = Counter()
    usable = [r for r in rows if None not in (r[1], r[3], r[4], r[5])]
    for kind in {r[1] for r in usable}:
        trips = [r for r in usable if r[1] == kind]
        if len({r[3] for r in trips}) > 1:
            slope, start = np.polyfit([r[3] for r in trips], [r[4] for r in trips], 1)
            excess = [r[4] - start - slope * r[3] for r in trips]
            q1, q3 = np.quantile(excess, (0.25, 0.75))
            found += Counter(r[:5] for r, e in zip(trips, excess) if e > max(1, q3 + 3 * (q3 - q1)))
    return found


def made_up_trips():
    rng = random.Random(8)
    rows = []
    for i in range(900):
        km = rng.uniform(1, 50)
        fare = int(3000 + 4000 * km + rng.gauss(0, 900)) * rng.choice([1] * 40 + [3])
        rows.append((f"TRIP-{i:04d}", rng.choice(["Car", "Car", "Bike", "bike"]), "L1", km, fare, NOON))
    rows += [rows[0]] * 3
    rows += [("A", "Van", None, 5.0, f, NOON) for f in (10, 20, 90_000)]  # one distance only
    rows += [("B", "Bus", None, float(k), 10 * k, NOON) for k in range(9)] + [("C", "Bus", None, 4.0, 41, NOON)]
    return rows + [("D", None, "L1", 1.0, 9**8, NOON), ("E", "Car", "L1", None, 9**8, NOON), ("F", "Car", "L1", 1.0, 9**8, None)]


def test_fare_outliers_equal_a_plain_computation(spark):
    rows = made_up_trips()
    want = plain_outliers(rows)
    got = outliers.fare_outliers(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()
    assert len(want) > 10 and Counter(tuple(r)[:5] for r in got) == want
    scaled = spark.createDataFrame([(*r[:3], r[3] and r[3] * 8, *r[4:]) for r in rows], TRIP_SCHEMA)
    assert Counter((r.trip_id, r.fare) for r in outliers.fare_outliers(scaled).collect()) == Counter((r.trip_id, r.fare) for r in got)
    assert outliers.fare_outliers(spark.createDataFrame([], TRIP_SCHEMA)).collect() == []

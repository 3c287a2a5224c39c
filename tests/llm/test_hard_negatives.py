"""Hard negatives against a comparison of every anchor with every row."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowmetrics.llm import hard_negatives as hn
from flowmetrics.llm.vectors import whole_vectors


def plain_negatives(rows, positives=5, negatives=10):
    """rows: (vec_id, label, whole numbers); anchors have an id divisible by 10."""
    found = []
    for a, (anchor, label, v) in enumerate(rows):
        if anchor % 10:
            continue
        scored = sorted((-sum(map(int.__mul__, v, w)), i, k) for b, (i, k, w) in enumerate(rows) if b != a)
        for near, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 30 * -near <= 100 * -s[0] <= 90 * -near]
            found += [(anchor, positive, n, i, -near, -far) for n, (far, i, _) in enumerate(fits[:negatives], 1)]
    return Counter(found)


def mined(spark, rows, **options):
    table = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, label int, embedding array<double>, rank int")
    return Counter(map(tuple, hn.hard_negatives(whole_vectors(table, 256), F.col("vec_id") % 10 == 0, **options).collect()))


def whole(rows):
    return [(i, k, [int(256 * x // 1) for x in v]) for i, k, v in rows]


@pytest.mark.parametrize("block_rows", [7, 100, 4096])
def test_equals_comparing_all_rows(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hn, "ZONES_A_PAGE", 5)
    rng = random.Random(block_rows)
    centers = [[rng.gauss(0, 1) for _ in range(5)] for _ in range(6)]
    rows = [(i, rng.choice([0, 1, 1, 2]), [x + rng.gauss(0, 0.3) for x in rng.choice(centers)]) for i in range(400)]
    rows += [(400 + i, i % 2, rows[0][2]) for i in range(60)]  # copies score alike
    rows += [(461, 9, [1.0] * 5), (470, 8, [1.0] * 5), (480, 1, [0.0] * 5)]
    odd = [(500, None, [1.0] * 5), (None, 1, [1.0] * 5), (510, 1, None), (520, 1, [None] * 5), (530, 1, [float("inf")] * 5)]
    assert mined(spark, rows + odd, block_rows=block_rows) == plain_negatives(whole(rows))


def test_repeated_ids_short_vectors_and_empty_tables(spark):
    rows = [(0, 1, [1.0, 2.0]), (0, 1, [1.0, 2.0]), (3, 1, [1.0]), (4, 2, []), (5, 2, [0.5, 1.0]), (6, 2, [0.0, 1.5])]
    padded = [(i, k, [*v, 0.0, 0.0][:2]) for i, k, v in rows]
    assert mined(spark, rows) == plain_negatives(whole(padded))
    assert mined(spark, []) == mined(spark, [(10, 1, [])]) == mined(spark, [(1, 1, [1.0])]) == Counter()


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 2), (5, 1)])
def test_the_curve_steps_from_cell_to_neighbouring_cell(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    keys = hn.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_zone_maps_discard_blocks_without_losing_a_score():
    rng = np.random.default_rng(0)
    blocks = rng.integers(-200, 200, (40, 1, 3)) + rng.integers(-20, 20, (40, 50, 3))
    zones = np.stack([blocks.min(axis=1), blocks.max(axis=1)], axis=1)
    asked = np.zeros(30, hn._request_type(3, 1))
    asked["vector"] = rng.integers(-200, 200, (30, 3))
    asked["least"], asked["most"] = 20_000, 30_000
    scores = np.einsum("ad,bnd->abn", asked["vector"], blocks)
    holds = ((scores >= 20_000) & (scores <= 30_000)).any(axis=2)
    meets = hn._meeting(asked, zones)
    assert (meets >= holds).all() and meets.mean() < 0.6

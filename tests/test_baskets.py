"""Products bought together against a plain count. The sales are made up for the test."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from flowmetrics.operators.baskets import bought_together


@pytest.mark.parametrize("block_products", [3, 10, 256])
def test_pairs_equal_a_plain_count(spark, block_products):
    rng = random.Random(block_products)
    products = ["Laptop", "laptop", "Möbel", "Zoom", "a b", "a  b", *[f"p{i}" for i in range(30)]]
    rows = [("GUEST", p) for p in products] * 3  # one customer bought everything
    rows += [(f"C{rng.randint(1, 60)}", rng.choice(products[:12])) for _ in range(400)]
    rows += [("C1", None), ("only", None), ("single", "Zoom")]
    baskets = defaultdict(set)
    for customer, product in rows:
        if product is not None:
            baskets[customer].add(product)
    buyers = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pair for b in baskets.values() for pair in itertools.combinations(sorted(b, key=str.encode), 2))
    got = bought_together(spark.createDataFrame(rows, "customer_id string, product string"), block_products).collect()
    assert {(r.product_a, r.product_b): r.customers for r in got} == pairs and len(got) == len(pairs)
    for r in got:
        assert r.lift == pytest.approx(r.customers * len(baskets) / (buyers[r.product_a] * buyers[r.product_b]))


def test_no_products_give_no_pairs(spark):
    assert bought_together(spark.createDataFrame([("C1", None)], "customer_id string, product string")).collect() == []

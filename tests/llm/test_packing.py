"""Packed sequences: every id in its place, no capacity exceeded, few sequences."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowmetrics.llm import packing as pk


def one_by_one(counts, capacities):
    """Sequences packed singly by the dot-product rule."""
    whole, left, found = capacities.vector(), Counter(counts), Counter()
    while left.total():
        room, chosen = whole.copy(), []
        pick = max(k for k, n in left.items() if n)
        while pick:
            chosen.append(pick)
            left[pick] -= 1
            room = room - [pick, 1, pick**2]
            fits = [k for k, n in left.items() if n and ([k, 1, k**2] <= room).all()]
            pick = max(fits, key=lambda k: (np.array([k, 1, k**2]) / whole) @ (room / whole), default=None)
        found[tuple(sorted(chosen))] += 1
    return found


@pytest.mark.parametrize("capacities", [pk.Capacities(50), pk.Capacities(50, 3), pk.Capacities(50, 4, 1600)])
def test_plan_equals_packing_one_by_one(capacities):
    rng = random.Random(3)
    counts = Counter(rng.choice([rng.randint(1, capacities.longest()), 7]) for _ in range(600))
    plan = Counter()
    for times, pieces in pk.best_fit(counts, capacities):
        plan[tuple(sorted(Counter(pieces).elements()))] += times
    assert plan == one_by_one(counts, capacities)
    for pieces in plan:
        assert sum(pieces) <= 50 and len(pieces) <= (capacities.documents or 50)
        assert sum(p * p for p in pieces) <= (capacities.attention or 2500)


def test_both_rules_come_near_the_fewest_sequences():
    rng = random.Random(5)
    counts = Counter(rng.randint(1, 1024) for _ in range(20_000))
    for rule in ("dot", "norm"):
        plan = pk.best_fit(counts, pk.Capacities(), rule)
        assert sum(times for times, _ in plan) < 1.01 * sum(k * n for k, n in counts.items()) / 1024
    with pytest.raises(ValueError):
        pk.best_fit({60: 1}, pk.Capacities(50))


def test_sequences_hold_every_document_whole(spark, documents):
    rng = random.Random(1)
    words = ["a", "the", "naïve", "日本語", "x1", "  ", "\n", "'s", "<|endoftext|>", "Zz"]
    texts = [None, "", " ", "\u0000 ", "a" * 30_000] + [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(80)]
    texts += ["the same text"] * 50
    docs = documents(list(enumerate(texts))).withColumn("offset", F.lit("kept out")).repartition(5)
    pieces = pk.document_pieces(docs, longest=64).withColumn("piece.row", F.lit(1)).withColumn("offset", F.lit("old"))
    rows = pk.packed(pieces, pk.Capacities(64)).collect()

    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {i: [*encoder.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    found, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] and r["start"] == len(found[r["doc_id"]]) and r["piece.row"] == 1
        assert r["piece"] == 0 or r["length"] == 64
        found[r["doc_id"]] += ids
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert found == expected
    for spans in sequences.values():
        spans.sort()
        ends = np.cumsum([n for _, n in spans]).tolist()
        assert [at for at, _ in spans] == [0, *ends[:-1]] and ends[-1] <= 64


def test_an_empty_table_and_rows_without_ids(spark, documents):
    assert pk.packed(pk.document_pieces(documents([]))).collect() == []
    rows = pk.packed(pk.document_pieces(documents([(None, "one"), (None, "one"), (3, None)]))).collect()
    assert len(rows) == 3 and {r["sequence_id"] for r in rows} == {0}

"""Removed bytes against a brute-force search for repeated strings."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from flowmetrics.llm import repeated_text as rt


def brute_force(texts, length):
    starts = defaultdict(list)
    for i, data in enumerate(texts):
        for at in range(len(data) - length + 1):
            starts[data[at : at + length]].append((i, at))
    marks = [np.zeros(len(d) + 1, bool) for d in texts]
    for places in starts.values():
        for i, at in places if len(places) > 1 else []:
            marks[i][at : at + length] = True
    return [
        (len(d), int(m.sum()), int((m[1:] & ~m[:-1]).sum() + m[0]), hashlib.sha256(bytes(b for b, x in zip(d, m) if not x)).hexdigest())
        for d, m in zip(texts, marks)
    ]


def corpus(rng):
    def text(n):
        return "".join(rng.choices("abcdé ", k=n))

    shared = [text(n) for n in (120, 130, 160, 300, 900)]
    texts = [None, "", "x" * 700, "ab" * 300, "x" * 150, "short"]
    for _ in range(70):
        parts = [text(rng.randint(0, 400)) for _ in range(rng.randint(1, 3))]
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(shared)
            cut = rng.randint(0, 40)
            parts.insert(rng.randrange(len(parts) + 1), passage[cut : len(passage) - rng.randint(0, 40)])
        texts.append("".join(parts))
    near = text(1_500)  # near copies, each with its own edit
    texts += [near[:k] + rng.choice("XYZ") + near[k + 1 :] for k in rng.sample(range(1_500), 12)]
    return texts + [near, near, texts[10]]


@pytest.mark.parametrize(("seed", "partitions", "split"), [(1, "1", 100_000), (2, "4", 3), (3, "40", 2)])
def test_removed_bytes_equal_brute_force(spark, documents, monkeypatch, seed, partitions, split):
    monkeypatch.setattr(rt, "SPLIT", split)
    texts = corpus(random.Random(seed))
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = rt.repeated_bytes(documents(list(enumerate(texts))), length=120).collect()
    for key, value in before.items():
        spark.conf.set(key, value)
    expected = brute_force([(t or "").encode() for t in texts], 120)
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == dict(enumerate(expected))


def test_multikey_order_sorts():
    rng = np.random.default_rng(1)
    for spread in (3, 10**9):
        keys = rng.integers(0, spread, (3, 5_000))
        order = rt.multikey_order(keys)
        assert [tuple(k) for k in keys[:, order].T] == sorted(tuple(k) for k in keys.T)


def test_text_without_repeats(documents):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefg", k=5)) for _ in range(400)]
    passage = " ".join(words[:100])
    docs = documents([(1, f"one {passage} end"), (2, f"{passage}{' '.join(words[100:200])}"), (3, None), (None, "no id"), (None, "no id")])
    out = rt.without_repeats(docs)
    assert out.columns == docs.columns
    got = sorted((r["text"] or "", r["n_chars"]) for r in out.collect())
    kept = ["", "no id", "no id", "one  end", " ".join(words[100:200])]
    assert [t for t, _ in got] == sorted(kept)
    assert all(n == len(t) for t, n in got if t)


def test_empty_table(documents):
    assert rt.repeated_bytes(documents([])).count() == 0
    assert rt.without_repeats(documents([])).count() == 0


def test_shared_passages_go_from_the_length_on(documents):
    """Of passages that two documents share, those of 400 bytes and more go whole, and shorter ones stay whole."""
    rng = random.Random(5)

    def noise(size):
        return "".join(rng.choices("abcdefgh ijklmnop", k=size))

    texts, expected = [], []
    for size in range(300, 601, 4):
        passage = noise(size)
        texts += [f"{noise(rng.randint(0, 900))}1{passage}2", f"3{passage}4{noise(rng.randint(0, 900))}"]
        expected += [size if size >= 400 else 0] * 2
    got = {r["doc_id"]: r["n_removed"] for r in rt.repeated_bytes(documents(list(enumerate(texts)))).collect()}
    assert [got[i] for i in range(len(texts))] == expected

"""Targets against step-by-step resharing, and what a mix takes."""

import random

import pytest
from pyspark.sql import functions as F

from flowmetrics.llm import source_mix


def reshared(sizes, weights=(1, 2, 3), most=3):
    """Share by weight, cut at the limit, and reshare until none is above it."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in fixed]
        left = total - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if share[s] > most * sizes[s]]
        if not above:
            return fixed | share
        fixed |= {s: most * sizes[s] for s in above}


@pytest.mark.parametrize("spread", [0, 0.2, 1, 5])
@pytest.mark.parametrize("sources", [1, 2, 20])
def test_targets_equal_repeated_resharing(spark, spread, sources):
    rng = random.Random(sources)
    sizes = {f"s{i}": int(10 ** rng.uniform(5 - spread, 5)) for i in range(sources)} | {None: 50, "empty": 0}
    rows = source_mix.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    assert {r["source"]: r["target"] for r in rows.collect()} == pytest.approx(reshared(sizes))


def corpus(spark):
    rng = random.Random(1)
    rows = [
        (i, " ".join(["wörd"] * rng.randint(0, 40)), rng.choice(["big"] * 6 + ["small", None])) for i in range(3_000)
    ]
    rows += [(1, "same text", "big")] * 3 + [(None, None, None), (7, None, "nothing")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_taken_words_meet_the_targets_and_reruns_agree(spark):
    docs = corpus(spark)
    rows = source_mix.mixed_words(docs).collect()
    assert len(rows) == docs.count()
    again = source_mix.mixed_words(docs.repartition(7)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 40
        assert all(r["taken"] <= 3 * r["size"] for r in own)
        # Whole passes come first: no document is taken twice more than another.
        assert len({r["times"] for r in own}) <= 2


def test_mixed_rows_repeat_as_planned(spark):
    docs = corpus(spark).withColumn("epochs", F.lit("mine"))
    taken = {(r["doc_id"], r["source"]): r["taken"] for r in source_mix.mixed_words(docs).collect() if r["doc_id"] != 1}
    mix = source_mix.mixed(docs)
    assert mix.columns == docs.columns
    words = mix.groupBy("doc_id", "source").agg(F.sum(source_mix.word_count(F.col("text"))).alias("n")).collect()
    got = {(r["doc_id"], r["source"]): r["n"] for r in words if r["doc_id"] != 1}
    assert {k: v for k, v in taken.items() if v} == {k: v for k, v in got.items() if v}


def test_better_documents_come_first(spark):
    rows = [(i, ("good words here " if i % 2 else "#### $$$$ 1234 ") * 5, s) for i in range(2_000) for s in "ab"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    half = [r for r in source_mix.mixed_words(docs, weights=(1, 3)).collect() if r["source"] == "a"]
    good, bad = (sum(r["taken"] for r in half if r["doc_id"] % 2 == k) for k in (1, 0))
    assert good > 2 * bad


def test_empty_table(spark):
    docs = corpus(spark).limit(0)
    assert source_mix.mixed_words(docs).count() == 0
    assert source_mix.mixed(docs).count() == 0

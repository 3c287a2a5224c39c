"""The corpus pipeline on repeated rows and missing values. The documents are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def prose(seed, words=220):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(3, 9))) for _ in range(words))


def test_each_distinct_text_is_kept_once(spark, documents, tmp_path):
    texts = [prose(i) for i in range(24)]
    rows = [(i, text) for i, text in enumerate(texts)]
    rows += [(3, texts[3]), (3, texts[3])]  # the same row three times
    rows += [(None, texts[4]), (None, prose(90)), (None, prose(90))]  # without ids
    rows += [(5, prose(91)), (70, None), (71, ""), (None, None), (72, " ".join([*texts[6].split()[:-1], "end"]))]
    docs = documents(rows)
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["near duplicates"](spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(r["text"] for r in kept.collect() if r["text"])
    assert found == sorted([*texts, prose(90), prose(91)])
    left = stages["repeated passages"](spark, kept, "")
    assert sorted(r["text"] for r in left.collect() if r["text"]) == found  # nothing repeats any more

    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = docs.where("doc_id is not null").select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).distinct()
    labels.write.parquet(f"{folder}/labels.parquet")
    ids = corpus_pipeline.run(spark, folder)
    assert ids.where("not round_trip").count() == 0
    assert {r["doc_id"] for r in ids.collect()} >= set(range(24))


def test_passages_of_fifty_words_are_taken_out_where_they_repeat(spark, documents):
    passage = prose(200, 51)
    own = [prose(i, 120) for i in range(201, 209)]
    halves = [(text[:300], text[300:]) for text in own]
    texts = [f"{a} {passage} {b}" for a, b in halves[:3]] + own[3:]
    left = dict(corpus_pipeline.STAGES)["repeated passages"](spark, documents(list(enumerate(texts))), "")
    got = {r["doc_id"]: r["text"] for r in left.collect()}
    assert got == {i: a + b if i < 3 else own[i] for i, (a, b) in enumerate(halves)}

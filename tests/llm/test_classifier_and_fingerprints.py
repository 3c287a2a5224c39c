"""Held-out accuracy of the quality score, and fingerprints against plain text edits and exact Jaccard."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from flowmetrics.llm import fingerprints as fp
from flowmetrics.llm import quality_classifier as qc


def words(rng, n, end=""):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) + end for _ in range(n))


def test_unseen_documents_are_told_apart(spark, documents):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        bad = i % 4 == 0
        kind = rng.randrange(3)
        text = words(rng, rng.randint(5, 200), rng.choice(["##", "!!"]) if bad and kind else "")
        rows.append((i, " ".join(w for w in text.split() for _ in range(5)) if bad and not kind else text))
    docs = documents(rows + [(1_000, None), (1_001, "")])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)] + [(None, 1), (3, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in qc.scored(docs, qc.train(docs, labels)).collect()}
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    unseen = [i for i in range(600) if got[i]["held_out"]]
    assert sum(got[i]["predicted"] == (i % 4 > 0) for i in unseen) >= 0.95 * len(unseen)
    assert 0 <= got[1_000]["score"] == got[1_001]["score"] <= 1
    assert all(r["predicted"] == (r["score"] >= 0.3) for r in got.values())


def test_no_labels(spark, documents):
    docs = documents([(1, "a text")])
    weights = qc.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert qc.scored(docs, weights).first()["score"] == 0.5
    assert qc.scored(docs.limit(0), weights).count() == 0


def test_likeness_estimates_jaccard():
    rng = random.Random(2)
    for keep in (0, 200, 500, 900, 1_000):
        base = words(rng, 1_000).split()
        a, b = " ".join(base), " ".join(base[:keep] + words(rng, 1_000 - keep).split())
        x, y = (set(fp.shingle_hashes(t).tolist()) for t in (a, b))
        assert fp.likeness(fp.signature(a), fp.signature(b)) == pytest.approx(len(x & y) / len(x | y), abs=0.13)


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_edited_texts(spark, documents, partitions):
    rng = random.Random(3)
    texts = [None, "", "a", "ab", "é😀x", "same text here"] + [words(rng, rng.randint(0, 30)) for _ in range(40)]
    rows = [(rng.randrange(-(10**12), 10**12), t) for t in texts]
    docs = documents(rows).withColumn("range", F.lit("mine"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    got = {r["doc_id"]: r for r in fp.edit_comparison(docs).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", before)
    ordered = [(i, t or "") for i, t in sorted(rows, reverse=True)]
    assert len(got) == len(rows)
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i]["n_chars"] == len(text)
        assert got[i]["fingerprint"] == fp.signature(text).tobytes().hex()
        assert got[i]["near_edited"] == fp.likeness(fp.signature(text), fp.signature(edited))
        assert got[i]["near_next"] == fp.likeness(fp.signature(text), fp.signature(following))


def test_fingerprints_of_odd_tables(documents):
    assert fp.edit_comparison(documents([])).count() == 0
    rows = fp.edit_comparison(documents([(None, "x"), (None, "y"), (1, "z"), (1, "z")])).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == ["1", "1", "None", "None"]
    assert fp.edit_comparison(documents([(5, "alone here")])).first()["near_next"] == 1.0


def test_fingerprints_are_shuffled_as_bytes(documents):
    """Hex digits, twice the size, are only written once the groups of near copies are joined."""
    plan = fp.compared(documents([(1, "some text"), (2, "other text")]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("hex(fingerprint") < plan.index("Join LeftOuter")


@pytest.mark.parametrize("cell", [2_000, 4])
def test_near_copies_are_found_anywhere(documents, monkeypatch, cell):
    """Groups equal those of comparing all pairs, also where they are dealt to several tasks."""
    monkeypatch.setattr(fp, "CELL", cell)
    rng = random.Random(4)
    texts = [None, "", "one two", "one two"]
    for copies in (1, 1, 2, 3, 12):
        base = words(rng, 200).split()
        for _ in range(copies):
            at = rng.randrange(190)
            texts.append(" ".join(base[:at] + words(rng, rng.choice([0, 1, 4, 30])).split() + base[at + 3 :]))
    rng.shuffle(texts)
    sets = [set(zip(*(t[k:] for k in range(5)))) if len(t) > 4 else {tuple(t)} - {()} for t in ((t or "").split() for t in texts)]
    near = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            near[i] = min(near[j] for j, b in enumerate(sets) if a == b or len(a & b) >= 0.8 * len(a | b))
    got = {r["doc_id"]: r["near_id"] for r in fp.compared(documents(list(enumerate(texts)))).collect()}
    assert got == dict(enumerate(near))
    assert len(set(near)) < len(near) - 10

"""Fingerprints and groups against brute force."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from flowmetrics.llm import simhash as sh
from flowmetrics.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(nodes, linked):
    """Smallest node that each one reaches."""
    root = {}
    for start in sorted(nodes):
        todo = [start] if start not in root else []
        while todo:
            x = todo.pop()
            if x not in root:
                root[x] = start
                todo += [y for y in nodes if y not in root and linked(x, y)]
    return root


def test_fingerprint_equals_a_plain_count():
    rng = random.Random(2)
    texts = ["", None, " \n", "One", "a B c", "É é Ab\x0bc d e", " ".join(rng.choices(["x", "Yy", "zé"], k=40_000))]
    assert [sh.simhash(t) for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("small", [24, 2])
def test_links_connect_every_close_pair(spark, monkeypatch, small):
    rng = random.Random(small)
    prints = {0}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 2, 40])):  # chains of close fingerprints
            prints.add(value)
            for _ in range(rng.randint(1, 5)):
                value ^= 1 << rng.randrange(64)
    signed = {v - (1 << 64) if v >> 63 else v for v in prints}
    rows = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    table = sh.np.array(sorted(prints), dtype=sh.np.uint64)
    monkeypatch.setattr(sh, "SMALL_GROUP", small)
    links = sh._links_within(sh.np.ones(len(table), dtype=int), table, 4)
    expected = reachable(signed, lambda x, y: bin((x ^ y) & (1 << 64) - 1).count("1") <= 4)
    local = spark.createDataFrame([(int(a), int(b)) for a, b in zip(links[0].view("i8"), links[1].view("i8"))], "a long, b long")
    for found in (local, sh.close_links(rows)):
        roots = {r["node"]: r["root"] for r in connected_components(found).collect()}
        assert {v: roots.get(v, v) for v in signed} == expected


def test_components_of_long_paths_and_stars(spark):
    rng = random.Random(3)
    names = rng.sample(range(10_000), 700)
    links = list(zip(names[:300], names[1:300])) + [(names[300], x) for x in names[301:600]] + [(names[650], names[650])]
    found = connected_components(spark.createDataFrame(links, "from long, to long"))
    assert {r["node"]: r["root"] for r in found.collect()} == {
        x: min(part) for part in (names[:300], names[300:600]) for x in part if x != min(part)
    }


def test_groups_of_documents(documents):
    rng = random.Random(4)
    text = " ".join("".join(rng.choices("abcde", k=4)) for _ in range(900))
    rows = [(9, text), (5, text + " end"), (7, text.upper()), (3, "other words here now"), (4, None), (6, ""), (3, "other words here now")]
    docs = documents(rows).withColumn("fingerprint", F.lit("mine"))
    got = sorted((r["doc_id"], r["fingerprint"], r["component_id"]) for r in sh.near_groups(docs).collect())
    ids = {9: 5, 5: 5, 7: 5, 3: 3, 4: 4, 6: 4}
    assert got == sorted((i, f"{plain_fingerprint(t):016x}", ids[i]) for i, t in rows)
    kept = sh.near_unique(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5]
    assert kept.columns == docs.columns


def test_empty_table(documents):
    assert sh.near_groups(documents([])).count() == 0
    assert sh.near_unique(documents([])).count() == 0

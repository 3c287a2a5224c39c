"""Text statistics against a plain count, and what the learned rules keep."""

import random
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowmetrics.llm import quality_rules as qr

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def statistics_of(documents, texts):
    rows = qr.judged(documents(list(enumerate(texts))), []).collect()
    return {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in rows}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="ab \n\t\x0b é#$😀", max_size=60), min_size=1, max_size=20))
def test_statistics_equal_a_plain_count(documents, texts):
    assert statistics_of(documents, texts) == {i: counted(t) for i, t in enumerate(texts)}


def test_odd_texts(documents):
    texts = [None, "", " \n ", "one", "a b c a b c a b c", "same\nsame\n\n\nsame", "x " * 30_000, "\na  b\n"]
    assert statistics_of(documents, texts) == {i: counted(t) for i, t in enumerate(texts)}


def sentence(rng, end=""):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) + end for _ in range(80))


def test_rules_learn_what_the_labels_reject(spark, documents):
    rng = random.Random(5)
    good = [(i, sentence(rng)) for i in range(200)]
    noisy = [(i, sentence(rng, "$$")) for i in range(200, 300)]
    docs = documents(good + noisy)
    labels = spark.createDataFrame(
        [(i, int(i < 200)) for i in range(0, 300)] + [(None, 0), (7_000, None)], "doc_id long, quality int"
    )
    rules = qr.learn_rules(docs, labels)
    unseen = documents([(1, sentence(rng)), (2, sentence(rng, "$$")), (3, "short"), (4, None), (1, sentence(rng))])
    kept = sorted((r["doc_id"], r["kept"]) for r in qr.judged(unseen, rules).collect())
    assert kept == [(1, True), (1, True), (2, False), (3, False), (4, False)]
    assert [r["doc_id"] for r in qr.keep_good(unseen, rules).collect()] == [1, 1]


def test_no_labels_no_rules_and_empty_tables(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = documents([(1, "a " * 60)])
    assert qr.learn_rules(docs, labels) == []
    assert qr.learn_rules(docs.limit(0), labels) == []
    assert qr.judged(docs.limit(0), []).count() == 0


def test_clashing_columns_stay(documents):
    from pyspark.sql import functions as F

    docs = documents([(1, " ".join(f"w{i}" for i in range(60)))]).withColumn("n_words", F.lit("mine"))
    assert qr.keep_good(docs, []).first()["n_words"] == "mine"
    assert qr.judged(docs, []).first()["n_words"] == 60

"""Token counts against plain longest match, and piece ids against the piece library."""

import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from flowmetrics.llm import sentence_pieces as sp
from flowmetrics.llm import token_counts as tc

ODD = [None, "", " ", "a", "  two  spaces \n\n\ttab\x0b", "日本語 and 😀", "x" * 5_000, "a\nb\n", "▁x", " " * 70, "the" * 900]


@pytest.fixture(scope="module")
def model():
    return sp.piece_model(sp.read_model())


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=sp.read_model())


def longest_match(tokens, word):
    word, n = b" " + word, 0
    while word:
        word = word[next(k for k in range(len(word), 0, -1) if word[:k] in tokens) :]
        n += 1
    return n


def test_small_vocabularies_match_the_plain_way():
    rng = random.Random(1)
    for _ in range(60):
        extra = {bytes(rng.choices(b" abc", k=rng.randint(2, 7))) for _ in range(12)}
        tokens = extra | {bytes([b]) for b in range(256)}
        counter = tc.TokenCounter(sorted(tokens))
        for _ in range(40):
            word = bytes(rng.choices(b"abc", k=rng.randint(1, 20)))
            assert counter.count(word) == longest_match(tokens, word)


def test_counts_of_documents(documents):
    vocabulary = tc.read_vocabulary()
    tokens = {tc.base64.b64decode(line.split()[0]) for line in vocabulary.splitlines()}
    rows = tc.token_counts(documents(list(enumerate(ODD))), vocabulary).collect()
    for r in rows:
        words = (ODD[r["doc_id"]] or "").encode().split()
        assert (r["n_words"], r["n_tokens"]) == (len(words), sum(longest_match(tokens, w) for w in words))


def test_vocabulary_without_all_bytes_is_refused():
    with pytest.raises(ValueError):
        tc.TokenCounter([b"a", b"b"])


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("the andiong \n."), st.characters(exclude_categories=["Cs"], exclude_characters="\0"))))
def test_ids_equal_the_library(model, library, text):
    assert model.encode(text).tolist() == library.encode(text)
    assert model.decode(model.encode(text)) == text.replace("▁", " ")


def test_long_words_are_searched_in_a_bounded_window(model, library):
    rng = random.Random(2)
    for alphabet in ("ab", "etaoin", "the", "aé日"):
        text = "".join(rng.choices(alphabet, k=20_000))
        assert model.encode(text).tolist() == library.encode(text)


def test_encoded_documents(documents, library):
    rows = sp.encoded(documents(list(enumerate(ODD))), sp.read_model()).collect()
    assert {r["doc_id"]: r["ids"] for r in rows} == {i: library.encode(t or "") for i, t in enumerate(ODD)}
    assert all(r["round_trip"] and r["n_ids"] == len(r["ids"]) for r in rows)


def test_empty_tables(documents):
    assert tc.token_counts(documents([]), tc.read_vocabulary()).count() == 0
    assert sp.encoded(documents([]), sp.read_model()).count() == 0


def test_columns_encode_and_decode(documents):
    docs = documents(list(enumerate(ODD))).withColumn("ids", sp.encode(sp.F.col("text"), sp.read_model()))
    back = docs.select("doc_id", sp.decode(sp.F.col("ids"), sp.read_model()).alias("back")).collect()
    assert {r["doc_id"]: r["back"] for r in back} == {i: (t or "").replace("▁", " ") for i, t in enumerate(ODD)}

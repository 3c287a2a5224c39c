"""Token counts by greedy longest match, without building the tokens.

A trie holds the vocabulary. Where no child fits the next byte, a node's failure
link leads to the node for what is left after its longest tokens are taken off,
and the node knows how many tokens those are. So each byte moves forward once,
and the number of steps is linear in the text.
"""

import base64
import os
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.word_cache import WordCache

WORD_START = b" "


def read_vocabulary(path: str | None = None) -> bytes:
    """The rank file of a byte vocabulary: a base64 token and its rank on each line.

    Defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


class TokenCounter:
    """Counts greedy longest-match tokens; the vocabulary must hold all 256 single bytes."""

    def __init__(self, tokens: list[bytes]):
        children: list[dict[int, int]] = [{}]
        is_token = [False]
        for token in tokens:
            node = 0
            for byte in token:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    is_token.append(False)
                node = children[node][byte]
            is_token[node] = True
        if len(children[0]) < 256 or not all(is_token[n] for n in children[0].values()):
            raise ValueError("the vocabulary lacks single bytes")
        self._children = children
        self._rest = [0] * len(children)  # failure links
        self._taken = [0] * len(children)  # tokens that a failure link takes off
        level = [0]
        while level:
            level = [self._link(node, byte, child, is_token[child]) for node in level for byte, child in children[node].items()]
        self.words = WordCache(self.count)

    def _link(self, parent: int, byte: int, node: int, is_token: bool) -> int:
        if is_token:
            self._taken[node] = 1
        else:
            rest, taken = self._rest[parent], self._taken[parent]
            while byte not in self._children[rest]:
                taken += self._taken[rest]
                rest = self._rest[rest]
            self._rest[node], self._taken[node] = self._children[rest][byte], taken
        return node

    def count(self, word: bytes) -> int:
        """Tokens of one word, which starts with the word-start mark."""
        children, node, total = self._children, 0, 0
        for byte in WORD_START + word:
            while byte not in children[node]:
                total += self._taken[node]
                node = self._rest[node]
            node = children[node][byte]
        while node:
            total += self._taken[node]
            node = self._rest[node]
        return total


@lru_cache(maxsize=2)
def counter(vocabulary: bytes) -> TokenCounter:
    """The automaton for a rank file, built once in each Python worker."""
    return TokenCounter([base64.b64decode(line.split()[0]) for line in vocabulary.splitlines() if line.strip()])


def token_counts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words and n_tokens of the whole text.

    Words are separated by ASCII white space, and no token spans two words. A
    null or empty text has no words and no tokens.
    """

    @F.pandas_udf("n_words long, n_tokens long")
    def count(texts: pd.Series) -> pd.DataFrame:
        words = counter(vocabulary).words
        rows = np.zeros((len(texts), 2), dtype=np.int64)
        for i, text in enumerate(texts):
            if text:
                parts = text.encode("utf-8", "surrogatepass").split()
                rows[i] = len(parts), sum(map(words.__getitem__, parts))
        return pd.DataFrame(rows, columns=["n_words", "n_tokens"])

    return docs.select("doc_id", count(F.col("text")).alias("counts")).select("doc_id", "counts.*")

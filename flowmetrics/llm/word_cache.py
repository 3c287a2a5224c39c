"""Results per word, kept while a Python worker lives."""

from collections.abc import Callable


class WordCache(dict):
    """``cache[word]`` computes a missing value; a full cache starts anew, so memory stays bounded."""

    def __init__(self, compute: Callable, limit: int = 1_000_000):
        super().__init__()
        self._compute, self._limit = compute, limit

    def __missing__(self, word):
        if len(self) >= self._limit:
            self.clear()
        value = self[word] = self._compute(word)
        return value

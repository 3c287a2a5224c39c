"""A bit-by-bit model of words: several context predictors, mixed by learned weights.

A word is coded as its bytes and a closing space, and each byte as a few binary
choices, fewer for frequent bytes. Every word is given with a first byte that is
not coded: the kind of text it stands in, such as its language. For every choice,
predictors with contexts of two to six earlier bytes, most of them with the kind,
look up how often each bit followed. Their log odds are
added under weights that depend on how many of the contexts are well known, and
a last table corrects the mixed odds to what was seen.
"""

import heapq
from dataclasses import dataclass

import numpy as np

CONTEXTS = ((2, True), (3, True), (4, True), (6, True), (3, False))  # (earlier bytes, with the kind)
SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
GATES = len(CONTEXTS) + 1
STEPS = 48  # steps of the correcting table, over log odds from -12 to 12
KNOWN = 8.0  # times seen from which a context counts as well known
BLOCK = 8_000  # words that are worked on at once
END = b"\n"  # stands for the end of a text, as a word of its own
START_WEIGHT = 0.3
LONGEST_STEP = 0.1  # of any weight after one block, since the curvature only holds nearby
PRIOR = 20 * np.eye(len(CONTEXTS))  # holds the weights near the first ones while little was seen
MIXING_SIZE = GATES * (len(CONTEXTS) ** 2 + len(CONTEXTS) + 2 * STEPS)


def count_bytes(words: list[bytes]) -> np.ndarray:
    """How often each byte occurs in these words and the spaces that close them."""
    return np.bincount(np.frombuffer(b"".join(w[1:] + b" " for w in words), np.uint8), minlength=256)


def byte_codes(words: list[bytes]) -> np.ndarray:
    """A prefix code for all bytes: rows of (length, code), from the bytes of some words."""
    return codes_of(count_bytes(words))


def codes_of(seen: np.ndarray) -> np.ndarray:
    """A prefix code for all bytes, given how often each was seen: rows of (length, code)."""
    heap = [(float(seen[b]) + 0.01, b, ((b, 0, 0),)) for b in range(256)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (n, low, left), (m, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        joined = [(b, size + 1, code | side << size) for side, part in ((0, left), (1, right)) for b, size, code in part]
        heapq.heappush(heap, (n + m, low, tuple(joined)))
    return np.array([row[1:] for row in sorted(heap[0][2])])


class Choices:
    """The binary choices of some words, with the slots of their contexts."""

    def __init__(self, words: list[bytes], codes: np.ndarray):
        kinds = np.fromiter((w[0] for w in words), np.uint64, len(words))
        coded = [END if w[1:] == END else w[1:] + b" " for w in words]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        data = np.frombuffer(b"".join(coded), np.uint8)
        owner = np.repeat(np.arange(len(coded)), sizes)
        place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        earlier = np.zeros(len(data), np.uint64)  # the bytes before in the word, nearest lowest
        for k in range(1, max(CONTEXTS)[0] + 1):
            earlier[k:] |= np.where(place[k:] >= k, data[:-k], 0).astype(np.uint64) << np.uint64(8 * (k - 1))
        # Bytes with long codes come first, so that those with a next choice are always the first ones.
        order = np.argsort(-codes[data, 0].astype(np.int8), kind="stable")
        self._sizes, self._codes, self.owner = codes[data, 0][order], codes[data, 1][order], owner[order]
        earlier, kinds = earlier[order], kinds[self.owner]
        self._contexts = []
        for number, (length, with_kind) in enumerate(CONTEXTS):
            known = (earlier & np.uint64((1 << 8 * length) - 1)) + np.uint64(number + 1)
            if with_kind:
                known += (kinds + np.uint64(1)) << np.uint64(56)
            mixed = known * np.uint64(0x9E3779B97F4A7C15)
            self._contexts.append(mixed ^ (mixed >> np.uint64(31)))

    def __iter__(self):
        """(positions, bits, slots by context), choice by choice."""
        for k in range(self._sizes.max(initial=0)):
            at = slice(np.count_nonzero(self._sizes > k))
            code, left = self._codes[at], self._sizes[at] - k
            node = ((code >> left) | (1 << k)).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            slots = np.stack([c[at] for c in self._contexts])
            slots += node
            slots *= np.uint64(0xFF51AFD7ED558CCD)
            slots >>= np.uint64(64 - SLOT_BITS)
            yield at, (code >> (left - 1)) & 1, slots.view(np.int64)


def count_bits(words: list[bytes], codes: np.ndarray) -> np.ndarray:
    """How often each bit followed each context over these words: an array (context, slot, bit)."""
    counts = np.zeros((len(CONTEXTS), SLOTS * 2), np.float32)
    for start in range(0, len(words), 16 * BLOCK):
        for _, bit, slots in Choices(words[start : start + 16 * BLOCK], codes):
            for order, row in enumerate(slots * 2 + bit):
                if len(row) > SLOTS // 4:
                    counts[order] += np.bincount(row, minlength=2 * SLOTS)
                else:
                    np.add.at(counts[order], row, np.float32(1))
    return counts.reshape(len(CONTEXTS), SLOTS, 2)


def _predictions(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each context says after so many zeros and ones: its log odds, and whether it is well known."""
    return np.log((ones + np.float32(0.1)) / (zeros + np.float32(0.1))), (zeros + ones >= KNOWN).astype(np.int8)


def _predictions_without(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Predictions at twice the slot plus a bit, as if one occurrence of this bit had not been counted."""
    less = np.maximum(counts - np.float32(1), 0)
    zeros, ones = np.stack([less[..., 0], counts[..., 0]], axis=-1), np.stack([counts[..., 1], less[..., 1]], axis=-1)
    return tuple(table.reshape(len(CONTEXTS), -1) for table in _predictions(zeros, ones))


def _inputs(predictions: tuple[np.ndarray, np.ndarray], at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(log odds by context, gate), looked up at one place for each context."""
    odds, known = (np.stack([row.take(places) for row, places in zip(table, at)]) for table in predictions)
    return odds, known.sum(axis=0, dtype=np.int64)


def _mixed(inputs: np.ndarray, gate: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(sum(row * weights[gate, k] for k, row in enumerate(inputs)), -11.99, 11.99)


def _step(odds: np.ndarray) -> np.ndarray:
    return ((odds + 12) * (STEPS / 24)).astype(np.int64)


class Mixing:
    """Learns the mixing weights, a logistic regression for each gate, in one pass over words that were counted.

    Each block of words moves the weights by a Newton step, with the curvature of
    all blocks so far. What several tasks learned apart adds up: ``summed`` is an array of
    fixed size, and weights count by their curvature, so by how much a task has seen.
    """

    def __init__(self, counts: np.ndarray, codes: np.ndarray):
        self._predictions, self._codes = _predictions_without(counts), codes
        self._weights = np.full((GATES, len(CONTEXTS)), START_WEIGHT)
        self._curvature = np.zeros((GATES, len(CONTEXTS), len(CONTEXTS)))
        self._seen = np.zeros((GATES, STEPS, 2))
        self._block = 32  # grows, so that few words are seen with the first weights

    def learn(self, words: list[bytes]) -> None:
        start = 0
        while start < len(words):
            self._learn_block(words[start : start + self._block])
            start, self._block = start + self._block, min(2 * self._block, BLOCK)

    def _learn_block(self, words: list[bytes]) -> None:
        change, weights = np.zeros_like(self._weights), self._weights.astype(np.float32)
        for _, bit, slots in Choices(words, self._codes):
            inputs, gate = _inputs(self._predictions, 2 * slots + bit)
            odds = _mixed(inputs, gate, weights)
            self._seen += np.bincount((gate * STEPS + _step(odds)) * 2 + bit, minlength=self._seen.size).reshape(self._seen.shape)
            one = 1 / (1 + np.exp(-odds))
            for g in range(GATES):
                own = np.flatnonzero(gate == g)
                x, p = inputs[:, own], one[own]
                change[g] += x @ (bit[own] - p)
                self._curvature[g] += (x * (p * (1 - p))) @ x.T
        step = np.linalg.solve(self._curvature + PRIOR, change[..., None])[..., 0]
        longest = np.abs(step).max(axis=1, keepdims=True)
        self._weights += step * (LONGEST_STEP / np.maximum(longest, LONGEST_STEP))

    def summed(self) -> np.ndarray:
        """What was learned, as an array that may be added to those of other tasks."""
        pull = self._curvature @ self._weights[..., None]
        return np.concatenate([x.ravel() for x in (self._curvature, pull, self._seen)])


def mixing_of(summed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(weights by gate, seen bits by gate and step) from the sum of what tasks learned."""
    n = len(CONTEXTS)
    curvature, pull, seen = np.split(summed, [GATES * n * n, GATES * n * (n + 1)])
    pull = pull.reshape(GATES, n, 1) + PRIOR @ np.full((n, 1), START_WEIGHT)
    weights = np.linalg.solve(curvature.reshape(GATES, n, n) + PRIOR, pull)[..., 0]
    return weights.astype(np.float32), seen.reshape(GATES, STEPS, 2)


def learn_mixing(counts: np.ndarray, codes: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(weights by gate, seen bits by gate and step), learned over words that were counted."""
    mixing = Mixing(counts, codes)
    mixing.learn(words)
    return mixing_of(mixing.summed())


@dataclass
class WordModel:
    """Byte codes, predictor counts, mixing weights and the correcting table."""

    codes: np.ndarray
    counts: np.ndarray
    weights: np.ndarray
    seen: np.ndarray

    def log10(self, words: list[bytes]) -> np.ndarray:
        """log10 of each word's probability in its kind; over all words of a kind these add up to 1."""
        expected = 1 / (1 + np.exp(12 - (np.arange(STEPS) + 0.5) * (24 / STEPS)))
        corrected = ((self.seen[..., 1] + 30 * expected) / (self.seen.sum(axis=-1) + 30)).astype(np.float32)
        predictions, result = _predictions(self.counts[..., 0], self.counts[..., 1]), np.zeros(len(words))
        for start in range(0, len(words), BLOCK):
            choices = Choices(words[start : start + BLOCK], self.codes)
            logs = np.zeros(len(choices.owner))
            for at, bit, slots in choices:
                inputs, gate = _inputs(predictions, slots)
                odds = _mixed(inputs, gate, self.weights)
                one = (1 / (1 + np.exp(-odds)) + corrected[gate, _step(odds)]) / 2
                logs[at] += np.log10(np.where(bit == 1, one, 1 - one))
            part = min(BLOCK, len(words) - start)
            result[start : start + part] = np.bincount(choices.owner, logs, part)
        return result

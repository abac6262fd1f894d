"""Remove passages that an earlier document has too, by compressed full-text indexes.

``repeats`` brings together the stretches of words that can match.  For each half
megabyte of them, an FM-index holds the Burrows-Wheeler transform of the words in a
wavelet matrix: one bit row per bit of the word numbers, with running counts.  Backward
search narrows the interval of matching positions word by word.  All windows of all
stretches stream through it together, and equal windows end in the same interval.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import repeats, words

WINDOW_WORDS = 50
ANCHOR_WORDS = 10
_BLOCK = 64


class WaveletMatrix:
    """Counts of a number among the first values of a sequence, from packed bits."""

    def __init__(self, values: np.ndarray, bits: int):
        self.bits, self.rows, self.zeros = bits, [], []
        for bit in range(bits - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(_BLOCK + -len(ones) % _BLOCK, bool)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int32)[:-1]])
            self.rows.append((packed, before))
            self.zeros.append(int(len(ones) - ones.sum()))
            values = np.concatenate([values[~ones], values[ones]])

    def counts(self, numbers: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each pair, how often the number occurs before position ``end``."""
        start = np.zeros(len(numbers), np.int64)
        for level, (packed, before) in enumerate(self.rows):
            one = (numbers >> (self.bits - 1 - level) & 1).astype(bool)
            start, ends = (self._move(packed, before, p, one, self.zeros[level]) for p in (start, ends))
        return ends - start

    @staticmethod
    def _move(packed: np.ndarray, before: np.ndarray, position: np.ndarray, one: np.ndarray, zeros: int) -> np.ndarray:
        block, rest = position >> 6, (position & 63).astype(np.uint64)
        ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << rest) - np.uint64(1)))
        return np.where(one, zeros + ones, position - ones)


def sorted_positions(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of their first ``depth`` numbers at least, by doubling."""
    rank, size, reach = text.astype(np.int64), len(text), 1
    while True:
        later = np.zeros(size, np.int64)
        later[:-reach or None] = rank[reach:] + 1
        pair = rank * (size + 2) + later
        order = np.argsort(pair, kind="stable")
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.diff(pair[order], prepend=pair[order[0]]) != 0)
        reach *= 2
        if reach >= min(depth, size):
            return order


class FullTextIndex:
    """FM-index of a sequence of numbers from 0 up."""

    def __init__(self, text: np.ndarray, depth: int):
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.matrix = WaveletMatrix(text[sorted_positions(text, depth) - 1], max(1, int(text.max()).bit_length()))

    def extend(self, number: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns with one more number in front."""
        both = self.matrix.counts(np.concatenate([number, number]), np.concatenate([low, high]))
        return self.first[number] + both[:len(number)], self.first[number] + both[len(number):]


def equal_windows(texts: list[np.ndarray], window: int) -> np.ndarray:
    """A number for each window of each text; equal windows have equal numbers.

    A window that matches only itself leaves the search as soon as its interval holds
    one position.
    """
    _, numbers = np.unique(np.concatenate(texts), return_inverse=True)
    edges = np.cumsum([0, *map(len, texts)])
    text = np.insert(numbers + 1, edges[1:], 0)  # 0 ends each text
    index = FullTextIndex(text, window)
    start = np.concatenate([np.arange(a, b - window + 1) + k for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))])
    low, high = np.zeros(len(start), np.int64), np.full(len(start), len(text))
    open_ = np.arange(len(start))
    for step in range(window - 1, -1, -1):
        low[open_], high[open_] = index.extend(text[start[open_] + step], low[open_], high[open_])
        open_ = open_[high[open_] - low[open_] > 1]
    single = high - low == 1
    return np.where(single, len(text) + np.arange(len(start)), low)


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    found = words.scan(texts)
    return found.hashes(), found.per_text(), found.starts, found.ends


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` in a struct ``document``, with the words left of ``text`` and how many were removed.

    A word goes if a run of ``window`` words that covers it also starts in a document
    with a smaller id.  Returns ``kept`` (words joined by one space), ``n_words`` and
    ``n_removed``.  A null text has no words.  A null id counts as the largest.  Words
    are compared by 64-bit hashes.
    """
    rule = repeats.Rule(window, min(ANCHOR_WORDS, max(1, window // 5)), _words, equal_windows, earlier=True)
    spans = repeats.repeated_spans(documents, rule)

    @F.pandas_udf("kept string, n_words long, n_removed long")
    def cut(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, starts, ends in batches:
            rows = []
            for text, first, last in zip(map(words.encode, texts), starts, ends, strict=True):
                left = all_ = text.split()
                if first is not None:
                    gone = repeats.covered(first, last, len(all_))
                    left = [w for w, g in zip(all_, gone.tolist(), strict=True) if not g]
                rows.append((b" ".join(left).decode("utf-8", "surrogatepass"), len(all_), len(all_) - len(left)))
            yield pd.DataFrame(rows, columns=["kept", "n_words", "n_removed"])

    joined = repeats.identified(documents).join(spans, ["doc", "print"], "left")
    return joined.select("document", cut("text", "starts", "ends").alias("cut")).select("document", "cut.*")

"""Find runs of words that repeat with a fixed period, and collapse them.

Texts are indexed a slice at a time.  Prefix doubling sorts the suffixes of the slice and,
on the way, names every block whose length is a power of two.  A run of period q that
lasts four periods holds such a block of q to 2q words, starting at a multiple of its
length, and the block occurs again q words before or after.  A wavelet matrix over the
suffix array finds the nearest occurrences on both sides.  Their distances are the
candidate periods, and block names tell exactly how far each of them holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import words

MIN_PERIODS = 4
MIN_WORDS = 6

_RESULT = ("n_runs long, start long, length long, period long, exponent_milli long, "
           "runs_sha256 string, collapsed_sha256 string, collapsed string")


@dataclass
class Blocks:
    """``order`` is the suffix array; ``names[k][i]`` names the 2**k symbols from i on.

    A name is the place in the suffix array where the suffixes that start with the block
    begin, so equal blocks have equal names, and the next larger name ends their interval.
    """

    order: np.ndarray
    names: list[np.ndarray]

    def shared(self, left: np.ndarray, right: np.ndarray, forward: bool) -> np.ndarray:
        """How many symbols from (or, backwards, before) two places on are equal."""
        size, total = len(self.order), np.zeros(len(left), np.int64)
        left, right = left.copy(), right.copy()
        for k in reversed(range(len(self.names))):
            step = 1 << k
            at = (left, right) if forward else (left - step, right - step)
            inside = (np.minimum(*at) >= 0) & (np.maximum(*at) + step <= size)
            a, b = (np.where(inside, p, 0) for p in at)
            same = inside & (self.names[k][a] == self.names[k][b])
            total += step * same
            move = step * same if forward else -step * same
            left, right = left + move, right + move
        return total


def blocks(symbols: np.ndarray) -> Blocks:
    """Sort all suffixes of ``symbols`` (numbers from 0 on) by prefix doubling."""
    size = len(symbols)
    order = np.argsort(symbols, kind="stable")
    starts = np.flatnonzero(np.diff(symbols[order], prepend=-1))
    name = np.empty(size, np.int32)
    name[order] = np.repeat(starts, np.diff(np.append(starts, size)))
    names, step = [name], 1
    while True:
        # Only suffixes that still share their name with others need sorting again.
        first = name[order]
        open_ = np.append(first[1:] == first[:-1], False)
        open_[1:] |= open_[:-1].copy()
        places = np.flatnonzero(open_)
        if not len(places):
            return Blocks(order, names)
        suffix = order[places]
        ahead = np.where(suffix + step < size, name[np.minimum(suffix + step, size - 1)].astype(np.int64) + 1, 0)
        key = (first[places].astype(np.int64) << 32) | ahead
        turn = np.argsort(key, kind="stable")
        order[places], key = suffix[turn], key[turn]
        begins = np.flatnonzero(np.diff(key, prepend=-1))
        name = name.copy()
        name[order[places]] = np.repeat(places[begins], np.diff(np.append(begins, len(places))))
        names.append(name)
        step *= 2


class WaveletMatrix:
    """Answers order queries over ranges of a permutation, all queries at once."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = []
        for bit in reversed(range(max(1, int(len(values) - 1).bit_length()))):
            ones = (values >> bit) & 1
            zeros = np.append(0, np.cumsum(1 - ones)).astype(np.int32)
            self.levels.append((bit, zeros))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many values in the places from ``low`` to ``high`` are smaller than ``value``."""
        count = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            one = ((value >> bit) & 1).astype(bool)
            a, b = zeros[low], zeros[high]
            count += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return count

    def kth(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value with ``rank`` smaller ones in the places from ``low`` to ``high``."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = rank >= b - a
            value |= one.astype(np.int64) << bit
            rank = np.where(one, rank - (b - a), rank)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value


def runs(symbols: np.ndarray) -> np.ndarray:
    """Rows of start, length and smallest period of all runs, in order of start, then period."""
    found = blocks(symbols)
    size, matrix = len(symbols), None
    candidates = [np.zeros((0, 2), np.int64)]
    for k in range(1, len(found.names)):
        block = np.arange(0, size - (1 << k) + 1, 1 << k)
        low = found.names[k][block].astype(np.int64)
        again = found.names[k][found.order[np.minimum(low + 1, size - 1)]] == low
        block, low = block[again & (low + 1 < size)], low[again & (low + 1 < size)]
        if not len(block):
            continue
        matrix = matrix or WaveletMatrix(found.order)
        ordered = found.names[k][found.order]
        high = np.searchsorted(ordered, low, side="right")
        rank = matrix.below(low, high, block)
        for side, exists in ((1, low + rank + 1 < high), (-1, rank > 0)):
            at = block[exists]
            period = np.abs(matrix.kth(low[exists], high[exists], rank[exists] + side) - at)
            near = period <= 1 << k
            candidates.append(np.stack([at[near], period[near]], axis=1))
    at, period = np.concatenate(candidates).T
    start = at - found.shared(at, at + period, forward=False)
    length = at + period + found.shared(at, at + period, forward=True) - start
    long_ = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    every = np.unique(np.stack([start, length, period], axis=1)[long_], axis=0)
    # A multiple of a run's smallest period holds over the same words.
    return every[np.append(True, np.any(np.diff(every[:, :2], axis=0) != 0, axis=1))[:len(every)]]


def _summaries(texts: list[bytes]) -> Iterator[tuple]:
    split = [text.split() for text in texts]
    sizes = np.array([len(found) for found in split])
    bounds = np.append(0, np.cumsum(sizes + 1))
    numbers, names = pd.factorize(np.array([word for found in split for word in found], dtype=object))
    symbols = np.empty(bounds[-1], np.int64)
    ends = bounds[1:] - 1
    inside = np.ones(len(symbols), bool)
    inside[ends] = False
    symbols[inside] = numbers
    symbols[ends] = len(names) + np.arange(len(split))  # no text goes on in the next one
    every = runs(symbols)
    edges = np.searchsorted(every[:, 0], bounds)
    for i, found in enumerate(split):
        own = every[edges[i]:edges[i + 1]] - [bounds[i], 0, 0]
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in own.tolist())
        best = min(own.tolist(), key=lambda r: _Exponent(*r), default=None)
        if len(own):
            steps = np.bincount(own[:, 0] + own[:, 2], minlength=len(found) + 1) - np.bincount(own[:, 0] + own[:, 1], minlength=len(found) + 1)
            found = [word for word, depth in zip(found, np.cumsum(steps).tolist(), strict=False) if not depth]
        collapsed = b" ".join(found)
        row = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        yield (len(own), *row, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(collapsed).hexdigest(), collapsed.decode("utf-8", "surrogatepass"))


@dataclass
class _Exponent:
    """Orders runs by length over period, largest first, then by start and period."""

    start: int
    length: int
    period: int

    def __lt__(self, other: _Exponent) -> bool:
        mine, theirs = self.length * other.period, other.length * self.period
        return (-mine, self.start, self.period) < (-theirs, other.start, other.period)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``documents`` in a struct ``document``, with the periodic runs of the words of ``text``.

    A run is a longest stretch of words with smallest period q that lasts at least six
    words and four periods.  Returns their number, the run with most periods (nulls if
    there is none), a digest of all runs, and the text ``collapsed`` to the first period
    of each run, with its digest.  A null text has no words.  Every row is judged on its
    own, repeated rows too, and no rows move between tasks.
    """
    @F.pandas_udf(_RESULT)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in _RESULT.split(", ")]
        for batch in batches:
            rows = [row for part in words.slices(map(words.encode, batch)) for row in _summaries(part)]
            found = pd.DataFrame(rows, columns=columns)
            yield found.astype({c: "Int64" for c in columns[:5]})

    return documents.select(F.struct("*").alias("document"), find("text").alias("found")).select("document", "found.*")

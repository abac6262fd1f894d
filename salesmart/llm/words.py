"""Words of many texts at once, as arrays.

A word is a run of bytes other than space and ``\\x09``-``\\x0D`` in UTF-8.  Texts are
scanned in slices, so memory follows the slice size or the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 18

_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass
class Words:
    """Word k covers ``data[starts[k]:ends[k]]`` and belongs to text ``texts[k]`` of the slice."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        sums, inverse = prefix_sums(self.data)
        return mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts] + (self.ends - self.starts).astype(np.uint64))

    def per_text(self) -> np.ndarray:
        """Index of each text's first word, then the number of words."""
        return np.searchsorted(self.texts, np.arange(len(self.bounds)))


def encode(text: str | None) -> bytes:
    return text.encode("utf-8", "surrogatepass") if text else b""


def slices(texts: Iterable[bytes], limit: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of about ``limit`` bytes, at least one text each."""
    part: list[bytes] = []
    size = 0
    for text in texts:
        if part and size + len(text) > limit:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text) + 1
    if part:
        yield part


def scan(texts: list[bytes]) -> Words:
    """Locate all words of the given texts."""
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    bounds = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
    return Words(data, starts, ends, np.searchsorted(bounds, starts, side="right") - 1, bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_tables: dict[str, np.ndarray] = {}


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables.get("powers", ())) < count:
        size = 2 * count
        inverse = pow(_MULTIPLIER, -1, 1 << 64)
        for name, base in (("powers", _MULTIPLIER), ("inverse", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _tables[name] = np.cumprod(steps)
    return _tables["powers"][:count], _tables["inverse"][:count]


def prefix_sums(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums S and factors f for which ``(S[j] - S[i]) * f[i]`` depends only on symbols i to j-1."""
    powers, inverse = _powers(len(symbols) + 1)
    if symbols.dtype == np.uint8:
        scrambled = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))[symbols]
    else:
        scrambled = mix(symbols + np.uint64(_MULTIPLIER))
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(scrambled * powers[:-1], out=sums[1:])
    return sums, inverse

"""Remove long byte strings that occur more than once, by suffix arrays.

``repeats`` brings together the stretches of text that can match.  A suffix array over
each half megabyte of them is built by two-stage sorting: suffixes that are smaller than
their successor are sorted directly, and a scan over the buckets of first bytes puts the
others in place.  Common prefixes of neighbours then show which windows are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import repeats, words

WINDOW_BYTES = 400
ANCHOR_BYTES = 100
_SEPARATOR = b"\xff"  # never part of UTF-8


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of their first ``depth`` bytes at least."""
    size = len(text)
    step = np.sign(np.append(np.diff(text.astype(np.int16)), -1))
    ahead = np.where(step != 0, np.arange(size), size)
    smaller = step[np.minimum.accumulate(ahead[::-1])[::-1]] > 0  # than its successor
    string, kept = text.tobytes().decode("latin-1"), np.flatnonzero(smaller)
    by_byte = np.split(kept[np.argsort(text[kept], kind="stable")], np.cumsum(np.bincount(text[kept], minlength=256))[:-1])
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([size - 1]))
    result = []
    for byte in range(256):
        part = np.concatenate([np.zeros(0, np.int64), *waiting[byte]])
        larger = [part]
        while len(part):
            part = part[part > 0] - 1
            part = part[text[part] == byte]
            larger.append(part)
        direct = sorted(by_byte[byte].tolist(), key=lambda i: string[i:i + depth])
        bucket = np.concatenate([*larger, np.array(direct, np.int64)])
        result.append(bucket)
        previous = bucket[bucket > 0] - 1
        previous = previous[text[previous] > byte]
        first = text[previous]
        order = np.argsort(first, kind="stable")
        found, starts = np.unique(first[order], return_index=True)
        for value, group in zip(found, np.split(previous[order], starts[1:]), strict=False):
            waiting[value].append(group)
    return np.concatenate(result)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each position with the one before it in ``order``; 0 for the first.

    If a position and its neighbour both follow positions that are neighbours too, its
    prefix is one shorter than theirs.  Only the others are compared, eight bytes at a time.
    """
    size = len(text)
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    eight = np.ndarray(size + 8, "<u8", padded.tobytes(), strides=(1,))
    neighbour = np.full(size, -1)
    neighbour[order[1:]] = order[:-1]
    known = np.zeros(size, bool)
    known[1:] = (neighbour[1:] == neighbour[:-1] + 1) & (neighbour[:-1] >= 0) & (text[:-1] == text[neighbour[:-1]])
    start = np.flatnonzero(~known & (neighbour >= 0))
    length = np.zeros(size, np.int64)
    open_, done = start, 0
    while len(open_):
        inside = np.maximum(open_, neighbour[open_]) + done < size
        open_ = open_[inside]
        differ = eight[open_ + done] ^ eight[neighbour[open_] + done]
        low = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)).astype(np.int64) >> 3
        length[open_] += np.where(differ == 0, 8, low)
        open_, done = open_[differ == 0], done + 8
    origin = np.maximum.accumulate(np.where(known, 0, np.arange(size)))
    length = length[origin] - (np.arange(size) - origin)
    length = np.minimum(length, size - np.maximum(np.arange(size), neighbour))
    return np.where(neighbour >= 0, length, 0)[order]


def equal_windows(texts: list[np.ndarray], window: int) -> np.ndarray:
    """A number for each window of each text; equal windows have equal numbers."""
    text = np.frombuffer(_SEPARATOR.join([*(t.tobytes() for t in texts), b""]), np.uint8)
    order = suffix_array(text, window)
    group = np.cumsum(common_prefixes(text, order) < window)
    number = np.empty(len(text), np.int64)
    number[order] = group
    offset = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    return np.concatenate([number[o:o + len(t) - window + 1] for o, t in zip(offset, texts, strict=True)])


def _bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    bounds = np.cumsum([0, *map(len, texts)])
    start = np.arange(bounds[-1]) + np.repeat(np.arange(len(texts)), np.diff(bounds))
    return np.frombuffer(b"".join(texts), np.uint8), bounds, start, start + 1


def remove_repeated_strings(documents: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """``documents`` in a struct ``document``, with the bytes left of ``text`` and what was removed.

    A byte goes if a string of ``window`` bytes that covers it starts in more than one
    place, in the same or another document.  Returns ``kept`` (binary), ``n_bytes``,
    ``n_removed`` and ``n_spans``, the number of removed runs.  A null text counts as
    empty.  Rows that repeat both id and text are one document.
    """
    rule = repeats.Rule(window, min(ANCHOR_BYTES, window // 4), _bytes, equal_windows, earlier=False)
    spans = repeats.repeated_spans(documents, rule)

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, starts, ends in batches:
            rows = []
            for text, first, last in zip(map(words.encode, texts), starts, ends, strict=True):
                if first is None:
                    rows.append((text, len(text), 0, 0))
                    continue
                gone = repeats.covered(first, last, len(text))
                rows.append((np.frombuffer(text, np.uint8)[~gone].tobytes(), len(text), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum())))
            yield pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    joined = repeats.identified(documents).join(spans, ["doc", "print"], "left")
    return joined.select("document", cut("text", "starts", "ends").alias("cut")).select("document", "cut.*")

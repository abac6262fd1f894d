"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Two fingerprints of 64 bits link at three or fewer differing bits.  A fingerprint is cut
into three segments.  Three differing bits leave two segments with at most one each, so
it is enough to find the pairs that agree in some two segments up to one bit per segment.

The binary Golay code of length 23 is perfect: each 23-bit value lies within three bits
of exactly one codeword.  The codeword of a segment is therefore always among those of
the segment's one-bit neighbours.  One side of the join carries all neighbour codewords
of the first segment and the own codeword of the second, the other side the reverse, so
every such pair shares a key.  The exact distance is checked within the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import words
from salesmart.llm.components import components
from salesmart.llm.skew import join_per_key
from salesmart.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_LOW_BITS = np.uint64(0x0101010101010101)


def fingerprints(texts: list[str | None], shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text over word shingles, repeats included; 0 without words."""
    lower = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
    return np.concatenate([np.zeros(0, np.uint64), *[
        _majority([_shingle_hashes(t.translate(lower), shingle) for t in part]) for part in words.slices(map(words.encode, texts))]])


def _shingle_hashes(text: bytes, shingle: int) -> np.ndarray:
    parts = text.split()
    if not parts:
        return np.zeros(0, np.uint64)
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    last = ends[min(shingle, len(parts)) - 1:] - 1
    first = np.concatenate([[0], ends])[:len(last)]
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[i:j], 42) for i, j in zip(first.tolist(), last.tolist(), strict=True)], np.uint64)


def _majority(hashes: list[np.ndarray]) -> np.ndarray:
    """The bits set in over half of each array's values."""
    result = np.zeros(len(hashes), np.uint64)
    sizes = np.array([len(h) for h in hashes])
    if not sizes.any():
        return result
    # Eight counters share a 64-bit sum, which holds for runs of up to 255 values.
    runs = [np.arange(0, n, 255) for n in sizes]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    starts = np.concatenate([r + o for r, o in zip(runs, offsets, strict=False)])
    counts = np.array([len(r) for r in runs])
    values, filled = np.concatenate(hashes), np.flatnonzero(sizes)
    by_text = np.concatenate([[0], np.cumsum(counts)])[filled]
    for shift in range(8):
        sums = np.add.reduceat((values >> np.uint64(shift)) & _LOW_BITS, starts)
        totals = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), by_text)
        for byte in range(8):
            result[filled] |= (2 * totals[:, byte] > sizes[filled]).astype(np.uint64) << np.uint64(8 * byte + shift)
    return result


def golay_decoder() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of all 12-bit high parts, and the error pattern of each 11-bit remainder."""
    def remainder(value: int) -> int:
        for bit in range(22, 10, -1):
            if value >> bit & 1:
                value ^= _GENERATOR << (bit - 11)
        return value

    high = np.array([remainder(v << 11) for v in range(1 << 12)])
    errors = np.zeros(1 << 11, np.int64)
    single = [1 << b for b in range(23)]
    for a in [0, *single]:
        for b in [0, *single]:
            for c in single:
                if (e := a | b | c).bit_count() == (a > 0) + (b > 0) + 1:
                    errors[high[e >> 11] ^ (e & 0x7FF)] = e
    return high, errors


def codewords(segments: np.ndarray, decoder: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Index (0 to 4095) of the codeword within three bits of each 23-bit value."""
    high, errors = decoder
    return (segments ^ errors[high[segments >> 11] ^ (segments & 0x7FF)]) >> 11


def join_keys(prints: np.ndarray, decoder: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(position of the fingerprint, key, side) for both sides of the join."""
    own, near = [], []
    for shift, width in _SEGMENTS:
        segment = ((prints >> np.uint64(shift)) & np.uint64((1 << width) - 1)).astype(np.int64)
        own.append(codewords(segment, decoder))
        flips = np.array([0] + [1 << b for b in range(width)])
        found = np.sort(codewords(segment[:, None] ^ flips, decoder), axis=1)
        near.append((found, np.diff(found, axis=1, prepend=-1) != 0))
    for pair, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
        for side, wide in ((False, a), (True, b)):
            found, new = near[wide]
            row, column = np.nonzero(new)
            many, one = found[row, column], own[b if wide == a else a][row]
            first, second = (many, one) if wide == a else (one, many)
            yield row, (pair << 24) | (first << 12) | second, side


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between rows of ``prints`` (distinct ``print``, ``node``) at most ``max_distance`` bits apart."""
    if not 0 <= max_distance <= 3:
        raise ValueError("the keys find pairs of up to three differing bits")
    decoder = golay_decoder()

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["print"].to_numpy()
            for row, key, side in join_keys(values.view(np.uint64), decoder):
                yield pd.DataFrame({"key": key.astype(np.int32), "side": side, "print": values[row], "node": batch["node"].to_numpy()[row]})

    keyed = prints.mapInPandas(keys, "key int, side boolean, print long, node long")
    left, right = keyed.where("not side").alias("x"), keyed.where("side").alias("y")
    close = (F.col("x.key") == F.col("y.key")) & (F.col("x.print") < F.col("y.print")) & (
        F.bit_count(F.col("x.print").bitwiseXOR(F.col("y.print"))) <= max_distance)
    return left.join(right, close).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint and near-duplicate component of every document.

    Reads ``doc_id`` and ``text`` only; returns ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id reachable over links.  A null or blank
    text has fingerprint zero and links like any other.  Rows that share an id are one
    document for the links; null ids take part, but never name a component unless all
    ids with their fingerprint are null, in which case the component is null.
    """
    ensure_checkpoint_dir(documents.sparkSession)

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(fingerprints(texts.tolist(), shingle).view(np.int64))

    rows = documents.select("doc_id", fingerprint("text").alias("print")).checkpoint()
    nodes = rows.groupBy("print").agg(F.min("doc_id").alias("node")).checkpoint()
    found = components(near_links(nodes.where("node is not null"), max_distance))
    named = nodes.join(found, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return join_per_key(rows, named, ["print"], "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

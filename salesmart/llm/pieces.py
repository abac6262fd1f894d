"""Sampled segmentations into SentencePiece pieces, and lossless decoding.

All segmentations of a text into vocabulary pieces form a lattice.  A forward pass adds up
the probabilities of the paths to each position.  A backward pass then draws one path
from the end, exactly in proportion to its probability.  Draws are hashes of the row key
and the position in the text, so the same row always gets the same segmentation.

No piece reaches over the end of a word, so the lattice falls apart into stretches of
spaces and a word.  The forward pass runs once per distinct stretch of a slice of texts.
Characters without a piece become byte pieces, which keeps every text intact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from salesmart.llm import words

TEMPERATURE = 1.0
_SPACE = "▁"
_SLOT_BITS = 20
_SLICE_BYTES = 1 << 20  # distinct stretches get rarer in longer slices
_LATTICE_BYTES = 1 << 17  # while it is built, a lattice takes over a hundred times the room of its text


@dataclass
class Vocabulary:
    """Pieces as UTF-8 with plain spaces, and their log weights.

    ``hashes`` and ``ids`` are sorted by hash; ``slots`` has the first index for each
    leading 20 bits, or -1, and at most ``depth`` pieces share them.
    """

    texts: list[bytes]
    byte_ids: np.ndarray
    hashes: np.ndarray
    ids: np.ndarray
    slots: np.ndarray
    depth: int
    weights: np.ndarray
    lengths: list[int]
    byte_weight: float


def read_vocabulary(model_file: str, temperature: float = TEMPERATURE) -> Vocabulary:
    """Pieces of a model with byte fallback.

    Merge-based models rank their pieces but give no probabilities.  By Zipf's law the
    piece of rank r gets a weight of 1 / r, to the power 1 / ``temperature``.
    """
    model = SentencePieceProcessor(model_file=model_file)
    texts, byte_ids, normal = [], np.full(256, -1, np.int64), []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]))
        else:
            texts.append(b"" if model.is_control(i) or model.is_unknown(i) else piece.replace(_SPACE, " ").encode())
            if texts[-1] and b"\n" not in texts[-1] and b" " not in texts[-1].lstrip(b" "):
                normal.append(i)
    if (byte_ids < 0).any():
        raise ValueError("the model has no byte pieces")
    ranked = sorted(normal, key=lambda i: (-model.get_score(i), i))
    weights = np.zeros(len(texts))
    weights[ranked] = -np.log(np.arange(1, len(ranked) + 1)) / temperature
    hashes = np.array([_hashes(np.frombuffer(texts[i], np.uint8), np.array([0]), len(texts[i]))[0] for i in normal], np.uint64)
    order = np.argsort(hashes)
    used, first, sizes = np.unique(hashes[order] >> np.uint64(64 - _SLOT_BITS), return_index=True, return_counts=True)
    slots = np.full(1 << _SLOT_BITS, -1, np.int32)
    slots[used] = first
    return Vocabulary(texts, byte_ids, np.append(hashes[order], ~np.zeros(1, np.uint64)), np.array(normal)[order], slots, int(sizes.max()), weights, sorted({len(texts[i]) for i in normal}), float(weights.min()))


def _hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    sums, inverse = words.prefix_sums(data)
    return words.mix((sums[starts + length] - sums[starts]) * inverse[starts] + np.uint64(length))


def _stretches(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Starts of the stretches: spaces with the word that follows, or a line break."""
    space, line = data == 32, data == 10
    start = np.ones(len(data), bool)
    start[1:] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
    start[bounds[:-1]] = True
    return np.flatnonzero(start)


@dataclass
class Lattice:
    """Arcs sorted by end node, from ``first[node]`` on, with their cumulated probabilities given the end node."""

    first: np.ndarray
    sources: np.ndarray
    pieces: np.ndarray
    shares: np.ndarray


def build_lattice(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> Lattice:
    """Arcs and backward probabilities for the disjoint stretches ``data[starts:ends]``, which cover ``data``.

    Node i stands for the position before byte i of its stretch; the end of a stretch is
    the node ``end + stretch number``.
    """
    size, count = len(data), len(starts)
    stretch = np.repeat(np.arange(count), ends - starts)
    node, room = np.arange(size) + stretch, np.repeat(ends, ends - starts) - np.arange(size)
    sums, inverse = words.prefix_sums(data)
    begins = (data & 0xC0) != 0x80
    whole = np.zeros(size, bool)
    char_length = np.where(data < 0x80, 1, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4)))
    arcs = []
    at = np.flatnonzero(begins)
    before, factor = sums[at], inverse[at]
    for length in vocabulary.lengths:
        fits = room[at] >= length
        at, before, factor = at[fits], before[fits], factor[fits]
        found = words.mix((sums[at + length] - before) * factor + np.uint64(length))
        slot = vocabulary.slots[found >> np.uint64(64 - _SLOT_BITS)]
        likely = np.flatnonzero(slot >= 0)
        slot, found = slot[likely], found[likely]
        for _ in range(vocabulary.depth - 1):
            slot = slot + (vocabulary.hashes[slot] < found)
        match = vocabulary.hashes[slot] == found
        begin, ids = at[likely[match]], vocabulary.ids[slot[match]]
        whole[begin[char_length[begin] == length]] = True
        arcs.append((node[begin], node[begin] + length, ids, vocabulary.weights[ids]))
    lead = np.maximum.accumulate(np.where(begins, np.arange(size), 0))
    at = np.flatnonzero(~whole[lead])
    arcs.append((node[at], node[at] + 1, vocabulary.byte_ids[data[at]], np.full(len(at), vocabulary.byte_weight)))
    source, end, piece, weight = map(np.concatenate, zip(*arcs, strict=True))
    by_end = np.argsort(end, kind="stable")
    source, end, piece, weight = source[by_end], end[by_end], piece[by_end], weight[by_end]

    total = np.full(size + count, -np.inf)
    total[starts + np.arange(count)] = 0.0
    share = np.zeros(len(source))
    depth = end - np.repeat(starts + np.arange(count), ends - starts + 1)[end]
    order = np.argsort(depth.astype(np.min_scalar_type(int(depth.max()))), kind="stable")
    from_, to, weight = source[order], end[order], weight[order]
    steps = np.concatenate([[0], np.cumsum(np.bincount(depth))])
    for first, last in zip(steps[:-1], steps[1:], strict=True):
        if first == last:
            continue
        ends_here, value = to[first:last], total[from_[first:last]] + weight[first:last]
        groups = np.flatnonzero(np.diff(ends_here, prepend=-1))
        sizes = np.diff(np.append(groups, last - first))
        top = np.maximum.reduceat(value, groups)
        parts = np.exp(value - np.repeat(top, sizes))
        sums_here = np.add.reduceat(parts, groups)
        total[ends_here[groups]] = top + np.log(sums_here)
        parts /= np.repeat(sums_here, sizes)
        running = np.cumsum(parts)
        running -= np.repeat(running[groups] - parts[groups], sizes)
        running[np.append(groups[1:], last - first) - 1] = 1.0
        share[order[first:last]] = running
    return Lattice(np.searchsorted(end, np.arange(size + count)), source, piece, share)


def build_lattices(data: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> Lattice:
    """The lattice of all stretches that end at ``ends``, built for a few of them at a time."""
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1], _LATTICE_BYTES)), len(ends)))
    parts, nodes, arcs = [], 0, 0
    for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
        base = ends[begin - 1] if begin else 0
        own = ends[begin:end] - base
        part = build_lattice(data[base:ends[end - 1]], np.append(0, own[:-1]), own, vocabulary)
        parts.append(((part.first + arcs).astype(np.int32), (part.sources + nodes).astype(np.int32), part.pieces.astype(np.int32), part.shares))
        nodes, arcs = nodes + len(part.first), arcs + len(part.sources)
    return Lattice(*map(np.concatenate, zip(*parts, strict=True)))


def sample(texts: list[bytes], keys: np.ndarray, vocabulary: Vocabulary) -> list[np.ndarray]:
    """Piece ids of one random segmentation per text, fixed by the text's key."""
    data = np.frombuffer(b"".join(b" " + t for t in texts), np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
    starts = _stretches(data, bounds)
    lengths = np.diff(np.append(starts, len(data)))
    sums, inverse = words.prefix_sums(data)
    hashes = words.mix((sums[starts + lengths] - sums[starts]) * inverse[starts] + lengths.astype(np.uint64))
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    sizes = lengths[first]
    ends = np.cumsum(sizes)
    pick = np.repeat(starts[first] - (ends - sizes), sizes) + np.arange(ends[-1])
    lattice = build_lattices(data[pick], ends, vocabulary)

    begin = (ends - sizes + np.arange(len(ends)))[which]
    node, base = begin + lengths, starts - begin
    text = np.searchsorted(bounds, starts, side="right") - 1
    seed = words.mix(keys.astype(np.uint64))[text] - bounds[text].astype(np.uint64)
    places, found = [], []
    open_ = np.arange(len(starts))
    while len(open_):
        place = node[open_] + base[open_]
        draw = (words.mix(seed[open_] + place.astype(np.uint64)) >> np.uint64(24)).astype(np.float64) / (1 << 40)
        arc = lattice.first[node[open_]]
        behind = np.flatnonzero(lattice.shares[arc] <= draw)
        while len(behind):
            arc[behind] += 1
            behind = behind[lattice.shares[arc[behind]] <= draw[behind]]
        node[open_] = lattice.sources[arc]
        places.append(node[open_] + base[open_])
        found.append(lattice.pieces[arc])
        open_ = open_[node[open_] > begin[open_]]
    place, piece = np.concatenate(places), np.concatenate(found)
    order = np.argsort(place)
    return np.split(piece[order].astype(np.int32), np.searchsorted(place[order], bounds[1:-1]))


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> bytes:
    """The text behind piece ids, without the space that encoding puts in front."""
    return b"".join(map(vocabulary.texts.__getitem__, ids.tolist()))[1:]


def encode(documents: DataFrame, model_file: str, temperature: float = TEMPERATURE) -> DataFrame:
    """``documents`` with ``pieces``, the ids of a sampled segmentation of ``text``, seeded by ``doc_id``.

    A null text has null pieces and an empty text a single space piece.  A column named
    ``pieces`` is replaced.  Rows that share an id and a text get the same pieces.
    """
    vocabulary = read_vocabulary(model_file, temperature)

    @F.pandas_udf("array<int>")
    def pieces(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, keys in batches:
            done, seeds = 0, keys.to_numpy()
            # A slice at a time, as piece ids take more room than the text.
            for part in words.slices(map(words.encode, texts), _SLICE_BYTES):
                ids = sample(part, seeds[done:done + len(part)], vocabulary)
                yield pd.Series([None if t is None else i for t, i in zip(texts.iloc[done:done + len(part)], ids, strict=True)], dtype=object)
                done += len(part)

    return documents.withColumn("pieces", pieces("text", F.xxhash64("doc_id")))


def decoded(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text behind ``pieces``; null for null pieces."""
    vocabulary = read_vocabulary(model_file)

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([None if ids is None else decode(ids, vocabulary).decode("utf-8", "surrogatepass") for ids in batch], dtype=object)

    return encoded.withColumn("decoded", texts("pieces"))

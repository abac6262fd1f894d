"""Find every fixed-length window of symbols that also occurs elsewhere, over all documents.

Symbols are bytes or words.  Each window is owned by its anchor: the position in it whose
short run of symbols has the smallest hash.  Equal windows have equal anchors, so only
stretches of text with equal anchors need comparing.

1. A scan emits a row of hashes for each anchor and the stretch of windows that it owns.
2. Stretches with equal hashes are copies, and stretches with an anchor of their own are
   unique.  Neither needs its text.
3. The rest, one of each content, is cut from the documents and brought together by
   anchor.  An index over these texts tells which windows are equal.  What it finds holds
   for each place with that content.
4. If over 1,000 different stretches share an anchor, their windows are split into parts
   by where the anchor lies in them.  Windows of one part share a longer run of symbols,
   which is then the key.  Splitting goes on until all groups are small or hold one window
   each, so no group is ever capped or gathered whole.  The documents are read for text
   once; later rounds cut it from the stretches of the round before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import words
from salesmart.llm.skew import join_per_key
from salesmart.session import ensure_checkpoint_dir, new_scratch_dir

GROUP_STRETCHES = 1000
PARTS = 8
INDEX_BYTES = 1 << 19
NO_ID = (1 << 63) - 1

_PLACE = "doc long, print long, start long, length int, anchor int, low int, high int, byte long, bytes int, source long"
_PLACES = [field.split()[0] for field in _PLACE.split(", ")]
_ROW = f"key long, content long, {_PLACE}"

Classes = Callable[[list[np.ndarray], int], np.ndarray]


@dataclass(frozen=True)
class Rule:
    """Windows of ``window`` symbols; anchors of ``gram`` symbols.

    ``symbols`` turns texts into one symbol array, the texts' bounds in it, and the byte
    at which each symbol starts and ends, with texts one byte apart.  ``classes``
    numbers the windows of some symbol arrays so that equal windows have equal numbers.
    With ``earlier``, only windows that also start in a document with a smaller id count.
    """

    window: int
    gram: int
    symbols: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    classes: Classes
    earlier: bool


def identified(documents: DataFrame) -> DataFrame:
    """``doc`` and ``print`` name a document; a null id counts as larger than all others."""
    return documents.select(F.struct("*").alias("document"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
                            F.xxhash64("text").alias("print"), "text")


def _range_hashes(sums: np.ndarray, inverse: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return words.mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def stretches(texts: list[bytes], rule: Rule) -> pd.DataFrame:
    """Anchors of all texts with the windows that each owns, as hashes and places."""
    symbols, bounds, begins, ends = rule.symbols(texts)
    grams, width = len(symbols) - rule.gram + 1, rule.window - rule.gram + 1
    count = grams - width + 1
    if count < 1:
        return pd.DataFrame()
    sums, inverse = words.prefix_sums(symbols)
    order = words.mix((sums[rule.gram:] - sums[:-rule.gram]) * inverse[:grams])
    # The leftmost smallest hash of each window, by way of running minima over blocks.
    order = (order & np.uint64(0xFFFFFFFF00000000)) | np.arange(grams, dtype=np.uint64)
    blocks = np.append(order, np.full(-grams % width, ~np.uint64(0))).reshape(-1, width)
    after = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1:width - 1 + count]
    before = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:count]
    anchor = (np.minimum(before, after) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    inside = np.zeros(count + 1, bool)
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        inside[begin:max(begin, end - rule.window + 1)] = True
    # Windows over the edge of a text are dropped, which may cut a run of windows.
    cuts = np.union1d(first, np.flatnonzero(np.diff(inside)) + 1)
    cuts = np.append(cuts[cuts < count], count)
    start, last = cuts[:-1][inside[cuts[:-1]]], cuts[1:][inside[cuts[:-1]]] - 1
    at, end = anchor[start], last + rule.window
    text = np.searchsorted(bounds, start, side="right") - 1
    first_byte = np.cumsum([0, *(len(t) + 1 for t in texts)])[text]
    return pd.DataFrame({
        "byte": begins[start] - first_byte, "bytes": (ends[end - 1] - begins[start]).astype(np.int32),
        "key": _range_hashes(sums, inverse, at, at + rule.gram).view(np.int64), "content": _range_hashes(sums, inverse, start, end).view(np.int64),
        "text": text, "start": start - bounds[text], "length": (end - start).astype(np.int32), "anchor": (at - start).astype(np.int32)})


def repeated_spans(documents: DataFrame, rule: Rule) -> DataFrame:
    """Covered stretches per document: ``doc``, ``print`` and the arrays ``starts`` and ``ends``, in symbols."""
    ensure_checkpoint_dir(documents.sparkSession)
    texts = identified(documents).select("doc", "print", F.lit(0).cast("long").alias("source"), "text")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done, parts = 0, []
            for part in words.slices(map(words.encode, batch["text"])):
                found = stretches(part, rule)
                if len(found):
                    parts.append(found.assign(row=done + found["text"]))
                done += len(part)
            if parts:
                found = pd.concat(parts, ignore_index=True)
                row = found["row"].to_numpy()
                yield found.drop(columns=["text", "row"]).assign(
                    doc=batch["doc"].to_numpy()[row], print=batch["print"].to_numpy()[row], low=0, high=rule.window - rule.gram + 1, source=0)

    spans, rows = [], _stored(texts.mapInPandas(scan, _ROW))
    while True:
        # Stored first, so that adaptive execution can broadcast the counts or split a hot anchor's rows.
        groups = _stored(rows.select("key", "content").distinct().groupBy("key").agg(F.count(F.lit(1)).alias("contents")).where("contents > 1"))
        # The last place within the first document: later places there, or in others without an id, are not whole repeats.
        within = F.max(F.struct(F.bitwise_not("doc"), "print", "start")) if rule.earlier else F.lit(None)
        contents = rows.groupBy("key", "content").agg(
            F.min(F.struct(*_PLACES)).alias("place"), F.max(F.struct("doc", "print", "start")).alias("last"), within.alias("within"))
        again = F.struct("place.print", "place.start") < F.struct("within.print", "within.start") if rule.earlier else F.lit(False)
        copied = F.struct("place.doc", "place.print", "place.start") < F.col("last")
        contents = contents.select("key", "content", "place", again.alias("again"), copied.alias("copied"))
        contents = _stored(contents.join(groups, "key", "left").where("contents > 1 or copied"))
        copies = join_per_key(rows, contents.where("copied").select("key", "content", F.col("place.doc").alias("first")), ["key", "content"], "print")
        copies = copies.where("doc > first") if rule.earlier else copies
        spans.append(copies.select("doc", "print", "start", (F.col("start") + F.col("length")).alias("end")))
        compared = contents.where("contents > 1").select("key", "content", "contents", "again", "place.*")
        large = F.col("contents") > GROUP_STRETCHES
        last_round = compared.where(large).isEmpty()
        if rule.earlier and not last_round:
            firsts = compared.where(large & F.col("again")).select("key", "content", "contents", "again", F.col("doc").alias("first"))
            others = join_per_key(rows, firsts, ["key", "content"], "print").where("doc = first").drop("first").distinct()
            compared = compared.where(~(large & F.col("again"))).unionByName(others)
        found = with_text(texts, compared, ["doc", "print", "source"])
        if not last_round:
            found = _stored(found)
        near = _compare(found.where(~large), rule)
        if rule.earlier:
            near = _stored(near)
            offsets = near.where("again").groupBy("key", "content", F.col("doc").alias("first")).agg(F.collect_set(F.struct("from", "to")).alias("offsets"))
            # Few stretches repeat within their first document: once stored, adaptive execution can broadcast them.
            others = rows.join(_stored(offsets), ["key", "content"]).where("doc = first").select("doc", "print", "start", F.explode("offsets").alias("o"))
            spans.append(others.select("doc", "print", (F.col("start") + F.col("o.from")).alias("start"), (F.col("start") + F.col("o.to")).alias("end")))
            near = near.where("not again")
        spans.append(near.select("doc", "print", (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end")))
        if last_round:
            break
        found = found.where(large)
        rows = _stored(_split(found, rule))
        texts = found.select("doc", "print", F.col("start").alias("source"), "text")
    found = spans[0]
    for more in spans[1:]:
        found = found.unionByName(more)
    return found.groupBy("doc", "print").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to shared storage as Parquet, which takes a fraction of a checkpoint's room."""
    path = new_scratch_dir(rows.sparkSession, "stretches")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_text(texts: DataFrame, wanted: DataFrame, keys: Sequence[str] = ("doc", "print")) -> DataFrame:
    """``wanted`` stretches with their ``text``, cut from the text that has the same ``keys``."""
    part = F.substring(F.col("whole").cast("binary"), F.col("byte").cast("int") + 1, F.col("bytes"))
    return wanted.join(texts.withColumnRenamed("text", "whole"), list(keys)).withColumn("text", part).drop("whole")


def _compare(found: DataFrame, rule: Rule) -> DataFrame:
    """Spans of windows that another stretch has too, ``from`` and ``to`` as symbols from the stretch's start."""
    tasks = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def spans(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["key", "doc", "print", "start"])  # repeated rows are one document
        symbols, bounds, _, _ = rule.symbols(group["text"].tolist())
        texts = np.split(symbols, bounds[1:-1])
        counts = np.array([len(t) - rule.window + 1 for t in texts])
        owner = np.repeat(np.arange(len(texts)), counts)
        _, which = np.unique(rule.classes(texts, rule.window), return_inverse=True)
        docs = group["doc"].to_numpy()[owner]
        if rule.earlier:
            lowest = np.full(which.max() + 1, NO_ID)
            np.minimum.at(lowest, which, docs)
            covered = lowest[which] < docs
        else:
            covered = np.bincount(which)[which] > 1
        edge = np.concatenate([[0], np.cumsum(counts)])
        inner = np.ones(len(covered) + 1, bool)
        inner[edge] = False
        start = np.flatnonzero(covered & ~(np.append(False, covered[:-1]) & inner[:-1]))
        last = np.flatnonzero(covered & ~(np.append(covered[1:], False) & inner[1:]))
        row = owner[start]
        return group[["key", "content", "again", "doc", "print", "start"]].iloc[row].assign(**{"from": start - edge[row], "to": last - edge[row] + rule.window})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Index whole groups together, about half a megabyte at a time; rows come sorted by key."""
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            while len(held):
                size = np.cumsum(held["text"].map(len).to_numpy())
                starts = np.flatnonzero(np.diff(held["key"].to_numpy()) != 0) + 1
                full = starts[size[starts - 1] >= INDEX_BYTES]
                if not len(full):
                    break
                yield spans(held.iloc[:full[0]])
                held = held.iloc[full[0]:].reset_index(drop=True)
        if len(held):
            yield spans(held)

    sorted_ = found.repartition(tasks, "key").sortWithinPartitions("key")
    return sorted_.mapInPandas(compare, "key long, content long, again boolean, doc long, print long, start long, from long, to long")


def _split(found: DataFrame, rule: Rule) -> DataFrame:
    """Parts of each stretch, by the anchor's distance from the window's start, with longer keys."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            texts = batch["text"].tolist()
            symbols, bounds, begins, stops = rule.symbols(texts)
            sums, inverse = words.prefix_sums(symbols)
            first_byte = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
            anchor, low, high = (batch[name].to_numpy().astype(np.int64) for name in ("anchor", "low", "high"))
            for part in range(PARTS):
                # Windows start `distance` before the anchor, for distances from near to far - 1.
                near, far = low + (high - low) * part // PARTS, low + (high - low) * (part + 1) // PARTS
                first, last = np.maximum(0, anchor - far + 1), np.minimum(np.diff(bounds) - rule.window, anchor - near)
                some = np.flatnonzero((first <= last) & (near < far))
                base, at, near, far, first, last = bounds[some], anchor[some], near[some], far[some], first[some], last[some]
                begin, end = base + first, base + last + rule.window
                byte = begins[begin]
                yield batch.iloc[some][["doc", "print"]].assign(
                    key=_range_hashes(sums, inverse, base + at - near, base + at - far + 1 + rule.window).view(np.int64),
                    content=_range_hashes(sums, inverse, begin, end).view(np.int64), source=batch["start"].to_numpy()[some],
                    start=batch["start"].to_numpy()[some] + first, length=end - begin, anchor=at - first, low=near, high=far,
                    byte=byte - first_byte[some], bytes=stops[end - 1] - byte)

    return found.mapInPandas(split, _ROW)


def covered(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """True for each symbol that a span covers."""
    steps = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(steps[:-1]) > 0

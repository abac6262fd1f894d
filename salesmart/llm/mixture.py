"""Mix sources to target weights and deal the mix over output shards.

Each source gets a target number of words.  The order of its documents' hashes is a random
permutation, cut into blocks of about equal size over all sources.  Whole passes over the
source's blocks come first, then as many leading blocks as reach the target; the last one
ends where the words come nearest to it.  A large document is a block of its own.  This
gives every source an exact quota of blocks.  A splitting tree halves the list of shards
again and again, and at each node draws from a multivariate hypergeometric distribution
how many blocks of each source go left.  The shards then draw that many blocks, no block
twice, and a document is taken as often as a block with it is drawn.  All of this follows
from a document's own hash and one row per source, so the documents themselves move only
once, to their shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import ensure_checkpoint_dir

WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MAX_PASSES = 2
SHARDS = 16
BLOCKS_PER_SHARD = 64
WORDS_PER_TASK = 1 << 22
SEED = 42

_WORD = r"[^\x20\x09-\x0D]++"
_LARGE = 100  # a document with over 1/100 of its source's words is drawn one by one
_SLOT_BITS = 12


def targets(sizes: list[int], weights: list[float]) -> list[float]:
    """Words per source: shares by weight of 150 % of all words, at most twice the source's own."""
    left, result = MIX_SHARE * sum(sizes), [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size]
    while open_:
        weight = sum(weights[i] for i in open_)
        above = [i for i in open_ if left * weights[i] / weight > MAX_PASSES * sizes[i]]
        for i in above or open_:
            result[i] = float(MAX_PASSES * sizes[i]) if above else left * weights[i] / weight
        if not above:
            break
        left -= sum(result[i] for i in above)
        open_ = [i for i in open_ if i not in set(above)]
    return result


def split_blocks(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (row) for each shard (column), by a tree of hypergeometric draws."""
    if shards == 1:
        return quotas[:, None]
    random, half = np.random.default_rng([seed, shards, int(quotas.sum())]), shards // 2
    left = random.multivariate_hypergeometric(quotas, round(int(quotas.sum()) * half / shards), method="marginals")
    return np.hstack([split_blocks(left, half, 2 * seed + 1), split_blocks(quotas - left, shards - half, 2 * seed + 2)])


def choose_large(sizes: list[int], wanted: float, source_size: int) -> list[int]:
    """Positions of large documents to draw so that the small ones can fill up what is left."""
    small = source_size - sum(sizes)
    chosen, total = [], 0
    for limit in (wanted * sum(sizes) / source_size, wanted):
        for i, size in enumerate(sizes):
            if i not in chosen and wanted - total > small * (limit == wanted) and total + size <= limit:
                chosen.append(i)
                total += size
    short = wanted - total - small
    rest = [i for i in range(len(sizes)) if i not in chosen]
    if short > 0 and rest and sizes[best := min(rest, key=lambda i: sizes[i])] < 2 * short:
        chosen.append(best)
    return chosen


def with_sizes(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """``documents`` with ``_size``, its number of words, and ``_hash``, its place in the drawing order."""
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    return documents.withColumns({"_size": size, "_hash": F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)})


def plan(sized: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """One row per source: sizes, target and all that decides how its documents are drawn.

    ``sized`` has ``source``, ``_size`` and ``_hash``.  The driver handles a row per
    source, at most 100 large documents of each, and 64 blocks per shard.
    """
    spark = sized.sparkSession
    totals = sized.groupBy("source").agg(F.sum("_size").alias("source_size")).orderBy(F.col("source").asc_nulls_last()).collect()
    names, sizes = [r.source for r in totals], [r.source_size for r in totals]
    wanted = targets(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))])
    rest = [target - size * int(target // size) if size else 0.0 for target, size in zip(wanted, sizes, strict=True)]

    known = spark.createDataFrame(list(zip(range(len(names)), names, sizes, strict=True)), "number int, name string, source_size long")
    rows = sized.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name"))).select("number", "_size", "_hash", (F.col("_size") * _LARGE > F.col("source_size")).alias("large"))
    large: dict[int, list] = {}
    for r in rows.where("large").orderBy("number", "_hash", "_size").collect():
        large.setdefault(r.number, []).append((r._hash, r._size))
    chosen = {k: [large[k][i] for i in choose_large([s for _, s in large[k]], rest[k], sizes[k])] for k in large}
    fill = [rest[k] - sum(s for _, s in chosen.get(k, [])) for k in range(len(names))]
    cuts = _cuts(rows.where("not large"), spark.createDataFrame(list(enumerate(fill)), "number int, fill double"))

    per_pass = [1 + int(size / max(sum(wanted), 1) * shards * BLOCKS_PER_SHARD) for size in sizes]
    passes = [int(target // size) if size else 0 for target, size in zip(wanted, sizes, strict=True)]
    leading = [passes[k] * per_pass[k] + (_block(cuts[k], per_pass[k]) + 1 if cuts.get(k, -1) >= 0 else 0) for k in range(len(names))]
    quotas = np.array([leading[k] + len(chosen.get(k, [])) for k in range(len(names))], np.int64)
    dealt = split_blocks(quotas, shards, seed) if len(names) else np.zeros((0, shards), np.int64)
    random = np.random.default_rng(seed)
    return spark.createDataFrame([
        (names[k], sizes[k], wanted[k], passes[k], cuts.get(k), [h for h, _ in chosen.get(k, [])], per_pass[k], leading[k],
         random.permutation(np.repeat(np.arange(shards), dealt[k])).tolist()) for k in range(len(names))],
        "_source string, source_size long, target double, _passes int, _cut long, _large array<long>, _per_pass int, _leading int, _blocks array<int>")


def _block(hash_, per_pass):
    """The block of a place in the hash order, for numbers and columns alike."""
    if isinstance(hash_, int):
        return (hash_ >> 32) * per_pass >> 31
    return F.shiftright(F.shiftright(hash_, 32) * per_pass, 31).cast("int")


def _cuts(rows: DataFrame, fill: DataFrame) -> dict[int, int]:
    """Per source, the last hash for which the words of all hashes up to it come nearest ``fill``.

    Sums over 4,096 slots of the hash order find the slot of the cut; only that slot's
    documents are then put in order.
    """
    rows = rows.withColumn("slot", F.shiftright("_hash", 63 - _SLOT_BITS))
    by_slot = Window.partitionBy("number").orderBy("slot")
    slots = rows.groupBy("number", "slot").agg(F.sum("_size").alias("words"))
    slots = slots.withColumn("before", F.sum("words").over(by_slot) - F.col("words")).join(F.broadcast(fill), "number")
    last = slots.where("before < fill").groupBy("number").agg(F.max(F.struct("slot", "before", "fill")).alias("s")).select("number", "s.*")
    by_hash = Window.partitionBy("number").orderBy("_hash")
    near = rows.join(F.broadcast(last), ["number", "slot"]).withColumn("sum", F.col("before") + F.sum("_size").over(by_hash))
    start = last.select("number", (F.shiftleft("slot", 63 - _SLOT_BITS) - 1).alias("_hash"), F.abs(F.col("fill") - F.col("before")).alias("off"))
    ends = near.select("number", "_hash", F.abs(F.col("fill") - F.col("sum")).alias("off")).unionByName(start)
    return {r.number: r.cut for r in ends.groupBy("number").agg(F.min_by("_hash", F.struct("off", "_hash")).alias("cut")).collect()}


def draw(sized: DataFrame, plan_: DataFrame) -> DataFrame:
    """``sized`` with ``source_size``, ``target``, ``taken`` (words, repeats counted) and ``shards``, one per copy drawn."""
    joined = sized.join(F.broadcast(plan_), F.col("source").eqNullSafe(F.col("_source")), "left")
    large = F.when(F.col("_size") * _LARGE > F.col("source_size"), F.array_position("_large", F.col("_hash")).cast("int"))
    block = _block(F.col("_hash"), F.col("_per_pass"))
    # The blocks that hold the document: one in each whole pass, then a leading block or one of its own.
    whole = F.transform(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1)), lambda number: F.when(number < F.col("_passes"), number * F.col("_per_pass") + block))
    last = F.when(large > 0, F.col("_leading") + large - 1).when(large.isNull() & (F.col("_hash") <= F.col("_cut")), F.col("_passes") * F.col("_per_pass") + block)
    blocks = F.when(F.col("_size") > 0, F.array_compact(F.concat(whole, F.array(last)))).otherwise(F.array().cast("array<int>"))
    shards = F.transform(blocks, lambda number: F.element_at("_blocks", number + 1))
    return joined.withColumn("shards", shards).withColumn("taken", F.col("_size") * F.size("shards"))


def draw_report(documents: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Per document: ``size``, its source's ``source_size`` and ``target``, words ``taken`` and the ``shards`` of its copies.

    A null text has size 0, and a document without words is never drawn.  Null is a
    source of its own, last in order.  Rows that share an id are drawn together.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sized = with_sizes(documents.select("doc_id", "text", "source"), seed).drop("text").checkpoint()
    return draw(sized, plan(sized, shards, seed)).select("doc_id", F.col("_size").alias("size"), "source_size", "target", "taken", "shards")


def mix(documents: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The mixed documents with their own columns, one row per copy, in random order within each shard.

    A shard's documents are dealt at random over as many neighbouring partitions as keep
    each at about ``WORDS_PER_TASK`` words, however large the mix is.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sized = with_sizes(documents.select("doc_id", "text", "source", F.struct("*").alias("_document")), seed).drop("text", "doc_id")
    rules = plan(sized.drop("_document").checkpoint(), shards, seed)
    words = rules.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    slices = 1 + int(words / (shards * WORDS_PER_TASK))
    copies = draw(sized, rules).select("_document", "_hash", F.posexplode("shards").alias("_copy", "_shard"))
    place = F.xxhash64("_hash", "_copy", F.lit(seed))
    part = F.col("_shard") * slices + F.pmod(place, F.lit(slices)).cast("int")
    dealt = copies.withColumn("_place", place).repartitionById(shards * slices, part).sortWithinPartitions("_place")
    return dealt.select("_document.*")

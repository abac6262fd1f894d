"""Remove lines that nearly repeat another line, by MinHash over character shingles.

Signatures of 40 minima form ten bands of four.  Lines that resemble each other at 0.8
share a band with a probability of 99.5 %.  Exact Jaccard similarity decides within a
band's bucket.  A task compares up to 64 lines at a time, and buckets that hold the same
lines count once.  A larger bucket is dealt into blocks; of lines found similar in a block
only one goes on to the next round, with new blocks.  Once a round removes less than half
of a bucket, each of its blocks meets every other.  Then all lines of a large bucket come
back, and those that no links join yet are compared.  So every two similar lines of a
bucket end in one group, and the many lines of a group cost no pairs among themselves.
Connected components of the links are groups of similar lines, and the first line of each
stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, compress, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import repeats, words
from salesmart.llm.components import components
from salesmart.llm.skew import join_per_key
from salesmart.session import ensure_checkpoint_dir, new_scratch_dir

SHINGLE_CHARS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 10, 4
BUCKET_LINES = 64
FEW_LINES = 8  # buckets of at most so many lines are compared together
LINKS_PER_BATCH = 100_000
SLICES_PER_BATCH = 16

_PLACE_BITS, _HASH_BITS = np.uint64(20), np.uint64(44)
_HASH_MASK = np.uint64((1 << 44) - 1)


def _characters(data: np.ndarray) -> np.ndarray:
    """The byte at which each character of UTF-8 starts, then the number of bytes."""
    return np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))


def _shingles(sums: np.ndarray, inverse: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """A hash for the shingle that starts at each character, as far as it is whole."""
    first, end = characters[:-SHINGLE_CHARS], characters[SHINGLE_CHARS:]
    return words.mix((sums[end] - sums[first]) * inverse[first])


def lines(texts: list[bytes]) -> pd.DataFrame:
    """Lines with a word: their text's index, number, place in bytes, hash and band keys.

    A line shorter than a shingle is a shingle of its own.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    end = np.flatnonzero(data == 10)
    start = np.append(0, end[:-1] + 1)
    text = np.searchsorted(bounds, start, side="right") - 1
    number = np.arange(len(start)) - np.searchsorted(start, bounds[:-1])[text]
    full = np.add.reduceat((data != 32) & ((data < 9) | (data > 13)), start, dtype=np.int64) > 0 if len(start) else np.zeros(0, bool)
    start, end, text, number = start[full], end[full], text[full], number[full]
    sums, inverse = words.prefix_sums(data)
    line = words.mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
    if not len(start):
        return pd.DataFrame()
    characters = _characters(data)
    first, last = np.searchsorted(characters, start), np.searchsorted(characters, end)
    long_ = last - first >= SHINGLE_CHARS
    bands = np.repeat(line[:, None], BANDS, axis=1)
    if long_.any():
        counts = (last - first)[long_] - SHINGLE_CHARS + 1
        edges = np.cumsum(counts) - counts
        shingles = _shingles(sums, inverse, characters).astype(np.uint32)[np.repeat(first[long_] - edges, counts) + np.arange(counts.sum())]
        odd = words.mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
        scrambled = np.empty_like(shingles)
        for k, factor in enumerate(odd):
            least = np.minimum.reduceat(np.multiply(shingles, factor, out=scrambled), edges)
            before = np.uint64(k // BAND_ROWS) if k % BAND_ROWS == 0 else bands[long_, k // BAND_ROWS]
            bands[long_, k // BAND_ROWS] = words.mix(before * np.uint64(3) + least.astype(np.uint64) + np.uint64(1))
    return pd.DataFrame({"text": text, "number": number.astype(np.int32), "byte": start - bounds[text], "bytes": (end - start).astype(np.int32),
                         "line": line.view(np.int64), "bands": list(bands.view(np.int64))})


def links_within(texts: list[bytes]) -> list[tuple[int, int]]:
    """Links between positions in ``texts`` that join all similar ones, without needless links."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    characters = _characters(data)
    bounds = np.searchsorted(characters, np.cumsum([0, *map(len, texts)]))
    shingles = _shingles(*words.prefix_sums(data), characters)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))[:len(shingles)]
    whole = bounds[text + 1] - np.arange(len(shingles)) >= SHINGLE_CHARS
    _, number = np.unique(shingles[whole], return_inverse=True)
    kinds = int(number.max()) + 1
    text, number = np.divmod(np.unique(text[whole] * kinds + number), kinds)
    sizes = np.bincount(text)
    edges = np.append(0, np.cumsum(sizes))
    group, links = np.arange(len(texts)), []
    for k in range(len(texts) - 1):
        if (group[k + 1:] == group[k]).all():
            continue
        own = np.zeros(kinds, bool)
        own[number[edges[k]:edges[k + 1]]] = True
        common = np.add.reduceat(own[number], edges[:-1], dtype=np.int64)
        for other in np.flatnonzero(common >= SIMILARITY * (sizes + sizes[k] - common)).tolist():
            if group[other] != group[k]:
                links.append((k, other))
                group[group == group[other]] = group[k]
    return links


def similar_pairs(texts: list[bytes], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether the texts at the positions ``first`` and ``second`` are similar, for all pairs at once.

    A number holds the text or pair in its upper 20 bits and a shingle's hash below.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    characters = _characters(data)
    counts = np.diff(np.searchsorted(characters, np.cumsum([0, *map(len, texts)])))
    shingles = _shingles(*words.prefix_sums(data), characters) >> _PLACE_BITS
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    whole = np.flatnonzero(text[:len(shingles)] == text[SHINGLE_CHARS - 1:][:len(shingles)])
    own = np.sort((text[whole] << _HASH_BITS) | shingles[whole])
    own = own[np.append(True, own[1:] != own[:-1])]
    sizes = np.bincount((own >> _HASH_BITS).astype(np.int64), minlength=len(texts))
    edges = np.cumsum(sizes) - sizes
    alike = np.minimum(sizes[first], sizes[second]) >= SIMILARITY * np.maximum(sizes[first], sizes[second])
    close = np.flatnonzero(alike)
    member = np.concatenate([first[close], second[close]])
    pair = np.tile(np.arange(len(close), dtype=np.uint64), 2)
    length = sizes[member]
    pick = np.repeat(edges[member] - (np.cumsum(length) - length), length) + np.arange(length.sum())
    both = np.sort((own[pick] & _HASH_MASK) | (np.repeat(pair, length) << _HASH_BITS))
    twice = both[1:][both[1:] == both[:-1]] >> _HASH_BITS
    common = np.bincount(twice.astype(np.int64), minlength=len(close))
    alike[close] = common >= SIMILARITY * (sizes[first[close]] + sizes[second[close]] - common)
    return alike


def _links_in_buckets(rows: DataFrame, contents: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` within each ``bucket`` of at most about 64 rows (``bucket``, ``line``)."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["bucket"], batch["line"], batch["text"], strict=True))
        found, held, pairs, size = [], [], [], 0

        def compared() -> list[tuple[int, int, int]]:
            first, second = np.array(pairs, np.int64).reshape(-1, 2).T
            alike = similar_pairs([row[2] for row in held], first, second) if pairs else []
            return [(held[a][0], held[a][1], held[b][1]) for a, b in compress(pairs, alike)]

        for name, bucket in groupby(rows, key=itemgetter(0)):
            members = list(bucket)
            if len(members) > FEW_LINES:
                found += [(name, members[a][1], members[b][1]) for a, b in links_within([row[2] for row in members])]
            else:
                pairs += combinations(range(len(held), len(held) + len(members)), 2)
                held += members
                size += sum(len(row[2]) for row in members)
            if size >= words.SLICE_BYTES:
                found += compared()
                held, pairs, size = [], [], 0
            if len(found) >= LINKS_PER_BATCH:
                yield pd.DataFrame(found, columns=["bucket", "a", "b"])
                found = []
        yield pd.DataFrame(found + compared(), columns=["bucket", "a", "b"], dtype=np.int64)

    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Once stored, few rows can be broadcast, and the texts move only to their buckets.
    filled = _stored(rows).join(contents, "line").repartition(tasks, "bucket").sortWithinPartitions("bucket")
    return filled.mapInPandas(compare, "bucket long, a long, b long")


def _block_pairs(members: DataFrame) -> DataFrame:
    """Rows (``bucket``, ``line``) that bring together every two lines of each key, 64 at a time."""
    blocks = F.ceil(F.col("count") / (BUCKET_LINES // 2)).cast("int")
    placed = members.select("key", "line", blocks.alias("blocks"), F.pmod(F.xxhash64("line"), blocks).alias("block"))
    other = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return other.select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("bucket"), "line")


def _group_pairs(members: DataFrame) -> DataFrame:
    """Rows (``bucket``, ``line``) that bring together every two lines of a key with different components.

    A component that fills half a bucket has blocks of its own, which do not meet each
    other.  The lines of smaller ones share blocks, under the number 0.
    """
    half = BUCKET_LINES // 2
    sizes = members.groupBy("key", "component").agg(F.when(F.count(F.lit(1)) > half, F.col("component")).otherwise(F.lit(0)).alias("own"))
    placed = join_per_key(members, sizes, ["key", "component"], "line").select("key", "line", "own")
    pools = placed.groupBy("key", "own").agg(F.ceil(F.count(F.lit(1)) / half).cast("int").alias("blocks"))
    pools = pools.groupBy("key").agg(F.collect_list(F.struct("own", "blocks")).alias("pools")).where("size(pools) > 1 or pools[0].own = 0")
    met = join_per_key(placed, pools, ["key"], "line").withColumn("blocks", F.expr("filter(pools, p -> p.own = own)[0].blocks"))
    met = met.select("key", "line", "own", F.xxhash64("own", F.pmod(F.xxhash64("line"), "blocks").cast("int")).alias("block"), F.explode("pools").alias("pool"))
    met = met.where("own = 0 or own != pool.own").select("key", "line", "block", "pool.own", F.explode(F.sequence(F.lit(0), F.col("pool.blocks") - 1)).alias("number"))
    other = F.xxhash64("own", "number")
    return met.select(F.xxhash64("key", F.least("block", other), F.greatest("block", other)).alias("bucket"), "line")


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to shared storage, which tells Spark their size: joins with few rows then need no shuffle."""
    path = new_scratch_dir(rows.sparkSession, "lines")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def similar_lines(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Groups of distinct lines that resemble each other, as ``node``, the line's hash, and ``component``."""
    banded = found.where(F.col("bytes") >= SHINGLE_CHARS).select("line", F.explode("bands").alias("key"))
    shared = _stored(banded.groupBy("key").agg(F.min("line").alias("least"), F.max("line").alias("most")).where("least < most").select("key"))
    banded = banded.join(shared, "key", "left_semi").distinct().checkpoint()
    members = join_per_key(banded, banded.groupBy("key").count(), ["key"], "line").checkpoint()
    place = F.struct("doc", "print", "byte", "bytes")
    wanted = found.join(_stored(members.select("line").distinct()), "line", "left_semi").groupBy("line").agg(F.min(place).alias("place"))
    wanted = _stored(wanted.select("line", "place.*"))
    contents = _stored(repeats.with_text(texts, wanted).select("line", "text"))
    if contents.count() > wanted.count():  # a document is there more than once
        contents = _stored(contents.dropDuplicates(["line"]))

    small = members.where(F.col("count") <= BUCKET_LINES).groupBy("key").agg(F.sort_array(F.collect_list("line")).alias("lines"))
    small = small.select("lines").distinct().select(F.xxhash64("lines").alias("bucket"), F.explode("lines").alias("line"))
    links = [_links_in_buckets(small, contents)]
    members = large = members.where(F.col("count") > BUCKET_LINES)
    while not members.isEmpty():
        block = F.pmod(F.xxhash64("line", F.lit(len(links))), F.ceil(F.col("count") / BUCKET_LINES))
        dealt = members.withColumn("bucket", F.xxhash64("key", block))
        near = _links_in_buckets(dealt.select("bucket", "line"), contents).checkpoint()
        left = dealt.join(near.select("bucket", F.col("b").alias("line")).distinct(), ["bucket", "line"], "left_anti").select("key", "line", F.col("count").alias("before"))
        left = join_per_key(left, left.groupBy("key").count().where("count > 1"), ["key"], "line").checkpoint()
        last = (F.col("count") <= BUCKET_LINES) | (2 * F.col("count") > F.col("before"))
        links += [near, _links_in_buckets(_block_pairs(left.where(last)), contents)]
        members = left.where(~last).drop("before")
    groups = components(reduce(DataFrame.unionByName, links).select("a", "b"))
    if large.isEmpty():
        return groups
    groups = groups.checkpoint()
    grouped = large.join(groups.withColumnRenamed("node", "line"), "line", "left").select("key", "line", F.coalesce("component", "line").alias("component"))
    more = _links_in_buckets(_group_pairs(grouped.checkpoint()), contents).select("a", "b")
    return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))


def remove_similar_lines(documents: DataFrame) -> DataFrame:
    """``documents`` in a struct ``document``, with the text left and how many lines were removed.

    Of lines that equal or resemble each other, the first by document id and position
    stays.  Lines without a word always stay.  Returns ``kept``, ``n_lines`` and
    ``n_removed``.  A null text counts as empty, and a null id as the largest.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = repeats.identified(documents).select("doc", "print", "text")

    def placed(batch: pd.DataFrame, parts: list[pd.DataFrame]) -> pd.DataFrame:
        found = pd.concat(parts, ignore_index=True)
        row = found["row"].to_numpy()
        return found.drop(columns=["text", "row"]).assign(doc=batch["doc"].to_numpy()[row], print=batch["print"].to_numpy()[row])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done, parts = 0, []
            for part in words.slices(map(words.encode, batch["text"])):
                found = lines(part)
                if len(found):
                    parts.append(found.assign(row=done + found["text"]))
                done += len(part)
                if len(parts) == SLICES_PER_BATCH:
                    yield placed(batch, parts)
                    parts = []
            if parts:
                yield placed(batch, parts)

    found = _stored(texts.mapInPandas(scan, "doc long, print long, number int, byte long, bytes int, line long, bands array<long>"))
    groups = similar_lines(found, texts)
    place = F.struct("doc", "print", "number")
    firsts = found.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last")).join(groups.withColumnRenamed("node", "line"), "line", "left")
    firsts = firsts.where("component is not null or first < last").withColumn("component", F.coalesce("component", "line")).checkpoint()
    kept = firsts.groupBy("component").agg(F.min("first").alias("stays"))
    removable = join_per_key(firsts.select("line", "component"), kept, ["component"], "line").select("line", "stays").checkpoint()
    gone = join_per_key(found.select("doc", "print", "number", "line"), removable, ["line"], "print").where(place != F.col("stays"))
    by_document = _stored(gone.groupBy("doc", "print").agg(F.collect_set("number").alias("numbers")))

    @F.pandas_udf("kept string, n_lines long, n_removed long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for all_, numbers in batches:
            rows = []
            for text, out in zip(all_, numbers, strict=True):
                parts = (text or "").split("\n")
                drop = set() if out is None else set(out.tolist())
                rows.append(("\n".join([p for i, p in enumerate(parts) if i not in drop]) if drop else text or "", len(parts), len(drop)))
            yield pd.DataFrame(rows, columns=["kept", "n_lines", "n_removed"])

    joined = repeats.identified(documents).join(by_document, ["doc", "print"], "left")
    return joined.select("document", cut("text", "numbers").alias("cut")).select("document", "cut.*")

"""Find phrases whose words occur together far more often than apart.

Every position of a text gives one record: the phrase of up to four words that starts
there.  Sorted, these records are a stream in which equal beginnings lie together, so one
pass adds up all phrases of one to four words.  Phrases that are frequent enough are kept
as count streams.  Sorted by their first words they are merged with the counts of these,
and sorted by their last words with the counts of those.  Phrases one word longer give
the extension counts in the same way.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm import words
from salesmart.llm.skew import join_per_key
from salesmart.session import new_scratch_dir

MAX_WORDS = 4
MIN_COUNT = 30
SCORE_SCALE = 2_000_000
MAX_EXTENSION_PERCENT = 80
TOP = 2000

_SLICE_BYTES = 1 << 20
_SAMPLED = 10
_SEED = 7
_FOUND = "phrase binary, count long, part int"
_TO_BREAK = bytes.maketrans(b".,;:!?\x0b\x0c\x0d\t", b"\n\n\n\n\n\n\n\n\n ")
_CONTROL = re.compile(rb"[\x00-\x08\x0e-\x1f]")


def tokens(texts: list[bytes]) -> list[bytes]:
    """Words of all texts in lower case, with an exclamation mark wherever a piece of text ends.

    No word holds a full stop, so one followed by a letter stands for a control character.
    All bytes of a word are then above the space between words and the exclamation mark.
    """
    data = b"\n".join([*texts, b""]).lower().translate(_TO_BREAK)
    data = _CONTROL.sub(lambda found: bytes([46, 64 + found[0][0]]), data)
    return data.replace(b"\n", b" ! ").split()


def restored(phrase: F.Column) -> F.Column:
    """The phrase with its control characters."""
    for code in [*range(9), *range(14, 32)]:
        phrase = F.replace(phrase, F.lit("." + chr(64 + code)), F.lit(chr(code)))
    return phrase


def windows(texts: list[bytes], mark: bytes = b"") -> tuple[list[bytes], np.ndarray]:
    """The different phrases of up to four words that start at some word, in order, and their counts.

    ``mark`` is added to the first word of each.
    """
    found = np.array([b"!", *tokens(texts)], dtype=object)
    codes, names = pd.factorize(found, sort=True)
    codes = np.append(codes, np.zeros(MAX_WORDS, codes.dtype))
    size = len(found)
    columns = [codes[:size]]
    for ahead in range(1, MAX_WORDS):
        columns.append(np.where(columns[-1] == 0, 0, codes[ahead:ahead + size]))
    high, low = ((columns[i] << 32) | columns[i + 1] for i in (0, 2))
    start = np.flatnonzero(columns[0])
    order = start[np.lexsort((low[start], high[start]))]
    first = np.flatnonzero(np.append(True, (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0))[:len(order)])
    counts = np.diff(np.append(first, len(order)))
    chosen = order[first]
    lengths = np.sum([c[chosen] != 0 for c in columns], axis=0)
    marked = np.array([name + mark for name in names], dtype=object)
    rows = zip(marked[columns[0][chosen]], *(names[c[chosen]] for c in columns[1:]), lengths, strict=True)
    return [b" ".join(row[:row[-1]]) for row in rows], counts


def phrase_counts(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of all phrases found ``min_count`` times or more.

    The empty phrase counts all words.  Needs the columns ``lang`` and ``text``.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds: list[bytes] = []

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                mark = b"\x01" + lang.encode().hex().encode()
                for part in words.slices(map(words.encode, texts), _SLICE_BYTES):
                    found, counts = windows(part, mark)
                    found, counts = [mark, *found], np.append(counts.sum(), counts)
                    part_ends = [bisect_left(found, bound) for bound in bounds]
                    yield pd.DataFrame({"phrase": found, "count": counts, "part": np.searchsorted(part_ends, np.arange(len(found)), side="right")})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over equal beginnings in each batch.  A sum at a batch's edge may go on in the next one."""
        for batch in batches:
            if not batch.num_rows:
                continue
            counts = batch["count"].to_numpy()
            for length in range(1, MAX_WORDS + 1):
                key = batch[f"first{length}"]
                change = pc.not_equal(key.slice(1), key.slice(0, len(key) - 1)).to_numpy(zero_copy_only=False)
                start = np.append(0, np.flatnonzero(change) + 1)
                sums = np.add.reduceat(counts, start)
                kept = sums >= min_count
                kept[[0, -1]] = True
                phrases = key.take(pa.array(start[kept]))
                # A shorter phrase at the end of a piece of text belongs to the sums of its own length.
                whole = pc.equal(pc.count_substring(phrases, " "), length - 1)
                yield pa.RecordBatch.from_arrays([phrases, pa.array(sums[kept])], ["phrase", "count"]).filter(whole)

    # A mark with the language follows the first word, so that one short text is all there is to sort.
    rows = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    def some_phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in scan(batches):
            yield found[["phrase"]].iloc[::_SAMPLED]

    # Some phrases of about ten documents for each partition tell where to cut the stream.
    few = rows.sample(min(1.0, _SAMPLED * parts / max(1, rows.count())), _SEED).mapInPandas(some_phrases, "phrase binary")
    some = sorted(bytes(r.phrase) for r in few.collect())
    bounds = [some[len(some) * i // parts] for i in range(1, parts)] if some else []
    found = rows.mapInPandas(scan, _FOUND).withColumn("phrase", F.col("phrase").cast("string"))
    stream = found.repartitionById(parts, "part").sortWithinPartitions("phrase")
    beginnings = [F.substring_index("phrase", " ", n).alias(f"first{n}") for n in range(1, MAX_WORDS)]
    sums = stream.select("count", *beginnings, F.col("phrase").alias(f"first{MAX_WORDS}")).mapInArrow(add_up, "phrase string, count long")
    counts = sums.groupBy("phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= min_count)
    mark = "\x01([0-9A-Fa-f]*)"
    lang = F.decode(F.unhex(F.regexp_extract("phrase", mark, 1)), "UTF-8")
    return counts.select(lang.alias("lang"), F.regexp_replace("phrase", mark, "").alias("phrase"), "count")


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words in each language, with their scores.

    A phrase's score compares its count ``a`` with the counts ``l`` and ``r`` of its two
    parts at the cut that scores lowest.  A phrase is left out if a longer one that holds
    it occurs at least 80 % as often.  ``n`` counts all words of the language.  A null
    text has no words, and documents without a language share ``und``.  Repeated rows
    count each time.  Punctuation and line ends separate phrases.
    """
    spark = documents.sparkSession
    path = new_scratch_dir(spark, "phrases")
    phrase_counts(documents, min_count).write.parquet(path)
    counts = spark.read.parquet(path)

    size = F.regexp_count("phrase", F.lit(" ")) + 1
    phrases = counts.where("phrase != ''").withColumn("size", size)
    candidates = phrases.where("size > 1").withColumnRenamed("count", "a")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).selectExpr(
        "*", "substring_index(phrase, ' ', k) as first", "substring_index(phrase, ' ', k - size) as last")
    for part, count in (("first", "l"), ("last", "r")):
        known = phrases.select("lang", F.col("phrase").alias(part), F.col("count").alias(count)).hint("merge")
        cuts = join_per_key(cuts, known, ["lang", part], "phrase")
    score = F.expr(f"cast(cast({SCORE_SCALE} as decimal(10,0)) * cast(a as decimal(20,0)) div (l + r) as long)")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))

    inner = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    longer = candidates.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = lowest.join(longer.hint("merge"), ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("cut.a") * MAX_EXTENSION_PERCENT, F.lit(True)))

    named = kept.select("lang", restored(F.col("phrase")).alias("phrase"), "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

"""Document quality: plain text rules and a log-likelihood ratio of hashed n-grams.

Two multinomials over hashed words and word pairs are fitted: one to trusted documents,
one to the whole corpus.  A document's score is the mean log ratio of the two over its
n-grams, so it does not depend on length.  Junk consists of n-grams that trusted text
rarely has and scores low.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm import words
from salesmart.llm.vectors import summed
from salesmart.session import ensure_checkpoint_dir

BUCKETS = 1 << 16
TRUSTED_REJECTS = 0.005
RANK_ACCURACY = 100_000  # a sketch finds a rank's surroundings to this part of all values

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

_STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def ngrams(found: words.Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every word and every pair of neighbouring words."""
    same = found.texts[1:] == found.texts[:-1]
    pairs = words.mix(hashes[:-1] * np.uint64(3) + hashes[1:])[same]
    return (np.concatenate([hashes, pairs]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([found.texts, found.texts[1:][same]])


def text_stats(texts: list[bytes], found: words.Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Counts per text, by the names that ``assess`` documents."""
    count = len(texts)
    data = found.data
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts = found.bounds[:-1]
    letters = np.add.reduceat(~blank & ((data & 0xC0) != 0x80), starts, dtype=np.int64)
    symbols = np.add.reduceat(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), starts, dtype=np.int64)
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
    repeated = np.zeros(len(hashes), bool)
    if len(hashes) > 2:
        whole = np.flatnonzero(found.texts[2:] == found.texts[:-2])
        windows = words.mix(words.mix(hashes[:-2] * np.uint64(3) + hashes[1:-1]) * np.uint64(3) + hashes[2:])
        windows = words.mix(windows + found.texts[2:].astype(np.uint64))[whole]
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        twice = whole[times[which] > 1]
        for step in range(3):
            repeated[twice + step] = True
    return {"n_words": np.bincount(found.texts, minlength=count), "word_chars": letters, "n_symbols": symbols,
            "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
            "n_repeat_words": np.bincount(found.texts[repeated], minlength=count)}


def log_ratios(documents: DataFrame, trusted: DataFrame) -> np.ndarray | None:
    """Log ratios of trusted to corpus probability per bucket; None without trusted documents.

    ``trusted`` has ``doc_id`` and ``half``, 0 or 1.  The first row of the result is fitted
    to half 0 alone, the second to half 1, and the third to both.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((3, BUCKETS), np.int64)
        for batch in batches:
            halves = batch["half"].to_numpy()
            done = 0
            for part in words.slices(map(words.encode, batch["text"])):
                found = words.scan(part)
                buckets, texts = ngrams(found, found.hashes())
                half = halves[done + texts]
                for k in range(3):
                    totals[k] += np.bincount(buckets[half == k], minlength=BUCKETS)
                done += len(part)
        yield pd.DataFrame({"vector": [totals.tobytes()]})

    # Always a shuffle: the ids of trusted documents grow with the corpus and may not fit a task.
    flagged = documents.select("doc_id", "text").join(trusted.hint("shuffle_hash"), "doc_id", "left")
    vectors = flagged.select("text", F.coalesce("half", F.lit(2)).alias("half")).mapInPandas(count, "vector binary")
    total = summed(vectors, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if total is None or not total[:2 * BUCKETS].any():
        return None
    first, second, others = total.reshape(3, BUCKETS)
    corpus, target = first + second + others, np.stack([first, second, first + second])
    share = (corpus + 1) / (corpus.sum() + BUCKETS)
    # The corpus serves as prior, so a bucket without evidence has a ratio near one.
    return np.log((target + BUCKETS * share) / (target.sum(axis=1, keepdims=True) + BUCKETS)) - np.log(share)


def mean_ratios(texts: np.ndarray, ratios: np.ndarray, count: int) -> np.ndarray:
    """Mean ratio of the n-grams of each of ``count`` texts, 0 without n-grams."""
    return np.bincount(texts, ratios, minlength=count) / np.maximum(np.bincount(texts, minlength=count), 1)


@dataclass
class Model:
    """Log ratios by bucket and the score below which a document is rejected; None if no document is trusted."""

    ratios: np.ndarray | None
    threshold: float | None


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit the ratio and its threshold.

    ``labels`` has ``doc_id`` and ``quality``; documents of quality 1 are trusted.  All of
    them fit the ratio, and corpus counts cover all documents.  For the threshold, each
    trusted document with enough words is scored by a ratio fitted to the half of them
    that it is not in; 0.5 % of these scores fall below it.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    half = F.pmod(F.xxhash64("doc_id", F.lit("trusted")), F.lit(2)).cast("int")
    trusted = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct().withColumn("half", half)
    ratios = log_ratios(documents, trusted)
    if ratios is None:
        return Model(None, None)

    @F.pandas_udf("by_first double, by_second double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [np.empty((0, 2))]
            for part in words.slices(map(words.encode, batch)):
                found = words.scan(part)
                buckets, texts = ngrams(found, found.hashes())
                both = np.stack([mean_ratios(texts, ratios[k, buckets], len(part)) for k in range(2)], axis=1)
                both[np.bincount(found.texts, minlength=len(part)) < MIN_WORDS] = np.nan
                scores.append(both)
            yield pd.DataFrame(np.concatenate(scores), columns=["by_first", "by_second"])

    # All documents are scored where they are, so that only their scores meet the labels.
    scored = documents.select("doc_id", score("text").alias("s")).select("doc_id", "s.*")
    scores = scored.join(trusted, "doc_id").select(F.when(F.col("half") == 0, F.col("by_second")).otherwise(F.col("by_first")).alias("score"))
    return Model(ratios[2], value_at(scores.checkpoint().dropna(), TRUSTED_REJECTS))


def value_at(scores: DataFrame, share: float) -> float | None:
    """The smallest ``score`` that at least ``share`` of all rows do not exceed; None without rows.

    A sketch names two values around it, and only the values between them are put in order.
    """
    around = [max(share - 2 / RANK_ACCURACY, 0.0), min(share + 2 / RANK_ACCURACY, 1.0)]
    total, ends = scores.agg(F.count("score"), F.percentile_approx("score", around, F.lit(RANK_ACCURACY))).first()
    if not total:
        return None
    rank = math.ceil(share * total) - scores.where(F.col("score") < ends[0]).count()
    for value, count in scores.where(F.col("score").between(*ends)).groupBy("score").count().orderBy("score").collect():
        rank -= count
        if rank <= 0:
            break
    return value


def measured(text: str, ratios: np.ndarray | None) -> Column:
    """Counts and score of the text column, as a struct."""
    @F.pandas_udf(", ".join([*(f"{name} long" for name in _STATS), "score double"]))
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            stats = [pd.DataFrame(columns=[*_STATS, "score"])]
            for part in words.slices(map(words.encode, batch)):
                found = words.scan(part)
                hashes = found.hashes()
                stats.append(pd.DataFrame(text_stats(part, found, hashes)).assign(score=np.nan))
                buckets, texts = ngrams(found, hashes)
                if ratios is not None:
                    stats[-1]["score"] = mean_ratios(texts, ratios[buckets], len(part))
            yield pd.concat(stats[1:] or stats, ignore_index=True)

    return measure(text)


def assess(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` in a struct ``document``, with counts, score and verdict.

    The columns are ``n_words``; ``word_chars``, code points in words; ``n_symbols``,
    characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier
    one; ``n_repeat_words``, words in three-word windows that occur twice or more;
    ``score``; ``base_failed``, under 50 words or over half of them repeated; and
    ``kept``.  A null or blank text has zero counts and fails.  Without trusted documents
    only the plain rules decide.
    """
    rows = documents.select(F.struct("*").alias("document"), measured("text", model.ratios).alias("m")).select("document", "m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    likely = F.lit(True) if model.threshold is None else F.col("score") >= model.threshold
    return rows.withColumns({"base_failed": failed, "kept": ~failed & likely})

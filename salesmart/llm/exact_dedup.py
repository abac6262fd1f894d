"""Exact duplicates by recipes of content-defined chunks, with built-in functions only.

A text is cut where its own content says so, and its recipe is the ordered list of its
chunks' identifiers.  A chunk's identifier is a 64-bit fingerprint.  The distinct chunks
of all documents verify it: no fingerprint may stand for two SHA-256 digests.  If one
does, the digests themselves are the identifiers.  Equal texts then have equal lists.
Texts are read once and never shuffled; about 4 % of their size is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.skew import join_per_key
from salesmart.session import ensure_checkpoint_dir

# From 1,024 characters on, a chunk ends before the next white space followed by a, b or c; at 8,192 it ends anyway.
CHUNK = r"(?s).{1024,8191}?(?=\s[abc])|.{8192}|.+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; a null text becomes empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.char_length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def chunks(text: Column) -> Column:
    """The text's chunks in order; joined, they give the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def exact_duplicates(documents: DataFrame, fingerprint: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """For every row, the document that stays of those with an equal text.

    Texts are equal when identical after lower-casing A to Z; null counts as empty.
    Returns ``doc_id``, ``keep_id`` (largest id of the group), ``group_size``, ``kept``
    and ``text_sha256`` of the lower-cased text.  Rows that share an id and a text are
    one document, and all say ``kept``.  A null id stays only if its whole group has null ids.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select("doc_id", lower_ascii(F.col("text")).alias("text"))
    recipes = texts.select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.transform(chunks(F.col("text")), lambda c: F.struct(fingerprint(c).alias("print"), F.unhex(F.sha2(c, 256)).alias("digest"))).alias("chunks"),
    ).checkpoint()
    known = recipes.select(F.explode("chunks").alias("chunk")).select("chunk.*").distinct()
    ambiguous = known.groupBy("print").count().where("count > 1")
    identifier = "print" if ambiguous.isEmpty() else "digest"
    lists = recipes.select("doc_id", "text_sha256", F.col(f"chunks.{identifier}").alias("recipe"))
    groups = lists.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return join_per_key(lists, groups, ["recipe"], "doc_id").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")

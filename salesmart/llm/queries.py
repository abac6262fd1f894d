"""Training-data jobs over a folder of tables: each takes (spark, source_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import collocations, exact_dedup, language_model, line_dedup, mixture, pages, passage_dedup, pieces, quality, simhash, suffix_dedup, warc
from salesmart.session import new_scratch_dir


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which one of each group stays."""
    return exact_dedup.exact_duplicates(_table(spark, source_dir, "documents"))


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text counts, quality score and verdict for every document."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    judged = quality.assess(documents, quality.fit(documents, _table(spark, source_dir, "labels")))
    return judged.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixture.draw_report(_table(spark, source_dir, "documents"))


def sampled_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """A sampled segmentation of every document, with a check that decoding restores its text."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode(documents, piece_model())
    restored = F.coalesce("text", F.lit("")) == F.coalesce("decoded", F.lit(""))
    return pieces.decoded(encoded, piece_model()).select("doc_id", "pieces", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"), restored.alias("restored"))


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC packages and read every record back."""
    packages = warc.write_archives(_table(spark, source_dir, "pages"), new_scratch_dir(spark, "packages"))
    page = r"<urn:page:(-?\d+)>"
    return warc.read_archives(packages).select(
        F.regexp_extract("record_id", page, 1).try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.regexp_extract("refers_to", page, 1).try_cast("long").alias("refers_to"), "url")


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats a 400-byte string, and what is left."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeated_strings(documents).select(
        "document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document repeat a passage of an earlier one, and what is left."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    return passage_dedup.remove_repeated_passages(documents).select(
        "document.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def similar_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines of every document nearly repeat another line, and what is left."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_similar_lines(documents).select(
        "document.doc_id", "n_lines", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    return language_model.score_documents(documents, "crc32(cast(cast(doc_id as string) as binary)) % 7 = 2")


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each language's phrases whose words occur together far more often than apart."""
    return collocations.collocations(_table(spark, source_dir, "documents").select("lang", "text"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page, without what the site puts around it."""
    return pages.main_text(_table(spark, source_dir, "pages").select("page_id", "url", "html")).select(
        "page.page_id", "page.url", "text", "n_chars", "n_shared")

"""From raw documents to a mixed, de-duplicated and encoded training corpus.

Every stage takes the session, the documents that the stage before it kept, and the
folder of source tables.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import exact_dedup, mixture, pieces, quality, simhash
from salesmart.llm.queries import piece_model
from salesmart.session import new_scratch_dir


# Rows that a Python worker gets at once.  Texts may be long, and the buffers of large
# batches stay allocated from one stage to the next.
BATCH_ROWS = 250


def _in_small_batches(spark: SparkSession) -> None:
    """Limit the batches of this session's Python stages to ``BATCH_ROWS`` rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def keep_good(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the text rules and read like trusted ones."""
    _in_small_batches(spark)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return quality.assess(documents, quality.fit(documents, labels)).where("kept").select("document.*")


def keep_distinct(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text; rows that repeat both id and text count as one."""
    kept = exact_dedup.exact_duplicates(documents).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha")).distinct()
    rows = documents.select(F.struct("*").alias("_row"), "doc_id", F.sha2(exact_dedup.lower_ascii(F.col("text")), 256).alias("_sha256"))
    found = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_sha256") == F.col("_sha")))
    return found.dropDuplicates(["doc_id", "_sha256"]).select("_row.*")


def keep_one_of_similar(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """The document that names each near-duplicate component; documents without an id all stay."""
    _in_small_batches(spark)
    found = simhash.near_duplicates(documents, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_id")).distinct()
    rows = documents.select(F.struct("*").alias("_row"), "doc_id")
    return rows.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi").select("_row.*")


def mix_sources(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Documents drawn to the sources' target sizes, a row for each time they are taken."""
    return mixture.mix(documents)


def encode_pieces(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """The mixed documents with a sampled segmentation of their text."""
    _in_small_batches(spark)
    return pieces.encode(documents, piece_model())


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", keep_distinct),
    ("near dedup", keep_one_of_similar),
    ("mixing", mix_sources),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing what each of them returns."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, documents, source_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents

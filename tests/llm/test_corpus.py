"""Archives, quality, mixing, segmentation and scoring on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import tracemalloc
import zipfile
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import language_model, mixture, pieces, quality, queries, warc
from salesmart.session import new_scratch_dir

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_archives_round_trip(spark):
    page = "<p>é</p>" * 200
    rows = [(1, "http://a/ b\n", page), (2, None, page), (3, "http://c", page), (4, "http://d", None), (5, "http://e", "small"), (6, "http://f", "small"), (None, "http://g", page)]
    packages = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), new_scratch_dir(spark, "test"))
    found = {r.record_id: r for r in warc.read_archives(packages).collect()}
    assert len(found) == len(rows)
    for key, _, html in rows[:6]:
        record, payload = found[f"<urn:page:{key}>"], (html or "").encode()
        revisit = key in (1, 2)
        assert (record.record_type, record.refers_to) == (("revisit", "<urn:page:3>") if revisit else ("response", None))
        assert (record.payload_digest, record.payload_bytes) == (hashlib.sha1(payload).hexdigest(), len(payload))
        assert bytes(record.payload) == (b"" if revisit else payload)


def test_repeated_page_id_with_other_content(spark):
    page, other = "<p>one</p>" * 200, "<p>two</p>" * 200
    rows = [(1, "http://a", page), (1, "http://b", other), (2, "http://c", page)]
    packages = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), new_scratch_dir(spark, "test"))
    found = {r.url: (r.record_type, bytes(r.payload).decode()) for r in warc.read_archives(packages).collect()}
    assert found == {"http://a": ("revisit", ""), "http://b": ("response", other), "http://c": ("response", page)}


@pytest.mark.parametrize("index", ["indexes/index.cdxj", "indexes/index.cdx.gz", None])
def test_packages_of_other_writers(spark, index):
    row = SimpleNamespace(page_id=7, url="http://a", record_type="response", refers_to=None, payload=b"text", payload_bytes=4, payload_digest=hashlib.sha1(b"text").hexdigest())
    record = warc.write_record(row, "2020-01-01T00:00:00Z")
    place = f'com,a)/ 2020 {{"offset": "0", "length": "{len(record)}", "filename": "data.warc.gz"}}\n'.encode()
    path = f"{new_scratch_dir(spark, 'other').removeprefix('file:')}.wacz"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("archive/data.warc.gz", record)
        if index:
            package.writestr(index, gzip.compress(place) if index.endswith("gz") else place)
    packages = spark.createDataFrame([(path,)], "path string")
    if index:
        assert [bytes(r.payload) for r in warc.read_archives(packages).collect()] == [b"text"]
    else:
        with pytest.raises(Exception, match="no index"):
            warc.read_archives(packages).collect()


def test_records_are_fetched_by_many_tasks(spark):
    pages = spark.range(6000).select(F.col("id").alias("page_id"), F.lit("http://a").alias("url"), F.col("id").cast("string").alias("html"))
    records = warc.read_archives(warc.write_archives(pages, new_scratch_dir(spark, "test")))
    assert records.select(F.spark_partition_id()).distinct().count() > 1


def test_zip64_directory():
    target = io.BytesIO()
    with zipfile.ZipFile(target, "w") as package:
        for i in range(70_000):
            package.writestr(f"{i}", b"")
        with package.open("last", "w", force_zip64=True) as member:
            member.write(b"content")
    found = warc.members(target, len(target.getvalue()))
    assert len(found) == 70_001
    assert warc.read_range(target, found[-1].start, found[-1].size) == b"content"


def test_quality_counts_and_verdict(spark):
    good = " ".join(f"word{i % 97} text{i % 89}" for i in range(60))
    rows = [(i, f"{good} {i}") for i in range(40)] + [(40, None), (41, "a b c a b c\n#x\n#x\n"), (42, "zz*** qq%%% " * 30), (43, " ".join(f"k{i}### j{i}$$$" for i in range(60)))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    found = {r.document.doc_id: r for r in quality.assess(documents, quality.fit(documents, labels)).collect()}
    row = found[41]
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (8, 10, 2, 1, 6)
    assert [found[i].base_failed for i in (0, 40, 41, 42, 43)] == [False, True, True, True, False]
    assert found[0].kept
    assert not found[43].kept
    untrained = quality.assess(documents, quality.fit(documents, labels.limit(0))).where("document.doc_id = 43").first()
    assert untrained.kept


def test_every_trusted_document_counts(spark):
    """Each trusted document has a word of its own, which only then speaks for a text."""
    shared = " ".join(f"word{i}" for i in range(60))
    documents = spark.createDataFrame([(i, f"{shared} {f'own{i} ' * 20}") for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int")
    scores = {r.document.doc_id: r.score for r in quality.assess(documents, quality.fit(documents, labels)).collect()}
    assert min(scores[i] for i in range(30)) > max(scores[i] for i in range(30, 60))


def test_threshold_has_its_exact_rank(spark, monkeypatch):
    """However coarse the sketch is, the value returned has the rank asked for."""
    monkeypatch.setattr(quality, "RANK_ACCURACY", 20)
    scores = spark.range(30_000).selectExpr("cast(id * 7919 % 30000 div 2 as double) score")
    assert [quality.value_at(scores, share) for share in (0.005, 0.5, 1.0)] == [74.0, 7499.0, 14999.0]
    assert quality.value_at(scores.limit(0), 0.005) is None


def test_texts_meet_the_labels_by_one_shuffle(spark):
    """Reading each text twice, for counts and for scores, is enough to fit the model."""
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def read(text):
        reads.add(1)
        return text

    documents = spark.range(400).select(F.col("id").alias("doc_id"), read(F.lit("some words " * 30)).alias("text"))
    quality.fit(documents, spark.range(100).selectExpr("id doc_id", "1 quality"))
    assert reads.value == 800


def test_mixture_meets_targets(spark):
    rows = [(i, "w " * (i % 40), f"s{i % 3}" if i % 4 else None) for i in range(900)] + [(1000, None, "s0"), (1001, "w " * 9000, "big")]
    found = mixture.draw_report(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert len(found) == len(rows)
    assert (found["taken"] <= 2 * found["size"]).all()
    source = found["doc_id"].map({r[0]: str(r[2]) for r in rows})
    sums = found.groupby(source).agg(taken=("taken", "sum"), target=("target", "first")).drop("big")  # one document cannot be split
    assert np.allclose(sums["taken"], sums["target"], rtol=0.02)
    mixed = mixture.mix(spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("target", F.lit("clash")))
    assert mixed.count() == found["shards"].map(len).sum()


def test_splitting_tree_keeps_quotas():
    quotas = np.array([100, 7, 0, 33])
    dealt = mixture.split_blocks(quotas, 6, 1)
    assert (dealt.sum(axis=1) == quotas).all()
    assert dealt.sum(axis=0).max() - dealt.sum(axis=0).min() <= 3


def test_segmentation_is_lossless_and_repeatable(spark):
    texts = ["", " a  b\n\n c ", "▁x ▁", "héllo \U0001F600\t\r\n", "word " * 500, "x" * 5000, None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first = pieces.decoded(pieces.encode(documents, MODEL), MODEL).collect()
    assert {r.doc_id: r.decoded for r in first} == dict(enumerate(texts))
    again = pieces.encode(documents.repartition(3), MODEL).collect()
    assert {r.doc_id: r.pieces for r in first} == {r.doc_id: r.pieces for r in again}


def test_memory_of_sampling_follows_its_parts():
    vocabulary = pieces.read_vocabulary(MODEL)
    text = " ".join(f"{i * 2654435761 % (1 << 32):08x}" for i in range(100_000)).encode()
    pieces.sample([text], np.array([1]), vocabulary)
    tracemalloc.start()
    ids = pieces.sample([text], np.array([1]), vocabulary)[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pieces.decode(ids, vocabulary) == text
    assert peak < 120 * len(text)


def test_segmentations_follow_their_probabilities():
    vocabulary = pieces.read_vocabulary(MODEL)
    weight = {vocabulary.texts[i]: vocabulary.weights[i] for i in vocabulary.ids}

    def paths(text: bytes):
        if not text:
            yield (), 0.0
        for i in range(1, len(text) + 1):
            if text[:i] in weight:
                for rest, value in paths(text[i:]):
                    yield (text[:i], *rest), value + weight[text[:i]]

    expected = {p: np.exp(v) for p, v in paths(b" the")}
    drawn = pieces.sample([b"the"] * 20_000, np.arange(20_000), vocabulary)
    for path, value in expected.items():
        share = np.mean([tuple(vocabulary.texts[i] for i in d) == path for d in drawn])
        assert abs(share - value / sum(expected.values())) < 0.02


def test_model_beats_unigrams_on_held_out_text(spark):
    """Texts in two made-up languages: the words so far tell which words can follow."""
    random = np.random.default_rng(1)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{k}" for k in random.integers(0, 50, 200))) for i in range(400)] + [(400, None), (401, "new words")]
    condition = "crc32(cast(cast(doc_id as string) as binary)) % 7 = 2"
    found = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), condition).toPandas().set_index("doc_id")
    assert len(found) == len(rows)
    assert all(found.held_out[i] == (zlib.crc32(str(i).encode()) % 7 == 2) for i in found.index)
    held = found[found.held_out]
    assert held.score.sum() > held.base_score.sum()
    assert (found.n_tokens[400], found.n_known[400]) == (1, 1)


def test_weights_are_fitted_to_all_training_documents(spark, monkeypatch):
    seen, fit = [], language_model.fit_mixing
    monkeypatch.setattr(language_model, "fit_mixing", lambda counts: seen.append(int(counts.sum())) or fit(counts))
    documents = spark.range(1500).select(F.col("id").alias("doc_id"), F.concat(F.lit("a b "), F.col("id") % 7).alias("text"))
    found = language_model.score_documents(documents, "doc_id % 5 = 2")
    assert seen == [1200 * 4 * language_model.CLASS_BITS]
    assert found.count() == 1500


def test_counts_of_scored_documents_match_a_plain_count(spark):
    rows = [(i, text) for i, text in enumerate(["The cat\tsat", "the CAT ran", "", None, "é É dog", "the the end", "cat cat zebra"] * 3)]
    documents = spark.createDataFrame([(i, t, 1.5, "x") for i, t in rows], "doc_id long, text string, score double, token string")
    found = language_model.score_documents(documents, "doc_id % 5 = 2").toPandas().set_index("doc_id")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = {i: [*(t or "").translate(lower).split(), None] for i, t in rows}
    count = Counter(token for i, all_ in split.items() if i % 5 != 2 for token in all_)
    total = sum(count.values())
    for i, all_ in split.items():
        base = sum(np.log10((count[t] + 1) / (total + len(count) + 1)) for t in all_)
        assert (found.n_tokens[i], found.n_known[i], found.train_tokens[i]) == (len(all_), sum(count[t] > 0 for t in all_), total)
        assert np.isclose(found.base_score[i], base)
    assert language_model.score_documents(documents.limit(0), "false").count() == 0


def test_negative_page_ids_are_read_back(spark):
    folder = new_scratch_dir(spark, "tables")
    rows = [(-5, "http://a", "<p>x</p>" * 200), (3, "http://b", "<p>x</p>" * 200)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    found = {r.page_id: (r.record_type, r.refers_to) for r in queries.page_archives(spark, folder).collect()}
    assert found == {-5: ("revisit", 3), 3: ("response", None)}


def test_each_block_of_a_mix_goes_to_one_shard(spark):
    rows = [(i, "word " * (1 + i % 9), "abc"[i % 3]) for i in range(3000)]
    sized = mixture.with_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    plan = mixture.plan(sized, shards=8)
    quotas = {r._source: np.bincount(r._blocks, minlength=8) for r in plan.collect()}
    assert np.ptp(sum(quotas.values())) <= 7
    drawn = mixture.draw(sized, plan).select("source", "_hash", "_per_pass", "shards").collect()
    shards = {}
    for r in drawn:
        for number, shard in enumerate(r.shards):
            shards.setdefault((r.source, number, mixture._block(r._hash, r._per_pass)), set()).add(shard)
    assert all(len(s) == 1 for s in shards.values())
    assert all(sum(source == key[0] for key in shards) <= quotas[source].sum() for source in quotas)


def test_a_large_mix_is_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(mixture, "WORDS_PER_TASK", 20)
    rows = [(i, "word " * (i % 9), "ab"[i % 2]) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixture.mix(documents, shards=4)
    taken = {r.doc_id: r.taken // r.size for r in mixture.draw_report(documents, shards=4).collect() if r.taken}
    parts = mixed.select("doc_id", F.spark_partition_id().alias("part")).collect()
    assert Counter(r.doc_id for r in parts) == taken
    assert max(Counter(r.part for r in parts).values()) < 40 and len({r.part for r in parts}) > 40

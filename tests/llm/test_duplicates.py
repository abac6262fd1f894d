"""De-duplication operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import exact_dedup, line_dedup, passage_dedup, repeats, simhash, suffix_dedup
from salesmart.llm.components import components

SCHEMA = "doc_id long, text string, document string, _salt int"


@pytest.fixture(scope="module")
def rows():
    """Random texts over few words, with copies, empty, null and periodic ones."""
    pick = random.Random(3)
    texts = [" ".join(pick.choice(["a", "bb", "ccc", "aa ", "É"]) for _ in range(pick.randint(0, 50))) for _ in range(50)]
    texts += [None, "", " \n", "x" * 200, "ab " * 70, "ab " * 60, texts[3], texts[4].upper(), texts[3]]
    return [(i, t, "clash", 1) for i, t in enumerate(texts)]


def test_repeated_strings(spark, rows, monkeypatch):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[i:i + 12] for t in texts.values() for i in range(len(t) - 11))
    expected = {}
    for doc, text in texts.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 11):
            gone[i:i + 12] |= seen[text[i:i + 12]] > 1
        left = np.frombuffer(text, np.uint8)[~gone].tobytes()
        expected[doc] = (len(text), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), left)
    for limit in (1000, 2):
        monkeypatch.setattr(repeats, "GROUP_STRETCHES", limit)
        found = suffix_dedup.remove_repeated_strings(spark.createDataFrame(rows, SCHEMA), 12)
        assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in found.select("document.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()} == expected


def test_repeated_passages(spark, rows, monkeypatch):
    passage = " ".join(f"p{i}" for i in range(9))
    twice = " ".join(f"l{i}" for i in range(9)) + f" {passage} " + " ".join(f"r{i}" for i in range(9))
    rows = [*rows, (100, passage, "clash", 1), (101, f"{twice} between {twice}", "clash", 1)]
    texts, first, expected = {r[0]: (r[1] or "").split() for r in rows}, {}, {}
    for doc, text in texts.items():
        for i in range(len(text) - 5):
            first.setdefault(tuple(text[i:i + 6]), doc)
    for doc, text in texts.items():
        gone = [any(first[tuple(text[i:i + 6])] < doc for i in range(max(0, k - 5), min(k, len(text) - 6) + 1)) for k in range(len(text))]
        expected[doc] = (len(text), sum(gone), " ".join(w for w, g in zip(text, gone, strict=True) if not g))
    for limit in (1000, 1):
        monkeypatch.setattr(repeats, "GROUP_STRETCHES", limit)
        found = passage_dedup.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), 6)
        assert {r[0]: tuple(r[1:]) for r in found.select("document.doc_id", "n_words", "n_removed", "kept").collect()} == expected


def test_repeated_passages_of_documents_without_an_id(spark):
    passage = " ".join(f"p{i}" for i in range(9))
    around = " ".join(f"l{i}" for i in range(9)), " ".join(f"r{i}" for i in range(9))
    rows = [(1, passage), *((None, f"{around[0]} {passage} {around[1]} {end}") for end in ("one", "two", "three"))]
    found = passage_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 6)
    assert sorted(r.n_removed for r in found.select("n_removed").collect()) == [0, 9, 9, 9]


@pytest.mark.parametrize("fingerprint", [F.xxhash64, lambda chunk: F.char_length(chunk).cast("long")])
def test_exact_duplicates(spark, rows, fingerprint):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = {r[0]: (r[1] or "").translate(lower) for r in rows}
    groups = {t: [d for d in texts if texts[d] == t] for t in texts.values()}
    expected = {d: (max(groups[t]), len(groups[t]), d == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for d, t in texts.items()}
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, SCHEMA), fingerprint).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected


def test_chunks_join_to_the_text(spark):
    text = "".join(random.Random(1).choice("ab c\n") for _ in range(40_000)) + "z" * 20_000
    parts = spark.createDataFrame([(text,)], "text string").select(exact_dedup.chunks(F.col("text"))).first()[0]
    assert "".join(parts) == text
    assert max(map(len, parts)) <= 8192


def test_golay_keys_find_all_close_pairs(spark):
    pick = random.Random(5)
    base = [pick.getrandbits(64) for _ in range(60)]
    prints = list({b ^ sum(1 << bit for bit in pick.sample(range(64), n)) for b in base for n in (0, 1, 2, 3, 3, 4)})
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    found = simhash.near_links(spark.createDataFrame([(p, i) for i, p in enumerate(signed)], "print long, node long")).collect()
    expected = {frozenset((i, j)) for i, a in enumerate(prints) for j, b in enumerate(prints) if i < j and (a ^ b).bit_count() <= 3}
    assert {frozenset(r) for r in found} == expected


def test_near_duplicates_of_odd_rows(spark, rows):
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    assert found[50].fingerprint == found[51].fingerprint == "0" * 16
    assert found[50].component_id == found[51].component_id == found[52].component_id
    assert found[56].component_id == found[3].component_id


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {100 + i: 100 for i in range(20)}


def test_similar_lines(spark):
    line = "the quick brown fox jumps over the lazy dog and runs away from the farm"
    rows = [(1, f"{line}\n\nother words entirely, of their own"), (2, f"first {line}"), (3, None), (4, f"{line}\n{line}"), (5, "short")]
    found = line_dedup.remove_similar_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r[0]: tuple(r[1:]) for r in found.select("document.doc_id", "n_lines", "n_removed", "kept").collect()} == {
        1: (3, 0, rows[0][1]), 2: (1, 1, ""), 3: (1, 0, ""), 4: (2, 2, ""), 5: (1, 0, "short")}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert suffix_dedup.remove_repeated_strings(empty).count() == 0
    assert passage_dedup.remove_repeated_passages(empty).count() == 0
    assert line_dedup.remove_similar_lines(empty).count() == 0


def test_large_bucket_of_similar_lines(spark):
    """Copies of one line with small changes, more than a task compares at once, are one group."""
    base = "the quick brown fox jumps over the lazy dog while seven wizards mix a potion of old red wine and honey in the tower. " * 3
    rows = [(i, f"{base} {i}") for i in range(300)] + [(1000, "a line that resembles none of the others"), (1001, None)]
    found = line_dedup.remove_similar_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    removed = {r.doc_id: r.n_removed for r in found.select("document.doc_id", "n_removed").collect()}
    assert removed == {i: int(0 < i < 1000) for i, _ in rows}


def test_comparing_few_lines_leaves_other_texts_in_place(spark, capsys):
    contents = spark.createDataFrame([(i, f"{i % 2} made-up line".encode()) for i in range(9)], "line long, text binary")
    links = line_dedup._links_in_buckets(spark.createDataFrame([(1, 2), (1, 4), (1, 5)], "bucket long, line long"), contents)
    links.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    assert (1, 2, 4) in {tuple(r) for r in links.collect()}


def test_chain_of_similar_lines_in_a_large_bucket(spark, monkeypatch):
    """Each line resembles its neighbours only, so the group needs the links of every line."""
    monkeypatch.setattr(line_dedup, "BUCKET_LINES", 4)
    letters = "".join(random.Random(7).choices("abcdefghijklmnopqrstuvwxyz", k=500))
    texts = spark.createDataFrame([(i, 0, letters[12 * i:12 * i + 160]) for i in range(24)], "doc long, print long, text string")
    found = texts.selectExpr("doc", "print", "0 number", "0L byte", "160 bytes", "doc + 1 line", "array(5L) bands")
    groups = line_dedup.similar_lines(found, texts).collect()
    assert {r.node: r.component for r in groups} == {i + 1: 1 for i in range(24)}


@pytest.mark.parametrize("line", ["the order with the number {} was sent to the shop on the corner by the old mill", "заказ под номером {} был отправлен в магазин на углу у старой мельницы"])
def test_one_changed_digit_leaves_short_lines_similar(line):
    texts = [line.format(n).encode() for n in (4711, 4721)]
    assert line_dedup.links_within(texts) == [(0, 1)]
    first, second = line_dedup.lines(texts)["bands"]
    assert (first == second).any()


def test_lines_of_a_bucket_are_joined_as_by_brute_force():
    random = np.random.default_rng(3)
    for _ in range(30):
        base = random.integers(97, 103, random.integers(12, 200), dtype=np.uint8)
        texts = []
        for _ in range(8):
            text = base.copy()
            text[random.integers(0, len(text), random.integers(0, 4))] = 122
            texts.append(text.tobytes())
        wanted = [(a, b) for a in range(8) for b in range(a) if _jaccard(texts[a], texts[b]) >= line_dedup.SIMILARITY]
        assert _groups(wanted, 8) == _groups(line_dedup.links_within(texts), 8)


def test_pairs_compared_together_are_similar_as_by_brute_force():
    random = np.random.default_rng(5)
    texts = []
    for _ in range(40):
        base = random.choice(list("abcdeжю€"), random.integers(5, 150))
        for _ in range(3):
            text = base.copy()
            text[random.integers(0, len(text), random.integers(0, 4))] = "z"
            texts.append("".join(text))
    first, second = np.array([(a, b) for a in range(0, 120, 3) for b in (a + 1, a + 2, (a + 3) % 120)]).T
    wanted = [_jaccard(texts[a], texts[b]) >= line_dedup.SIMILARITY for a, b in zip(first, second, strict=True)]
    assert 0 < sum(wanted) < len(wanted)
    assert line_dedup.similar_pairs([t.encode() for t in texts], first, second).tolist() == wanted


def _jaccard(a, b):
    size = line_dedup.SHINGLE_CHARS
    first, second = ({t[i:i + size] for i in range(len(t) - size + 1)} for t in (a, b))
    return len(first & second) / len(first | second)


def _groups(links, count):
    group = list(range(count))
    for a, b in links:
        group = [group[a] if g == group[b] else g for g in group]
    return [group.index(g) for g in group]

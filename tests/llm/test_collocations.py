"""Phrase scores against a version that counts everything in memory."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from salesmart.llm import collocations


def expected(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            found = re.findall("[^ \t]+", piece)
            totals[lang] += len(found)
            for size in range(1, 5):
                counts[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = set()
        for longer, a in candidates.items():
            for size in range(2, len(longer)):
                for i in range(len(longer) - size + 1):
                    part = longer[i:i + size]
                    if 100 * a >= 80 * f[part]:
                        covered.add(part)
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def rows_of(spark, rows, **options):
    found = collocations.collocations(spark.createDataFrame(rows, "text string, lang string"), **options)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return sorted(map(tuple, found.collect()))


def test_phrases_match_brute_force(spark):
    random.seed(5)
    vocabulary = ["New", "york", "CITY", "the", "of", "\x01a", "a", "a\x0e", "é\xa0x", "b", "\U0001f600"]
    rows = []
    for i in range(120):
        found = [random.choice(vocabulary) + random.choice(["", "", "", ",", "\t", "\n"]) for _ in range(random.randint(0, 60))]
        rows.append((" ".join(found) + " new york city" * (i % 3), random.choice(["en", "de", None])))
    rows += [(None, "en"), ("", None), ("...", "fr"), ("same phrase here " * 9, "fr"), ("one", "x")]
    rows += rows[:5]
    assert rows_of(spark, rows, min_count=4, top=50) == expected(rows, 4, 50)


def test_hot_phrase_over_many_partitions(spark):
    rows = [(f"hot pair w{i % 40} v{i % 7}", "en") for i in range(3000)]
    documents = spark.createDataFrame(rows, "text string, lang string").repartition(20)
    found = collocations.collocations(documents, min_count=30, top=1000)
    assert sorted(map(tuple, found.collect())) == expected(rows, 30, 1000)


def test_no_documents(spark):
    assert rows_of(spark, []) == []
    assert rows_of(spark, [(None, None)]) == []


def test_long_text_and_other_columns(spark):
    text = "big data " * 20000
    documents = spark.createDataFrame([(text, "en", 1, "x")], "text string, lang string, count long, phrase string")
    found = collocations.collocations(documents).collect()
    assert [tuple(r) for r in found] == expected([(text, "en")], 30, 2000)

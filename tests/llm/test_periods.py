"""Periodic runs against a version that tries every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from salesmart.llm import periods


def every_run(words):
    """Start, length and smallest period of all runs."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(letters):
    size = random.randrange(90)
    words = [random.choice(letters) for _ in range(size)]
    if size > 4 and random.random() < 0.6:
        first = random.randrange(size)
        period = 1 + (size - first) // random.randint(3, 9)
        for i in range(first, random.randint(first, size)):
            words[i] = words[first + (i - first) % period]
    return words


def expected(text):
    words = (text or "").encode().split()
    runs = every_run(words)
    best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    kept = b" ".join(word for i, word in enumerate(words) if i not in dropped)
    listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()
    return (len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            hashlib.sha256(listed).hexdigest(), hashlib.sha256(kept).hexdigest(), kept.decode())


def test_runs_match_brute_force(spark):
    random.seed(11)
    texts = [" ".join(made_up_words(letters)) for letters in ("a", "ab", "abc", "abcdef") for _ in range(80)]
    texts += [None, "", " \t\n", "x\xa0y " * 7, "\x1cz\x1c " * 6, "A a " * 5, *texts[:4]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.document.doc_id: tuple(r[1:]) for r in periods.periodic_runs(rows).collect()}
    assert found == {i: expected(text) for i, text in enumerate(texts)}


def test_suffixes_are_sorted():
    random.seed(4)
    for _ in range(200):
        symbols = [random.randrange(3) for _ in range(random.randrange(1, 40))]
        found = periods.blocks(np.array(symbols))
        assert found.order.tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_range_queries():
    random.seed(6)
    values = np.random.default_rng(6).permutation(37)
    matrix = periods.WaveletMatrix(values)
    for _ in range(200):
        low, high = sorted(random.sample(range(38), 2))
        part, value = sorted(values[low:high].tolist()), random.randrange(37)
        rank = random.randrange(len(part))
        at = [np.array([v]) for v in (low, high)]
        assert matrix.below(*at, np.array([value]))[0] == sum(v < value for v in part)
        assert matrix.kth(*at, np.array([rank]))[0] == part[rank]


def test_very_long_text_and_no_rows(spark):
    schema = "doc_id long, text string, start string, found long"
    long_text = " ".join(f"w{i % 1000}" for i in range(200_000))
    row = periods.periodic_runs(spark.createDataFrame([(1, long_text, "s", 5)], schema)).first()
    assert (row.n_runs, row.start, row.length, row.period) == (1, 0, 200_000, 1000)
    assert row.document.start == "s" and row.collapsed == " ".join(f"w{i}" for i in range(1000))
    assert periods.periodic_runs(spark.createDataFrame([], schema)).collect() == []

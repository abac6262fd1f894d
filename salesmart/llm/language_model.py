"""Score texts by logistic mixing of bit predictors with hashed contexts.

A token (a word, or the end of a text) is coded as a 12-bit class, bit by bit, and then
as itself within its class.  Three predictors estimate each bit: one knows the class bits
so far, the others also the last word or the last two.  Their counts cover the training
documents.  Weights chosen by bit and by the evidence behind the last word's context
combine them in the logistic domain.  A last stage refines the mixed probability by how
often bits came true that were predicted with the same confidence.  While a text is read,
its own copies of the weights and of the last stage follow the errors, so later parts are
predicted better.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import words
from salesmart.llm.vectors import summed
from salesmart.session import ensure_checkpoint_dir

CLASS_BITS, SLOT_BITS, ORDERS = 12, 18, 3
EVIDENCE = (1, 10, 100)
SEGMENT_TOKENS = 128
RATE = 0.02
CONFIDENCES, REFINING_RATE = 12, 0.02
LEVELS = 16  # whole numbers from -8 on, to which stretched probabilities are rounded for fitting weights
CHUNK_BYTES = 16 << 20
_END = np.uint64(0x5EED)
_SLICE_BYTES = 1 << 20
_GATES = CLASS_BITS * (len(EVIDENCE) + 1)
_NEWTON_STEPS = 25


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens in order, and the text of each; A to Z count as lower case."""
    lower = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
    found = words.scan([t.translate(lower) for t in texts])
    ends = found.per_text()[1:]
    return np.insert(found.hashes(), ends, _END), np.insert(found.texts, ends, np.arange(len(texts)))


def contexts(token: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots (bit, order, token) of each bit's contexts, and the bits (bit, token)."""
    last = np.append(np.uint64(0), token[:-1]) * np.append(False, text[1:] == text[:-1])
    before = np.append(np.uint64(0), last[:-1]) * (last > 0)
    history = [np.zeros(len(token), np.uint64), words.mix(last + np.uint64(1)), words.mix(words.mix(last + np.uint64(2)) + before)]
    class_ = token >> np.uint64(64 - CLASS_BITS)
    slots, bits = np.empty((CLASS_BITS, ORDERS, len(token)), np.int32), np.empty((CLASS_BITS, len(token)), bool)
    for bit in range(CLASS_BITS):
        node = (class_ >> np.uint64(CLASS_BITS - bit)) | np.uint64(1 << bit)
        bits[bit] = class_ >> np.uint64(CLASS_BITS - 1 - bit) & np.uint64(1)
        slots[bit, 0] = node
        for order in range(1, ORDERS):
            slots[bit, order] = (history[order] + node * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - SLOT_BITS)
    return slots, bits


@dataclass
class Model:
    """Stretched bit probabilities and evidence per slot; class totals; first weights and refinements."""

    stretched: np.ndarray
    evidence: np.ndarray
    classes: np.ndarray
    weights: np.ndarray
    refinements: np.ndarray


def from_counts(table: np.ndarray, classes: np.ndarray, weights: np.ndarray, refinements: np.ndarray) -> Model:
    """The model of a table with how often each slot's bit was 0 and 1."""
    table = table.reshape(ORDERS, -1, 2)
    stretched = np.log((table[..., 1] + 0.4) / (table[..., 0] + 0.4)).astype(np.float32)
    return Model(stretched, np.searchsorted(EVIDENCE, table[1].sum(axis=1), side="right").astype(np.uint8), classes, weights, refinements)


def bit_counts(slots: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """How often each slot's bit was 0 and 1, for all orders in a row."""
    return np.concatenate([np.bincount((slots[:, k] * 2 + bits).ravel(), minlength=2 << SLOT_BITS) for k in range(ORDERS)])


def mixing_counts(texts: list[bytes], table: np.ndarray) -> np.ndarray:
    """How often the bits of ``texts`` came with each gate and level of the three predictors, which leave these texts out.

    The result has the shape (gate, level, level, level, bit), in a row.
    """
    slots, bits = contexts(*tokens(texts))
    others = from_counts(table - bit_counts(slots, bits), *[np.empty(0)] * 3)
    levels = np.clip(np.floor(others.stretched) + LEVELS // 2, 0, LEVELS - 1).astype(np.uint8)
    cell = others.evidence[slots[:, 1]] + np.arange(CLASS_BITS)[:, None] * (len(EVIDENCE) + 1)
    for order in range(ORDERS):
        cell = cell * LEVELS + levels[order][slots[:, order]]
    return np.bincount((cell * 2 + bits).ravel(), minlength=_GATES * LEVELS ** ORDERS * 2)


def fit_mixing(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights by gate and refinements that make the counted bits most likely, by Newton's method.

    What has no evidence keeps weights of 0.3 and no refinement.
    """
    counts = counts.reshape(_GATES, -1, 2).astype(float)
    given = np.stack(np.unravel_index(np.arange(LEVELS ** ORDERS), (LEVELS,) * ORDERS), axis=1) - (LEVELS - 1) / 2
    weights = np.full((_GATES, ORDERS), 0.3)
    for _ in range(_NEWTON_STEPS):
        right = 1 / (1 + np.exp(-np.clip(weights @ given.T, -30, 30)))
        slope = (counts[..., 1] - counts.sum(axis=2) * right) @ given - (weights - 0.3)
        curve = np.einsum("gc,ci,cj->gij", counts.sum(axis=2) * right * (1 - right), given, given, optimize=True) + np.eye(ORDERS)
        weights += np.clip(np.linalg.solve(curve, slope[..., None])[..., 0], -0.5, 0.5)
    mixed = weights @ given.T
    bit = np.arange(_GATES)[:, None] // (len(EVIDENCE) + 1)
    cell = bit * CONFIDENCES + np.clip(mixed + CONFIDENCES // 2, 0, CONFIDENCES - 1).astype(np.int64)
    total = lambda values: np.bincount(cell.ravel(), values.ravel(), minlength=CLASS_BITS * CONFIDENCES)
    refinements = np.zeros(CLASS_BITS * CONFIDENCES)
    for _ in range(_NEWTON_STEPS):
        right = 1 / (1 + np.exp(-np.clip(mixed + refinements[cell], -30, 30)))
        slope = total(counts[..., 1] - counts.sum(axis=2) * right) - refinements
        refinements += np.clip(slope / (total(counts.sum(axis=2) * right * (1 - right)) + 1), -0.5, 0.5)
    return weights, refinements


def score(texts: list[bytes], counts: np.ndarray, vocabulary: np.ndarray, model: Model) -> pd.DataFrame:
    """Tokens, known tokens, sum of log10(count + 1) and log10 probability per text."""
    token, text = tokens(texts)
    place = np.minimum(np.searchsorted(vocabulary, token), len(vocabulary) - 1)
    count = np.where(vocabulary[place] == token, counts[place], 0)
    within = np.log((count + 1) / model.classes[(token >> np.uint64(64 - CLASS_BITS)).astype(np.int64)])
    slots, bits = contexts(token, text)
    inputs = np.stack([model.stretched[order][slots[:, order]] for order in range(ORDERS)])
    sign = np.where(bits, np.float32(1), np.float32(-1))
    gate = model.evidence[slots[:, 1]] + np.arange(CLASS_BITS)[:, None] * (len(EVIDENCE) + 1)
    weights = np.tile(model.weights.T.astype(np.float32), len(texts))
    refinements = np.tile(model.refinements.astype(np.float32), len(texts))
    first_cell = np.arange(CLASS_BITS)[:, None] * CONFIDENCES
    sizes = np.bincount(text, minlength=len(texts))
    segment = (np.arange(len(token)) - np.repeat(np.cumsum(sizes) - sizes, sizes)) // SEGMENT_TOKENS
    order_, edges = np.argsort(segment, kind="stable"), np.cumsum(np.append(0, np.bincount(segment)))
    coded = np.zeros(len(token))
    for first, last in zip(edges[:-1], edges[1:], strict=True):
        now = order_[first:last]
        own = text[now] * _GATES + gate.take(now, axis=1)
        given, signs = inputs.take(now, axis=2), sign.take(now, axis=1)
        mixed = sum(weights[k].take(own) * given[k] for k in range(ORDERS))
        cell = text[now] * (CLASS_BITS * CONFIDENCES) + first_cell + np.clip(mixed + CONFIDENCES // 2, 0, CONFIDENCES - 1).astype(np.int64)
        right = 1 / (1 + np.exp(-np.clip(signs * (mixed + refinements.take(cell)), -30, 30)))
        coded[now] = np.log(right.prod(axis=0, dtype=np.float64))
        error = signs * (1 - right)
        refinements += REFINING_RATE * np.bincount(cell.ravel(), error.ravel(), minlength=len(refinements)).astype(np.float32)
        for k in range(ORDERS):
            weights[k] += RATE * np.bincount(own.ravel(), (error * given[k]).ravel(), minlength=weights.shape[1]).astype(np.float32)
    per_text = lambda values: np.bincount(text, values, minlength=len(texts))
    return pd.DataFrame({"n_tokens": sizes, "n_known": per_text(count > 0).astype(np.int64), "known": per_text(np.log10(count + 1)),
                         "score": per_text(within + coded) / np.log(10), "n_bytes": [len(t) for t in texts]})


def score_documents(documents: DataFrame, held_out: str) -> DataFrame:
    """Score every document with a model of those for which the condition ``held_out`` is false.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (add-one unigram), ``score`` (log10 probability) and
    ``bits_per_byte``.  A null text has only its end token, and repeated rows count as
    often as they occur.  All counts cover all training documents, and the first weights
    are fitted to all of them, each predicted without its own share of the counts.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0]
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit((size or 0) // CHUNK_BYTES + 1)).alias("chunk")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            trained, chunks = ~batch["held_out"].to_numpy(bool), batch["chunk"].to_numpy()
            done = 0
            for part in words.slices(map(words.encode, batch["text"]), _SLICE_BYTES * 4):
                token, text = tokens(part)
                frame = pd.DataFrame({"chunk": chunks[done + text], "token": token.view(np.int64), "n": trained[done + text].astype(np.int64)})
                yield frame.groupby(["chunk", "token"], sort=False, as_index=False)["n"].sum()
                done += len(part)

    grouped = rows.select("*", chunk).repartition("chunk").mapInPandas(count, "chunk long, token long, n long").groupBy("chunk", "token").agg(F.sum("n").alias("n")).checkpoint()
    known = grouped.groupBy("token").agg(F.sum("n").alias("count")).where("count > 0").checkpoint()
    class_of = F.shiftrightunsigned("token", 64 - CLASS_BITS)
    classes = np.ones(1 << CLASS_BITS)
    train_tokens = distinct = 0
    for r in known.groupBy(class_of.alias("c")).agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        classes[r.c] += r.n + r.v
        train_tokens, distinct = train_tokens + r.n, distinct + r.v

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(ORDERS << SLOT_BITS + 1, np.int64)
        for batch in batches:
            for part in words.slices(map(words.encode, batch["text"]), _SLICE_BYTES):
                table += bit_counts(*contexts(*tokens(part)))
        yield pd.DataFrame({"vector": [table.tobytes()]})

    table = summed(rows.where("not held_out").select("text").mapInPandas(learn, "vector binary"))
    table = np.zeros(ORDERS << SLOT_BITS + 1, np.int64) if table is None else table

    def tune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(_GATES * LEVELS ** ORDERS * 2, np.int64)
        for batch in batches:
            for part in words.slices(map(words.encode, batch["text"]), _SLICE_BYTES):
                found += mixing_counts(part, table)
        yield pd.DataFrame({"vector": [found.tobytes()]})

    found = summed(rows.where("not held_out").select("text").mapInPandas(tune, "vector binary"))
    start = fit_mixing(np.zeros(_GATES * LEVELS ** ORDERS * 2) if found is None else found)
    final = from_counts(table, classes, *start)

    def rate(key: tuple, texts: pd.DataFrame, vocabulary: pd.DataFrame) -> pd.DataFrame:
        token = vocabulary["token"].to_numpy().view(np.uint64)
        by_token = np.argsort(token)
        counts = vocabulary["count"].to_numpy()[by_token]
        parts = [score(part, counts, token[by_token], final) for part in words.slices(map(words.encode, texts["text"]), _SLICE_BYTES)]
        return pd.concat(parts, ignore_index=True).assign(doc_id=texts["doc_id"].to_numpy(), held_out=texts["held_out"].to_numpy())

    kind = documents.schema["doc_id"].dataType.simpleString()
    looked_up = grouped.select("chunk", "token").join(known, "token", "left").fillna(0, ["count"])
    scored = rows.select("*", chunk).groupBy("chunk").cogroup(looked_up.groupBy("chunk")).applyInPandas(
        rate, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, known double, score double, n_bytes long")
    base = F.col("known") - F.col("n_tokens") * F.log10(F.lit(float(train_tokens + distinct + 1)))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
                         (-F.col("score") * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))

"""Toxicity classifier: a text's subword vectors, averaged, go into a linear softmax.

Every run of three to five characters of a word, its edges included, picks a vector from a hashed table.  Vectors
and softmax are trained jointly, so a misspelt or inflected word that no training text has still shares most of its
vectors with the words that it resembles.  Training is one task over a bounded sample of labelled texts; scoring
covers all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.llm.tables import per_batch, small_side
from airgrid.session import ship_package

SIZES = (3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 4
#: Labelled texts of more characters than this, in all, are sampled by their ids' hashes.
MAX_TRAINING_CHARS = 24_000_000
#: Subwords without meaning that every average includes, so that a few subwords of a short text don't decide.
BLANKS = 400
#: An average over many vectors is small; this makes up for it.
SCALE = 400.0
VECTOR_RATE, SOFTMAX_RATE = 0.1, 0.01
EPOCHS = 10
MIN_STEPS = 600
BATCH_TEXTS = 64

_GAPS = np.array([not chr(i).isalnum() for i in range(128)])


def subwords(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size the buckets of all subwords, text after text, and the texts' offsets in them.

    Words are runs of ASCII letters and digits and of any signs beyond ASCII, in lower case.  A subword may begin or end
    with the gap beside its word.  Of equal words that follow each other, one counts.
    """
    folded = [" ".join(["", *(word for word, _ in groupby((text or "").lower().split())), ""]) for text in texts]
    signs = np.frombuffer("".join(folded).encode("utf-32-le", "replace"), np.uint32)
    gap = _GAPS[np.minimum(signs, 127)] & (signs < 128)
    codes = np.where(gap, np.uint32(1), signs)
    edges = np.concatenate([[0], np.cumsum(list(map(len, folded)), dtype=np.int64)])
    gaps = np.concatenate([[0], np.cumsum(gap, dtype=np.int32)])
    hashes = codes
    for size in range(2, max(SIZES) + 1):
        n = max(0, len(codes) - size + 1)
        hashes = hashes[:n] * np.uint32(1_000_003) + codes[size - 1 :]
        if size in SIZES:
            # Subwords have no gap inside.  Texts begin and end with one, so none crosses their borders.
            at = np.flatnonzero(gaps[size - 1 : size - 1 + n] == gaps[1 : n + 1])
            yield (hashes[at] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS), np.searchsorted(at, edges)


@dataclass
class ToxicityModel:
    """Subword vectors, and the softmax over the classes clean (0) and toxic (1)."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def margins(self) -> np.ndarray:
        """How much each subword speaks for toxic."""
        return SCALE * self.vectors @ (self.weights[:, 1] - self.weights[:, 0])


def scores(texts: list[str | None], margins: np.ndarray, bias: float) -> np.ndarray:
    """The softmax's share of class 1 for each text."""
    total, n = np.zeros((2, len(texts)))
    for buckets, edges in subwords(texts):
        sums = np.concatenate([[0.0], np.cumsum(margins[buckets], dtype=float)])
        total += np.diff(sums[edges])
        n += np.diff(edges)
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-total / (n + BLANKS) - bias))


def _weighted(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's different buckets, and their shares of its average."""
    sizes = list(subwords(texts))
    rows = []
    for i in range(len(texts)):
        buckets, n = np.unique(np.concatenate([b[e[i] : e[i + 1]] for b, e in sizes]), return_counts=True)
        rows.append((buckets, (n / (n.sum() + BLANKS)).astype(np.float32)))
    return rows


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 11) -> ToxicityModel:
    """Fit vectors and softmax together by gradient steps over small batches; the rates fall to 0.

    Without toxic texts every score is 0.
    """
    random = np.random.default_rng(seed)
    vectors = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    weights = random.normal(size=(DIMENSIONS, 2))
    with np.errstate(divide="ignore"):
        bias = np.log(np.array([np.sum(labels == 0) + 1, np.sum(labels == 1)]) / (len(labels) + 1))
    if not labels.any():
        return ToxicityModel(vectors, weights, bias)
    epochs = max(EPOCHS, -(-MIN_STEPS * BATCH_TEXTS // len(labels)))
    order = np.concatenate([random.permutation(len(labels)) for _ in range(epochs)])
    for start in range(0, len(order), BATCH_TEXTS):
        batch, left = order[start : start + BATCH_TEXTS], 1 - start / len(order)
        buckets, shares = (np.concatenate([texts[i][k] for i in batch]) for k in range(2))
        row = np.repeat(np.arange(len(batch)), [len(texts[i][0]) for i in batch])
        means = SCALE * np.stack([np.bincount(row, shares * vectors[buckets, d], len(batch)) for d in range(DIMENSIONS)], axis=1)
        odds = means @ weights + bias
        wrong = np.exp(odds - odds.max(axis=1, keepdims=True))
        wrong /= wrong.sum(axis=1, keepdims=True)
        wrong[np.arange(len(batch)), labels[batch]] -= 1
        wrong /= len(batch)
        pull = (left * VECTOR_RATE * SCALE * wrong @ weights.T).astype(np.float32)
        for d in range(DIMENSIONS):
            np.subtract.at(vectors[:, d], buckets, shares * pull[row, d])
        weights -= left * SOFTMAX_RATE * means.T @ wrong
        bias -= left * VECTOR_RATE * wrong.sum(axis=0)
    return ToxicityModel(vectors, weights, bias)


def fit(labelled: DataFrame) -> ToxicityModel:
    """Train on all rows of ``labelled`` (``doc_id``, ``text``, ``label`` 0 or 1) in one task."""
    ship_package(labelled.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts += _weighted(part["text"].to_pylist())
                labels += part["label"].to_pylist()
        model = train(texts, np.array(labels, np.int64))
        parts = (model.vectors, model.weights, model.bias)
        yield pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in parts], ["vectors", "weights", "bias"])

    rows = labelled.select("doc_id", "text", "label").repartition(1).sortWithinPartitions("doc_id", "label", F.xxhash64("text"))
    trained = rows.mapInArrow(run, "vectors binary, weights binary, bias binary").first()
    if trained is None:
        return train([], np.zeros(0, np.int64))
    vectors, weights, bias = trained
    return ToxicityModel(np.frombuffer(vectors, np.float32).reshape(-1, DIMENSIONS), np.frombuffer(weights).reshape(-1, 2), np.frombuffer(bias))


def training_sample(docs: DataFrame, labels: DataFrame, max_chars: int = MAX_TRAINING_CHARS) -> DataFrame:
    """The texts of labelled documents; a share of them if they are likely to have more than ``max_chars``."""
    labels = labels.select("doc_id", F.col("label").cast("int").alias("label")).filter("doc_id IS NOT NULL AND label IN (0, 1)")
    length = docs.agg(F.avg(F.coalesce(F.length("text"), F.lit(0)))).first()[0] or 0
    share = min(1.0, max_chars / max(1, length * labels.count()))
    sampled = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(1_000_000 * share))
    return docs.select("doc_id", "text").join(small_side(sampled, 4_000_000), "doc_id")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all ``docs`` (``doc_id``, ``text``) as ``labels`` (``doc_id``, ``label`` 0 or 1) mark them.

    Returns ``doc_id`` and ``score``, the chance of label 1, one row for each input row.  Only the text enters a score;
    null and empty texts get the score of an average without subwords.  Without toxic labels every score is 0.  Null
    labels are left out, and a document with several labels trains once for each.
    """
    model = fit(training_sample(docs, labels))
    margins, bias = model.margins().astype(np.float32), float(model.bias[1] - model.bias[0])

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column(0), pa.array(scores(batch.column(1).to_pylist(), margins, bias))], ["doc_id", "score"])

    return per_batch(docs.select(F.col("doc_id").cast("long"), "text"), score, "doc_id long, score double")

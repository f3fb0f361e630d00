"""Quality classifier: kernel ridge regression on document statistics, calibrated.

Random Fourier features approximate a Gaussian kernel over the statistics.  Each partition
of labelled rows sums its part of the normal equations, and the driver adds and solves them.  Isotonic
regression on labelled rows that the fit has not seen turns the result into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.llm.line_rules import repeated_words
from airgrid.llm.tables import per_batch, stored
from airgrid.llm.text import text_bytes, word_hashes
from airgrid.session import ship_package

STATISTICS = (
    "log_words", "word_length", "different_words", "repeated_words", "neighbours_equal", "capitals", "symbols",
    "exclamations", "bars", "stops", "digits", "lines",
)
N_FEATURES = 256
RIDGE = 1e-3
#: Labelled rows beyond this number are sampled by their ids' hashes.
MAX_TRAINING_ROWS = 400_000
TRAINING_PARTITIONS = 32
CALIBRATION_STEPS = 1000

_BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "symbols": b"#*$%&<>", "exclamations": b"!", "bars": b"|", "stops": b".,;:?",
    "digits": b"0123456789", "lines": b"\n",
}


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats``, the ``STATISTICS`` of each whole text; zeros for null and blank texts."""

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(1)
        data, ends = text_bytes(texts)
        words, edges = word_hashes(texts, fold_case=False)
        n, size = np.maximum(np.diff(edges), 1), np.maximum(np.diff(ends), 1)
        equal = np.concatenate([[0], np.cumsum(np.concatenate([[False], words[1:] == words[:-1]])[: len(words)])])
        different = [len(np.unique(words[a:b])) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
        columns = [np.log(n), size / n, np.array(different) / n, repeated_words(words, edges) / n, np.diff(equal[edges]) / n]
        for name in STATISTICS[5:]:
            table = np.zeros(256, bool)
            table[list(_BYTE_CLASSES[name])] = True
            columns.append(np.diff(np.concatenate([[0], np.cumsum(table[data])])[ends]) / size)
        stats = np.stack(columns, axis=1) * (np.diff(edges) > 0)[:, None]
        offsets = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS))
        return pa.record_batch([batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(stats.ravel()))], ["doc_id", "stats"])

    return per_batch(docs.select("doc_id", "text"), measure, "doc_id long, stats array<double>")


class QualityModel:
    """Maps statistics to a score between 0 and 1."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, seed: int = 7):
        random = np.random.default_rng(seed)
        self.mean, self.deviation = mean, np.where(deviation > 1e-12, deviation, 1)
        self.directions = random.normal(size=(len(mean), N_FEATURES)) / np.sqrt(len(mean))
        self.shifts = random.uniform(0, 2 * np.pi, N_FEATURES)
        self.weights = np.zeros(N_FEATURES + 1)
        self.steps, self.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        x = np.clip((stats - self.mean) / self.deviation, -5, 5)
        waves = np.sqrt(2 / N_FEATURES) * np.cos(x @ self.directions + self.shifts)
        return np.concatenate([waves, np.ones((len(x), 1))], axis=1)

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, -1, 2)

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated probabilities; a small part of the raw value keeps the order inside a step."""
        raw = self.raw(stats)
        return 0.99 * np.interp(raw, self.steps, self.levels) + 0.01 * (raw + 1) / 3


def _matrix(stats: pa.Array) -> np.ndarray:
    return stats.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


def fit(labelled: DataFrame, mean: np.ndarray, deviation: np.ndarray) -> QualityModel:
    """Fit on rows (``stats``, ``label``, ``calibrates``); with no rows every score is about a half."""
    model = QualityModel(mean, deviation)
    ship_package(labelled.sparkSession)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((N_FEATURES + 1, N_FEATURES + 2))
        for batch in batches:
            x = model.features(_matrix(batch.column(0)))
            total += x.T @ np.concatenate([x, batch.column(1).to_numpy()[:, None]], axis=1)
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["sums"])

    equations = np.zeros((N_FEATURES + 1, N_FEATURES + 2))
    for row in labelled.filter("NOT calibrates").select("stats", "label").mapInArrow(sums, "sums binary").toLocalIterator():
        equations += np.frombuffer(row.sums).reshape(equations.shape)
    n = equations[-1, -2]
    if not n:
        model.levels = np.array([0.5, 0.5])
        return model
    model.weights = np.linalg.solve(equations[:, :-1] + RIDGE * n * np.eye(N_FEATURES + 1), equations[:, -1])

    def binned(batch: pa.RecordBatch) -> pa.RecordBatch:
        step = np.round(model.raw(_matrix(batch.column(0))) * CALIBRATION_STEPS).astype(np.int64)
        return pa.record_batch([pa.array(step), batch.column(1)], ["step", "label"])

    held = per_batch(labelled.filter("calibrates").select("stats", "label"), binned, "step long, label double")
    bins = sorted(held.groupBy("step").agg(F.count("*"), F.sum("label")).collect())
    if bins:
        model.steps, model.levels = isotonic(np.array(bins, float))
        model.steps = model.steps / CALIBRATION_STEPS
    return model


def isotonic(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over rows (place, count, sum): the blocks' places and rising means."""
    blocks: list[np.ndarray] = []
    for place, n, total in bins:
        blocks.append(np.array([place * n, n, total]))
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = blocks[-1] + last
    pooled = np.array(blocks)
    return pooled[:, 0] / pooled[:, 1], pooled[:, 2] / pooled[:, 1]


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents (``doc_id``, ``text``) as ``labels`` (``doc_id``, ``label`` 0 or 1, ``calibrates``) mark them.

    Returns ``doc_id`` and ``score``, one row for each input row.  Only statistics of the text enter a score.  Null
    labels are left out.
    """
    measured = stored(document_statistics(docs), "statistics")
    columns = [f(F.element_at("stats", i + 1)) for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS))]
    mean, deviation = np.array([x or 0.0 for x in measured.agg(*columns).first()]).reshape(2, -1)
    labels = labels.filter("label IS NOT NULL").select("doc_id", F.col("label").cast("double").alias("label"), "calibrates")
    share = MAX_TRAINING_ROWS / max(1, labels.count())
    sampled = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, share)))
    labelled = stored(measured.join(sampled, "doc_id").select("stats", "label", "calibrates").coalesce(TRAINING_PARTITIONS), "labelled")
    model = fit(labelled, mean, deviation)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column(0), pa.array(model.score(_matrix(batch.column(1))))], ["doc_id", "score"])

    return per_batch(measured, score, "doc_id long, score double")

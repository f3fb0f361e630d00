"""Hard negatives: vectors of another label that an anchor scores almost as high as one of its positives.

Vectors become integers, so inner products are exact.  All rows are scored against all anchors, in blocks.
The anchors of a block form a spanning tree of short edges that hangs on the zero vector.  A candidate's score at
an anchor differs from its score at the anchor's parent by at most the length of the edge between them times the
candidate's own length, so only candidates whose bounds overlap the anchor's window are scored anew.
Windows get narrower as better rows are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.llm.tables import per_batch, stored
from airgrid.session import ship_package, work_dir

#: Anchors that one job broadcasts; more are worked through in further jobs.
WAVE_ANCHORS = 1 << 15
TREE_ANCHORS = 1 << 10
BLOCK_ROWS = 1 << 12
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def integer_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: ``floor(scale * x)`` of ``dims`` components, as packed 32-bit integers.

    Rows with a null id, label or vector, or with a null or non-finite component, are left out.  Missing components
    are 0.  Integers are clipped so that every inner product fits 53 bits (at 64 components beyond 8 million).
    Of rows that share an id, the one with the smallest label and vector stays.
    """
    largest = min(isqrt(2**52 // max(1, dims)), 2**31 - 1)

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column(2)
        lengths = np.diff(lists.offsets.to_numpy())
        values = lists.flatten().to_numpy(zero_copy_only=False).astype(float)
        row = np.repeat(np.arange(len(lengths)), lengths)
        sound = np.bincount(row, ~np.isfinite(values), len(lengths)) == 0
        place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        used = (place < dims) & sound[row]
        matrix = np.zeros((len(lengths), dims), np.int32)
        matrix[row[used], place[used]] = np.clip(np.floor(scale * values[used]), -largest, largest)
        packed = pa.array([x.tobytes() for x in matrix[sound]], pa.binary())
        kept = batch.filter(pa.array(sound))
        return pa.record_batch([kept.column(0), kept.column(1), packed], ["vec_id", "label", "vector"])

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>")).dropna()
    packed = per_batch(rows, pack, "vec_id long, label long, vector binary")
    return packed.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.label", "row.vector")


def near_groups(vectors: np.ndarray, rows: np.ndarray, size: int) -> list[np.ndarray]:
    """Halve ``rows`` along the component that varies most until no group has more than ``size``."""
    if len(rows) <= size:
        return [rows]
    axis = vectors[rows].var(axis=0).argmax()
    rows = rows[vectors[rows, axis].argsort(kind="stable")]
    return [group for half in np.array_split(rows, 2) for group in near_groups(vectors, half, size)]


class AnchorTree:
    """The shortest spanning tree of some anchors and the zero vector, which is its root."""

    def __init__(self, vectors: np.ndarray):
        n = len(vectors)
        self.vectors = vectors
        self.parents = np.full(n, n)
        self.edges = np.linalg.norm(vectors, axis=1)
        depth, left = np.zeros(n + 1, int), np.ones(n, bool)
        for _ in range(n):
            new = np.where(left, self.edges, np.inf).argmin()
            left[new] = False
            depth[new] = depth[self.parents[new]] + 1
            far = np.linalg.norm(vectors - vectors[new], axis=1)
            nearer = left & (far < self.edges)
            self.edges[nearer], self.parents[nearer] = far[nearer], new
        self.levels = [np.flatnonzero(depth[:n] == d) for d in range(1, depth.max() + 1)]

    def scored(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places of rows and anchors whose scores lie between the anchor's ``low`` and ``high``, and the scores."""
        lengths = np.linalg.norm(rows, axis=1)[:, None]
        bound = lengths.max(initial=0) * np.linalg.norm(self.vectors, axis=1).max()
        kind = np.float32 if bound < 2**23 else np.float64
        rows, anchors = rows.astype(kind), self.vectors.astype(kind)
        # Scores known at the nearest scored ancestor, and how far the anchor's own may be from them.
        known, room = np.zeros((2, len(rows), len(anchors) + 1), kind)
        for level in self.levels:
            near = known[:, self.parents[level]]
            # Rounding must not make the bound too small.
            far = room[:, self.parents[level]] + (lengths * self.edges[level] * 1.0001 + 1).astype(kind)
            at, anchor = np.nonzero((near + far >= low[level]) & (near - far <= high[level]))
            if len(at) * 8 > near.size:
                # One matrix product is cheaper than picking so many rows.
                near, far = rows @ anchors[level].T, np.zeros_like(far)
                scores = near[at, anchor]
            else:
                scores = np.einsum("ij,ij->i", rows[at], anchors[level[anchor]])
                near[at, anchor], far[at, anchor] = scores, 0
            known[:, level], room[:, level] = near, far
            anchor = level[anchor]
            inside = (scores >= low[anchor]) & (scores <= high[anchor])
            yield at[inside], anchor[inside], scores[inside].astype(np.int64)


class BestRows:
    """The first ``k`` rows inside each of an anchor's score windows, by falling score, then rising id."""

    def __init__(self, tree: AnchorTree, ids: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, k: int):
        self.tree, self.ids, self.labels, self.same_label, self.k = tree, ids, labels, same_label, k
        self.low, self.high = low.copy(), high
        self.found = np.zeros((3, 0), np.int64)  # window, id, score

    def add(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        """Take in further rows; their ids must be larger than those of earlier ones."""
        n_windows = self.low.shape[1]
        parts = [self.found]
        for at, anchor, scores in self.tree.scored(rows, self.low.min(axis=1), self.high.max(axis=1)):
            fits = ((labels[at] == self.labels[anchor]) == self.same_label) & (ids[at] != self.ids[anchor])
            at, anchor, scores = at[fits], anchor[fits], scores[fits]
            for window in range(n_windows):
                inside = (scores >= self.low[anchor, window]) & (scores <= self.high[anchor, window])
                parts.append(np.stack([anchor[inside] * n_windows + window, ids[at[inside]], scores[inside]]))
        found = np.concatenate(parts, axis=1)
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, rank < self.k]
        full = found[:, rank == self.k - 1]
        self.low.reshape(-1)[full[0]] = full[2] + 1


def best_rows(vectors: DataFrame, searches: list[tuple], dims: int, n_windows: int, k: int) -> DataFrame:
    """``anchor_id``, ``window``, ``vec_id``, ``score``, ``rank``: the first ``k`` rows in each window of all anchors.

    ``searches`` are the arguments of ``BestRows`` for groups of anchors.
    """
    ship_package(vectors.sparkSession)
    shared = vectors.sparkSession.sparkContext.broadcast(searches)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, size = [BestRows(*arguments) for arguments in shared.value], 64
        for batch in batches:
            ids, labels = (batch.column(i).to_numpy() for i in range(2))
            rows = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int32).reshape(len(ids), dims).astype(float)
            start = 0
            while start < len(ids):
                # Small blocks first: they narrow the windows.
                part = slice(start, start + size)
                for group in groups:
                    group.add(ids[part], labels[part], rows[part])
                start, size = start + size, min(2 * size, BLOCK_ROWS)
        for group in groups:
            window, ids, scores = group.found
            columns = [group.ids[window // n_windows], window % n_windows, ids, scores]
            yield pa.record_batch([pa.array(x) for x in columns], ["anchor_id", "window", "vec_id", "score"])

    found = vectors.sortWithinPartitions("vec_id").mapInArrow(search, "anchor_id long, window long, vec_id long, score long")
    in_order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    most_percent: int = 100,
    scale: int = 256,
) -> DataFrame:
    """Mine hard negatives from ``vectors`` (``vec_id``, ``embedding``, ``label``) for the rows where ``is_anchor`` holds.

    A row's score is its inner product with the anchor, both as integers ``floor(scale * x)``; ties go to the smaller id.
    An anchor's positives are its best ``positives`` other rows of its label.  For each of them this returns the best
    ``negatives`` rows of other labels whose score lies between ``least_percent`` and ``most_percent`` of the
    positive's: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.

    ``integer_vectors`` says which rows take part.  ``is_anchor`` may use ``vec_id`` and ``label``.  Anchors without
    a positive or a negative give no rows, and neither do positives with a negative score.
    """
    spark = vectors.sparkSession
    dims = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    rows = stored(integer_vectors(vectors, max(0, dims), scale), "vectors")
    anchors = rows.filter(is_anchor)
    waves = -(-anchors.count() // WAVE_ANCHORS)
    path = work_dir(spark, "negatives")
    for wave in range(waves):
        table = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(waves)) == wave).orderBy("vec_id").toArrow()
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        matrix = np.frombuffer(b"".join(table["vector"].to_pylist()), np.int32).reshape(len(ids), max(0, dims)).astype(float)
        groups = [np.sort(group) for group in near_groups(matrix, np.arange(len(ids)), TREE_ANCHORS) if len(group)]
        trees = [AnchorTree(matrix[group]) for group in groups]
        everything = [(tree, ids[g], labels[g], np.full((len(g), 1), -np.inf), np.full((len(g), 1), np.inf), True, positives) for tree, g in zip(trees, groups)]
        found = best_rows(rows, everything, max(0, dims), 1, positives).toArrow()
        place, rank = np.searchsorted(ids, found["anchor_id"].to_numpy()), found["rank"].to_numpy() - 1
        chosen, scores = np.zeros((2, len(ids), positives), np.int64)
        low, high = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        chosen[place, rank], scores[place, rank] = found["vec_id"].to_numpy(), found["score"].to_numpy()
        low[place, rank] = -(-least_percent * scores[place, rank] // 100)
        high[place, rank] = most_percent * scores[place, rank] // 100
        windows = [(tree, ids[g], labels[g], low[g], high[g], False, negatives) for tree, g in zip(trees, groups)]
        pairs = {"anchor_id": np.repeat(ids, positives), "window": np.tile(np.arange(positives), len(ids))}
        pairs |= {"positive_id": chosen.ravel(), "positive_score": scores.ravel()}
        best = best_rows(rows, windows, max(0, dims), positives, negatives).withColumnRenamed("vec_id", "negative_id")
        best = best.withColumnRenamed("score", "negative_score").join(F.broadcast(spark.createDataFrame(pa.table(pairs))), ["anchor_id", "window"])
        best.select(*(field.split()[0] for field in RESULT.split(", "))).write.mode("append").parquet(path)
    return spark.read.schema(RESULT).parquet(path) if waves else spark.createDataFrame([], RESULT)

"""Exact Jaccard join of documents on their word n-grams, and near-duplicate groups.

Two documents link when the sets of their five-word windows overlap by at least
three quarters of their union.  The work is linear in the corpus except inside families
of documents that share rare windows:

1. Each text becomes a set of window hashes.  Texts with equal sets share a set id and are
   treated as one from here on.
2. A shuffled count finds the windows that several sets hold, in classes of frequency.  A
   Bloom filter that grows with the shared windows carries the classes to all tasks.  It only
   orders the windows from rare to frequent, so a wrong answer costs time, never a link.  Many
   wrong answers would bring unrelated texts together in families, whose cost is not linear.
3. Linked sets share one of their rarest windows, and the smaller set holds it at one of
   its very first positions.  The index list of a window is therefore kept in two position
   blocks, head and tail; lists without a head are skipped.  Sets that meet in a list
   form a family.
4. Inside a family the overlaps of a set with all others come from those of the set before it:
   only the lists of windows in which the two differ are added or taken away.  A large family
   is dealt out in pairs of blocks.
5. Connected components of the links are the groups.

The bounds for the Jaccard limit 3/4: sets of n and m windows link only if they share at
least 3/7 (n + m) windows, so at least 6/7 of the smaller and 3/4 of the larger set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.llm.components import connected_components
from airgrid.llm.count_filter import bucket_bits_for, filter_parts, filter_slices
from airgrid.llm.tables import per_batch, small_side, stored
from airgrid.llm.text import distinct_windows, mixed
from airgrid.session import ship_package

WINDOW_WORDS = 5
FREQUENCY_CLASSES = (2, 8, 64, 512, 4096)
BLOCK_WINDOWS = 1 << 21
#: The filter has 6 bits for each entry up to this size, which about a billion shared windows reach with half as many.
FILTER_PROBES, MAX_FILTER_BYTES = 3, 1 << 28
#: So many sets' family or group labels, two integers each, are broadcast; more are joined by shuffling.
MAX_BROADCAST_SETS = 2_000_000


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document its group of near duplicates, from ``doc_id`` and ``text``.

    Returns ``doc_id``, ``n_shingles`` (size of its window set) and ``component_id``, the smallest
    ``doc_id`` reachable over links, itself included.  Texts with fewer than five words have one
    window, their whole word sequence.  Null, empty and blank texts have none and link with nothing.
    Repeated rows come back once each.  Other columns are ignored.
    """
    sets = stored(document_sets(docs), "sets")
    groups = connected_components(set_links(docs, sets.agg(F.sum("n_shingles")).first()[0] or 0))
    filled, empty = sets.filter("n_shingles > 0"), sets.filter("n_shingles = 0")
    labels = small_side(stored(group_labels(filled, groups), "labels"), MAX_BROADCAST_SETS)
    labelled = filled.join(labels, "set_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return (
        labelled.select("doc_id", "n_shingles", "component_id")
        .union(empty.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    )


def group_labels(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """``set_id`` and ``component_id`` of all sets whose group has more than one document.

    Copies are counted once for each set first, so a text with very many copies is one row from there on.
    """
    members = (
        sets.groupBy("set_id")
        .agg(F.min("doc_id").alias("lowest"), F.count("*").alias("n_docs"))
        .join(groups.select(F.col("node").alias("set_id"), F.col("component").alias("group_id")), "set_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "set_id"))
    )
    lowest = members.groupBy("group_id").agg(F.min("lowest").alias("component_id"), F.sum("n_docs").alias("in_group"))
    return members.join(lowest.filter("in_group > 1"), "group_id").select("set_id", "component_id")


def document_sets(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``set_id``, equal for equal sets."""

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        windows, edges = distinct_windows(batch.column(1), WINDOW_WORDS)
        columns = [batch.column(0), pa.array(np.diff(edges)), pa.array(set_ids(windows, edges))]
        return pa.record_batch(columns, ["doc_id", "n_shingles", "set_id"])

    return per_batch(docs.select("doc_id", "text"), measure, "doc_id long, n_shingles long, set_id long")


def set_ids(windows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One 64-bit id per set of windows."""
    sums = np.zeros(len(windows) + 1, np.uint64)
    np.cumsum(mixed(windows), out=sums[1:])
    return mixed(sums[edges[1:]] - sums[edges[:-1]]).view(np.int64)


def different_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sets of a batch without repetition or empty ones: their windows, offsets and ids."""
    windows, edges = distinct_windows(texts, WINDOW_WORDS)
    ids, sizes = set_ids(windows, edges), np.diff(edges)
    keep = np.zeros(len(ids), bool)
    keep[np.unique(ids, return_index=True)[1]] = True
    keep &= sizes > 0
    return windows[np.repeat(keep, sizes)], np.concatenate([[0], np.cumsum(sizes[keep])]), ids[keep]


def set_links(docs: DataFrame, total_windows: int) -> DataFrame:
    """Pairs of set ids that connect all linked sets; ``total_windows`` only sizes the work."""
    candidates = stored(candidate_sets(docs, shared_windows(docs, total_windows)), "candidates")
    entries = candidates.select("set_id", "n_head", F.posexplode("rare").alias("position", "window"))
    lists = (
        entries.groupBy("window")
        .agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"), F.max(F.expr("position < n_head")).alias("has_head"))
        .filter("low <> high AND has_head")
    )
    meetings = entries.join(lists, "window").filter("set_id <> low").select("set_id", "low").distinct()
    families = connected_components(meetings).select(F.col("node").alias("set_id"), F.col("component").alias("family"))
    return linked_in_families(candidates.select("set_id", "windows").join(small_side(families, MAX_BROADCAST_SETS), "set_id"))


def shared_windows(docs: DataFrame, total_windows: int) -> Broadcast:
    """The filter that tells how many sets hold a window, in ``FREQUENCY_CLASSES``."""
    bits = bucket_bits_for(total_windows)
    slices = filter_slices(
        docs.select("text"), lambda batch: different_sets(batch.column(0))[0], FREQUENCY_CLASSES, bits, FILTER_PROBES, MAX_FILTER_BYTES
    )
    # Every slice has 64 bits at least, so this bound keeps them in one part.
    (whole,) = filter_parts(stored(slices, "filter"), FREQUENCY_CLASSES, bits, MAX_FILTER_BYTES + (8 << bits), FILTER_PROBES)
    return docs.sparkSession.sparkContext.broadcast(whole)


def candidate_sets(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """Sets with a shared window among their rarest quarter.

    Returns ``set_id``, ``windows`` (all, packed), ``rare`` (the shared ones of the rarest quarter, rare
    ones first) and ``n_head``, how many of these stand in the head block.
    """

    def choose(batch: pa.RecordBatch) -> pa.RecordBatch:
        windows, edges, ids = different_sets(batch.column(0))
        classes = shared.value.classes(windows)
        sizes = np.diff(edges)
        alone = np.concatenate([[0], np.cumsum(classes == 0)])[edges]
        alone = np.diff(alone)
        n_rare = sizes - -(-3 * sizes // 4) + 1 - alone
        n_head = np.clip(sizes - -(-6 * sizes // 7) + 1 - alone, 0, None)
        chosen, packed, rare = np.flatnonzero(n_rare > 0), [], []
        for i in chosen.tolist():
            own, of = windows[edges[i] : edges[i + 1]], classes[edges[i] : edges[i + 1]]
            packed.append(own.tobytes())
            rare.append(own[np.argsort(of, kind="stable")][alone[i] : alone[i] + n_rare[i]].view(np.int64))
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in rare])]).astype(np.int32)
        columns = [
            pa.array(ids[chosen]),
            pa.array(packed, pa.binary()),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *rare]))),
            pa.array(n_head[chosen]),
        ]
        return pa.record_batch(columns, ["set_id", "windows", "rare", "n_head"])

    return per_batch(docs.select("text"), choose, "set_id long, windows binary, rare array<long>, n_head long")


def linked_in_families(members: DataFrame) -> DataFrame:
    """Links inside families, from ``set_id``, ``windows`` and ``family``.

    A family of more than ``BLOCK_WINDOWS`` windows is cut into blocks by set id, and every pair of
    blocks is one group of rows, so that no task holds more than two blocks.
    """
    blocks = (
        members.groupBy("family")
        .agg(F.ceil(F.sum(F.length("windows")) / (8 * BLOCK_WINDOWS)).alias("blocks"))
        .filter("blocks > 1")
    )
    dealt = (
        members.join(small_side(blocks, 100_000), "family", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.expr("pmod(set_id, blocks)"))
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select("family", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "set_id", "windows")
    )
    key = ["family", "one", "two"]
    ship_package(members.sparkSession)
    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(_link_groups, "set_id long, root long")


def _link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream sorted rows, and link the sets of each run of equal keys."""
    current, group = None, {}
    for batch in batches:
        found = []
        keys = zip(*(batch.column(i).to_pylist() for i in range(3)))
        for key, set_id, windows in zip(keys, batch.column(3).to_pylist(), batch.column(4)):
            if key != current:
                found.append(linked_sets(group))
                current, group = key, {}
            if set_id not in group:
                group[set_id] = np.frombuffer(windows.as_buffer(), np.uint64).copy()
        yield _edge_batch(found)
    yield _edge_batch([linked_sets(group)])


def _edge_batch(found: list[np.ndarray]) -> pa.RecordBatch:
    edges = np.concatenate([np.zeros((0, 2), np.int64), *found])
    return pa.record_batch([pa.array(edges[:, 0].copy()), pa.array(edges[:, 1].copy())], ["set_id", "root"])


def linked_sets(group: dict[int, np.ndarray]) -> np.ndarray:
    """Rows (set id, set id of its root) that connect the linked sets of a group."""
    if len(group) < 2:
        return np.zeros((0, 2), np.int64)
    ids = np.array(list(group), np.int64)
    order = np.lexsort((ids, [x[0] for x in group.values()]))  # similar sets mostly share their smallest hash
    ids, sets = ids[order], [group[i] for i in ids[order].tolist()]
    sizes = np.array([len(x) for x in sets])
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
    lists = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(names)))])
    own = np.split(codes, np.cumsum(sizes)[:-1])

    def tally(windows: np.ndarray) -> np.ndarray:
        """How many of these windows each set holds."""
        parts = [holders[a:b] for a, b in zip(lists[windows].tolist(), lists[windows + 1].tolist())]
        return np.bincount(np.concatenate(parts), minlength=len(sets)) if parts else 0

    root = np.arange(len(sets))
    shared, before = np.zeros(len(sets), np.int64), own[0][:0]
    for i, windows in enumerate(own):
        new = np.setdiff1d(windows, before, assume_unique=True)
        gone = np.setdiff1d(before, windows, assume_unique=True)
        shared = shared + tally(new) - tally(gone) if len(new) + len(gone) < len(windows) else tally(windows)
        before = windows
        joined = np.unique(root[7 * shared >= 3 * (sizes + sizes[i])])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    linked = np.flatnonzero(root != np.arange(len(sets)))
    return np.stack([ids[linked], ids[root[linked]]], axis=1)

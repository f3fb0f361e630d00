"""A Bloom filter that holds the quantised corpus counts of hashed items.

The items of all rows are counted exactly, in buckets of their hashes, and each bucket fills
its own slice of the filter.  An item is put in once for each class whose least count it
reaches, so probing class after class until one fails gives its count's class back.

The filter grows with what it stores, so its error does not, and is broadcast whole or in parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.llm.tables import per_batch
from airgrid.llm.text import mixed

BUCKET_ITEMS = 1 << 20
#: An entry takes two bits for each probe.  With 6 probes an absent item is found with a chance of about 1 in 250, with 3 of 1 in 16.
PROBES = 6


def counted(sorted_items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values of a sorted array, and how often each occurs."""
    new = np.flatnonzero(np.concatenate([[True], sorted_items[1:] != sorted_items[:-1]])[: len(sorted_items)])
    return sorted_items[new], np.diff(np.append(new, len(sorted_items)))


def bucket_bits_for(expected: int) -> int:
    """How many leading bits of a hash name its bucket, when about ``expected`` items are counted."""
    return min(31, max(4, (expected // BUCKET_ITEMS).bit_length()))


@dataclass
class FilterPart:
    """Some buckets of a filter whose slices are as long as what they store needs, for broadcasting.

    ``starts`` has the first bit of each bucket, or -1 if another part has it.
    """

    least: tuple[int, ...]
    bucket_bits: int
    starts: np.ndarray
    sizes: np.ndarray
    bits: np.ndarray
    probes: int = PROBES

    def classes(self, hashes: np.ndarray) -> np.ndarray:
        """How many of the least counts each item reaches; 0 if its bucket is in another part."""
        bucket = (hashes >> np.uint64(64 - self.bucket_bits)).astype(np.int64)
        keys = (hashes >> np.uint64(32 - self.bucket_bits)) & np.uint64(0xFFFFFFFF)
        left = np.flatnonzero(self.starts[bucket] >= 0)
        start, size, keys = self.starts[bucket][left], self.sizes[bucket][left].astype(np.uint64), keys[left]
        found = np.zeros(len(hashes), np.uint8)
        for level in range(len(self.least)):
            for probe in range(self.probes):
                at = start + _slice_places(keys, level, probe, size)
                hit = (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0
                left, start, size, keys = left[hit], start[hit], size[hit], keys[hit]
            if not len(left):
                break
            found[left] += 1
        return found


def _slice_places(keys: np.ndarray, level: int, probe: int, size: np.ndarray | np.uint64) -> np.ndarray:
    return (mixed(keys ^ np.uint64((level * PROBES + probe + 1) << 40)) % size).astype(np.int64)


def filter_slices(
    df: DataFrame, items: Callable[[pa.RecordBatch], np.ndarray], least: tuple[int, ...], bucket_bits: int, probes: int = PROBES,
    max_bytes: int | None = None,
) -> DataFrame:
    """``bucket`` and ``bits``: a filter with the counts of all hashes that ``items`` finds, slice by slice.

    A slice has two bits a probe for every class that a key reaches, so its error does not depend on how much is
    counted.  Only a filter that would take more than ``max_bytes`` gets fewer, and then overestimates more often.
    """
    longest = (8 * max_bytes >> bucket_bits) if max_bytes else 1 << 62

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, counts = counted(np.sort(items(batch) >> np.uint64(32 - bucket_bits)))
        buckets, first = np.unique(keys >> np.uint64(32), return_index=True)
        spans = list(zip(first.tolist(), [*first[1:].tolist(), len(keys)]))
        packed = [[x[a:b].tobytes() for a, b in spans] for x in (keys.astype(np.uint32), counts.astype(np.uint32))]
        columns = [pa.array(buckets.astype(np.int64)), *(pa.array(x, pa.binary()) for x in packed)]
        return pa.record_batch(columns, ["bucket", "keys", "counts"])

    def fill(parts: pa.Table) -> pa.Table:
        keys, counts = (np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in parts[n]]) for n in ("keys", "counts"))
        order = np.argsort(keys)
        keys, n = counted(keys[order])
        sums = np.add.reduceat(counts[order].astype(np.int64), np.cumsum(n) - n)
        size = max(64, min(longest, 2 * probes * int(np.searchsorted(np.array(least), sums, "right").sum())) // 64 * 64)
        bits = np.zeros(size, bool)
        for level, count in enumerate(least):
            for probe in range(probes):
                bits[_slice_places(keys[sums >= count].astype(np.uint64), level, probe, np.uint64(size))] = True
        return pa.table({"bucket": parts["bucket"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    parts = per_batch(df, count, "bucket long, keys binary, counts binary")
    return parts.groupBy("bucket").applyInArrow(fill, "bucket long, bits binary")


def filter_parts(slices: DataFrame, least: tuple[int, ...], bucket_bits: int, max_bytes: int, probes: int = PROBES) -> Iterator[FilterPart]:
    """The stored ``slices`` in parts of at most ``max_bytes``, or one slice; at least one part."""
    sizes, groups, full = slices.select("bucket", F.length("bits")).orderBy("bucket").collect(), [[]], 0
    for bucket, size in sizes:
        if groups[-1] and full + size > max_bytes:
            groups.append([])
            full = 0
        groups[-1].append(bucket)
        full += size
    for group in groups:
        starts, lengths = np.full(1 << bucket_bits, -1), np.zeros(1 << bucket_bits, np.int64)
        bits, at = [np.zeros(0, np.uint8)], 0
        for row in slices.filter(F.col("bucket").isin(group)).toLocalIterator() if group else ():
            bits.append(np.frombuffer(row.bits, np.uint8))
            starts[row.bucket], lengths[row.bucket] = at, 8 * len(bits[-1])
            at += 8 * len(bits[-1])
        yield FilterPart(least, bucket_bits, starts, lengths, np.concatenate(bits), probes)

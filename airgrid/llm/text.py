"""Vectorised hashing of the words of whole Arrow text columns.

Words are the runs of bytes other than space and the control characters 0x09 to 0x0D.
Every word becomes a 64-bit hash; word windows are combined from the hashes of their
words.  Texts are worked through in blocks that fit the cache, so a very long text takes no more
memory than its words' hashes.  Two different words share a hash with a chance of about
1 in 2**64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\f\r"
BLOCK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def byte_values(fold_case: bool) -> np.ndarray:
    """The value of each byte inside a word hash; 0 for spaces."""
    values = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        values[65:91] += np.uint64(32)
    values = mixed(values)
    values[np.frombuffer(SPACES, np.uint8)] = 0
    return values


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the offsets where its texts start and end; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), np.zeros(len(ends), np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def _cut(data: np.ndarray, edges: np.ndarray, start: int, is_space: np.ndarray) -> int:
    """Where a block from ``start`` ends: at the end of a text, or else at a space."""
    if start + BLOCK_BYTES >= len(data):
        return len(data)
    edge = int(edges[np.searchsorted(edges, start + BLOCK_BYTES, "right") - 1])
    if edge > start:
        return edge
    at = start + BLOCK_BYTES
    while at < len(data):
        spaces = np.flatnonzero(is_space[data[at : at + BLOCK_BYTES]])
        if len(spaces):
            at += int(spaces[0])
            break
        at += BLOCK_BYTES
    return min(at, int(edges[np.searchsorted(edges, start, "right")]))


def word_hashes(texts: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and the offsets at which each text's words start.

    ``fold_case`` treats A-Z as a-z.
    """
    data, edges = text_bytes(texts)
    values = byte_values(fold_case)
    is_space = values == 0
    hashes, starts, start = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while start < len(data):
        end = _cut(data, edges, start, is_space)
        block = values[data[start:end]]
        solid = block != 0
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        inner = edges[np.searchsorted(edges, start) : np.searchsorted(edges, end)] - start
        first[inner] = solid[inner]
        at = np.flatnonzero(first)
        if len(at):
            lengths = np.diff(np.append(at, len(block)))
            place = np.arange(at[0], len(block)) - np.repeat(at, lengths)
            powers = np.full(int(lengths.max()), _BASE)
            powers[0] = 1
            np.multiply.accumulate(powers, out=powers)
            hashes.append(mixed(np.add.reduceat(block[at[0] :] * powers[place], at - at[0])))
            starts.append(at + start)
        start = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), edges)


def window_hashes(words: np.ndarray, edges: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words inside each text, and each text's offsets in them.

    A text with words, but fewer than ``size``, has one window: its whole word sequence.
    """
    counts = np.diff(edges)
    left = np.repeat(edges[1:], counts) - np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for k, factor in enumerate(mixed(np.arange(1, size + 1, dtype=np.uint64))):
        n = max(0, len(words) - k)
        total[:n] += np.where(left[:n] > k, words[k:] * factor, np.uint64(0))
    keep = left >= size
    short = (counts > 0) & (counts < size)
    keep[edges[:-1][short]] = True
    kept = np.where(counts >= size, counts - size + 1, short)
    return mixed(total[keep]), np.concatenate([[0], np.cumsum(kept)])


def distinct_windows(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of window hashes in ascending order, and the sets' offsets."""
    windows, edges = window_hashes(*word_hashes(texts), size)
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        windows[start:end].sort()
    new = np.ones(len(windows), bool)
    new[1:] = windows[1:] != windows[:-1]
    new[edges[:-1][np.diff(edges) > 0]] = True
    return windows[new], np.concatenate([[0], np.cumsum(new)])[edges]


def binary_column(parts: list[np.ndarray]) -> pa.Array:
    """One binary value for each array."""
    return pa.array([part.tobytes() for part in parts], pa.binary())

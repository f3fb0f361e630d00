"""Alignment of two tokenizers over the same texts.

Both sides encode a text with a space before it, so their tokens cover the same bytes.  Inside a batch, merge_asof
keyed by document finds for each token's start the token of the other side that covers it.  Both directions
together give all pairs of overlapping tokens, and where tokens of both sides end together a group is complete.

How many documents hold a pair of token ids linked is counted over the whole corpus.  The most frequent
pairs are broadcast, up to ``MAX_SHARED_PAIRS``; the others are joined.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airgrid.llm import bpe
from airgrid.llm.tables import frequent_from, per_batch, stored

PIECES_FILE = "piece_bpe_32k.model"
MAX_SHARED_PAIRS = 1 << 20
#: How much text is aligned at once; its tokens take a few hundred times that.
TEXT_BYTES = 1 << 20


def pieces_path(folder: str | None = None) -> str:
    """The piece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES_FILE)


class ByteTokens:
    """Byte-level BPE by a rank file."""

    def __init__(self, path: str):
        self.tokenizer = bpe.Tokenizer(path)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text with a space before it."""
        return [self.tokenizer.encode(" " + text) for text in texts]

    def tokens(self) -> np.ndarray:
        """The bytes of each id."""
        return _byte_tokens(self.tokenizer.content)


class PieceTokens:
    """Pieces of a sentencepiece model, which puts the space before a text itself."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.content = file.read()

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text."""
        return _processor(self.content).encode(texts, num_threads=1)

    def tokens(self) -> np.ndarray:
        """The bytes of each id."""
        return _piece_tokens(self.content)


@cache
def _byte_tokens(content: bytes) -> np.ndarray:
    ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in content.splitlines() if line)}
    return np.array([ranks.get(i, b"") for i in range(max(ranks) + 1)], object)


@cache
def _processor(content: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=content)


@cache
def _piece_tokens(content: bytes) -> np.ndarray:
    model = _processor(content)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return np.array([bytes([int(x[3:5], 16)]) if model.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)], object)


@cache
def _decimals(size: int) -> np.ndarray:
    """Each id with the sign after it: more ids of its side, the other side, or the next group."""
    return np.array([f"{i}{sign}" for i in range(size) for sign in ",|;"], object)


class Alignment:
    """The tokens of both sides of some texts, side by side.

    Null and empty texts, and texts that a side does not give back byte by byte, have no tokens.
    """

    def __init__(self, texts: list[str | None], sides: tuple):
        encoded = [side.encode([text or "" for text in texts]) for side in sides]
        whole = [b" " + text.encode() if text else None for text in texts]
        counts = [np.fromiter(map(len, x), np.int64, len(x)) for x in encoded]
        ids = [np.fromiter(chain.from_iterable(x), np.int64, n.sum()) for x, n in zip(encoded, counts)]
        del encoded
        tokens = [side.tokens() for side in sides]
        sound = np.ones(len(texts), bool)
        for known, x, n in zip(tokens, ids, counts):
            parts, edges = known[x].tolist(), [0, *np.cumsum(n).tolist()]
            sound &= np.fromiter((b"".join(parts[a:b]) == t for a, b, t in zip(edges, edges[1:], whole)), bool, len(texts))
        self.ids = [x[np.repeat(sound, n)] for x, n in zip(ids, counts)]
        self.counts = [n * sound for n in counts]
        self.texts = [np.repeat(np.arange(len(texts)), n) for n in self.counts]
        lengths = [np.fromiter(map(len, known), np.int64, len(known))[x] for known, x in zip(tokens, self.ids)]
        # Byte offsets run on from text to text; both sides have the same bytes.
        ends = [np.cumsum(x) for x in lengths]
        self.starts = [end - x for end, x in zip(ends, lengths)]
        self.sizes = [len(x) for x in tokens]
        at = np.searchsorted(ends[1], ends[0])
        left = ends[1][at] == ends[0]
        right = np.zeros(len(ends[1]), bool)
        right[at[left]] = True
        #: Whether each token ends a group.
        self.closes = (left, right)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The places of the left and the right token of every overlapping pair."""
        left, right = (pd.DataFrame({"start": s, "text": t, "place": np.arange(len(s))}) for s, t in zip(self.starts, self.texts))
        covering = [pd.merge_asof(x[["start", "text"]], y, on="start", by="text")["place"].to_numpy(np.int64) for x, y in ((left, right), (right, left))]
        # Tokens that start together were found from the left already.
        new = np.flatnonzero(self.starts[0][covering[1]] != self.starts[1])
        return np.concatenate([left["place"], covering[1][new]]), np.concatenate([covering[0], new])

    def groups(self) -> list[str]:
        """The groups of each text: ids by comma, both sides parted by a bar, groups by semicolon."""
        part = np.concatenate([2 * (np.cumsum(closes) - closes) + side for side, closes in enumerate(self.closes)])
        order = np.argsort(part, kind="stable")
        # Only the last token of its side ends a group.
        signs = np.concatenate([closes * (1 + side) for side, closes in enumerate(self.closes)])
        words = _decimals(max(self.sizes))[(3 * np.concatenate(self.ids) + signs)[order]].tolist()
        edges = np.concatenate([[0], np.cumsum(sum(self.counts))]).tolist()
        return ["".join(words[a:b])[:-1] for a, b in zip(edges, edges[1:])]


def token_groups(docs: DataFrame, sides: tuple) -> DataFrame:
    """``doc_id`` and ``groups``: which tokens of both sides cover the same bytes, as ``Alignment.groups`` writes them."""

    def align(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column(0), pa.array(Alignment(batch.column(1).to_pylist(), sides).groups(), pa.string())], ["doc_id", "groups"])

    return per_batch(docs.select(F.col("doc_id").cast("long"), "text"), align, "doc_id long, groups string", TEXT_BYTES)


def linked_pairs(docs: DataFrame, sides: tuple) -> DataFrame:
    """One row per document: counts, the digest of its groups, and its different linked ``pairs`` with their ``times``.

    A pair is one number: the left id times the right side's vocabulary size, plus the right id.
    """

    def align(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = Alignment(batch.column(2).to_pylist(), sides)
        left, right = found.links()
        texts, space = found.texts[0][left], found.sizes[0] * found.sizes[1]
        keys, times = np.unique(texts * space + found.ids[0][left] * found.sizes[1] + found.ids[1][right], return_counts=True)
        offsets = pa.array(np.searchsorted(keys, np.arange(batch.num_rows + 1) * space).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (keys % space, times.astype(np.int32))]
        digests = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in found.groups()]
        counts = [*found.counts, *(np.bincount(x, minlength=batch.num_rows) for x in (found.texts[0][found.closes[0]], texts))]
        columns = [*batch.columns[:2], *map(pa.array, counts), pa.array(digests, pa.string()), *lists]
        return pa.record_batch(columns, ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
    return per_batch(rows, align, schema, TEXT_BYTES)


def pair_counts(linked: DataFrame, right_size: int) -> DataFrame:
    """``pair``, ``n`` (documents that have it linked) and ``best`` (no pair with the same left id has more)."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x) for x in np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)], ["pair", "n"])

    counts = per_batch(linked.select("pairs"), count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.expr(f"pair DIV {right_size}")))
    return counts.select("pair", "n", (F.col("n") == most).alias("best"))


def align_tokenizers(docs: DataFrame, left: ByteTokens | PieceTokens, right: ByteTokens | PieceTokens) -> DataFrame:
    """How the tokens of ``left`` (a) and ``right`` (b) meet in each text of ``docs`` (``doc_id``, ``text``).

    Returns per row ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (overlapping token pairs), ``n_best`` (links
    whose id pair is linked in as many documents as any with the same left id), ``count_sum`` (those numbers of
    documents, summed over the links) and ``groups_sha256`` (of ``Alignment.groups``).  ``Alignment`` says which texts
    have no tokens; their numbers are 0 and their digest is empty.  Repeated rows count once each.
    """
    linked = stored(linked_pairs(docs, (left, right)), "linked")
    counts = stored(pair_counts(linked, len(right.tokens())), "pair-counts")
    least = frequent_from(counts, MAX_SHARED_PAIRS)
    frequent = counts.filter(F.col("n") >= least).orderBy("pair").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(tuple(frequent[x].to_numpy() for x in ("pair", "n", "best")))

    def look_up(batch: pa.RecordBatch) -> pa.RecordBatch:
        known, n, best = shared.value
        pairs, times = (batch[x].flatten().to_numpy() for x in ("pairs", "times"))
        row = np.repeat(np.arange(batch.num_rows), np.diff(batch["pairs"].offsets.to_numpy()))
        at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        hit = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
        weights = (times[hit] * best[at[hit]], times[hit] * n[at[hit]])
        # Sums over whole numbers, exact below 2**53.
        sums = [np.bincount(row[hit], x, batch.num_rows).astype(np.int64) for x in weights]
        offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row[~hit], minlength=batch.num_rows))]).astype(np.int32))
        others = [pa.ListArray.from_arrays(offsets, pa.array(x[~hit])) for x in (pairs, times)]
        return pa.record_batch([*batch.columns[:7], *map(pa.array, sums), *others], [*names, "best", "sum", "pairs", "times"])

    names = linked.columns[:7]
    schema = linked.withColumn("best", F.lit(0).cast("long")).withColumn("sum", F.lit(0).cast("long")).select(*names, "best", "sum", "pairs", "times").schema
    found = per_batch(linked, look_up, schema)
    rare = (
        found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
        .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
        .join(counts.filter(F.col("n") < least), "pair")
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    )
    more = {name: F.coalesce(f"more_{name}", F.lit(0)) for name in ("best", "sum")}
    return found.join(rare, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        (F.col("best") + more["best"]).alias("n_best"),
        (F.col("sum") + more["sum"]).alias("count_sum"),
        "groups_sha256",
    )

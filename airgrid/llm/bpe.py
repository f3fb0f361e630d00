"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pieces by a split pattern, and the bytes of each piece are merged by rank.
Long texts are shared out: overlapping chunks are pre-tokenised in parallel, and where the piece
boundaries of two neighbours agree inside their overlap they have resynchronised, so the
text can be cut there.  The parts between the cuts are encoded in parallel and their ids joined.
Short texts are encoded in one go where they are read.  Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cache, partial

import pyarrow as pa
import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airgrid.llm.tables import free_name, per_batch
from airgrid.session import ship_package

#: How rank files of this kind expect a text to be split.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10

#: The longest contraction; a piece may change if its text ends sooner.
_LOOKAHEAD = 3
#: The library's pattern matcher runs out of stack on longer runs of white space.
_LONG_SPACE = regex.compile(r"[^\S\x1c-\x1f]{2000,}")


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


class Tokenizer:
    """Encodes and decodes on executors; carries the rank file's content, under 1 MB, with it."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.content = file.read()

    def encode(self, text: str) -> list[int]:
        """Ids of a text without special tokens."""
        encoding, ids, start = _encoding(self.content), [], 0
        for run in _LONG_SPACE.finditer(text):
            # All but the last space are one piece, which the next piece may take; at the end it takes all.
            end = run.end() - (run.end() < len(text))
            ids += encoding.encode_ordinary(text[start : run.start()])
            ids += encoding._encode_single_piece(text[run.start() : end])
            start = end
        return ids + encoding.encode_ordinary(text[start:])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes behind ids."""
        return _encoding(self.content).decode_bytes(ids.tolist())


@cache
def _encoding(content: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_column(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text: str = "text",
    ids: str = "token_ids",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add the binary column ``ids``: each text's token ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids.  Repeated rows stay; a column already called ``ids`` is replaced.
    """
    docs = docs.drop(ids)
    is_long = F.coalesce(F.length(text), F.lit(0)) > chunk_chars
    short = _encode_rows(docs.filter(~is_long), tokenizer, text, ids)
    key = free_name(docs, "_text_key")
    long = docs.filter(is_long).withColumn(key, F.sha2(text, 256))
    texts = long.select(F.col(key).alias("_text_key"), F.col(text).alias("text")).dropDuplicates(["_text_key"])
    parts = texts.join(cut_places(texts, chunk_chars, overlap_chars), "_text_key", "left")
    encoded = (
        _encode_rows(_map_rows(parts, _parts, "_text_key string, part long, text string").repartition("_text_key", "part"), tokenizer, "text", "ids")
        .groupBy("_text_key")
        .agg(F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("parts"))
        .select("_text_key", F.expr("unhex(array_join(transform(parts, p -> hex(p.ids)), ''))").alias(ids))
    )
    return short.unionByName(long.join(encoded.withColumnRenamed("_text_key", key), key).drop(key))


def decode_column(docs: DataFrame, tokenizer: Tokenizer, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the binary column ``decoded``: the bytes that the packed ids stand for; null ids give null."""
    return _add_binary(docs, ids, decoded, lambda packed: tokenizer.decode(np.frombuffer(packed, "<u4")))


def _encode_rows(docs: DataFrame, tokenizer: Tokenizer, text: str, ids: str) -> DataFrame:
    return _add_binary(docs, text, ids, lambda x: np.array(tokenizer.encode(x or ""), "<u4").tobytes(), nulls=True)


def _add_binary(docs: DataFrame, source: str, target: str, function: Callable, nulls: bool = False) -> DataFrame:
    docs = docs.drop(target)
    place = docs.columns.index(source)

    def add(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = [function(x) if nulls or x is not None else None for x in batch.column(place).to_pylist()]
        return pa.record_batch([*batch.columns, pa.array(values, pa.binary())], [*batch.schema.names, target])

    schema = docs.withColumn(target, F.lit(b"")).schema
    return per_batch(docs, add, schema)


def cut_places(texts: DataFrame, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Where long texts can be cut: ``_text_key`` and ``cuts``, ascending character offsets.

    Neighbouring chunks agree on a boundary in their overlap once both have resynchronised.  From the
    first overlap without such a boundary on, a text stays in one part.
    """
    sizes = {"chunk_chars": chunk_chars, "overlap_chars": overlap_chars}
    chunks = _map_rows(texts, partial(_chunks, **sizes), "_text_key string, chunk long, start long, text string").repartition("_text_key", "chunk")
    in_order = Window.partitionBy("_text_key").orderBy("overlap")
    return (
        _map_rows(chunks, partial(_boundaries, **sizes), "_text_key string, overlap long, place long")
        .groupBy("_text_key", "overlap", "place")
        .count()
        .filter("count = 2")
        .groupBy("_text_key", "overlap")
        .agg(F.min("place").alias("place"))
        .withColumn("unbroken", F.row_number().over(in_order) == F.col("overlap"))
        .filter("unbroken")
        .groupBy("_text_key")
        .agg(F.array_sort(F.collect_list("place")).alias("cuts"))
    )


def _map_rows(df: DataFrame, function: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """Turn each row into the rows that ``function`` yields for it, a batch at a time."""
    ship_package(df.sparkSession)
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                found = list(function(*row))
                if found:
                    yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*found)))))

    return df.mapInArrow(run, schema)


def _chunks(key: str, text: str, *, chunk_chars: int, overlap_chars: int) -> Iterator[tuple]:
    for chunk, start in enumerate(range(0, max(1, len(text) - overlap_chars), chunk_chars)):
        yield key, chunk, start, text[start : start + chunk_chars + overlap_chars]


def _boundaries(key: str, chunk: int, start: int, text: str, *, chunk_chars: int, overlap_chars: int) -> Iterator[tuple]:
    """Piece boundaries after a character other than white space in the overlaps with both neighbours.

    Overlap k lies between chunks k - 1 and k.
    """
    for piece in regex.finditer(PATTERN, text):
        end = piece.end()
        if text[end - 1].isspace() or end > len(text) - _LOOKAHEAD:
            continue
        if chunk and end < overlap_chars:
            yield key, chunk, start + end
        if end > chunk_chars:
            yield key, chunk + 1, start + end


def _parts(key: str, text: str, cuts: list[int] | None) -> Iterator[tuple]:
    edges = [0, *(cuts or []), len(text)]
    for part, (start, end) in enumerate(zip(edges, edges[1:])):
        yield key, part, text[start:end]

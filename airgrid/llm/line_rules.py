"""Quality rules: repeated passages inside a document, and lines that a host repeats across documents.

The words of every line are hashed without regard to case and spacing.  A line that more
than a tenth of a host's different texts share (twenty at least) is boilerplate: it is taken away
from all documents but the first that has it, and a document that loses more than four
fifths of its words is rejected.  Exact copies count as one text, so copying a document
does not turn its lines into boilerplate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.llm.tables import per_batch, small_side, stored
from airgrid.llm.text import SPACES, mixed, text_bytes, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_SHARE = 0.2
MAX_HOST_SHARE = 0.1
MIN_LINE_TEXTS = 20
MIN_SHARE_LEFT = 0.2

_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def line_rules(docs: DataFrame) -> DataFrame:
    """Judge documents from ``doc_id``, ``text`` and ``source`` (the host); one row for each input row.

    Returns ``doc_id``, the measures ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``
    (words in five-word windows found twice or more), ``base_failed``, ``kept`` and ``boilerplate_words``.
    Null and blank texts have no words and fail.  Null hosts count as one host.
    """
    measured = stored(measure(docs), "lines")
    return _judged(measured, _boilerplate(measured)).drop("row")


def clean_texts(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with boilerplate lines cut from ``text``; all columns stay.

    Rows that share an id are one document: it stays if one of its rows is kept, and it keeps a line
    if one of its rows is the first to have it.
    """
    measured = stored(measure(docs), "lines")
    boilerplate = stored(_boilerplate(measured), "found")
    kept = _judged(measured, boilerplate).groupBy("doc_id").agg(F.max("kept").alias("_kept"))
    cut = (
        boilerplate.groupBy("doc_id", "host", "line")
        .agg(F.max("is_first").alias("is_first"))
        .filter("NOT is_first")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("host", "line")).alias("_cut"))
    )
    changes = kept.join(cut, "doc_id", "left").filter("NOT _kept OR _cut IS NOT NULL")
    joined = docs.join(changes, "doc_id", "left").filter("_kept IS NULL OR _kept")
    lines = F.expr("transform(filter(_cut, x -> x.host = coalesce(source, '')), x -> x.line)")
    names = docs.columns
    at = names.index("text")

    def rewrite(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(at).to_pylist()
        for i, own in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
            if own and texts[i]:
                texts[i] = _without(texts[i], own)
        columns = [*batch.columns[:at], pa.array(texts, batch.column(at).type), *batch.columns[at + 1 : -1]]
        return pa.record_batch(columns, names)

    return per_batch(joined.select(*names, lines.alias("_lines")), rewrite, docs.schema)


def _boilerplate(measured: DataFrame) -> DataFrame:
    """Every row's boilerplate lines with their words, and whether the row is the first to have them."""
    texts = measured.groupBy("host", "text_key").agg(F.min("row").alias("row"))
    limits = texts.groupBy("host").agg(F.greatest(F.count("*") * MAX_HOST_SHARE, F.lit(MIN_LINE_TEXTS)).alias("limit"))
    lines = measured.select("row", "doc_id", "host", "text_key", F.inline("lines"))
    boilerplate = (
        lines.groupBy("host", "line", "text_key")
        .agg(F.min("row").alias("first_row"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("n_texts"), F.min("first_row").alias("first_row"))
        .join(small_side(limits, 100_000), "host")
        .filter("n_texts > limit")
        .select("host", "line", "first_row")
    )
    return lines.join(small_side(stored(boilerplate, "boilerplate"), 1_000_000), ["host", "line"]).select(
        "row", "doc_id", "host", "line", "words", (F.col("row") == F.col("first_row")).alias("is_first")
    )


def _judged(measured: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """The measures and verdict of each row."""
    removed = boilerplate.filter("NOT is_first").groupBy("row").agg(F.sum("words").alias("boilerplate_words"))
    failed = F.expr(f"n_words < {MIN_WORDS} OR n_repeat_words > {MAX_REPEATED_SHARE} * n_words")
    return (
        measured.drop("lines", "host", "text_key")
        .join(removed, "row", "left")
        .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.expr(f"n_words - boilerplate_words >= {MIN_SHARE_LEFT} * n_words"))
        .select("row", "doc_id", *(x.split()[0] for x in _MEASURES.split(", ")), "base_failed", "kept", "boilerplate_words")
    )


def measure(docs: DataFrame) -> DataFrame:
    """Per input row its measures, the hashes and word counts of its different lines, and a key of these."""
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("source", F.lit("")).alias("host"), "text"
    )
    schema = f"row long, doc_id long, host string, {_MEASURES}, text_key long, lines array<struct<line: long, words: long>>"
    return per_batch(rows, _measure, schema)


def _measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch.column(3)
    data, edges = text_bytes(texts)
    spaces, symbols = np.zeros(256, bool), np.zeros(256, bool)
    spaces[list(SPACES)], symbols[list(SYMBOLS)] = True, True
    letters = ~spaces
    letters[0x80:0xC0] = False  # bytes inside a character

    def count(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(table[data])])[edges])

    words, starts = word_hashes(texts, fold_case=False)
    n_dup_lines, lines, owners = np.zeros(len(texts), np.int64), [], []
    for i, (start, end) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
        own = [line for line in data[start:end].tobytes().split(b"\n") if line and not line.isspace()]
        n_dup_lines[i] = len(own) - len(set(own))
        lines += own
        owners.append(len(own))
    keys, hosts_lines, offsets = _line_table(lines, np.repeat(np.arange(len(texts)), owners), len(texts))
    columns = [
        *batch.columns[:3],
        *map(pa.array, (np.diff(starts), count(letters), count(symbols), n_dup_lines, repeated_words(words, starts), keys)),
        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), hosts_lines),
    ]
    names = ["row", "doc_id", "host", *(x.split()[0] for x in _MEASURES.split(", ")), "text_key", "lines"]
    return pa.record_batch(columns, names)


def _line_hashes(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each line's words, and their number."""
    words, starts = word_hashes(pa.array(lines, pa.binary()))
    n = np.diff(starts)
    place = np.arange(len(words)) - np.repeat(starts[:-1], n)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * mixed(place.astype(np.uint64) + np.uint64(1)))])
    return mixed(sums[starts[1:]] - sums[starts[:-1]]), n


def _without(text: str, cut: list[int]) -> str:
    """``text`` without the lines whose hashes are in ``cut``; blank lines stay."""
    lines = text.split("\n")
    hashes, n = _line_hashes([line.encode() for line in lines])
    stays = (n == 0) | ~np.isin(hashes.view(np.int64), np.array(cut, np.int64))
    return "\n".join(line for line, keep in zip(lines, stays.tolist()) if keep)


def _line_table(lines: list[bytes], owners: np.ndarray, n_texts: int) -> tuple[np.ndarray, pa.StructArray, np.ndarray]:
    """The different lines of each text with their words in all, their offsets, and one key per text."""
    hashes, n = _line_hashes(lines)
    order = np.lexsort((hashes, owners))
    hashes, owners, n = hashes[order], owners[order], n[order]
    new = np.ones(len(lines), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    first = np.flatnonzero(new)
    n = np.add.reduceat(n, first) if len(first) else n
    hashes, offsets = hashes[first], np.searchsorted(owners[first], np.arange(n_texts + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes ^ n.astype(np.uint64)))])
    table = pa.StructArray.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["line", "words"])
    return (sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64), table, offsets


def repeated_words(words: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many words of each text stand in a window that the text has twice or more."""
    windows, starts = window_hashes(words, edges, WINDOW_WORDS)
    found = np.zeros(len(edges) - 1, np.int64)
    for i, (start, end) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
        own = np.sort(windows[start:end])
        again = own[1:][own[1:] == own[:-1]]
        if len(again):
            at = np.flatnonzero(np.isin(windows[start:end], again))
            covered = np.zeros(end - start + WINDOW_WORDS, np.int64)
            covered[at] += 1
            covered[at + WINDOW_WORDS] -= 1
            found[i] = np.count_nonzero(np.cumsum(covered))
    return found

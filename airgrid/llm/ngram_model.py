"""A bigram language model whose counts live in a log-frequency Bloom filter.

All words and word pairs of the training texts are counted.  The filter keeps the quantised logarithm of every
count and is broadcast; repeated membership probes give a count's class back.  A pair's probability is its share among
the pairs that begin with the same word, mixed with the probability of the single word.  How much weight the
pair gets depends on how frequent the first word is: it is the share of training pairs after such words that occur
again.  Counts of pairs are rounded down and those of first words up, so the probabilities after a word
sum to at most 1, but for the rare pairs that the filter takes for more frequent than they are.

The exact word counts also give a plain add-one unigram score for comparison.  The most frequent words are
broadcast, up to ``MAX_FREQUENT_WORDS``; for the comparison the others are joined, and the model finds them in the filter.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgrid.llm.count_filter import FilterPart, bucket_bits_for, counted, filter_parts, filter_slices
from airgrid.llm.tables import frequent_from, per_batch, stored
from airgrid.llm.text import mixed, word_hashes

#: The end of every text, counted as a word; it also stands before the first word.
END = np.uint64(0x454E44)
#: Classes of counts: the first whole numbers, then half a power of two apart.
LEAST_COUNTS = (1, 2, 3, *(m << n for n in range(1, 40) for m in (2, 3)))
MAX_FREQUENT_WORDS = 1 << 20
#: The filter is broadcast in parts of this size; each further part is one more pass over the texts.
MAX_FILTER_BYTES = 256 << 20
#: Exact counts are stored as 64 steps for each power of two, others as this plus their class.
STEPS, FROM_FILTER = 64, 10_000

_PAIR = np.uint64(0x9E6C63D0876A9A35)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text with its end, and the texts' offsets in them."""
    words, edges = word_hashes(texts)
    return np.insert(words, edges[1:], END), edges + np.arange(len(edges))


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """The hash of each token with the one before it."""
    before = np.concatenate([[END], tokens[:-1]])[: len(tokens)]
    return mixed(before * _PAIR + tokens)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` over all texts, ends included."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, n = counted(np.sort(tokens_of(batch.column(0))[0]))
        return pa.record_batch([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return per_batch(texts.select("text"), count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_codes(counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """One 16-bit number for each word's count: exact where it is known, else its class."""
    exact = 1 + np.floor(STEPS * np.log2(np.maximum(counts, 1)) + 1e-9)
    return np.where(counts > 0, exact, np.where(classes > 0, FROM_FILTER + classes.astype(np.int64), 0)).astype(np.uint16)


def code_ranges() -> tuple[np.ndarray, np.ndarray]:
    """The smallest and the largest count that each code can stand for."""
    low, high = np.zeros((2, 1 << 16))
    steps = np.arange(1, FROM_FILTER)
    low[steps] = np.minimum(2.0 ** ((steps - 1) / STEPS), 1e300)
    high[steps] = np.minimum(2.0 ** (steps / STEPS), 1e300)
    low[1] = high[1] = 1
    classes = FROM_FILTER + 1 + np.arange(len(LEAST_COUNTS) - 1)
    low[classes], high[classes] = LEAST_COUNTS[:-1], np.array(LEAST_COUNTS[1:]) - 1
    return low, high


def repeat_weights(measured: DataFrame) -> np.ndarray:
    """For each power of two of the first word's count: which share of its training pairs occurs more than once."""
    low, _ = code_ranges()
    group = np.where(low > 0, np.floor(np.log2(np.maximum(low, 1))).clip(max=63) + 1, 0).astype(int)

    def repeat(batch: pa.RecordBatch) -> pa.RecordBatch:
        before, _, pairs, _ = _codes(batch)
        kind = group[before]
        columns = [np.arange(65), np.bincount(kind, minlength=65), np.bincount(kind, pairs > 1, 65).astype(np.int64)]
        return pa.record_batch([pa.array(x) for x in columns], ["kind", "n", "again"])

    found = per_batch(measured.filter("trains").select("n_tokens", "words", "pairs"), repeat, "kind long, n long, again long")
    weights = np.zeros(65)
    for kind, n, again in found.groupBy("kind").agg(F.sum("n"), F.sum("again")).collect():
        weights[kind] = min(0.95, again / (n + 1))
    return weights[group]


def _codes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The codes of the words before, of the words, the classes of the pairs, and the texts' offsets in them."""
    words = np.frombuffer(b"".join(batch["words"].to_pylist()), np.uint16)
    pairs = np.frombuffer(b"".join(batch["pairs"].to_pylist()), np.uint8)
    edges = np.concatenate([[0], np.cumsum(batch["n_tokens"].to_numpy())])
    before = np.concatenate([words[:1], words[:-1]])
    # A text's end stands before its first word.
    before[edges[:-1]] = words[edges[1:] - 1]
    return before, words, pairs, edges


def probabilities(before: np.ndarray, words: np.ndarray, pairs: np.ndarray, weights: np.ndarray, norm: int) -> np.ndarray:
    """Each word's probability after the one before it, from their codes and the pair's class."""
    low, high = code_ranges()
    share = np.array((0, *LEAST_COUNTS), float)[pairs] / np.maximum(1, high[before])
    return weights[before] * np.minimum(1, share) + (1 - weights[before]) * (low[words] + 1) / norm


def score_texts(docs: DataFrame, is_training: Column) -> DataFrame:
    """Score all documents (``doc_id``, ``text``) with a model of those where ``is_training`` holds.

    Returns per input row ``doc_id``, ``n_tokens``, ``n_known`` (tokens that the training texts have),
    ``train_tokens``, ``base_score`` (add-one unigram) and ``score`` (the model), both log10 of the text's
    probability.  Null and empty texts consist of their end.  Without training texts every token
    is unknown.  Repeated rows are scored and counted once each.
    """
    training = docs.filter(is_training)
    vocabulary = stored(word_counts(training), "vocabulary")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    norm, bucket_bits = total + distinct + 1, bucket_bits_for(2 * total)
    least = frequent_from(vocabulary, MAX_FREQUENT_WORDS)
    frequent = vocabulary.filter(F.col("n") >= least).toArrow()
    order = np.argsort(frequent["word"].to_numpy())
    known = docs.sparkSession.sparkContext.broadcast(tuple(frequent[x].to_numpy()[order] for x in ("word", "n")))

    def exact_counts(tokens: np.ndarray) -> np.ndarray:
        words, n = known.value
        at = np.minimum(np.searchsorted(words, tokens.view(np.int64)), len(words) - 1)
        return np.where(words[at] == tokens.view(np.int64), n[at], 0) if len(words) else np.zeros(len(tokens), np.int64)

    def items(batch: pa.RecordBatch) -> np.ndarray:
        """All pairs, and the words that are not broadcast."""
        tokens, _ = tokens_of(batch.column(0))
        return np.concatenate([pairs_of(tokens), tokens[exact_counts(tokens) == 0]])

    slices = stored(filter_slices(training.select("text"), items, LEAST_COUNTS, bucket_bits), "filter")

    def probed(batch: pa.RecordBatch, part: FilterPart) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens, their texts' offsets, and the classes of all words, then all pairs, that the parts so far have."""
        tokens, edges = tokens_of(batch["text"])
        classes = part.classes(np.concatenate([tokens, pairs_of(tokens)])).reshape(2, -1)
        earlier = b"".join(batch["found"].to_pylist())
        if earlier:
            classes = np.maximum(classes, np.frombuffer(earlier, np.uint8).reshape(-1, 2).T)
        return tokens, edges, classes

    def measure(batch: pa.RecordBatch, part: FilterPart) -> pa.RecordBatch:
        tokens, edges, (words, pairs) = probed(batch, part)
        counts = exact_counts(tokens)
        rare = counts == 0
        sums = [np.add.reduceat(x, edges[:-1]) for x in (~rare * 1, np.log10(counts + 1.0))]
        offsets = pa.array(np.concatenate([[0], np.cumsum(rare)])[edges].astype(np.int32))
        others = pa.ListArray.from_arrays(offsets, pa.array(tokens[rare].view(np.int64)))
        codes = [[x[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])] for x in (count_codes(counts, words), pairs)]
        columns = [*batch.columns[:3], pa.array(np.diff(edges)), *map(pa.array, sums), others, *(pa.array(x, pa.binary()) for x in codes)]
        return pa.record_batch(columns, ["row", "doc_id", "trains", "n_tokens", "n_known", "base", "others", "words", "pairs"])

    def carry(batch: pa.RecordBatch, part: FilterPart) -> pa.RecordBatch:
        _, edges, classes = probed(batch, part)
        found = [classes[:, a:b].T.tobytes() for a, b in zip(edges[:-1], edges[1:])]
        return pa.record_batch([*batch.columns[:4], pa.array(found, pa.binary())], ["row", "doc_id", "trains", "text", "found"])

    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(is_training, F.lit(False)).alias("trains"),
        "text",
        F.lit(b"").alias("found"),
    )
    last = None
    for part in filter_parts(slices, LEAST_COUNTS, bucket_bits, MAX_FILTER_BYTES):
        if last is not None:
            texts = stored(per_batch(texts, partial(_with, carry, last), "row long, doc_id long, trains boolean, text string, found binary"), "probed")
            last.unpersist()
        last = docs.sparkSession.sparkContext.broadcast(part)
    schema = "row long, doc_id long, trains boolean, n_tokens long, n_known long, base double, others array<long>, words binary, pairs binary"
    measured = stored(per_batch(texts, partial(_with, measure, last), schema), "measured")
    weights = repeat_weights(measured)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        before, words, pairs, edges = _codes(batch)
        sums = np.add.reduceat(np.log10(probabilities(before, words, pairs, weights, norm)), edges[:-1])
        return pa.record_batch([*batch.columns[:5], pa.array(sums)], ["row", "doc_id", "n_tokens", "n_known", "base", "score"])

    names = ("row", "doc_id", "n_tokens", "n_known", "base")
    scores = per_batch(measured.select(*names, "words", "pairs"), score, "row long, doc_id long, n_tokens long, n_known long, base double, score double")
    rare = (
        measured.select("row", F.explode("others").alias("word"))
        .join(vocabulary.filter(F.col("n") < least), "word")
        .groupBy("row")
        .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_base"))
    )
    return scores.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(norm))).alias("base_score"),
        "score",
    )


def _with(function: Callable, part: Broadcast, batch: pa.RecordBatch) -> pa.RecordBatch:
    return function(batch, part.value)

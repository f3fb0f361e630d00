"""Finds passages of benchmark items in documents.

An item leaks where a document has a window as long as the item whose five-word shingles
are at least 75 % the same, every shingle weighted by how often it occurs.

1. Every shingle of every document is joined with the shingles of the items.  Windows are placed
   where an item's shingles stand densely enough for the limit, in whatever order.
2. Each window and item has a 64-bit SimHash.  It is cut into one block more than the
   allowed number of differing bits, so all fingerprints within that radius agree in a
   block and meet in an equality join.
3. The weighted similarity of what is left is computed exactly.

Only built-in Spark functions run, on all rows and whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.llm.phrases import SPACES, whole_windows, with_window_hashes, words_between
from airgrid.llm.tables import small_side, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.75
#: Shingle sets of similarity 0.75 differ in 11 of 64 SimHash bits on average, with a deviation of 3.
RADIUS = 23
MAX_BROADCAST_SHINGLES = 1_000_000
MAX_BROADCAST_DOCS = 100_000


def simhash(hashes: str) -> Column:
    """The 64-bit SimHash of an array column of 64-bit hashes; repeated ones weigh more."""
    return F.expr(
        f"""aggregate(sequence(0, 63), 0L, (bits, b) -> bits | CASE
            WHEN 2 * aggregate({hashes}, 0L, (n, h) -> n + (shiftrightunsigned(h, b) & 1L)) > size({hashes})
            THEN shiftleft(1L, b) ELSE 0L END)"""
    )


def hamming_blocks(fingerprint: str) -> Column:
    """The ``RADIUS + 1`` numbered blocks of a 64-bit fingerprint."""
    n = RADIUS + 1
    return F.expr(
        f"""transform(sequence(0, {n - 1}), k -> struct(k AS block, shiftrightunsigned({fingerprint}, CAST(64 * k DIV {n} AS INT))
            & (shiftleft(1L, CAST(64 * (k + 1) DIV {n} - 64 * k DIV {n} AS INT)) - 1L) AS part))"""
    )


def item_windows(items: DataFrame) -> DataFrame:
    """Per item of at least five words its shingle hashes.

    Null or repeated item ids are fine; items with equal id and words count once.
    """
    words = items.select("item_id", words_between(F.col("text"), SPACES).alias("words"))
    return (
        with_window_hashes(words, SHINGLE_WORDS)
        .filter(f"n_words >= {SHINGLE_WORDS}")
        .select("item_id", F.expr(f"slice(hashes, 1, CAST(n_words AS INT) - {SHINGLE_WORDS - 1})").alias("item_hashes"))
        .distinct()
        .withColumn("item_key", F.xxhash64("item_id", "item_hashes"))
    )


def dense_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Windows of ``docs`` that hold enough shingles of an item to reach the similarity limit.

    ``docs`` has ``doc_id``, ``text_key`` and ``text``.  Returns ``doc_id``, ``text_key``, ``item_key``, ``first`` and ``n``: the
    window's first shingle and how many it has, as many as the item or fewer at either end of the text.

    A window that starts on a foreign shingle can move right, and one that gains a foreign shingle at its end can move
    left, without getting less similar.  So only windows that can do neither are returned, the most similar one among them.
    """
    shingles = items.select(F.explode(F.array_distinct("item_hashes")).alias("hash"), "item_key", F.size("item_hashes").alias("n_item"))
    found = (
        with_window_hashes(docs.select("doc_id", "text_key", words_between(F.col("text"), SPACES).alias("words")), SHINGLE_WORDS)
        # The outer form, since the other one adds a filter that hashes every text again.
        .select("doc_id", "text_key", "n_words", F.posexplode_outer("hashes").alias("position", "hash"))
        .filter(whole_windows(SHINGLE_WORDS))
        .join(small_side(shingles, MAX_BROADCAST_SHINGLES), "hash")
        .groupBy("doc_id", "text_key", "item_key", "n_item", F.expr(f"CAST(n_words - {SHINGLE_WORDS - 1} AS INT)").alias("n_doc"))
        .agg(F.array_sort(F.collect_set("position")).alias("at"))
    )
    # Windows of a and b shingles with c in common are similar enough from c = limit / (1 + limit) * (a + b) on.
    share = SIMILARITY / (1 + SIMILARITY)
    enough = lambda size: f"CAST(ceil({share} * ({size} + n_item) - 1e-9) AS INT)"
    dense = f"get(at, i + {enough('least(n_item, n_doc - p)')} - 1) < p + n_item"
    return (
        found.filter(F.size("at") >= F.expr(enough("0")))
        .withColumn("run_starts", F.expr(f"filter(at, (p, i) -> {dense} AND (i = 0 OR get(at, i - 1) < p - 1 OR p + n_item > n_doc))"))
        .withColumn("gaining", F.expr(f"array_intersect(filter(at, (p, i) -> {dense}), transform(at, p -> p - n_item + 1))"))
        .withColumn("from_here", F.expr("transform(array_union(run_starts, gaining), p -> struct(p AS first, least(n_item, n_doc - p) AS n))"))
        .withColumn("cut_ends", F.expr(f"filter(at, (p, i) -> p + 1 < n_item AND i + 1 >= {enough('p + 1')})"))
        .withColumn("cut_off", F.expr("transform(cut_ends, p -> struct(0 AS first, p + 1 AS n))"))
        .select("doc_id", "text_key", "item_key", F.inline(F.array_union("from_here", "cut_off")))
    )


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where documents (``doc_id``, ``text``) hold benchmark items (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``first_word`` (start of the window, words from 0), ``n_words`` of the
    window, ``differing_bits`` of the fingerprints and ``similarity``; one row for each place, which is the most similar of
    the windows that overlap there.  Null, empty and short texts or items have no shingles and match nothing.
    Repeated documents give one row.
    """
    items = stored(item_windows(items), "items").withColumn("item_print", simhash("item_hashes"))
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    places = stored(
        dense_windows(docs, items).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("item_key", "first", "n")).alias("places")), "places"
    ).withColumnRenamed("doc_id", "id")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (docs["text_key"] == places["text_key"])
    texts = docs.join(small_side(places, MAX_BROADCAST_DOCS), same).select("doc_id", "places", words_between(F.col("text"), SPACES).alias("words"))
    windows = (
        with_window_hashes(texts, SHINGLE_WORDS)
        .select("doc_id", "hashes", F.inline("places"))
        .select("doc_id", "item_key", F.col("first").alias("first_word"), F.expr("slice(hashes, first + 1, n)").alias("window"))
        .distinct()
    )
    windows = stored(windows, "windows").withColumn("window_print", simhash("window"))
    near = (
        windows.select("*", F.inline(hamming_blocks("window_print")))
        .join(
            items.select("item_id", "item_key", "item_hashes", "item_print", F.inline(hamming_blocks("item_print"))),
            ["item_key", "block", "part"],
        )
        .withColumn("differing_bits", F.expr("CAST(bit_count(window_print ^ item_print) AS INT)"))
        .filter(F.col("differing_bits") <= RADIUS)
        .groupBy("doc_id", "item_id", "item_key", "first_word", F.size("window").alias("n"))
        .agg(*(F.first(name).alias(name) for name in ("window", "item_hashes", "differing_bits")))
    )
    common = F.expr(
        """aggregate(array_distinct(array_intersect(window, item_hashes)), 0, (n, h) -> n
            + least(size(filter(window, x -> x = h)), size(filter(item_hashes, x -> x = h))))"""
    )
    earlier = Window.partitionBy("doc_id", "item_key").orderBy("first_word", "n")
    return (
        near.withColumn("common", common)
        .withColumn("similarity", F.expr("common / (n + size(item_hashes) - common)"))
        .filter(F.col("similarity") >= SIMILARITY)
        .withColumn("reached", F.max(F.expr("first_word + n")).over(earlier.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("place", F.sum(F.expr("CAST(coalesce(first_word >= reached, true) AS INT)")).over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "item_id", "item_key", "place")
        .agg(F.max_by(F.struct("first_word", "n", "differing_bits", "similarity"), F.expr("struct(similarity, -first_word, n)")).alias("best"))
        .select("doc_id", "item_id", "best.first_word", (F.col("best.n") + SHINGLE_WORDS - 1).alias("n_words"), "best.differing_bits", "best.similarity")
    )

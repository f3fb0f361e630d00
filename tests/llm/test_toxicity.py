"""Toxicity classifier: held-out accuracy on texts made up here, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from airgrid.llm import toxicity

SCHEMA = "doc_id long, text string, label string, score string, n long"
PARTS = ["ba", "do", "fi", "gur", "len", "mo", "ret", "sil", "tan", "vor"]
#: Made-up words that stand for insults; endings vary from text to text.
STEMS = ["zwokka", "quibbix", "xurmpf"]


def made_up(n, seed, endings):
    """Texts of invented words; every fourth has some stems with one of ``endings``, and its label is 1."""
    r = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(r.choices(PARTS, k=r.randint(1, 3))) for _ in range(r.randint(20, 200))]
        if i % 4 == 0:
            for _ in range(max(2, len(words) // 25)):
                words.insert(r.randrange(len(words)), r.choice(STEMS) + r.choice(endings))
        rows.append((i, " ".join(words), i % 4 == 0))
    return rows


def docs_and_labels(spark, rows, labelled):
    docs = spark.createDataFrame([(i, text, "x", "y", 1) for i, text, _ in rows], SCHEMA)
    return docs, spark.createDataFrame([(i, int(mark)) for i, _, mark in rows if labelled(i)], "doc_id long, label int")


def test_unseen_endings_are_found(spark):
    known, unseen = made_up(600, 1, PARTS[:6]), made_up(800, 2, PARTS[6:])[600:]
    docs, labels = docs_and_labels(spark, known + unseen, lambda i: i < 600)
    found = {row.doc_id: row.score for row in toxicity.score_toxicity(docs, labels).collect()}
    right = [(found[i] >= 0.3) == mark for i, _, mark in unseen]
    assert np.mean(right) > 0.95


def test_subwords_are_those_of_each_word():
    texts = [None, "", "Ab, ab é!", "x-yzw yzw yzw", "\x1c \t"]
    found = list(toxicity.subwords(texts))
    expected = {3: [0, 0, 2 + 2 + 1, 1 + 3 + 3, 0], 4: [0, 0, 1 + 1, 2 + 2, 0], 5: [0, 0, 0, 1 + 1, 0]}
    assert [np.diff(edges).tolist() for _, edges in found] == list(expected.values())
    buckets, edges = found[0]
    part = buckets[edges[2] : edges[3]].tolist()
    assert part[:2] == part[2:4]


@pytest.mark.parametrize("mark", [0, None])
def test_odd_rows(spark, mark):
    texts = [None, "", " ", "!!", "word " * 30_000, "é", "same", "same"]
    docs = spark.createDataFrame([(min(i, 6), t, "x", "y", 1) for i, t in enumerate(texts)] + [(None, "a b", "", "", 2)], SCHEMA)
    labels = spark.createDataFrame([(0, mark), (3, mark), (4, 0), (None, 1), (99, 1)], "doc_id long, label int")
    found = toxicity.score_toxicity(docs, labels).collect()
    assert len(found) == 9 and all(row.score == 0 for row in found)
    assert toxicity.score_toxicity(docs.limit(0), labels).collect() == []


def test_sample_keeps_to_its_bound(spark):
    docs, labels = docs_and_labels(spark, made_up(2000, 3, PARTS), lambda i: True)
    whole = sum(len(row.text) for row in toxicity.training_sample(docs, labels).collect())
    part = sum(len(row.text) for row in toxicity.training_sample(docs, labels, whole // 4).collect())
    assert whole // 5 < part < whole // 3

"""Passages of benchmark items and licence notices in documents, against brute force."""

from __future__ import annotations

import random
from collections import Counter

from airgrid.llm import decontamination, licenses


def shingles(words: list[str]) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def best_similarity(words: list[str], item: list[str]) -> float:
    """The highest weighted similarity of an item and a window as long as it; windows may reach over either end."""
    doc, own = shingles(words), shingles(item)
    best = 0.0
    for start in range(1 - len(own), len(doc)) if own else ():
        window = doc[max(0, start) : start + len(own)]
        common = (Counter(window) & Counter(own)).total()
        best = max(best, common / (len(window) + len(own) - common))
    return best


def test_leaks_equal_brute_force_over_all_windows(spark):
    draw = random.Random(3)
    words = lambda n, size=400: [f"w{draw.randrange(size)}" for _ in range(n)]
    items = [words(n) for n in (5, 9, 30, 60, 60)] + [words(8) * 5, words(40, 3), words(4)]
    texts = [words(200), [], words(3)]
    for item in items:
        half, third = len(item) // 2, len(item) // 3
        texts += [
            words(20) + item[half:] + item[:half] + words(20),
            words(7) + item[:third] + words(1) + item[third:] + words(9),
            item[2 * third :] + item[third : 2 * third] + item[:third],
            item * 3,
            words(30) + item[: len(item) * 5 // 6],
            item[len(item) // 6 :] + words(30),
            words(4) + item[:half] + item[:half] + item[half:] + words(4),
            words(5) + [w if draw.random() < 0.97 else "x" for w in item] + words(5),
        ]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {}
    for row in decontamination.benchmark_leaks(docs, bench).collect():
        key = row.doc_id, row.item_id
        found[key] = max(found.get(key, 0), round(row.similarity, 9))
    expected = {(d, i): round(best_similarity(t, item), 9) for d, t in enumerate(texts) for i, item in enumerate(items)}
    expected = {key: s for key, s in expected.items() if s >= 0.75}
    assert found == expected
    assert (3 + 8 * 3, 3) in found, "swapped halves of a 60-word item"


def test_leaks_in_odd_rows(spark):
    item = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(None, item, "a"), (1, item, "b"), (1, item, "b"), (1, None, "c"), (2, "", None)], "doc_id long, text string, places string")
    bench = spark.createDataFrame([(None, item, 1), (7, item, 2), (7, item, 3), (8, None, 4)], "item_id long, text string, n int")
    found = decontamination.benchmark_leaks(docs, bench).collect()
    assert sorted(((r.doc_id or 0, r.item_id or 0, r.similarity) for r in found)) == [(0, 0, 1), (0, 7, 1), (1, 0, 1), (1, 7, 1)]


def longest_chain(words: list[str], notice: list[str]) -> int:
    """The longest common subsequence of three-word windows."""
    a, b = ([tuple(x[i : i + 3]) for i in range(len(x) - 2)] for x in (words, notice))
    row = [0] * (len(b) + 1)
    for gram in a:
        new = [0]
        for k, other in enumerate(b):
            new.append(max(row[k + 1], new[k], row[k] + (gram == other)))
        row = new
    return row[-1]


def test_notices_are_verified_in_order(spark):
    clean = lambda text: "".join(c if c.isalnum() else " " for c in text.lower()).split()
    mit, gpl = (clean(next(text for label, text in licenses.NOTICES if label == name)) for name in ("mit", "gpl"))
    texts = [
        ["general", "public", "license"] * 3,
        mit,
        mit[:9] + ["new"] + mit[9:],
        mit[:7],
        gpl[:12] + gpl[13:],
        [w for i in range(len(mit) - 3, -1, -3) for w in mit[i : i + 3]],
        [],
    ]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.license_scan(docs).collect()}
    for doc_id, words in enumerate(texts):
        covered = {}
        for label, text in licenses.NOTICES:
            notice = clean(text)
            covered[label] = max(covered.get(label, 0), longest_chain(words, notice) / (len(notice) - 2))
        assert got[doc_id].labels == ",".join(sorted(label for label, share in covered.items() if share >= licenses.MIN_COVERED)), doc_id
    assert got[0].labels == "" and got[1].labels == "mit" and got[4].labels == "gpl"

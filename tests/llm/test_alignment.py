"""Token alignment against brute force over byte ranges, on texts made up here."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from airgrid.llm import alignment, bpe

SCHEMA = "doc_id long, text string, row long, pairs string, n long"
TEXTS = [
    None, "", " ", "a", "the cats sat on mats", "the cats sat on mats", "Überraschung für José x", "tab\tand\nnewline\r\n", "漢字、かな 😀😀",
    "<|endoftext|> <s>x</s> <0x41> ▁ y", "x" * 500, "two  spaces   three", "é combining ﬁ ligature ①", "\x00 null", "word " * 300,
]


def spans(tokens):
    """Start and end of each token, and its id."""
    found, at = [], 0
    for token, token_id in tokens:
        found.append((at, at + len(token), token_id))
        at += len(token)
    return found


def brute_force(texts, sides):
    """Every pair of overlapping byte ranges, document by document."""
    links, rows = [], []
    for text in texts:
        ranges = [[], []]
        if text:
            tokens = [[(side.tokens()[i], i) for i in side.encode([text])[0]] for side in sides]
            if all(b"".join(t for t, _ in x) == b" " + text.encode() for x in tokens):
                ranges = [spans(x) for x in tokens]
        a, b = ranges
        links.append([(i, j) for s, e, i in a for t, f, j in b if s < f and t < e])
        cuts = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        sides_of = [["%d" % i for _, e, i in x if lo < e <= hi] for lo, hi in zip([0, *cuts], cuts) for x in (a, b)]
        groups = ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in zip(sides_of[::2], sides_of[1::2]))
        rows.append([len(a), len(b), len(cuts), len(links[-1]), groups])
    documents = Counter(pair for found in links for pair in set(found))
    most = {}
    for (i, _), n in documents.items():
        most[i] = max(n, most.get(i, 0))
    result = []
    for k, ((*counts, groups), found) in enumerate(zip(rows, links)):
        best = sum(documents[pair] == most[pair[0]] for pair in found)
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        result.append((k, *counts, best, sum(documents[pair] for pair in found), digest))
    return result, [x[-1] for x in rows]


@pytest.fixture(scope="module")
def sides():
    return alignment.ByteTokens(bpe.ranks_path()), alignment.PieceTokens(alignment.pieces_path())


@pytest.mark.parametrize("shared", [1 << 20, 3, 0])
@pytest.mark.parametrize("texts", [TEXTS, [], [None]])
def test_equals_brute_force(spark, monkeypatch, sides, texts, shared):
    monkeypatch.setattr(alignment, "MAX_SHARED_PAIRS", shared)
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    expected, groups = brute_force(texts, sides)
    assert sorted(map(tuple, alignment.align_tokenizers(docs, *sides).collect())) == expected
    assert [x.groups for x in alignment.token_groups(docs, sides).orderBy("doc_id").collect()] == groups


def test_sides_can_be_swapped(spark, sides):
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(TEXTS)], SCHEMA)
    swapped = sides[::-1]
    assert sorted(map(tuple, alignment.align_tokenizers(docs, *swapped).collect())) == brute_force(TEXTS, swapped)[0]


def test_rank_file_gives_the_ids_of_the_tokenizer_file(sides):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    texts = [t for t in TEXTS if t]
    assert sides[0].encode(texts) == [x.ids for x in whole.encode_batch([" " + t for t in texts], add_special_tokens=False)]

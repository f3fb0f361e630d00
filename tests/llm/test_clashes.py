"""Documents whose columns are called like inner ones, and documents without an id."""

from __future__ import annotations

import os

from airgrid.llm import bpe, secrets


def test_long_texts_keep_a_column_called_like_the_inner_key(spark):
    tokenizer = bpe.Tokenizer(bpe.ranks_path(os.environ["TOKENIZER_DIR"]))
    texts = ["one two three " * 50, "short", None]
    docs = spark.createDataFrame([(i, t, f"k{i}") for i, t in enumerate(texts)], "doc_id long, text string, _text_key string")
    rows = bpe.encode_column(docs, tokenizer, chunk_chars=100, overlap_chars=20).collect()
    assert {(r.doc_id, r["_text_key"]) for r in rows} == {(0, "k0"), (1, "k1"), (2, "k2")}
    assert all(len(r.token_ids) == 4 * len(tokenizer.encode(texts[r.doc_id] or "")) for r in rows)


def test_rows_without_an_id_are_masked_by_their_own_findings(spark):
    ranks = bpe.Tokenizer(bpe.ranks_path(os.environ["TOKENIZER_DIR"])).content
    # Made-up credentials.
    first, second = 'password="9f8e7d6c5b4a39281706f5e4"', 'here is api_key: 7Gh2kLm9Qw4Zx8Vb3Nt6Rp1s'
    rows = [(None, first, "web", "own/a"), (None, second, "web", "own/b"), (4, "no secret in here", "web", "own/c"), (4, first, "web", "own/d"), (4, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, path string")
    got = {r.path: r.text for r in secrets.mask_secrets(docs, ranks, path="source").collect()}
    masked = f'password="{secrets.MASK}"'
    assert got == {"own/a": masked, "own/b": f"here is api_key: {secrets.MASK}", "own/c": "no secret in here", "own/d": masked, None: None}

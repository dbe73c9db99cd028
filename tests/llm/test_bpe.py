from __future__ import annotations

import random

import numpy as np
from rows import ODD, documents
from tokenizers import Tokenizer

from moodline.llm import queries
from moodline.llm.bpe import ChunkEncoder, encode_documents


def library(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return ids, tokenizer.decode(ids, skip_special_tokens=False)

    return encode


def test_same_as_library_on_hard_texts():
    path = queries.tokenizer_path()
    encoder, expected, rng = ChunkEncoder(path), library(path), random.Random(2)
    parts = ["a", "B", "'", "t", "s", " ", "1", ".", "é", "e", "́", "<|endoftext|>", "字", " ", "-", "İ", "Σ", "½", "\x00"]
    for size in [0, 1, 5, 30, 300, 900] * 40:
        text = "".join(rng.choice(parts) for _ in range(size)).replace(" ", "" if size > 200 else " ")
        ids, decoded = encoder.encode(text.encode())
        assert (np.frombuffer(ids, "<u4").tolist(), decoded.decode()) == expected(text)


def test_documents(spark, odd):
    expected = library(queries.tokenizer_path())
    for docs in (documents(spark, ODD, extra=True), queries.documents(spark, odd), documents(spark, [])):
        found = encode_documents(docs, queries.tokenizer_path()).select("text", "token_ids", "decoded").collect()
        assert len(found) == docs.count()
        for text, ids, decoded in found:
            assert (ids, decoded) == expected(text)


def test_runs_without_white_space():
    path, rng = queries.tokenizer_path(), random.Random(6)
    encoder, expected = ChunkEncoder(path), library(path)
    passage = "".join(rng.choice("abcdefghij.,-;XYZéß01") for _ in range(5000))
    calls = []
    encode = encoder._entry
    encoder._entry = lambda ids: calls.append(1) or encode(ids)
    counts = []
    for text in (passage, "new-start!" + passage + ".and<|endoftext|>end", "gattaca" * 150_000, "7" * 300_000, "é́'s" * 50_000):
        calls.clear()
        ids, decoded = encoder.encode(text.encode())
        assert (np.frombuffer(ids, "<u4").tolist(), decoded.decode()) == expected(text)
        counts.append(len(calls))
    assert counts[1] < 10 < counts[0]

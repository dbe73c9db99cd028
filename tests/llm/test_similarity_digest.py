from __future__ import annotations

import hashlib

import numpy as np
from rows import ODD, documents

from moodline.llm import queries
from moodline.llm.similarity_digest import LEVELS, compare_with_edits, digest, learn_rarity, likeness


def test_pairs_with_next_document(spark, odd):
    for docs in (documents(spark, [r for r in ODD if r[0]], extra=True), queries.documents(spark, odd), documents(spark, ODD[:1]), documents(spark, [])):
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        rarity, order = learn_rarity(docs), sorted(texts)
        rows = {r.doc_id: r for r in compare_with_edits(docs, rarity, parts=7).collect()}
        assert sorted(rows) == order
        for i, doc_id in enumerate(order):
            text, following = texts[doc_id], texts[order[(i + 1) % len(order)]]
            quarter, row = len(text) // 4, rows[doc_id]
            edited = text[: len(text) - quarter] + following[:quarter]
            assert (row.text, row.edited) == (text, edited)
            one, other, after = (digest(t.encode(), rarity) for t in (text, edited, following))
            assert (row.near_edited, row.near_next) == (likeness(one, other), likeness(one, after))


def test_document_without_id_comes_last(spark):
    docs = documents(spark, [(None, "no id"), (2, "b"), (1, "a")])
    assert {r.doc_id: r.text for r in compare_with_edits(docs, np.arange(LEVELS), 3).collect()} == {None: "no id", 1: "a", 2: "b"}


def test_edits_stay_near_and_others_do_not(spark, sf01):
    rows = queries.text_fingerprints(spark, sf01).collect()
    long = [r for r in rows if r.n_chars > 200]
    assert np.median([r.near_edited for r in long]) > 0.65
    assert np.median([r.near_next for r in long]) < 0.1
    assert np.mean([r.near_edited > r.near_next for r in long]) > 0.98
    texts = {r.doc_id: r.text for r in queries.documents(spark, sf01).collect()}
    prints = {hashlib.sha256(texts[r.doc_id].encode()).digest(): r.fingerprint for r in rows}
    assert all(prints[hashlib.sha256(texts[r.doc_id].encode()).digest()] == r.fingerprint for r in rows)

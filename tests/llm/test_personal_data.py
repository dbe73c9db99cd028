from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest
from rows import ODD, documents

from moodline.llm import queries
from moodline.llm.personal_data import find_personal_data, known_tagger, passes_luhn, pattern_spans, reconcile, tagged_spans
from moodline.llm.personal_examples import KINDS, labelled_texts
from moodline.llm.span_tagger import Tagger


def plain_patterns(text):
    """The usual forms as plain regular expressions state them."""
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    out = [(0, *m.span()) for m in re.finditer(email, text)]
    out += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m.group().split("."))]
    for kind, form, low, high in ((2, r"[0-9]([\x20-]?[0-9])+", 13, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m.group())
            if low <= len(digits) <= high and (kind == 3 or passes_luhn(digits)):
                out.append((kind, *m.span()))
    return out


def test_patterns_same_as_plain_expressions():
    rng = random.Random(3)
    parts = ["1", "0", "00", "4111 1111 1111 1111", "4111-1111-1111-1111", "79927398713", "a", "Z", "@", "@", ".", ".", "-", "+", " ", "(", ")", "%", "_", "é", "٣", "255", "256", "\n", "a@b.c"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(18)))
        assert pattern_spans(text) == plain_patterns(text), text


def test_luhn():
    assert [passes_luhn(d) for d in ("79927398713", "79927398710", "4111111111111111")] == [True, False, True]


def test_patterns_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000, "a@b." * 100_000, "1.2." * 100_000, "+1" * 100_000, "1 " * 150_000, "@" * 300_000):
        pattern_spans(text)


def test_slopes_are_the_loss_differences():
    tagger = Tagger.new(2, hidden=3)
    tagger.read, tagger.keep, tagger.score, tagger.follow = (w.astype(float) for w in tagger.weights)
    rng = np.random.default_rng(1)
    ids, tags = rng.integers(0, 5, (3, 6)), np.array([[0, 1, 2, 2, 0, 3], [3, 4, 0, 0, 1, 1], [0, 0, 0, 1, 2, 0]])
    for weights, slopes in zip(tagger.weights, tagger.loss_and_slopes(ids, tags)[1]):
        for _ in range(8):
            at = tuple(rng.integers(0, n) for n in (weights.shape[0], min(5, weights.shape[1]), *weights.shape[2:]))
            value, loss = weights[at], []
            for step in (1e-4, -1e-4):
                weights[at] = value + step
                loss.append(tagger.loss_and_slopes(ids, tags)[0])
            weights[at] = value
            assert (loss[0] - loss[1]) / 2e-4 == pytest.approx(slopes[at], abs=1e-4)


def test_finds_held_out_spans():
    texts = labelled_texts(600, seed=99)
    right = found = there = 0
    for (_, spans), got in zip(texts, tagged_spans([t for t, _ in texts], known_tagger())):
        right, found, there = right + len(set(spans) & set(got)), found + len(got), there + len(spans)
    assert right / found > 0.92 and right / there > 0.92


def test_reconciled_spans_are_the_best_set():
    rng = random.Random(8)
    for _ in range(300):
        starts = [rng.randrange(20) for _ in range(rng.randrange(7))]
        spans = [(rng.randrange(3), a, a + rng.randint(1, 8), rng.choice((0.8, 0.9, 0.95)), False) for a in starts]
        sets = [s for n in range(len(spans) + 1) for s in combinations(spans, n) if all(a[2] <= b[1] or b[2] <= a[1] for a, b in combinations(s, 2))]
        chance = {s[:3]: max(x[3] for x in spans if x[:3] == s[:3]) for s in spans}
        assert sum(chance[s] for s in reconcile(spans)) == pytest.approx(max(sum(s[3] for s in one) for one in sets))
    assert reconcile([(0, 30, 40, 0.9, True), (0, 35, 60, 0.9, True), (1, 70, 71, 0.9, False)]) == [(0, 30, 60), (1, 70, 71)]


def test_odd_documents_and_long_spans(spark):
    # All personal data here is made up.
    rows = [*ODD, (20, "x" * 500 + " write to jan.berg (at) katwer (dot) org today " + "y" * 500), (21, "call +1 (017) 555-7713 now"), (22, "version 2.0 of 2024, 15%")]
    docs = documents(spark, rows, extra=True).selectExpr("*", "'old' as personal")
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert len(found) == len(rows) and set(docs.columns) == set(found[1].asDict())
    shown = {i: [(s.kind, r.text[s.start : s.end], s.by_pattern) for s in r.personal] for i, r in found.items() if r.personal}
    assert shown == {20: [("email", "jan.berg (at) katwer (dot) org", False)], 21: [("phone", "+1 (017) 555-7713", True)]}
    assert find_personal_data(documents(spark, [])).count() == 0


def test_query_columns(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in queries.documents(spark, sf001).collect()}
    rows = queries.personal_data(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        usual = [(KINDS[k], a, b) for k, a, b in plain_patterns(texts[row.doc_id])]
        named = [f"{k}:{a}:{b}" for k, a, b in usual]
        assert row.base_sha256 == hashlib.sha256(",".join(named).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == kind for k, _, _ in usual) for kind in KINDS]
        assert set(named) <= set(row.spans.split(","))

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from rows import ODD, WORD, documents

from moodline.llm import queries
from moodline.llm.quality_model import fit_quality, score_quality
from moodline.llm.quality_rules import fit_votes, judge_quality


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def judged(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_counts_and_base_rule(spark, odd):
    # Control characters that are no white space belong to words.
    rows = [*ODD, (30, "a\x01b \x02 c\x7f \x1c\x85\xa0d")]
    for docs in (documents(spark, rows, extra=True), queries.documents(spark, odd)):
        found = judged(judge_quality(docs))
        for doc_id, text in docs.select("doc_id", "text").collect():
            row, expected = found[doc_id], plain_counts(text)
            assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
            assert row.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
            assert not (row.kept and row.base_failed)


def test_votes_recover_accuracies():
    rng = np.random.default_rng(3)
    good = rng.random(20_000) < 0.7
    right = np.array([0.9, 0.8, 0.7, 0.6])
    votes = np.where((rng.random((20_000, 4)) < right) == good[:, None], 1, -1)
    votes[rng.random(votes.shape) < 0.2] = 0
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_votes(patterns, counts)
    assert abs(model.good_share - 0.7) < 0.05
    assert np.allclose(model.on_good[:, 2] / (1 - model.on_good[:, 1]), right, atol=0.05)


def test_rules_and_model_agree_with_held_out_labels(spark, sf1):
    labels = spark.read.parquet(f"{sf1}/labels.parquet")
    scored = queries.document_quality(spark, sf1).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.98
    kept = queries.quality_votes(spark, sf1).where("not base_failed").join(labels, "doc_id").collect()
    assert np.mean([r.kept for r in kept if r.quality == 1]) > 0.98
    assert np.mean([not r.kept for r in kept if r.quality == 0]) > 0.9


def test_model_on_odd_rows(spark):
    good = [(i, "Plain words of a calm text that says something new each time %d." % i * 9) for i in range(20)]
    bad = [(i, "BUY!!! $$$ *** NOW### " * (i - 10)) for i in range(20, 40)]
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(40)] + [(99, None), (None, 1)], "doc_id long, label int")
    model = fit_quality(documents(spark, good + bad), labels)
    rows = score_quality(documents(spark, ODD, extra=True), model).collect()
    assert len(rows) == len(ODD) and all(0 <= r.quality_score <= 1 and r.score == "x" for r in rows)
    assert score_quality(documents(spark, []), model).count() == 0
    assert judge_quality(documents(spark, [])).count() == 0
    for rows, share in ((good, 21 / 22), (bad, 1 / 22), ([], 0.5)):
        model = fit_quality(documents(spark, rows), labels)
        assert [r.quality_score for r in score_quality(documents(spark, ODD), model).collect()] == pytest.approx([share] * len(ODD))

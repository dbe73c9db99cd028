from __future__ import annotations

from collections import defaultdict

import pytest
from rows import ODD, WORD, documents

from moodline.llm import queries
from moodline.llm.mixing import mix_sources, source_targets


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Share by weight, cap, and share the excess again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] >= most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return target


def test_targets(spark):
    for sizes in ({"a": 100, "b": 5, "é": 0, "z": 70, None: 30}, {"only": 9}, {"a": 0}):
        frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r.source: r.target for r in source_targets(frame, (3, 1, 2), 1.5, 2).collect()}
        assert found == pytest.approx(plain_targets(sizes))


def test_words_taken(spark, odd, sf1):
    for folder in (odd, sf1):
        docs = queries.documents(spark, folder)
        rows = mix_sources(docs).collect()
        source = {r.doc_id: (r.source, len(WORD.findall(r.text or ""))) for r in docs.collect()}
        sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
        for r in rows:
            name, size = source[r.doc_id]
            assert r.size == size and 0 <= r.copies <= 2
            sizes[name] += size
            taken[name] += r.copies * size
            largest[name] = max(largest[name], size)
        targets = plain_targets(sizes)
        assert len(rows) == len(source)
        for r in rows:
            assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        for name, target in targets.items():
            assert abs(taken[name] - target) <= largest[name] / 2 + 1
        assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs).collect()))


def test_odd_rows(spark):
    rows = mix_sources(documents(spark, ODD, extra=True)).collect()
    assert len(rows) == len(ODD) and all(r.copies == 0 for r in rows if r["size"] == 0)
    assert mix_sources(documents(spark, [])).count() == 0

from __future__ import annotations

import zlib
from collections import defaultdict

from rows import ODD, documents

from moodline.llm import queries
from moodline.llm.sharding import shard_by_size


def shards_of(rows):
    out = defaultdict(list)
    for r in rows:
        out[r.shard].append((r.slot, len((r.text or "").encode()) + 16))
    for places in out.values():
        assert sorted(slot for slot, _ in places) == list(range(len(places)))
    return {shard: sum(size for _, size in places) for shard, places in out.items()}


def test_near_equal_bytes(spark, sf1):
    docs = queries.documents(spark, sf1)
    rows = shard_by_size(docs, 40).collect()
    sizes = shards_of(rows)
    assert len(rows) == docs.count() and sorted(sizes) == list(range(40))
    mean, largest = sum(sizes.values()) / 40, max(len((r.text or "").encode()) for r in rows)
    assert max(abs(s - mean) for s in sizes.values()) <= 0.002 * mean + largest


def test_one_text_on_a_third_of_the_rows(spark):
    docs = documents(spark, [(i, "the same text" if i % 3 == 0 else f"text {i}" + "x" * (i % 50)) for i in range(3000)])
    sizes = shards_of(shard_by_size(docs, 10).collect())
    assert len(sizes) == 10 and max(sizes.values()) - min(sizes.values()) < 200


def test_odd_rows(spark):
    docs = documents(spark, ODD + ODD[:3], extra=True)
    rows = shard_by_size(docs, 4).collect()
    shards_of(rows)
    assert len(rows) == len(ODD) + 3 and all(0 <= r.shard < 4 for r in rows)
    assert shard_by_size(documents(spark, []), 4).count() == 0


def test_query_columns(spark, odd):
    texts = {r.doc_id: r.text or "" for r in queries.documents(spark, odd).collect()}
    for r in queries.balanced_shards(spark, odd).collect():
        assert (r["size"], r.text_crc32) == (len(texts[r.doc_id].encode()) + 16, zlib.crc32(texts[r.doc_id].encode()))

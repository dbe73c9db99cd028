"""Batch jobs: keyed cells, rejects, index documents, capture; written and read back."""

from __future__ import annotations

import json
import os

import pandas as pd

import brute
from conftest import keyset, posts_pd, table, weights_pd
from moodline.plans import jobs as J


def expected_hashtag_cells(folder):
    fp, ww = posts_pd(folder), weights_pd(folder)
    cells = set()
    for p, t in zip(fp.post_id, fp.text):
        for i, w in enumerate(brute.java_split_space(t)):
            if w.startswith("#"):
                key = brute.sha(f"{p}:{i}")
                cells.add((key, "cf", "tweet", w.encode("utf-8")))
                cells.add((key, "cf", "sentiment", brute.label(brute.text_class(w[1:], ww)).encode("utf-8")))
    return cells


def cell_set(df: pd.DataFrame) -> set:
    return {(r.row_key, r.family, r.qualifier, bytes(r.value)) for r in df.itertuples()}


def test_hashtag_backfill_and_rerun(spark, odd, scratch):
    out = os.path.join(scratch, "cells")
    first = cell_set(J.hashtag_sentiment_backfill(spark, odd, out_dir=out).toPandas())
    assert first == expected_hashtag_cells(odd)
    J.hashtag_sentiment_backfill(spark, odd, out_dir=out)
    assert spark.read.parquet(out).count() == len(first)


def expected_message_cells(folder, topics=("posts.raw", "posts.retry")):
    ww = weights_pd(folder)
    tr = table(folder, "topic_records")
    tr = tr[tr.topic.isin(topics)].drop_duplicates(["topic", "partition_id", "offset_id"])
    cells, rejects = set(), set()
    for r in tr.itertuples():
        status, text, _ = brute.message_status(r.value)
        if status != "ok":
            rejects.add((r.topic, r.partition_id, r.offset_id, status))
            continue
        key = brute.sha(f"{r.topic}:{r.partition_id}:{r.offset_id}")
        cells.add((key, "cf", "tweet", text.encode("utf-8")))
        cells.add((key, "cf", "sentiment", brute.label(brute.text_class(text.replace("#", ""), ww)).encode("utf-8")))
    return cells, rejects


def test_message_backfill_cells_and_rejects(spark, odd, scratch):
    out = os.path.join(scratch, "msg")
    got = cell_set(J.message_sentiment_backfill(spark, odd, out_dir=out).toPandas())
    cells, rejects = expected_message_cells(odd)
    assert got == cells
    rej = spark.read.parquet(os.path.join(out, "rejects")).toPandas()
    assert keyset(rej, ["topic", "partition_id", "offset_id", "status"]) == rejects
    J.message_sentiment_backfill(spark, odd, out_dir=out)
    assert spark.read.parquet(os.path.join(out, "cells")).count() == len(cells)


def test_message_index_documents(spark, odd, scratch):
    ww = weights_pd(odd)
    out = os.path.join(scratch, "idx")
    docs = J.message_index_backfill(spark, odd, index_name="posts-idx", out_dir=out).toPandas()
    tr = table(odd, "topic_records")
    tr = tr[tr.topic.isin(["posts.raw", "posts.retry"])].drop_duplicates(["topic", "partition_id", "offset_id"])
    exp = {}
    for r in tr.itertuples():
        status, text, vt = brute.message_status(r.value)
        if status == "ok":
            body = json.loads(vt)
            body["sentiment"] = brute.label(brute.text_class(text, ww))
            exp[brute.sha(f"{r.topic}:{r.partition_id}:{r.offset_id}")] = body
    assert set(docs.doc_id) == set(exp) and docs.doc_id.is_unique
    assert (docs.index_name == "posts-idx").all()
    for r in docs.itertuples():
        assert json.loads(r.body) == exp[r.doc_id]
    again = J.message_index_backfill(spark, odd, index_name="posts-idx", out_dir=out)
    assert again.count() == len(exp)


def expected_capture(folder, n):
    fp = posts_pd(folder)
    tt = table(folder, "tracked_terms")
    terms = set()
    for t, a in zip(tt.term, tt.active):
        t = t.strip().lower()
        if a and brute.TERM.fullmatch(t):
            terms.add(t)
    hit = fp[[t is not None and bool(set(brute.TERM.findall(t.lower())) & terms) for t in fp.text]]
    return hit.sort_values(["created_at", "post_id"]).head(n)


def test_tracked_capture_publish(spark, sf01, scratch):
    got = J.tracked_capture_publish(spark, sf01, n=1000, out_dir=os.path.join(scratch, "topic")).toPandas()
    exp = expected_capture(sf01, 1000)
    assert list(got.sort_values(["created_at", "post_id"]).post_id) == list(exp.post_id)
    assert dict(zip(got.post_id, got.text)) == dict(zip(exp.post_id, exp.text))
    small = J.tracked_capture_publish(spark, sf01, n=7, out_dir=os.path.join(scratch, "topic7"))
    assert small.count() == 7


def test_capture_then_index(spark, sf001, scratch):
    ww = weights_pd(sf001)
    got = J.capture_then_index(spark, sf001, n=50, topic="cap", out_dir=os.path.join(scratch, "ci")).toPandas()
    exp = expected_capture(sf001, 50)
    assert set(got.post_id) == set(exp.post_id) and got.post_id.is_unique
    for r in got.itertuples():
        assert r.doc_id == brute.sha(f"cap:0:{r.post_id}")
        text = exp.set_index("post_id").text[r.post_id]
        assert r.sentiment == brute.label(brute.text_class(text, ww))


def refuse_long():
    """Makes a made-up index client that refuses bodies above 700 bytes."""

    def make():
        return lambda chunk: [f"{len(b)} bytes exceed the limit" if len(b.encode()) > 700 else None for b in chunk["body"]]

    return make


def test_every_document_is_accepted_by_default(spark, sf01, scratch):
    got = J.index_tolerant_outcomes(spark, sf01, out_dir=os.path.join(scratch, "all")).toPandas()
    docs = J.message_index_backfill(spark, sf01, out_dir=os.path.join(scratch, "ib")).toPandas()
    assert set(got.result) == {"created"} and set(got.doc_id) == set(docs.doc_id)


def test_table_without_rows_can_be_read(spark, scratch):
    from moodline.sinks import keyed_table, topic_folder

    empty = spark.createDataFrame([], "row_key string, family string, qualifier string, value string")
    keyed_table.write_batch(empty, os.path.join(scratch, "cells"), 0)
    assert keyed_table.read_current_cells(spark, os.path.join(scratch, "cells")).collect() == []
    values = spark.createDataFrame([], "post_id long, value string")
    topic_folder.publish(topic_folder.as_messages(values, "t", "post_id"), os.path.join(scratch, "topic"))
    assert topic_folder.read_topic(spark, os.path.join(scratch, "topic")).collect() == []


def test_index_tolerant_outcomes(spark, sf001, scratch):
    got = J.index_tolerant_outcomes(spark, sf001, out_dir=os.path.join(scratch, "tol"), make_transport=refuse_long()).toPandas()
    assert got.doc_id.is_unique
    assert set(got.result) == {"created", "failed"}
    assert got[got.result == "failed"].error.str.contains("exceed").all()
    assert got[got.result == "created"].error.isna().all()


def test_term_matching_takes_long_lists(spark, odd):
    from moodline.operators import capture as C
    from moodline.plans.posts import load_posts
    from moodline.sources import read_table

    posts = load_posts(spark, odd, "text")
    terms = C.active_terms(read_table(spark, odd, "tracked_terms"))
    more = terms.unionByName(spark.range(5000).selectExpr("concat('unusedterm', id) AS term"))
    found = {r["post_id"] for r in C.matching_posts(posts, terms).collect()}
    assert found and found == {r["post_id"] for r in C.matching_posts(posts, more).collect()}


def test_compaction_keeps_the_current_cells(spark, scratch):
    from moodline.sinks import keyed_table

    old, new = f"{scratch}/old", f"{scratch}/new"
    for batch, value in enumerate(("first", "second", "third")):
        cells = spark.createDataFrame(
            [("a", "cf", "tweet", value.encode()), (f"b{batch}", "cf", "tweet", value.encode())],
            "row_key string, family string, qualifier string, value binary",
        )
        keyed_table.write_batch(cells, old, batch)
    keyed_table.compact(spark, old, new, keyed_table.CELL_KEY)
    before, after = (sorted(map(tuple, keyed_table.read_current_cells(spark, d).collect())) for d in (old, new))
    assert before == after and len(after) == 4
    assert keyed_table.read_batches(spark, new).count() == 4

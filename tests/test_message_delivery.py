"""Missed messages, one index document per post, and the relay between topics."""

from __future__ import annotations

import json
import os
import uuid

import pandas as pd
import pyarrow.parquet as pq
import pytest

import brute
from conftest import table
from moodline.plans import jobs as J

IDENTITY = ["topic", "partition_id", "offset_id"]


def writing_client(folder):
    """A client that keeps every chunk it gets as one JSON file."""

    def make():
        def write(rows):
            with open(os.path.join(folder, f"{uuid.uuid4().hex}.json"), "w") as out:
                json.dump([[str(value) for value in row] for row in rows], out)

        return write

    return make


def received(folder):
    return [row for name in os.listdir(folder) for row in json.load(open(os.path.join(folder, name)))]


def copy_tables(source, target, **changed):
    """The message tables of ``source`` in a new folder, with some of them changed."""
    os.makedirs(target)
    for name in ("topic_records", "store_cells", "word_weights"):
        data = changed.get(name, None)
        pq.write_table(pq.read_table(os.path.join(source, f"{name}.parquet")) if data is None else data, os.path.join(target, f"{name}.parquet"))
    return target


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_missed_messages_are_written_once(spark, request, scratch, folder):
    import pyarrow as pa

    d = request.getfixturevalue(folder)
    sent = os.path.join(scratch, "sent")
    os.makedirs(sent)
    got = J.missed_message_backfill(spark, d, writing_client(sent)).toPandas()
    store = table(d, "store_cells")
    store = store[store.family == "cf"].groupby("row_key").qualifier.agg(set)
    stored = {key for key, names in store.items() if names >= {"tweet", "sentiment"}}
    cells = J.message_sentiment_backfill(spark, d).toPandas()
    wide = cells.pivot(index="row_key", columns="qualifier", values="value")
    expected = {(key, bytes(r.tweet), bytes(r.sentiment)) for key, r in wide.iterrows() if key not in stored}
    assert {(r.row_key, bytes(r.tweet), bytes(r.sentiment)) for r in got.itertuples()} == expected and expected
    assert sorted(row[0] for row in received(sent)) == sorted(got.row_key)
    # Once the cells are in the store, nothing is missed.
    old = pq.read_table(os.path.join(d, "store_cells.parquet"))
    new = got.melt("row_key", ["tweet", "sentiment"], "qualifier", "value").assign(family="cf", version_ts=pd.Timestamp("2026-03-20", tz="UTC"))
    filled = pa.concat_tables([old, pa.Table.from_pandas(new[old.column_names], preserve_index=False).cast(old.schema)])
    again = copy_tables(d, os.path.join(scratch, "again"), store_cells=filled)
    assert J.missed_message_backfill(spark, again).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_one_current_document_per_post(spark, request, scratch, folder):
    d = request.getfixturevalue(folder)
    sent = os.path.join(scratch, "sent")
    os.makedirs(sent)
    got = J.post_index_sync(spark, d, make_client=writing_client(sent)).toPandas()
    records = table(d, "topic_records").drop_duplicates(IDENTITY)
    latest, deleted = {}, set()
    for r in records[records.topic.isin(["posts.raw", "posts.retry"])].itertuples():
        status, _, _ = brute.message_status(r.value)
        if status == "malformed":
            continue
        body = json.loads(r.value.decode("utf-8", "replace"))
        if status == "ok" and type(body.get("id")) is int:
            order = (r.topic_ts, r.topic, r.partition_id, r.offset_id)
            latest[body["id"]] = max(latest.get(body["id"], (order, body)), (order, body), key=lambda x: x[0])
        notice = body.get("delete")
        if isinstance(notice, dict) and isinstance(notice.get("status"), dict) and type(notice["status"].get("id")) is int:
            deleted.add(notice["status"]["id"])
    assert got.post_id.is_unique and set(got.post_id) == set(latest) | deleted
    for r in got.itertuples():
        assert r.action == ("delete" if r.post_id in deleted else "index")
        if r.action == "index":
            body = json.loads(r.body)
            assert body.pop("sentiment")
            assert body == {k: v for k, v in latest[r.post_id][1].items() if k != "sentiment"}
        else:
            assert r.body is None
    assert sorted(int(row[0]) for row in received(sent)) == sorted(got.post_id)

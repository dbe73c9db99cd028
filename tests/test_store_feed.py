"""Streams that write through the caller's clients, archives, and batches that are written again."""

from __future__ import annotations

import json
import os
import uuid

import pytest

from moodline.operators import messages as O
from moodline.plans import archive, jobs, store
from moodline.plans.messages import load_messages
from moodline.streaming.index_retry import index_retry_stream, read_outcomes
from moodline.streaming.store_feed import live_store_feed


def cells(df):
    return {(r.row_key, r.family, r.qualifier): bytes(r.value) for r in df.collect()}


def file_client(folder, fail_once=None):
    """A client that keeps each chunk in a file; the first call of all fails after storing its rows if asked to."""

    def make():
        def put(rows):
            with open(f"{folder}/{uuid.uuid4().hex}", "w") as file:
                json.dump([list(r) for r in rows], file)
            if fail_once and not os.path.exists(fail_once):
                open(fail_once, "w").close()
                raise ConnectionError("store went away")

        return put

    return make


def test_feed_goes_on_after_a_failed_task(spark, odd, scratch):
    stored, flag, out = f"{scratch}/stored", f"{scratch}/failed", f"{scratch}/out"
    os.mkdir(stored)
    with pytest.raises(Exception, match="store went away"):
        live_store_feed(spark, odd, file_client(stored, flag), out_dir=out)
    found = cells(live_store_feed(spark, odd, file_client(stored, flag), out_dir=out))
    written = cells(jobs.hashtag_sentiment_backfill(spark, odd)) | cells(jobs.message_sentiment_backfill(spark, odd))
    assert found == cells(store.current_cells(spark, odd)) | written
    rows = [row for name in os.listdir(stored) for row in json.load(open(f"{stored}/{name}"))]
    sent = {(key, "cf", q): text.encode() for key, tweet, label in rows for q, text in (("tweet", tweet), ("sentiment", label))}
    assert sent == written
    assert cells(live_store_feed(spark, odd, out_dir=out)) == found


def test_refused_documents_are_sent_again(spark, odd, scratch):
    def refuse():
        return lambda docs: [None if a > o % 7 else f"busy {a}" for a, o in zip(docs["attempts"], docs["offset_id"])]

    found = index_retry_stream(spark, odd, refuse, out_dir=scratch).collect()
    ok = O.ok_messages(load_messages(spark, odd, O.POST_TOPICS)).select(jobs.identity_key(*O.IDENTITY).alias("doc_id"), "offset_id").collect()
    expected = {(r.doc_id, "created" if r.offset_id % 7 < 4 else "failed", min(r.offset_id % 7 + 1, 4)) for r in ok}
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    errors = {(r.result, r.error) for r in read_outcomes(spark, scratch).collect()}
    assert errors == {("created", None), ("failed", "busy 4")}
    assert set(map(tuple, index_retry_stream(spark, odd, refuse, out_dir=scratch).collect())) == expected


def test_archive_sets_broken_lines_aside(spark, scratch):
    # Made-up feed lines, some of them broken on purpose.
    whole = {"id": 2**60 + 1, "created_at": "Sun Mar 01 10:00:00 +0200 2026", "text": " a\tb ", "lang": 5, "user": {"id": 7, "screen_name": "x"}}
    good = [json.dumps(whole), json.dumps(whole) + " ", json.dumps({"id": 1}), '{"id": 1, "text": "\\u00e9", "user": []}']
    broken = ['{"id": 1', "[1]", "null", '{"id": 1.0}', '{"id": 1e3}', '{"id": "1"}', '{"delete": {}}', '{"id": 99999999999999999999}', '{"id": 1} {"id": 2}', " "]
    os.mkdir(f"{scratch}/in")
    for name, lines in (("a.txt", good + broken[:5]), ("b.txt", [*broken[5:], "", ""])):
        with open(f"{scratch}/in/{name}", "wb") as file:
            file.write("\n".join(lines).encode() + b'\n{"id": 3, "text": "\xff"}')
    rows = archive.load_archive(spark, f"{scratch}/in", f"{scratch}/out").collect()
    found = {(r.post_id, r.created_at and r.created_at.isoformat(), r.user_id, r.user_name, r.lang, r.text) for r in rows}
    assert len(rows) == len(found) == 4
    assert {r[0] for r in found} == {2**60 + 1, 1, 3} and (1, None, None, None, None, "é") in found and (3, None, None, None, None, "�") in found
    assert {r[1:] for r in found if r[0] == 2**60 + 1} == {(found_at(spark), 7, "x", None, " a\tb ")}
    rejects = archive.read_archive_rejects(spark, f"{scratch}/out").collect()
    assert sorted(r.line for r in rejects) == sorted(broken)
    assert {r.file.rsplit("/", 1)[1] for r in rejects} == {"a.txt", "b.txt"}


def found_at(spark):
    return spark.sql("SELECT timestamp'2026-03-01 08:00:00Z'").first()[0].isoformat()

"""Message parsing, rejects, enrichment and message reports."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from conftest import keyset, table, weights_pd
from moodline.operators import messages as O
from moodline.plans import messages as Q

# Message bodies made up for these tests, including broken ones.
BODIES = [
    (b'{"id":9007199254740993,"text":"Good Job","x":{"y":[1],"z":null}}', "ok", "Good Job"),
    (b'{"text":"bad","sentiment":"old"}', "ok", "bad"),
    (b'{"text":""}', "ok", ""),
    (b'{"text":"caf\\u00e9 #x"}', "ok", "café #x"),
    (b'{"delete":{"id":1}}', "no_text", None),
    (b'{"text":null}', "no_text", None),
    (b'{"text":12}', "no_text", None),
    (b'{bad', "malformed", None),
    (b'[1]', "malformed", None),
    (b"", "malformed", None),
    (None, "malformed", None),
    (b"null", "malformed", None),
    (b'{"text":"ok \xff\xfe end"}', "ok", "ok �� end"),
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [("posts.raw", 0, i, None, v, None) for i, (v, _, _) in enumerate(BODIES)]
    return spark.createDataFrame(rows, "topic string, partition_id int, offset_id long, msg_key binary, value binary, topic_ts timestamp")


def test_status_and_text(messages):
    got = {r["offset_id"]: (r["status"], r["text"]) for r in O.parse_messages(messages).collect()}
    assert got == {i: (s, t) for i, (_, s, t) in enumerate(BODIES)}


def test_enrichment_keeps_fields_and_sets_one_label(spark, messages):
    lexicon = spark.createDataFrame([("good", 2), ("bad", -2)], "word string, weight int")
    parsed = O.parse_messages(messages)
    ok = O.ok_messages(parsed)
    labels = O.score_messages(ok.select(*O.IDENTITY, "text"), lexicon, strip_hashes=False)
    docs = {r["doc_id"]: json.loads(r["body"]) for r in O.enrich_documents(ok, labels, "idx").collect()}
    by_text = {d["text"]: d for d in docs.values()}
    first = by_text["Good Job"]
    assert first["id"] == 9007199254740993 and first["x"] == {"y": [1], "z": None}
    assert first["sentiment"] == "positive"
    assert by_text["bad"]["sentiment"] == "negative"
    assert by_text[""]["sentiment"] == "UNKNOWN_SENTIMENT"
    assert len(docs) == 5
    assert brute.sha("posts.raw:0:0") in docs


def test_only_one_object_is_a_message(spark):
    from pyspark.sql import functions as F

    from moodline.functions.messages import message_status, parse_object

    bodies = ['{"text":"a"}', ' {"text":"a"} \n', '{"text":"a"} trailing', '{"text":"a"}{"text":"b"}', '{"text":"a"},"end of message"', '[{"text":"a"}]', '{"id":1}', "{", ""]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", message_status(parse_object(F.col("body"))).alias("s"))
    found = {r.body: r.s for r in rows.collect()}
    assert [found[b] for b in bodies] == ["ok", "ok", *["malformed"] * 4, "no_text", "malformed", "malformed"]


def test_clean_topics():
    assert O.clean_topics(" posts.raw , posts.retry,posts.raw,,") == ["posts.raw", "posts.retry"]
    assert O.clean_topics(None) is None


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_message_parse_matches_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    tr = table(d, "topic_records").drop_duplicates(["topic", "partition_id", "offset_id"])
    got = Q.message_parse(spark, d).toPandas()
    assert len(got) == len(tr)
    exp = {}
    for r in tr.itertuples():
        exp[(r.topic, r.partition_id, r.offset_id)] = brute.message_status(r.value)
    got_map = {(r.topic, r.partition_id, r.offset_id): (r.status, r.text, r.value_text) for r in got.itertuples()}
    for k, (s, t, v) in exp.items():
        gs, gt, gv = got_map[k]
        assert gs == s, (k, v)
        if s == "ok":
            assert gt == t
        assert (gv if isinstance(gv, str) else None) == v


def test_message_rejects(spark, odd):
    got = Q.message_rejects(spark, odd).toPandas()
    tr = table(odd, "topic_records")
    tr = tr[tr.topic.isin(["posts.raw", "posts.retry"])].drop_duplicates(["topic", "partition_id", "offset_id"])
    exp = {(r.topic, r.partition_id, r.offset_id, brute.message_status(r.value)[0]) for r in tr.itertuples()}
    exp = {e for e in exp if e[3] != "ok"}
    assert keyset(got, ["topic", "partition_id", "offset_id", "status"]) == exp
    assert got.value.isna().sum() > 0


def test_topic_partition_audit(spark, odd):
    tr = table(odd, "topic_records")
    got = Q.topic_partition_audit(spark, odd).toPandas().set_index(["topic", "partition_id"])
    for (topic, part), g in tr.groupby(["topic", "partition_id"]):
        row = got.loc[(topic, part)]
        msgs = g.offset_id.nunique()
        assert row.records == len(g) and row.messages == msgs and row.replays == len(g) - msgs
        assert row.gaps == g.offset_id.max() - g.offset_id.min() + 1 - msgs
        assert row.null_values == g[g.value.isna()].offset_id.nunique()


def test_retweets_ingest_lag_and_authors(spark, odd):
    ww = weights_pd(odd)
    tr = table(odd, "topic_records")
    tr = tr[tr.topic.isin(["posts.raw", "posts.retry"])].drop_duplicates(["topic", "partition_id", "offset_id"])
    tr = tr.sort_values(["topic", "partition_id", "offset_id"])
    originals, authors = {}, {}
    for r in tr.itertuples():
        status, text, vt = brute.message_status(r.value)
        if status != "ok":
            continue
        obj = json.loads(vt)
        u = obj.get("user")
        uid = u.get("id") if isinstance(u, dict) else None
        uid = uid if isinstance(uid, int) and not isinstance(uid, bool) else None
        lab = brute.label(brute.text_class(text.replace("#", ""), ww))
        authors.setdefault(uid, []).append(lab)
        rt = obj.get("retweeted_status")
        if isinstance(rt, dict) and isinstance(rt.get("id"), int) and not isinstance(rt.get("id"), bool):
            o = originals.setdefault(rt["id"], [0, None])
            if o[1] is None:
                t = rt.get("text")
                o[1] = brute.label(brute.text_class(t, ww)) if isinstance(t, str) else "UNKNOWN_SENTIMENT"
            o[0] += 1
    got = Q.retweet_counts(spark, odd).toPandas()
    assert {(r.original_id, r.retweets, r.sentiment) for r in got.itertuples()} == {
        (k, v[0], v[1]) for k, v in originals.items()
    }
    by_user = Q.message_sentiment_by_user(spark, odd).toPandas()
    got_u = {(None if pd.isna(r.user_id) else int(r.user_id)): (r.messages, r.negative, r.neutral, r.positive, r.unknown) for r in by_user.itertuples()}
    exp_u = {
        k: (len(v), v.count("negative"), v.count("neutral"), v.count("positive"), v.count("UNKNOWN_SENTIMENT"))
        for k, v in authors.items()
    }
    assert got_u == exp_u


def test_ingest_lag(spark, sf001):
    lag = Q.message_ingest_lag(spark, sf001).toPandas()
    assert lag.lag_seconds.notna().sum() > 0
    tr = table(sf001, "topic_records").drop_duplicates(["topic", "partition_id", "offset_id"]).set_index(["topic", "partition_id", "offset_id"])
    for r in lag.dropna().head(50).itertuples():
        body = json.loads(tr.loc[(r.topic, r.partition_id, r.offset_id)].value.decode("utf-8", "replace"))
        created = pd.to_datetime(body["created_at"], format="%a %b %d %H:%M:%S %z %Y")
        ts = tr.loc[(r.topic, r.partition_id, r.offset_id)].topic_ts
        assert abs((ts - created).total_seconds() - r.lag_seconds) < 1e-6


def test_reject_table_is_written(spark, odd, scratch):
    out = os.path.join(scratch, "rejects")
    Q.message_rejects(spark, odd, out_dir=out)
    assert any(name.startswith("batch_id=") for name in os.listdir(out))
    again = Q.message_rejects(spark, odd, out_dir=out).count()
    assert again == spark.read.parquet(out).count()

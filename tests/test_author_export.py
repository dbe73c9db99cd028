"""An author's export against a plain search through the tables."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest
from brute import java_split_space, sha
from conftest import posts_pd, table

from moodline.plans.author_export import author_data_export


def named_authors(text):
    """Integers at the three places where a message names an author."""
    try:
        body = json.loads(text)
    except (TypeError, ValueError):
        return set()
    found = set()
    for path in (("user", "id"), ("retweeted_status", "user", "id"), ("delete", "status", "user_id")):
        at = body
        for name in path:
            at = at.get(name) if isinstance(at, dict) else None
        if isinstance(at, int) and not isinstance(at, bool):
            found.add(at)
    return found


def expected(folder, users):
    posts = posts_pd(folder)
    posts = posts[posts.user_id.isin(users)]
    out, keys, owner = [], [], dict(zip(posts.post_id, posts.user_id, strict=True))
    for p in posts.itertuples():
        out.append((p.user_id, "post", str(p.post_id), p.created_at, p.text))
        words = java_split_space(p.text or "")
        keys += [(sha(f"{p.post_id}:{at}"), p.user_id) for at, word in enumerate(words) if word.startswith("#")]
    for m in table(folder, "topic_records").drop_duplicates(["topic", "partition_id", "offset_id"]).itertuples():
        text = None if m.value is None else m.value.decode("utf-8", "replace")
        item = f"{m.topic}:{m.partition_id}:{m.offset_id}"
        for user in named_authors(text) & set(users):
            out.append((user, "message", item, m.topic_ts, text))
            keys.append((sha(item), user))
    cells = table(folder, "store_cells").drop_duplicates(["row_key", "family", "qualifier", "version_ts"])
    for c in cells.merge(pd.DataFrame(keys, columns=["row_key", "user_id"]), on="row_key").itertuples():
        out.append((c.user_id, "cell", f"{c.row_key}:{c.family}:{c.qualifier}", c.version_ts, c.value.decode()))
    for r in table(folder, "sentiment_ratings").drop_duplicates(["post_id", "rater_id"]).itertuples():
        if r.post_id in owner:
            cls = None if pd.isna(r.sentiment_class) else str(int(r.sentiment_class))
            out.append((owner[r.post_id], "rating", f"{r.post_id}:{r.rater_id}", r.rated_at, cls))
    return {(int(u), s, i, pd.Timestamp(at).tz_localize(None), None if pd.isna(c) else c) for u, s, i, at, c in out}


def exported(df):
    return [(r.user_id, r.source, r.item, pd.Timestamp(r["at"]), r.content) for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_busiest_author(spark, request, folder):
    d = request.getfixturevalue(folder)
    counts = posts_pd(d).groupby("user_id").size()
    rows = exported(author_data_export(spark, d))
    assert len(rows) == len(set(rows)) and set(rows) == expected(d, [counts[counts == counts.max()].index.min()])


def test_each_author_has_a_folder(spark, sf001, scratch):
    users = [int(u) for u in sorted(posts_pd(sf001).user_id.unique())[:3]]
    rows = exported(author_data_export(spark, sf001, users + [-1], out_dir=f"{scratch}/export"))
    assert set(rows) == expected(sf001, users) and len(rows) == len(set(rows))
    assert {f for f in os.listdir(f"{scratch}/export") if "=" in f} == {f"user_id={u}" for u in users}


def test_no_author(spark, sf001):
    assert author_data_export(spark, sf001, []).count() == 0

"""Keyed-store, rating and aggregate reports against pandas versions on the odd tables."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest

import brute
from conftest import keyset, posts_pd, table, weights_pd
from moodline.plans import analytics as A
from moodline.plans import jobs as J
from moodline.plans import ratings as R
from moodline.plans import store as ST
from moodline.plans.posts import load_posts


@pytest.fixture(scope="module")
def scored(odd):
    fp, ww = posts_pd(odd), weights_pd(odd)
    fp = fp.assign(cls=[brute.text_class(t, ww) for t in fp.text])
    return fp.assign(label=fp.cls.map(brute.label))


def store_current(folder):
    sc = table(folder, "store_cells").drop_duplicates(["row_key", "family", "qualifier", "version_ts"])
    return sc.sort_values("version_ts").groupby(["row_key", "family", "qualifier"]).tail(1)


def test_current_cells_and_wide_rows(spark, odd):
    exp = store_current(odd)
    got = ST.current_cells(spark, odd).toPandas()
    assert {(r.row_key, r.family, r.qualifier, bytes(r.value)) for r in got.itertuples()} == {
        (r.row_key, r.family, r.qualifier, bytes(r.value)) for r in exp.itertuples()
    }
    wide = ST.store_rows_wide(spark, odd).toPandas().set_index("row_key")
    cf = exp[exp.family == "cf"]
    assert set(wide.index) == set(cf.row_key)
    for key, g in cf.groupby("row_key"):
        cells = dict(zip(g.qualifier, g.value))
        tweet = cells.get("tweet")
        assert wide.tweet[key] == (None if tweet is None else bytes(tweet).decode("utf-8", "replace"))


def test_legacy_key_collisions(spark, odd):
    sc = table(odd, "store_cells").drop_duplicates()
    t = sc[(sc.family == "cf") & (sc.qualifier == "tweet") & sc.row_key.str.fullmatch(r"-?[0-9]+")]
    g = t.groupby("row_key").agg(versions=("version_ts", "nunique"), distinct=("value", lambda v: len(set(map(bytes, v)))))
    exp = {(k, r.versions, r.distinct) for k, r in g.iterrows() if r.distinct > 1}
    got = ST.legacy_key_collisions(spark, odd).toPandas()
    assert keyset(got, ["row_key", "versions", "distinct_tweets"]) == exp and exp


def test_upsert_and_rescore(spark, odd, scratch):
    t = datetime(2026, 6, 1, tzinfo=timezone.utc)
    got = J.message_sentiment_upsert(spark, odd, version_ts=t, out_dir=f"{scratch}/store").toPandas()
    again = J.message_sentiment_upsert(spark, odd, version_ts=t, out_dir=f"{scratch}/store").toPandas()
    assert len(got) == len(again) and not got.duplicated(["row_key", "family", "qualifier"]).any()
    new_keys = set(J.message_sentiment_backfill(spark, odd, out_dir=f"{scratch}/b").toPandas().row_key)
    old = store_current(odd)
    assert set(got.row_key) == new_keys | set(old.row_key)
    stamped = got[got.row_key.isin(new_keys) & (got.family == "cf")]
    assert (stamped.version_ts == pd.Timestamp("2026-06-01")).all()
    changes = ST.rescore_changes(spark, odd).toPandas()
    assert changes.row_key.isin(old.row_key).all()
    assert ((changes.old_sentiment != changes.new_sentiment) | changes.old_sentiment.isna()).all()


def consensus_pd(folder):
    r = table(folder, "sentiment_ratings").drop_duplicates(["post_id", "rater_id"]).dropna(subset=["sentiment_class"])
    votes = r.groupby(["post_id", "sentiment_class"]).size().reset_index(name="v")
    top = votes.sort_values(["post_id", "v", "sentiment_class"], ascending=[True, False, True]).drop_duplicates("post_id")
    n = r.groupby("post_id").size()
    top = top.assign(n=top.post_id.map(n))
    return r, top.assign(agreement=top.v / top.n)


def test_rating_consensus_and_agreement(spark, odd):
    r, top = consensus_pd(odd)
    got = R.rating_consensus(spark, odd).toPandas().set_index("post_id")
    assert set(got.index) == set(top.post_id)
    for row in top.itertuples():
        g = got.loc[row.post_id]
        assert (g.n_ratings, g.consensus_class) == (row.n, row.sentiment_class)
        assert math.isclose(g.agreement, row.agreement)
    agree = R.rater_agreement(spark, odd).toPandas().set_index("rater_id")
    m = r.merge(top[["post_id", "sentiment_class", "n"]].rename(columns={"sentiment_class": "cons"}), on="post_id")
    for rater, g in m.groupby("rater_id"):
        shared = g[g.n >= 2]
        a = agree.loc[rater]
        assert (a.n_rated, a.n_shared) == (len(g), len(shared))
        if len(shared):
            assert math.isclose(a.agree_rate, (shared.sentiment_class == shared.cons).mean())
            assert math.isclose(a.mean_abs_diff, (shared.sentiment_class - shared.cons).abs().mean())
        else:
            assert pd.isna(a.agree_rate) and pd.isna(a.mean_abs_diff)


def test_confusion(spark, odd, scored):
    _, top = consensus_pd(odd)
    m = top.merge(scored[["post_id", "cls"]], on="post_id")
    exp = m.groupby(["sentiment_class", "cls"]).size().to_dict()
    got = R.lexicon_vs_ratings_confusion(spark, odd).toPandas()
    assert {(r.consensus_class, r.lexicon_class): r.n for r in got.itertuples()} == exp


def test_post_reports(spark, odd, scored):
    hourly = A.hourly_sentiment(spark, odd).toPandas().set_index("hour")
    for hour, g in scored.groupby(scored.created_at.dt.floor("h").dt.tz_localize(None)):
        h = hourly.loc[hour]
        assert h.posts == len(g) and [h[f"class_{k}"] for k in range(5)] == [(g.cls == k).sum() for k in range(5)]
        assert math.isclose(h.mean_class, g.cls.mean())
    lang = A.lang_sentiment_mix(spark, odd).toPandas()
    got_lang = {(None if pd.isna(r.lang) else r.lang): (r.posts, r.negative, r.unknown) for r in lang.itertuples()}
    exp_lang = {}
    for code, label in zip(scored.lang, scored.label):
        e = exp_lang.setdefault(None if pd.isna(code) else code, [0, 0, 0])
        e[0] += 1
        e[1] += label == "negative"
        e[2] += label == "UNKNOWN_SENTIMENT"
    assert got_lang == {k: tuple(v) for k, v in exp_lang.items()}
    users = A.user_sentiment_summary(spark, odd).toPandas().set_index("user_id")
    for u, g in scored.groupby("user_id"):
        s = users.loc[u]
        assert (s.posts, s.negative_posts, s.positive_posts) == (len(g), g.cls.isin([0, 1]).sum(), g.cls.isin([3, 4]).sum())
    neg = scored.assign(n=scored.cls.isin([0, 1])).groupby("user_id").agg(neg=("n", "sum"), posts=("n", "size")).reset_index()
    neg = neg[neg.neg > 0].sort_values(["neg", "user_id"], ascending=[False, True]).head(20)
    top = A.top_negative_users(spark, odd).toPandas().sort_values("rank")
    assert list(top.user_id) == list(neg.user_id) and list(top["rank"]) == list(range(1, len(neg) + 1))


def test_reply_pairs(spark, odd, scored):
    parents = scored.set_index("post_id").cls
    rep = scored[scored.reply_to_post_id.isin(parents.index)]
    exp = pd.DataFrame({"p": rep.reply_to_post_id.map(parents), "r": rep.cls}).groupby(["p", "r"]).size().to_dict()
    got = A.reply_sentiment_pairs(spark, odd).toPandas()
    assert {(r.parent_class, r.reply_class): r.pairs for r in got.itertuples()} == exp


def test_token_reports(spark, odd):
    fp, ww = posts_pd(odd), weights_pd(odd)
    known = {w for w in ww if brute.TOKEN.fullmatch(w)}
    occ, posts, per_lang = {}, {}, {}
    for p, lang, t in zip(fp.post_id, fp.lang, fp.text):
        for s in brute.sentences(t):
            for tok in brute.tokens(s):
                lt = per_lang.setdefault(None if pd.isna(lang) else lang, [0, 0])
                lt[0] += 1
                lt[1] += tok in known
                if tok not in known:
                    occ[tok] = occ.get(tok, 0) + 1
                    posts.setdefault(tok, set()).add(p)
    cov = A.lexicon_coverage(spark, odd).toPandas()
    assert {(None if pd.isna(r.lang) else r.lang): [r.tokens, r.matched] for r in cov.itertuples()} == per_lang
    ranked = sorted(occ, key=lambda k: (-occ[k], k.encode("utf-8")))[:100]
    got = A.unknown_token_frequency(spark, odd).toPandas().sort_values("rank")
    assert list(got.token) == ranked
    assert list(got.posts) == [len(posts[k]) for k in ranked]


def test_token_counts_use_more_partitions_for_a_larger_table(spark, sf001, monkeypatch):
    parts = []

    def counted(*args, **kwargs):
        posts = load_posts(*args, **kwargs)
        parts.append(posts.rdd.getNumPartitions())
        return posts

    monkeypatch.setattr(A, "load_posts", counted)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        whole = A.unknown_token_frequency(spark, sf001).collect()
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")  # as if the table had more files
        split = A.unknown_token_frequency(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert parts[1] >= 2 * parts[0] and whole == split


def test_repeated_texts(spark, odd):
    import regex

    fp = posts_pd(odd)
    norm = fp.text.map(lambda t: None if t is None else regex.sub(r"[\s\p{Z}\x85]+", " ", t).strip(" ").lower())
    fp = fp.assign(n=norm)
    fp = fp[fp.n.notna() & (fp.n != "")]
    g = fp.groupby("n").agg(posts=("post_id", "size"), users=("user_id", "nunique"), first=("post_id", "min"))
    exp = {(k, r.posts, r.users, r.first) for k, r in g.iterrows() if r.posts >= 2}
    got = A.repeated_texts(spark, odd).toPandas()
    assert keyset(got, ["text", "posts", "users", "first_post_id"]) == exp


def tag_rows(folder):
    fp, ww = posts_pd(folder), weights_pd(folder)
    rows = []
    for p, u, c, t in zip(fp.post_id, fp.user_id, fp.created_at, fp.text):
        for w in brute.java_split_space(t):
            if w.startswith("#") and brute.tag_key(w):
                rows.append((p, u, c, brute.tag_key(w), brute.label(brute.text_class(w[1:], ww))))
    return pd.DataFrame(rows, columns=["post_id", "user_id", "created_at", "tag", "label"])


def test_hashtag_reports(spark, odd):
    tags = tag_rows(odd)
    counts = A.hashtag_sentiment_counts(spark, odd).toPandas().set_index("tag")
    for tag, g in tags.groupby("tag"):
        c = counts.loc[tag]
        assert (c.occurrences, c.posts, c.positive, c.unknown) == (
            len(g), g.post_id.nunique(), (g.label == "positive").sum(), (g.label == "UNKNOWN_SENTIMENT").sum()
        )
    assert len(counts) == tags.tag.nunique()
    users = A.distinct_users_per_tag_approx(spark, odd).toPandas().set_index("tag").users_approx
    exact = tags.groupby("tag").user_id.nunique()
    err = (users.reindex(exact.index) - exact).abs() / exact
    assert (err <= 0.10).all() and (err <= 0.05).mean() >= 0.95
    heavy = A.heavy_hitter_tags_approx(spark, odd, s=0.002).toPandas().set_index("tag").est_count
    sizes = tags.groupby("tag").size()
    n = len(tags)
    assert set(sizes[sizes >= 0.002 * n].index) <= set(heavy.index)
    assert not set(sizes[sizes < 0.001 * n].index) & set(heavy.index)
    top = A.top_positive_hashtags_window(spark, odd).toPandas()
    tags["w"] = tags.created_at.dt.floor("h").dt.tz_localize(None)
    per = tags.groupby(["w", "tag"]).label.agg(pos=lambda s: (s == "positive").sum(), neg=lambda s: (s == "negative").sum())
    per = per.assign(score=per.pos - per.neg).reset_index()
    per["tb"] = per.tag.map(lambda t: t.encode("utf-8"))
    for w, g in per.groupby("w"):
        exp = list(g.sort_values(["score", "tb"], ascending=[False, True]).tag.head(10))
        got = list(top[top.window_start == w].sort_values("rank").tag)
        assert got == exp


def test_daily_change_and_cooccurrence(spark, odd):
    tags = tag_rows(odd)
    tags["day"] = tags.created_at.dt.tz_convert("UTC").dt.date
    daily = tags.groupby(["day", "tag"]).label.agg(n="size", share=lambda s: (s == "positive").mean()).reset_index()
    prev = {(d, t): s for d, t, s in zip(daily.day, daily.tag, daily.share)}
    got = A.hashtag_daily_sentiment_change(spark, odd).toPandas()
    assert len(got) == len(daily)
    from datetime import timedelta

    for r in got.itertuples():
        p = prev.get((r.day - timedelta(days=1), r.tag))
        assert (pd.isna(r.change) and p is None) or math.isclose(r.change, r.positive_share - p, abs_tol=1e-12)
    per_post = tags.groupby("post_id").tag.agg(lambda s: sorted(set(s), key=lambda t: t.encode("utf-8")))
    pairs = {}
    for ts in per_post:
        for i in range(len(ts)):
            for j in range(i + 1, len(ts)):
                pairs[(ts[i], ts[j])] = pairs.get((ts[i], ts[j]), 0) + 1
    co = A.hashtag_cooccurrence(spark, odd).toPandas()
    assert {(r.tag_a, r.tag_b): r.posts for r in co.itertuples()} == pairs


def test_approx_sketches(spark, odd):
    fp = posts_pd(odd)
    q = A.text_length_quantiles_approx(spark, odd).toPandas()
    fp = fp[fp.text.notna()].assign(n=lambda d: d.text.map(brute.utf16_len))
    for r in q.itertuples():
        g = fp[fp.lang.isna()] if pd.isna(r.lang) else fp[fp.lang == r.lang]
        assert r.posts == len(g)
        lengths = np.sort(g.n.to_numpy())
        for qq, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = np.quantile(lengths, max(0.0, qq - 0.01), method="inverted_cdf")
            hi = np.quantile(lengths, min(1.0, qq + 0.01), method="inverted_cdf")
            assert lo <= v <= hi
    dau = A.daily_active_users_approx(spark, odd).toPandas().set_index("day")
    fp2 = posts_pd(odd)
    for day, g in fp2.groupby(fp2.created_at.dt.date):
        assert dau.posts[day] == len(g)
        assert abs(dau.users_approx[day] - g.user_id.nunique()) <= 0.05 * g.user_id.nunique()


def test_tracked_term_hits(spark, odd):
    fp = posts_pd(odd)
    tt = table(odd, "tracked_terms")
    terms = {t.strip().lower() for t, a in zip(tt.term, tt.active) if a and brute.TERM.fullmatch(t.strip().lower())}
    got = A.tracked_term_hits(spark, odd).toPandas().set_index("term")
    assert set(got.index) == terms
    for term in terms:
        hit = fp[[t is not None and term in brute.TERM.findall(t.lower()) for t in fp.text]]
        assert (got.posts[term], got.users[term]) == (len(hit), hit.user_id.nunique())


def test_term_sentiment_mix(spark, odd, scored):
    tt = table(odd, "tracked_terms")
    terms = {t.strip().lower() for t, a in zip(tt.term, tt.active) if a and brute.TERM.fullmatch(t.strip().lower())}
    got = A.term_sentiment_mix(spark, odd).toPandas().set_index("term")
    for term in terms:
        hit = scored[[t is not None and term in brute.TERM.findall(t.lower()) for t in scored.text]]
        if len(hit) == 0:
            assert term not in got.index
            continue
        row = got.loc[term]
        assert (row.posts, row.negative, row.positive) == (
            len(hit), (hit.label == "negative").sum(), (hit.label == "positive").sum()
        )


def test_rescore_changes_matches_brute_force(spark, odd):
    ww = weights_pd(odd)
    cur = store_current(odd)
    keys = set(cur.row_key)
    stored = {r.row_key: bytes(r.value).decode("utf-8", "replace") for r in cur[(cur.family == "cf") & (cur.qualifier == "sentiment")].itertuples()}
    tr = table(odd, "topic_records")
    tr = tr[tr.topic.isin(["posts.raw", "posts.retry"])].drop_duplicates(["topic", "partition_id", "offset_id"])
    exp = set()
    for r in tr.itertuples():
        status, text, _ = brute.message_status(r.value)
        key = brute.sha(f"{r.topic}:{r.partition_id}:{r.offset_id}")
        if status != "ok" or key not in keys:
            continue
        new = brute.label(brute.text_class(text.replace("#", ""), ww))
        old = stored.get(key)
        if old != new:
            exp.add((key, r.topic, r.partition_id, r.offset_id, old, new))
    got = ST.rescore_changes(spark, odd).toPandas()
    assert {(r.row_key, r.topic, r.partition_id, r.offset_id, None if pd.isna(r.old_sentiment) else r.old_sentiment, r.new_sentiment) for r in got.itertuples()} == exp

"""Randomised and partitioning properties of the text rules and scorers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import brute
from conftest import weights_pd
from moodline.functions import text as T
from moodline.functions.inline_score import inline_class, weight_maps
from moodline.operators import sentiment as S
from moodline.plans import posts as Q

# Awkward pieces for generated texts: separators, punctuation, hashtags, emoji,
# composed and decomposed accents, no-break and ideographic spaces, Japanese.
PIECES = [
    " ", "  ", "\t", "\n", "\r\n", "\x0b", "\x0c", " ", "　", ".", "!", "?", "...", "?!", ",",
    "#", "##", "#tag", "#Love,", "no#tag", "(#a)", "good", "bad", "amazing", "awful", "GOOD", "Bad",
    "😀", "café", "café", "ほし", "_", "-", "x2", "2026", "lnk.example/a", "@u1", "İ", "ß",
]


def random_texts(n: int, seed: int = 7) -> list:
    rng = random.Random(seed)
    out = [None, "", " ", "   "]
    for _ in range(n):
        out.append("".join(rng.choice(PIECES) for _ in range(rng.randint(1, 14))))
    return out


def test_text_rules_match_brute_force_on_random_texts(spark):
    texts = random_texts(600)
    df = spark.createDataFrame(list(enumerate(texts)), "id long, t string")
    got = df.select(
        "id",
        T.space_words("t").alias("w"),
        T.sentence_array("t").alias("s"),
        F.transform(T.sentence_array("t"), lambda x: T.utf16_length(x)).alias("n"),
        F.transform(T.sentence_array("t"), lambda x: T.token_array(x)).alias("k"),
        T.term_tokens("t").alias("terms"),
        F.transform(F.filter(T.space_words("t"), lambda w: T.is_hashtag(w)), lambda w: T.tag_key(w)).alias("tags"),
    ).collect()
    for r in got:
        t = texts[r["id"]]
        assert r["w"] == brute.java_split_space(t), repr(t)
        sents = brute.sentences(t)
        assert r["s"] == sents, repr(t)
        assert r["n"] == [brute.utf16_len(s) for s in sents], repr(t)
        assert r["k"] == [brute.tokens(s) for s in sents], repr(t)
        assert r["terms"] == brute.TERM.findall((t or "").lower()), repr(t)
        assert r["tags"] == [brute.tag_key(w) for w in brute.java_split_space(t) if w.startswith("#")], repr(t)


def test_scorers_agree_on_random_texts(spark):
    texts = random_texts(600, seed=11)
    lexicon = spark.createDataFrame([("good", 2), ("bad", -2), ("amazing", 4), ("awful", -4), ("x2", 1)], "word string, weight int")
    ww = {"good": 2, "bad": -2, "amazing": 4, "awful": -4, "x2": 1}
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    joined = {r["id"]: r["sentiment_class"] for r in S.score_texts(df, ["id"], "text", lexicon).collect()}
    inline = {r["id"]: r["c"] for r in df.select("id", inline_class(F.col("text"), weight_maps(lexicon)).alias("c")).collect()}
    expected = {i: brute.text_class(t, ww) for i, t in enumerate(texts)}
    assert joined == expected
    assert inline == expected


def test_inline_scorer_matches_join_scorer_on_posts(spark, sf01):
    posts = Q.load_posts(spark, sf01)
    ww = Q.load_word_weights(spark, sf01)
    joined = S.score_texts(posts, ["post_id"], "text", ww).select("post_id", "sentiment_class")
    inline = posts.select("post_id", inline_class(F.col("text"), weight_maps(ww)).alias("inline"))
    diff = joined.join(inline, "post_id").where(F.col("sentiment_class") != F.col("inline"))
    assert diff.count() == 0
    assert weights_pd(sf01)


def test_results_do_not_depend_on_partitioning(spark, odd):
    first = set(map(tuple, Q.post_sentiment(spark, odd).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        second = set(map(tuple, Q.post_sentiment(spark, odd).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert first == second


def test_reports_use_utc_whatever_the_session_zone(spark, odd):
    from moodline.plans import analytics as A

    def run():
        hourly = {(r["hour"].timestamp(), r["posts"]) for r in A.hourly_sentiment(spark, odd).collect()}
        daily = {(r["day"], r["posts"]) for r in A.daily_active_users_approx(spark, odd).collect()}
        return hourly, daily

    utc = run()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert run() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)

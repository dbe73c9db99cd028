"""Words, hashtags, sentences, tokens, tag keys and term tokens on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodline.functions import text as T


def one(spark, expr, value, type_="string"):
    df = spark.createDataFrame([(value,)], f"v {type_}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, words",
    [
        ("a #b #b", ["a", "#b", "#b"]),
        (" a  #b  ", ["", "a", "", "#b"]),
        ("# ##a #Love, no#tag (#a)", ["#", "##a", "#Love,", "no#tag", "(#a)"]),
        ("a\n#b #c\t#d", ["a\n#b", "#c\t#d"]),
        ("", [""]),
        ("   ", []),
        (None, []),
    ],
)
def test_space_words(spark, text, words):
    assert one(spark, T.space_words, text) == words


def test_hashtags_keep_exact_form(spark):
    df = spark.createDataFrame([("# ##a #Love, no#tag (#a) x",)], "text string")
    got = df.select(F.filter(T.space_words("text"), lambda w: T.is_hashtag(w)).alias("t")).first()["t"]
    assert got == ["#", "##a", "#Love,"]


def test_strip_rules(spark):
    assert one(spark, T.strip_first_char, "##a#b") == "#a#b"
    assert one(spark, T.strip_all_hashes, "##a#b") == "ab"
    assert one(spark, T.strip_first_char, "#") == ""


@pytest.mark.parametrize(
    "text, sentences",
    [
        ("So good. Too bad.", ["So good.", "Too bad."]),
        ("Bad. This one is really good.", ["Bad.", "This one is really good."]),
        ("...", []),
        ("   ", []),
        ("", []),
        (None, []),
        ("wow!!! ok?", ["wow!!!", "ok?"]),
        ("see lnk.example/x now", ["see lnk.", "example/x now"]),
        ("a \t\n b.\n\n", ["a \t\n b."]),
        ("tail   ", ["tail"]),
    ],
)
def test_sentences(spark, text, sentences):
    assert one(spark, T.sentence_array, text) == sentences


def test_utf16_length_counts_surrogate_pairs(spark):
    assert one(spark, T.utf16_length, "ab😀") == 4
    assert one(spark, T.utf16_length, "café") == 4


def test_tokens_unicode(spark):
    # Decomposed accent (e + U+0301) ends a token; Japanese letters are letters.
    text = "Café #Spark @bob 2026 ほし 😀 n0t_ok"
    assert one(spark, T.token_array, text) == ["cafe", "spark", "bob", "2026", "ほし", "n0t", "ok"]


@pytest.mark.parametrize(
    "tag, key",
    [("#Spark", "spark"), ("#spark,", "spark"), ("##SPARK", "spark"), ("#", ""), ("#!", ""), ("#a_b!?", "a_b"), ("#café.", "café")],
)
def test_tag_key(spark, tag, key):
    assert one(spark, T.tag_key, tag) == key


def test_term_tokens_and_terms(spark):
    assert one(spark, T.term_tokens, "no#spark ##Spark, #sparkle spark") == ["no", "#spark", "#spark", "#sparkle", "spark"]
    assert one(spark, T.normalize_term, " #Giveaway ") == "#giveaway"
    assert one(spark, T.normalize_term, "#new year") is None
    assert one(spark, T.normalize_term, "") is None


def test_normalize_text(spark):
    assert one(spark, T.normalize_text, "  Hello  \tWorld\n ") == "hello world"

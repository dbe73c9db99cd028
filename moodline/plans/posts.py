"""Queries over landed posts: intake, words, sentences, tokens and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.operators import posts as P
from moodline.operators import sentiment as S
from moodline.plans.scoring_sql import (
    DISTINCT_POSTS_CTE,
    SCORED_POSTS_CTES,
    SENTENCES_TOKENS_CTES,
    WORDS_CTE,
    class_ctes,
    label_sql,
)
from moodline.sources import read_table


def load_posts(spark: SparkSession, data_dir: str, *columns: str, spread: int | None = None) -> DataFrame:
    """Distinct posts of ``feed_posts`` with ``post_id`` and the named columns (all, when none is named)."""
    return P.distinct_posts(read_table(spark, data_dir, "feed_posts"), *columns, spread=spread)


def load_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_weights")


def post_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per post, all eight declared columns unchanged."""
    return load_posts(spark, data_dir)


def post_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post split at U+0020 into words with positions: post_id, pos, word."""
    return P.post_words(load_posts(spark, data_dir, "text"))


def post_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post's ordered sentences: post_id, sentence_idx, sentence, utf16_length."""
    return S.split_sentences(load_posts(spark, data_dir, "text"), ["post_id"])


def sentence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sentence's ordered lower-case tokens: post_id, sentence_idx, token_idx, token."""
    sentences = S.split_sentences(load_posts(spark, data_dir, "text"), ["post_id"])
    return S.tokenize_sentences(sentences, ["post_id"])


def sentence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sentence's summed word weight and class: post_id, sentence_idx, score, sentiment_class."""
    sentences = S.split_sentences(load_posts(spark, data_dir, "text"), ["post_id"])
    scored = S.score_sentences(sentences, ["post_id"], load_word_weights(spark, data_dir))
    return scored.select("post_id", "sentence_idx", "score", "sentiment_class")


def sentence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sentence with its five-way class name: post_id, sentence_idx, sentence, class_name.

    Sentences are scored on their keys only and joined back to their text;
    both sides keep the post_id partitioning, so the join adds no shuffle.
    """
    sentences = S.split_sentences(load_posts(spark, data_dir, "text"), ["post_id"])
    scored = S.score_sentences(sentences, ["post_id"], load_word_weights(spark, data_dir))
    return S.sentence_report(scored, sentences, ["post_id"])


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post's class and label under the word-weight scorer: post_id, sentiment_class, sentiment."""
    return S.score_texts(load_posts(spark, data_dir, "text"), ["post_id"], "text", load_word_weights(spark, data_dir))


def scored_posts(spark: SparkSession, data_dir: str, keep: tuple[str, ...]) -> DataFrame:
    """Distinct posts with their class and label, carrying the ``keep`` columns."""
    return S.score_texts(
        load_posts(spark, data_dir, *keep, "text"), ["post_id", *keep], "text", load_word_weights(spark, data_dir)
    )


def hashtag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag occurrence with the sentiment of the tag itself.

    Output: post_id, pos, tweet, sentiment_class, sentiment.
    """
    return P.hashtag_sentiments(load_posts(spark, data_dir, "text"), load_word_weights(spark, data_dir))


def late_posts(spark: SparkSession, data_dir: str, lateness_seconds: float = 3600.0) -> DataFrame:
    """Posts that landed more than ``lateness_seconds`` after they were written."""
    posts = load_posts(spark, data_dir, "user_id", "created_at", "received_at")
    delay = F.unix_micros("received_at") - F.unix_micros("created_at")
    return posts.select(
        "post_id", "user_id", "created_at", "received_at", (delay / F.lit(1e6)).alias("delay_seconds")
    ).where(F.col("delay_seconds") > F.lit(float(lateness_seconds)))


#: DuckDB/ANSI SQL over the raw table computing post_intake (copies are identical rows).
POST_INTAKE_SQL = """
SELECT DISTINCT post_id, created_at, received_at, user_id, user_name, lang, reply_to_post_id, text
FROM feed_posts
"""

#: DuckDB SQL computing late_posts with the default lateness of one hour.
LATE_POSTS_SQL = """
SELECT DISTINCT post_id, user_id, created_at, received_at,
       (epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS delay_seconds
FROM feed_posts
WHERE (epoch_us(received_at) - epoch_us(created_at)) / 1e6 > 3600
"""


#: DuckDB SQL computing post_sentiment.
POST_SENTIMENT_SQL = (
    "WITH " + SCORED_POSTS_CTES + f"\nSELECT post_id, cls AS sentiment_class, {label_sql('cls')} AS sentiment FROM scored"
)

#: DuckDB SQL computing hashtag_occurrences (trailing empty words are never hashtags).
HASHTAG_OCCURRENCES_SQL = (
    """WITH posts AS (SELECT DISTINCT post_id, text AS post_text FROM feed_posts),
words AS (
  SELECT post_id, i - 1 AS pos, w[i] AS tweet
  FROM (SELECT post_id, w, generate_subscripts(w, 1) AS i
        FROM (SELECT post_id, string_split(coalesce(post_text, ''), ' ') AS w FROM posts))
),
tags AS (SELECT post_id, pos, tweet, substr(tweet, 2) AS text FROM words WHERE starts_with(tweet, '#')),"""
    + class_ctes("tags", ["post_id", "pos"])
    + f"""
SELECT t.post_id, t.pos::INTEGER AS pos, t.tweet, c.cls AS sentiment_class, {label_sql('c.cls')} AS sentiment
FROM tags t JOIN tags_cls c USING (post_id, pos)"""
)

#: DuckDB SQL computing post_words.
POST_WORDS_SQL = f"WITH {DISTINCT_POSTS_CTE},\n{WORDS_CTE}\nSELECT post_id, pos, word FROM words"

#: DuckDB SQL computing post_sentences.
POST_SENTENCES_SQL = (
    f"WITH {DISTINCT_POSTS_CTE},\n{SENTENCES_TOKENS_CTES}\nSELECT post_id, sentence_idx, sentence, utf16_length FROM sentences"
)

#: DuckDB SQL computing sentence_tokens.
SENTENCE_TOKENS_SQL = (
    f"WITH {DISTINCT_POSTS_CTE},\n{SENTENCES_TOKENS_CTES}\nSELECT post_id, sentence_idx, token_idx, token FROM tokens"
)

_SENTENCE_SCORES_CTES = f"""{DISTINCT_POSTS_CTE},
{SENTENCES_TOKENS_CTES},
sentence_scores AS (
  SELECT s.post_id, s.sentence_idx, s.sentence, coalesce(sum(w.weight), 0)::INTEGER AS score
  FROM sentences s
  LEFT JOIN tokens t ON t.post_id = s.post_id AND t.sentence_idx = s.sentence_idx
  LEFT JOIN word_weights w ON w.word = t.token
  GROUP BY s.post_id, s.sentence_idx, s.sentence
),
sentence_classes AS (
  SELECT *, CASE WHEN score <= -4 THEN 0 WHEN score <= -1 THEN 1 WHEN score = 0 THEN 2
                 WHEN score <= 3 THEN 3 ELSE 4 END AS sentiment_class
  FROM sentence_scores
)"""

#: DuckDB SQL computing sentence_scores.
SENTENCE_SCORES_SQL = f"WITH {_SENTENCE_SCORES_CTES}\nSELECT post_id, sentence_idx, score, sentiment_class FROM sentence_classes"

#: DuckDB SQL computing sentence_report.
SENTENCE_REPORT_SQL = f"""WITH {_SENTENCE_SCORES_CTES}
SELECT post_id, sentence_idx, sentence,
       ['Very negative', 'Negative', 'Neutral', 'Positive', 'Very positive'][sentiment_class + 1] AS class_name
FROM sentence_classes"""

"""Queries over human sentiment ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.operators import ratings as R
from moodline.plans.posts import load_posts, load_word_weights
from moodline.operators.sentiment import score_texts
from moodline.plans.scoring_sql import SCORED_POSTS_CTES
from moodline.sources import read_table


def load_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.consensus(R.distinct_ratings(read_table(spark, data_dir, "sentiment_ratings")))


def rating_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """One consensus class per rated post: post_id, n_ratings, consensus_class, agreement."""
    return load_consensus(spark, data_dir)


def rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rater: how often it agrees with the consensus on posts rated by several people."""
    ratings = R.distinct_ratings(read_table(spark, data_dir, "sentiment_ratings"))
    return R.rater_agreement(ratings, R.consensus(ratings))


def rater_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rater and week: how far its classes lie above or below the consensus on shared posts."""
    ratings = R.distinct_ratings(read_table(spark, data_dir, "sentiment_ratings"))
    return R.rater_drift(ratings, R.consensus(ratings))


def rated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts that have a consensus class: post_id, text, consensus_class."""
    posts = load_posts(spark, data_dir, "text")
    return posts.join(load_consensus(spark, data_dir).select("post_id", "consensus_class"), "post_id")


def lexicon_vs_ratings_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the word-weight class against the human consensus class."""
    rated = rated_posts(spark, data_dir)
    classes = score_texts(rated, ["post_id", "consensus_class"], "text", load_word_weights(spark, data_dir))
    return classes.groupBy("consensus_class", F.col("sentiment_class").alias("lexicon_class")).agg(
        F.count(F.lit(1)).alias("n")
    )


#: DuckDB SQL computing rating_consensus.
RATING_CONSENSUS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (post_id, rater_id) post_id, rater_id, sentiment_class
  FROM sentiment_ratings WHERE sentiment_class IS NOT NULL
), votes AS (
  SELECT post_id, sentiment_class, count(*) AS v FROM r GROUP BY post_id, sentiment_class
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY v DESC, sentiment_class) AS k,
         sum(v) OVER (PARTITION BY post_id) AS n
  FROM votes
)
SELECT post_id, n::BIGINT AS n_ratings, sentiment_class AS consensus_class, v / n AS agreement
FROM ranked WHERE k = 1
"""

#: DuckDB SQL computing rater_agreement.
RATER_AGREEMENT_SQL = """
WITH r AS (
  SELECT DISTINCT ON (post_id, rater_id) post_id, rater_id, sentiment_class
  FROM sentiment_ratings WHERE sentiment_class IS NOT NULL
), votes AS (
  SELECT post_id, sentiment_class, count(*) AS v FROM r GROUP BY post_id, sentiment_class
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY v DESC, sentiment_class) AS k,
         sum(v) OVER (PARTITION BY post_id) AS n
  FROM votes
), c AS (SELECT post_id, sentiment_class AS consensus_class, n FROM ranked WHERE k = 1)
SELECT r.rater_id, count(*) AS n_rated, count(*) FILTER (WHERE c.n >= 2) AS n_shared,
       avg(CASE WHEN r.sentiment_class = c.consensus_class THEN 1.0 ELSE 0.0 END) FILTER (WHERE c.n >= 2) AS agree_rate,
       avg(abs(r.sentiment_class - c.consensus_class)::DOUBLE) FILTER (WHERE c.n >= 2) AS mean_abs_diff
FROM r JOIN c USING (post_id)
GROUP BY r.rater_id
"""


#: DuckDB SQL computing rater_drift.
RATER_DRIFT_SQL = f"""
WITH r AS (
  SELECT DISTINCT post_id, rater_id, sentiment_class, rated_at
  FROM sentiment_ratings WHERE sentiment_class IS NOT NULL
), c AS ({RATING_CONSENSUS_SQL})
SELECT r.rater_id, CAST(date_trunc('week', r.rated_at) AS DATE) AS week_start, count(*) AS n_shared,
       avg((r.sentiment_class - c.consensus_class)::DOUBLE) AS mean_diff
FROM r JOIN c USING (post_id) WHERE c.n_ratings >= 2
GROUP BY 1, 2
"""

#: DuckDB SQL computing lexicon_vs_ratings_confusion.
LEXICON_VS_RATINGS_CONFUSION_SQL = (
    "WITH "
    + SCORED_POSTS_CTES
    + ", consensus AS ("
    + RATING_CONSENSUS_SQL
    + """)
SELECT c.consensus_class, s.cls AS lexicon_class, count(*) AS n
FROM consensus c JOIN scored s USING (post_id)
GROUP BY 1, 2"""
)

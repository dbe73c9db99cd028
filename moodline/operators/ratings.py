"""Human rating consensus and agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.time import utc_day


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """One non-null rating per (post_id, rater_id); repeated rows are copies.

    Ratings are hash-partitioned by ``post_id`` once; the de-duplication and
    every later per-post step (votes, consensus, the join back to ratings)
    reuse that partitioning instead of shuffling again.
    """
    by_post = ratings.repartition("post_id")
    return by_post.dropDuplicates(["post_id", "rater_id"]).where(F.col("sentiment_class").isNotNull())


def consensus(ratings: DataFrame) -> DataFrame:
    """Per rated post: n_ratings, consensus_class (most frequent, lowest on ties), agreement."""
    per_class = ratings.groupBy("post_id", "sentiment_class").agg(F.count(F.lit(1)).alias("votes"))
    order = F.struct(F.col("votes"), (-F.col("sentiment_class")).alias("neg_class"))
    per_post = per_class.groupBy("post_id").agg(
        F.sum("votes").alias("n_ratings"),
        F.max_by("sentiment_class", order).alias("consensus_class"),
        F.max("votes").alias("top_votes"),
    )
    return per_post.select(
        "post_id",
        F.col("n_ratings").cast("long").alias("n_ratings"),
        F.col("consensus_class").cast("int").alias("consensus_class"),
        (F.col("top_votes") / F.col("n_ratings")).alias("agreement"),
    )


def rater_drift(ratings: DataFrame, consensus_df: DataFrame) -> DataFrame:
    """Per rater and UTC week (its Monday): n_shared and mean_diff, class minus consensus, on shared posts."""
    day = utc_day("rated_at")
    shared = ratings.join(consensus_df.where("n_ratings >= 2"), "post_id")
    return shared.groupBy("rater_id", F.date_sub(day, F.weekday(day)).alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_shared"),
        F.avg((F.col("sentiment_class") - F.col("consensus_class")).cast("double")).alias("mean_diff"),
    )


def rater_agreement(ratings: DataFrame, consensus_df: DataFrame) -> DataFrame:
    """Per rater: n_rated, n_shared, agree_rate and mean_abs_diff on shared posts."""
    joined = ratings.join(consensus_df, "post_id")
    shared = F.col("n_ratings") >= 2
    diff = F.abs(F.col("sentiment_class") - F.col("consensus_class"))
    return joined.groupBy("rater_id").agg(
        F.count(F.lit(1)).alias("n_rated"),
        F.count_if(shared).alias("n_shared"),
        F.avg(F.when(shared, (diff == 0).cast("double"))).alias("agree_rate"),
        F.avg(F.when(shared, diff.cast("double"))).alias("mean_abs_diff"),
    )

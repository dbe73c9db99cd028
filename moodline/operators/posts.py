"""Post-level operators: redelivery removal, words, hashtags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.text import is_hashtag, space_words, strip_first_char, tag_key


def distinct_posts(feed_posts: DataFrame, *columns: str, spread: int | None = None) -> DataFrame:
    """One row per ``post_id`` with the named ``columns`` (all, when none is named).

    Redeliveries are identical copies, so posts are distinct rows: a hash
    aggregation without a sort, and filters on any column move below the
    shuffle.  The result stays hash-partitioned on ``post_id`` for every later
    per-post step.

    ``spread`` is for steps that make many rows of a post: it gives that many
    partitions for each one that the input is read in, so that they keep their
    size as the table grows.
    """
    wanted = feed_posts.select(*dict.fromkeys(["post_id", *columns])) if columns else feed_posts
    if spread is None:
        return wanted.repartition("post_id").distinct()
    return wanted.repartition(spread * max(1, feed_posts.rdd.getNumPartitions()), "post_id").distinct()


def post_words(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word position: post_id, pos, word (plus ``keep`` columns)."""
    return posts.select("post_id", *keep, F.posexplode(space_words("text")).alias("pos", "word"))


def hashtags(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per hashtag occurrence: post_id, pos, tweet (plus ``keep`` columns)."""
    words = post_words(posts, keep)
    return words.where(is_hashtag("word")).withColumnRenamed("word", "tweet")


def tag_occurrences(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Hashtag occurrences with a non-empty tag key: post_id, pos, tweet, tag."""
    tags = hashtags(posts, keep).withColumn("tag", tag_key("tweet"))
    return tags.where(F.col("tag") != "")


def hashtag_sentiments(posts: DataFrame, word_weights: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every hashtag occurrence with the sentiment of the tag itself (first character dropped).

    Output: post_id, pos, tweet, ``keep`` columns, sentiment_class, sentiment.
    """
    from moodline.operators.sentiment import score_texts

    tags = hashtags(posts, keep).withColumn("scored_text", strip_first_char("tweet"))
    return score_texts(tags, ["post_id", "pos", "tweet", *keep], "scored_text", word_weights)

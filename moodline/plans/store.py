"""Queries over the keyed-store export (one row per cell version)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.messages import decode_utf8
from moodline.operators import messages as O
from moodline.plans.jobs import store_current
from moodline.plans.messages import load_messages
from moodline.plans.posts import load_word_weights
from moodline.sources import read_table

LEGACY_KEY = r"\A-?[0-9]+\z"


def current_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest value and version time of every cell: row_key, family, qualifier, value, version_ts."""
    return store_current(read_table(spark, data_dir, "store_cells"))


def wide_rows(cells: DataFrame) -> DataFrame:
    """Current 'cf' cells pivoted to one row per key: row_key, tweet, sentiment, updated_at."""
    cf = cells.where(F.col("family") == "cf")
    q = F.col("qualifier")
    return cf.groupBy("row_key").agg(
        F.max(F.when(q == "tweet", F.col("value"))).alias("tweet"),
        F.max(F.when(q == "sentiment", F.col("value"))).alias("sentiment"),
        F.max("version_ts").alias("updated_at"),
    ).select("row_key", decode_utf8("tweet").alias("tweet"), decode_utf8("sentiment").alias("sentiment"), "updated_at")


def store_rows_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store as one row per key with its current post text and sentiment."""
    return wide_rows(current_cells(spark, data_dir))


def legacy_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy random keys whose 'cf'/'tweet' cell held more than one distinct text.

    Output: row_key, versions, distinct_tweets.  The distinct counts are planned
    as an expand + two-level aggregation, so one hot legacy key is spread over
    its (key, value) and (key, version) pairs before the final per-key count.
    """
    store = read_table(spark, data_dir, "store_cells")
    tweets = store.where(
        (F.col("family") == "cf") & (F.col("qualifier") == "tweet") & F.col("row_key").rlike(LEGACY_KEY)
    )
    per_key = tweets.groupBy("row_key").agg(
        F.count_distinct("version_ts").alias("versions"), F.count_distinct("value").alias("distinct_tweets")
    )
    return per_key.where(F.col("distinct_tweets") > 1)


def rescore_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored message sentiments that would change if the messages were rescored now.

    Output: row_key, topic, partition_id, offset_id, old_sentiment, new_sentiment.
    """
    from moodline.functions.keys import identity_key

    parsed = load_messages(spark, data_dir, O.POST_TOPICS)
    ok = O.ok_messages(parsed).select(*O.IDENTITY, "text")
    new = O.score_messages(ok, load_word_weights(spark, data_dir), strip_hashes=True)
    new = new.select(identity_key(*O.IDENTITY).alias("row_key"), *O.IDENTITY, F.col("sentiment").alias("new_sentiment"))
    cells = current_cells(spark, data_dir)
    stored = cells.groupBy("row_key").agg(
        F.max(F.when((F.col("family") == "cf") & (F.col("qualifier") == "sentiment"), F.col("value"))).alias("old")
    )
    both = new.join(stored, "row_key")
    old = decode_utf8("old")
    return both.select("row_key", *O.IDENTITY, old.alias("old_sentiment"), "new_sentiment").where(
        F.col("old_sentiment").isNull() | (F.col("old_sentiment") != F.col("new_sentiment"))
    )


#: DuckDB SQL computing current_cells.
CURRENT_CELLS_SQL = """
SELECT row_key, family, qualifier, arg_max(value, version_ts) AS value, max(version_ts) AS version_ts
FROM (SELECT DISTINCT * FROM store_cells)
GROUP BY row_key, family, qualifier
"""

#: DuckDB SQL computing legacy_key_collisions.
LEGACY_KEY_COLLISIONS_SQL = """
SELECT row_key, count(DISTINCT version_ts) AS versions, count(DISTINCT value) AS distinct_tweets
FROM store_cells
WHERE family = 'cf' AND qualifier = 'tweet' AND regexp_full_match(row_key, '-?[0-9]+')
GROUP BY row_key
HAVING count(DISTINCT value) > 1
"""


#: DuckDB SQL computing store_rows_wide (values are valid UTF-8 in the export).
STORE_ROWS_WIDE_SQL = """
WITH cur AS (
  SELECT row_key, family, qualifier, arg_max(value, version_ts) AS value, max(version_ts) AS version_ts
  FROM (SELECT DISTINCT * FROM store_cells) GROUP BY row_key, family, qualifier
)
SELECT row_key,
       decode(max(CASE WHEN qualifier = 'tweet' THEN value END)) AS tweet,
       decode(max(CASE WHEN qualifier = 'sentiment' THEN value END)) AS sentiment,
       max(version_ts) AS updated_at
FROM cur WHERE family = 'cf' GROUP BY row_key
"""

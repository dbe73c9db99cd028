"""Queries over raw topic messages."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions import messages as M
from moodline.operators import messages as O
from moodline.functions.text import strip_all_hashes
from moodline.operators.sentiment import score_texts
from moodline.sinks import keyed_table
from moodline.session import fresh_dir
from moodline.sources import read_table

Topics = Iterable[str] | str | None


def load_messages(spark: SparkSession, data_dir: str, topics: Topics) -> DataFrame:
    """Distinct, parsed messages of the listed topics (``None``: all topics)."""
    names = O.clean_topics(topics)
    records = read_table(spark, data_dir, "topic_records", only=None if names is None else {"topic": names})
    return O.parse_messages(O.distinct_messages(records))


def message_parse(spark: SparkSession, data_dir: str, topics: Topics = None) -> DataFrame:
    """Status and text of every distinct message.

    Output: topic, partition_id, offset_id, status, text, value_text.
    """
    parsed = load_messages(spark, data_dir, topics)
    return parsed.select(*O.IDENTITY, "status", "text", "value_text")


def message_rejects(
    spark: SparkSession, data_dir: str, topics: Topics = O.POST_TOPICS, out_dir: str | None = None
) -> DataFrame:
    """Write the quarantine table of messages that cannot be scored and read it back.

    Output: topic, partition_id, offset_id, status, value.
    """
    out_dir = out_dir or fresh_dir(spark, "message_rejects")
    keyed_table.write_batch(O.rejects(load_messages(spark, data_dir, topics)), out_dir, 0)
    return keyed_table.read_current_rows(spark, out_dir, O.IDENTITY).select(*O.IDENTITY, "status", "value")


def retweet_counts(spark: SparkSession, data_dir: str, topics: Topics = O.POST_TOPICS) -> DataFrame:
    """How often each original post is re-shared, with the original's sentiment.

    Output: original_id, retweets, sentiment.  The label is taken from the
    retweet with the smallest identity.
    """
    ok = O.ok_messages(load_messages(spark, data_dir, topics))
    rt = ok.select(
        *O.IDENTITY,
        M.integer_field(F.col("obj"), "$.retweeted_status.id").alias("original_id"),
        M.string_field(F.col("obj"), "$.retweeted_status.text").alias("original_text"),
    ).where(F.col("original_id").isNotNull())
    # Partial aggregation first: one row per original, with the text of its first retweet.
    first = F.min_by(F.col("original_text"), F.struct(*O.IDENTITY))
    per_original = rt.groupBy("original_id").agg(F.count(F.lit(1)).alias("retweets"), first.alias("text"))
    labels = score_texts(per_original, ["original_id", "retweets"], "text", read_table(spark, data_dir, "word_weights"))
    return labels.select("original_id", "retweets", "sentiment")


def message_ingest_lag(spark: SparkSession, data_dir: str, topics: Topics = None) -> DataFrame:
    """Delay between a post being written and its message reaching the topic.

    Output: topic, partition_id, offset_id, created_at, lag_seconds.
    """
    ok = O.ok_messages(load_messages(spark, data_dir, topics))
    created = M.feed_timestamp(M.string_field(F.col("obj"), "$.created_at"))
    lag = (F.unix_micros("topic_ts") - F.unix_micros("created_at")) / F.lit(1e6)
    return ok.select(*O.IDENTITY, "topic_ts", created.alias("created_at")).select(
        *O.IDENTITY, "created_at", lag.alias("lag_seconds")
    )


def message_sentiment_by_user(spark: SparkSession, data_dir: str, topics: Topics = O.POST_TOPICS) -> DataFrame:
    """Per message author (top-level user.id): valid messages and their labels.

    Output: user_id, messages, negative, neutral, positive, unknown.
    """
    ok = O.ok_messages(load_messages(spark, data_dir, topics)).withColumn(
        "user_id", M.integer_field(F.col("obj"), "$.user.id")
    )
    labels = score_texts(
        ok.select(*O.IDENTITY, "user_id", strip_all_hashes("text").alias("scored_text")),
        [*O.IDENTITY, "user_id"],
        "scored_text",
        read_table(spark, data_dir, "word_weights"),
    )
    return label_counts(labels, ["user_id"], "messages")


def label_counts(df: DataFrame, group_cols: list[str], total: str) -> DataFrame:
    """Rows per group and per label (negative, neutral, positive, unknown)."""
    lab = F.col("sentiment")
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias(total),
        F.count_if(lab == "negative").alias("negative"),
        F.count_if(lab == "neutral").alias("neutral"),
        F.count_if(lab == "positive").alias("positive"),
        F.count_if(~lab.isin("negative", "neutral", "positive")).alias("unknown"),
    )


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, distinct offsets, replays, offset range, gaps, null values.

    Two hash aggregations: per identity (collapsing replays), then per partition.
    """
    records = read_table(spark, data_dir, "topic_records")
    per_offset = records.groupBy("topic", "partition_id", "offset_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.col("value").isNull().cast("int")).alias("null_value")
    )
    part = per_offset.groupBy("topic", "partition_id").agg(
        F.sum("copies").alias("records"),
        F.count(F.lit(1)).alias("messages"),
        F.min("offset_id").alias("min_offset"),
        F.max("offset_id").alias("max_offset"),
        F.sum("null_value").alias("null_values"),
    )
    return part.select(
        "topic",
        "partition_id",
        "records",
        "messages",
        (F.col("records") - F.col("messages")).alias("replays"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("gaps"),
        F.col("null_values").cast("long").alias("null_values"),
    )


#: DuckDB SQL computing topic_partition_audit.
TOPIC_PARTITION_AUDIT_SQL = """
WITH per_offset AS (
  SELECT topic, partition_id, offset_id, count(*) AS copies, max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS null_value
  FROM topic_records GROUP BY topic, partition_id, offset_id
)
SELECT topic, partition_id,
       sum(copies)::BIGINT AS records, count(*) AS messages, (sum(copies) - count(*))::BIGINT AS replays,
       min(offset_id) AS min_offset, max(offset_id) AS max_offset,
       max(offset_id) - min(offset_id) + 1 - count(*) AS gaps, sum(null_value)::BIGINT AS null_values
FROM per_offset GROUP BY topic, partition_id
"""

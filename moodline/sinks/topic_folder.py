"""A file-backed topic: messages as Parquet files shaped like topic records.

Publishing appends one file set per batch under ``<folder>/batch_id=<n>/``
(overwritten on replay).  The folder can be read back as a batch table or a
file stream with the topic-record schema, so downstream jobs consume it the
same way they consume a landed topic export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.sinks import keyed_table
from moodline.sources.tables import TOPIC_RECORDS


def as_messages(values: DataFrame, topic: str, offset_col: str, partition: int = 0) -> DataFrame:
    """Shape ``value`` strings as keyless topic records with a stable upstream offset."""
    return values.select(
        F.lit(topic).alias("topic"),
        F.lit(int(partition)).alias("partition_id"),
        F.col(offset_col).cast("long").alias("offset_id"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.current_timestamp().alias("topic_ts"),
    ).where(F.col("value").isNotNull())


def publish(messages: DataFrame, folder: str, batch_id: int = 0) -> None:
    """Write topic records; never writes a null value."""
    keyed_table.write_batch(messages.where(F.col("value").isNotNull()), folder, batch_id)


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's records with the topic-record schema (batch_id dropped)."""
    cols = [f.name for f in TOPIC_RECORDS.fields]
    return spark.read.parquet(folder).select(*cols)

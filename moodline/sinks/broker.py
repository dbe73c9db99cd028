"""Topic records in the layout of a Kafka broker: topic, key, value, headers.

The headers name the message that a published record was made from, so that
records which a restart publishes again can be told apart from new ones.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IDENTITY = {"topic": "string", "partition_id": "int", "offset_id": "bigint"}


def broker_records(rows: DataFrame) -> DataFrame:
    """target, source identity, value -> keyless broker records; null values are left out."""
    headers = [
        F.struct(F.lit(name).alias("key"), F.encode(F.col(name).cast("string"), "UTF-8").alias("value")) for name in IDENTITY
    ]
    return rows.where(F.col("value").isNotNull()).select(
        F.col("target").alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.array(*headers).alias("headers"),
    )


def source_messages(records: DataFrame) -> DataFrame:
    """Broker records -> target, topic, partition_id, offset_id, value; one row for each source message.

    Records of other publishers, which name no source message, are left out.
    """
    named = records.withColumn("source", F.map_from_entries("headers"))
    source = [F.decode(F.col("source")[name], "UTF-8").cast(kind).alias(name) for name, kind in IDENTITY.items()]
    rows = named.select(F.col("topic").alias("target"), *source, "value")
    return rows.where("topic IS NOT NULL").dropDuplicates(list(IDENTITY))


def write_records(records: DataFrame, options: Mapping[str, str]) -> None:
    """Publish broker records; ``options`` are those of Spark's Kafka sink."""
    records.write.format("kafka").options(**options).save()

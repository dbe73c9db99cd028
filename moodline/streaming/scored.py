"""Scored rows as a stream of their own, for windows over sentiment.

Counting windows is a stateful step, and scoring with a join to the word list
groups each text's tokens, which is another one.  So one stream scores each
micro-batch with the batch plans and lands the rows in a table, and a second one
reads that table and counts.  The word list stays a table that Spark joins, of
any length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodline.session import join_path
from moodline.sinks import keyed_table
from moodline.streaming.runner import start_foreach_batch


def start_scoring(
    spark: SparkSession, stream: DataFrame, score: Callable[[DataFrame], DataFrame], schema: str, base: str, trigger: str
) -> tuple[StreamingQuery, DataFrame]:
    """Start landing ``score(batch)`` of each micro-batch below ``base``; returns that query and the landed rows as a stream.

    ``schema`` is that of the scored rows.  After a failure a batch's rows can
    land twice, so the reader must drop repeated ones by their key.
    """
    landed = join_path(base, "scored")

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed_table.write_batch(score(batch), landed, batch_id)

    keyed_table.write_batch(spark.createDataFrame([], schema), landed, -1)  # the folder must exist for its reader
    query = start_foreach_batch(stream, write, join_path(base, "checkpoint", "scoring"), trigger)
    # A batch that is written again replaces files that the reader may have listed.
    rows = spark.readStream.schema(f"{schema}, batch_id long").option("ignoreMissingFiles", "true").parquet(landed)
    return query, rows.drop("batch_id")

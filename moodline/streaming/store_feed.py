"""Posts and messages streaming into one keyed table, and into the caller's store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodline.operators import messages as O
from moodline.operators.posts import distinct_posts
from moodline.plans.jobs import hashtag_rows, message_rows
from moodline.plans.store import current_cells
from moodline.session import fresh_dir, join_path
from moodline.sinks import keyed_table
from moodline.sinks.client_source import client_source, write_through
from moodline.sinks.clients import Client
from moodline.sources import read_table
from moodline.streaming.jobs import _posts, _topics
from moodline.streaming.runner import DEFAULT_TRIGGER, finish_all, start_foreach_batch

#: Batch of the table that holds what the store had before; older than every batch of the streams.
BEFORE = -1
SOURCE = "keyed_store_client"


def live_store_feed(
    spark: SparkSession,
    data_dir: str,
    make_client: Callable[[], Client] | None = None,
    chunk_size: int = 500,
    topics=O.POST_TOPICS,
    out_dir: str | None = None,
    trigger: str = DEFAULT_TRIGGER,
    posts_dir: str | None = None,
    messages_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    until_idle: bool = True,
) -> DataFrame:
    """Store the sentiment of hashtags and of messages as they arrive, both streams in one keyed table.

    ``make_client`` makes the client of a wide-column store, which gets rows of
    row_key, tweet and sentiment, so that both cells of a record go together.
    A batch counts as done once the client has stored all its rows and the table
    below ``out_dir`` has its cells.  Each stream has a checkpoint there: a run
    that goes on after a failure sends the unfinished batch again, under the same
    keys.  Messages that cannot be scored go to the table ``rejects``.

    The table starts with the current cells of the exported store, which the
    streams replace key by key.  Output: its current cells (row_key, family,
    qualifier, value).
    """
    base = out_dir or fresh_dir(spark, "store_feed")
    table = join_path(base, "cells")
    word_weights = read_table(spark, data_dir, "word_weights").cache()
    if make_client is not None:
        spark.dataSource.register(client_source(SOURCE, make_client, chunk_size))
    keyed_table.write_batch(current_cells(spark, data_dir), table, BEFORE)

    def store(rows: DataFrame, batch: int) -> None:
        rows = rows.persist()
        try:
            if make_client is not None:
                write_through(rows, SOURCE)
            keyed_table.write_batch(O.to_cells(rows), table, batch)
        finally:
            rows.unpersist()

    # The streams number their batches alike; in the table one has even numbers, the other odd ones.
    def store_posts(batch: DataFrame, batch_id: int) -> None:
        store(hashtag_rows(distinct_posts(batch, "text"), word_weights), 2 * batch_id)

    def store_messages(batch: DataFrame, batch_id: int) -> None:
        parsed = O.for_outputs(O.parse_messages(O.distinct_messages(O.select_topics(batch, topics)))).persist()
        try:
            keyed_table.write_batch(O.rejects(parsed), join_path(base, "rejects"), batch_id)
            store(message_rows(parsed, word_weights), 2 * batch_id + 1)
        finally:
            parsed.unpersist()

    posts = _posts(spark, data_dir, posts_dir, None, max_files_per_trigger)
    messages = _topics(spark, data_dir, messages_dir, None, max_files_per_trigger)
    feeds = ((posts, store_posts, "posts"), (messages, store_messages, "messages"))
    queries = [start_foreach_batch(stream, write, join_path(base, "checkpoint", name), trigger) for stream, write, name in feeds]
    finish_all(queries, until_idle)
    return keyed_table.read_current_cells(spark, table)

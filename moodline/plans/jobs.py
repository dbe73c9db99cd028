"""The four production jobs in batch form, plus the keyed-store merge.

* hashtag cells  - posts -> hashtags -> sentiment of the tag -> keyed cells
* message cells  - topic messages -> text -> sentiment -> keyed cells + rejects
* message index  - topic messages -> JSON with sentiment added -> bulk index files
* tracked capture - posts matching tracked terms -> first N -> topic folder

Each writes real files (to ``out_dir``, or a fresh folder under the session's
``spark.checkpoint.dir``) and returns what it reads back, so a rerun that
overwrites its batch is visibly idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.keys import identity_key
from moodline.functions.messages import integer_field
from moodline.operators import capture as C
from moodline.operators import messages as O
from moodline.operators.posts import hashtag_sentiments
from moodline.plans.messages import Topics, load_messages
from moodline.plans.posts import load_posts, load_word_weights
from moodline.session import fresh_dir, join_path
from moodline.sinks import clients, keyed_table, search_index, topic_folder
from moodline.plans.scoring_sql import DISTINCT_POSTS_CTE, TAG_ROWS_CTES, TERM_HITS_CTES, WORDS_CTE
from moodline.sources import read_table

#: Default search index of the enrichment job.
INDEX_NAME = "twitter-sentimental-analysis"
#: Default topic that the capture job publishes to.
CAPTURE_TOPIC = "twitter-tag-topic"


# --- hashtag cells ---------------------------------------------------------------


def hashtag_rows(posts: DataFrame, word_weights: DataFrame) -> DataFrame:
    """row_key (SHA-256 of 'post_id:pos'), tweet and sentiment of each hashtag occurrence."""
    tags = hashtag_sentiments(posts, word_weights)
    return tags.select(identity_key("post_id", "pos").alias("row_key"), "tweet", "sentiment")


def hashtag_cells(posts: DataFrame, word_weights: DataFrame) -> DataFrame:
    """Two cells per hashtag occurrence."""
    return O.to_cells(hashtag_rows(posts, word_weights))


def hashtag_sentiment_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batch_id: int = 0
) -> DataFrame:
    """Write hashtag sentiment cells for all posts; return the table's current cells.

    Output: row_key, family, qualifier, value.
    """
    table = out_dir or fresh_dir(spark, "hashtag_cells")
    keyed_table.write_batch(hashtag_cells(load_posts(spark, data_dir, "text"), load_word_weights(spark, data_dir)), table, batch_id)
    return keyed_table.read_current_cells(spark, table)


# --- message cells ---------------------------------------------------------------


def message_rows(parsed: DataFrame, word_weights: DataFrame) -> DataFrame:
    """row_key, tweet (the text as parsed) and sentiment (of the text without '#') of each ok message.

    ``parsed`` must be unique on the message identity.  The label is computed on
    a narrow frame and joined back on the identity; both sides keep the
    identity partitioning of the de-duplication, so the join adds no shuffle.
    """
    ok = O.ok_messages(parsed).select(*O.IDENTITY, "text")
    labels = O.score_messages(ok, word_weights, strip_hashes=True)
    return ok.join(labels, O.IDENTITY).select(
        identity_key(*O.IDENTITY).alias("row_key"), F.col("text").alias("tweet"), "sentiment"
    )


def message_cells(parsed: DataFrame, word_weights: DataFrame) -> DataFrame:
    """Two cells per ok message."""
    return O.to_cells(message_rows(parsed, word_weights))


def message_sentiment_backfill(
    spark: SparkSession,
    data_dir: str,
    topics: Topics = O.POST_TOPICS,
    out_dir: str | None = None,
    batch_id: int = 0,
) -> DataFrame:
    """Write message sentiment cells and the reject table; return the current cells.

    The parsed messages are materialised once (``persist``) because both the
    cells and the rejects are written from them.
    """
    base = out_dir or fresh_dir(spark, "message_cells")
    parsed = O.for_outputs(load_messages(spark, data_dir, topics)).persist()
    try:
        keyed_table.write_batch(message_cells(parsed, load_word_weights(spark, data_dir)), join_path(base, "cells"), batch_id)
        keyed_table.write_batch(O.rejects(parsed), join_path(base, "rejects"), batch_id)
    finally:
        parsed.unpersist()
    return keyed_table.read_current_cells(spark, join_path(base, "cells"))


# --- message index ---------------------------------------------------------------


def message_documents(
    parsed: DataFrame, word_weights: DataFrame, index_name: str, field: str = "sentiment"
) -> DataFrame:
    """One search document per ok message, labelled with the sentiment of its text as is."""
    ok = O.ok_messages(parsed)
    labels = O.score_messages(ok.select(*O.IDENTITY, "text"), word_weights, strip_hashes=False)
    return O.enrich_documents(ok, labels, index_name, field)


def message_index_backfill(
    spark: SparkSession,
    data_dir: str,
    topics: Topics = O.POST_TOPICS,
    index_name: str = INDEX_NAME,
    out_dir: str | None = None,
    batch_id: int = 0,
) -> DataFrame:
    """Write bulk index requests and the reject table; return the indexed documents.

    Output: index_name, doc_id, body.
    """
    base = out_dir or fresh_dir(spark, "message_index")
    parsed = O.for_outputs(load_messages(spark, data_dir, topics)).persist()
    try:
        docs = message_documents(parsed, load_word_weights(spark, data_dir), index_name)
        search_index.write_bulk(docs, join_path(base, "index"), batch_id)
        keyed_table.write_batch(O.rejects(parsed), join_path(base, "rejects"), batch_id)
    finally:
        parsed.unpersist()
    return search_index.read_indexed(spark, join_path(base, "index"))


def index_tolerant_outcomes(
    spark: SparkSession,
    data_dir: str,
    topics: Topics = O.POST_TOPICS,
    index_name: str = INDEX_NAME,
    out_dir: str | None = None,
    make_transport: Callable[[], search_index.Transport] = search_index.accept_documents,
) -> DataFrame:
    """Index every enriched document, recording per document the outcome, past failures.

    ``make_transport`` makes the client that sends documents to an index; the
    default one accepts all.  Accepted documents are also written as bulk index
    files.  The outcomes are
    written once to an outcome table and read back.  Output: doc_id, result,
    error.
    """
    base = out_dir or fresh_dir(spark, "index_outcomes")
    parsed = load_messages(spark, data_dir, topics)
    keyed_table.write_batch(
        message_documents(parsed, load_word_weights(spark, data_dir), index_name), join_path(base, "documents"), 0
    )
    docs = keyed_table.read_batches(spark, join_path(base, "documents")).drop("batch_id")
    # Outcomes are written once; the accepted documents then go to the index folder.
    keyed_table.write_batch(search_index.index_tolerant(docs, make_transport), join_path(base, "outcomes"), 0)
    outcomes = keyed_table.read_current_rows(spark, join_path(base, "outcomes"), ["doc_id"])
    accepted = outcomes.where(F.col("result") == "created").select("doc_id")
    search_index.write_bulk(docs.join(accepted, "doc_id"), join_path(base, "index"), 0)
    return outcomes.select("doc_id", "result", "error")


def post_index_sync(
    spark: SparkSession,
    data_dir: str,
    topics: Topics = O.POST_TOPICS,
    index_name: str = INDEX_NAME,
    make_client: Callable[[], clients.Client] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """One index request per post: its latest message as document, or its removal after a delete notice.

    Requests carry the post id as document id, so sending them again leaves the
    index unchanged.  They are written to a table and, with ``make_client``,
    sent through the caller's index client.  Output: post_id, action ('index' or
    'delete'), body (null for 'delete').
    """
    base = out_dir or fresh_dir(spark, "post_index")
    parsed = load_messages(spark, data_dir, topics)
    message = F.when(F.col("status") == "ok", integer_field(F.col("obj"), "$.id"))
    version = F.struct("topic_ts", *O.IDENTITY)
    roles = F.array(
        F.struct(message.alias("post_id"), version.alias("version")),
        F.struct(integer_field(F.col("obj"), "$.delete.status.id").alias("post_id"), F.lit(None).alias("version")),
    )
    named = parsed.select(F.explode(roles).alias("r")).select("r.*").where("post_id IS NOT NULL")
    per_post = named.groupBy("post_id").agg(
        F.max("version").alias("latest"), F.bool_or(F.col("version").isNull()).alias("deleted")
    )
    # Only the messages that win are scored.
    latest = per_post.where("NOT deleted").select("post_id", *[F.col(f"latest.{c}").alias(c) for c in O.IDENTITY])
    docs = message_documents(
        parsed.join(latest.select(*O.IDENTITY), O.IDENTITY, "left_semi"), load_word_weights(spark, data_dir), index_name
    )
    indexed = latest.select("post_id", identity_key(*O.IDENTITY).alias("doc_id")).join(docs, "doc_id")
    requests = indexed.select("post_id", F.lit("index").alias("action"), "body").unionByName(
        per_post.where("deleted").select("post_id", F.lit("delete").alias("action"), F.lit(None).cast("string").alias("body"))
    )
    keyed_table.write_batch(requests, join_path(base, "requests"), 0)
    written = keyed_table.read_batches(spark, join_path(base, "requests")).select("post_id", "action", "body")
    if make_client is not None:
        clients.send_rows(written, make_client)
    return written


# --- tracked capture -------------------------------------------------------------


def captured_posts(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    posts = load_posts(spark, data_dir, "created_at", "user_id", "text")
    terms = C.active_terms(read_table(spark, data_dir, "tracked_terms"))
    hits = C.matching_posts(posts, terms)
    return C.first_n(hits, n, ["created_at", "post_id"])


def publish_capture(captured: DataFrame, folder: str, topic: str, batch_id: int = 0) -> None:
    """Publish captured posts unchanged as keyless JSON messages (offset = post_id)."""
    values = captured.select(
        "post_id", F.to_json(F.struct("post_id", "created_at", "user_id", "text")).alias("value")
    )
    topic_folder.publish(topic_folder.as_messages(values, topic, "post_id"), folder, batch_id)


CAPTURE_SCHEMA = "post_id bigint, created_at timestamp, user_id bigint, text string"


def tracked_capture_publish(
    spark: SparkSession,
    data_dir: str,
    n: int = 1000,
    topic: str = CAPTURE_TOPIC,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the first ``n`` posts matching any active tracked term; read the topic back.

    Output: post_id, created_at, user_id, text.
    """
    folder = out_dir or fresh_dir(spark, "capture_topic")
    publish_capture(captured_posts(spark, data_dir, n), folder, topic)
    msgs = topic_folder.read_topic(spark, folder)
    body = F.from_json(F.col("value").cast("string"), CAPTURE_SCHEMA)
    return msgs.select(body.alias("m")).select("m.*")


def capture_then_index(
    spark: SparkSession,
    data_dir: str,
    n: int = 1000,
    topic: str = CAPTURE_TOPIC,
    index_name: str = INDEX_NAME,
    out_dir: str | None = None,
) -> DataFrame:
    """Capture into a topic folder, then run the index job over that folder.

    Output: post_id, doc_id, sentiment (the label carried by the indexed body).
    """
    base = out_dir or fresh_dir(spark, "capture_index")
    folder = join_path(base, "topic")
    publish_capture(captured_posts(spark, data_dir, n), folder, topic)
    records = O.select_topics(topic_folder.read_topic(spark, folder), [topic])
    parsed = O.parse_messages(O.distinct_messages(records))
    docs = message_documents(parsed, load_word_weights(spark, data_dir), index_name)
    search_index.write_bulk(docs, join_path(base, "index"), 0)
    indexed = search_index.read_indexed(spark, join_path(base, "index"))
    return indexed.select(
        F.get_json_object("body", "$.post_id").cast("long").alias("post_id"),
        "doc_id",
        F.get_json_object("body", "$.sentiment").alias("sentiment"),
    )


# --- keyed store -----------------------------------------------------------------


def store_current(store: DataFrame) -> DataFrame:
    """Current cells of a cell-version table: latest version per (row_key, family, qualifier)."""
    versions = store.dropDuplicates(["row_key", "family", "qualifier", "version_ts"])
    return versions.groupBy(*keyed_table.CELL_KEY).agg(
        F.max_by("value", "version_ts").alias("value"), F.max("version_ts").alias("version_ts")
    )


def message_sentiment_upsert(
    spark: SparkSession,
    data_dir: str,
    version_ts: datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge the message cells into the exported store at version time ``version_ts``.

    New versions are written to the store folder (one batch per run, keyed by
    the version time, so a rerun with the same time rewrites the same batch);
    the exported versions stay readable.  Output: the current store, one row
    per cell, with value and version_ts.
    """
    store = read_table(spark, data_dir, "store_cells")
    if version_ts is None:
        latest = store.agg(F.max("version_ts")).first()[0] or datetime(1970, 1, 1)
        version_ts = latest.replace(microsecond=0) + timedelta(seconds=1)
    base = out_dir or fresh_dir(spark, "store_upsert")
    parsed = load_messages(spark, data_dir, O.POST_TOPICS)
    new_cells = message_cells(parsed, load_word_weights(spark, data_dir)).withColumn(
        "version_ts", F.lit(version_ts).cast("timestamp")
    )
    batch = int(version_ts.timestamp() * 1_000_000)
    keyed_table.write_batch(new_cells, join_path(base, "versions"), batch)
    written = keyed_table.read_batches(spark, join_path(base, "versions")).drop("batch_id")
    return store_current(store.unionByName(written))


def missed_message_backfill(
    spark: SparkSession,
    data_dir: str,
    make_client: Callable[[], clients.Client] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Score the messages whose cells the keyed store lacks, and write only those.

    A message is stored when the store has a text cell and a sentiment cell for
    it, of any version.  The missing rows are written to a table and, with
    ``make_client``, sent through the caller's store client, both cells of a
    message together.  Output: row_key, topic, partition_id, offset_id, tweet,
    sentiment (the two cell values).
    """
    base = out_dir or fresh_dir(spark, "missed_messages")
    cells = read_table(spark, data_dir, "store_cells", only={"family": ["cf"]})
    stored = cells.groupBy("row_key").agg(
        F.bool_or(F.col("qualifier") == "tweet").alias("has_text"),
        F.bool_or(F.col("qualifier") == "sentiment").alias("has_label"),
    ).where("has_text AND has_label")
    ok = O.ok_messages(load_messages(spark, data_dir, O.POST_TOPICS)).select(*O.IDENTITY, "text")
    missed = ok.withColumn("row_key", identity_key(*O.IDENTITY)).join(stored, "row_key", "left_anti")
    labels = O.score_messages(missed, load_word_weights(spark, data_dir), strip_hashes=True)
    rows = missed.join(labels, O.IDENTITY).select(
        "row_key",
        *O.IDENTITY,
        F.encode("text", "UTF-8").alias("tweet"),
        F.encode("sentiment", "UTF-8").alias("sentiment"),
    )
    keyed_table.write_batch(rows, join_path(base, "rows"), 0)
    written = keyed_table.read_batches(spark, join_path(base, "rows")).drop("batch_id")
    if make_client is not None:
        clients.send_rows(written, make_client)
    return written


#: DuckDB SQL computing tracked_capture_publish with N = 1,000.
TRACKED_CAPTURE_PUBLISH_SQL = f"""WITH {DISTINCT_POSTS_CTE},
{TERM_HITS_CTES}
SELECT post_id, created_at, user_id, text FROM posts
WHERE post_id IN (SELECT post_id FROM term_hits)
ORDER BY created_at, post_id LIMIT 1000"""

#: DuckDB SQL computing hashtag_sentiment_backfill (cells of every hashtag occurrence).
HASHTAG_SENTIMENT_BACKFILL_SQL = f"""WITH {DISTINCT_POSTS_CTE},
{WORDS_CTE},
{TAG_ROWS_CTES},
keyed AS (SELECT sha256(CAST(post_id AS VARCHAR) || ':' || CAST(pos AS VARCHAR)) AS row_key, tweet, label FROM tag_rows)
SELECT row_key, 'cf' AS family, 'tweet' AS qualifier, encode(tweet) AS value FROM keyed
UNION ALL
SELECT row_key, 'cf' AS family, 'sentiment' AS qualifier, encode(label) AS value FROM keyed"""

"""Topic-message operators: identity de-duplication, parsing, enrichment, cells."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions import messages as M
from moodline.functions.keys import identity_key
from moodline.functions.text import strip_all_hashes

IDENTITY = ["topic", "partition_id", "offset_id"]

#: Topics that carry post messages (raw and re-sent); audit events are elsewhere.
POST_TOPICS = ("posts.raw", "posts.retry")


def clean_topics(topics: Iterable[str] | str | None) -> list[str] | None:
    """Topic names trimmed, empty names and repeats dropped; ``None`` means all topics.

    A comma-separated string is accepted as well as a list.
    """
    if topics is None:
        return None
    items = topics.split(",") if isinstance(topics, str) else list(topics)
    seen: list[str] = []
    for t in items:
        t = t.strip()
        if t and t not in seen:
            seen.append(t)
    return seen


def select_topics(records: DataFrame, topics: Iterable[str] | str | None) -> DataFrame:
    """Records of the listed topics (pushed into the Parquet scan as an IN filter)."""
    names = clean_topics(topics)
    return records if names is None else records.where(F.col("topic").isin(names))


def distinct_messages(records: DataFrame) -> DataFrame:
    """One record per identity (topic, partition_id, offset_id); replays are identical copies.

    So records are distinct rows: a hash aggregation without a sort, after which
    they stay hash-partitioned on the identity.
    """
    return records.repartition(*IDENTITY).distinct()


def parse_messages(records: DataFrame, text_field: str = "text") -> DataFrame:
    """Add value_text (decoded), obj (VARIANT or null), status and text (null unless ok)."""
    decoded = records.withColumn("value_text", M.decode_utf8("value"))
    parsed = decoded.withColumn("obj", M.parse_object(F.col("value_text")))
    with_status = parsed.withColumn("status", M.message_status(F.col("obj"), text_field))
    return with_status.withColumn(
        "text", F.when(F.col("status") == M.STATUS_OK, F.try_variant_get("obj", M.field_path(text_field), "string"))
    )


def for_outputs(parsed: DataFrame) -> DataFrame:
    """What cells, documents and rejects are made from: the parsed object, or the raw bytes of a reject.

    Jobs that write several outputs hold only this in memory.
    """
    ok = F.col("status") == M.STATUS_OK
    return parsed.select(
        *IDENTITY, "status", "text", F.when(ok, F.col("obj")).alias("obj"), F.when(~ok, F.col("value")).alias("value")
    )


def ok_messages(parsed: DataFrame) -> DataFrame:
    """Parsed messages whose status is 'ok' (a JSON object with a string ``text``)."""
    return parsed.where(F.col("status") == M.STATUS_OK)


def rejects(parsed: DataFrame) -> DataFrame:
    """Messages that cannot be scored: identity, status and the raw stored value."""
    return parsed.where(F.col("status") != M.STATUS_OK).select(*IDENTITY, "status", "value")


def score_messages(ok: DataFrame, word_weights: DataFrame, strip_hashes: bool) -> DataFrame:
    """Class and label of each ok message's text (every '#' removed first when ``strip_hashes``).

    ``ok`` must be unique on the identity columns.  Output: identity columns,
    sentiment_class, sentiment.
    """
    from moodline.operators.sentiment import score_texts

    scored_text = strip_all_hashes("text") if strip_hashes else F.col("text")
    return score_texts(ok.withColumn("scored_text", scored_text), IDENTITY, "scored_text", word_weights)


def to_cells(rows: DataFrame, family: str = "cf", columns: tuple[str, ...] = ("tweet", "sentiment")) -> DataFrame:
    """Wide keyed rows -> one cell per column: row_key, family, qualifier, value (UTF-8 bytes)."""
    long = rows.unpivot("row_key", list(columns), "qualifier", "text_value")
    return long.select(
        "row_key",
        F.lit(family).alias("family"),
        "qualifier",
        F.encode(F.col("text_value"), "UTF-8").alias("value"),
    ).where(F.col("text_value").isNotNull())


def enrich_documents(ok: DataFrame, labels: DataFrame, index_name: str, field: str = "sentiment") -> DataFrame:
    """One search document per ok message: the JSON body with ``field`` set to its label.

    ``ok`` carries the parsed ``obj``; ``labels`` the identity and ``sentiment``.
    Output: index_name, doc_id (the identity key), body.
    """
    joined = ok.select(*IDENTITY, "obj").join(labels.select(*IDENTITY, "sentiment"), IDENTITY)
    return joined.select(
        F.lit(index_name).alias("index_name"),
        identity_key(*IDENTITY).alias("doc_id"),
        M.with_field(F.col("obj"), field, F.col("sentiment")).alias("body"),
    )

"""Moving a keyed store from old random keys to stable ones.

Old runs drew a random 32-bit number as the key of each post, so unrelated posts
came to share a key and hid each other.  All cells that share such a key and a
version were written together, which tells the posts apart again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.keys import identity_key
from moodline.functions.messages import decode_utf8
from moodline.functions.text import strip_all_hashes
from moodline.operators.sentiment import score_texts
from moodline.plans.posts import load_word_weights
from moodline.plans.scoring_sql import class_ctes, label_sql
from moodline.plans.store import LEGACY_KEY
from moodline.session import fresh_dir, join_path
from moodline.sinks import keyed_table
from moodline.sources import read_table

WRITE = ["legacy_key", "version_ts"]
MOVED = ["row_key", "legacy_key", "family", "qualifier", "value", "version_ts"]


def legacy_cells(store: DataFrame) -> DataFrame:
    """Distinct cells under old keys: legacy_key, family, qualifier, value, version_ts."""
    old = store.where(F.col("row_key").rlike(LEGACY_KEY)).withColumnRenamed("row_key", "legacy_key")
    return old.select("legacy_key", "family", "qualifier", "value", "version_ts").distinct()


def missing_sentiments(cells: DataFrame, word_weights: DataFrame) -> DataFrame:
    """The 'cf'/'sentiment' cell of each write that has a text only.

    Cells are grouped by key and version, so a key that was drawn very often is spread over its versions.
    """
    text = F.when((F.col("family") == "cf") & (F.col("qualifier") == "tweet"), F.col("value"))
    label = (F.col("family") == "cf") & (F.col("qualifier") == "sentiment")
    writes = cells.groupBy(*WRITE).agg(F.max(text).alias("tweet"), F.count_if(label).alias("labels"))
    bare = writes.where("tweet IS NOT NULL AND labels = 0").select(*WRITE, strip_all_hashes(decode_utf8("tweet")).alias("text"))
    scored = score_texts(bare, WRITE, "text", word_weights)
    return scored.select(
        "legacy_key",
        F.lit("cf").alias("family"),
        F.lit("sentiment").alias("qualifier"),
        F.encode("sentiment", "UTF-8").alias("value"),
        "version_ts",
    )


def legacy_store_migration(spark: SparkSession, data_dir: str, out_dir: str | None = None, batch_id: int = 0) -> DataFrame:
    """Write every cell under an old random key to a key of its own write; return the moved cells.

    The new key is the SHA-256 of 'legacy_key:version in microseconds', so a
    rerun writes the same cells again and adds none.  Texts that were stored
    without a sentiment get one; stored sentiments stay.  Output: row_key,
    legacy_key, family, qualifier, value, version_ts.

    ``<out_dir>/cells`` holds the moved cells.  ``<out_dir>/dropped_keys`` lists
    the old keys that can go (:func:`droppable_keys`), and is written last, from
    what the new table really holds.
    """
    base = out_dir or fresh_dir(spark, "store_migration")
    table = join_path(base, "cells")
    old = legacy_cells(read_table(spark, data_dir, "store_cells"))
    cells = old.unionByName(missing_sentiments(old, load_word_weights(spark, data_dir)))
    new_key = identity_key("legacy_key", F.unix_micros("version_ts"))
    keyed_table.write_batch(cells.withColumn("row_key", new_key).select(*MOVED), table, batch_id)
    moved = keyed_table.read_current_rows(spark, table, keyed_table.CELL_KEY).select(*MOVED)
    keyed_table.write_batch(droppable_keys(old, moved), join_path(base, "dropped_keys"), batch_id)
    return moved


def droppable_keys(old: DataFrame, moved: DataFrame) -> DataFrame:
    """Old keys (``legacy_key``) of which every cell is among the moved ones, with the same value."""
    cell = ["legacy_key", "family", "qualifier", "version_ts", "value"]
    arrived = moved.select(*cell).withColumn("arrived", F.lit(True))
    found = old.join(arrived, cell, "left").groupBy("legacy_key").agg(F.count_if(F.col("arrived").isNull()).alias("left_behind"))
    return found.where("left_behind = 0").select("legacy_key")


#: DuckDB SQL computing legacy_store_migration (values are valid UTF-8 in the export).
LEGACY_STORE_MIGRATION_SQL = (
    """WITH cells AS (SELECT DISTINCT * FROM store_cells WHERE regexp_full_match(row_key, '-?[0-9]+')),
writes AS (
  SELECT row_key, version_ts, max(value) FILTER (family = 'cf' AND qualifier = 'tweet') AS tweet,
         count(*) FILTER (family = 'cf' AND qualifier = 'sentiment') AS labels
  FROM cells GROUP BY row_key, version_ts
),
bare AS (SELECT row_key, version_ts, replace(decode(tweet), '#', '') AS text FROM writes WHERE tweet IS NOT NULL AND labels = 0),"""
    + class_ctes("bare", ["row_key", "version_ts"])
    + f""",
moved AS (
  SELECT row_key, family, qualifier, value, version_ts FROM cells
  UNION ALL
  SELECT row_key, 'cf', 'sentiment', encode({label_sql('cls')}), version_ts FROM bare_cls
)
SELECT sha256(row_key || ':' || epoch_us(version_ts)) AS row_key, row_key AS legacy_key, family, qualifier, value, version_ts
FROM moved"""
)

"""A keyed wide-column table kept as versioned cell files.

Each write is one *batch*: the cells go to ``<table>/batch_id=<n>/``, whose old
content they replace, so replaying a batch rewrites exactly its own files and
never adds cells, and a batch without rows leaves none.  The current value of a cell is its value in the
highest batch that wrote it (the latest write wins), which is how a keyed
store answers reads.  Earlier versions stay readable.

Single keys are found without reading the table (:func:`read_keys`): each file
of a batch has a Bloom filter of its row keys, and compaction lays rows out by
key, so that a key lies in one narrow range of one file.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_KEY = ["row_key", "family", "qualifier"]
#: Parquet settings for lookups by row key; filters take the size that a file's number of keys needs.
LOOKUP_OPTIONS = {"parquet.bloom.filter.enabled#row_key": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


def write_batch(df: DataFrame, table_dir: str, batch_id: int, max_records_per_file: int = 1_000_000) -> None:
    """Write ``df`` as batch ``batch_id`` of the table, replacing any earlier attempt of that batch."""
    writer = df.write.mode("overwrite").options(**LOOKUP_OPTIONS).option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(f"{table_dir}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every written row with its batch_id."""
    return spark.read.parquet(table_dir)


def current(df: DataFrame, key: list[str], order_col: str = "batch_id") -> DataFrame:
    """Latest row per ``key`` by ``order_col`` (a hash aggregate with a map-side partial step)."""
    others = [c for c in df.columns if c not in key and c != order_col]
    latest = F.max_by(F.struct(*others), F.col(order_col)).alias("_latest")
    return df.groupBy(*key).agg(latest).select(*key, *[F.col(f"_latest.{c}").alias(c) for c in others])


def compact(spark: SparkSession, table_dir: str, new_dir: str, key: list[str]) -> None:
    """Write the current rows of a table, sorted by key, as one batch of a new table, which then replaces it.

    The batch keeps the number of the latest one, so that a stream goes on
    writing to the new table.  The old table stays as it is.
    """
    rows = read_batches(spark, table_dir)
    latest = rows.agg(F.coalesce(F.max("batch_id"), F.lit(0))).first()[0]
    write_batch(current(rows, key).repartitionByRange(*key).sortWithinPartitions(*key), new_dir, latest)


def read_current_cells(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current cells of the table: row_key, family, qualifier, value."""
    return current(read_batches(spark, table_dir).select(*CELL_KEY, "value", "batch_id"), CELL_KEY)


def read_keys(spark: SparkSession, table_dir: str, row_keys: Iterable[str]) -> DataFrame:
    """Current cells of a few row keys: row_key, family, qualifier, value.

    Files are skipped for up to ``spark.sql.parquet.pushdown.inFilterThreshold``
    keys a call (10 by default); more keys are found as well, by reading more.
    """
    rows = read_batches(spark, table_dir).where(F.col("row_key").isin(list(row_keys)))
    return current(rows.select(*CELL_KEY, "value", "batch_id"), CELL_KEY)


def read_current_rows(spark: SparkSession, table_dir: str, key: list[str]) -> DataFrame:
    """Current rows of a keyed table whose rows (not cells) are written per batch."""
    return current(read_batches(spark, table_dir), key)

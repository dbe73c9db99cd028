"""Declared schemas of the input tables and a strict batch reader.

Each table is one Parquet file (or folder) named ``<table>.parquet`` below a
data folder.  Reading with the declared schema keeps column pruning and filter
push-down at the scan.  A file whose columns have other types fails the read, and
so does one that lacks a column which is read; Spark alone would yield nulls.

For a column that a file lacks, Spark's reader fills in the default value of the
schema.  Here that is a value which no data has, so that the tasks that scan the
files find the lack themselves, in batches and streams of any size alike.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("reply_to_post_id", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

TOPIC_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("offset_id", T.LongType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic_ts", T.TimestampType()),
    ]
)

SENTIMENT_RATINGS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("rater_id", T.LongType()),
        T.StructField("sentiment_class", T.IntegerType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)

STORE_CELLS = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("version_ts", T.TimestampType()),
    ]
)

WORD_WEIGHTS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("weight", T.IntegerType()),
    ]
)

TRACKED_TERMS = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "feed_posts": FEED_POSTS,
    "topic_records": TOPIC_RECORDS,
    "sentiment_ratings": SENTIMENT_RATINGS,
    "store_cells": STORE_CELLS,
    "word_weights": WORD_WEIGHTS,
    "tracked_terms": TRACKED_TERMS,
}


class SchemaMismatch(ValueError):
    """A landed file does not carry the declared columns and types."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column has its type.

    A lacking column is left to :func:`refuse_lacking_files`, which knows the file.
    """
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name and _absent(field):
            continue
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif by_name[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


#: By type, a value that stands for a column that a file lacks (a Boolean has none to spare).
ABSENT = {
    "string": "'\\u0000absent'",
    "binary": "X'00616273656E74'",
    "bigint": "-9223372036854775807L",
    "int": "-2147483647",
    "timestamp": "TIMESTAMP'0001-01-01 00:00:00Z'",
}


def _absent(field: T.StructField) -> str | None:
    return ABSENT.get(field.dataType.simpleString())


def with_defaults(declared: T.StructType) -> T.StructType:
    """The declared schema for the reader, with a default for each column that a file may lack."""
    fields = []
    for f in declared.fields:
        value = _absent(f)
        fields.append(T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": value, "CURRENT_DEFAULT": value} if value else {}))
    return T.StructType(fields)


def refuse_lacking_files(rows: DataFrame, declared: T.StructType) -> DataFrame:
    """``rows``, read with :func:`with_defaults`; reading a column that a file lacks fails and names the file."""
    columns: list[Column] = []
    for f in declared.fields:
        column, value = F.col(f.name), _absent(f)
        if value:
            said = F.concat(F.lit(f"missing column {f.name} in "), F.col("_metadata.file_path"))
            column = F.when(column == F.expr(value), F.raise_error(said).cast(f.dataType)).otherwise(column).alias(f.name)
        columns.append(column)
    return rows.select(*columns)


def read_table(spark: SparkSession, base_dir: str, name: str, only: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Read table ``name`` below ``base_dir`` with its declared schema.

    The types are checked in one file's footer before the read, and in all
    others as they are scanned.  ``only`` keeps the rows that have one of the listed
    texts in a column; this filter is pushed into the Parquet reader.
    """
    declared = SCHEMAS[name]
    path = table_path(base_dir, name)
    check_schema(spark.read.parquet(path).schema, declared, path)
    rows = spark.read.schema(with_defaults(declared)).parquet(path)
    kept = only or {}
    for column, values in kept.items():
        # A file that lacks the column must pass, to be refused below: its statistics say null, its rows the default.
        rows = rows.where(F.col(column).isNull() | F.col(column).isin(*values) | (F.col(column) == F.expr(ABSENT["string"])))
    rows = refuse_lacking_files(rows, declared)
    for column, values in kept.items():
        rows = rows.where(F.col(column).isin(*values))
    return rows

"""Loading an archive of the raw feed: text files with one JSON object per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions import messages as M
from moodline.session import fresh_dir, join_path
from moodline.sinks import keyed_table

#: The fields of a post that the archive has; those missing or of another type are null.
POST_FIELDS = {
    "post_id": lambda obj: M.integer_field(obj, "$.id"),
    "created_at": lambda obj: M.feed_timestamp(M.string_field(obj, "$.created_at")),
    "user_id": lambda obj: M.integer_field(obj, "$.user.id"),
    "user_name": lambda obj: M.string_field(obj, "$.user.screen_name"),
    "lang": lambda obj: M.string_field(obj, "$.lang"),
    "text": lambda obj: M.string_field(obj, "$.text"),
}


def read_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Every non-empty line of the files below ``archive`` (``line``) with its ``file``; gzip files are read as such.

    Only a line feed ends a line.  Bytes that are not UTF-8 become U+FFFD.
    """
    lines = spark.read.text(archive, lineSep="\n")
    return lines.select(F.make_valid_utf8("value").alias("line"), F.col("_metadata.file_path").alias("file")).where("line <> ''")


def parse_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with the columns of ``POST_FIELDS``; post_id is null where a line is no post."""
    parsed = lines.withColumn("obj", M.parse_object(F.col("line")))
    return parsed.select(*lines.columns, *[field(F.col("obj")).alias(name) for name, field in POST_FIELDS.items()])


def load_archive(spark: SparkSession, archive: str, out_dir: str | None = None, batch_id: int = 0) -> DataFrame:
    """Write an archive's posts and its other lines to two tables; return the posts.

    A line is a post if it is one JSON object with an integer ``id`` of at most 64
    bits.  Equal posts count once.  All other lines, such as notices and
    truncated objects, go to the table ``rejects`` with the file that they came
    from; none of them ends the load.  Output: post_id, created_at, user_id,
    user_name, lang, text.
    """
    base = out_dir or fresh_dir(spark, "archive")
    # The archive is parsed once, into one table from which both outputs follow.
    keyed_table.write_batch(parse_lines(read_lines(spark, archive)), join_path(base, "parsed"), batch_id)
    parsed = spark.read.parquet(join_path(base, "parsed", f"batch_id={batch_id}"))
    keyed_table.write_batch(parsed.where("post_id IS NULL").select("file", "line"), join_path(base, "rejects"), batch_id)
    keyed_table.write_batch(parsed.where("post_id IS NOT NULL").select(*POST_FIELDS).distinct(), join_path(base, "posts"), batch_id)
    return spark.read.parquet(join_path(base, "posts", f"batch_id={batch_id}"))


def read_archive_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines of an archive that are no posts: file, line."""
    return keyed_table.read_batches(spark, join_path(out_dir, "rejects")).select("file", "line")

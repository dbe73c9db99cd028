"""Everything held on given authors, for answering requests for their data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.keys import identity_key
from moodline.functions.messages import decode_utf8, integer_field
from moodline.operators import messages as O
from moodline.operators.posts import hashtags
from moodline.operators.ranking import top_k
from moodline.plans.messages import load_messages
from moodline.plans.posts import load_posts
from moodline.session import fresh_dir
from moodline.sources import read_table

#: Where a message names an author: its own, that of the post it shares, that of a deleted post.
AUTHOR_FIELDS = ("$.user.id", "$.retweeted_status.user.id", "$.delete.status.user_id")
ITEM = "user_id long, source string, item string, at timestamp, content string"


def busiest_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_id of the author with most posts, the smallest on ties."""
    posts = load_posts(spark, data_dir, "user_id").groupBy("user_id").count()
    return top_k(posts, [F.desc("count"), F.asc("user_id")], 1).select("user_id")


def _items(rows: DataFrame, source: str, item: list[str], at: str, content: F.Column) -> DataFrame:
    name = F.concat_ws(":", *[F.col(c).cast("string") for c in item])
    return rows.select("user_id", F.lit(source).alias("source"), name.alias("item"), F.col(at).alias("at"), content.alias("content"))


def author_data_export(
    spark: SparkSession, data_dir: str, user_ids: Iterable[int] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write each author's data to the folder ``<out_dir>/user_id=<id>`` and return all of it.

    ``user_ids``: the authors, by default the one with most posts.  Output, one
    row per author and item: user_id, source ('post', 'message', 'cell' or
    'rating'), item (its id), at (its time) and content (null if that is null).
    Messages count if they name the author as :data:`AUTHOR_FIELDS` say.  Cells
    are all versions stored for these messages and for hashtags of the author's
    posts; ratings are those of the author's posts.
    """
    if user_ids is None:
        authors = busiest_author(spark, data_dir)
    else:
        authors = spark.createDataFrame([(int(u),) for u in set(user_ids)], "user_id long")
    posts = load_posts(spark, data_dir, "user_id", "created_at", "text").join(authors, "user_id")
    messages = load_messages(spark, data_dir, None)
    named = F.array_distinct(F.array_compact(F.array(*[integer_field(F.col("obj"), path) for path in AUTHOR_FIELDS])))
    messages = messages.select(*O.IDENTITY, "topic_ts", "value_text", F.explode(named).alias("user_id")).join(authors, "user_id")
    tags = hashtags(posts.select("post_id", "user_id", "text"), ("user_id",))
    keys = messages.select("user_id", identity_key(*O.IDENTITY).alias("row_key"))
    keys = keys.unionByName(tags.select("user_id", identity_key("post_id", "pos").alias("row_key")))
    cells = read_table(spark, data_dir, "store_cells").distinct().join(keys, "row_key")
    ratings = read_table(spark, data_dir, "sentiment_ratings").distinct().join(posts.select("post_id", "user_id"), "post_id")
    items = (
        _items(posts, "post", ["post_id"], "created_at", F.col("text"))
        .unionByName(_items(messages, "message", O.IDENTITY, "topic_ts", F.col("value_text")))
        .unionByName(_items(cells, "cell", ["row_key", "family", "qualifier"], "version_ts", decode_utf8("value")))
        .unionByName(_items(ratings, "rating", ["post_id", "rater_id"], "rated_at", F.col("sentiment_class").cast("string")))
    )
    folder = out_dir or fresh_dir(spark, "author_export")
    items.write.mode("overwrite").partitionBy("user_id").parquet(folder)
    return spark.read.schema(ITEM).parquet(folder).select("user_id", "source", "item", "at", "content")

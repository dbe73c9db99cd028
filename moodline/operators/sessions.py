"""Sessionisation that splits hot accounts.

A session is a maximal run of one user's posts (by time) whose consecutive
gaps are at most ``gap``.  A window over all of a user's posts would put a
prolific account into one task, so posts are windowed per (user, time bucket)
and only small per-bucket summaries are windowed per user to carry the
previous post time and the open session across bucket borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(posts: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """user_id, session_start, session_end, posts for every session.

    ``posts``: user_id, post_id, created_at (one row per post).
    """
    ts = F.unix_micros("created_at")
    p = posts.select("user_id", "post_id", "created_at", F.floor(ts / F.lit(bucket_seconds * 1_000_000)).alias("b"))
    in_bucket = Window.partitionBy("user_id", "b").orderBy("created_at", "post_id")
    p = p.withColumn("prev", F.lag("created_at").over(in_bucket))

    summary = p.groupBy("user_id", "b").agg(F.max("created_at").alias("last_ts"))
    per_user = Window.partitionBy("user_id").orderBy("b")
    summary = summary.withColumn("prev_bucket_last", F.lag("last_ts").over(per_user))

    p = p.join(summary.select("user_id", "b", "prev_bucket_last"), ["user_id", "b"])
    prev = F.coalesce("prev", "prev_bucket_last")
    gap_us = F.lit(gap_seconds * 1_000_000)
    is_start = prev.isNull() | ((F.unix_micros("created_at") - F.unix_micros(prev)) > gap_us)
    p = p.withColumn("start_ts", F.when(is_start, F.col("created_at")))
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    p = p.withColumn("open_start", F.max("start_ts").over(running))

    starts = p.groupBy("user_id", "b").agg(F.max("start_ts").alias("last_start"))
    carried = starts.withColumn(
        "carried",
        F.last("last_start", ignorenulls=True).over(per_user.rowsBetween(Window.unboundedPreceding, -1)),
    )
    p = p.join(carried.select("user_id", "b", "carried"), ["user_id", "b"])
    p = p.withColumn("session_start", F.coalesce("open_start", "carried"))
    return p.groupBy("user_id", "session_start").agg(
        F.max("created_at").alias("session_end"), F.count(F.lit(1)).alias("posts")
    )

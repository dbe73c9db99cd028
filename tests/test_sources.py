"""Readers refuse files that do not carry the declared columns."""

from __future__ import annotations

import pytest

from moodline.plans import messages, posts
from moodline.sources import read_table


def folder_of_two(spark, scratch, source, name, *lost):
    """A table of two files, of which the second lacks columns."""
    whole = spark.read.parquet(f"{source}/{name}.parquet")
    path = f"{scratch}/{name}.parquet"
    whole.coalesce(1).write.parquet(path)
    whole.drop(*lost).coalesce(1).write.mode("append").parquet(path)
    files = [f for f in spark.read.parquet(path).inputFiles()]
    return path, next(f.rsplit("/", 1)[1] for f in files if set(lost) & (set(whole.columns) - set(spark.read.parquet(f).columns)))


def reading_fails(file, action):
    with pytest.raises(Exception) as caught:
        action()
    assert file in str(caught.value)


def test_listed_topics_are_filtered_in_the_reader(spark, odd):
    plan = messages.load_messages(spark, odd, "posts.raw, posts.retry")._jdf.queryExecution().executedPlan().toString()
    assert "In(topic, [" in plan.split("PushedFilters")[1]

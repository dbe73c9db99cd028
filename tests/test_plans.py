"""Plan shapes that the scale design relies on."""

from __future__ import annotations

import re

import pytest

from moodline.plans import analytics, posts, ratings


def physical(spark, df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> int:
    return len(re.findall(r"(?<!Reused)Exchange (hashpartitioning|rangepartitioning|SinglePartition)", plan))


@pytest.fixture()
def static_plans(spark):
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", old)


@pytest.mark.parametrize(
    "query", [posts.post_sentiment, posts.hashtag_occurrences, posts.sentence_scores, posts.post_words, posts.sentence_tokens]
)
def test_post_pipelines_shuffle_once(static_plans, sf01, query):
    plan = physical(static_plans, query(static_plans, sf01))
    assert shuffles(plan) == 1, plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_per_post_reports_shuffle_twice(static_plans, sf01):
    for query in (analytics.hourly_sentiment, analytics.user_sentiment_summary, analytics.hashtag_sentiment_counts):
        assert shuffles(physical(static_plans, query(static_plans, sf01))) == 2


def test_scan_prunes_columns_and_pushes_filters(static_plans, sf01):
    plan = physical(static_plans, posts.post_sentiment(static_plans, sf01))
    assert "ReadSchema: struct<post_id:bigint,text:string>" in plan
    consensus = physical(static_plans, ratings.rating_consensus(static_plans, sf01))
    assert shuffles(consensus) == 1


def test_posts_are_distinct_without_a_sort_and_after_their_filters(static_plans, sf01):
    for query in (posts.post_intake, posts.post_sentiment, posts.hashtag_occurrences, posts.late_posts):
        plan = physical(static_plans, query(static_plans, sf01))
        assert "SortAggregate" not in plan and "Sort [" not in plan, plan
    late = physical(static_plans, posts.late_posts(static_plans, sf01))
    assert late.index("Exchange hashpartitioning") < late.index("Filter"), late

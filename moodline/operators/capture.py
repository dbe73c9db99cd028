"""Tracked-term matching and bounded capture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.text import normalize_term, term_tokens

def active_terms(tracked_terms: DataFrame) -> DataFrame:
    """Normalized active terms, one row per distinct term; malformed terms are ignored."""
    terms = tracked_terms.where(F.col("active")).select(normalize_term("term").alias("term"))
    return terms.where(F.col("term").isNotNull()).distinct()


def post_term_hits(posts: DataFrame, terms: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (post, matched term): post_id, ``keep`` columns, term.

    Post tokens are de-duplicated within the post before the lookup join.
    """
    tokens = posts.select(
        "post_id", *keep, F.explode(F.array_distinct(term_tokens("text"))).alias("term")
    )
    return tokens.join(terms, "term").select("post_id", *keep, "term")


def matching_posts(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Posts with at least one token equal to a term (null text never matches)."""
    return posts.join(post_term_hits(posts, terms).select("post_id"), "post_id", "left_semi")


def first_n(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` rows under ``order`` (top-n per partition, then one small merge)."""
    return df.orderBy(*order).limit(int(n))

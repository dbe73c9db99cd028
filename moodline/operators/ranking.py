"""Skew-safe top-k per group.

A plain ``row_number() over (partition by g order by ...)`` sorts a whole group
in one task.  Here candidates are first cut to k inside hash buckets of each
group (spreading a hot group over many tasks), and only the ``k * buckets``
survivors per group meet in the final ranking.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_cols: Sequence[str],
    buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group under ``order`` (which must be a total order).

    ``salt_cols`` should make rows unique within a group (for example the
    ranked item); they spread one group's rows across ``buckets`` tasks.
    """
    g = list(group_cols)
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(*salt_cols), F.lit(buckets)))
    local = Window.partitionBy(*g, "_bucket").orderBy(*order)
    cut = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r", "_bucket")
    final = Window.partitionBy(*g).orderBy(*order)
    return cut.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``k`` under a total ``order``, ranked 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every partition keeps
    only its own k best rows and one task merges them, so no full sort happens.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w))

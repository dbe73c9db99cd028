"""Graph algorithms as iterated DataFrame joins.

Every round is a join plus an aggregation keyed on node ids, followed by a
lineage cut in the shared checkpoint folder, so an iteration that loses an
executor recomputes at most one round.  No adjacency list is gathered into
one task: hub nodes are handled by partial aggregation and adaptive skew-join
splitting.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.session import cut_lineage


# --- roots of parent chains ----------------------------------------------------------


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Root and depth of every node of a parent forest by pointer jumping.

    ``nodes``: id, parent (null for a root; must name an existing id).
    Output: id, root, depth.  Each round doubles the distance a pointer
    covers, so ``ceil(log2(depth)) + 1`` rounds suffice; a node on or above a
    loop never reaches a root and gets null root and depth once its distance
    exceeds the node count.
    """
    n = nodes.count()
    state = nodes.select(
        "id",
        F.coalesce("parent", "id").alias("ptr"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("d"),
        F.col("parent").isNull().alias("done"),
    )
    state = cut_lineage(state)
    for _ in range(max(2, math.ceil(math.log2(max(n, 2))) + 2)):
        active = state.where(~F.col("done") & (F.col("d") <= F.lit(n)))
        if active.isEmpty():
            break
        target = state.select(
            F.col("id").alias("t_id"), F.col("ptr").alias("t_ptr"), F.col("d").alias("t_d"), F.col("done").alias("t_done")
        )
        jumped = active.join(target, active["ptr"] == target["t_id"]).select(
            "id", F.col("t_ptr").alias("ptr"), (F.col("d") + F.col("t_d")).alias("d"), F.col("t_done").alias("done")
        )
        rest = state.where(F.col("done") | (F.col("d") > F.lit(n)))
        state = cut_lineage(rest.unionByName(jumped))
    return state.select(
        "id",
        F.when(F.col("done"), F.col("ptr")).alias("root"),
        F.when(F.col("done"), F.col("d")).cast("int").alias("depth"),
    )


# --- PageRank --------------------------------------------------------------------------

#: Rows per partition for iterated graph state; small graphs use few partitions
#: so that each of the many rounds stays cheap, large ones spread out.
ROWS_PER_PARTITION = 2_000_000


def _partitions_for(spark, rows: int) -> int:
    cap = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(cap, -(-rows // ROWS_PER_PARTITION)))



def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 1000,
    cut_every: int = 10,
) -> DataFrame:
    """PageRank by power iteration until the L1 change is below ``tol``.

    ``nodes``: id.  ``edges``: src, dst, weight (summed per pair, src != dst).
    Rank of dangling nodes is spread uniformly.  Output: id, rank (sums to 1).

    Edge weights are normalised once and kept partitioned and sorted by ``src``,
    so that rounds move ranks to them and never the edges.  A round
    is one join (the current ranks, partitioned by id, with their out-edges)
    and one aggregation per node over the node's own row (with its old rank)
    and its incoming contributions; the aggregation's partial step absorbs
    hub nodes.  The L1 change and the next dangling mass come
    from the same materialised frame, so each round is a single Spark job.
    Ranks are persisted every round and cut to the checkpoint folder every
    ``cut_every`` rounds.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("w_out"))
    norm = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("w_out")).alias("p"))
    norm = cut_lineage(norm)
    parts = _partitions_for(nodes.sparkSession, n + norm.count())
    norm = norm.repartition(parts, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    has_out = out_w.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    ranks = nodes.join(has_out, "id", "left").select(
        "id", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank")
    )
    ranks = cut_lineage(ranks)
    try:
        return _pagerank_rounds(ranks, norm, parts, n, damping, tol, max_iter, cut_every).select("id", "rank")
    finally:
        norm.unpersist()


def _pagerank_rounds(
    ranks: DataFrame, norm: DataFrame, parts: int, n: int, damping: float, tol: float, max_iter: int, cut_every: int
) -> DataFrame:
    dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    teleport, held = (1.0 - damping) / n, None
    null_bool, null_double = F.lit(None).cast("boolean"), F.lit(None).cast("double")
    for it in range(max_iter):
        # The ranks are referenced once per round (a left join from each node to
        # its out-edges), so the plan grows linearly between lineage cuts.
        placed = ranks.repartition(parts, "id")
        joined = placed.join(norm, placed["id"] == norm["src"], "left")
        roles = F.array(
            F.struct(F.col("id"), F.col("has_out"), F.col("rank").alias("old"), F.lit(0.0).alias("c")),
            F.struct(F.col("dst").alias("id"), null_bool.alias("has_out"), null_double.alias("old"),
                     (F.col("rank") * F.col("p")).alias("c")),
        )
        rows = joined.select(F.explode(roles).alias("r")).select("r.*").where(F.col("id").isNotNull())
        per_node = rows.groupBy("id").agg(
            F.max("has_out").alias("has_out"), F.max("old").alias("old"), F.coalesce(F.sum("c"), F.lit(0.0)).alias("c")
        )
        new = per_node.select(
            "id", "has_out", "old",
            (F.lit(teleport) + F.lit(damping) * (F.col("c") + F.lit(dangling / n))).alias("rank"),
        )
        new = cut_lineage(new) if (it + 1) % cut_every == 0 else new.persist(StorageLevel.MEMORY_AND_DISK)
        delta, dangling = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)),
        ).first()
        if held is not None:
            held.unpersist()
        held, ranks = new, new.select("id", "has_out", "rank")
        if delta < tol:
            result = cut_lineage(ranks)
            held.unpersist()
            return result
    raise RuntimeError(f"PageRank did not settle within {max_iter} rounds")


# --- connected components ---------------------------------------------------------------


def _symmetric(pairs: DataFrame) -> DataFrame:
    both = pairs.select(F.col("x").alias("src"), F.col("y").alias("dst")).unionByName(
        pairs.select(F.col("y").alias("src"), F.col("x").alias("dst"))
    )
    return both.where(F.col("src") != F.col("dst")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's neighbourhood."""
    m = e.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    out = e.join(m, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("x"), F.col("m").alias("y"))
    return _symmetric(out)


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    lower = e.where(F.col("dst") < F.col("src"))
    m = lower.groupBy("src").agg(F.min("dst").alias("m"))
    out = lower.join(m, "src").select(F.col("dst").alias("x"), F.col("m").alias("y")).unionByName(
        m.select(F.col("src").alias("x"), F.col("m").alias("y"))
    )
    return _symmetric(out)


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Smallest member of every linked node's component (alternating large/small star).

    ``edges``: x, y (undirected; self links ignored).  Output: id, component,
    for nodes that occur in some edge.  Converges in O(log^2 n) rounds; a
    round ends when every edge's ends agree on their smallest neighbour.
    """
    e = cut_lineage(_symmetric(edges))
    for _ in range(max_rounds):
        e = cut_lineage(_small_star(_large_star(e)))
        m = e.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
        check = e.join(m, "src").join(
            m.select(F.col("src").alias("dst"), F.col("m").alias("m2")), "dst"
        )
        if check.where(F.col("m") != F.col("m2")).isEmpty():
            break
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    comp = e.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("component"))
    return comp.select(F.col("src").alias("id"), "component")

"""Mixing sources to target weights by pivotal dependent rounding.

Each source should give a target number of words.  A document's expected number
of copies is the same for all documents of a source; its whole part is certain,
and the fractional parts are rounded together: two documents pass words to each
other at random, without changing what both give in all or on average, until one
of them is in or out.  The other one goes on to the next document.  This happens
in small blocks, whose remaining documents meet in the next level of a tree, so
that a source of any size is rounded without being gathered anywhere.

Everything here is a DataFrame expression; random choices come from hashes of
document ids, so that a new run gives the same mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline.session import cut_lineage

#: Documents rounded one after the other in a block, on average.
BLOCK = 128


def word_count(text: Column | str) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def number_sources(sizes: DataFrame) -> DataFrame:
    """``sizes`` with ``turn``: each source's number from 0, by code point, null last.

    Sources are numbered inside ranges of names, and each range goes on where the ones before it end.
    """
    name = [F.col("source").isNull(), F.col("source")]
    ranged = cut_lineage(sizes.repartitionByRange(*name).withColumn("range", F.spark_partition_id()))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*name))
    return ranged.join(starts, "range").withColumn("turn", F.col("before") + place - 1).drop("range", "before")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_copies: int) -> DataFrame:
    """Each source's ``target``: its weight's part of ``share`` times all words.

    ``sizes``: source, source_size.  Sources take ``weights`` in turn, by code
    point, null last.  No target exceeds ``max_copies`` times the source's
    size: what a source can't take goes to the others by weight, again and again
    until no other one is above its limit.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("turn", F.lit(len(weights))).cast("int") + 1)
    full = F.col("source_size") * F.lit(float(max_copies))
    rows = cut_lineage(number_sources(sizes).select("source", "source_size", weight.alias("weight"), full.alias("full")))
    budget = share * (rows.agg(F.sum("source_size")).first()[0] or 0)
    level, full_before = 0.0, -1
    while True:  # words for each unit of weight; it only rises, and so does the number of full sources
        is_full = F.col("full") <= F.lit(level) * F.col("weight")
        held = F.coalesce(F.sum(F.when(is_full, F.col("full"))), F.lit(0.0))
        n_full, filled, open_weight = rows.agg(F.count_if(is_full), held, F.sum(F.when(~is_full, F.col("weight")))).first()
        if n_full == full_before or not open_weight:
            break
        level, full_before = (budget - filled) / open_weight, n_full
    return rows.select("source", "source_size", F.least("full", F.lit(level) * F.col("weight")).alias("target"))


def _pass_words(state: Column, doc: Column) -> Column:
    """One step: the document held in ``state`` and the next one pass words until one is in or out."""
    held = state["held"]
    to_held = F.least(held["size"] - held["words"], doc["words"])
    to_doc = F.least(held["words"], doc["size"] - doc["words"])
    chance = F.pmod(F.xxhash64(held["doc_id"], doc["doc_id"], F.lit(7)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    up = chance * (to_held + to_doc) < to_doc

    def after(moved: Column, full: Column, spent: Column) -> Column:
        """``full``: the held document is settled by this move, else the next one is; ``spent``: the settled one is out."""
        changed_held = F.struct(held["doc_id"].alias("doc_id"), held["size"].alias("size"), (held["words"] + moved).alias("words"))
        changed_doc = F.struct(doc["doc_id"].alias("doc_id"), doc["size"].alias("size"), (doc["words"] - moved).alias("words"))
        settled = F.when(full, held["doc_id"]).otherwise(doc["doc_id"])
        taken = F.when(spent, state["taken"]).otherwise(F.concat(state["taken"], F.array(settled)))
        return F.struct(F.when(full, changed_doc).otherwise(changed_held).alias("held"), taken.alias("taken"))

    held_fills, held_empties = held["size"] - held["words"] <= doc["words"], held["words"] <= doc["size"] - doc["words"]
    moved = F.when(up, after(to_held, held_fills, ~held_fills)).otherwise(after(-to_doc, held_empties, held_empties))
    return F.when(held.isNull(), F.struct(doc.alias("held"), state["taken"].alias("taken"))).otherwise(moved)


def round_together(units: DataFrame) -> DataFrame:
    """The documents that get one more copy, as distinct ``doc_id``.

    ``units``: source, doc_id, size (words) and words (double): the expected
    words of the uncertain copy, over 0 and below size.  Of each source's last
    remaining document the nearer of all and nothing is taken.
    """
    largest = units.groupBy("source").count().agg(F.max("count")).first()[0]
    if not largest:
        return units.select("doc_id")
    levels = max(1, math.ceil(math.log(largest, BLOCK)))
    unit = "struct<doc_id:bigint,size:double,words:double>"
    start = F.struct(F.lit(None).cast(unit).alias("held"), F.array().cast("array<bigint>").alias("taken"))
    blocks = F.lit(1)
    rows = units.select("source", F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.col("size").cast("double").alias("size"), "words").alias("unit"))
    taken = None
    for level in range(levels):
        blocks = F.lit(max(1, math.ceil(largest / BLOCK ** (level + 1))))
        block = F.pmod(F.xxhash64("unit.doc_id", F.lit(level)), blocks).alias("block")
        done = rows.groupBy("source", block).agg(F.sort_array(F.collect_list("unit")).alias("units"))
        done = cut_lineage(done.select("source", F.aggregate("units", start, _pass_words).alias("end")))
        new = done.select(F.explode("end.taken").alias("doc_id"))
        taken = new if taken is None else taken.unionByName(new)
        rows = done.select("source", F.col("end.held").alias("unit"))
    last = rows.where(F.col("unit.words") * 2 >= F.col("unit.size")).select(F.col("unit.doc_id").alias("doc_id"))
    return taken.unionByName(last).distinct()


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_copies: int = 2) -> DataFrame:
    """How often the mix takes each document.

    ``docs``: doc_id, source, text; other columns are ignored.  Output: doc_id,
    source, size (words), source_size, target and copies (0 to ``max_copies``),
    one row per input row.  Documents without words are never taken.  Rows that
    share a doc_id are rounded alike, and a document without an id gets only the
    certain copies.
    """
    sized = cut_lineage(docs.select("doc_id", "source", word_count("text").alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = cut_lineage(source_targets(sizes, weights, share, max_copies)).withColumnRenamed("source", "named")
    planned = sized.join(targets, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    planned = planned.withColumn("certain", F.floor(rate).cast("int")).withColumn("words", (rate - F.floor(rate)) * F.col("size"))
    uncertain = planned.where((F.col("words") > 0) & F.col("doc_id").isNotNull())
    more = round_together(uncertain.select("source", "doc_id", "size", "words")).withColumn("more", F.lit(1))
    copies = F.when(F.col("size") > 0, F.col("certain") + F.coalesce("more", F.lit(0))).otherwise(0)
    return planned.join(more, "doc_id", "left").select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))

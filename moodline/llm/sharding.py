"""Shards of near equal size by histogram sort.

Documents are ordered by a hash of their text and then by id, so that equal
texts share a shard or lie in neighbouring ones.  Boundaries between shards are
found by counting: each round counts the exact bytes and rows below candidate
keys in all partitions, and keeps the candidates that enclose a wanted boundary,
until every boundary is within tolerance or no document lies between its two
candidates.  Only then the documents themselves move, once.

The search knows the boundaries of shards only, whatever the input's size.  For
their places in a shard, documents are dealt into parts of about ``part_bytes``
by another hash, so that no task has to sort a whole shard; parts are counted
first, and each begins where the ones before it end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline.llm.text_arrays import add_columns, free_name
from moodline.session import cut_lineage

_LOWEST = -(1 << 63)


@dataclass(frozen=True)
class Keys:
    """Keys (hash, id) as whole numbers in one range without gaps, for placing candidates evenly."""

    first_id: int
    ids: int

    def number(self, key: tuple[int, int]) -> int:
        return (key[0] - _LOWEST) * self.ids + key[1] - self.first_id

    def key(self, number: int) -> tuple[int, int]:
        high, low = divmod(number, self.ids)
        return high + _LOWEST, low + self.first_id


def _places(hashes: np.ndarray, ids: np.ndarray, bounds: list[tuple[int, int]]) -> np.ndarray:
    """How many of the sorted ``bounds`` are at or below each key."""
    high = np.array([b[0] for b in bounds], dtype=np.int64)
    low = np.array([b[1] for b in bounds], dtype=np.int64)
    out, stop = np.searchsorted(high, hashes, side="left"), np.searchsorted(high, hashes, side="right")
    for at in np.unique(out[out < stop]):  # bounds inside a hash that several documents share
        rows = np.flatnonzero((out == at) & (stop > at))
        out[rows] = at + np.searchsorted(low[at : stop[rows[0]]], ids[rows], side="right")
    return out


def _count_below(keys: DataFrame, bounds: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Exact (bytes, rows) below each of the sorted ``bounds``: one sum per bound from each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(bounds) + 1), dtype=np.int64)
        for batch in batches:
            hashes, ids, sizes = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("hash", "id", "size"))
            place = _places(hashes, ids, bounds)
            np.add.at(total[0], place, sizes)
            total[1] += np.bincount(place, minlength=len(bounds) + 1)
        used = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_pydict({"place": pa.array(used), "bytes": pa.array(total[0][used]), "rows": pa.array(total[1][used])})

    sums = keys.mapInArrow(count, "place long, bytes long, rows long").groupBy("place").agg(F.sum("bytes"), F.sum("rows"))
    table = np.zeros((len(bounds) + 1, 2), dtype=np.int64)
    for place, size, rows in sums.collect():
        table[place] = size, rows
    return [tuple(x) for x in np.cumsum(table, axis=0)[:-1].tolist()]


def find_boundaries(keys: DataFrame, wanted: list[tuple[float, float]]) -> list[tuple[int, int]]:
    """For each wanted (bytes below, tolerance), in ascending order: the key that the next part starts with.

    ``keys``: hash, id, size (longs, none null), at least one row.
    """
    low_id, high_id, size, rows = keys.agg(F.min("id"), F.max("id"), F.sum("size"), F.count("*")).first()
    space = Keys(low_id, high_id - low_id + 1)
    counted = {0: (0, 0), space.ids << 64: (size, rows)}
    open_at = dict.fromkeys(range(len(wanted)), (0, space.ids << 64))
    found = {}
    while open_at:
        inside: dict[tuple[int, int], int] = {}
        for at, (low, high) in list(open_at.items()):
            near = min((low, high), key=lambda n: abs(counted[n][0] - wanted[at][0]))
            if abs(counted[near][0] - wanted[at][0]) <= wanted[at][1] or counted[high][1] - counted[low][1] <= 1 or high - low <= 1:
                found[at] = near
                del open_at[at]
            else:
                inside[low, high] = inside.get((low, high), 0) + 1
        tries = sorted({low + (high - low) * i // (4 * n + 4) for (low, high), n in inside.items() for i in range(1, 4 * n + 4)} - set(counted))
        if tries:
            counted |= dict(zip(tries, _count_below(keys, [space.key(t) for t in tries]), strict=True))
        known = sorted(counted)
        below = np.array([counted[k][0] for k in known])
        for at in open_at:
            place = int(np.searchsorted(below, wanted[at][0], side="right"))
            open_at[at] = known[min(place, len(known) - 1) - 1], known[min(place, len(known) - 1)]
    end = ((1 << 63) - 1, (1 << 63) - 1)
    return [end if found[at] == space.ids << 64 else space.key(found[at]) for at in range(len(wanted))]


def shard_by_size(
    docs: DataFrame, shards: int, overhead: int = 16, part_bytes: int = 64 << 20, tolerance: float = 0.001
) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its gapless place in the shard from 0.

    ``docs``: doc_id, text; other columns and repeated rows are kept, and a
    column named shard or slot gives way to the new one.  A document's size is
    the UTF-8 length of its text (null: 0) plus ``overhead``.  Boundaries are
    within ``tolerance`` of a shard's size of their exact place, or as near as
    single documents allow.  A null doc_id is ordered as the lowest number.
    """
    hash_, id_, part_, before_ = (free_name(docs, f"shard_{n}") for n in ("hash", "id", "part", "before"))
    key_of = {
        hash_: F.xxhash64(F.coalesce("text", F.lit(""))),
        id_: F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOWEST)),
    }
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + overhead).cast("long")
    keys = cut_lineage(docs.select(key_of[hash_].alias("hash"), key_of[id_].alias("id"), size.alias("size")))
    total = keys.agg(F.sum("size")).first()[0] or 0
    wanted = [(total * i / shards, total / shards * tolerance) for i in range(1, shards)]
    edges = find_boundaries(keys, wanted) if total else []
    parts = max(8, -(-total // (shards * part_bytes)))

    def shard_of(hashes: str, ids: str) -> Callable[[pa.RecordBatch], dict]:
        def place(batch: pa.RecordBatch) -> dict:
            key = (batch.column(n).to_numpy(zero_copy_only=False) for n in (hashes, ids))
            return {"shard": pa.array(_places(*key, edges), pa.int32())}

        return place

    def part_of(hashes: str, ids: str) -> Column:
        return F.pmod(F.xxhash64(hashes, ids), F.lit(parts))

    def place_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"part": batch.column("part")} | shard_of("hash", "id")(batch))

    in_parts = keys.select("hash", "id", part_of("hash", "id").alias("part")).mapInArrow(place_keys, "part long, shard int")
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counted = in_parts.groupBy("shard", "part").count()
    starts = counted.select("shard", F.col("part").alias(part_), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before_))

    placed = add_columns(docs.drop("slot").withColumns(key_of), shard_of(hash_, id_), "shard int")
    placed = placed.withColumn(part_, part_of(hash_, id_)).join(starts.hint("shuffle_hash"), ["shard", part_])
    in_part = F.row_number().over(Window.partitionBy("shard", part_).orderBy(hash_, id_))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*kept, "shard", (F.col(before_) + in_part - 1).alias("slot"))

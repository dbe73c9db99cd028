"""Near duplicates by SimHash: fingerprints that differ in few bits are linked.

Equal fingerprints are reduced to one row first.  The others meet in groups:
64 bits are cut into ``max_distance + 2`` blocks, and two fingerprints within
``max_distance`` bits agree on at least two whole blocks, so each fingerprint
goes to one group for every pair of blocks.  A group of more than
``GROUP_LIMIT`` fingerprints is divided again in the same way over the bits on
which its members may still differ, so no group is ever compared whole because
it is large, and no link is lost.

Inside a group a pivot table prunes the pairs: each fingerprint's distances to
``PIVOTS`` reference fingerprints are computed once.  By the triangle
inequality, a pair whose distances to any pivot differ by more than
``max_distance`` cannot be near; only the rest is compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.text_arrays import add_columns
from moodline.operators.graph import connected_components
from moodline.session import cut_lineage

#: Reference fingerprints of the pivot table: fixed, so that every task has the same.
PIVOTS = np.array([xxhash.xxh64_intdigest(f"pivot {i}") for i in range(16)], dtype=np.uint64)

#: Most fingerprints compared with each other in one group.
GROUP_LIMIT = 256


def simhash(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of the text's word shingles (A-Z in lower case).

    A bit is 1 if it is set in more than half the XXH64 hashes (seed 42) of all
    shingles, repeats included.  A text with fewer words is one shingle; a text
    without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, 42)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - shingle + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(starts, ends[shingle - 1 :].tolist(), strict=True)),
        dtype=np.uint64,
        count=len(starts),
    )
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with the SimHash of ``text`` as ``fingerprint`` (signed 64-bit); null text is empty."""

    def compute(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text").cast(pa.large_binary()).to_pylist()
        values = np.fromiter((simhash(t or b"", shingle) for t in texts), dtype=np.uint64, count=len(texts))
        return {"fingerprint": pa.array(values.view(np.int64))}

    return add_columns(docs, compute, "fingerprint long")


def _cut(mask: int, parts: int) -> list[int]:
    """The set bits of ``mask`` dealt into ``parts`` disjoint masks of about equal size."""
    bits = [b for b in range(64) if mask >> b & 1]
    return [sum(1 << b for b in bits[len(bits) * i // parts : len(bits) * (i + 1) // parts]) for i in range(parts)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _keys(rows: DataFrame, masks: list[int]) -> DataFrame:
    """One row for each fingerprint and mask: ``mask`` and the fingerprint's bits below it as ``bits``."""
    each = F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask")
    return rows.select("fingerprint", each).withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _near_in_groups(max_distance: int):
    """Links that connect the near fingerprints of each group; groups arrive sorted and whole."""

    def links(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int16)
        root = np.arange(len(prints))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        left, right = [], []
        a, step = np.arange(len(prints)), 1
        while True:
            a = a[a + step < len(prints)]
            a = a[(keys[a] == keys[a + step]).all(axis=1)]
            if not len(a):
                return np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)
            b = a + step
            near = (np.abs(table[a] - table[b]) <= max_distance).all(axis=1)
            i, j = a[near], b[near]
            near = (np.bitwise_count(prints[i] ^ prints[j]) <= max_distance) & (root[i] != root[j])
            for x, y in zip(i[near].tolist(), j[near].tolist(), strict=True):
                p, q = find(x), find(y)
                if p != q:
                    root[max(p, q)] = min(p, q)
                    left.append(x)
                    right.append(y)
            step += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = np.stack([batch.column(n).to_numpy(zero_copy_only=False) for n in ("mask", "bits", "fingerprint")], axis=1)
            rows = rows if held is None else np.concatenate([held, rows])
            if not len(rows):
                continue
            last = (rows[:, :2] != rows[-1, :2]).any(axis=1)  # the last group may go on in the next batch
            cut = int(np.flatnonzero(last)[-1]) + 1 if last.any() else 0
            held, rows = rows[cut:], rows[:cut]
            yield from emit(rows)
        if held is not None:
            yield from emit(held)

    def emit(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(rows):
            i, j = links(rows[:, :2], np.ascontiguousarray(rows[:, 2]).view(np.uint64))
            yield pa.RecordBatch.from_pydict({"x": pa.array(rows[i, 2]), "y": pa.array(rows[j, 2])})

    return run


def near_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links x, y that connect all fingerprints within ``max_distance`` bits.

    ``prints``: distinct ``fingerprint``.  Within a group only the links of a
    spanning forest are returned; with those of all groups they join the same
    fingerprints as all near pairs do.
    """
    run = _near_in_groups(max_distance)
    blocks = _cut((1 << 64) - 1, max_distance + 2)
    masks = [a | b for a, b in combinations(blocks, 2)]
    rows = cut_lineage(prints.select("fingerprint"))
    keyed = _keys(rows, masks)
    links = None
    while True:
        sizes = keyed.groupBy("mask", "bits").count().where(F.col("count") > 1)
        sizes = cut_lineage(sizes)
        fit = keyed.join(sizes.where(F.col("count") <= GROUP_LIMIT).drop("count"), ["mask", "bits"])
        fit = fit.select("mask", "bits", "fingerprint").repartition("mask", "bits").sortWithinPartitions("mask", "bits")
        found = fit.mapInArrow(run, "x long, y long")
        links = found if links is None else links.unionByName(found)
        large = sizes.where(F.col("count") > GROUP_LIMIT).drop("count")
        used = [r[0] & ((1 << 64) - 1) for r in large.select("mask").distinct().collect()]  # at most one row per mask in use
        if not used:
            return links
        finer = {m: [m | part for part in _cut(~m & ((1 << 64) - 1), max_distance + 1)] for m in used}
        crowded = keyed.join(large, ["mask", "bits"])
        below = F.create_map(*[x for m, fs in finer.items() for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(f)) for f in fs]))])
        split = crowded.select("fingerprint", F.explode(below[F.col("mask")]).alias("mask")).distinct()
        keyed = cut_lineage(split.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask"))))


def _grouped(docs: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    """The columns of ``docs`` but text, with fingerprint, ``component`` (never null) and component_id."""
    marked = cut_lineage(with_fingerprints(docs, shingle).drop("text"))
    classes = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    links = cut_lineage(near_links(classes, max_distance))
    linked = connected_components(links).withColumnRenamed("id", "fingerprint")
    grouped = classes.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(grouped.join(named, "component").select("fingerprint", "component", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """Every document's ``fingerprint`` and the smallest ``doc_id`` it is linked to, as ``component_id``.

    ``docs``: doc_id, text; other columns are ignored.  Documents without words
    share fingerprint 0 and are linked like any others.  A null ``doc_id``
    never names a component unless all its documents lack one.  Output:
    doc_id, fingerprint (signed 64-bit), component_id; one row per input row.
    """
    return _grouped(docs.select("doc_id", "text"), shingle, max_distance).select("doc_id", "fingerprint", "component_id")


def first_of_each(docs: DataFrame, key: str, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that with the smallest doc_id, one without an id only if all lack it.

    ``key`` names a column that is never null and equal only in rows that may stand for each other.
    """
    grouped = _grouped(docs.select("doc_id", key, "text"), shingle, max_distance)
    best = grouped.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", key)).alias("best"))
    return docs.join(best.select(f"best.{key}"), key, "left_semi").dropDuplicates([key])

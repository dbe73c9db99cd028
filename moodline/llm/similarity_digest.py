"""Fingerprints of improbable features, and how alike two of them are.

The features of a text are its windows of ``WINDOW`` bytes.  A window's entropy
is estimated from how far back each of its bytes last occurred.  How common each
entropy is over the whole corpus gives its rank: the fewer windows have it, the
more a window says about its text.  Of the windows around each place the rarest
one is selected, so that an edit changes only the selection near it.

Selected features go into Bloom filters of 2,048 bits in order of the text; a
full filter is followed by the next.  Two digests are compared filter by filter:
the bits that they share, less what chance gives, over the most they could share.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.text_arrays import map_texts, mix

WINDOW = 16
#: Places to each side among which a selected window is the rarest.
REACH = 16
#: Entropies are told apart in so many steps.
LEVELS = 256

FILTER_BITS, FEATURE_BITS, FILTER_FEATURES = 2048, 5, 160

_SHIFTS = np.arange(FEATURE_BITS, dtype=np.uint64) * np.uint64(11)

#: Bits that a byte adds by how far back it last occurred, at most 1023 for twice a window or more.
_STEP = np.round(np.log2(np.arange(2 * WINDOW + 1).clip(1)) / np.log2(2 * WINDOW) * 1023).astype(np.uint32)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Level (0 to ``LEVELS`` - 1) of the entropy of the window that starts at each byte."""
    order = np.argsort(data, kind="stable")
    alike = data[order]
    apart = np.minimum(order[1:] - order[:-1], 2 * WINDOW)
    apart[alike[1:] != alike[:-1]] = 2 * WINDOW
    steps = np.full(len(data) + 1, _STEP[-1])
    steps[0] = 0
    steps[order[1:] + 1] = _STEP[apart]
    sums = np.cumsum(steps, dtype=np.uint32)
    return (sums[WINDOW:] - sums[:-WINDOW]) // np.uint32(WINDOW * 1024 // LEVELS)


def learn_rarity(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy level, 0 for the rarest, from every window of all texts."""

    def count(batch: pa.RecordBatch) -> dict:
        total = np.zeros(LEVELS, dtype=np.int64)
        for text in batch.column("text").cast(pa.large_binary()).to_pylist():
            if text and len(text) >= WINDOW:
                total += np.bincount(entropy_levels(np.frombuffer(text, np.uint8)), minlength=LEVELS)
        return {"level": pa.array(np.arange(LEVELS)), "windows": pa.array(total)}

    counts = map_texts(docs.select("text"), count, "level long, windows long").groupBy("level").agg(F.sum("windows"))
    seen = np.zeros(LEVELS, dtype=np.int64)
    for level, windows in counts.collect():
        seen[level] = windows
    rank = np.empty(LEVELS, dtype=np.int64)
    rank[np.argsort(seen, kind="stable")] = np.arange(LEVELS)
    return rank


def _lowest_near(values: np.ndarray) -> np.ndarray:
    """Smallest value within ``REACH`` places to each side."""
    most = np.iinfo(values.dtype).max
    low = np.concatenate([np.full(REACH, most, values.dtype), values, np.full(REACH, most, values.dtype)])
    width = 1
    while width < 2 * REACH + 1:
        step = min(width, 2 * REACH + 1 - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return low


def digest(text: bytes, rarity: np.ndarray) -> np.ndarray:
    """The text's chain of Bloom filters, one row of bytes each.

    A text shorter than a window is one feature; an empty text has no filter.
    """
    if len(text) < WINDOW:
        features = np.array([xxhash.xxh64_intdigest(text)] if text else [], dtype=np.uint64)
    else:
        data = np.frombuffer(text, np.uint8)
        eight = np.ndarray(len(text) - 7, dtype="<u8", buffer=text, strides=(1,))
        count = len(text) - WINDOW + 1
        tie = (eight[:count] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
        value = (rarity.astype(np.uint32) << np.uint32(24))[entropy_levels(data)] | tie.astype(np.uint32)
        chosen = np.flatnonzero(value == _lowest_near(value))
        features = mix(eight[chosen] * np.uint64(0x9E3779B97F4A7C15) + eight[chosen + WINDOW - 8])
    chain = np.zeros((-(-len(features) // FILTER_FEATURES), FILTER_BITS), dtype=bool)
    place = np.arange(len(features)) // FILTER_FEATURES
    bits = (features[:, None] >> _SHIFTS) & np.uint64(FILTER_BITS - 1)
    chain[place[:, None], bits.astype(np.int64)] = True
    return np.packbits(chain, axis=1)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """From 0 (no more shared bits than by chance) to 1: each filter of the shorter chain with its best match."""
    if len(one) > len(other):
        one, other = other, one
    if not len(one):
        return float(not len(other))
    sizes, others = np.bitwise_count(one).sum(axis=1, dtype=float), np.bitwise_count(other).sum(axis=1, dtype=float)
    best = []
    for row, size in zip(one, sizes, strict=True):
        shared = np.bitwise_count(row & other).sum(axis=1, dtype=float)
        chance, most = size * others / FILTER_BITS, np.minimum(size, others)
        best.append(np.clip((shared - chance) / np.maximum(most - chance, 1e-9), 0, 1).max())
    return float(np.average(best, weights=sizes))


def as_text(chain: np.ndarray) -> str:
    return base64.b64encode(chain.tobytes()).decode()


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Documents dealt by doc_id into ``parts`` ranges, each sorted and followed by the document after its last.

    Output: part, guest (true for the document that follows), doc_id, text.
    The document after the largest doc_id is the one with the smallest.  Rows
    without an id come last.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shares = [i / parts for i in range(parts)]
    found = rows.agg(F.percentile_approx("doc_id", F.array(*[F.lit(s) for s in shares]), F.lit(max(10_000, 20 * parts)))).first()[0]
    lowest = rows.agg(F.min("doc_id")).first()[0]
    first = np.unique(np.array([*(found or [0]), lowest or 0], dtype=np.int64))

    def deal(batch: pa.RecordBatch) -> dict:
        ids = batch.column("doc_id")
        known = ids.is_valid().to_numpy(zero_copy_only=False)
        numbers = ids.fill_null(0).to_numpy()
        part = np.where(known, np.searchsorted(first, numbers, side="right") - 1, len(first) - 1)
        guests = np.flatnonzero(known & (first[part] == numbers))
        rows = np.concatenate([np.arange(len(part)), guests])
        return {
            "part": pa.array(np.concatenate([part, (part[guests] - 1) % len(first)]), pa.int32()),
            "guest": pa.array(np.arange(len(rows)) >= len(part)),
            "doc_id": ids.take(pa.array(rows)),
            "text": batch.column("text").take(pa.array(rows)),
        }

    dealt = map_texts(rows, deal, "part int, guest boolean, doc_id long, text string")
    return dealt.repartitionById(len(first), "part").sortWithinPartitions("part", "guest", F.col("doc_id").asc_nulls_last(), "text")


def compare_with_edits(docs: DataFrame, rarity: np.ndarray, parts: int) -> DataFrame:
    """Digests of all documents and of edited copies of them, with their likeness.

    The edited copy has the last quarter of its code points replaced by as many
    from the start of the next document in order of doc_id.  Output: doc_id,
    text, edited, fingerprint, edited_fingerprint, near_edited (with the edited
    copy) and near_next (with the next document).  Null text is empty.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Each document and the one after it; a guest only ends its part."""
        held = None
        for batch in batches:
            for part, guest, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and held[0] == part and not held[1]:
                    yield held[2:], text or ""
                held = (part, guest, doc_id, text or "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last = [], 0, ("", digest(b"", rarity))
        for (doc_id, text), following in pairs(batches):
            own = last[1] if last[0] == text else digest(text.encode(), rarity)
            last = following, digest(following.encode(), rarity)
            kept = len(text) - len(text) // 4
            edited = text[:kept] + following[: len(text) - kept]
            changed = digest(edited.encode(), rarity)
            rows.append((doc_id, text, edited, as_text(own), as_text(changed), likeness(own, changed), likeness(own, last[1])))
            size += len(text)
            if size > 4_000_000:
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(pa.array, zip(*rows, strict=True)), strict=True)), schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(pa.array, zip(*rows, strict=True)), strict=True)), schema)

    names = ["doc_id", "text", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), *[pa.string()] * 4, pa.float64(), pa.float64()]
    schema = pa.schema(list(zip(names, kinds, strict=True)))
    return with_next(docs, parts).mapInArrow(
        run, "doc_id long, text string, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )

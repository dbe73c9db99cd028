"""Passages that earlier documents already have, by relative Lempel-Ziv parsing.

The reference of a document is every document with a smaller id, indexed in
blocks: passages of about ``BLOCK_WORDS`` words, cut where a word's hash says so,
so that equal passages are cut alike.  A document is parsed greedily into
factors, runs of blocks that the reference has.  These are duplicate spans.

What factors leave open lies at their boundaries and in text that looks new.
There each window of ``WINDOW`` words is checked on its own.  Most of these
windows occur once, and those are never indexed: each holds an anchor, the run of
``ANCHOR`` words with the smallest hash in it, and equal windows have equal
anchors, so a pass over anchors finds the few windows that can occur twice.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.text_arrays import Words, hash_spans, hash_windows, hash_words, map_texts, mix, split_words

WINDOW, ANCHOR, BLOCK_WORDS = 13, 4, 32


def _of_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for the same text of the slice."""
    return mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _blocks(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each block, the first word after it, and a hash of all windows that start in it.

    The hash takes in the words after the block that these windows reach.
    """
    cut = hashes % np.uint64(BLOCK_WORDS) == 0
    cut[words.first[:-1][words.counts > 0]] = True
    start = np.flatnonzero(cut)
    after = np.append(start[1:], len(hashes))
    reach = np.minimum(after + window - 1, np.repeat(words.first[1:], words.counts)[start])
    full = reach - start >= window
    return start[full], after[full], hash_spans(hashes, start[full], reach[full])


def _anchors(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window's first word, the first word of its anchor, and the hash of the run of words at each word."""
    runs, _ = hash_windows(words, hashes, ANCHOR)
    choices = window - ANCHOR + 1
    place = np.arange(len(runs), dtype=np.uint64) & np.uint64(15)
    low, width = (runs & ~np.uint64(15)) | place, 1
    while width < choices:
        step = min(width, choices - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    _, whole = hash_windows(words, hashes, window)
    at = np.flatnonzero(whole)
    return at, at + ((low[at] - at.astype(np.uint64)) & np.uint64(15)).astype(np.int64), runs


def _rows_of(batch: pa.RecordBatch, text: np.ndarray, hashes: np.ndarray, name: str) -> dict:
    """Each text's distinct hashes beside its doc_id."""
    _, first = np.unique(_of_text(hashes, text), return_index=True)
    return {"doc_id": batch.column("doc_id").take(pa.array(text[first])), name: pa.array(hashes[first].view(np.int64))}


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the row of each."""
    sizes = np.array([0 if n is None else n for n in column.value_lengths().to_pylist()], dtype=np.int64)
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(sizes)), sizes)


def _shared(hashes: np.ndarray, text: np.ndarray, column: pa.Array) -> np.ndarray:
    """Position in the flattened list ``column`` of each hash of a text, or -1."""
    values, row = _lists(column)
    if not len(values):
        return np.full(len(hashes), -1)
    listed = _of_text(values.view(np.uint64), row)
    order = np.argsort(listed)
    wanted = _of_text(hashes, text)
    place = np.minimum(np.searchsorted(listed, wanted, sorter=order), len(order) - 1)
    return np.where(listed[order[place]] == wanted, order[place], -1)


def _in_known_blocks(words: Words, hashes: np.ndarray, window: int, batch: pa.RecordBatch) -> np.ndarray:
    """For each word, the position in ``block_sources`` of the known block that it lies in, or -1."""
    start, after, block = _blocks(words, hashes, window)
    known = _shared(block, words.text_of_word()[start], batch.column("blocks"))
    out = np.full(len(hashes), -1)
    for a, b, place in zip(start[known >= 0].tolist(), after[known >= 0].tolist(), known[known >= 0].tolist(), strict=True):
        out[a:b] = place
    return out


def _with_first_source(rows: DataFrame, hashed: str) -> DataFrame:
    """Lists, by doc_id, of the hashes that a document with a smaller id has, and the smallest such id for each."""
    first = rows.groupBy(hashed).agg(F.min("doc_id").alias("source"), F.count("*").alias("n")).where("n > 1").drop("n")
    earlier = rows.join(first.hint("shuffle_hash"), hashed).where("source < doc_id")
    lists = earlier.groupBy("doc_id").agg(F.collect_list(F.struct(hashed, "source")).alias("found"))
    return lists.select("doc_id", F.col(f"found.{hashed}").alias(f"{hashed}s"), F.col("found.source").alias(f"{hashed}_sources"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """What each document adds to the documents before it.

    ``docs``: doc_id, text; other columns are ignored.  Output, one row per
    input row: doc_id, n_words, n_removed, kept_text (the kept words joined by
    one space) and spans (start and length in words, and source, the smallest
    doc_id found for it; neighbouring spans may overlap).  A word goes if any
    ``window`` consecutive words around it occur in a document with a smaller
    id; documents are compared as they came in.  Null text has no words.  Rows
    with equal ids do not repeat each other, and a document without an id
    neither loses words nor serves as reference.  ``window`` is 8 to 19 words.
    """

    def blocks(batch: pa.RecordBatch) -> dict:
        words = split_words(batch.column("text"))
        start, _, block = _blocks(words, hash_words(words), window)
        return _rows_of(batch, words.text_of_word()[start], block, "block")

    def anchors(batch: pa.RecordBatch) -> dict:
        words = split_words(batch.column("text"))
        hashes = hash_words(words)
        at, anchor, runs = _anchors(words, hashes, window)
        anchor = np.unique(anchor[_in_known_blocks(words, hashes, window, batch)[at] < 0])
        return _rows_of(batch, words.text_of_word()[anchor], runs[anchor], "anchor")

    def windows(batch: pa.RecordBatch) -> dict:
        words = split_words(batch.column("text"))
        hashes, text = hash_words(words), words.text_of_word()
        at, anchor, runs = _anchors(words, hashes, window)
        new = _in_known_blocks(words, hashes, window, batch)[at] < 0
        at, anchor = at[new], anchor[new]
        use = at[_shared(runs[anchor], text[anchor], batch.column("anchors")) >= 0]
        return _rows_of(batch, text[use], hash_windows(words, hashes, window)[0][use], "window")

    def parse(batch: pa.RecordBatch) -> dict:
        words = split_words(batch.column("text"))
        hashes, text = hash_words(words), words.text_of_word()
        found, whole = hash_windows(words, hashes, window)
        in_block = _in_known_blocks(words, hashes, window, batch)[: len(found)]
        alone = _shared(found, text[: len(found)], batch.column("windows"))
        source = np.zeros(len(found), dtype=np.int64)
        for place, sources in ((alone, "window_sources"), (in_block, "block_sources")):
            source[place >= 0] = _lists(batch.column(sources))[0][place[place >= 0]]
        at = np.flatnonzero(whole & ((in_block >= 0) | (alone >= 0)))
        source = source[at]
        gone = np.zeros(len(hashes) + 1, dtype=np.int64)
        np.add.at(gone, at, 1)
        np.add.at(gone, at + window, -1)
        gone = np.cumsum(gone)[:-1] > 0
        starts = np.ones(len(at), dtype=bool)
        starts[1:] = (at[1:] != at[:-1] + 1) | (source[1:] != source[:-1]) | (text[at[1:]] != text[at[:-1]])
        first = np.flatnonzero(starts)
        last = np.append(first[1:], len(at))[: len(first)] - 1
        owner = text[at[first]]
        spans = pa.StructArray.from_arrays(
            [pa.array(at[first] - words.first[owner]), pa.array(at[last] - at[first] + window), pa.array(source[first])],
            ["start", "length", "source"],
        )
        offsets = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        kept, removed, data = [], words.per_text_words(gone), words.data.tobytes()
        for i, (a, b) in enumerate(zip(words.text_at[:-1].tolist(), words.text_at[1:].tolist(), strict=True)):
            own = data[a:b].split()
            kept.append(b" ".join(compress(own, ~gone[words.first[i] : words.first[i + 1]]) if removed[i] else own))
        return {
            "doc_id": batch.column("doc_id"),
            "n_words": pa.array(words.counts),
            "n_removed": pa.array(removed),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
            "spans": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
        }

    texts = docs.select("doc_id", "text")
    known = texts.join(_with_first_source(map_texts(texts, blocks, "doc_id long, block long"), "block"), "doc_id", "left")
    anchor_rows = map_texts(known, anchors, "doc_id long, anchor long")
    several = anchor_rows.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = anchor_rows.join(several.hint("shuffle_hash"), "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    # Only left joins below: an inner one would filter the texts first, and so shuffle them a second time.
    window_rows = map_texts(known.join(shared, "doc_id", "left"), windows, "doc_id long, window long")
    return map_texts(
        known.join(_with_first_source(window_rows, "window"), "doc_id", "left"),
        parse,
        "doc_id long, n_words long, n_removed long, kept_text string, spans array<struct<start: long, length: long, source: long>>",
    )

"""Whole batches of texts as numpy arrays of bytes and words.

Operators that need per-word work read Arrow batches, cut them into slices of
bounded size, and treat all texts of a slice at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Text bytes handled at once; a longer text forms a slice of its own.
SLICE_BYTES = 500_000

#: Most texts in a slice, so that a text's number in it takes 12 bits.
SLICE_ROWS = 4096

#: Bytes whose running hash sums are held at once.
PIECE = 1 << 17

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True

_MIX = np.uint64(0xD6E8FEB86659FD93)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _power_table(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count - 1) modulo 2**64."""
    return _power_table(base, max(PIECE, 1 << count.bit_length()))[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """The words of several texts: byte positions, and where each text's words begin."""

    data: np.ndarray  # uint8, the texts end to end
    text_at: np.ndarray  # byte offset of each text, and the end
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # index of each text's first word, and the count of all words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def byte_counts(self) -> np.ndarray:
        """How often each text has each of the 256 bytes."""
        spans = zip(self.text_at[:-1].tolist(), self.text_at[1:].tolist(), strict=True)
        return np.array([np.bincount(self.data[a:b], minlength=256) for a, b in spans], dtype=np.int64).reshape(-1, 256)

    def per_text_words(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per word over each text."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[self.first[1:]] - total[self.first[:-1]]


def byte_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's offset; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary())
    at = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[at[0] : at[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data, at - at[0]


def split_words(texts: pa.Array) -> Words:
    return words_in(*byte_texts(texts))


def words_in(data: np.ndarray, at: np.ndarray) -> Words:
    """The words of texts given as by ``byte_texts``."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(data, at, none, none, np.zeros(len(at), dtype=np.int64))
    dark = ~_WHITE[data]
    begins = dark.copy()
    begins[1:] &= ~dark[:-1]
    ends = dark.copy()
    ends[:-1] &= ~dark[1:]
    inner = at[(at > 0) & (at < len(data))]  # texts meet here without white space between them
    begins[inner] = dark[inner]
    ends[inner - 1] = dark[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, at, start, end, np.searchsorted(start, at))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every text and task.

    The sum of byte * base**position over a word, found from running sums and
    brought to position 0 by the inverse power; done piece by piece, so that a
    very long text needs no array of eight bytes for each of its bytes.
    """
    out = np.empty(len(words.start), dtype=np.uint64)
    inverse_base = pow(_BASE, -1, 1 << 64)
    at = 0
    while at < len(out):
        low = words.start[at]
        stop = max(at + 1, int(np.searchsorted(words.end, low + PIECE, side="right")))
        begin, end = words.start[at:stop] - low, words.end[at:stop] - low
        part = words.data[low : low + end[-1]].astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * _powers(_BASE, len(part)), dtype=np.uint64)])
        back = _powers(inverse_base, len(part))[begin]
        out[at:stop] = mix((sums[end] - sums[begin]) * back + (end - begin).astype(np.uint64))
        at = stop
    return out


def hash_spans(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the words from each ``start`` up to ``end``, from the words' hashes."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_BASE, len(hashes)), dtype=np.uint64)])
    back = _powers(pow(_BASE, -1, 1 << 64), len(hashes) + 1)[start]
    return mix((sums[end] - sums[start]) * back + (end - start).astype(np.uint64))


def hash_windows(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` consecutive words from each word on, and whether they lie in one text."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k : k + count]
    whole = np.repeat(words.first[1:], words.counts)[:count] >= np.arange(count) + size
    return mix(out), whole


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``SLICE_BYTES`` of text, at least one row each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        stop = min(max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right"))), at + SLICE_ROWS)
        yield batch.slice(at, stop - at)
        at = stop


def map_texts(docs: DataFrame, compute: Callable[[pa.RecordBatch], dict], schema: str, text: str = "text") -> DataFrame:
    """Rows that ``compute`` derives from each slice of ``docs`` (column name -> array)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_pydict(compute(part))

    return docs.mapInArrow(run, schema)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from all columns of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def add_columns(
    docs: DataFrame, compute: Callable[[pa.RecordBatch], dict], schema: str, text: str = "text", finish: Callable[[], None] | None = None
) -> DataFrame:
    """``docs`` with the columns that ``compute`` derives, one value per row.

    A column of ``docs`` that has the name of a new one, in any letter case, gives way to it.
    ``finish`` is called at the end of each task.
    """
    new = StructType.fromDDL(schema)
    old = [f for f in docs.schema if f.name.lower() not in {n.lower() for n in new.names}]
    kept = [f.name for f in old]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                for part in slices(batch, text):
                    columns = {name: part.column(name) for name in kept}
                    yield pa.RecordBatch.from_pydict(columns | compute(part))
        finally:
            if finish:
                finish()

    return docs.mapInArrow(run, StructType([*old, *new]))

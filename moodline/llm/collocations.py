"""Phrases whose words belong together, from counts of the longest windows alone.

Every word of a text starts one window: itself and up to three words after it,
cut short at the end of its piece and padded with nulls.  A phrase occurs as
often as windows begin with it, so one ROLLUP over the padded columns gives the
counts of all phrases of one to four words, and of all words together.

A phrase can only be frequent if all shorter ones inside it are.  Two passes count
by hash: words and pairs, then triples and runs of four where all their pairs are
frequent.  The frequent ones are kept as a bitmap of fixed size, and windows also
end where it has no entry.  Where hashes meet, a window stays longer than it needs
to be; counts do not change.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.llm.text_arrays import Words, byte_texts, hash_words, map_texts, mix, slices, words_in
from moodline.operators.ranking import top_k_per_group
from moodline.session import cut_lineage

LONGEST = 4
COLUMNS = [f"w{i + 1}" for i in range(LONGEST)]

#: Bits of the map of frequent runs: 8 MB at any size of the corpus.
MAP_BITS = 26

#: Bits of a hash that name its part of the map; each part is summed up on its own.
PART_BITS = 11

#: Different runs that a task holds before it sends them, 8 bytes each.
HELD_RUNS = 1 << 22

#: Runs are packed with their counts in 64 bits: the first bits of the hash above, the count below.
_COUNT_BITS = np.uint64(26)
_MOST = np.uint64((1 << 26) - 1)
_REST_BITS = np.uint64(64 - 26 - PART_BITS)

#: Bytes as they are compared: A-Z in lower case, white space as a space, and what ends a piece as a line feed.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 32
_FOLD[0x09] = 0x20
_FOLD[[*b".,;:!?\n\v\f\r"]] = 0x0A

_NEXT = np.uint64(0x9E3779B97F4A7C15)


def _folded_words(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, a hash of each with its language, whether the next word follows in the same piece, and a hash per text's language."""
    data, at = byte_texts(batch.column("text"))
    words = words_in(_FOLD[data], at)
    lang = mix(np.array([zlib.crc32(x.encode()) for x in batch.column("lang").to_pylist()], dtype=np.uint64) + _NEXT)
    text = words.text_of_word()
    hashes = mix(hash_words(words) + lang[text])
    piece = np.searchsorted(np.flatnonzero(words.data == 0x0A), words.start)
    joined = np.zeros(len(hashes), dtype=bool)
    joined[:-1] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
    return words, hashes, joined, lang


def _longer(runs: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of runs of ``size`` words from those one word shorter; the last words have none and get 0."""
    full = max(0, len(hashes) - size + 1)
    return np.append(mix(runs[:full] * _NEXT + hashes[size - 1 :]), np.zeros(len(hashes) - full, np.uint64))


def _in_map(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - MAP_BITS)
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _summed(packed: np.ndarray) -> np.ndarray:
    """Runs with their counts, as ``_frequent`` packs them, with equal runs made one; sorted."""
    if not len(packed):
        return packed
    packed = np.sort(packed)
    runs = packed >> _COUNT_BITS
    first = np.append(0, np.flatnonzero(runs[1:] != runs[:-1]) + 1)
    counts = np.minimum(np.add.reduceat(packed & _MOST, first), _MOST)
    return runs[first] << _COUNT_BITS | counts


def _bytes_apart(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: high bytes of small numbers are zeros in a row, which compress away."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _bytes_joined(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


def _parts(packed: np.ndarray) -> pa.RecordBatch:
    """Sorted runs by their part of the map: steps from run to run, and counts."""
    runs, counts = packed >> _COUNT_BITS, (packed & _MOST).astype(np.uint32)
    part = (runs >> _REST_BITS).astype(np.int32)
    rest = (runs & ((np.uint64(1) << _REST_BITS) - np.uint64(1))).astype(np.uint32)
    first = np.append(0, np.flatnonzero(part[1:] != part[:-1]) + 1)
    steps = np.diff(rest, prepend=np.uint32(0))
    steps[first] = rest[first]
    spans = list(zip(first.tolist(), [*first[1:].tolist(), len(runs)], strict=True))
    columns = [pa.array([_bytes_apart(x[i:j]) for i, j in spans], pa.binary()) for x in (steps, counts)]
    return pa.RecordBatch.from_arrays([pa.array(part[first]), *columns], ["part", "steps", "counts"])


def _frequent(docs: DataFrame, runs: Callable[[pa.RecordBatch], np.ndarray], least: int, hold: int) -> np.ndarray:
    """A bitmap of the hashes that ``runs`` gives ``least`` times or more.

    Tasks send the first 38 bits of each hash with its count, sorted, as steps
    from one to the next: some three bytes each.  Runs that share these bits
    count as one, which can only add entries to the bitmap.
    """
    enough = np.uint64(min(least, int(_MOST)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for piece in slices(batch, "text"):
                held.append(_summed((runs(piece) >> _COUNT_BITS) << _COUNT_BITS | np.uint64(1)))
                size += len(held[-1])
                if size > hold:
                    held = [_summed(np.concatenate(held))]
                    size = len(held[0])
                    if size > hold * 3 // 4:
                        yield _parts(held[0])
                        held, size = [], 0
        if size:
            yield _parts(_summed(np.concatenate(held)))

    def often(part: pa.Table) -> pa.Table:
        found = []
        for steps, counts in zip(part["steps"].to_pylist(), part["counts"].to_pylist(), strict=True):
            rest = np.cumsum(_bytes_joined(steps), dtype=np.uint64)
            found.append(rest << _COUNT_BITS | _bytes_joined(counts))
        summed = _summed(np.concatenate(found))
        rest = summed[(summed & _MOST) >= enough] >> _COUNT_BITS
        bits = np.zeros(1 << (MAP_BITS - PART_BITS), dtype=bool)
        bits[(rest >> np.uint64(_REST_BITS - np.uint64(MAP_BITS - PART_BITS))).astype(np.int64)] = True
        return pa.table({"part": part["part"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    counted = docs.select("lang", "text").mapInArrow(count, "part int, steps binary, counts binary")
    out = np.zeros((1 << PART_BITS, 1 << (MAP_BITS - PART_BITS - 3)), dtype=np.uint8)
    for row in counted.groupBy("part").applyInArrow(often, "part int, bits binary").collect():
        out[row.part] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1).view(np.uint64)


def frequent_runs(docs: DataFrame, least: int, hold: int = HELD_RUNS) -> np.ndarray:
    """A bitmap of the runs of one to four words that may occur ``least`` times or more in a language.

    ``hold``: different runs that a task counts before it sends them.
    """

    def words_and_pairs(batch: pa.RecordBatch) -> np.ndarray:
        _, hashes, joined, _ = _folded_words(batch)
        return np.concatenate([hashes, _longer(hashes, hashes, 2)[joined]])

    short = _frequent(docs, words_and_pairs, least, hold)

    def longer(batch: pa.RecordBatch) -> np.ndarray:
        _, hashes, joined, _ = _folded_words(batch)
        pairs = _longer(hashes, hashes, 2)
        triples = _longer(pairs, hashes, 3)
        known = np.append(joined & _in_map(short, pairs), [False, False])
        three = known[:-2] & known[1:-1]
        return np.concatenate([triples[three], _longer(triples, hashes, 4)[three & known[2:]]])

    return short | _frequent(docs, longer, least, hold)


def count_windows(docs: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """lang, run (words joined by spaces) and n: how often each window occurs in a batch; rare words count in rows without a run."""

    def windows(batch: pa.RecordBatch) -> dict:
        words, hashes, joined, lang = _folded_words(batch)
        text, size = words.text_of_word(), len(hashes)
        pairs, none = _longer(hashes, hashes, 2), np.zeros(LONGEST, dtype=bool)
        pair = np.append(joined & _in_map(bitmap, pairs), none)
        triples = _longer(pairs, hashes, 3)
        triple, four = np.append(_in_map(bitmap, triples), none), _in_map(bitmap, _longer(triples, hashes, 4))
        length, going = np.zeros(size, dtype=np.int64), _in_map(bitmap, hashes)
        keys, after = lang[text], np.append(hashes, none.astype(np.uint64))
        for k in range(LONGEST):
            length += going
            keys = np.where(going, mix(keys * _NEXT + after[k : k + size]), keys)
            going = going & pair[k : k + size] & (triple[k - 1 : k - 1 + size] if k else True) & (four if k == 2 else True)
        _, first, counts = np.unique(keys, return_index=True, return_counts=True)
        data, length = words.data.tobytes(), length[first]
        last = first + np.maximum(length, 1) - 1
        spans = zip(words.start[first].tolist(), words.end[last].tolist(), (length > 0).tolist(), strict=True)
        found = [data[a:b] if has else None for a, b, has in spans]
        wide = np.cumsum(np.append(0, words.start[1:] - words.end[:-1] > 1))  # more than one space before a word
        for i in np.flatnonzero((wide[last] > wide[first]) & (length > 0)).tolist():
            found[i] = b" ".join(found[i].split())
        lang_of = batch.column("lang").take(pa.array(text[first]))
        return {"lang": lang_of, "run": pa.array(found, pa.binary()).cast(pa.string()), "n": pa.array(counts)}

    return map_texts(docs, windows, "lang string, run string, n long")


def _phrase(words: Column) -> Column:
    return F.array_join(words, " ")


def _score_parts(phrases: DataFrame) -> DataFrame:
    """lang, phrase, score, l and r of the cut that scores lowest."""
    counts = phrases.select("lang", _phrase("words").alias("part"), F.col("a").alias("n"))
    cut = phrases.where(F.size("words") > 1).select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    left = _phrase(F.slice("words", F.lit(1), F.col("k"))).alias("left")
    right = _phrase(F.slice("words", F.col("k") + 1, F.size("words"))).alias("right")
    cut = cut.select("lang", _phrase("words").alias("phrase"), "a", "k", left, right)
    cut = cut.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    # A product of counts can pass 64 bits, and a quotient must not be rounded up.
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)")
    best = cut.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best"))
    return best.select("lang", "phrase", "best.score", "best.l", "best.r")


def _longer_counts(phrases: DataFrame) -> DataFrame:
    """For each phrase inside longer ones, the count of the most frequent of those."""
    size = F.size("words")
    inner = F.transform(
        F.sequence(F.lit(2), size - 1),
        lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: _phrase(F.slice("words", at, n))),
    )
    return phrases.where(size > 2).select("lang", F.explode(F.flatten(inner)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))


def find_collocations(docs: DataFrame, least: int = 30, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two to four words in each language.

    ``docs``: lang (null: ``und``) and text (null: empty); other columns are
    ignored.  Text counts with A-Z in lower case; phrases do not cross
    ``. , ; : ! ?`` or line ends.  A phrase occurs at least ``least`` times.  Its
    score is 2,000,000 times its count, over the counts of the two parts that it
    falls into, for the cut with the lowest score.  Phrases of which 80% or more
    lie in one longer phrase are left out.

    Output: lang, rank (from 1), phrase, a (its count), l and r (its parts'
    counts), n (all words of the language) and score.  Equal scores rank by
    count, then phrase.  Repeated rows count each time.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    windows = count_windows(texts, frequent_runs(texts, least))
    # Summed up before the rollup, which makes a row of each window for every length.
    windows = windows.groupBy("lang", "run").agg(F.sum("n").alias("n"))
    padded = windows.select("lang", *[F.get(F.split("run", " "), F.lit(k)).alias(c) for k, c in enumerate(COLUMNS)], "n")
    summed = padded.rollup("lang", *COLUMNS).agg(F.sum("n").alias("a"), F.grouping_id().alias("level"))
    # At level 2**k - 1 the last k columns are summed up; padding in the last column left repeats a shorter phrase.
    length = LONGEST - F.length(F.regexp_replace(F.bin("level"), "0", ""))
    counted = summed.where(F.col("level") < 1 << LONGEST).select("lang", F.array_compact(F.array(*COLUMNS)).alias("words"), "a", length.alias("length"))
    whole = (F.size("words") == F.col("length")) & ((F.col("length") == 0) | (F.col("a") >= least))
    counted = cut_lineage(counted.where(whole))
    totals = counted.where("length = 0").select("lang", F.col("a").alias("n"))
    phrases = counted.where("length > 0").drop("length")
    found = phrases.where(F.size("words") > 1).select("lang", _phrase("words").alias("phrase"), "a")
    found = found.join(_longer_counts(phrases), ["lang", "phrase"], "left").where("longer is null or 100 * longer < 80 * a").drop("longer")
    scored = found.join(_score_parts(phrases), ["lang", "phrase"])
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = top_k_per_group(scored, ["lang"], order, most, salt_cols=["phrase"])
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

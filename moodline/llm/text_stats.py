"""Statistics of whole texts on which quality rules and quality models build."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from moodline.llm.text_arrays import Words, hash_windows, hash_words, split_words

#: Characters counted as symbols rather than as punctuation of prose.
SYMBOLS = b"#*$%&|<>"

COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "symbols",
    "n_dup_lines": "lines with a word that repeat an earlier line",
    "n_repeat_words": "words in three-word windows found twice or more in the text",
    "n_distinct_words": "different words",
    "n_upper": "upper-case letters A-Z",
    "n_letters": "ASCII letters",
    "n_digits": "digits 0-9",
    "n_marks": "ASCII punctuation",
    "n_lines": "lines with a word",
    "n_twins": "words equal to the word before",
}
SCHEMA = ", ".join(f"{name} long" for name in COUNTS)


def _flags(characters: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(characters)] = True
    return out


_SYMBOL = _flags(SYMBOLS)
_UPPER = _flags(bytes(range(0x41, 0x5B)))
_LETTER = _UPPER | _flags(bytes(range(0x61, 0x7B)))
_DIGIT = _flags(bytes(range(0x30, 0x3A)))
_MARK = _flags(bytes(c for c in range(0x21, 0x7F) if not chr(c).isalnum()))
#: Bytes that begin a code point of a word: all but white space and the later bytes of a longer one.
_STARTS = _flags(bytes(c for c in range(0x100) if not 0x80 <= c < 0xC0 and c not in b" \t\n\v\f\r"))


def _owned(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Keys that are equal only within one text: its number takes the upper 12 bits."""
    return (owner.astype(np.uint64) << np.uint64(52)) | (keys >> np.uint64(12))


def _distinct_words(words: Words, hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    ranked = np.sort(_owned(hashes, owner))
    new = np.ones(len(ranked), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    return np.bincount((ranked[new] >> np.uint64(52)).astype(np.int64), minlength=len(words.counts))


def _repeat_words(words: Words, hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    windows, whole = hash_windows(words, hashes, 3)
    at = np.flatnonzero(whole)
    keys = _owned(windows[at], owner[at])
    ranked = np.sort(keys)
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    covered = np.zeros(len(hashes), dtype=bool)
    if len(twice):
        found = at[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
        for k in range(3):
            covered[found + k] = True
    return words.per_text_words(covered)


def _lines(words: Words) -> tuple[list[int], list[int]]:
    """Lines with a word, and those equal to an earlier one, for each text."""
    data, counts, repeats = words.data.tobytes(), [], []
    for begin, end in zip(words.text_at[:-1].tolist(), words.text_at[1:].tolist(), strict=True):
        lines = [line for line in data[begin:end].split(b"\n") if line.strip()]
        counts.append(len(lines))
        repeats.append(len(lines) - len(set(lines)))
    return counts, repeats


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The values of ``COUNTS`` for each text; null and empty texts count 0 of everything."""
    words = split_words(texts)
    hashes, owner = hash_words(words), words.text_of_word()
    lines, repeats = _lines(words)
    twins = np.zeros(len(hashes), dtype=bool)
    if len(hashes) > 1:
        twins[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    total = {
        "n_words": words.counts,
        "n_dup_lines": np.array(repeats, dtype=np.int64),
        "n_lines": np.array(lines, dtype=np.int64),
        "n_repeat_words": _repeat_words(words, hashes, owner),
        "n_distinct_words": _distinct_words(words, hashes, owner),
        "n_twins": words.per_text_words(twins),
    }
    kinds = {"word_chars": _STARTS, "n_symbols": _SYMBOL, "n_upper": _UPPER, "n_letters": _LETTER, "n_digits": _DIGIT, "n_marks": _MARK}
    of_kind = words.byte_counts() @ np.stack(list(kinds.values()), axis=1).astype(np.int64)
    total |= dict(zip(kinds, of_kind.T, strict=True))
    return {name: total[name].astype(np.int64) for name in COUNTS}

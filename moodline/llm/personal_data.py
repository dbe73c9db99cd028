"""Personal data in texts: exact patterns, and a learned tagger for what they miss.

Patterns find e-mail addresses, IPv4 addresses, card numbers and phone numbers in
their usual forms.  A character-level tagger adds other spellings, such as
``name (at) host dot org``, phone numbers without a country code, IPv6 addresses
and mistyped card numbers.  It reads overlapping windows around every digit, at
sign or spelled-out one, as all these forms hold such a mark.  Spans that a window's edge cuts are
joined with what the next window sees of them, and of spans that still overlap
in a document, the set with the highest total probability stays.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from moodline.llm.personal_examples import KINDS, labelled_texts
from moodline.llm.span_tagger import OUTSIDE, Tagger, character_ids
from moodline.llm.text_arrays import add_columns

#: Half of a window's characters; windows start this far apart.
STEP = 40

#: Windows decoded at once.
GROUP = 512

#: Spelled-out marks; ``@`` and digits are found on their own.
SPELLED = r"\bdot\b|[(\[{] ?at ?[)\]}]"
_SPELLED = re.compile(SPELLED, re.IGNORECASE | re.ASCII)
_MARK = re.compile(f"[0-9@]|{SPELLED}", re.IGNORECASE | re.ASCII)

# Possessive repeats, and starts only where a run starts: long runs of digits take linear time.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, int]  # kind, start, end


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the usual forms, by kind and start; code points, end exclusive."""
    found, free = [], 0
    for match in _DOMAIN.finditer(text):
        first = max(free, text.rfind("@", free, match.start()) + 1)
        start = first + len(text[first : match.start()].rstrip(_LOCAL))
        if start < match.start():
            found.append((0, start, match.end()))
            free = match.end()
    for match in _IP.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in match.group().split("."))):
            found.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = re.sub("[ -]", "", match.group()) if match.end() - match.start() < 40 else ""
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(re.sub("[^0-9]", "", match.group())) <= 15:
            found.append((3, *match.span()))
    return found


def _window_starts(text: str, ids: np.ndarray) -> np.ndarray:
    """Where windows begin, counted from ``STEP`` before the text: two for every mark."""
    marks = np.flatnonzero(((ids >= 0x30) & (ids < 0x3A)) | (ids == 0x40))
    spelled = [m.start() for m in _SPELLED.finditer(text)]
    cells = np.unique(np.concatenate([marks, np.array(spelled, dtype=np.int64)]) // STEP)
    return np.union1d(cells, cells + 1).astype(np.int64) * STEP


def _windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Character numbers of each window, and the position of its first character (may be negative)."""
    ids = character_ids(text)
    starts = _window_starts(text, ids)
    edge = np.full(2 * STEP, OUTSIDE, dtype=np.uint8)
    padded = np.concatenate([edge[:STEP], ids, edge])
    return padded[starts[:, None] + np.arange(2 * STEP)], starts - STEP


def _spans_of_tags(tags: np.ndarray, chances: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """Window, kind, start and end in it, and mean probability of each span."""
    window, place = np.nonzero(tags % 2)
    out = []
    for w, a in zip(window.tolist(), place.tolist(), strict=True):
        rest = np.flatnonzero(tags[w, a + 1 :] != tags[w, a] + 1)
        b = a + 1 + int(rest[0]) if len(rest) else tags.shape[1]
        out.append((w, int(tags[w, a]) // 2, a, b, float(chances[w, a:b].mean())))
    return out


def reconcile(spans: list[tuple[int, int, int, float, bool]]) -> list[Span]:
    """One document's spans without overlaps, from (kind, start, end, probability, cut by a window's edge)."""
    joined: list[list] = []
    for kind, start, end, chance, cut in sorted(spans):
        last = joined[-1] if joined else None
        if last and last[0] == kind and start < last[2] and (cut or last[4]):
            last[2:] = max(last[2], end), max(last[3], chance), cut if end >= last[2] else last[4]
        else:
            joined.append([kind, start, end, chance, cut])
    joined.sort(key=lambda s: (s[2], s[1], s[0]))
    ends, best, keeps = [s[2] for s in joined], [0.0], []
    for i, (_, start, _, chance, _) in enumerate(joined):
        before = bisect_right(ends, start, 0, i)
        keeps.append(before if best[before] + chance > best[i] else None)
        best.append(max(best[i], best[before] + chance))
    out, i = [], len(joined)
    while i:
        if keeps[i - 1] is None:
            i -= 1
        else:
            out.append(tuple(joined[i - 1][:3]))
            i = keeps[i - 1]
    return sorted(out)


def tagged_spans(texts: list[str], tagger: Tagger, min_probability: float = 0.8) -> list[list[Span]]:
    """What the tagger finds in each text."""
    laid = [_windows(text) for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(starts) for _, starts in laid])
    ids, starts = (np.concatenate([part[i] for part in laid]) for i in (0, 1)) if laid else (np.zeros((0, 2 * STEP), np.uint8), np.zeros(0, np.int64))
    found: list[list] = [[] for _ in texts]
    for at in range(0, len(ids), GROUP):
        for window, kind, a, b, chance in _spans_of_tags(*tagger.decode(ids[at : at + GROUP])):
            doc, first = owner[at + window], int(starts[at + window])
            text = texts[doc]
            cut = (a == 0 and first > 0) or (b == 2 * STEP and first + b < len(text))
            a, b = max(0, first + a), min(len(text), first + b)
            a, b = a + len(text[a:b]) - len(text[a:b].lstrip()), b - len(text[a:b]) + len(text[a:b].rstrip())
            if chance >= min_probability and _MARK.search(text, a, b):
                found[doc].append((kind, a, b, chance, cut))
    return [reconcile(spans) for spans in found]


def fit_tagger(labelled: list[tuple[str, list[Span]]] | None = None, passes: int = 6) -> Tagger:
    """A tagger that has learned from the labelled texts that ship with the scan, and from ``labelled`` ones if given.

    It learns on the driver: pass a bounded sample of audited texts.
    """
    ids, tags = [], []
    for text, spans in labelled_texts() + (labelled or []):
        truth = np.zeros(len(text) + 3 * STEP, dtype=np.int64)
        for kind, start, end in spans:
            truth[STEP + start : STEP + end] = 2 * kind + 2
            truth[STEP + start] = 2 * kind + 1
        windows, starts = _windows(text)
        for window, start in zip(windows, starts.tolist(), strict=True):
            of_window = truth[start + STEP : start + 3 * STEP].copy()
            if of_window[0] and of_window[0] % 2 == 0:
                of_window[0] -= 1  # the window sees a span from its middle on
            ids.append(window)
            tags.append(of_window)
    return Tagger.new(len(KINDS)).fit(np.array(ids), np.array(tags), passes)


@lru_cache(maxsize=1)
def known_tagger() -> Tagger:
    """The tagger of the labelled texts that ship with the scan."""
    return fit_tagger()


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """``docs`` with ``personal``: all spans by kind, then start.

    Each span has its kind (email, ip, card or phone), start and end (code points
    from 0, end exclusive) and whether a pattern found it; the tagger's spans
    never overlap those of patterns.  All rows and other columns stay, except for
    a column named ``personal``.  Null and empty texts have no spans.
    """
    tagger = tagger or known_tagger()

    def compute(batch: pa.RecordBatch) -> dict:
        column = batch.column("text")
        marked = pc.fill_null(pc.match_substring_regex(column, f"(?i)[0-9@]|{SPELLED}"), False)
        rows = np.flatnonzero(marked.to_numpy(zero_copy_only=False))
        texts = column.take(pa.array(rows)).to_pylist()
        out: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        for row, text, more in zip(rows.tolist(), texts, tagged_spans(texts, tagger), strict=True):
            usual = pattern_spans(text)
            taken = sorted((a, b) for _, a, b in usual)
            reach = np.maximum.accumulate([0, *(b for _, b in taken)])
            free = [s for s in more if reach[bisect_right(taken, (s[2] - 1, len(text)))] <= s[1]]
            both = sorted([(*s, True) for s in usual] + [(*s, False) for s in free])
            out[row] = [{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for k, a, b, p in both]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))
        return {"personal": pa.array(out, kind)}

    return add_columns(docs, compute, "personal array<struct<kind: string, start: long, end: long, by_pattern: boolean>>")

"""Small documents for the operators' tests; all texts are made up."""

from __future__ import annotations

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"


def documents(spark, rows, extra=False):
    """A table like ``documents`` from (doc_id, text) pairs; ``extra`` adds columns with names that operators use."""
    full = [(i, t, "en", f"s{(i or 0) % 3}" if i != 5 else None, None if t is None else len(t)) for i, t in rows]
    docs = spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")
    if extra:
        for name in ("fingerprint", "shard", "slot", "score", "anchor", "block", "size", "kept", "words", "count", "label"):
            docs = docs.selectExpr("*", f"'x' as {name}")
    return docs


ODD = [
    (1, PASSAGE + " tail"),
    (2, "head " + PASSAGE),
    (3, None),
    (4, ""),
    (5, " \t\n\x0b\f\r "),
    (6, PASSAGE + " tail"),
    (7, "the the the the the the the the the the the the the the the the"),
    (8, "the\tthe the the the the the the the the the the the the the the the the the"),
    (9, "Δοκιμή 字字字 🙂 é ́x"),
    (10, "long " * 30_000),
    (11, "x" * 70_000),
    (None, PASSAGE),
    (12, "\n".join(["same line", "other", "same line", "", "", "  "])),
    (13, "last"),
]

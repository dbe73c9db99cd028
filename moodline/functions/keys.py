"""Deterministic row keys and document ids.

Keys hash the identity of the source record (never its text), so a replayed or
re-run record lands on the same key instead of a new random one, and two
distinct records with equal text stay two rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def identity_key(*parts: Column | str) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 text ``part1:part2:...``.

    A null part makes the key null (``concat_ws`` would silently skip it and
    merge different identities).
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    joined = F.concat_ws(":", *[c.cast("string") for c in cols])
    any_null = None
    for c in cols:
        any_null = c.isNull() if any_null is None else (any_null | c.isNull())
    return F.when(~any_null, F.sha2(joined, 256))

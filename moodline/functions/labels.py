"""Score -> class -> label mappings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Post labels for classes 1..3.  Classes 0 and 4 (the strongest opinions) and
#: texts without a sentence have no label and fall back to UNKNOWN_LABEL.
POST_LABELS = {1: "negative", 2: "neutral", 3: "positive"}
UNKNOWN_LABEL = "UNKNOWN_SENTIMENT"

#: Five-way sentence class names, 0 (very negative) to 4 (very positive).
CLASS_NAMES = {
    0: "Very negative",
    1: "Negative",
    2: "Neutral",
    3: "Positive",
    4: "Very positive",
}


def class_of_score(score: Column) -> Column:
    """Sentence class from a summed word weight: <=-4 -> 0, -3..-1 -> 1, 0 -> 2, 1..3 -> 3, >=4 -> 4."""
    return (
        F.when(score <= -4, F.lit(0))
        .when(score <= -1, F.lit(1))
        .when(score == 0, F.lit(2))
        .when(score <= 3, F.lit(3))
        .otherwise(F.lit(4))
    )


def _lookup(cls: Column, mapping: dict[int, str], default: str | None) -> Column:
    m = F.create_map(*[x for k, v in sorted(mapping.items()) for x in (F.lit(k), F.lit(v))])
    got = F.try_element_at(m, cls)
    return F.coalesce(got, F.lit(default)) if default is not None else got


def sentiment_label(cls: Column, labels: dict[int, str] | None = None, unknown: str = UNKNOWN_LABEL) -> Column:
    """Label of a post class; anything without a label (0, 4, null) is ``unknown``."""
    return _lookup(cls, labels or POST_LABELS, unknown)


def class_name(cls: Column) -> Column:
    """Five-way name of a sentence class."""
    return _lookup(cls, CLASS_NAMES, None)

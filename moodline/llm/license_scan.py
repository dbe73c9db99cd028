"""Licences by canonical digest lookup.

Whole texts, and whole lines for notices of one line, are brought to a canonical
form in which letter case, punctuation, copyright lines and equivalent spellings
make no difference.  Their digests are hash-joined with those of known licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.llm.license_texts import LICENSE_DIGESTS, LICENSE_TEXTS

#: A line that only says who holds the copyright: a sign, a year, a blank to fill in or a name follows the word.
COPYRIGHT_LINE = (
    r"^\W*((?i:copyright|\(c\)|©)\s*((?i:\(c\)|©|copyright)|[\[<{(]|[12]\d{3}\b).*"
    r"|\([cC]\)\s*[12]\d{3}\b.*|©.*|[Cc]opyright\s+(by\s+)?\p{Lu}.*|(?i:all rights reserved)\W*)$"
)

#: Spellings that mean the same, applied in this order to text in lower case without punctuation.
EQUIVALENT = (
    (r"\blicen[cs]e(d|s)?\b", "license$1"),
    (r"\b(this|the) (work|software|file|document|project|text) is (?=licensed|released|distributed|available)", ""),
    (r"\b(released|distributed|available|provided) under\b", "licensed under"),
    (r"\bnon infringement\b", "noninfringement"),
    (r"\bcopyright (owner|holder)s?\b", "copyright holder"),
    (r"\bcreative commons attribution\b", "cc by"),
    (r"\band or\b", "and"),
    (r"\b(v|ver|version) ?(?=\d)", "version "),
    (r"\bhttps\b", "http"),
)

#: No rule above applies to a text that has none of these.
RULE_PARTS = ("licen", "released", "distributed", "available", "provided", "non infringement", "copyright", "creative commons", "and or", "https")
RULE_NUMBER = r"v(er|ersion)? ?\d"


def canonical_line(line: Column) -> Column:
    """A line's canonical form; empty for copyright lines."""
    lower = F.lower(line)
    about_rights = lower.contains("copyright") | lower.contains("(c)") | lower.contains("©") | lower.contains("reserved")
    words = F.trim(F.regexp_replace(lower, r"[^\p{L}\p{N}]+", " "))
    return F.when(about_rights & line.rlike(COPYRIGHT_LINE), F.lit("")).otherwise(words)


def canonical(text: Column) -> Column:
    """Apply the equivalent spellings, which may span what were two lines, to a text that can have any of them."""
    changed, concerned = text, text.rlike(RULE_NUMBER)
    for pattern, replacement in EQUIVALENT:
        changed = F.regexp_replace(changed, pattern, replacement)
    for part in RULE_PARTS:
        concerned = concerned | text.contains(part)
    return F.when(concerned, F.trim(changed)).otherwise(text)


def units(rows: DataFrame) -> DataFrame:
    """``rows`` with a row for each whole text and each of its lines: ``form`` and ``whole_text``.

    The lines are a column of their own, so that they are brought to their form once.
    """
    lines = F.filter(F.transform(F.split("text", "\n"), canonical_line), lambda line: line != "")
    whole = F.array(F.struct(F.array_join("lines", " ").alias("form"), F.lit(True).alias("whole_text")))
    several = F.when(F.size("lines") > 1, F.col("lines")).otherwise(F.array().cast("array<string>"))
    single = F.transform(several, lambda line: F.struct(line.alias("form"), F.lit(False).alias("whole_text")))
    formed = rows.where("text is not null").withColumn("lines", lines).drop("text").where(F.size("lines") > 0)
    return formed.withColumn("unit", F.explode(F.concat(whole, single))).drop("lines").select("*", "unit.*").drop("unit")


def text_digests(texts: DataFrame) -> DataFrame:
    """license and the digest of each whole text; ``texts``: license, text."""
    return units(texts).where("whole_text").select("license", F.sha2(canonical(F.col("form")), 256).alias("digest")).distinct()


def find_licenses(
    docs: DataFrame, known: tuple[tuple[str, str], ...] = LICENSE_TEXTS, known_digests: tuple[tuple[str, str], ...] = LICENSE_DIGESTS
) -> DataFrame:
    """Documents that are a known licence or have a line that is one.

    ``docs``: doc_id, text; other columns are ignored.  ``known``: (licence,
    text) pairs, a list that fits on the driver; ``known_digests``: the same for
    long texts, as :func:`text_digests` gives them.  Output: doc_id, license,
    whole_text (the entire text is the licence, not just a line) and mentions
    (rows and lines that say so).  Documents without a match, null and empty
    texts give no rows.
    """
    spark = docs.sparkSession
    digests = text_digests(spark.createDataFrame(list(known), "license string, text string"))
    digests = digests.unionByName(spark.createDataFrame(list(known_digests), "license string, digest string"))
    scanned = units(docs.select("doc_id", "text")).select("doc_id", "whole_text", F.sha2(canonical(F.col("form")), 256).alias("digest"))
    return scanned.join(digests, "digest").groupBy("doc_id", "license").agg(F.max("whole_text").alias("whole_text"), F.count("*").alias("mentions"))

"""Text splitting rules: words, hashtags, sentences, tokens, tag keys, term tokens.

Every function maps Columns to Columns with built-in Spark expressions, so the
work stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A sentence: a non-delimiter, non-white-space start, then anything up to the
#: first run of '.', '!' or '?' (the run is part of the sentence).
SENTENCE_PATTERN = r"[^.!?\s][^.!?]*[.!?]*"

#: Trailing white space removed from every sentence (\s is space, \t, \n, \x0B, \f, \r).
TRAILING_SPACE_PATTERN = r"\s+\z"

#: A scoring token: a run of letters of any script and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

#: A tracked-term token: an optional '#' then letters, digits and '_'.
TERM_PATTERN = r"#?[\p{L}\p{N}_]+"

#: Tag keys drop every leading '#' and trailing characters outside [letters, digits, '_'].
TAG_LEADING_PATTERN = r"\A#+"
TAG_TRAILING_PATTERN = r"[^\p{L}\p{N}_]+\z"

#: White space that ``normalize_text`` folds: \s, no-break spaces and other Unicode spaces.
FOLD_SPACE_PATTERN = r"[\s\p{Z}\x{85}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_words(text: Column | str) -> Column:
    """Words of a text split at U+0020 only, like Java's ``String.split(" ")``.

    Leading and inner empty pieces are kept and trailing ones dropped; the empty
    text gives one empty word, an all-space text none, and null none.
    """
    t = _col(text)
    trimmed = F.rtrim(t)  # trims U+0020 only
    return (
        F.when(t.isNull(), F.array().cast("array<string>"))
        .when(t == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def is_hashtag(word: Column | str) -> Column:
    """A hashtag is any word starting with '#', kept exactly as written."""
    return _col(word).startswith("#")


def strip_first_char(word: Column | str) -> Column:
    """Drop exactly the first character: '##a#b' -> '#a#b'."""
    return F.substr(_col(word), F.lit(2))


def strip_all_hashes(text: Column | str) -> Column:
    """Remove every '#': '##a#b' -> 'ab'."""
    return F.replace(_col(text), F.lit("#"), F.lit(""))


def sentence_array(text: Column | str) -> Column:
    """Ordered sentences of a text; null, empty or punctuation-only text gives []."""
    t = F.coalesce(_col(text), F.lit(""))
    raw = F.regexp_extract_all(t, F.lit(SENTENCE_PATTERN), 0)
    return F.transform(raw, lambda s: F.regexp_replace(s, TRAILING_SPACE_PATTERN, ""))


def utf16_length(s: Column | str) -> Column:
    """Length in UTF-16 code units (an emoji outside the BMP counts 2)."""
    return (F.octet_length(F.encode(_col(s), "UTF-16BE")) / 2).cast("int")


def token_array(sentence: Column | str) -> Column:
    """Ordered scoring tokens of a sentence: letters and digits of the lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(sentence)), F.lit(TOKEN_PATTERN), 0)


def tag_key(hashtag: Column | str) -> Column:
    """Grouping key of a hashtag: lower-cased, leading '#'s and trailing punctuation removed.

    '#Spark', '#spark,' and '##SPARK' share the key 'spark'; '#' and '#!' give ''.
    """
    k = F.regexp_replace(F.lower(_col(hashtag)), TAG_LEADING_PATTERN, "")
    return F.regexp_replace(k, TAG_TRAILING_PATTERN, "")


def term_tokens(text: Column | str) -> Column:
    """Tracked-term tokens: successive longest matches of ``#?[letters digits _]+`` in lower case."""
    t = F.coalesce(_col(text), F.lit(""))
    return F.regexp_extract_all(F.lower(t), F.lit(TERM_PATTERN), 0)


def normalize_term(term: Column | str) -> Column:
    """A tracked term as matched: trimmed, lower-cased; null unless it is exactly one term token."""
    t = F.lower(F.trim(_col(term)))
    return F.when(t.rlike(r"\A" + TERM_PATTERN + r"\z"), t)


def normalize_text(text: Column | str) -> Column:
    """Text trimmed, inner white-space runs (incl. no-break space) made one space, lower-cased."""
    folded = F.regexp_replace(_col(text), FOLD_SPACE_PATTERN, " ")
    return F.lower(F.trim(folded))

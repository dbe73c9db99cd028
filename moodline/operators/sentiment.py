"""Word-weight sentiment scoring as a Spark plan.

A text is split into sentences, each sentence into lower-case tokens; tokens
are looked up in the word-weight table with an equi-join (Spark broadcasts the
table while it is small) and summed per sentence.
The text takes the class of its longest sentence (UTF-16 units, first on
ties).  All groupings are keyed by the caller's id columns first, so an input
already hash-partitioned on them (for example after de-duplicating posts by
``post_id``) is scored without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.labels import class_name, class_of_score, sentiment_label
from moodline.functions.text import TOKEN_PATTERN, sentence_array, token_array, utf16_length


def scoring_words(word_weights: DataFrame) -> DataFrame:
    """Entries of a word-weight table that a token can equal (no space, hyphen or punctuation)."""
    return word_weights.select("word", "weight").where(
        F.col("word").rlike(r"\A" + TOKEN_PATTERN + r"\z") & F.col("weight").isNotNull()
    )


def split_sentences(df: DataFrame, id_cols: Sequence[str], text_col: str = "text") -> DataFrame:
    """One row per sentence: ids, sentence_idx (from 0), sentence, utf16_length.

    Texts without a sentence (null, empty, blank, punctuation only) give no rows.
    """
    s = df.select(*id_cols, F.posexplode(sentence_array(text_col)).alias("sentence_idx", "sentence"))
    return s.withColumn("utf16_length", utf16_length("sentence"))


def tokenize_sentences(sentences: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """One row per token: ids, sentence_idx, token_idx (from 0), token."""
    return sentences.select(
        *id_cols, "sentence_idx", F.posexplode(token_array("sentence")).alias("token_idx", "token")
    )


def score_sentences(sentences: DataFrame, id_cols: Sequence[str], word_weights: DataFrame) -> DataFrame:
    """Per sentence: the summed weight of its tokens and the resulting class.

    Output: ids, sentence_idx, utf16_length, score, sentiment_class.  Sentences
    without a known word score 0 (class 2).
    """
    keys = [*id_cols, "sentence_idx", "utf16_length"]
    tokens = sentences.select(*keys, F.explode_outer(token_array("sentence")).alias("token"))
    words = scoring_words(word_weights)
    joined = tokens.join(words, tokens["token"] == words["word"], "left")
    scored = joined.groupBy(*keys).agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("int").alias("score"))
    return scored.withColumn("sentiment_class", class_of_score(F.col("score")))


#: Bit layout of the packed sentence order: length (31 bits) | reversed index (29 bits) | class (3 bits).
_IDX_BITS = 29
_CLASS_BITS = 3


def _packed_order(length: F.Column, idx: F.Column, cls: F.Column) -> F.Column:
    """One long whose maximum is the longest sentence, then the smallest index; the class rides in the low bits.

    ``max`` of a long runs as a hash aggregate with a map-side partial step,
    unlike ``max_by`` with a struct ordering, which needs a sort.
    """
    rev_idx = F.lit((1 << _IDX_BITS) - 1) - idx.cast("long")
    return (
        F.shiftleft(length.cast("long"), _IDX_BITS + _CLASS_BITS)
        + F.shiftleft(rev_idx, _CLASS_BITS)
        + cls.cast("long")
    )


def longest_sentence_class(scored: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """A text's class is that of its longest sentence (UTF-16 units); the first wins ties.

    Rows with a null class (no sentence) are ignored; a text without any gets null.
    """
    packed = _packed_order(F.col("utf16_length"), F.col("sentence_idx"), F.col("sentiment_class"))
    best = F.max(F.when(F.col("sentiment_class").isNotNull(), packed))
    doc = scored.groupBy(*id_cols).agg(best.alias("_best"))
    cls = F.col("_best").bitwiseAND(F.lit((1 << _CLASS_BITS) - 1)).cast("int")
    return doc.select(*id_cols, cls.alias("sentiment_class"))


def lexicon_features(df: DataFrame, id_cols: Sequence[str], text_col: str, word_weights: DataFrame) -> DataFrame:
    """Score and class of every row's longest sentence: ids, lex_score, lex_class (0, 0 without sentences)."""
    ids = list(id_cols)
    s = df.select(*ids, F.posexplode_outer(sentence_array(text_col)).alias("sentence_idx", "sentence"))
    s = s.withColumn("utf16_length", utf16_length("sentence"))
    scored = score_sentences(s, ids, word_weights)
    has = F.col("sentence_idx").isNotNull()
    order = F.struct(F.col("utf16_length"), (-F.col("sentence_idx")).alias("neg_idx"))
    doc = scored.groupBy(*ids).agg(
        F.max_by(F.when(has, F.col("score")), order).alias("lex_score"),
        F.max_by(F.when(has, F.col("sentiment_class")), order).alias("lex_class"),
    )
    return doc.select(
        *ids,
        F.coalesce("lex_score", F.lit(0)).cast("double").alias("lex_score"),
        F.coalesce("lex_class", F.lit(0)).cast("double").alias("lex_class"),
    )


def score_texts(
    df: DataFrame,
    id_cols: Sequence[str],
    text_col: str,
    word_weights: DataFrame,
) -> DataFrame:
    """Class and label of every row's text: ids, sentiment_class, sentiment.

    Rows without a sentence get class 0.  ``df`` must be unique on ``id_cols``.
    The plan is sentences -> tokens -> lookup join -> two aggregations, all keyed
    on ``id_cols``; rows are kept by an outer explode, so no join back is needed.
    """
    ids = list(id_cols)
    s = df.select(*ids, F.posexplode_outer(sentence_array(text_col)).alias("sentence_idx", "sentence"))
    s = s.withColumn("utf16_length", utf16_length("sentence"))
    scored = score_sentences(s, ids, word_weights)
    scored = scored.withColumn(
        "sentiment_class", F.when(F.col("sentence_idx").isNotNull(), F.col("sentiment_class"))
    )
    doc = longest_sentence_class(scored, ids)
    cls = F.coalesce(F.col("sentiment_class"), F.lit(0))
    return doc.select(*ids, cls.alias("sentiment_class"), sentiment_label(cls).alias("sentiment"))


def sentence_report(scored: DataFrame, sentences: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Each sentence with its five-way class name."""
    keys = [*id_cols, "sentence_idx"]
    return sentences.select(*keys, "sentence").join(scored.select(*keys, "sentiment_class"), keys).select(
        *keys, "sentence", class_name(F.col("sentiment_class")).alias("class_name")
    )

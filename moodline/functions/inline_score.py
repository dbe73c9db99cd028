"""In-row word-weight scoring for streaming plans.

Streaming aggregations cannot follow the explode -> join -> group-by scorer
(that would be a second stateful step), so streams score each text inside its
row: sentences and tokens are arrays, weights come from constant maps built
from the word-weight table, and the longest sentence is picked with
``array_max``.  The rules are those of the batch scorer.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.labels import class_of_score
from moodline.functions.text import sentence_array, token_array, utf16_length

#: Words that share one small map; a lookup searches one such map only.
WORDS_PER_MAP = 4


def weight_maps(word_weights: DataFrame) -> Column:
    """The scoring words as a constant array of small maps, each word in the map that its hash names.

    Every row needs the whole list, so it is read once and becomes part of the
    plan, like a broadcast word list.
    """
    from moodline.operators.sentiment import scoring_words

    words = [(row["word"], row["weight"]) for row in scoring_words(word_weights).collect()]
    spark = word_weights.sparkSession
    size = len(words) // WORDS_PER_MAP + 1
    maps: list[dict[str, int]] = [{} for _ in range(size)]
    if words:
        placed = spark.createDataFrame(words, "word string, weight int").withColumn("place", _place(F.col("word"), size))
        for row in placed.collect():
            maps[row["place"]][row["word"]] = row["weight"]
    return F.from_json(F.lit(json.dumps(maps)), "array<map<string,int>>")


def _place(word: Column, size: int | Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(size) if isinstance(size, int) else size).cast("int")


def inline_class(text: Column, weights: Column) -> Column:
    """Class of a text under the word-weight rules, computed within the row (0 without sentences)."""

    def weight(token: Column) -> Column:
        return F.coalesce(F.try_element_at(weights[_place(token, F.size(weights))], token), F.lit(0))

    def sentence_score(s: Column) -> Column:
        return F.aggregate(token_array(s), F.lit(0), lambda total, token: total + weight(token))

    scored = F.transform(
        sentence_array(text),
        lambda s, i: F.struct(
            utf16_length(s).alias("len"), (-i).alias("neg_idx"), class_of_score(sentence_score(s)).alias("cls")
        ),
    )
    return F.coalesce(F.array_max(scored)["cls"], F.lit(0))

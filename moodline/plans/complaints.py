"""What negative posts are about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.text import sentence_array, token_array
from moodline.functions.time import utc_day
from moodline.operators.ranking import top_k_per_group
from moodline.plans.posts import load_posts, load_word_weights, scored_posts
from moodline.plans.scoring_sql import SCORED_POSTS_CTES, SENTENCES_TOKENS_CTES
from moodline.session import cut_lineage


def association(a: Column, b: Column, n: Column, m: Column) -> Column:
    """Log-likelihood ratio of a word in ``a`` of ``n`` posts of one kind and in ``b`` of ``m`` others."""

    def part(seen: Column, with_word: Column, posts: Column) -> Column:
        expected = with_word.cast("double") * posts / (n + m)
        return F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)

    without = n + m - a - b
    return F.lit(2.0) * (part(a, a + b, n) + part(b, a + b, m) + part(n - a, without, n) + part(m - b, without, m))


def complaint_drivers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per UTC day, the ``k`` words that set negative posts apart from all others.

    Words of the word list are left out: they make a post negative, but don't
    say why.  A word counts once a post.  Output: day, rank (from 1), token,
    negative_posts and other_posts with the word, and strength, the
    log-likelihood ratio; ties go by token.

    Posts are scored and counted in one pass: each also counts under a null word,
    whose counts are the day's totals.
    """
    tokens = F.array_distinct(F.flatten(F.transform(sentence_array("text"), token_array)))
    worded = load_posts(spark, data_dir, "text").select("post_id", tokens.alias("tokens")).where(F.size("tokens") > 0)
    scored = scored_posts(spark, data_dir, ("created_at",)).join(worded, "post_id")
    each = scored.select(
        utc_day("created_at").alias("day"),
        (F.col("sentiment_class") <= 1).alias("negative"),
        F.explode(F.concat("tokens", F.array(F.lit(None).cast("string")))).alias("token"),
    )
    counts = each.groupBy("day", "token").agg(F.count_if("negative").alias("a"), F.count_if(~F.col("negative")).alias("b"))
    counts = cut_lineage(counts)
    days = counts.where("token IS NULL").select("day", F.col("a").alias("n"), F.col("b").alias("m"))
    listed = load_word_weights(spark, data_dir).select(F.col("word").alias("token"))
    words = counts.where("token IS NOT NULL").join(listed, "token", "left_anti").join(days, "day")
    # Decimals: with many posts a day, the products pass 64 bits.
    words = words.where(F.col("a").cast("decimal(19,0)") * F.col("m") > F.col("b").cast("decimal(19,0)") * F.col("n"))
    strong = words.withColumn("strength", association(*[F.col(c) for c in "abnm"]))
    top = top_k_per_group(strong, ["day"], [F.desc("strength"), F.asc("token")], k, ["token"])
    return top.select("day", "rank", "token", F.col("a").alias("negative_posts"), F.col("b").alias("other_posts"), "strength")


#: DuckDB SQL computing complaint_drivers with 20 words a day.
COMPLAINT_DRIVERS_SQL = f"""WITH {SCORED_POSTS_CTES},
{SENTENCES_TOKENS_CTES},
worded AS (SELECT DISTINCT post_id, token FROM tokens),
moods AS (SELECT post_id, created_at::DATE AS day, cls <= 1 AS negative FROM scored WHERE post_id IN (SELECT post_id FROM worded)),
days AS (SELECT day, count(*) FILTER (negative) AS n, count(*) FILTER (NOT negative) AS m FROM moods GROUP BY day),
counts AS (
  SELECT day, token, count(*) FILTER (negative) AS a, count(*) FILTER (NOT negative) AS b
  FROM moods JOIN worded USING (post_id) WHERE token NOT IN (SELECT word FROM word_weights) GROUP BY day, token
),
cells AS (
  SELECT day, token, a, b, unnest([a, b, n - a, m - b]) AS seen,
         unnest([(a + b) * n, (a + b) * m, (n + m - a - b) * n, (n + m - a - b) * m]) / (n + m) AS expected
  FROM counts JOIN days USING (day) WHERE a * m > b * n
),
strengths AS (
  SELECT day, token, a, b, 2 * sum(CASE WHEN seen = 0 THEN 0 ELSE seen * ln(seen / expected) END) AS strength
  FROM cells GROUP BY day, token, a, b
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY strength DESC, token))::INTEGER AS rank, token,
       a AS negative_posts, b AS other_posts, strength
FROM strengths QUALIFY rank <= 20"""

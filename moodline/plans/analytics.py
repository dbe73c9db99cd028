"""Aggregate reports over scored posts, hashtags, tokens and terms."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.operators import capture as C
from moodline.operators import posts as P
from moodline.operators import sentiment as S
from moodline.operators.ranking import top_k, top_k_per_group
from moodline.plans.messages import label_counts
from moodline.plans.posts import load_posts, load_word_weights, scored_posts
from moodline.session import cut_lineage
from moodline.functions.text import normalize_text, utf16_length
from moodline.functions.time import utc_day, utc_hour
from moodline.plans.scoring_sql import (
    DISTINCT_POSTS_CTE,
    SCORED_POSTS_CTES,
    SENTENCES_TOKENS_CTES,
    TAG_ROWS_CTES,
    TERM_HITS_CTES,
    WORDS_CTE,
)
from moodline.sources import read_table


def _is_negative(cls: F.Column) -> F.Column:
    return cls.isin(0, 1)


def _is_positive(cls: F.Column) -> F.Column:
    return cls.isin(3, 4)


# --- post sentiment reports ----------------------------------------------------------


def hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of created_at: posts, class_0..class_4 counts and the mean class."""
    scored = scored_posts(spark, data_dir, ("created_at",))
    cls = F.col("sentiment_class")
    hour = utc_hour("created_at").alias("hour")
    return scored.groupBy(hour).agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.count_if(cls == k).alias(f"class_{k}") for k in range(5)],
        F.avg(cls.cast("double")).alias("mean_class"),
    )


def lang_sentiment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language code (null its own row): posts per label."""
    return label_counts(scored_posts(spark, data_dir, ("lang",)), ["lang"], "posts")


def user_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: posts, mean class, negative and positive posts, first and last post time."""
    scored = scored_posts(spark, data_dir, ("user_id", "created_at"))
    cls = F.col("sentiment_class")
    return scored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg(cls.cast("double")).alias("mean_class"),
        F.count_if(_is_negative(cls)).alias("negative_posts"),
        F.count_if(_is_positive(cls)).alias("positive_posts"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def top_negative_users(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` accounts with most posts of class 0 or 1 (ties by user_id): rank, user_id, negative_posts, posts."""
    scored = scored_posts(spark, data_dir, ("user_id",))
    per_user = scored.groupBy("user_id").agg(
        F.count_if(_is_negative(F.col("sentiment_class"))).alias("negative_posts"),
        F.count(F.lit(1)).alias("posts"),
    ).where(F.col("negative_posts") > 0)
    ranked = top_k(per_user, [F.col("negative_posts").desc(), F.col("user_id").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "user_id", "negative_posts", "posts")


def reply_sentiment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How reply classes relate to the class of the post they answer: parent_class, reply_class, pairs.

    One pass over the scored posts: every post is emitted once as a possible
    parent (keyed by its id) and once as a reply (keyed by the id it answers);
    a single aggregation per key then yields the parent's class and its
    replies' class counts.  A viral post with millions of replies reaches the
    final step as a few partial counts, and the posts are scored only once.
    """
    scored = scored_posts(spark, data_dir, ("reply_to_post_id",))
    cls = F.col("sentiment_class")
    null = F.lit(None).cast("int")
    roles = F.array(
        F.struct(F.col("post_id").alias("key"), cls.alias("parent_class"), null.alias("reply_class")),
        F.struct(F.col("reply_to_post_id").alias("key"), null.alias("parent_class"), cls.alias("reply_class")),
    )
    rows = scored.select(F.explode(roles).alias("r")).select("r.*").where(F.col("key").isNotNull())
    per_key = rows.groupBy("key").agg(
        F.max("parent_class").alias("parent_class"),
        *[F.count_if(F.col("reply_class") == k).alias(f"r{k}") for k in range(5)],
    ).where(F.col("parent_class").isNotNull())
    pairs = per_key.select(
        "parent_class",
        F.explode(F.array(*[F.struct(F.lit(k).alias("reply_class"), F.col(f"r{k}").alias("n")) for k in range(5)])).alias("x"),
    ).where(F.col("x.n") > 0)
    return pairs.groupBy("parent_class", F.col("x.reply_class").alias("reply_class")).agg(F.sum("x.n").alias("pairs"))


# --- token reports ---------------------------------------------------------------------


def _tokens(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (), spread: int | None = None) -> DataFrame:
    sentences = S.split_sentences(load_posts(spark, data_dir, *keep, "text", spread=spread), ["post_id", *keep])
    return S.tokenize_sentences(sentences, ["post_id", *keep])


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: token occurrences, those the word list knows, and their share."""
    tokens = _tokens(spark, data_dir, ("lang",))
    words = S.scoring_words(load_word_weights(spark, data_dir)).select("word")
    known = tokens.join(words.withColumn("known", F.lit(1)), tokens["token"] == words["word"], "left")
    per_lang = known.groupBy("lang").agg(
        F.count(F.lit(1)).alias("tokens"), F.count("known").alias("matched")
    )
    return per_lang.withColumn("share", F.col("matched") / F.col("tokens"))


def unknown_token_frequency(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens missing from the word list: rank, token, occurrences, posts."""
    # A task holds every pair of a token and a post of its partition, so partitions must stay small.
    tokens = _tokens(spark, data_dir, spread=16)
    words = S.scoring_words(load_word_weights(spark, data_dir)).select(F.col("word").alias("token"))
    unknown = tokens.join(words, "token", "left_anti")
    # Per (token, post) first: collapses repeats inside a post before the per-token shuffle.
    per_post = unknown.groupBy("token", "post_id").agg(F.count(F.lit(1)).alias("n"))
    per_token = per_post.groupBy("token").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("posts"))
    ranked = top_k(per_token, [F.col("occurrences").desc(), F.col("token").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "token", "occurrences", "posts")


def repeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized texts shared by at least two posts: text, posts, users, first_post_id."""
    posts = load_posts(spark, data_dir, "user_id", "text")
    norm = posts.select("post_id", "user_id", normalize_text("text").alias("text")).where(
        F.col("text").isNotNull() & (F.col("text") != "")
    )
    per_text = norm.groupBy("text").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("user_id").alias("users"),
        F.min("post_id").alias("first_post_id"),
    )
    return per_text.where(F.col("posts") >= 2)


def text_length_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per language: posts with text and approximate p50/p90/p99 of UTF-16 length.

    ``percentile_approx`` keeps a mergeable quantile sketch per group (relative
    rank error 1/accuracy), so a huge language never gathers in one task.
    """
    posts = load_posts(spark, data_dir, "lang", "text").where(F.col("text").isNotNull())
    length = utf16_length("text")
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    per_lang = posts.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"), q.alias("q"))
    return per_lang.select(
        "lang", "posts", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def daily_active_users_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact distinct posts and a HyperLogLog++ estimate of distinct users."""
    posts = load_posts(spark, data_dir, "user_id", "created_at")
    day = utc_day("created_at").alias("day")
    return posts.groupBy(day).agg(
        F.count(F.lit(1)).alias("posts"), F.approx_count_distinct("user_id", rsd).alias("users_approx")
    )


# --- hashtag reports ---------------------------------------------------------------------


def _tag_sentiments(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    from moodline.functions.text import tag_key

    tags = P.hashtag_sentiments(load_posts(spark, data_dir, *keep, "text"), load_word_weights(spark, data_dir), keep)
    tags = tags.withColumn("tag", tag_key("tweet"))
    return tags.where(F.col("tag") != "")


def hashtag_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag key: occurrences, distinct posts and occurrences per label."""
    tags = _tag_sentiments(spark, data_dir)
    lab = F.col("sentiment")
    # Per (tag, post) first, then per tag: a hot tag reaches the final step as partial counts.
    per_post = tags.groupBy("tag", "post_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(lab == "negative").alias("neg"),
        F.count_if(lab == "neutral").alias("neu"),
        F.count_if(lab == "positive").alias("pos"),
    )
    per_tag = per_post.groupBy("tag").agg(
        F.sum("n").alias("occurrences"),
        F.count(F.lit(1)).alias("posts"),
        F.sum("neg").alias("negative"),
        F.sum("neu").alias("neutral"),
        F.sum("pos").alias("positive"),
    )
    return per_tag.withColumn(
        "unknown", F.col("occurrences") - F.col("negative") - F.col("neutral") - F.col("positive")
    )


def top_positive_hashtags_window(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most positive tags per UTC hour: window_start, rank, tag, positive, negative, score."""
    tags = _tag_sentiments(spark, data_dir, ("created_at",))
    lab = F.col("sentiment")
    per = tags.groupBy(F.window("created_at", "1 hour").start.alias("window_start"), "tag").agg(
        F.count_if(lab == "positive").alias("positive"), F.count_if(lab == "negative").alias("negative")
    )
    per = per.withColumn("score", F.col("positive") - F.col("negative"))
    ranked = top_k_per_group(
        per, ["window_start"], [F.col("score").desc(), F.col("tag").asc()], k, salt_cols=["tag"]
    )
    return ranked.select("window_start", F.col("rank").cast("int"), "tag", "positive", "negative", "score")


def hashtag_daily_sentiment_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and tag: occurrences, positive share, and its change from the previous day.

    The previous day is found with a range window over each tag's days; a tag
    has at most one row per day, so its window partition stays small however
    often the tag is used.
    """
    tags = _tag_sentiments(spark, data_dir, ("created_at",))
    per = tags.groupBy(utc_day("created_at").alias("day"), "tag").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_if(F.col("sentiment") == "positive").alias("positive"),
    )
    per = per.withColumn("positive_share", F.col("positive") / F.col("occurrences"))
    day_no = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    prev_day = Window.partitionBy("tag").orderBy(day_no).rangeBetween(-1, -1)
    prev = F.first("positive_share").over(prev_day)
    return per.select("day", "tag", "occurrences", "positive_share", (F.col("positive_share") - prev).alias("change"))


def _post_tags(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (post, tag key) pairs."""
    return P.tag_occurrences(load_posts(spark, data_dir, *keep, "text"), keep).select("post_id", *keep, "tag").distinct()


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs of different tag keys used together: tag_a, tag_b, posts.

    Pairs are generated inside each post only, one tag at a time, then counted
    with a partial aggregation.
    """
    per_post = _post_tags(spark, data_dir).groupBy("post_id").agg(F.collect_set("tag").alias("tags"))
    first = per_post.select("tags", F.explode("tags").alias("tag_a"))
    pairs = first.select("tag_a", F.explode(F.filter("tags", lambda tag: tag > F.col("tag_a"))).alias("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))


def distinct_users_per_tag_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag key: its distinct authors.

    The counts are exact: most tags have few authors, so distinct pairs of tag
    and author take less room than a sketch for every tag in every task.
    """
    pairs = P.tag_occurrences(load_posts(spark, data_dir, "user_id", "text"), ("user_id",)).select("tag", "user_id").distinct()
    return pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("users_approx"))


def heavy_hitter_tags_approx(spark: SparkSession, data_dir: str, s: float = 0.001) -> DataFrame:
    """Tag keys with at least ``s`` of all occurrences, with their counts.

    The counts are exact: a partial aggregation collapses each tag per map
    task, so even the hottest tag reaches the final step as a few partial
    counts, and the threshold is applied against the exact total.
    """
    tags = P.tag_occurrences(load_posts(spark, data_dir, "text"))
    per_tag = cut_lineage(tags.groupBy("tag").agg(F.count(F.lit(1)).alias("est_count")))
    total = per_tag.agg(F.coalesce(F.sum("est_count"), F.lit(0))).first()[0]
    return per_tag.where(F.col("est_count") >= F.lit(float(s) * total)).select("tag", "est_count")


def hashtag_opinion(spark: SparkSession, data_dir: str) -> DataFrame:
    """What people think about each tag: the mean over its authors of each author's mean post class.

    Every author has one voice, however often they post.  Output: tag, posts,
    authors, opinion (0 to 4).
    """
    posts = load_posts(spark, data_dir, "user_id", "text")
    classes = S.score_texts(posts, ["post_id"], "text", load_word_weights(spark, data_dir))
    tags = P.tag_occurrences(posts, ("user_id",)).select("post_id", "user_id", "tag").distinct()
    voices = tags.join(classes, "post_id").groupBy("tag", "user_id").agg(
        F.count(F.lit(1)).alias("posts"), F.avg(F.col("sentiment_class").cast("double")).alias("voice")
    )
    return voices.groupBy("tag").agg(
        F.sum("posts").alias("posts"), F.count(F.lit(1)).alias("authors"), F.avg("voice").alias("opinion")
    )


# --- tracked terms ---------------------------------------------------------------------


def tracked_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized active term: matching posts, their authors, first and last post time."""
    posts = load_posts(spark, data_dir, "user_id", "created_at", "text")
    terms = C.active_terms(read_table(spark, data_dir, "tracked_terms"))
    hits = C.post_term_hits(posts, terms, ("user_id", "created_at"))
    per_term = hits.groupBy("term").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("user_id").alias("users"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    out = terms.join(per_term, "term", "left")
    return out.select(
        "term",
        F.coalesce("posts", F.lit(0)).alias("posts"),
        F.coalesce("users", F.lit(0)).alias("users"),
        "first_at",
        "last_at",
    )


def term_sentiment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized active term: matching posts and how their sentiment labels split.

    Output: term, posts, negative, neutral, positive, unknown.  Terms without a
    matching post are left out.
    """
    posts = load_posts(spark, data_dir, "text")
    labels = S.score_texts(posts, ["post_id"], "text", load_word_weights(spark, data_dir))
    terms = C.active_terms(read_table(spark, data_dir, "tracked_terms"))
    # Both sides come from the same post de-duplication, so the join needs no shuffle.
    hits = C.post_term_hits(posts, terms).join(labels.select("post_id", "sentiment"), "post_id")
    return label_counts(hits, ["term"], "posts")


def tracked_term_surges(spark: SparkSession, data_dir: str, factor: float = 3, minimum: int = 3) -> DataFrame:
    """Hours in which a term draws far more negative posts than in the day before.

    An hour counts with at least ``minimum`` (1 or more) negative posts and
    ``factor`` times the mean of the 24 hours before it.  The first day of the
    posts has no day before it and gives no rows.  Output: hour, term, negative,
    baseline.
    """
    posts = load_posts(spark, data_dir, "created_at", "text")
    classes = S.score_texts(posts, ["post_id"], "text", load_word_weights(spark, data_dir))
    terms = C.active_terms(read_table(spark, data_dir, "tracked_terms"))
    hits = C.post_term_hits(posts, terms, ("created_at",)).join(classes.where("sentiment_class <= 1"), "post_id")
    hourly = hits.groupBy("term", utc_hour("created_at").alias("hour")).agg(F.count(F.lit(1)).alias("negative"))
    # A term has one row an hour, so its window stays small however often it is used.
    number = F.floor(F.unix_seconds("hour") / 3600)
    start = read_table(spark, data_dir, "feed_posts").agg(F.floor(F.unix_seconds(F.min("created_at")) / 3600)).first()[0]
    day_before = Window.partitionBy("term").orderBy(number).rangeBetween(-24, -1)
    before = hourly.withColumn("before", F.coalesce(F.sum("negative").over(day_before), F.lit(0)))
    surges = before.where(
        (F.col("negative") >= minimum)
        & (F.col("negative") * 24 >= F.lit(Decimal(str(factor))) * F.col("before"))
        & (number >= F.lit(start) + 24)
    )
    return surges.select("hour", "term", "negative", (F.col("before") / 24).alias("baseline"))


#: DuckDB SQL computing hourly_sentiment.
HOURLY_SENTIMENT_SQL = "WITH " + SCORED_POSTS_CTES + """
SELECT date_trunc('hour', created_at) AS hour, count(*) AS posts,
       count(*) FILTER (WHERE cls = 0) AS class_0, count(*) FILTER (WHERE cls = 1) AS class_1,
       count(*) FILTER (WHERE cls = 2) AS class_2, count(*) FILTER (WHERE cls = 3) AS class_3,
       count(*) FILTER (WHERE cls = 4) AS class_4, avg(cls) AS mean_class
FROM scored GROUP BY 1"""

#: DuckDB SQL computing lang_sentiment_mix.
LANG_SENTIMENT_MIX_SQL = "WITH " + SCORED_POSTS_CTES + """
SELECT lang, count(*) AS posts, count(*) FILTER (WHERE cls = 1) AS negative,
       count(*) FILTER (WHERE cls = 2) AS neutral, count(*) FILTER (WHERE cls = 3) AS positive,
       count(*) FILTER (WHERE cls NOT IN (1, 2, 3)) AS unknown
FROM scored GROUP BY lang"""

#: DuckDB SQL computing user_sentiment_summary.
USER_SENTIMENT_SUMMARY_SQL = "WITH " + SCORED_POSTS_CTES + """
SELECT user_id, count(*) AS posts, avg(cls) AS mean_class,
       count(*) FILTER (WHERE cls IN (0, 1)) AS negative_posts, count(*) FILTER (WHERE cls IN (3, 4)) AS positive_posts,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM scored GROUP BY user_id"""

#: DuckDB SQL computing top_negative_users with k = 20.
TOP_NEGATIVE_USERS_SQL = "WITH " + SCORED_POSTS_CTES + """,
per_user AS (
  SELECT user_id, count(*) FILTER (WHERE cls IN (0, 1)) AS negative_posts, count(*) AS posts
  FROM scored GROUP BY user_id
)
SELECT (row_number() OVER (ORDER BY negative_posts DESC, user_id))::INTEGER AS rank, user_id, negative_posts, posts
FROM per_user WHERE negative_posts > 0
ORDER BY negative_posts DESC, user_id LIMIT 20"""

#: DuckDB SQL computing reply_sentiment_pairs.
REPLY_SENTIMENT_PAIRS_SQL = "WITH " + SCORED_POSTS_CTES + """
SELECT p.cls AS parent_class, r.cls AS reply_class, count(*) AS pairs
FROM scored r JOIN scored p ON r.reply_to_post_id = p.post_id
GROUP BY 1, 2"""

_TAGS = f"WITH {DISTINCT_POSTS_CTE},\n{WORDS_CTE},\n{TAG_ROWS_CTES}"

#: DuckDB SQL computing hashtag_sentiment_counts.
HASHTAG_SENTIMENT_COUNTS_SQL = _TAGS + """
SELECT tag, count(*) AS occurrences, count(DISTINCT post_id) AS posts,
       count(*) FILTER (WHERE label = 'negative') AS negative, count(*) FILTER (WHERE label = 'neutral') AS neutral,
       count(*) FILTER (WHERE label = 'positive') AS positive, count(*) FILTER (WHERE label = 'UNKNOWN_SENTIMENT') AS unknown
FROM tag_rows WHERE tag <> '' GROUP BY tag"""

#: DuckDB SQL computing top_positive_hashtags_window with k = 10.
TOP_POSITIVE_HASHTAGS_WINDOW_SQL = _TAGS + """,
per AS (
  SELECT date_trunc('hour', p.created_at) AS window_start, r.tag,
         count(*) FILTER (WHERE r.label = 'positive') AS positive, count(*) FILTER (WHERE r.label = 'negative') AS negative
  FROM tag_rows r JOIN posts p USING (post_id) WHERE r.tag <> '' GROUP BY 1, 2
),
ranked AS (
  SELECT *, positive - negative AS score,
         row_number() OVER (PARTITION BY window_start ORDER BY positive - negative DESC, tag) AS rank
  FROM per
)
SELECT window_start, rank::INTEGER AS rank, tag, positive, negative, score FROM ranked WHERE rank <= 10"""

#: DuckDB SQL computing hashtag_daily_sentiment_change.
HASHTAG_DAILY_SENTIMENT_CHANGE_SQL = _TAGS + """,
per AS (
  SELECT CAST(p.created_at AS DATE) AS day, r.tag, count(*) AS occurrences,
         count(*) FILTER (WHERE r.label = 'positive') / count(*) AS positive_share
  FROM tag_rows r JOIN posts p USING (post_id) WHERE r.tag <> '' GROUP BY 1, 2
)
SELECT a.day, a.tag, a.occurrences, a.positive_share, a.positive_share - b.positive_share AS change
FROM per a LEFT JOIN per b ON b.tag = a.tag AND b.day = a.day - 1"""

#: DuckDB SQL computing hashtag_cooccurrence.
HASHTAG_COOCCURRENCE_SQL = _TAGS + """,
post_tags AS (SELECT DISTINCT post_id, tag FROM tag_rows WHERE tag <> '')
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM post_tags a JOIN post_tags b ON a.post_id = b.post_id AND a.tag < b.tag
GROUP BY 1, 2"""

#: DuckDB SQL computing tracked_term_hits.
TRACKED_TERM_HITS_SQL = f"""WITH {DISTINCT_POSTS_CTE},
{TERM_HITS_CTES}
SELECT t.term, count(h.post_id) AS posts, count(DISTINCT p.user_id) AS users,
       min(p.created_at) AS first_at, max(p.created_at) AS last_at
FROM terms t LEFT JOIN term_hits h USING (term) LEFT JOIN posts p USING (post_id)
GROUP BY t.term"""

#: DuckDB SQL computing tracked_term_surges with factor 3 and minimum 3.
TRACKED_TERM_SURGES_SQL = "WITH " + SCORED_POSTS_CTES + ",\n" + TERM_HITS_CTES + """,
hourly AS (
  SELECT h.term, date_trunc('hour', s.created_at) AS hour, count(*) AS negative
  FROM term_hits h JOIN scored s USING (post_id) WHERE s.cls <= 1 GROUP BY 1, 2
), before AS (
  SELECT a.hour, a.term, a.negative, coalesce(sum(b.negative), 0) AS day_before
  FROM hourly a LEFT JOIN hourly b
    ON b.term = a.term AND b.hour < a.hour AND b.hour >= a.hour - INTERVAL 24 HOUR
  GROUP BY ALL
)
SELECT hour, term, negative, day_before / 24 AS baseline FROM before
WHERE negative >= 3 AND negative * 24 >= 3 * day_before
  AND hour >= (SELECT date_trunc('hour', min(created_at)) + INTERVAL 24 HOUR FROM feed_posts)"""

#: DuckDB SQL computing hashtag_opinion.
HASHTAG_OPINION_SQL = "WITH " + SCORED_POSTS_CTES + f""",
{WORDS_CTE},
{TAG_ROWS_CTES},
voices AS (
  SELECT t.tag, s.user_id, count(*) AS posts, avg(s.cls) AS voice
  FROM (SELECT DISTINCT post_id, tag FROM tag_rows WHERE tag <> '') t JOIN scored s USING (post_id) GROUP BY 1, 2
)
SELECT tag, sum(posts)::BIGINT AS posts, count(*) AS authors, avg(voice) AS opinion FROM voices GROUP BY tag"""

#: DuckDB SQL computing term_sentiment_mix.
TERM_SENTIMENT_MIX_SQL = (
    "WITH "
    + SCORED_POSTS_CTES
    + ",\n"
    + TERM_HITS_CTES
    + f"""
SELECT h.term, count(*) AS posts,
       count(*) FILTER (WHERE s.cls = 1) AS negative, count(*) FILTER (WHERE s.cls = 2) AS neutral,
       count(*) FILTER (WHERE s.cls = 3) AS positive, count(*) FILTER (WHERE s.cls NOT IN (1, 2, 3)) AS unknown
FROM term_hits h JOIN scored s USING (post_id)
GROUP BY h.term"""
)

_TOKENS = f"WITH {DISTINCT_POSTS_CTE},\n{SENTENCES_TOKENS_CTES}"

#: DuckDB SQL computing lexicon_coverage.
LEXICON_COVERAGE_SQL = _TOKENS + """
SELECT p.lang, count(*) AS tokens, count(w.word) AS matched, count(w.word) / count(*) AS share
FROM tokens t JOIN posts p USING (post_id) LEFT JOIN word_weights w ON w.word = t.token
GROUP BY p.lang"""

#: DuckDB SQL computing unknown_token_frequency with k = 100.
UNKNOWN_TOKEN_FREQUENCY_SQL = _TOKENS + """,
per AS (
  SELECT t.token, count(*) AS occurrences, count(DISTINCT t.post_id) AS posts
  FROM tokens t LEFT JOIN word_weights w ON w.word = t.token
  WHERE w.word IS NULL GROUP BY t.token
)
SELECT (row_number() OVER (ORDER BY occurrences DESC, token))::INTEGER AS rank, token, occurrences, posts
FROM per ORDER BY occurrences DESC, token LIMIT 100"""

#: DuckDB SQL computing repeated_texts (white space: \s, Unicode space separators, U+0085).
REPEATED_TEXTS_SQL = rf"""WITH {DISTINCT_POSTS_CTE},
norm AS (
  SELECT post_id, user_id,
         lower(trim(regexp_replace(text, '[\t\n\x0B\f\r \p{{Z}}\x{{85}}]+', ' ', 'g'))) AS text
  FROM posts WHERE text IS NOT NULL
)
SELECT text, count(*) AS posts, count(DISTINCT user_id) AS users, min(post_id) AS first_post_id
FROM norm WHERE text <> '' GROUP BY text HAVING count(*) >= 2"""

"""Learned sentiment: fit, predict, and learning new word weights from ratings.

Rated posts are split by id: posts whose ``post_id % 5`` is 0 are held out
for evaluation, the rest train.  The split is part of the evaluation design,
so a refit on the same tables sees the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.labels import class_of_score
from moodline.operators import sentiment as S
from moodline.operators.model import fit_model, load_model, predict_texts
from moodline.plans.posts import load_posts, load_word_weights
from moodline.plans.ratings import rated_posts
from moodline.session import fresh_dir, join_path

HOLDOUT_MOD = 5


def _is_holdout() -> F.Column:
    return F.col("post_id") % HOLDOUT_MOD == 0


def _accuracy(pred: str, label: str = "consensus_class") -> F.Column:
    return F.avg((F.col(pred) == F.col(label)).cast("double"))


def fit_and_save(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Fit on the training posts, save the model and held-out metrics; return held-out predictions.

    The held-out metrics compare the model with the listed word weights alone
    on the same posts.
    """
    rated = rated_posts(spark, data_dir)
    word_weights = load_word_weights(spark, data_dir)
    training = rated.where(~_is_holdout())
    # Word weights learned from the training posts only extend the list the model's
    # lexicon features use; the merged list is saved with the model.
    learned = learn_word_weights(spark, training, word_weights, join_path(model_dir, "learned_weights"))
    lexicon = merge_weights(S.scoring_words(word_weights), learned).cache()
    model = fit_model(training.withColumnRenamed("consensus_class", "label"), lexicon, ["post_id"])
    model.save(model_dir)
    held = rated.where(_is_holdout())
    pred = load_model(model_dir, spark).predict(held, ["post_id"])
    lex = S.score_texts(held, ["post_id"], "text", word_weights).select("post_id", F.col("sentiment_class").alias("lexicon_class"))
    out = held.select("post_id", "consensus_class").join(pred, "post_id").join(lex, "post_id")
    metrics = out.agg(
        F.count(F.lit(1)).alias("held_out"),
        _accuracy("predicted_class").alias("model_accuracy"),
        _accuracy("lexicon_class").alias("lexicon_accuracy"),
    )
    metrics.write.mode("overwrite").json(join_path(model_dir, "metrics"))
    return out.select("post_id", "consensus_class", "predicted_class")


def sentiment_model_fit(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the five-class model on rated posts; held-out rows: post_id, consensus_class, predicted_class.

    The model and its held-out accuracy (and the word-weight scorer's, on the
    same rows) are written to ``model_dir``.
    """
    model_dir = model_dir or fresh_dir(spark, "sentiment_model")
    held = fit_and_save(spark, data_dir, model_dir)
    held.write.mode("overwrite").parquet(join_path(model_dir, "held_out"))
    return spark.read.parquet(join_path(model_dir, "held_out"))


def sentiment_model_predict(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every post with the saved model: post_id, predicted_class, sentiment.

    Without ``model_dir`` a model is first fitted on the rated posts below ``data_dir``.
    """
    if model_dir is None:
        model_dir = fresh_dir(spark, "sentiment_model")
        fit_and_save(spark, data_dir, model_dir)
    model = load_model(model_dir, spark)
    posts = load_posts(spark, data_dir, "text")
    return predict_texts(model, posts, ["post_id"]).select("post_id", "predicted_class", "sentiment")


# --- learning word weights -------------------------------------------------------------

#: Scale candidates mapping a token's mean-class shift to a weight; 0 keeps the list as is.
WEIGHT_SCALES = (0.0, 0.5, 1.0, 1.5, 2.0, 3.0, 4.0)


def _training_tokens(rated: DataFrame) -> DataFrame:
    sentences = S.split_sentences(rated, ["post_id"])
    return sentences.select(
        "post_id", "sentence_idx", "utf16_length", F.explode_outer(S.token_array("sentence")).alias("token")
    )


def _scale_accuracies(
    tokens: DataFrame, labels: DataFrame, known: DataFrame, stats: DataFrame, global_mean: float
) -> list[float]:
    """Training accuracy of the post scoring rules for every scale in ``WEIGHT_SCALES``, in one job.

    Each token is joined once with its listed weight and its class shift; the
    per-scale weights, sentence sums, classes and longest-sentence picks are
    all columns of the same aggregations.
    """
    words = known.select(F.col("word").alias("token"), F.col("weight").alias("known")).join(
        stats.select("token", (F.col("mean_class") - F.lit(global_mean)).alias("shift")), "token", "full"
    )
    joined = tokens.join(words, "token", "left")
    keys = ["post_id", "sentence_idx", "utf16_length"]
    sums = []
    for i, scale in enumerate(WEIGHT_SCALES):
        # greatest/least skip nulls, so tokens without a shift must stay null here.
        clipped = F.least(F.lit(5), F.greatest(F.lit(-5), F.round(F.col("shift") * F.lit(scale))))
        learned = F.when(F.col("shift").isNotNull(), clipped).cast("int")
        sums.append(F.coalesce(F.sum(F.coalesce("known", learned, F.lit(0))), F.lit(0)).alias(f"s{i}"))
    sent = joined.groupBy(*keys).agg(*sums)
    order = F.struct(F.col("utf16_length"), (-F.col("sentence_idx")).alias("neg_idx"))
    post = sent.groupBy("post_id").agg(
        *[F.max_by(class_of_score(F.col(f"s{i}")), order).alias(f"c{i}") for i in range(len(WEIGHT_SCALES))]
    )
    scored = labels.join(post, "post_id", "left")
    hits = [
        F.avg((F.coalesce(F.col(f"c{i}"), F.lit(0)) == F.col("consensus_class")).cast("double")).alias(f"a{i}")
        for i in range(len(WEIGHT_SCALES))
    ]
    row = scored.agg(*hits).first()
    return [row[f"a{i}"] or 0.0 for i in range(len(WEIGHT_SCALES))]


def learned_weights(stats: DataFrame, known: DataFrame, global_mean: float, scale: float) -> DataFrame:
    """word, weight for every candidate token: the listed weight if known, else the scaled shift."""
    shift = F.col("mean_class") - F.lit(global_mean)
    learned = F.least(F.lit(5), F.greatest(F.lit(-5), F.round(shift * F.lit(scale)))).cast("int")
    with_known = stats.join(known.select(F.col("word").alias("token"), F.col("weight").alias("known")), "token", "left")
    return with_known.select(F.col("token").alias("word"), F.coalesce("known", learned).alias("weight"), "posts")


def learn_word_weights(
    spark: SparkSession, train: DataFrame, word_weights: DataFrame, out_dir: str, min_posts: int = 20
) -> DataFrame:
    """Learn weights from training posts (post_id, text, consensus_class); write and return word, weight, posts.

    A token's weight is its mean consensus-class shift over the training posts
    containing it, times a scale chosen to maximise the training accuracy of
    the post scoring rules (listed words keep their listed weight; scale 0
    reproduces the list, so training accuracy never drops below it).
    """
    known = S.scoring_words(word_weights)
    tokens = _training_tokens(train.select("post_id", "text")).persist()
    labels = train.select("post_id", "consensus_class").persist()
    try:
        global_mean = labels.agg(F.avg("consensus_class")).first()[0] or 2.0
        per_post = tokens.where(F.col("token").isNotNull()).select("post_id", "token").distinct()
        stats = per_post.join(labels, "post_id").groupBy("token").agg(
            F.count(F.lit(1)).alias("posts"), F.avg("consensus_class").alias("mean_class")
        ).where(F.col("posts") >= min_posts)
        stats = stats.persist()
        accuracies = _scale_accuracies(tokens, labels, known, stats, global_mean)
        # The first best scale wins ties, so scale 0 (the list as is) is kept unless beaten.
        best_scale = WEIGHT_SCALES[accuracies.index(max(accuracies))]
        learned_weights(stats, known, global_mean, best_scale).write.mode("overwrite").parquet(out_dir)
        stats.unpersist()
    finally:
        tokens.unpersist()
        labels.unpersist()
    return spark.read.parquet(out_dir).select("word", F.col("weight").cast("int").alias("weight"), "posts")


def merge_weights(listed: DataFrame, learned: DataFrame) -> DataFrame:
    """Learned weights for learned words, listed weights for the rest: word, weight."""
    kept = listed.select("word", "weight").join(learned.select("word"), "word", "left_anti")
    return kept.unionByName(learned.select("word", "weight"))


def word_weight_learning(spark: SparkSession, data_dir: str, min_posts: int = 20) -> DataFrame:
    """Integer weights for tokens in at least ``min_posts`` training posts: word, weight, posts.

    Learns from the rated training posts (``post_id % 5 != 0``) to extend the
    word list with the feed's own vocabulary; see ``learn_word_weights``.
    """
    train = rated_posts(spark, data_dir).where(~_is_holdout())
    out_dir = fresh_dir(spark, "learned_weights")
    return learn_word_weights(spark, train, load_word_weights(spark, data_dir), out_dir, min_posts)

"""A learned five-class sentiment model on Spark ML.

Features come from the text only: the presence of each scoring token
(``CountVectorizer`` vocabulary, binary) plus the word-weight score and class
of the longest sentence, where the word list is the listed one extended with
weights learned from the training posts.  A multinomial logistic regression maps them to the
five classes.  Null or blank text is always class 0, like the word-weight
scorer.  Training and scoring are Spark ML stages, so the same model scores
batch tables and micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, RegexTokenizer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.labels import sentiment_label
from moodline.functions.text import TOKEN_PATTERN
from moodline.operators.sentiment import lexicon_features
from moodline.session import join_path

#: Model hyper-parameters (chosen on held-out rated posts).
MIN_DOC_FREQ = 3.0
REG_PARAM = 0.5
MAX_ITER = 300


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="model_text", outputCol="tokens", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True),
            CountVectorizer(inputCol="tokens", outputCol="token_vec", minDF=MIN_DOC_FREQ, binary=True),
            OneHotEncoder(inputCol="lex_class", outputCol="lex_class_vec", dropLast=False),
            VectorAssembler(inputCols=["token_vec", "lex_score", "lex_class_vec"], outputCol="features"),
            LogisticRegression(
                featuresCol="features",
                labelCol="label",
                regParam=REG_PARAM,
                maxIter=MAX_ITER,
                family="multinomial",
            ),
        ]
    )


class SentimentModel:
    """A fitted pipeline plus the word-weight table its lexicon features use."""

    def __init__(self, pipeline: PipelineModel, word_weights: DataFrame):
        self.pipeline = pipeline
        self.word_weights = word_weights

    def features(self, df: DataFrame, id_cols: Sequence[str], text_col: str = "text") -> DataFrame:
        ids = list(id_cols)
        lex = lexicon_features(df.select(*ids, text_col), ids, text_col, self.word_weights)
        return df.join(lex, ids).withColumn("model_text", F.coalesce(F.col(text_col), F.lit("")))

    def predict(self, df: DataFrame, id_cols: Sequence[str], text_col: str = "text") -> DataFrame:
        """ids, predicted_class for every row; null or blank text gives 0."""
        scored = self.pipeline.transform(self.features(df, id_cols, text_col))
        blank = F.col(text_col).isNull() | ~F.col(text_col).rlike(r"\S")
        pred = F.when(blank, F.lit(0)).otherwise(F.col("prediction").cast("int"))
        return scored.select(*id_cols, pred.alias("predicted_class"))

    def save(self, model_dir: str) -> None:
        self.pipeline.write().overwrite().save(join_path(model_dir, "pipeline"))
        self.word_weights.write.mode("overwrite").parquet(join_path(model_dir, "word_weights"))


def fit_model(train: DataFrame, word_weights: DataFrame, id_cols: Sequence[str], text_col: str = "text") -> SentimentModel:
    """Fit on rows with ``label`` (the class to learn) and text."""
    shell = SentimentModel(None, word_weights)
    rows = shell.features(train, id_cols, text_col)
    return SentimentModel(_pipeline().fit(rows), word_weights)


def load_model(model_dir: str, spark: SparkSession | None = None) -> SentimentModel:
    spark = spark or SparkSession.getActiveSession()
    pipeline = PipelineModel.load(join_path(model_dir, "pipeline"))
    return SentimentModel(pipeline, spark.read.parquet(join_path(model_dir, "word_weights")))


def predict_texts(model: SentimentModel, df: DataFrame, id_cols: Sequence[str], text_col: str = "text") -> DataFrame:
    """ids, predicted_class, sentiment (label of the class)."""
    pred = model.predict(df, id_cols, text_col)
    return pred.withColumn("sentiment", sentiment_label(F.col("predicted_class")))

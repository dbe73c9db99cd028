"""From raw documents to encoded training text, stage by stage.

Each stage takes (spark, docs, data_dir), where ``docs`` is what the stage before
it kept, and returns documents again; the last returns them encoded.  Null texts
count as empty, columns may all be null, repeated rows count as near duplicates, and
an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm import bpe, mixing, quality_model, queries, secret_scan, simhash
from moodline.session import fresh_dir

DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scored = quality_model.score_quality(docs, queries.trained_quality(spark, data_dir))
    return scored.where("quality_score >= 0.3").select(*DOCUMENT)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id; one without an id if all lack it.

    Documents without words are near duplicates of each other.
    """
    keyed = docs.select(*DOCUMENT, secret_scan.document_key().alias("row_key"))
    return simhash.first_of_each(keyed, "row_key", shingle=3, max_distance=3).select(*DOCUMENT)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    clean = secret_scan.redact_secrets(docs, secret_scan.scan_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*DOCUMENT)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: left out, once or twice; those without words are left out."""
    keyed = docs.select(*DOCUMENT, secret_scan.document_key().alias("row_key"))
    mixed = mixing.mix_sources(keyed.select(F.col("row_key").alias("doc_id"), "source", "text"))
    copies = mixed.where("copies > 0").select(F.col("doc_id").alias("row_key"), "copies").distinct()
    taken = keyed.join(copies, "row_key")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*DOCUMENT)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids, and the text that they decode to."""
    return bpe.encode_documents(docs.select("doc_id", "source", "text"), queries.tokenizer_path()).drop("text")


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_each),
    ("secret scans", remove_secrets),
    ("mixing sources to target weights", mix_by_source),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is stored before the next one reads it."""
    docs = queries.documents(spark, data_dir)
    folder = fresh_dir(spark, "corpus")
    for at, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage{at}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

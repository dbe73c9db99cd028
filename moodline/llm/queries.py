"""The corpus operators applied to the tables of a data folder.

Each function takes (spark, data_dir), reads whole tables below ``data_dir`` and
returns one result.  Digests stand for texts where the texts would be large.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm import bpe, centroid_clustering, collocations, license_scan, mixing, personal_data as personal, quality_model, quality_rules, secret_scan, sharding, simhash, similarity_digest, substring_dedup


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def digest(text: Column | str) -> Column:
    return F.sha2(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), 256)


def tokenizer_path() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 13-word passages of earlier documents."""
    kept = substring_dedup.remove_repeats(documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", digest("kept_text").alias("kept_sha256"), F.size("spans").alias("n_spans"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents consist of or state in a line."""
    return license_scan.find_licenses(documents(spark, data_dir))


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents weighted quality rules keep, with the statistics they go by."""
    judged = quality_rules.judge_quality(documents(spark, data_dir))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality_probability"
    )


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's digest of improbable features, compared with an edited copy and with the next document."""
    docs = documents(spark, data_dir)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    compared = similarity_digest.compare_with_edits(docs, similarity_digest.learn_rarity(docs), parts)
    return compared.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), digest("edited").alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    placed = sharding.shard_by_size(documents(spark, data_dir), shards=40)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose SimHash fingerprints are linked by steps of at most 3 bits."""
    linked = simhash.near_duplicates(documents(spark, data_dir), shingle=3, max_distance=3)
    return linked.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate for a secret, with the forest's judgement."""
    return secret_scan.scan_secrets(documents(spark, data_dir)).drop("doc_key")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of each document's ids and of the text that they decode to."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return bpe.encoding_digests(docs, tokenizer_path()).drop("text")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix by source weights takes of each document."""
    mixed = mixing.mix_sources(documents(spark, data_dir), weights=(3, 1, 2), share=1.5, max_copies=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def trained_quality(spark: SparkSession, data_dir: str) -> quality_model.QualityModel:
    """The quality model of the labelled documents, without the fifth held out for tests."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out("doc_id"))
    return quality_model.fit_quality(documents(spark, data_dir), labels.select("doc_id", F.col("quality").alias("label")))


def held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    scored = quality_model.score_quality(docs, trained_quality(spark, data_dir)).withColumnRenamed("quality_score", "score")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.find_collocations(documents(spark, data_dir))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings in 40 clusters, with how close they lie to their centroids."""
    found, centroids = centroid_clustering.cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return centroid_clustering.with_inertia(found.withColumnRenamed("id", "vec_id"), centroids)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data of each kind patterns find in each document, and where all of it lies."""
    found = personal.find_personal_data(documents(spark, data_dir).select("doc_id", "text"))
    usual = F.filter("personal", lambda s: s["by_pattern"])

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.size(F.filter(usual, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, digest(places(usual)).alias("base_sha256"), places(F.col("personal")).alias("spans"))

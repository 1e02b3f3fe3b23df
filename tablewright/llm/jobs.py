"""Corpus jobs: the operators of this package applied to the landed tables.

Each function takes ``(spark, data_dir)``, reads the Parquet tables it names from
``data_dir`` and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import (
    bpe, centroids, decontamination, exact_dedup, line_dedup, near_dedup, quality_forest, resampling, secret_scan, sharding, toxicity,
)
from tablewright.plans.common import read
from tablewright.workspace import ensure_checkpoint_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
TOXIC_FROM = 0.7


def tokenizer_definition(folder: str | None = None) -> bytes:
    """The byte-level BPE vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        return file.read()


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that repeat in the corpus, and how many were removed."""
    return line_dedup.dedup_lines(read(spark, data_dir, "documents").select("doc_id", "text"), count="lines_removed")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every text, with checksums of its token ids and of the text decoded from them."""
    return bpe.encode_and_decode(read(spark, data_dir, "documents"), tokenizer_definition()).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every text: counts of the known shapes and all spans as text."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of_kind(k)).cast("bigint").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return secret_scan.scan_documents(read(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(joined(of_kind("assign", "access", "hex")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    return near_dedup.near_duplicate_groups(read(spark, data_dir, "documents"), words=4, distance=4)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of eight shards of nearly equal size, equal texts together."""
    return sharding.assign_shards(read(spark, data_dir, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier on the labelled documents that aren't held out."""
    return toxicity.train(documents, labels.filter(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document from 0 to 1, and the verdict at the usual threshold."""
    ensure_checkpoint_dir(spark)
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity_model(documents, read(spark, data_dir, "labels"))
    return toxicity.score_documents(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept by the fixed rules and the forest."""
    ensure_checkpoint_dir(spark)
    judged = quality_forest.judge_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("usual")).alias("kept"), "anomaly",
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item that the document repeats."""
    return decontamination.find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and squared distance of every embedding, with a checksum of its final centroid."""
    clustered = centroids.cluster_vectors(read(spark, data_dir, "embeddings"), clusters=40, rounds=5)
    return clustered.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"),
    )


def target_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document for text like the benchmark's, and the rank of the quarter that is drawn."""
    drawn = resampling.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of those with an equal text."""
    return exact_dedup.equal_texts(read(spark, data_dir, "documents"))

"""Turn raw documents into token ids for training.

Toxic documents go first, so that nothing later is kept for their sake; then repeated
lines, near-duplicate documents and documents that leak benchmark items, and what is left
is encoded.  ``STAGES`` lists the steps in order.  Each takes ``(spark, docs, sf_dir)`` and
returns a DataFrame, which is written as Parquet and read again as the next one's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import bpe, decontamination, jobs, line_dedup, near_dedup, toxicity
from tablewright.plans.common import read
from tablewright.workspace import ensure_checkpoint_dir, run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    ensure_checkpoint_dir(spark)
    model = jobs.toxicity_model(docs, read(spark, sf_dir, "labels"))
    scored = toxicity.score_documents(docs, model, "_toxicity")
    return scored.filter(F.col("_toxicity") < jobs.TOXIC_FROM).drop("_toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat elsewhere from the texts; ``n_chars`` follows the new text."""
    cut = line_dedup.dedup_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.keep_one_per_group(docs, words=4, distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat a benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    tokens = bpe.encode_and_decode(docs, jobs.tokenizer_definition())
    return tokens.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids", F.col("exact").alias("round_trip")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result lies in the shared checkpoint folder."""
    docs, folder = read(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

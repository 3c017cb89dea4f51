"""Prepare a corpus for training: from raw documents to token ids.

Documents pass five stages. Junk goes first, then toxic texts, then near
duplicates but for one of each group, then texts that share a passage with a
benchmark. What remains is encoded. Each stage works on all that the one
before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.byte_pairs import encode_texts, read_ranks
from stratus.llm.decontamination import decontaminate
from stratus.llm.near_duplicates import without_near_duplicates
from stratus.llm.quality import KEEP_FROM, grade_of_labels, with_quality
from stratus.llm.toxicity import with_toxicity
from stratus.session import run_folder

#: A document goes when it is toxic with this chance.
TOXIC_FROM = 0.5


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are sound rather than junk, learnt from the graded ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    judged = with_quality(docs, labels, grade_of_labels(), 1, quality_col="_quality")
    return judged.where(F.col("_quality.chance") >= KEEP_FROM).drop("_quality")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that aren't toxic, learnt from the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = with_toxicity(docs, labels, score_col="_toxicity")
    return scored.where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that share no passage with a benchmark item."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as token ids."""
    return encode_texts(docs, read_ranks()).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", drop_junk),
    ("toxicity", drop_toxic),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        target = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs

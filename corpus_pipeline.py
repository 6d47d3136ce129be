"""Prepare a document corpus for language-model training.

Run in order: keep documents of good quality, cut repeated passages, keep one document of
each near-duplicate group, drop documents with benchmark passages, and pack the rest into
training sequences. ``run`` writes each stage's result below the shared folder and reads it
back, so that no stage is computed twice and a lost executor costs only its own work.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import decontamination, line_dedup, packing, quality, simhash
from shelfspark.session import new_output_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.select_by_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Later copies of passages go, and documents that consist of nothing else."""
    cut = line_dedup.drop_repeated_lines(docs)
    left = cut.where((F.size("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed training sequences from the documents in ``folder``."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs

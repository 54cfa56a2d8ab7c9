"""Turn raw documents into training shards: filter, de-duplicate, decontaminate, mix and tokenise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import decontamination, jaccard_join, mixture, token_shards, toxicity
from hirelens.llm.storage import materialise


ROW_KEY = "row_key"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row, because a doc_id can be missing or shared.

    The numbers depend on the partitions, so they are only fixed once the result is written.
    """
    return docs.withColumn(ROW_KEY, F.monotonically_increasing_id())


def _keyed(docs: DataFrame) -> DataFrame:
    return docs if ROW_KEY in docs.columns else materialise(with_row_keys(docs), "keyed-documents")


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones calls toxic."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit(docs, labels)
    docs = with_row_keys(docs)
    return toxicity.score_toxicity(docs, model).where("predicted = 0").select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, similarity of 0.8 or more."""
    return jaccard_join.keep_one_per_component(_keyed(docs), ROW_KEY, width=5, percent=80)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return decontamination.remove_contaminated(_keyed(docs), benchmark, ROW_KEY)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sample or repeat documents until each source has its target share of words."""
    return mixture.repeat_rows(mixture.mix_sources(docs)).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token shards in training order and return where each sequence lies."""
    return token_shards.write_training_order(docs)[0]


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table, each on what the one before has written."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

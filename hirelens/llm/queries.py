"""The training-data operators applied to the tables under a data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import (
    decontamination, exact_dedup, jaccard_join, lexical_search, main_text, mixture, packing, token_shards, toxicity, warc)
from hirelens.llm.storage import new_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return decontamination.find_benchmark_items(
        _table(spark, root, "documents"), _table(spark, root, "benchmark"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.deduplicate(spark, f"{root.rstrip('/')}/documents.parquet")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the weighted source mix takes."""
    return (mixture.mix_sources(_table(spark, root, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "copies"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its shingle count and its group of near copies."""
    return jaccard_join.jaccard_components(_table(spark, root, "documents"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, root, "pages"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page after a round trip through WARC files, with its record type."""
    folder = new_folder(spark, "warc")
    warc.write_warc(_table(spark, root, "pages"), folder)
    return warc.read_captures(spark, folder, payloads=False).select(
        "page_id", "response.payload_bytes", "response.payload_digest", "response.record_type", "refers_to")


def token_order(spark: SparkSession, root: str) -> DataFrame:
    """Where each token sequence of the documents lies in the training order."""
    return token_shards.write_training_order(_table(spark, root, "documents"))[0]


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out from training."""
    docs, held_out = _table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, root, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.fit(docs, labels)
    return (toxicity.score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of the documents lies in the packed sequences, with a checksum of its token ids."""
    pieces = packing.pack_documents(_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))

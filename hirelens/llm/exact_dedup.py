"""Exact de-duplication of texts as a stateful stream.

The stream keeps one state row per digest, in RocksDB and without expiry: the
largest document id seen, where that document's text lies, and how many rows
share the digest. Rows of one digest are combined before they are shuffled, so a
text repeated a million times costs its state partition one row per input task.
A digest is only a hint: every row that hits an existing digest has its full text
compared with the others of that digest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hirelens.llm.storage import materialise, new_folder

DOCUMENTS = StructType([StructField("doc_id", LongType()), StructField("text", StringType())])
CHANGES = "digest string, keep struct<doc_id: bigint, file: string>, group_size bigint"
# State on disk. Reserving disk space ahead costs megabytes for each state partition, however little it holds.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256_hex(text: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text; NULL counts as the empty text."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def update_digest_state(spark: SparkSession, path: str, state: str, changes: str,
                        digest: Callable[[Column], Column] = sha256_hex,
                        max_bytes_per_trigger: int = 256 * 2**30) -> None:
    """Feed the Parquet files under ``path`` that ``state`` has not seen yet into the digest state.

    ``path`` may be a folder of part files, a single file or a glob. ``state`` is the
    stream's checkpoint: call this again when files have been added, and only they
    are read. Each micro-batch writes the groups it changed to its own folder in
    ``changes``, so a repeated micro-batch replaces its output.
    """
    rows = (spark.readStream.schema(DOCUMENTS).option("maxBytesPerTrigger", max_bytes_per_trigger)
            .parquet(path if any(c in path for c in "*?[{") else f"{path[:-1]}[{path[-1]}]"))
    located = rows.select(
        digest(F.col("text")).alias("digest"), "doc_id",
        F.struct(F.col("doc_id"), F.col("_metadata.file_path").alias("file")).alias("locator"))
    groups = located.groupBy("digest").agg(F.max("locator").alias("keep"), F.count("*").alias("group_size"))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")

    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        query = (groups.writeStream.outputMode("update").option("checkpointLocation", state)
                 .foreachBatch(write_changes).trigger(availableNow=True).start())
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    query.awaitTermination()


def digest_groups(spark: SparkSession, changes: str) -> DataFrame:
    """Latest state of every digest: ``digest``, ``keep`` (doc_id, file) and ``group_size``."""
    return (spark.read.schema(f"{CHANGES}, batch int").parquet(changes)
            .groupBy("digest").agg(F.max_by(F.struct("keep", "group_size"), "batch").alias("last"))
            .select("digest", "last.*"))


def deduplicate(spark: SparkSession, path: str, digest: Callable[[Column], Column] = sha256_hex,
                max_bytes_per_trigger: int = 256 * 2**30) -> DataFrame:
    """One row per document under ``path``: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest ``doc_id`` stays. A NULL text equals the
    empty one. Rows that repeat a ``doc_id`` with the same text all carry
    ``kept``; a NULL ``doc_id`` ranks below every other. No input files or rows give an
    empty result. If two different texts share a digest, their rows are grouped by
    the texts themselves.
    """
    folder = new_folder(spark, "exact-dedup")
    spark.createDataFrame([], CHANGES).write.parquet(f"{folder}/changes/batch=-1")
    update_digest_state(spark, path, f"{folder}/state", f"{folder}/changes", digest, max_bytes_per_trigger)
    docs = spark.read.schema(DOCUMENTS).parquet(path)
    text = F.coalesce(F.col("text"), F.lit(""))
    repeated = digest_groups(spark, f"{folder}/changes").where("group_size > 1")
    marked = docs.select("doc_id", digest(F.col("text")).alias("digest"), sha256_hex(F.col("text")).alias("text_sha256"))
    decided = (marked.join(repeated, "digest", "left")
               .select("doc_id", "digest", "text_sha256",
                       F.when(F.col("group_size").isNull(), F.col("doc_id"))
                       .otherwise(F.col("keep.doc_id")).alias("keep_id"),
                       F.coalesce("group_size", F.lit(1)).alias("group_size")))

    hits = materialise(docs.select(text.alias("text"), digest(F.col("text")).alias("digest"))
                       .join(repeated, "digest", "left_semi"), "digest-hits")
    # Equal texts combine before the shuffle, so a text with millions of copies reaches its task once per input task.
    clashing = materialise(
        hits.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
        .where("least != greatest").select("digest"), "digest-clashes")
    if clashing.isEmpty():
        result = decided
    else:
        by_text = (docs.select("doc_id", text.alias("text"), digest(F.col("text")).alias("digest"))
                   .join(clashing, "digest", "left_semi"))
        groups = by_text.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"),
                                                       F.count("*").alias("group_size"))
        regrouped = by_text.join(groups, ["digest", "text"]).select(
            "doc_id", "digest", sha256_hex(F.col("text")).alias("text_sha256"), "keep_id", "group_size")
        result = decided.join(clashing, "digest", "left_anti").unionByName(regrouped)
    return result.select("doc_id", "keep_id", "group_size",
                         F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")

"""Continuous loads, seal checks and running aggregates with Structured Streaming.

Sources are Parquet folders read as file streams under the fixed schemas, so
new files are picked up as they land. Every query keeps its progress and state
in a checkpoint folder, so a restart resumes where the last committed
micro-batch ended:

* Loads (application ingest, candidate merge) run each micro-batch through
  ``foreachBatch`` and overwrite only that batch's partition of the sink. A
  replayed batch therefore replaces its own output instead of adding to it,
  and ids are computed from earlier batches only, so a replay yields the same
  ids.
* Seal checks are a stateless map written to a file sink, which commits each
  batch exactly once through its metadata log.
* Tamper alerts keep one flag per failing offer in the state store, so an alert that was
  raised before a restart is not raised again.
* Running aggregates keep their groups in the state store and rewrite the
  complete result table after each batch. Their state is small by nature: one
  row for the headline counts, one per application week.
  No watermark drops late rows: a week stays open however late its rows come.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

from hirelens.operators import integrity, intake, kpis
from hirelens.schemas import APPLICATION_INTAKE, CANDIDATE_INTAKE, CANDIDATES, HIRING_EVENTS
from hirelens.session import work_dir
from hirelens.sources.tables import read_table, table_path


# So many ids above the stored ones are left to rows that bring their own.
FREE_IDS = 2**40


def read_stream(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files in ``folder`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _table_stream(spark: SparkSession, root: str, table: str, schema: StructType) -> DataFrame:
    """Stream a stored table, be it a folder of part files or a single file.

    Spark takes a plain path for a folder; a glob that names just this table fits both.
    """
    return read_stream(spark, f"{table_path(root, table)[:-1]}[t]", schema)


def _read_or_none(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("stream_batch", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("stream_batch").parquet(path))


def _earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    done = _read_or_none(spark, path)
    return None if done is None else done.where(F.col("stream_batch") < batch_id)


def start_application_ingest(stream: DataFrame, stored_events_path: str, sink_path: str,
                             quarantine_path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Load intake rows into ``sink_path`` as they arrive, validated like a batch load.

    Event ids already stored at ``stored_events_path`` or accepted by an
    earlier micro-batch are known; a repeat is quarantined with its reason.
    A new id is the row's intake_seq above a range kept free for supplied ids, which may
    still arrive later. ``created_at`` is the time the micro-batch is processed.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = spark.read.schema(HIRING_EVENTS).parquet(stored_events_path).select("event_id")
        known = stored
        earlier = _earlier_batches(spark, sink_path, batch_id)
        if earlier is not None:
            known = known.unionByName(earlier.select("event_id"))
        classified = intake.classify_intake(batch, known)
        # New ids come from the arrival key: fixed for every row whatever batch it lands in, so a
        # replay or restart renumbers nothing.
        base = F.coalesce(stored.select(F.max("event_id")).scalar(), F.lit(0)) + FREE_IDS
        accepted = intake.accepted_applications(classified, base, 0,
                                                F.current_timestamp().cast("timestamp_ntz"))
        _write_batch_partition(accepted, sink_path, batch_id)
        _write_batch_partition(classified.where(F.col("reason").isNotNull())
                               .select("intake_seq", "event_id", "candidate_id", "reason"),
                               quarantine_path, batch_id)

    return _start_foreach(stream, load, checkpoint, trigger)


def start_candidate_merge(stream: DataFrame, stored_candidates_path: str, sink_path: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Insert-or-ignore streaming candidate intake into ``sink_path``.

    Ids stored at ``stored_candidates_path`` or added by an earlier batch are
    never added again; among new ids the earliest valid row wins.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = spark.read.schema(CANDIDATES).parquet(stored_candidates_path).select("candidate_id")
        earlier = _earlier_batches(spark, sink_path, batch_id)
        if earlier is not None:
            known = known.unionByName(earlier.select("candidate_id"))
        seen = known.select(
            "candidate_id", *[F.lit("").alias(c) for c in intake.CANDIDATE_TEXT],
            F.lit(None).cast("timestamp_ntz").alias("created_at"))
        merged = intake.candidate_merge(seen, batch, F.current_timestamp().cast("timestamp_ntz"))
        added = merged.join(known, "candidate_id", "left_anti")
        _write_batch_partition(added, sink_path, batch_id)

    return _start_foreach(stream, merge, checkpoint, trigger)


def _start_foreach(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_offer_verification(stream: DataFrame, sink_path: str, checkpoint: str,
                             trigger: dict | None = None, last_log_id: int = 0) -> StreamingQuery:
    """Verify each sealed signed offer as it arrives and log every result exactly once.

    The sink holds verification_log rows, numbered above ``last_log_id``, with the event_id of each.
    """
    results = integrity.verify_offer_hashes(stream).select(
        (F.lit(last_log_id) + F.col("event_id")).alias("log_id"), "candidate_id", "job_id",
        F.current_timestamp().cast("timestamp_ntz").alias("verified_at"),
        "expected_hash", "actual_hash", "result", "notes", "event_id")
    return _start_append(results, sink_path, checkpoint, trigger)


def _start_append(rows: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (rows.writeStream.format("parquet").option("path", sink_path)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def _start_complete(aggregated: DataFrame, sink_path: str, checkpoint: str,
                    trigger: dict | None) -> StreamingQuery:
    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink_path)

    return (aggregated.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def _raise_once(offer: tuple, batches: Iterator[pd.DataFrame], raised: GroupState) -> Iterator[pd.DataFrame]:
    """One row for an offer's failures in this micro-batch; it is an alert if none was raised before."""
    events = pd.concat([b["event_id"] for b in batches])
    new = not raised.exists
    raised.update((True,))
    yield pd.DataFrame({"candidate_id": [offer[0]], "job_id": [offer[1]], "offer_hash": [offer[2]],
                        "first_event_id": [events.min()], "failing_rows": [len(events)], "alert": [new]})


def start_tamper_alerts(stream: DataFrame, sink_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append one alert per distinct failing offer (candidate, job, stored hash), also across restarts.

    Later failures of the same offer are appended with ``alert`` false, so that they can be counted.
    """
    failing = integrity.verify_offer_hashes(stream).where(F.col("result") == "FAIL")
    found = failing.select("event_id", "candidate_id", "job_id", "expected_hash").groupBy(
        "candidate_id", "job_id", "expected_hash").applyInPandasWithState(
        _raise_once, "candidate_id string, job_id string, offer_hash string, first_event_id long, failing_rows long, "
        "alert boolean", "raised boolean", "append", "NoTimeout")
    return _start_append(found, sink_path, checkpoint, trigger)


def offers_alerted(found: DataFrame) -> DataFrame:
    """What ``start_tamper_alerts`` has written, as one row per offer with its first failure and their number."""
    return found.groupBy("candidate_id", "job_id", "offer_hash").agg(
        F.min("first_event_id").alias("first_event_id"), F.sum("failing_rows").alias("failing_rows"))


def start_weekly_trend(stream: DataFrame, sink_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep the weekly applications, signatures and mean time to hire current, late rows included."""
    return _start_complete(kpis.weekly_trend_unordered(stream), sink_path, checkpoint, trigger)


def start_application_counts(stream: DataFrame, sink_path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keep the running headline counts over the application stream."""
    return _start_complete(kpis.application_counts(stream), sink_path, checkpoint, trigger)


def _fresh_folder(spark: SparkSession, name: str) -> str:
    return os.path.join(work_dir(spark), "streams", f"{name}-{uuid.uuid4().hex}")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_application_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole application intake of ``root`` into a fresh ingest table and return it."""
    folder = _fresh_folder(spark, "application_ingest")
    stream = _table_stream(spark, root, "application_intake", APPLICATION_INTAKE)
    _run(start_application_ingest(stream, table_path(root, "hiring_events"),
                                  f"{folder}/events", f"{folder}/quarantine", f"{folder}/checkpoint"))
    events = _read_or_none(spark, f"{folder}/events")
    if events is None:
        return intake.empty_events(spark)
    return events.select(*HIRING_EVENTS.fieldNames())


def stream_candidate_merge(spark: SparkSession, root: str) -> DataFrame:
    """Stream the candidate intake into candidates; return stored plus added candidates."""
    folder = _fresh_folder(spark, "candidate_merge")
    stream = _table_stream(spark, root, "candidate_intake", CANDIDATE_INTAKE)
    stored = table_path(root, "candidates")
    _run(start_candidate_merge(stream, stored, f"{folder}/added", f"{folder}/checkpoint"))
    base = spark.read.schema(CANDIDATES).parquet(stored)
    added = _read_or_none(spark, f"{folder}/added")
    return base if added is None else base.unionByName(added.select(*CANDIDATES.fieldNames()))


def stream_offer_verification(spark: SparkSession, root: str) -> DataFrame:
    """Stream hiring_events through the seal check; return the logged results."""
    folder = _fresh_folder(spark, "offer_verification")
    stream = _table_stream(spark, root, "hiring_events", HIRING_EVENTS)
    last = read_table(spark, root, "verification_log").agg(F.max("log_id")).first()[0] or 0
    _run(start_offer_verification(stream, f"{folder}/log", f"{folder}/checkpoint", last_log_id=last))
    return spark.read.parquet(f"{folder}/log").select(
        "event_id", "candidate_id", "job_id", "expected_hash", "actual_hash", "result", "notes")


def stream_tamper_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream hiring_events and return one alert per failing offer."""
    folder = _fresh_folder(spark, "tamper_alerts")
    stream = _table_stream(spark, root, "hiring_events", HIRING_EVENTS)
    _run(start_tamper_alerts(stream, f"{folder}/alerts", f"{folder}/checkpoint"))
    return offers_alerted(spark.read.parquet(f"{folder}/alerts"))


def stream_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Stream hiring_events and return the maintained weekly trend."""
    folder = _fresh_folder(spark, "weekly_trend")
    stream = _table_stream(spark, root, "hiring_events", HIRING_EVENTS)
    _run(start_weekly_trend(stream, f"{folder}/trend", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/trend")


def stream_application_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream hiring_events and return the running headline counts."""
    folder = _fresh_folder(spark, "application_counts")
    stream = _table_stream(spark, root, "hiring_events", HIRING_EVENTS)
    _run(start_application_counts(stream, f"{folder}/counts", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/counts")


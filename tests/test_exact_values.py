"""Values on either side of a rounding half, strict time texts, wide payloads and table folders."""

import json

from pyspark.sql import functions as F

from hirelens.functions.numeric import mean_hundredths_1dp_half_even
from hirelens.functions.payload import canonical_payload
from hirelens.functions.timecalc import mean_micros_to_hours_1dp, parse_iso_time
from hirelens.schemas import HIRING_EVENTS
from hirelens.streaming.jobs import _table_stream
from tests.conftest import data_root


def test_means_are_rounded_once(spark):
    df = spark.sql("SELECT cast(s AS decimal(38,0)) s, n FROM VALUES (179999999, 1L), (180000000, 1L), (-180000000, 1L), (0, 0L) t(s, n)")
    assert [r[0] for r in df.select(mean_micros_to_hours_1dp(F.col("s"), F.col("n"))).collect()] == [0.0, 0.1, -0.1, None]
    df = spark.sql("SELECT cast(s AS decimal(38,0)) s, n FROM VALUES (5, 1L), (15, 1L), (5000001, 1000000L), (0, 0L) t(s, n)")
    assert [r[0] for r in df.select(mean_hundredths_1dp_half_even(F.col("s"), F.col("n"))).collect()] == [0.0, 0.2, 0.1, None]


def test_time_with_line_feed_is_refused(spark):
    df = spark.createDataFrame([("2025-02-28T01:02:03",), ("2025-02-28T01:02:03\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_iso_time("t")).collect()] == [False, True]


def test_wide_payload(spark):
    wide = {f"k{i:05d}": i for i in range(10_000)}
    df = spark.createDataFrame([(json.dumps(wide),)], "p string")
    assert df.select(canonical_payload("p")).first()[0] == json.dumps(wide, sort_keys=True)


def test_streams_read_table_folders_and_single_files(spark, scratch_dir):
    stored = spark.read.schema(HIRING_EVENTS).parquet(f"{data_root('odd')}/hiring_events.parquet")
    stored.repartition(3).write.parquet(f"{scratch_dir}/hiring_events.parquet")
    for root in (data_root("odd"), scratch_dir):
        seen = []
        query = (_table_stream(spark, root, "hiring_events", HIRING_EVENTS).writeStream
                 .foreachBatch(lambda batch, _: seen.append(batch.count())).trigger(availableNow=True).start())
        query.awaitTermination()
        assert sum(seen) == stored.count()

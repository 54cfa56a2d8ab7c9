"""Headered UTF-8 CSV reports that read back to the same rows.

Quotes inside values are doubled (not backslash-escaped), leading and trailing
spaces are kept, and zone-less timestamps keep all six fraction digits, so a
report read back under the same schema equals what was written. NULL is written
as an empty unquoted field and the empty string as "".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}

# NULL is an empty unquoted field and the empty string is "" (quoted).
WRITE_OPTIONS = {"nullValue": "", "emptyValue": '""'}
# Spark's reader would turn both back into NULL. An unquoted empty field is
# read as a NUL character that then counts as NULL, so "" stays empty text.
READ_OPTIONS = {"nullValue": "\u0000", "emptyValue": "", "multiLine": "true"}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a headered CSV folder (one part file with ``single_file``).

    ``single_file`` is meant for small reports such as the one-row KPI
    summary; large exports stay a folder of part files, one per partition, in
    partition order.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS, **WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV written by :func:`write_csv` under an explicit schema (never inferred)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, **READ_OPTIONS).csv(path)

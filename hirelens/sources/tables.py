"""Parquet tables under their fixed schemas."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.schemas import MADE_BY_RUNS, TABLES

# One row per table of a version of a table set: its files, the run that made the version and how far it read the intake.
MANIFEST = "name string, paths array<string>, run string, progress bigint"
_VERSION = re.compile(r"/version=\d+/?$")


def table_path(root: str, table: str) -> str:
    """Location of a stored table under a data root."""
    return f"{root.rstrip('/')}/{table}.parquet"


def table_files(spark: SparkSession, root: str, table: str) -> list[str]:
    """Files or folders that hold a table, under a data root or in one version of a table set."""
    if not _VERSION.search(root):
        return [] if table in MADE_BY_RUNS else [table_path(root, table)]
    row = spark.read.schema(MANIFEST).parquet(root).where(F.col("name") == table).first()
    return list(row.paths) if row else []


def read_files(spark: SparkSession, table: str, paths: list[str]) -> DataFrame:
    """Scan the files of one stored table under its fixed schema; no files make an empty table."""
    if not paths:
        return spark.createDataFrame([], TABLES[table])
    return spark.read.schema(TABLES[table]).parquet(*paths)


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan one stored table under its fixed schema.

    The schema is supplied, so Spark neither samples nor infers; filters and
    column selections made later are pushed into the Parquet scan.
    """
    return read_files(spark, table, table_files(spark, root, table))

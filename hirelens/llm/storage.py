"""Intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hirelens.session import work_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder under the shared work folder that no other run uses."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    This cuts the lineage: a lost executor costs a re-read of these files, not a
    recomputation, and values from partition-dependent steps stay fixed.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Loading the stored tables of a data root and the extract clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators.common import as_timestamp
from hirelens.sources.tables import read_table


class Tables:
    """Lazy accessors for the stored tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        return read_table(self.spark, self.root, table)


def extract_clock(spark: SparkSession, root: str,
                  as_of: Column | str | dt.datetime | None = None) -> Column:
    """The 'now' a job evaluates against.

    An explicit ``as_of`` wins. Otherwise it is the extract's own clock: the
    latest ``received_at`` of the application intake, the last arrival recorded
    when the extract was taken. Tying 'now' to the data keeps a rerun of the
    same extract reproducible, which a wall-clock reading would not.
    """
    if as_of is not None:
        return as_timestamp(as_of)
    intake = read_table(spark, root, "application_intake")
    return intake.select(F.max("received_at")).scalar()

"""Sets of tables that change together, with a record of the runs that changed them.

A set keeps one small manifest per version, which names the files of every table. A run writes
new files beside the old ones and then publishes the next manifest. That one write makes all its tables
visible at once. A reader holds on to the version it opened, so it never sees a mix of old and new.

A run that stops halfway leaves files that no manifest names. Done again under the same name, it starts over;
once published, it is not repeated, and its stored result is returned.

    tables = TableSet(spark, "/data/tables", source="/data/extract")
    reports.weekly_trend(spark, tables.latest())
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hirelens.schemas import TABLES
from hirelens.sources.tables import MANIFEST, read_files, table_files

RESULT = "run_result"


class TableSet:
    """The versions of a set of tables under ``folder``; a new set starts with the tables under ``source``."""

    def __init__(self, spark: SparkSession, folder: str, source: str | None = None):
        self.spark, self.folder = spark, folder.rstrip("/")
        if not self._versions():
            if source is None:
                raise ValueError(f"no tables in {folder}, and no source to start from")
            self._publish(0, {name: table_files(spark, source, name) for name in TABLES}, run="", progress=0)

    def _root(self, version: int) -> str:
        return f"{self.folder}/versions/version={version}"

    def _versions(self) -> dict[int, str]:
        """Run of each published version; a few bytes for each run ever made."""
        try:
            manifests = self.spark.read.schema(MANIFEST + ", version int").parquet(f"{self.folder}/versions")
        except AnalysisException:
            return {}
        return {r.version: r.run for r in manifests.select("version", "run").distinct().collect()}

    def _publish(self, after: int, files: dict[str, list[str]], run: str, progress: int) -> str:
        """Write the first free version from ``after`` on; a number whose writer stopped is skipped."""
        rows = self.spark.createDataFrame([(name, paths, run, progress) for name, paths in files.items()], MANIFEST)
        for version in range(after, after + 1000):
            try:
                rows.coalesce(1).write.parquet(self._root(version))
                return self._root(version)
            except AnalysisException:
                if version in self._versions():
                    break
        raise RuntimeError("another run changed the tables; start this one again")

    def latest(self) -> str:
        """Root of the newest version, to be read like a folder of tables."""
        return self._root(max(self._versions()))

    def result(self, run: str) -> DataFrame | None:
        """What the named run returned, or None if it isn't published."""
        made = [version for version, name in self._versions().items() if name == run]
        return self.spark.read.parquet(*table_files(self.spark, self._root(made[0]), RESULT)) if made else None

    def begin(self, run: str) -> Draft:
        """A draft of the next version for the named run."""
        return Draft(self, max(self._versions()), run)


class Draft:
    """The next version of a table set: reads include what the run has written so far."""

    def __init__(self, tables: TableSet, version: int, run: str):
        self._set, self._version, self._run = tables, version, run
        self.spark, self.root = tables.spark, tables._root(version)
        rows = self.spark.read.schema(MANIFEST).parquet(self.root).collect()
        self._files = {r.name: list(r.paths) for r in rows if r.name != RESULT}
        self.progress = rows[0].progress

    def table(self, name: str) -> DataFrame:
        return read_files(self.spark, name, self._files[name])

    def new_folder(self, name: str) -> str:
        return f"{self._set.folder}/data/{name}/{uuid.uuid4().hex}"

    def _write(self, name: str, rows: DataFrame) -> str:
        path = self.new_folder(name)
        rows.select(*TABLES[name].fieldNames()).write.parquet(path)
        return path

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add rows to a table and return them as stored."""
        path = self._write(name, rows)
        self._files[name] = [*self._files[name], path]
        return read_files(self.spark, name, [path])

    def replace(self, name: str, rows: DataFrame) -> None:
        self._files[name] = [self._write(name, rows)]

    def publish(self, result: DataFrame | str) -> DataFrame:
        """Make all changes visible at once and return the run's result: some rows, or one of the tables."""
        if isinstance(result, str):
            files = self._files[result]
        else:
            files = [self.new_folder(RESULT)]
            result.write.parquet(files[0])
        self._set._publish(self._version + 1, {**self._files, RESULT: files}, self._run, self.progress)
        return self._set.result(self._run)

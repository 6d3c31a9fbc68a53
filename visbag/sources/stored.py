"""Tables that jobs write below ``spark.checkpoint.dir`` or a folder of their own.

``saved`` holds one step of a job. ``KeyedTable`` is a table that updates
replace row by row, and that readers only ever see complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visbag.session import new_work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    _write(df, path)
    return spark.read.schema(df.schema).parquet(path)


def _write(df: DataFrame, path: str) -> None:
    """The shuffle files of the write go as soon as it ends. Otherwise they stay
    until the driver collects garbage, and the steps of a long job add up."""
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri("/" + path[5:].lstrip("/") if path.startswith("file:") else path)


@contextmanager
def saved_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``saved``, but the files that it wrote go when the block ends. Whatever is
    made of the table must be written by then."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    _write(df, path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        store, at = open_store(path)
        store.delete_dir(at)


def publish(spark: SparkSession, folder: str, root: str) -> None:
    """Make ``folder``, complete by now, what ``published(spark, root)`` names.
    The entry is one file, so readers go from one version to the next at once."""
    last = read_log(spark, f"{root}/published", "version long, folder string")
    version = 1 if last is None else last.agg(F.max("version")).first()[0] + 1
    entry = spark.createDataFrame([(version, folder)], "version long, folder string")
    entry.coalesce(1).write.mode("append").parquet(f"{root}/published")


def published(spark: SparkSession, root: str) -> str | None:
    """The folder published last, None if there is none."""
    log = read_log(spark, f"{root}/published", "version long, folder string")
    return None if log is None else log.agg(F.max_by("folder", "version")).first()[0]


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A table that jobs append to, None before the first time."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass(frozen=True)
class KeyedTable:
    """Rows with unique ``key`` below ``root``, in ``buckets`` by a hash of it.

    An update writes the buckets that it changes to a new folder. It counts once
    a log names that folder, which is a single file and so appears at once: a
    reader finds the table before or after the update, and an update that
    stopped, or runs again, leaves no trace or the same rows. One writer at a
    time; folders of earlier versions stay for readers that still use them.
    """

    spark: SparkSession
    root: str
    key: str
    buckets: int = 64

    def _log(self) -> DataFrame | None:
        return read_log(self.spark, f"{self.root}/log", "version long, bucket int, folder string")

    def exists(self) -> bool:
        return self._log() is not None

    def _folders(self) -> dict[int, str]:
        """The folder that holds each bucket now."""
        log = self._log()
        newest = [] if log is None else log.groupBy("bucket").agg(F.max_by("folder", "version").alias("folder")).collect()
        return {r.bucket: r.folder for r in newest if r.bucket >= 0}

    def read(self, schema: str) -> DataFrame:
        """All rows as of now."""
        return self._rows(self._folders(), schema)

    def _rows(self, folders: dict[int, str], schema: str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{folder}/bucket={b}" for b, folder in sorted(folders.items())])

    def upsert(self, rows: DataFrame) -> None:
        """Put ``rows`` in the table, each in place of the row with its key."""
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("bucket")
        changes = saved(rows.select("*", bucket), "changes")
        changed = {r.bucket for r in changes.select("bucket").distinct().collect()}
        folders = self._folders()
        old = self._rows({b: f for b, f in folders.items() if b in changed}, schema).join(changes.select(self.key), self.key, "left_anti")
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        merged = old.select(*rows.columns, bucket).unionByName(changes)
        merged.repartition("bucket").write.partitionBy("bucket").parquet(folder)
        version = 0 if self._log() is None else self._log().agg(F.max("version")).first()[0] + 1
        # Bucket -1 marks the version, so that an empty table exists too.
        entries = [(version, b, folder) for b in sorted(changed | {-1})]
        self.spark.createDataFrame(entries, "version long, bucket int, folder string").coalesce(1).write.mode("append").parquet(f"{self.root}/log")

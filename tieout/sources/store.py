"""Stored tables that are replaced or extended as a whole, and small filesystem helpers.

The helpers go through Hadoop's FileSystem, so they work for any path that the
cluster's shared storage offers (local, HDFS, object stores).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "number long, versions array<string>"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, table_path: str) -> bool:
    """True when the last write of ``table_path`` committed (its _SUCCESS marker)."""
    return exists(spark, table_path.rstrip("/") + "/_SUCCESS")


def _log(path: str) -> str:
    return f"{path}.versions"


def has_versions(spark: SparkSession, path: str) -> bool:
    """True once anything was published to ``path``."""
    return _latest(spark, path)[1] != []


def _latest(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    """Number and version folders of the last complete write, ``(0, [])`` before the first."""
    if not exists(spark, _log(path)):
        return 0, []
    log = spark.read.schema(LOG_SCHEMA).parquet(_log(path))
    number, versions = log.agg(F.max("number"), F.max_by("versions", "number")).first()
    return number or 0, versions or []


def publish(spark: SparkSession, rows: DataFrame, path: str, append: bool = False) -> DataFrame:
    """Store ``rows`` as the new content of the table at ``path``, or add them to it; returns them as stored.

    Rows go to a folder of their own, and one small file in ``<path>.versions``
    then names the folders that make up the table.  Until that file is there,
    readers see the table as it was, so a failed write changes nothing.  Earlier
    folders stay, and ``rows`` may be computed from the table itself.  One
    writer at a time.
    """
    def record(number: int, versions: list[str]) -> None:
        entry = spark.createDataFrame([(number, versions)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(_log(path))

    number, versions = _latest(spark, path)
    if append and not versions:
        raise RuntimeError(f"{path} has no complete write to append to")
    if not number:
        if committed(spark, path):
            raise RuntimeError(f"{path} is a plain table; publish to another path")
        record(1, [])
        number = 1
    name = f"v-{uuid.uuid4().hex}"
    rows.write.parquet(f"{path}/version={name}")
    record(number + 1, (versions if append else []) + [name])
    return spark.read.parquet(f"{path}/version={name}")


def read(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path``: its last complete write, or a plain Parquet table as it is."""
    if not exists(spark, _log(path)):
        return spark.read.parquet(path)
    _, versions = _latest(spark, path)
    if not versions:
        raise RuntimeError(f"{path} has no complete write; the run that began it did not finish")
    return spark.read.parquet(*[f"{path}/version={v}" for v in versions])


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Version folders that the table no longer uses and that may be deleted once no reader needs them."""
    _, versions = _latest(spark, path)
    fs, folder = _fs_path(spark, path)
    found = [str(f.getPath().getName()) for f in fs.listStatus(folder)]
    return sorted(f"{path}/{f}" for f in found if f.startswith("version=") and f[len("version="):] not in versions)


def sql_source(spark: SparkSession, path: str) -> str:
    """A FROM item for the table at ``path`` that finds its current content each time it is read."""
    if not exists(spark, _log(path)):
        return f"parquet.`{path}`"
    current = f"SELECT max_by(versions, number) FROM parquet.`{_log(path)}`"
    return f"(SELECT * FROM parquet.`{path}` WHERE array_contains(({current}), version))"


def split_file(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """``(folder, file name)`` of a single file; a folder comes back as it is, without a name."""
    fs, p = _fs_path(spark, path)
    return (str(p.getParent().toString()), str(p.getName())) if fs.getFileStatus(p).isFile() else (path, None)

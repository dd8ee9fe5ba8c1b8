"""Versioned snapshot folders for tables that are replaced as a whole.

Plain Parquet has no in-place update, so a new state is written as a new
version folder next to the old one. Spark's file commit writes ``_SUCCESS``
only after all files are in place; readers pick the highest version that has
it, so a half-written version is never read and the previous one stays
readable until the new one is complete. Nothing is ever deleted here.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from stockflow.sources.tables import load_table

_VERSION = re.compile(r"^v(\d{8})-([0-9a-f]{8})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def folder_size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    fs, hpath = _fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def _attempts(spark: SparkSession, root: str, version: int | None = None) -> list[tuple[int, str, bool]]:
    """``(version, folder, finished)`` for every write attempt under ``root``, or for those of one version."""
    found = []
    for name in list_names(spark, root):
        m = _VERSION.match(name)
        if m and version in (None, int(m.group(1))):
            folder = f"{root.rstrip('/')}/{name}"
            found.append((int(m.group(1)), folder, path_exists(spark, f"{folder}/_SUCCESS")))
    return found


def finished_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Finished versions under ``root`` and their folders."""
    return {v: folder for v, folder, done in sorted(_attempts(spark, root)) if done}


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = finished_versions(spark, root)
    return max(versions) if versions else None


def is_finished(spark: SparkSession, root: str, version: int) -> bool:
    return any(done for _, _, done in _attempts(spark, root, version))


def publish(df: DataFrame, root: str, version: int, token: str | None = None) -> str:
    """Write ``df`` as ``version`` under ``root`` and return its folder.

    ``token`` names the attempt, for tables that belong to it; by default it is random.

    Every attempt writes a folder of its own, ``v<version>-<token>``; an attempt
    that crashed never gets ``_SUCCESS`` and is simply passed over by readers,
    so nothing has to be cleaned up or overwritten. A finished version is never
    written again.
    """
    spark = df.sparkSession
    if is_finished(spark, root, version):
        raise FileExistsError(f"version {version} under {root} is already published")
    folder = f"{root.rstrip('/')}/v{version:08d}-{token or uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def version_folder(spark: SparkSession, root: str, version: int) -> str:
    return finished_versions(spark, root)[version]


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest finished version of table ``name`` under ``root``, or None."""
    version = latest_version(spark, root)
    if version is None:
        return None
    return load_table(spark, version_folder(spark, root, version), name)

"""Shared pieces of the streaming jobs: checked file sources and versioned outputs.

Stateful upkeep runs in ``foreachBatch``: each micro-batch reads the state
left by the previous batch and publishes its own outputs as version
``batch_id``. Spark replays a batch whose commit did not complete with the
same rows, so a batch whose version is already finished is skipped and an
unfinished one is written again (as a fresh attempt folder); either way each
batch counts exactly once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockflow.sources import snapshots
from stockflow.sources.schemas import SCHEMAS
from stockflow.sources.tables import check_files

#: Files that a micro-batch takes at most. Each one also reads and writes the job's state, so
#: many small files should share one.
FILES_PER_BATCH = 1000


def _stream_path(spark: SparkSession, path: str) -> tuple[str, str]:
    """Source path and base folder for ``readStream``.

    The file source lists a folder (or a glob); a single file is turned into a
    glob that matches just that file, with its folder as base path.
    """
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(fs_path).isDirectory():
        return path, path
    folder, name = os.path.split(path.rstrip("/"))
    return os.path.join(folder, f"{name[:-1]}[{name[-1]}]"), folder


def file_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files at ``path`` as table ``name`` with its declared schema.

    The files present at start are checked for the declared columns first, so
    a source lacking one is refused instead of streaming nulls.
    """
    check_files(spark, path, name)
    schema = SCHEMAS[name]
    source, base = _stream_path(spark, path)
    return (spark.readStream.schema(schema).option("basePath", base)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))


def checking_new_files(spark: SparkSession, path: str, name: str,
                       apply: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``apply`` for ``foreachBatch``, after a column check of the files that arrived meanwhile."""
    known: set[str] = set()

    def checked(batch: DataFrame, batch_id: int) -> None:
        check_files(spark, path, name, known)
        apply(batch, batch_id)
    return checked


class VersionedTable:
    """A table published as one finished folder per version (batch)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def done(self, version: int) -> bool:
        return snapshots.is_finished(self.spark, self.root, version)

    def publish(self, df: DataFrame, version: int) -> None:
        if not self.done(version):
            snapshots.publish(df, self.root, version)

    def versions(self) -> dict[int, str]:
        return snapshots.finished_versions(self.spark, self.root)

    def latest_before(self, version: int) -> DataFrame | None:
        """The newest finished version below ``version``, or None."""
        found = {v: f for v, f in self.versions().items() if v < version}
        return self.spark.read.parquet(found[max(found)]) if found else None

    def latest(self) -> DataFrame | None:
        found = self.versions()
        return self.spark.read.parquet(found[max(found)]) if found else None

    def all_rows(self, upto: int | None = None) -> DataFrame | None:
        """Union of every finished version (below ``upto`` if given)."""
        folders = [f for v, f in sorted(self.versions().items()) if upto is None or v < upto]
        return self.spark.read.parquet(*folders) if folders else None


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")

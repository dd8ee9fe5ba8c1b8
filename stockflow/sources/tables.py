"""Typed, checked reads and never-overwriting writes of warehouse tables.

A Parquet read with an explicit schema silently turns a missing column into
nulls, so every read first compares each file's column names with the declared
schema and refuses a table of which a file lacks one. Extra columns are dropped. Writes cast
to the declared types and refuse an existing target, so a snapshot that has
been published is never replaced in place.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockflow.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A source or a result lacks a declared column."""


def table_path(data_dir: str, name: str) -> str:
    """Where a table of a data folder lives: ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def check_columns(found: list[str], schema: StructType, what: str) -> None:
    missing = [f.name for f in schema.fields if f.name not in set(found)]
    if missing:
        raise SchemaMismatch(f"{what} lacks declared column(s): {', '.join(missing)}")


def check_files(spark: SparkSession, path: str, name: str, known: set[str] | None = None) -> None:
    """Refuse the Parquet data at ``path`` if any of its files lacks a declared column.

    Only footers are read, several at a time, through Hadoop's file system API, so the check
    costs no Spark job and works on any storage that Spark reads. Files in ``known``
    are passed over, and checked ones are added to it, so a growing folder is checked file by file.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    new = jvm.java.util.ArrayList()
    pending = [fs.getFileStatus(hpath)]
    top = pending[0]
    while pending:
        status = pending.pop()
        file = status.getPath().getName()
        if status is not top and file.startswith(("_", ".")):
            continue
        if status.isDirectory():
            pending += fs.listStatus(status.getPath())
        elif known is None or status.getPath().toString() not in known:
            new.add(status)
    if top.isDirectory() and known is None and not len(new):
        raise FileNotFoundError(path)
    for footer in jvm.org.apache.parquet.hadoop.ParquetFileReader.readAllFootersInParallel(conf, new, True):
        fields = footer.getParquetMetadata().getFileMetaData().getSchema().getFields()
        found = [fields.get(i).getName() for i in range(fields.size())]
        check_columns(found, SCHEMAS[name], f"table {name} in {footer.getFile()}")
    if known is not None:
        known.update(status.getPath().toString() for status in new)


def load_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet table at ``path`` with the declared schema of ``name``.

    Only file footers are read for the check; the data scan itself keeps
    column pruning and filter push-down.
    """
    check_files(spark, path, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder with its declared schema."""
    return load_table(spark, table_path(data_dir, name), name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project and cast ``df`` to the declared schema of ``name``."""
    schema = SCHEMAS[name]
    check_columns(df.columns, schema, f"result for {name}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def save_table(df: DataFrame, name: str, path: str) -> str:
    """Write ``df`` as table ``name`` at a new ``path``; an existing path is refused."""
    conform(df, name).write.mode("errorifexists").parquet(path)
    return path


def write_new(df: DataFrame, path: str) -> str:
    """Write any result as Parquet at a new path; an existing path is refused."""
    df.write.mode("errorifexists").parquet(path)
    return path


class ReusedBatch(ValueError):
    """A batch name that already stands for other rows."""


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Row count and an order-independent hash sum, to tell whether two tables hold the same rows."""
    hashed = F.sum(F.xxhash64(*sorted(df.columns)).cast("decimal(38,0)"))
    rows, total = df.agg(F.count(F.lit(1)), hashed).first()
    return int(rows), int(total or 0)


class BatchStore:
    """Named batches of rows in one folder, each written once and whole.

    A batch is a folder of its own, ``<batch>@<token>``, that Spark commits with ``_SUCCESS``.
    Unfinished attempts are passed over, so a job that is rerun after a crash finds what
    it had finished and writes the rest. Nothing is overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def batches(self) -> dict[str, str]:
        """Finished batches and the folder holding each."""
        from stockflow.sources.snapshots import list_names, path_exists
        found: dict[str, str] = {}
        for entry in sorted(list_names(self.spark, self.root)):
            label, sep, _ = entry.rpartition("@")
            if sep and label not in found and path_exists(self.spark, f"{self.root}/{entry}/_SUCCESS"):
                found[label] = f"{self.root}/{entry}"
        return found

    def read(self, batch: str) -> DataFrame | None:
        folder = self.batches().get(batch)
        return self.spark.read.parquet(folder) if folder else None

    def write_once(self, df: DataFrame, batch: str) -> DataFrame:
        """The stored rows of ``batch``; ``df`` is computed and written only if there are none."""
        if "@" in batch or "/" in batch:
            raise ValueError(f"batch label {batch!r} may not contain '@' or '/'")
        if batch not in self.batches():
            write_new(df, f"{self.root}/{batch}@{uuid.uuid4().hex[:8]}")
        return self.read(batch)


def claim_batch(store: BatchStore, rows: DataFrame, batch: str) -> None:
    """Tie the name ``batch`` to ``rows``; raise ReusedBatch if it stands for others."""
    content = fingerprint(rows)
    stored = store.write_once(store.spark.createDataFrame(
        [(content[0], str(content[1]))], "row_count long, hash_sum string"), batch).first()
    if (stored["row_count"], int(stored["hash_sum"])) != content:
        raise ReusedBatch(f"batch {batch!r} was used for other rows; give each batch its own name")


class AppendableTable(BatchStore):
    """A table made of its original files plus the batches jobs appended to it.

    The original files may be read-only. Appending the same rows to the same batch again
    changes nothing; other rows under a used name are refused.
    """

    def __init__(self, spark: SparkSession, name: str, base_path: str, additions_path: str):
        super().__init__(spark, additions_path)
        self.name = name
        self.base_path = base_path

    def current(self) -> DataFrame:
        base = load_table(self.spark, self.base_path, self.name)
        folders = list(self.batches().values())
        if not folders:
            return base
        return base.unionByName(self.spark.read.schema(SCHEMAS[self.name]).parquet(*folders))

    def append(self, df: DataFrame, batch: str) -> None:
        rows = conform(df, self.name)
        used = batch in self.batches()
        stored = self.write_once(rows, batch)
        if used and fingerprint(stored) != fingerprint(rows):
            raise ReusedBatch(f"table {self.name} has other rows in batch {batch!r}")

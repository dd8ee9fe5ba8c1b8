"""State tables saved as changes.

A state like StoreState is large, and a batch of movements touches few of its products. Each
version of such a table therefore holds only the keys that it changed, with all their rows; a
reader takes every key from the newest version that has it. Once the changes outweigh the last
whole copy of the table, a new whole copy is written, so reading never gets slow and the bytes
written stay in proportion to the changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stockflow.sources import snapshots

_VERSION = "_version"
#: A whole copy is only written after this many versions, since small ones cost little to read.
WHOLE_EVERY = 8


class ChangeTable:
    """A table with rows of ``schema``, kept by ``key`` under ``root``; versions rise."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str):
        self.spark, self.root, self.key = spark, root, key
        self.whole_root = f"{root.rstrip('/')}_whole"
        self.schema = StructType([*schema.fields, StructField(_VERSION, LongType())])
        self.columns = schema.names
        self._known: dict[str, dict[int, str]] = {}

    def _found(self, root: str) -> dict[int, str]:
        """Finished versions under ``root``, listed once: nobody else writes them meanwhile."""
        if root not in self._known:
            self._known[root] = snapshots.finished_versions(self.spark, root)
        return self._known[root]

    def versions(self) -> dict[int, str]:
        return dict(self._found(self.root))

    def done(self, version: int) -> bool:
        return version in self._found(self.root)

    def _publish(self, rows: DataFrame, root: str, version: int) -> None:
        self._found(root)[version] = snapshots.publish(rows, root, version)

    def _folders(self, below: int | None) -> tuple[str | None, list[str]]:
        """The newest whole copy, and the changes after it."""
        def kept(found):
            return {v: folder for v, folder in found.items() if below is None or v < below}
        whole = kept(self._found(self.whole_root))
        last = max(whole, default=None)
        return whole.get(last), [f for v, f in kept(self.versions()).items() if last is None or v > last]

    def _read(self, below: int | None, keys: DataFrame | None = None) -> DataFrame:
        whole, changes = self._folders(below)
        folders = [whole, *changes] if whole else changes
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*folders)
        if keys is not None:
            # Other keys' rows then stay out of the exchange. A change has few keys beside all their rows.
            rows = rows.join(F.broadcast(keys), self.key, "left_semi")
        if len(folders) == 1:
            return rows
        newest = F.max(_VERSION).over(Window.partitionBy(self.key))
        return rows.withColumn("_newest", newest).filter(F.col(_VERSION) == F.col("_newest")).drop("_newest")

    def read(self, below: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The table after its newest version, or after the newest one lower than ``below``.

        With ``keys``, a table of one column named like the key, only the rows of these.
        """
        return self._read(below, keys).select(*self.columns)

    def publish(self, changed: DataFrame, version: int) -> None:
        """Save all rows of the keys that ``version`` changed; a finished version is left as it is."""
        if self.done(version):
            return
        self._publish(changed.select(*self.columns, F.lit(version).cast("bigint").alias(_VERSION)), self.root, version)
        whole, changes = self._folders(None)
        sizes = [snapshots.folder_size(self.spark, folder) for folder in ([whole] if whole else []) + changes]
        if sum(sizes[1:]) > 2 * sizes[0] and len(sizes) > WHOLE_EVERY:
            self._publish(self._read(None), self.whole_root, version)

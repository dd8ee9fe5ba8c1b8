"""Near-duplicate embeddings by iterative quantisation.

A rotation is learned that turns vectors into balanced binary codes whose bits agree for
similar directions (Gong and Lazebnik, "Iterative Quantization", 2011). The codes are cut
into the keys of several hash tables, vectors that meet in a table are candidates, and their
cosine is computed from the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.tables import components, in_blocks, spanning_links, stored
from stockflow.sources.tables import table_path

#: Vectors that the rotations are learned from; all vectors are indexed.
FIT_ROWS = 10_000
#: Chance that a pair right at the threshold meets in some table; more similar ones meet more surely.
RECALL = 0.98
#: Vectors that are compared with each other in one task, about twice as many at most.
BLOCK_VECTORS = 2000


def as_matrix(column: pa.Array, size: int = 0) -> np.ndarray:
    """Vectors as rows of unit length in double precision; shorter ones end with zeros."""
    lengths = column.value_lengths().to_numpy()
    rows = np.zeros((len(column), max(size, int(lengths.max(initial=0)))))
    rows[np.arange(rows.shape[1])[None, :] < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Codes:
    """Rotations and how their bits are dealt to tables."""

    def __init__(self, sample: np.ndarray, rows_per_label: float, threshold: float):
        size = sample.shape[1]
        # A table's keys should about tell the vectors of a label apart, and enough tables
        # make up for those that two similar vectors miss.
        self.width = min(size, max(8, round(math.log2(max(rows_per_label, 1))) - 4))
        meet = (1 - math.acos(threshold) / math.pi) ** self.width
        self.tables = math.ceil(math.log(1 - RECALL) / math.log(1 - meet))
        self.size = size
        per_rotation = size // self.width
        self.rotations = [self._learn(sample, seed) for seed in range(-(-self.tables // per_rotation))]

    @staticmethod
    def _learn(sample: np.ndarray, seed: int) -> np.ndarray:
        # The mean stays in: without it angles would be wider than those the tables are meant for.
        size = sample.shape[1]
        axes = np.linalg.eigh(sample.T @ sample + 1e-9 * np.eye(size))[1][:, ::-1]
        projected = sample @ axes
        rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
        for _ in range(50):
            codes = np.where(projected @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(codes.T @ projected)
            rotation = (left @ right).T
        return axes @ rotation

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's key in every table."""
        weights = 1 << np.arange(self.width, dtype=np.int64)
        found = []
        for rotation in self.rotations:
            bits = vectors @ rotation >= 0
            found += [bits[:, i:i + self.width] @ weights
                      for i in range(0, bits.shape[1] - self.width + 1, self.width)]
        return np.stack(found[:self.tables], axis=1)


def _with_keys(codes: Codes):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = codes.keys(as_matrix(batch["embedding"], codes.size))
                bounds = np.arange(len(keys) + 1, dtype=np.int32) * codes.tables
                yield batch.append_column("keys", pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.ravel())))
    return add


def _compare(threshold: float):
    """Count the links in a block that no earlier table has shown, and return enough to connect them."""
    def links(block: pa.Table) -> pa.Table:
        ids, weight = block["doc_id"].to_numpy(), block["weight"].to_numpy()
        vectors = as_matrix(block["embedding"].combine_chunks())
        keys = np.stack(block["keys"].to_numpy())
        part, parts, table = block["part"].to_numpy(), block["parts"][0].as_py(), block["table"][0].as_py()
        linked = vectors @ vectors.T >= threshold
        np.fill_diagonal(linked, False)
        for earlier in range(table):
            linked &= keys[:, None, earlier] != keys[None, :, earlier]
        # Pairs within a part meet in several blocks and count in one of them.
        low, high = part.min(), part.max()
        counted = {p for p in (low, high) if parts == 1 or {p, (p + 1) % parts} == {low, high}}
        inside = (part[:, None] == part[None, :]) & ~np.isin(part, list(counted))[:, None]
        tree = spanning_links(linked, ids)
        number = (linked & ~inside) @ weight
        some = np.flatnonzero(number)
        return pa.table({"a": pa.concat_arrays([*tree["a"].chunks, pa.array(ids[some], pa.int64())]),
                         "b": pa.concat_arrays([*tree["b"].chunks, pa.array(ids[some], pa.int64())]),
                         "number": pa.array(np.r_[np.zeros(tree.num_rows, np.int64), number[some]])})
    return links


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    ``embeddings`` has ``vec_id, embedding, label``. Returns ``vec_id, n_links, component_id, kept`` for
    every row: the number of other vectors it is linked with, the smallest ``vec_id`` reachable
    over links, and whether that is its own.

    Rows without an id or a label, and vectors that are null, empty, zero or hold a null or
    non-finite number, link with nothing. Equal vectors are compared once and counted as often
    as they occur. A vector that is shorter than others is taken to end with zeros. An id
    should stand for one vector. No other columns are read.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = embeddings.select("vec_id", "embedding", "label")
    classes = stored(rows.where(usable).groupBy("label", "embedding")
                     .agg(F.min("vec_id").alias("doc_id"), F.count("*").alias("weight")), "vector-classes")

    labels = max(classes.select("label").distinct().count(), 1)
    sample = classes.orderBy(F.xxhash64("doc_id"), "doc_id").select("embedding").limit(FIT_ROWS).toArrow()["embedding"]
    size = classes.agg(F.max(F.size("embedding"))).first()[0] or 1
    codes = Codes(as_matrix(sample.combine_chunks(), size), classes.count() / labels, threshold)

    with_keys = classes.mapInArrow(_with_keys(codes), "label int, embedding array<float>, doc_id long, weight long, "
                                                      "keys array<long>")
    placed = with_keys.select("*", F.posexplode("keys").alias("table", "key")) \
        .withColumn("bucket", F.struct("label", "table", "key"))
    crowded = placed.groupBy("bucket").count().where("count > 1").select("bucket")
    found = stored(in_blocks(placed.join(crowded, "bucket"), "bucket", 1, BLOCK_VECTORS)
                   .applyInArrow(_compare(threshold), "a long, b long, number long"), "vector-links")
    counts = found.where("number > 0").groupBy(F.col("a").alias("doc_id")).agg(F.sum("number").alias("others"))
    groups = components(found.where("number = 0").select("a", "b")).withColumnRenamed("node", "doc_id")
    named = (classes.join(counts, "doc_id", "left").join(groups, "doc_id", "left")
             .select("label", "embedding", (F.col("weight") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "doc_id").alias("component_id")))
    return (rows.join(named, ["label", "embedding"], "left")
            .withColumn("linked", F.col("n_links").isNotNull() & F.col("vec_id").isNotNull())
            .select("vec_id", F.when(F.col("linked"), F.col("n_links")).otherwise(0).alias("n_links"),
                    F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("vec_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates in the ``embeddings`` table."""
    return near_duplicate_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))

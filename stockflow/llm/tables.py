"""Intermediate tables, connected components and comparisons within large groups."""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from stockflow.session import new_run_dir

#: Size of the bit set by which rows are chosen before an exchange.
FILTER_BITS = 1 << 24
#: Where each table that ``stored`` returned lies.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
#: Makes Spark delete a query's exchanged rows when it ends; else they stay until the driver collects its garbage.
DELETE_EXCHANGED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Before a packed array: its type, the bytes kept of each value, and the number of values.
_HEAD = "<3sBQ"


def stored(df: DataFrame, label: str, *folders: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that did it. Rows that
    differ in the columns ``folders`` lie apart, so that reading some needs no look at the others.
    What was exchanged for the table is deleted once it is written.
    """
    path = new_run_dir(df.sparkSession, label)
    conf = df.sparkSession.conf
    before = conf.get(DELETE_EXCHANGED)
    conf.set(DELETE_EXCHANGED, "true")
    try:
        df.write.option("compression", "zstd").partitionBy(*folders).parquet(path)
    finally:
        conf.set(DELETE_EXCHANGED, before)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete what :func:`stored` wrote for the table that it returned, once no later step reads it."""
    store, path = fs.FileSystem.from_uri(_FOLDERS.pop(table))
    store.delete_dir(path)


def likely_among(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose whole number ``key`` is in the only column of ``wanted``, and perhaps a few more.

    Before a join this keeps the other rows, with their texts, out of the exchange. Only a bit set of bounded
    size travels to the tasks, however many keys are wanted; keys that share a bit only add rows.
    """
    def place(column: str) -> Column:
        return F.xxhash64(F.col(column).cast("long")).bitwiseAND(F.lit(FILTER_BITS - 1))

    bits = (wanted.toDF("wanted").select(place("wanted").alias("place"))
            .groupBy(F.shiftright("place", 6).alias("_word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("_bits")))
    return (rows.withColumn("_place", place(key)).withColumn("_word", F.shiftright("_place", 6))
            .join(F.broadcast(bits), "_word").where("shiftright(_bits, cast(_place & 63 as int)) & 1 = 1")
            .select(*rows.columns))


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph of ``(a, b)`` links.

    Returns ``(node, component)``: the smallest node that can be reached, for every
    node on a link. Alternates the large-star and small-star steps, which keep the
    number of edges and reach stars in a logarithmic number of rounds; all edges
    stay in distributed tables.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("high"),
                                                F.least("a", "b").alias("low")).distinct(), "edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
                    .union(edges.select("low", "low").distinct()))
        seen = state
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = (both.where("other > node").join(least, "node")
                 .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high")
        edges = stored(small.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                       .union(least.select("high", "least")).distinct(), "edges")


def in_blocks(rows: DataFrame, key: str, weight: Column | int, limit: int) -> GroupedData:
    """Group ``rows`` so that any two of one ``key`` meet in a group of bounded size.

    A key whose weights exceed ``limit`` is dealt into parts by the hash of ``doc_id``, and each
    pair of its parts forms a group. Rows must have different ``doc_id`` within a key.
    """
    parts = (rows.groupBy(key).agg(F.sum(weight if isinstance(weight, Column) else F.lit(weight)).alias("weight"))
             .select(key, (1 + F.floor(F.col("weight") / limit)).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    return (rows.join(parts, key).withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .where("parts = 1 or part <> other")
            .groupBy(key, F.least("part", "other"), F.greatest("part", "other")))


def spanning_links(linked: np.ndarray, ids: np.ndarray) -> pa.Table:
    """Few links ``(a, b)`` that connect the same ids as a symmetric boolean matrix does."""
    label = np.arange(len(ids))
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], len(ids)).min(axis=1, initial=len(ids)))
        least = least[least]
        if (least == label).all():
            break
        label = least
    other = np.flatnonzero(label != np.arange(len(ids)))
    return pa.table({"a": pa.array(ids[label[other]], pa.int64()), "b": pa.array(ids[other], pa.int64())})


def packed(values: np.ndarray) -> bytes:
    """An array as compressed bytes, all low bytes first; high bytes that no whole number needs are left out."""
    size = values.dtype.itemsize
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, size)
    if values.dtype.kind in "iu" and values.min(initial=0) >= 0:
        planes = planes[:, :-(-int(values.max(initial=0)).bit_length() // 8)]
    head = struct.pack(_HEAD, values.dtype.str.encode(), planes.shape[1], len(values))
    return head + pa.compress(np.ascontiguousarray(planes.T), "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    kind, width, length = struct.unpack_from(_HEAD, data)
    values = np.zeros(length, kind.decode())
    if width * length:
        planes = np.frombuffer(pa.decompress(data[struct.calcsize(_HEAD):], width * length, "zstd"), np.uint8).reshape(width, -1)
        values.view(np.uint8).reshape(length, -1)[:, :width] = planes.T
    return values


def dealt(part: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that occurs, with the places that have it in ascending order."""
    part = part.astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    bounds = np.r_[0, np.cumsum(np.bincount(part, minlength=parts))]
    for number in np.flatnonzero(np.diff(bounds)).tolist():
        yield number, order[bounds[number]:bounds[number + 1]]


def write_file(folder: str, name: str, data: bytes) -> None:
    """Write one file to the shared folder from inside a task.

    It gets its name only when complete, and a task that runs again replaces it with its like.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    unfinished = f"{path}/_{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished) as out:
        out.write(data)
    store.move(unfinished, f"{path}/{name}")


def read_file(folder: str, name: str) -> bytes:
    """A file of the shared folder, read from inside a task."""
    store, path = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{path}/{name}") as file:
        return file.read()

"""Best-fit packing of documents into training contexts of a fixed size.

Documents are packed longest first, each into the fullest context that still has room for
it and accepts it. A context accepts at most a few documents of one source and one of
each group of similar documents; it carries these as bitmaps, and the search goes on to
the next fuller one until one is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.near_duplicates import near_duplicates
from stockflow.llm.tables import stored
from stockflow.llm.text import Words, slices
from stockflow.sources.tables import table_path

CONTEXT_WORDS, PER_SOURCE = 4096, 4
#: Pieces that are packed together in one task, on average.
SHARD_PIECES = 8192


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int,
             per_source: int) -> list[int]:
    """The bin of each item. ``sources`` and ``clusters`` are small numbers, used as bits."""
    free: list[tuple[int, int]] = []
    # Per bin: clusters in it, then the sources with at least 1, 2, ... items in it.
    bitmaps: list[list[int]] = []
    bins = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, source, cluster = sizes[item], 1 << sources[item], 1 << clusters[item]
        at = bisect_left(free, (size, -1))
        while at < len(free) and (bitmaps[free[at][1]][0] & cluster or bitmaps[free[at][1]][-1] & source):
            at += 1
        if at < len(free):
            room, found = free.pop(at)
        else:
            room, found = capacity, len(bitmaps)
            bitmaps.append([0] * (per_source + 1))
        maps = bitmaps[found]
        maps[0] |= cluster
        maps[next(k for k in range(1, per_source + 1) if not maps[k] & source)] |= source
        if room > size:
            insort(free, (room - size, found))
        bins[item] = found
    return bins


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's number of words."""
    for batch in (part for whole in batches for part in slices(whole, "text")):
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()), batch["source"].cast(pa.string()), pa.array(Words(batch["text"]).counts()),
             batch["row_key"]], names=["doc_id", "source", "n_words", "row_key"])


def pack(items: DataFrame, capacity: int = CONTEXT_WORDS, per_source: int = PER_SOURCE) -> DataFrame:
    """Pack ``items`` with ``doc_id, source, cluster, n_words`` into contexts of ``capacity`` words.

    Returns one row per piece: ``doc_id, piece, first_word, n_words, context_id, offset``, where
    ``offset`` is the piece's place in its context. A longer document is cut into full
    contexts and a last piece. No context gets two different documents of one cluster, nor
    more than ``per_source`` pieces of one source; null is a source like any other, and a null
    cluster conflicts with nothing. Documents without words give one empty piece, so every
    input row is found again; repeated rows are packed as often as they occur.

    Pieces are dealt to tasks at random, in groups of bounded size, so a large source or
    cluster is spread evenly over them.
    """
    pieces = stored(
        items.select("doc_id", "source", "cluster", F.col("n_words").alias("total"),
                     F.explode(F.sequence(F.lit(0), F.greatest(
                         F.lit(0), F.ceil(F.col("n_words") / capacity).cast("int") - 1))).alias("piece"))
        .withColumn("first_word", F.col("piece").cast("long") * capacity)
        .withColumn("n_words", F.least(F.lit(capacity), F.col("total") - F.col("first_word")))
        .withColumn("row", F.monotonically_increasing_id()), "pieces")
    shards = 1 + pieces.count() // SHARD_PIECES

    def pack_shard(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "row"], ignore_index=True)
        clusters = rows.cluster.where(rows.cluster.notna(), "row " + rows.index.astype(str))
        bins = best_fit(rows.n_words.tolist(), pd.factorize(rows.source, use_na_sentinel=False)[0].tolist(),
                        pd.factorize(clusters)[0].tolist(), capacity, per_source)
        rows["context_id"] = rows.shard + shards * np.array(bins, np.int64)
        rows["offset"] = rows.groupby("context_id").n_words.cumsum() - rows.n_words
        return rows[["doc_id", "piece", "first_word", "n_words", "context_id", "offset"]]

    return (pieces.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards))).groupBy("shard")
            .applyInPandas(pack_shard, "doc_id long, piece int, first_word long, n_words long, "
                                       "context_id long, offset long"))


def pack_documents(documents: DataFrame, capacity: int = CONTEXT_WORDS, per_source: int = PER_SOURCE,
                   near_copies: bool = True) -> DataFrame:
    """Pack documents by their ``text`` and ``source``; see :func:`pack`.

    Each group of near duplicates is a cluster. Null and blank texts have no words and no cluster.
    Without ``near_copies``, for documents that are known to have none, there are no clusters.
    """
    # Ids may be missing or repeated with another text.
    row_key = F.xxhash64("doc_id", "text")
    measured = documents.select("doc_id", "source", "text", row_key.alias("row_key")).mapInArrow(
        _measure, "doc_id long, source string, n_words long, row_key long")
    if not near_copies:
        return pack(measured.withColumn("cluster", F.lit(None).cast("long")), capacity, per_source)
    groups = (near_duplicates(documents.select(row_key.alias("doc_id"), "text")).where("n_shingles > 0")
              .select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("cluster")).dropDuplicates(["row_key"]))
    return pack(measured.join(groups, "row_key", "left"), capacity, per_source)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table packed into contexts of 4096 words."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")))

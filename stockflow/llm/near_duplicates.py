"""Near-duplicate documents from SetSketch registers.

Each document's set of word shingles is reduced to registers that hold, on an
exponential scale, the smallest of the set's random arrival times (Ertl,
"SetSketch", 2021). Equal sets have equal registers and similar sets share many,
so documents that agree on a whole band of registers become candidates. The
candidates' similarity is then estimated from both sketches at once by maximum
likelihood, and families of documents that may reach the threshold are compared on their
full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.tables import components, in_blocks, likely_among, spanning_links, stored
from stockflow.llm.text import U64, RunHasher, Words, mix, signed, slices, windows
from stockflow.sources.tables import table_path

SHINGLE_WORDS = 5
BANDS, BAND_SIZE = 32, 6
REGISTERS = BANDS * BAND_SIZE
#: Ratio between neighbouring register values, and the arrival rate of each element.
BASE, RATE = 1.08, 20.0
#: Sketches, and shingles, of which a group of documents compared in one task has about twice as many at most.
BLOCK_SKETCHES, BLOCK_SHINGLES = 1000, 500_000
#: Standard errors by which an estimate may fall short before a pair is given up.
MARGIN = 5.0


def registers(elements: np.ndarray, owner: np.ndarray, sets: int) -> np.ndarray:
    """SetSketch registers of many sets: ``elements[i]`` is a hash in set ``owner[i]``.

    Every element sends a stream of arrivals to random registers, in order of time;
    a register keeps its earliest. An element is done once its next arrival is later
    than all that its set's registers hold.
    """
    earliest = np.full(sets * REGISTERS, np.inf)
    time = np.zeros(len(elements))
    step = 0
    while len(elements):
        step += 1
        bits = mix(elements + U64(step * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((bits >> U64(32)).astype(np.float64) + 1) / 4294967297.0)
        slot = owner * REGISTERS + (((bits & U64(0xFFFFFFFF)) * U64(REGISTERS)) >> U64(32)).astype(np.int64)
        np.minimum.at(earliest, slot, time)
        latest = earliest.reshape(sets, REGISTERS).max(axis=1)
        going = time < latest[owner]
        elements, owner, time = elements[going], owner[going], time[going]
    with np.errstate(divide="ignore"):
        scale = 1 - np.log(earliest / (RATE * REGISTERS)) / np.log(BASE)
    return np.clip(np.floor(scale), 0, 255).astype(np.uint8).reshape(sets, REGISTERS)


def estimated_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray,
                         n_right: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of set pairs, from both sketches and set sizes."""
    more = (left > right).sum(axis=1)[:, None]
    less = (left < right).sum(axis=1)[:, None]
    u = (n_left / (n_left + n_right))[:, None]
    v = 1 - u
    j = np.linspace(0, 1, 201)[None, :] * np.minimum(u / v, v / u)

    def share(x):
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    above, below = share(u - v * j), share(v - u * j)
    tiny = 1e-300
    likelihood = (more * np.log(above + tiny) + less * np.log(below + tiny)
                  + (left.shape[1] - more - less) * np.log(np.maximum(1 - above - below, tiny)))
    return j[np.arange(len(j)), likelihood.argmax(axis=1)]


def _shingles(column: pa.Array, hasher: RunHasher) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a text column and the bounds of each text's run of them."""
    words = Words(column)
    start, end, text = windows(words.first, SHINGLE_WORDS)
    return hasher(words.hashes(hasher), start, end), np.searchsorted(text, np.arange(len(column) + 1))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


_SKETCH = "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary"


def _sketch(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    hasher = RunHasher()
    for batch in (part for whole in batches for part in slices(whole, "text")):
        shingles, bounds = _shingles(batch["text"], hasher)
        sets = [_distinct(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        sizes = np.array([len(s) for s in sets], np.int64)
        keys = [mix(s).sum(dtype=U64).tobytes() + mix(s ^ U64(0xA5A5A5A5A5A5A5A5)).sum(dtype=U64).tobytes()
                if len(s) else None for s in sets]
        # Sets of n shingles are at most n / (n + 1) similar to others; where that is no link, only equal sets are linked.
        large = np.flatnonzero(100 * sizes >= threshold * (sizes + 1)) if threshold > 0 else np.flatnonzero(sizes)
        bands: list = [None] * len(sets)
        sketches: list = [None] * len(sets)
        if len(large):
            found = registers(np.concatenate([sets[i] for i in large]),
                              np.repeat(np.arange(len(large)), sizes[large]), len(large))
            flat = found.ravel().astype(U64)
            at = np.arange(0, len(flat), BAND_SIZE)
            hashes = signed(mix(hasher(flat, at, at + BAND_SIZE)
                                + np.tile(np.arange(BANDS, dtype=U64), len(large)))).reshape(-1, BANDS)
            for i, band, one in zip(large, hashes, found):
                bands[i], sketches[i] = band, one.tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()), pa.array(sizes), pa.array(keys, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
            names=["doc_id", "n_shingles", "set_key", "bands", "sketch"])


def _may_link(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray,
              threshold: int) -> np.ndarray:
    """Which pairs may reach the threshold, by their sketches and sizes."""
    goal = threshold / 100
    slack = MARGIN * np.sqrt(goal * (1 - goal) / REGISTERS)
    near = np.minimum(n_left, n_right) >= goal * np.maximum(n_left, n_right) - 1e-9
    near[near] = (left[near] == right[near]).mean(axis=1) >= goal - 1.5 * slack
    near[near] = estimated_similarity(left[near], right[near], n_left[near], n_right[near]) >= goal - slack
    return near


def _likely_pairs(threshold: int):
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            left, right = (np.frombuffer(b"".join(pairs[c]), np.uint8).reshape(-1, REGISTERS)
                           for c in ("sketch_a", "sketch_b"))
            yield pairs.loc[_may_link(left, right, pairs.n_a.to_numpy(float), pairs.n_b.to_numpy(float), threshold),
                            ["a", "b"]]
    return keep


def _likely_in_block(threshold: int):
    def links(block: pa.Table) -> pa.Table:
        ids, sizes = block["doc_id"].to_numpy(), block["n_shingles"].to_numpy().astype(float)
        sketches = np.frombuffer(b"".join(block["sketch"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
        linked = np.zeros((len(ids), len(ids)), bool)
        for i in range(len(ids) - 1):
            rest = slice(i + 1, None)
            linked[i, rest] = _may_link(np.broadcast_to(sketches[i], sketches[rest].shape), sketches[rest],
                                        np.full(len(ids) - i - 1, sizes[i]), sizes[rest], threshold)
        return spanning_links(linked | linked.T, ids)
    return links


def _links_in_block(threshold: int):
    """Compare the full shingle sets of all documents in a block."""
    def links(block: pa.Table) -> pa.Table:
        column = block["text"].combine_chunks()
        shingles, bounds = _shingles(column, RunHasher())
        sets = [_distinct(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        sizes = np.array([len(s) for s in sets])
        known, at, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        column_of = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[at]
        owner = np.repeat(np.arange(len(sets)), sizes)
        both = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(column_of, kind="stable")
        column_of, owner = column_of[order], owner[order]
        for start in range(0, int((count > 1).sum()), 2048):
            a, b = np.searchsorted(column_of, [start, start + 2048])
            has = np.zeros((len(sets), 2048), np.float32)
            has[owner[a:b], column_of[a:b] - start] = 1
            both += has @ has.T
        union = sizes[:, None] + sizes[None, :] - both
        return spanning_links(100 * both >= threshold * union, block["doc_id"].to_numpy())
    return links


def near_duplicates(documents: DataFrame, threshold: int = 80) -> DataFrame:
    """Group documents whose sets of five-word shingles are similar.

    Two documents are linked if their shingle sets share at least ``threshold``
    percent of their union. Returns ``doc_id, n_shingles, component_id, kept`` for
    every input row: ``component_id`` is the smallest ``doc_id`` reachable over
    links, and ``kept`` marks the document that has it.

    Words are split at white space and A-Z are lower-cased. A text of fewer than
    five words is one shingle; null and blank texts have none and stay alone. Rows
    that repeat an id get one outcome if their texts agree. Rows without an id only
    join the group of an equal text. Columns other than ``doc_id`` and ``text`` are
    not read.

    Documents with equal sets form one class, so copies are never compared with each
    other. Within a band's bucket all members are first compared with one of them. Only
    in buckets that this leaves unconnected are all sketches compared, in blocks of
    bounded size. What is connected so far forms a family, in which full sets are
    compared, in blocks again. Blocks return just enough links to connect what they found.
    """
    texts = documents.select("doc_id", "text")
    features = stored(texts.mapInArrow(partial(_sketch, threshold=threshold), _SKETCH), "sketches")
    classes = (features.where("set_key is not null").groupBy("set_key")
               .agg(F.min("doc_id").alias("first_id")))
    sketches = stored(features.where("sketch is not null")
                      .join(classes.select("set_key", F.col("first_id").alias("doc_id")),
                            ["set_key", "doc_id"], "left_semi")
                      .select("doc_id", "n_shingles", "bands", "sketch").dropDuplicates(["doc_id"]), "class-sketches")
    families = _families(sketches, threshold)
    members = likely_among(texts, "doc_id", families.select("node")).join(
        families.withColumnRenamed("node", "doc_id"), "doc_id").join(
        sketches.select("doc_id", "n_shingles"), "doc_id").dropDuplicates(["doc_id"])
    links = (in_blocks(members, "component", F.greatest("n_shingles", F.lit(500)), BLOCK_SHINGLES)
             .applyInArrow(_links_in_block(threshold), "a long, b long"))
    named = (classes.join(components(links).withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("set_key", F.coalesce("component", "first_id").alias("component_id")))
    return (features.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _families(sketches: DataFrame, threshold: int) -> DataFrame:
    """``(node, component)`` of documents connected by pairs that may reach the threshold."""
    rows = sketches.select(F.explode("bands").alias("band"), "doc_id")
    shared = (rows.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
              .where("pivot < last").select("band", "pivot"))
    rows = stored(rows.join(shared, "band"), "band-rows")
    one = sketches.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n_a"),
                          F.col("sketch").alias("sketch_a"))
    pairs = rows.where("pivot < doc_id").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct()
    likely = stored(pairs.join(one, "a").join(one.toDF("b", "n_b", "sketch_b"), "b")
                    .mapInPandas(_likely_pairs(threshold), "a long, b long"), "likely-pairs")

    placed = (rows.select("band", "doc_id").join(components(likely).withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    unconnected = (placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low < high").select("band"))
    rest = (placed.select("band", "doc_id").join(unconnected, "band")
            .join(sketches.select("doc_id", "n_shingles", "sketch"), "doc_id"))
    more = (in_blocks(rest, "band", 1, BLOCK_SKETCHES)
            .applyInArrow(_likely_in_block(threshold), "a long, b long"))
    return components(likely.union(more))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, at 85 percent similarity."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), threshold=85)

"""Phrases whose words belong together, mined from how often they occur.

Phrases are counted while the corpus is scanned shard by shard, round and round. Single words
are counted from the start. A longer phrase joins in as soon as both phrases that it has
without its last and without its first word have occurred often enough, and is counted
until the scan is back at the shard where it joined. So phrases of all lengths are counted in
one scan, and most longer phrases, which have a rare part, never are.

What is frequent so far travels to the tasks as a bit set of fixed size. Two phrases may share
a bit; then a phrase is counted that need not be, which changes no result. Counts are kept by
64-bit hashes of phrases until only frequent ones are left, whose words are then read again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.frames import top_k_per_group
from stockflow.llm.tables import dealt, packed, stored, unpacked
from stockflow.llm.text import RunHasher, Words, mix, signed, slices, value_hashes
from stockflow.sources.tables import table_path

#: A candidate has up to this many words and occurs at least this often.
LONGEST, LEAST = 3, 10
#: Collocations returned for each language.
BEST = 2000
#: Parts of the corpus between which longer phrases can join the count.
SHARDS = 2
#: Size of the bit set of frequent phrases.
BITS = 1 << 26
#: Phrases that a task adds up at once.
HELD = 1 << 21
#: Hashes are dealt to this many parts, and one more for so many bytes of text.
LEAST_PARTS, PART_BYTES = 64, 1 << 25

_byte = np.arange(256)
_ENDS_PIECE = np.isin(_byte, list(b".,;:!?\n\v\f\r"))
_ENDS_WORD = _ENDS_PIECE | np.isin(_byte, list(b" \t"))


class Phrases:
    """All phrases of a slice of documents, as hashes that differ between languages.

    The phrase of no words stands for every word of its language.
    """

    def __init__(self, rows: pa.RecordBatch, hasher: RunHasher):
        self.hasher = hasher
        self.words = Words(rows["text"], _ENDS_WORD)
        self.hashes = self.words.hashes(hasher)
        self.lang = value_hashes(rows["lang"], hasher)
        self.document = np.repeat(np.arange(rows.num_rows), self.words.counts())
        # Both terms only grow, so two words have equal sums only in the same piece of a document.
        self.piece = np.cumsum(_ENDS_PIECE[self.words.data])[self.words.start] + self.document

    def keys(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every phrase of ``size`` words, all of one piece."""
        start = np.arange(max(0, len(self.hashes) - max(size - 1, 0)))
        start = start[self.piece[start] == self.piece[start + max(size - 1, 0)]]
        return start, mix(self.hasher(self.hashes, start, start + size) ^ self.lang[self.document[start]])

    def texts(self, start: np.ndarray, size: int) -> pa.Array:
        """The words of phrases, joined by single spaces."""
        words = []
        for first in (start + at for at in range(size)):
            length = self.words.end[first] - self.words.start[first]
            bounds = np.r_[0, np.cumsum(length)]
            data = self.words.data[np.arange(bounds[-1]) + np.repeat(self.words.start[first] - bounds[:-1], length)]
            words.append(pa.Array.from_buffers(pa.large_string(), len(first), [
                None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]))
        joined = pa.compute.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string())) \
            if words else pa.array([""] * len(start))
        return joined.cast(pa.string())


class KeySet:
    """A set of hashes of which only some bits are kept: it may seem to have a few more."""

    def __init__(self, words: np.ndarray):
        self.words = words

    def has(self, keys: np.ndarray) -> np.ndarray:
        place = keys % np.uint64(64 * len(self.words))
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)

    @classmethod
    def of(cls, keys: DataFrame) -> KeySet:
        """Collect the column ``key`` as bits: at most ``BITS / 64`` rows, however many keys there are."""
        place = F.col("key").bitwiseAND(F.lit(BITS - 1))
        rows = (keys.groupBy(F.shiftright(place, 6).alias("word"))
                .agg(F.expr("bit_or(shiftleft(1L, cast(key & 63 as int)))").alias("bits")).toArrow())
        words = np.zeros(BITS >> 6, np.uint64)
        words[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
        return cls(words)

    def __or__(self, other: KeySet) -> KeySet:
        return KeySet(self.words | other.words)


def _count(sizes: list[int], frequent: KeySet, earlier: KeySet | None, parts: int):
    """Count the phrases of a shard that have joined in and weren't counted there before.

    ``frequent`` has what was found frequent before this step, and ``earlier`` what was before the
    last step in the same shard, if there was one.
    """
    def joined(phrases: Phrases, size: int) -> np.ndarray:
        start, keys = phrases.keys(size)
        if size < 2:
            return keys
        part_start, parts = phrases.keys(size - 1)
        at = np.searchsorted(part_start, start)
        now = frequent.has(parts)
        new = now[at] & now[at + 1]
        if earlier is not None:
            before = earlier.has(parts)
            new &= ~(before[at] & before[at + 1])
        return keys[new]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher()
        held: dict[int, list[np.ndarray]] = {size: [] for size in sizes}
        for rows in (part for whole in batches for part in slices(whole, "text")):
            phrases = Phrases(rows, hasher)
            for size, keys in held.items():
                keys.append(joined(phrases, size))
                if sum(map(len, keys)) >= HELD:
                    yield _totals(size, keys, parts)
                    keys.clear()
        for size, keys in held.items():
            yield _totals(size, keys, parts)
    return count


#: Counts of phrases of one size that lie in one part: their hashes as steps from one to the next, and how often each occurs.
_COUNTS = pa.schema([("size", pa.int32()), ("part", pa.int32()), ("steps", pa.binary()), ("times", pa.binary())])
_COUNTS_DDL = "size int, part int, steps binary, times binary"


def _counts(size: int, part: int, key: np.ndarray, times: np.ndarray) -> dict:
    return {"size": size, "part": part, "steps": packed(np.diff(key, prepend=np.uint64(0))), "times": packed(times)}


def _totals(size: int, keys: list[np.ndarray], parts: int) -> pa.RecordBatch:
    key, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_counts=True)
    return pa.RecordBatch.from_pylist([_counts(size, part, key[at], times[at])
                                       for part, at in dealt(key % np.uint64(parts), parts)], _COUNTS)


def _summed(counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of several counts, in ascending order, and their sums."""
    keys = np.concatenate([np.cumsum(unpacked(steps)) for steps in counts["steps"].to_pylist()])
    order = np.argsort(keys)
    keys = keys[order]
    start = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[start], np.add.reduceat(np.concatenate([unpacked(t) for t in counts["times"].to_pylist()])[order], start)


def _add_up(counts: pa.Table) -> pa.Table:
    return pa.Table.from_pylist([_counts(counts["size"][0].as_py(), counts["part"][0].as_py(), *_summed(counts))], _COUNTS)


def _enough(least: int):
    """Phrases that occur often enough in all."""
    def enough(counts: pa.Table) -> pa.Table:
        key, times = _summed(counts)
        key, times = key[times >= least], times[times >= least]
        return pa.table({"key": signed(key), "size": pa.repeat(counts["size"][0], len(key)), "times": times})
    return enough


def _name(longest: int, wanted: KeySet):
    """The words of the phrases in ``wanted``, each once for a task."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, named = RunHasher(), [np.zeros(0, np.uint64)] * (longest + 1)
        for rows in (part for whole in batches for part in slices(whole, "text")):
            phrases = Phrases(rows, hasher)
            for size in range(longest + 1):
                start, keys = phrases.keys(size)
                there = wanted.has(keys)
                keys, first = np.unique(keys[there], return_index=True)
                new = ~np.isin(keys, named[size], assume_unique=True)
                named[size] = np.r_[named[size], keys[new]]
                start = start[there][first[new]]
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array(signed(keys[new])), "lang": rows["lang"].take(pa.array(phrases.document[start])),
                    "phrase": phrases.texts(start, size)})
    return name


def frequent_phrases(documents: DataFrame, longest: int = LONGEST, least: int = LEAST,
                     shards: int = SHARDS) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``least`` times or more: ``lang, size, phrase, times``.

    Each language is counted by itself; ``times`` is exact and takes in overlapping occurrences.
    The empty phrase, of size 0, has the number of all words. See :func:`collocations` for what
    words and phrases are.
    """
    texts = stored(documents.where("text <> ''").select(
        F.coalesce("lang", F.lit("und")).alias("lang"), "text",
        F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int").alias("shard")), "texts", "shard")
    counted: list[list[DataFrame]] = [[] for _ in range(longest + 1)]
    found: list[DataFrame] = []
    frequent = [KeySet(np.zeros(BITS >> 6, np.uint64))]

    # Hashes are dealt evenly to parts, whose number grows with the texts, and exchanged as arrays.
    parts = LEAST_PARTS + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES

    for step in range(longest * shards):
        last_step = {size: max(size, 1) * shards - 1 for size in range(longest + 1 if step else 2)}
        sizes = [size for size, last in last_step.items() if step <= last]
        counts = stored(texts.where(F.col("shard") == step % shards).select("lang", "text").mapInArrow(
            _count(sizes, frequent[step], frequent[step - shards] if step >= shards else None, parts),
            _COUNTS_DDL).groupBy("size", "part").applyInArrow(_add_up, _COUNTS_DDL), "phrase-counts", "size")
        frequent.append(frequent[step])
        for size in sizes:
            counted[size].append(counts.where(F.col("size") == size))
            enough = (reduce(DataFrame.unionByName, counted[size]).groupBy("size", "part")
                      .applyInArrow(_enough(least), "key long, size int, times long"))
            if step == last_step[size]:
                enough = stored(enough, "frequent-keys")
                found.append(enough)
            if 0 < size < longest:
                frequent[-1] |= KeySet.of(enough)
    found = reduce(DataFrame.union, found)
    names = texts.select("lang", "text").mapInArrow(_name(longest, KeySet.of(found)), "key long, lang string, phrase string")
    return stored(names.distinct().join(found, "key").select("lang", "size", "phrase", "times"), "frequent-phrases")


def collocations(documents: DataFrame, longest: int = LONGEST, least: int = LEAST, best: int = BEST) -> DataFrame:
    """The ``best`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are split at ``.,;:!?`` and line ends into pieces, and these at spaces and tabs into words,
    with A-Z lower-cased. A candidate is a phrase of 2 to ``longest`` words of one piece that occurs
    ``a >= least`` times. It can be cut in two between any of its words. The score of a cut is a
    million times ``a * a / (l * r)``, rounded down, where ``l`` and ``r`` are how often its two parts
    occur; the lowest counts, and of equal ones that with the shorter first part. ``n`` is the
    number of words of the language. A candidate is dropped if at least half its occurrences lie in
    one longer candidate. Equal scores are ordered by ``a``, then by phrase.

    Every text is read whole. A missing language is ``und``; null and empty texts have no words. Each
    of several equal rows counts. Other columns are not read.
    """
    phrases = frequent_phrases(documents, longest, least)
    candidates = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = (candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", "size", "k", F.col("times").alias("a"),
                    F.expr("array_join(slice(words, 1, k), ' ')").alias("first"),
                    F.expr("array_join(slice(words, k + 1, size - k), ' ')").alias("rest")))
    first = phrases.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l"))
    rest = phrases.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r"))
    # Products of counts may exceed 64 bits, and decimals of 15 digits multiply exactly.
    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    cuts = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).withColumns(
        {"squared": exact["a"] * exact["a"] * F.lit(1_000_000), "product": exact["l"] * exact["r"]})
    scored = (cuts.withColumn("score", F.expr("squared div product"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    inside = (candidates.where("size > 2")
              .withColumn("part_size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
              .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part_size") + 1)))
              .groupBy("lang", F.expr("array_join(slice(words, start, part_size), ' ')").alias("phrase"))
              .agg(F.max("times").alias("longer")))
    kept = (scored.join(inside, ["lang", "phrase"], "left").where("longer is null or 2 * longer < a")
            .join(phrases.where("size = 0").select("lang", F.col("times").alias("n")), "lang"))
    top = top_k_per_group(kept, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], best, spread_cols=["phrase"])
    return top.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of every language of the ``documents`` table."""
    return collocations(spark.read.parquet(table_path(data_dir, "documents")))

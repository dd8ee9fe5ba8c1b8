"""Benchmark passages in a corpus, found through FM-indexes.

Documents are indexed shard by shard, inside the tasks that read them: the words of a
shard form one sequence with a suffix array, its Burrows-Wheeler transform and a wavelet
matrix for rank queries. All test phrases are then searched at once from their last
word to their first, and their places are read off sampled suffix positions. Only the
phrases travel to the tasks; no document leaves its own.

A phrase can only occur where every pair of neighbouring words occurs in some phrase, so
the index holds just those runs of each text, and stays small for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.text import NOT_ALPHANUMERIC, RunHasher, Words, slices, windows
from stockflow.sources.tables import table_path

WINDOW_WORDS = 13
#: Bytes of phrase text sent to the tasks at once; a larger benchmark is searched in parts.
PHRASE_BYTES = 16 << 20
#: Words in the index of one shard, and the distance of its sampled suffix positions.
SHARD_WORDS, SAMPLE = 1 << 20, 16


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    step, n = 1, len(text)
    while True:
        follow = np.zeros(n, np.int64)
        follow[:-step or None] = rank[step:] + 1 if step < n else 0
        key = rank * (n + 1) + follow
        order = np.argsort(key, kind="stable")
        new = np.r_[0, np.cumsum(np.diff(key[order]) > 0)]
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Search in a sequence of small integers, of which 0 stands only at the end."""

    def __init__(self, text: np.ndarray):
        order = suffix_array(text)
        last = text[order - 1]
        self.before = np.r_[0, np.cumsum(np.bincount(text))]
        self.levels = []
        self.bits = max(1, int(text.max()).bit_length())
        for level in reversed(range(self.bits)):
            ones = ((last >> level) & 1).astype(np.uint8)
            self.levels.append((ones, np.r_[0, np.cumsum(ones)].astype(np.int32), int((1 - ones).sum())))
            last = np.r_[last[ones == 0], last[ones == 1]]
        self.sampled = order % SAMPLE == 0
        self.place = np.where(self.sampled, order, -1)

    def _rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place of the transform."""
        start = np.zeros_like(at)
        for level, (_, ones, zeros) in zip(reversed(range(self.bits)), self.levels):
            one = ((symbol >> level) & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            at = np.where(one, zeros + ones[at], at - ones[at])
        return at - start

    def _symbol(self, at: np.ndarray) -> np.ndarray:
        found = np.zeros_like(at)
        for bits, ones, zeros in self.levels:
            one = bits[at]
            found = found * 2 + one
            at = np.where(one, zeros + ones[at], at - ones[at])
        return found

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of sorted suffixes that start with each phrase; rows are padded on the right."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.place), np.int64)
        for back in range(int(sizes.max(initial=0))):
            on = np.flatnonzero((back < sizes) & (low < high))
            word = phrases[on, sizes[on] - 1 - back]
            known = word < len(self.before) - 1
            word = np.where(known, word, 0)
            low[on] = np.where(known, self.before[word] + self._rank(word, low[on]), 0)
            high[on] = np.where(known, self.before[word] + self._rank(word, high[on]), 0)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position in the text of each sorted suffix: walk back to a sampled one."""
        found, steps, at = np.full(len(rows), -1, np.int64), np.zeros(len(rows), np.int64), rows.copy()
        going = np.arange(len(rows))
        while len(going):
            done = self.sampled[at[going]]
            ready = going[done]
            found[ready] = self.place[at[ready]] + steps[ready]
            going = going[~done]
            word = self._symbol(at[going])
            at[going] = self.before[word] + self._rank(word, at[going])
            steps[going] += 1
        return found


class Phrases:
    """Distinct windows of the benchmark's words, and which items have them."""

    def __init__(self, items: list[tuple[object, str]], window: int):
        words = Words(pa.array([text for _, text in items], pa.string()), NOT_ALPHANUMERIC)
        hashes = words.hashes(RunHasher())
        self.vocabulary, ids = np.unique(hashes, return_inverse=True)
        ids = ids + 2
        start, end, item = windows(words.first, window)
        rows = np.zeros((len(start), window), np.int64)
        for i in range(window):
            there = start + i < end
            rows[there, i] = ids[start[there] + i]
        self.rows, same = np.unique(rows, axis=0, return_inverse=True)
        self.sizes = (self.rows > 0).sum(axis=1)
        names = np.array([str(i) for i, _ in items], object)
        self.items = [set() for _ in self.rows]
        for row, one in zip(same.ravel(), item):
            self.items[row].add(names[one])
        neighbour = np.flatnonzero(np.diff(np.repeat(np.arange(len(items)), words.counts())) == 0)
        self.pairs = np.unique(ids[neighbour] * (len(self.vocabulary) + 2) + ids[neighbour + 1])

    def runs(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers in ``hashes`` that lie in runs of known word pairs, and their ids.

        Each run ends with id 1.
        """
        if not len(self.rows) or not len(hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        ids = np.where(self.vocabulary[at] == hashes, at + 2, 0)
        linked = np.zeros(len(ids) + 1, bool)
        if len(self.pairs):
            pair = ids[:-1] * (len(self.vocabulary) + 2) + ids[1:]
            near = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            linked[1:-1] = (self.pairs[near] == pair) & (ids[:-1] > 0) & (ids[1:] > 0)
        linked[first] = False
        start = np.flatnonzero(~linked[:-1])
        stop = np.r_[start[1:], len(ids)]
        keep = (stop - start >= self.sizes.min()) & (ids[start] > 0)
        start, size = start[keep], (stop - start)[keep] + 1
        words = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(start, size)
        codes = np.r_[ids, 0][words]
        codes[np.cumsum(size) - 1] = 1
        return words, codes


def _merged(start: np.ndarray, end: np.ndarray) -> list[int]:
    """Flat list of the starts and ends of the union of spans."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.r_[True, start[1:] > end[:-1]] if len(start) else np.zeros(0, bool)
    return np.column_stack([start[new], end[np.r_[np.flatnonzero(new)[1:] - 1, len(end) - 1]]]).ravel().tolist() \
        if len(start) else []


def _search(phrases: Phrases, names: list[str]):
    """Add one part of the benchmark's hits to ``spans`` and ``items``; return columns ``names``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher()
        shard: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]] = []
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words = Words(batch["text"], NOT_ALPHANUMERIC)
            places, codes = phrases.runs(words.hashes(hasher), words.first)
            shard.append((batch, words.first, places, codes))
            if sum(len(s[3]) for s in shard) >= SHARD_WORDS or sum(s[0].nbytes for s in shard) > 32 << 20:
                yield from _shard_hits(shard, phrases, names)
                shard = []
        if shard:
            yield from _shard_hits(shard, phrases, names)
    return search


def _shard_hits(shard, phrases: Phrases, names: list[str]) -> Iterator[pa.RecordBatch]:
    text = np.concatenate([codes for *_, codes in shard] + [np.zeros(1, np.int64)])
    at, phrase = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(text) > 1:
        index = FMIndex(text)
        low, high = index.search(phrases.rows, phrases.sizes)
        phrase = np.repeat(np.arange(len(low)), high - low)
        rows = np.arange(len(phrase)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[phrase]
        at = index.locate(rows)
    order = np.argsort(at, kind="stable")
    at, phrase = at[order], phrase[order]
    begin = 0
    for batch, first, places, codes in shard:
        a, b = np.searchsorted(at, [begin, begin + len(codes)])
        word, which = places[at[a:b] - begin], phrase[a:b]
        begin += len(codes)
        bounds = np.searchsorted(word, first)
        spans, items = batch["spans"].to_pylist(), batch["items"].to_pylist()
        for i in np.flatnonzero(np.diff(bounds)):
            x, y = bounds[i], bounds[i + 1]
            start = np.r_[np.array(spans[i][::2], np.int64), word[x:y] - first[i]]
            end = np.r_[np.array(spans[i][1::2], np.int64), word[x:y] - first[i] + phrases.sizes[which[x:y]]]
            spans[i] = _merged(start, end)
            items[i] = sorted(set(items[i]).union(*(phrases.items[p] for p in np.unique(which[x:y]))))
        columns = {name: batch[name] for name in names if name in batch.schema.names}
        columns |= {"n_words": pa.array(np.diff(first), pa.int64()), "spans": pa.array(spans, pa.list_(pa.int32())),
                    "items": pa.array(items, pa.list_(pa.string()))}
        yield pa.RecordBatch.from_pydict(columns)


def contaminated_spans(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Where test phrases occur: ``doc_id, n_words, spans, items`` for every document.

    Words are runs of letters and digits, with A-Z lower-cased. A phrase is any ``window``
    consecutive words of a benchmark item, or a shorter item as a whole. ``spans`` lists
    the starts and ends (in words) of the merged stretches that phrases cover, and
    ``items`` the sorted ``item_id`` of the items that occur.

    Null and empty texts have no words and no hits; such items have no phrases. Repeated
    rows are judged alike. Other columns are not read. The benchmark is sent to the tasks
    in parts of bounded size, so it may be large, too.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PHRASE_BYTES
    found = documents.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                             F.array().cast("array<int>").alias("spans"),
                             F.array().cast("array<string>").alias("items"))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        after = found if part < parts - 1 else found.drop("text")
        found = found.mapInArrow(_search(Phrases([tuple(r) for r in rows], window), after.columns), after.schema)
    return found


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document is benchmark text.

    A document is contaminated if phrases cover at least a twentieth of its words.
    See :func:`contaminated_spans` for what counts as a phrase, and for odd rows.
    """
    # Subtracting in turn leaves the sum of (end - start).
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: x - total)
    found = contaminated_spans(documents, benchmark).select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "spans")
    return found.withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of the ``documents`` table by the ``benchmark`` table."""
    return contamination(*(spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark")))

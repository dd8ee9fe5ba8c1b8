"""Ranked search: the documents that match each of many queries best.

A document's score for a query is the sum of what the query's terms weigh in it. Looking up
every term in every document would be slow, so each document has a sketch of fixed size:
terms are hashed to its places, and a place holds the largest weight of the terms there.
Adding up the places of a query's terms never gives less than the exact score. Documents are
therefore scored exactly by falling bound, until no bound reaches the worst of the best
documents found so far.

The queries travel to the tasks, in parts of bounded size. Each task returns the best documents
of its own part of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.frames import top_k_per_group
from stockflow.llm.tables import stored
from stockflow.llm.text import NOT_ALPHANUMERIC, RunHasher, Words, slices
from stockflow.sources.tables import table_path

#: Documents returned for each query.
BEST = 50
#: Bytes of query text sent to the tasks at once; more queries are searched for in parts.
QUERY_BYTES = 4 << 20
#: Places of a sketch, and documents that are looked up together.
PLACES, BLOCK = 2048, 1024
#: Documents scored exactly before the bounds are compared again.
STEP = 64


class Queries:
    """Distinct terms of a part of the queries, numbered by their sorted hashes."""

    def __init__(self, texts: list[str]):
        words = Words(pa.array(texts, pa.large_string()), NOT_ALPHANUMERIC)
        self.vocabulary, ids = np.unique(words.hashes(RunHasher()), return_inverse=True)
        self.terms = [np.unique(ids[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]

    def occurrences(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document: all its terms ``n``, and which terms of queries it has how often."""
        hasher, size = RunHasher(), len(self.vocabulary)
        for rows in (part for whole in batches for part in slices(whole, "text")):
            words = Words(rows["text"], NOT_ALPHANUMERIC)
            hashes = words.hashes(hasher)
            term = np.minimum(np.searchsorted(self.vocabulary, hashes), size - 1)
            document = np.repeat(np.arange(rows.num_rows), words.counts())
            found, times = np.unique((document * size + term)[self.vocabulary[term] == hashes], return_counts=True)
            bounds = pa.array(np.searchsorted(found, np.arange(rows.num_rows + 1) * size), pa.int32())
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows["doc_id"], "n": pa.array(words.counts(), pa.int64()),
                "terms": pa.ListArray.from_arrays(bounds, pa.array(found % size, pa.int32())),
                "times": pa.ListArray.from_arrays(bounds, pa.array(times, pa.int32()))})


class BestDocuments:
    """The best documents for each query among those seen so far."""

    def __init__(self, terms: list[np.ndarray], weights: np.ndarray, places: np.ndarray,
                 documents: int, length: int, best: int):
        self.terms = [t[weights[t] > 0] for t in terms]
        self.weights, self.places = weights, places
        self.documents, self.length, self.best = documents, length, best
        self.ids = [np.zeros(0, np.int64) for _ in terms]
        self.scores = [np.zeros(0, np.int64) for _ in terms]

    def add(self, ids: np.ndarray, n: np.ndarray, counts: np.ndarray, term: np.ndarray, times: np.ndarray) -> None:
        """Take in a block of documents; ``counts`` tells how many of the term rows each has."""
        document = np.repeat(np.arange(len(ids)), counts)
        norm = 50 + 50 * n * self.documents // self.length
        impact = self.weights[term] * (1_000_000_000 * times // (1000 * times + 20 * norm[document]))
        sketch = np.zeros((PLACES, len(ids)), np.int64)
        np.maximum.at(sketch, (self.places[term], document), impact)
        # Sorted, since documents come in turn and each one's terms are sorted.
        key = document * len(self.weights) + term
        for query, wanted in enumerate(self.terms):
            if not len(wanted):
                continue
            bound = sketch[self.places[wanted]].sum(axis=0)
            order = np.flatnonzero(bound >= self._least(query))
            order = order[np.argsort(-bound[order], kind="stable")]
            for at in range(0, len(order), STEP):
                some = order[at:at + STEP]
                if bound[some[0]] < self._least(query):
                    break
                keys = some[:, None] * len(self.weights) + wanted[None, :]
                place = np.minimum(np.searchsorted(key, keys), len(key) - 1)
                self._keep(query, ids[some], np.where(key[place] == keys, impact[place], 0).sum(axis=1))

    def _least(self, query: int) -> int:
        """The score from which on a document may still be among the best."""
        return int(self.scores[query][-1]) if len(self.scores[query]) == self.best else 1

    def _keep(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.r_[self.ids[query], ids[scores > 0]], np.r_[self.scores[query], scores[scores > 0]]
        order = np.lexsort((ids, -scores))[:self.best]
        self.ids[query], self.scores[query] = ids[order], scores[order]

    def rows(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "query": pa.array(np.repeat(np.arange(len(self.ids)), [len(i) for i in self.ids]), pa.int32()),
            "doc_id": pa.array(np.concatenate([*self.ids, np.zeros(0, np.int64)]), pa.int64()),
            "score": pa.array(np.concatenate([*self.scores, np.zeros(0, np.int64)]), pa.int64())})


def _best_of(terms: list[np.ndarray], weights: np.ndarray, places: np.ndarray, documents: int, length: int, best: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = BestDocuments(terms, weights, places, documents, length, best)
        for batch in (whole.slice(at, BLOCK) for whole in batches for at in range(0, whole.num_rows, BLOCK)):
            ids, n = (batch[c].to_numpy(zero_copy_only=False) for c in ("doc_id", "n"))
            counts = pa.compute.list_value_length(batch["terms"]).to_numpy(zero_copy_only=False)
            term, times = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            if len(term):
                found.add(ids, n, counts, term, times)
        yield found.rows()
    return search


def _search_part(documents: DataFrame, items: dict[object, str], best: int) -> DataFrame | None:
    """``query, doc_id, score, rank`` for some of the queries; ``query`` is the item's position."""
    spark, queries = documents.sparkSession, Queries(list(items.values()))
    if not len(queries.vocabulary):
        return None
    found = stored(documents.mapInArrow(queries.occurrences, "doc_id long, n long, terms array<int>, times array<int>")
                   .where("n > 0"), "query-terms")
    count, length = found.agg(F.count("*"), F.sum("n")).first()
    if not count:
        return None
    # At most one row for each term of the queries.
    having = np.zeros(len(queries.vocabulary), np.int64)
    for term, documents_with in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        having[term] = documents_with
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * int(h) + 1))) for h in having], np.int64)
    places = (queries.vocabulary % np.uint64(PLACES)).astype(np.int64)
    top = found.where("doc_id is not null and size(terms) > 0").mapInArrow(
        _best_of(queries.terms, weights, places, count, length, best), "query int, doc_id long, score long")
    return top_k_per_group(top, ["query"], [F.desc("score"), F.asc("doc_id")], best, spread_cols=["doc_id"])


def ranked_search(documents: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each query: ``item_id, rank, doc_id, score``.

    Terms are runs of letters, digits and signs outside ASCII, with A-Z lower-cased. A term
    weighs more the fewer documents have it, the more often a document repeats it and the
    shorter that document is; all scores are whole numbers. Only scores above 0 count, and of
    equal ones the smaller ``doc_id`` comes first.

    Every document is searched whole. Null and empty texts have no terms, so neither such
    documents nor such queries appear. Rows without a ``doc_id`` count when terms are weighed but
    aren't returned; those that repeat an id are ranked one by one. An ``item_id`` on several rows
    is one query with the terms of all. Other columns are not read.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = queries.select("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // QUERY_BYTES
    item_type = queries.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    for part in range(parts):
        texts: dict[object, str] = {}
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect():
            texts[item] = f"{texts[item]} {text}" if item in texts else text
        if (found := _search_part(documents, texts, best)) is not None:
            names = spark.createDataFrame(list(enumerate(texts)), f"query int, item_id {item_type}")
            result = result.union(found.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return result


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that are closest to each item of the ``benchmark`` table."""
    return ranked_search(*(spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark")))

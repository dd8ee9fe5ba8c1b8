"""Long passages that repeat from one document to another.

Later copies of a passage are found by streaming documents through suffix automata of the
documents that had it first. An automaton gives, at every word, how many words up to there
occur in its reference text; from these matching statistics follow the longest repeated
spans.

Comparing every document with the automata of the whole corpus would take quadratic time, so
documents are first led to the references that they share something with. Every window of
words has a smallest-hash run of a few words (its anchor); equal windows have equal anchors.
Only where an anchor occurs in several documents are whole windows hashed, to find the document
that each is in first. That document's automaton then goes to all tasks that hold readers of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.tables import stored
from stockflow.llm.text import RunHasher, Words, signed, slices
from stockflow.sources.tables import table_path

WINDOW_WORDS = 50
ANCHOR_WORDS = 20
#: Words that stream through one automaton in one task, about.
STREAM_WORDS = 1_000_000


class SuffixAutomaton:
    """All runs of words of a reference text, with their longest matches in other texts."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length, self.last = [-1], [0], 0

    def add(self, words: list) -> None:
        """Append a text; no run reaches from one text into another."""
        self.last = 0
        for word in words:
            self._extend(word)

    def _extend(self, word) -> None:
        after, link, length, last = self.next, self.link, self.length, self.last
        known = after[last].get(word)
        if known is not None:
            self.last = known if length[known] == length[last] + 1 else self._clone(last, known, word)
            return
        new = len(after)
        after.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and word not in after[state]:
            after[state][word] = new
            state = link[state]
        if state >= 0:
            known = after[state][word]
            link[new] = known if length[known] == length[state] + 1 else self._clone(state, known, word)
        self.last = new

    def _clone(self, state: int, known: int, word) -> int:
        """Split off the shorter runs of ``known``, which follow on ``state``."""
        after, link = self.next, self.link
        new = len(after)
        after.append(after[known].copy())
        self.length.append(self.length[state] + 1)
        link.append(link[known])
        link[known] = new
        while state >= 0 and after[state].get(word) == known:
            after[state][word] = new
            state = link[state]
        return new

    def matches(self, words: list) -> list[int]:
        """For every word, the length of the longest run up to it that occurs in a reference."""
        after, link, length = self.next, self.link, self.length
        state, size, found = 0, 0, []
        for word in words:
            while state and word not in after[state]:
                state = link[state]
                size = length[state]
            if word in after[state]:
                state = after[state][word]
                size += 1
            found.append(size)
        return found


def _anchors(hashes: np.ndarray, first: np.ndarray, window: int, hasher: RunHasher) -> tuple[np.ndarray, ...]:
    """Start, text and anchor hash of every full window."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    start = np.arange(len(hashes))
    start = start[start + window <= first[1:][text]]
    if not len(start):
        return start, start, np.zeros(0, np.uint64)
    at = np.arange(len(hashes) - ANCHOR_WORDS + 1)
    least, covered, wanted = hasher(hashes, at, at + ANCHOR_WORDS), 1, window - ANCHOR_WORDS + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return start, text[start], least[start]


def _list_anchors(window: int):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher()
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words = Words(batch["text"], lower=False)
            _, text, anchor = _anchors(words.hashes(hasher), words.first, window, hasher)
            new = np.ones(len(text), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()).take(pa.array(text[new])), pa.array(signed(anchor[new]))],
                names=["doc_id", "anchor"])
    return anchors


def _list_windows(window: int):
    """Hashes of the windows whose anchor occurs in several documents."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher()
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words = Words(batch["text"], lower=False)
            hashes = words.hashes(hasher)
            start, text, anchor = _anchors(hashes, words.first, window, hasher)
            anchor, bounds = signed(anchor), np.searchsorted(text, np.arange(batch.num_rows + 1))
            keep = np.zeros(len(start), bool)
            for i, shared in enumerate(batch["anchors"]):
                keep[bounds[i]:bounds[i + 1]] = np.isin(anchor[bounds[i]:bounds[i + 1]], shared.values.to_numpy())
            start, text = start[keep], text[keep]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()).take(pa.array(text)),
                 pa.array((start - words.first[text]).astype(np.int32)),
                 pa.array(signed(hasher(hashes, start, start + window)))], names=["doc_id", "start", "key"])
    return listed


def _runs(places: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Stretches of words that the windows starting at sorted ``places`` cover without a break in starts."""
    cut = np.flatnonzero(np.diff(places) > 1) + 1
    return [(int(run[0]), int(run[-1]) + window) for run in np.split(places, cut) if len(run)]


def _cut_out(window: int):
    """The words of the runs of windows that belong to each ``owner``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, owners in zip(batch["doc_id"].to_pylist(), batch["text"], batch["starts"],
                                                    batch["owners"]):
                words = _split(text.as_py())
                starts, owners = starts.values.to_numpy(), owners.values.to_numpy()
                order = np.lexsort((starts, owners))
                starts, owners = starts[order], owners[order]
                for part in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(owners)) + 1):
                    rows += [(int(owners[part[0]]), doc_id, a, " ".join(words[a:b]), b - a)
                             for a, b in _runs(np.unique(starts[part]), window)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5,
                                                (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int32()))],
                names=["owner", "doc_id", "start", "words", "n_words"])
    return cut


def _tidy(text: str | None) -> str:
    """The words of a text with single spaces between them; only ASCII white space counts."""
    text = text or ""
    for blank in "\t\n\v\f\r":
        text = text.replace(blank, " ")
    while "  " in text:
        text = text.replace("  ", " ")
    return text.strip(" ")


def _split(text: str | None) -> list[str]:
    text = _tidy(text)
    return text.split(" ") if text else []


def _match(window: int):
    def match(references: pa.Table, readers: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton()
        for words in dict.fromkeys(references["reference"].to_pylist()):
            automaton.add(words.split(" "))
        known: dict[str, list[tuple[int, int]]] = {}
        rows = []
        for doc_id, start, words in zip(*(readers[c].to_pylist() for c in ("doc_id", "start", "words"))):
            if words not in known:
                sizes = np.array(automaton.matches(words.split(" ")))
                ends = np.flatnonzero((sizes >= window) & (np.r_[sizes[1:], 0] <= sizes))
                known[words] = [(int(e - sizes[e] + 1), int(e + 1)) for e in ends]
            rows += [(doc_id, start + a, start + b) for a, b in known[words]]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 3,
                                                        (pa.int64(), pa.int32(), pa.int32()))],
                        names=["doc_id", "start", "end"])
    return match


def repeated_spans(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Stretches of at least ``window`` words that an earlier document has, too.

    Returns ``doc_id, start, end`` in words; spans of a document may overlap. Words lie between
    ASCII white space and are compared as they are. Earlier means a smaller ``doc_id``;
    copies within one document don't count. Null and short texts, and rows without an id, have
    no spans. An id stands for one text; fully repeated rows are one document. Columns other than
    ``doc_id`` and ``text`` are not read.
    """
    texts = documents.select("doc_id", "text").where("doc_id is not null")
    anchors = stored(texts.mapInArrow(_list_anchors(window), "doc_id long, anchor long"), "anchors")
    shared = (anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("anchor"))
    of_document = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    candidates = stored(texts.join(of_document, "doc_id"), "documents-with-shared-anchors")

    windows = stored(candidates.mapInArrow(_list_windows(window), "doc_id long, start int, key long"), "windows")
    firsts = (windows.groupBy("key").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
              .where("owner < last").select("key", "owner"))
    owned = (windows.join(firsts, "key").groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "owner")).alias("found"))
             .select("doc_id", F.col("found.start").alias("starts"), F.col("found.owner").alias("owners")))
    runs = stored(candidates.select("doc_id", "text").join(owned, "doc_id").mapInArrow(
        _cut_out(window), "owner long, doc_id long, start int, words string, n_words int"), "runs")

    # A much-copied reference goes to several tasks, each with a part of its readers.
    tasks = (runs.groupBy("owner").agg(F.sum("n_words").alias("words"))
             .select("owner", (1 + F.floor(F.col("words") / STREAM_WORDS)).cast("int").alias("tasks")))
    readers = (runs.where("doc_id <> owner").join(tasks, "owner")
               .withColumn("task", F.pmod(F.xxhash64("doc_id"), "tasks").cast("int")))
    references = (runs.where("doc_id = owner").join(tasks, "owner")
                  .withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))))
    references = references.select("owner", "task", "words").toDF("of", "part", "reference")
    return (references.groupBy("of", "part")
            .cogroup(readers.select("owner", "task", "doc_id", "start", "words").groupBy("owner", "task"))
            .applyInArrow(_match(window), "doc_id long, start int, end int"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
            text = _tidy(text.as_py())
            if not spans:
                out.append((text.count(" ") + bool(text), 0, text))
                continue
            words = _split(text)
            gone = np.zeros(len(words), bool)
            for span in spans:
                gone[span["start"]:span["end"]] = True
            out.append((len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone) if not g)))
        columns = list(zip(*out)) or [[]] * 3
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
             pa.array(columns[2], pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])


def without_repeated_spans(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every document without its repeated spans: ``doc_id, n_words, n_removed, kept_text``.

    The words that are left are joined by single spaces; see :func:`repeated_spans`.
    """
    spans = (repeated_spans(documents, window).distinct().groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return (documents.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(_remove, "doc_id long, n_words long, n_removed long, kept_text string"))


def span_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages cost each of the ``documents``, with a digest of what is left."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return without_repeated_spans(documents).select("doc_id", "n_words", "n_removed",
                                                    F.sha2("kept_text", 256).alias("kept_sha256"))

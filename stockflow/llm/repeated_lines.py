"""Lines that repeat across a corpus, exactly or with one word changed.

Equal lines are found by their hash. For lines that differ in one word, each line emits a
key for every way to leave out one word, and lines with an equal key are joined. A line
within one edit of another shares its first or its second half with it, so only lines
that share a half with another line emit those keys.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stockflow.llm.tables import stored
from stockflow.llm.text import U64, RunHasher, Words, mix, signed, slices
from stockflow.sources.tables import table_path

#: By default, shorter lines are kept, as many are just ends of wrapped sentences, and only lines of
#: ``EDIT_WORDS`` words and more may differ in a word: in short ones, another word is another meaning.
LEAST_WORDS, EDIT_WORDS = 3, 8

#: On which side of an equal half the lines may differ.
_BEHIND, _BEFORE = 0, 1
_SIDE = np.array([0x1F, 0x2F], U64)
_CHANGED, _SHORTENED = U64(0x3F), U64(0x4F)


class _Lines(Words):
    """Words of a slice of texts, cut into lines at line feeds.

    Line ``i`` has the words from ``begin[i]`` up to ``stop[i]`` of text ``text[i]``, where it is
    number ``number[i]``, counted from 0. Lines without words are left out.
    """

    def __init__(self, column: pa.Array):
        super().__init__(column)
        feeds = np.flatnonzero(self.data == 10)
        feed = np.searchsorted(feeds, self.start)
        text = np.repeat(np.arange(len(column)), self.counts())
        new = np.ones(len(self), bool)
        new[1:] = (feed[1:] != feed[:-1]) | (text[1:] != text[:-1])
        self.begin = np.flatnonzero(new)
        self.stop = np.r_[self.begin[1:], len(self)] if len(self) else self.begin
        self.text = text[self.begin]
        self.number = feed[self.begin] - np.searchsorted(feeds, self.bounds[:-1])[self.text]


def _halves(words: np.ndarray, begin: np.ndarray, stop: np.ndarray, hasher: RunHasher) -> np.ndarray:
    """Keys of which any two lines within one edit share one, as rows of three.

    They are a line's halves, and the half that a line of one word less has instead. The
    lowest bit tells on which side of the half the lines may differ.
    """
    size = stop - begin
    half, odd = size // 2, size % 2 == 1

    def key(start, end, side):
        return (mix(hasher(words, start, end) + _SIDE[side]) & ~U64(1)) | side.astype(U64)

    behind, before = np.full(len(size), _BEHIND), np.full(len(size), _BEFORE)
    shorter = np.where(odd, half, half - 1)
    return np.stack([key(begin, begin + half, behind), key(stop - (size - half), stop, before),
                     key(np.where(odd, stop - shorter, begin), np.where(odd, stop, begin + shorter),
                         np.where(odd, before, behind))], axis=1)


_LINE = "doc_id long, text_key long, line int, n_words int, line_key long, halves array<long>"


def _list_lines(batches: Iterator[pa.RecordBatch], least_words: int, edit_words: int) -> Iterator[pa.RecordBatch]:
    hasher = RunHasher()
    for batch in (part for whole in batches for part in slices(whole, "text")):
        lines = _Lines(batch["text"])
        words = lines.hashes(hasher)
        size = lines.stop - lines.begin
        keep = np.flatnonzero(size >= least_words)
        begin, stop, size = lines.begin[keep], lines.stop[keep], size[keep]
        halves = signed(_halves(words, begin, stop, hasher))
        long = size >= edit_words
        bounds = np.r_[0, np.cumsum(np.where(long, 3, 0))]
        rows = pa.array(lines.text[keep])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()).take(rows), batch["text_key"].take(rows),
             pa.array(lines.number[keep].astype(np.int32)), pa.array(size.astype(np.int32)),
             pa.array(signed(hasher(words, begin, stop))),
             pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(halves[long].ravel()))],
            names=["doc_id", "text_key", "line", "n_words", "line_key", "halves"])


_VARIANT = "doc_id long, text_key long, line int, words string, changed array<long>, whole long, shortened array<long>"


def _leave_one_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of the wanted lines with one word changed (at its place) and with one left out."""
    hasher = RunHasher()
    for batch in (part for whole in batches for part in slices(whole, "text")):
        lines = _Lines(batch["text"])
        words = lines.hashes(hasher)
        wanted = [{x["line"]: x["edits"] for x in found} for found in batch["lines"].to_pylist()]
        out = []
        doc_ids, text_keys = batch["doc_id"].to_pylist(), batch["text_key"].to_pylist()
        for i in np.flatnonzero([n in wanted[t] for t, n in zip(lines.text, lines.number)]):
            a, b = lines.begin[i], lines.stop[i]
            line, at = words[a:b], np.arange(b - a)
            edits = wanted[lines.text[i]][lines.number[i]]
            # With an equal first half the edit lies behind it, and the other way round.
            places = at[(at >= (len(line) - 1) // 2 if _BEHIND in edits else False)
                        | (at < len(line) - len(line) // 2 if _BEFORE in edits else False)]
            around = mix(hasher(line, places * 0, places)) + hasher(line, places + 1, places * 0 + len(line))
            text = lines.data[lines.start[a]:lines.end[b - 1]].tobytes().decode("utf-8", "replace")
            out.append((doc_ids[lines.text[i]], text_keys[lines.text[i]], int(lines.number[i]), text,
                        signed(mix(around + _CHANGED)),
                        int(signed(mix(hasher(line, at[:1], at[-1:] + 1) ^ _SHORTENED))[0]),
                        signed(mix(hasher.without_each(line)[places] ^ _SHORTENED))))
        columns = list(zip(*out)) or [[]] * 7
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         names=["doc_id", "text_key", "line", "words", "changed", "whole", "shortened"])


#: Only ASCII white space ends a word, as in :class:`Words`.
_WORD = re.compile(r"[^ \t-\r]+")


def _one_edit(left: str, right: str) -> bool:
    """Whether two lines differ by at most one word put in, taken out or replaced."""
    a, b = _WORD.findall(left), _WORD.findall(right)
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def _verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pairs in batches:
        close = [_one_edit(a, b) for a, b in zip(pairs["words"], pairs["earlier_words"])]
        yield pairs.loc[np.array(close, bool), ["doc_id", "text_key", "line"]]


def repeated_lines(documents: DataFrame, least_words: int = LEAST_WORDS, edit_words: int = EDIT_WORDS) -> DataFrame:
    """Lines to remove: ``doc_id, text_key, lines`` with the numbers of a document's lines.

    Lines end at line feeds and are compared by their words, with A-Z lower-cased. A line goes
    if an earlier one (by ``doc_id``, then place) is equal, or differs by one word put in, taken out or
    replaced and both have at least ``edit_words`` words. Lines of fewer than
    ``least_words`` words always stay. Each line is judged on the input, not on what is left of it.

    Texts that are null, empty or without repeats give no row. ``text_key`` tells apart
    rows with one id and different texts; fully repeated rows count as one document. A
    missing id sorts first. Columns other than ``doc_id`` and ``text`` are not read.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    lines = stored(texts.mapInArrow(partial(_list_lines, least_words=least_words, edit_words=edit_words), _LINE), "lines")
    place = F.struct("doc_id", "text_key", "line")
    firsts = stored(lines.groupBy("line_key", "n_words")
                    .agg(F.min(place).alias("first"), F.min_by("halves", place).alias("halves")), "first-lines")

    halves = firsts.where(F.size("halves") > 0).select("first", F.explode("halves").alias("half"))
    shared = (halves.groupBy("half").agg(F.min("first").alias("low"), F.max("first").alias("high"))
              .where("low < high").select("half"))
    candidates = (halves.join(shared, "half")
                  .groupBy("first").agg(F.collect_set(F.col("half").bitwiseAND(1)).alias("edits"))
                  .groupBy("first.doc_id", "first.text_key").agg(F.collect_list(F.struct("first.line", "edits")).alias("lines")))
    variants = stored(_with_lines(texts, candidates).mapInArrow(_leave_one_out, _VARIANT), "line-variants")

    keys = variants.select(place.alias("place"), F.explode("changed").alias("key"), F.lit(0).alias("role")).union(
        variants.select(place.alias("place"), F.explode(F.array_distinct("shortened")).alias("key"),
                        F.lit(1).alias("role"))).union(
        variants.select(place.alias("place"), F.col("whole").alias("key"), F.lit(2).alias("role")))
    # A changed line matches changed lines; a shortened line matches whole ones, and they it.
    earliest = (keys.groupBy("key", F.when(F.col("role") == 1, 2).when(F.col("role") == 2, 1).otherwise(0).alias("role"))
                .agg(F.min("place").alias("earlier")))
    pairs = (keys.join(earliest, ["key", "role"]).where("earlier < place")
             .select("place", "earlier").distinct())
    words = variants.select(place.alias("place"), "words")
    close = (pairs.join(words, "place").join(words.toDF("earlier", "earlier_words"), "earlier")
             .select("place.*", "words", "earlier_words").mapInPandas(_verified, "doc_id long, text_key long, line int"))
    changed = close.distinct().select(place.alias("first"), F.lit(True).alias("near"))

    judged = firsts.select("line_key", "n_words", "first").join(changed, "first", "left")
    return (lines.select("line_key", "n_words", place.alias("place")).join(judged, ["line_key", "n_words"])
            .where("near or place <> first").select("place.*").distinct()
            .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list("line")).alias("lines")))


def _with_lines(texts: DataFrame, lines: DataFrame, how: str = "inner") -> DataFrame:
    lines = lines.select(F.col("doc_id").alias("of"), F.col("text_key").alias("of_text"), "lines")
    return texts.join(lines, (F.col("text_key") == F.col("of_text")) & F.col("doc_id").eqNullSafe(F.col("of")),
                      how).select(*texts.columns, "lines")


@F.pandas_udf(StringType())
def _without(texts: pd.Series, gone: pd.Series) -> pd.Series:
    """Texts without the lines of the given numbers; only needed where there are some."""
    def kept(text: str | None, numbers: np.ndarray) -> str | None:
        if text is None:
            return None
        lines = text.split("\n")
        stays = np.ones(len(lines), bool)
        stays[np.asarray(numbers, np.int64)] = False
        return "\n".join(compress(lines, stays))
    return pd.Series(list(map(kept, texts, gone)), dtype=object)


def without_repeated_lines(documents: DataFrame, least_words: int = LEAST_WORDS,
                           edit_words: int = EDIT_WORDS) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, and ``n_removed``, their number.

    All rows and columns stay; a text all of whose lines repeat becomes empty. A column
    that is itself called ``n_removed`` is replaced.
    """
    given = [c for c in documents.columns if c.lower() != "n_removed"]
    others = [F.col(c) for c in given if c not in ("doc_id", "text")]
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text",
                             F.struct(*others, F.lit(0).alias("n_removed")).alias("row"))
    gone = F.coalesce("lines", F.array().cast("array<int>"))
    kept = _without(F.when(F.size(gone) > 0, F.col("text")), gone)
    return (_with_lines(texts, repeated_lines(documents, least_words, edit_words), "left")
            .select(*[F.when(F.size(gone) > 0, kept).otherwise(F.col("text")).alias(c) if c == "text"
                      else F.col(c if c == "doc_id" else f"row.`{c}`") for c in given], F.size(gone).alias("n_removed")))


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table without lines that repeat an earlier one."""
    return without_repeated_lines(spark.read.parquet(table_path(data_dir, "documents")))

"""Token ids of a corpus in grammar-compressed shard files.

Texts are encoded with a given tokenizer and written as shards of bounded size. A shard is
compressed by a grammar: the most frequent pairs of neighbouring ids are replaced by new
ids, again and again, and the file stores these rules with the length that each id expands to.
From the lengths follows where any token of the original lies, so a range of tokens is
decoded without the rest of the shard.

A shard file is ``MAGIC``, then sizes, the documents' ids as little-endian 64-bit integers, and
little-endian unsigned 32-bit arrays: the document lengths, the two ids of each rule, the expanded length of each rule, and the compressed ids.
"""

from __future__ import annotations

import binascii
import os
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.tables import read_file, stored, write_file
from stockflow.llm.text import SLICE_BYTES, slices
from stockflow.session import new_run_dir
from stockflow.sources.tables import table_path

MAGIC = b"IDGRAMM1"
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
#: Text bytes that a shard holds, and shards that a task writes, on average.
SHARD_BYTES, SHARDS_PER_TASK = 2 << 20, 12
#: Stands for a missing ``doc_id``.
NO_ID = -1 << 63
#: A pair is replaced while it occurs this often.
LEAST_PAIRS = 16
PUNCTUATION = tuple(".,;:!?")
_SIZES = "<IIII"


def compress(ids: np.ndarray, first_new: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace frequent pairs by new ids from ``first_new`` on; returns the ids and the rules.

    One pass replaces many pairs at once. They are taken by falling frequency, each unless one
    of its ids already serves on the other side of a chosen pair: then no two occurrences
    overlap, and all can be replaced together. In a run of equal ids, every other pair counts.
    Passes go on until no pair is frequent.
    """
    rules = np.zeros((0, 2), np.int64)
    ids = ids.astype(np.int64)
    while len(ids) > 1:
        codes = (ids[:-1] << 32) | ids[1:]
        at = np.arange(len(codes))
        equal = ids[:-1] == ids[1:]
        begin = np.maximum.accumulate(np.where(np.r_[True, ~equal[:-1]], at, 0))
        apart = ~equal | ((at - begin) % 2 == 0)
        ordered = np.sort(codes[apart])
        start = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        count = np.diff(np.r_[start, len(ordered)])
        often = count >= LEAST_PAIRS
        pairs, count = ordered[start[often]], count[often]
        pairs = pairs[np.argsort(-count, kind="stable")]
        if not len(pairs):
            break
        side = np.zeros(first_new + len(rules), np.int8)
        chosen = []
        for pair in pairs.tolist():
            left, right = pair >> 32, pair & 0xFFFFFFFF
            if left == right and side[left] == 0:
                side[left] = 2
                chosen.append(pair)
            elif left != right and side[left] in (0, 1) and side[right] in (0, -1):
                side[left], side[right] = 1, -1
                chosen.append(pair)
        if not chosen:
            break
        order = np.sort(np.array(chosen))
        new = np.c_[order >> 32, order & 0xFFFFFFFF]
        maybe = np.flatnonzero(((side[ids[:-1]] == 1) & (side[ids[1:]] == -1)) | ((side[ids[:-1]] == 2) & equal & apart))
        at = np.minimum(np.searchsorted(order, codes[maybe]), len(order) - 1)
        hit = order[at] == codes[maybe]
        place, rule = maybe[hit], at[hit]
        ids[place] = first_new + len(rules) + rule
        keep = np.ones(len(ids), bool)
        keep[place + 1] = False
        ids = ids[keep]
        rules = np.r_[rules, new]
    return ids, rules


def expansions(rules: np.ndarray, first_new: int) -> np.ndarray:
    """What all rules stand for, one after the other, as ids below ``first_new``."""
    ids = rules.ravel()
    while (made := ids >= first_new).any():
        at = np.cumsum(made + 1) - made - 1
        out = np.empty(at[-1] + 1 + made[-1], np.int64)
        out[at[~made]] = ids[~made]
        pair = rules[ids[made] - first_new]
        out[at[made]], out[at[made] + 1] = pair[:, 0], pair[:, 1]
        ids = out
    return ids


def to_bytes(doc_ids: list[int | None], documents: list[np.ndarray], vocabulary: int) -> bytes:
    """A shard file of the ids of several documents."""
    named = np.array([NO_ID if i is None else i for i in doc_ids], "<i8")
    lengths = np.array([len(d) for d in documents], np.int64)
    ids, rules = compress(np.concatenate([*documents, np.zeros(0, np.int64)]), vocabulary)
    sizes = np.ones(vocabulary + len(rules), np.int64)
    for i, (left, right) in enumerate(rules.tolist(), vocabulary):
        sizes[i] = sizes[left] + sizes[right]
    head = MAGIC + struct.pack(_SIZES, vocabulary, len(lengths), len(rules), len(ids))
    return head + named.tobytes() + b"".join(a.astype("<u4").tobytes() for a in (lengths, rules.ravel(), sizes[vocabulary:], ids))


class Shard:
    """Random access to the ids in a shard file."""

    def __init__(self, data: bytes):
        if data[:len(MAGIC)] != MAGIC:
            raise ValueError("not a token shard")
        at = len(MAGIC) + struct.calcsize(_SIZES)
        self.vocabulary, documents, rules, ids = struct.unpack(_SIZES, data[len(MAGIC):at])
        self.doc_ids = [None if i == NO_ID else i for i in np.frombuffer(data, "<i8", documents, at).tolist()]
        numbers = np.frombuffer(data, "<u4", offset=at + 8 * documents).astype(np.int64)
        lengths, pairs, sizes, self.ids = np.split(numbers, np.cumsum([documents, 2 * rules, rules]))
        if len(self.ids) != ids:
            raise ValueError("token shard is cut short")
        self.bounds = np.r_[0, np.cumsum(lengths)]
        # Every id's stretch in one array: ids of the vocabulary, then what the rules stand for.
        self.plain = np.r_[np.arange(self.vocabulary), expansions(pairs.reshape(-1, 2), self.vocabulary)]
        self.size = np.r_[np.ones(self.vocabulary, np.int64), sizes]
        self.begin = np.cumsum(self.size) - self.size
        self.starts = np.r_[0, np.cumsum(self.size[self.ids])]

    def tokens(self, start: int, end: int) -> np.ndarray:
        """The ids from place ``start`` up to ``end`` of the shard."""
        first = np.searchsorted(self.starts, start, side="right") - 1
        last = np.searchsorted(self.starts, end, side="left")
        ids, offset = self.ids[first:last], self.starts[first:last] - self.starts[first]
        size = self.size[ids]
        found = self.plain[np.arange(size.sum()) + np.repeat(self.begin[ids] - offset, size)]
        return found[start - self.starts[first]:][:end - start]

    def document(self, number: int) -> np.ndarray:
        return self.tokens(self.bounds[number], self.bounds[number + 1])


class WordEncoder:
    """Encodes texts by their distinct pieces between spaces or line feeds, which it remembers for a while.

    Only for tokenizers that drop white space, so that no token spans two pieces.
    """

    REMEMBERED = 200_000

    def __init__(self, tokenizer_json: str):
        # Spark runs a task on every core already; more threads would only get in their way.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.ends_word = np.zeros(self.vocabulary, bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        """Each distinct piece's row in ``begin`` and ``size``, which tell its ids."""
        if len(self.known) > self.REMEMBERED:
            self._forget()
        fresh = [p for p in pieces if p not in self.known]
        if fresh:
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
            ids, size = self._encode(fresh)
            self.begin = np.r_[self.begin, len(self.ids) + np.cumsum(size) - size]
            self.size, self.ids = np.r_[self.size, size], np.r_[self.ids, ids]
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each has.

        Pieces of letters, with or without a sign behind, are encoded together, which is faster;
        the ends of words tell them apart again.
        """
        words = [1 if p.isalpha() else 2 if p[-1:] in PUNCTUATION and p[:-1].isalpha() else 0 for p in pieces]
        plain = [p for p, n in zip(pieces, words) if n]
        found = self._ids([" ".join(plain[i:i + 500]) for i in range(0, len(plain), 500)])[0]
        ends = np.flatnonzero(self.ends_word[found])[np.cumsum([n for n in words if n], dtype=np.int64) - 1] + 1 \
            if self.ends_word[found].sum() == sum(words) else None
        if ends is None or not len(ends):
            return self._ids(pieces)
        other, other_size = self._ids([p for p, n in zip(pieces, words) if not n])
        together = np.array(words) > 0
        size = np.empty(len(pieces), np.int64)
        size[together], size[~together] = np.diff(np.r_[0, ends]), other_size
        ids = np.empty(size.sum(), np.int64)
        source = np.repeat(together, size)
        ids[source], ids[~source] = found, other
        return ids, size

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, coded), np.int64, len(coded))
        return np.fromiter(chain.from_iterable(coded), np.int64, size.sum()), size

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        lines = pa.compute.replace_substring(texts.cast(pa.large_string()).fill_null(""), "\n", " ")
        pieces = pa.compute.split_pattern(lines, " ")
        coded = pieces.flatten().dictionary_encode()
        index = self._numbers(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        length = self.size[index]
        bounds = np.r_[0, np.cumsum(length)]
        ids = self.ids[np.arange(bounds[-1]) - np.repeat(bounds[:-1] - self.begin[index], length)]
        edges = bounds[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()]
        return [np.r_[ids[a:b], END_ID] for a, b in zip(edges[:-1], edges[1:])]


def write_token_shards(documents: DataFrame, tokenizer_json: str, folder: str,
                       shard_bytes: int = SHARD_BYTES) -> None:
    """Encode ``documents`` and write them as shard files, in ascending order of ``doc_id``.

    Each text (null is empty) gets the end id 2 behind it. File names sort like the documents in
    them. Missing ids come first, and rows of equal ids lie in the order of their texts. No
    task holds more than one shard, however long the corpus or common an id is.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = int(1 + size // (SHARDS_PER_TASK * shard_bytes))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json)
        number, part, held = TaskContext.get().partitionId(), 0, 0
        ids: list[int | None] = []
        found: list[np.ndarray] = []
        for rows in (part for whole in batches
                     for part in slices(whole, "text", min(SLICE_BYTES, shard_bytes))):
            ids += rows["doc_id"].to_pylist()
            found += encoder(rows["text"])
            held += rows["text"].nbytes
            if held >= shard_bytes:
                write_file(folder, f"{number:08d}-{part:06d}.tokens", to_bytes(ids, found, encoder.vocabulary))
                ids, found, part, held = [], [], part + 1, 0
        if ids:
            write_file(folder, f"{number:08d}-{part:06d}.tokens", to_bytes(ids, found, encoder.vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32())], names=["part"])

    write_file(folder, "_started", b"")
    (documents.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(ranges, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(encode, "part int").write.format("noop").mode("overwrite").save())


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every document of a folder of shards: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the tokens of all documents before it. Tasks get the names of files and open one
    after the other, so that none holds the content of several.
    """
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch.path:
                shard = Shard(read_file(folder, path.rsplit("/", 1)[1]))
                ids = shard.tokens(0, shard.bounds[-1]).astype("<u4")
                yield pd.DataFrame({
                    "path": path, "doc_id": pd.array(shard.doc_ids, "Int64"),
                    "place": shard.bounds[:-1], "n_tokens": np.diff(shard.bounds),
                    "ids_crc32": [binascii.crc32(ids[a:b]) for a, b in zip(shard.bounds[:-1], shard.bounds[1:])]})

    files = spark.read.format("binaryFile").load(folder).select("path")
    documents = stored(files.mapInPandas(
        decode, "path string, doc_id long, place long, n_tokens long, ids_crc32 long"), "decoded")
    # One row per file goes into this window, not one per document.
    before = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    starts = (documents.groupBy("path").agg(F.sum("n_tokens").alias("tokens"))
              .select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base")))
    return documents.join(starts, "path").select(
        "doc_id", (F.col("base") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ``documents`` table as token shards and read every document back.

    ``tokenizers`` is the folder of tokenizer files; by default ``TOKENIZER_DIR`` names it.
    """
    folder = new_run_dir(spark, "token-shards")
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        write_token_shards(spark.read.parquet(table_path(data_dir, "documents")), file.read(), folder)
    return read_token_shards(spark, folder)

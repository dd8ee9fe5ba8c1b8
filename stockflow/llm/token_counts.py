"""How many tokens each document has, without making any token ids.

A text's tokens are found by merging: it starts as one symbol per character, and the
neighbours whose union ranks lowest in the vocabulary become one symbol, again and again.
A heap gives the next pair and a linked list its neighbours. The count is the number of
symbols at the start less the number of merges.

Two characters that stand side by side in no piece of the vocabulary are never merged.
Texts are cut there, and since the parts are mostly words that occur over and over, each
is merged once and its count remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stockflow.llm.text import slices
from stockflow.sources.tables import table_path

MODEL_FILE = "piece_bpe_32k.model"
#: A document with more tokens doesn't fit into one context.
CONTEXT_TOKENS = 4096
#: A worker remembers this many words of at most this many characters; others are merged anew.
WORDS_KEPT, LONGEST_KEPT = 1 << 20, 48
SPACE = "▁"
#: Latin letters, or other characters, each with the spaces before them.
LATIN = "a-zA-ZÀ-ɏ"
WORD = re.compile(rf"{SPACE}*[{LATIN}]+|{SPACE}*[^{LATIN}{SPACE}\n]+|{SPACE}+|\n+")


class TokenCounter(dict):
    """Token count of each word, worked out when first asked for.

    Made for byte-pair models that spell characters outside the vocabulary as UTF-8 bytes.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.processor = p = SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(p.vocab_size()) if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i))]
        self.rank = {p.id_to_piece(i): -p.get_score(i) for i in ids}
        self.joined = {piece[i:i + 2] for piece in self.rank for i in range(len(piece) - 1)}
        if len(ids) == p.vocab_size() - 3 or any(c not in self.rank for pair in self.joined for c in pair):
            raise ValueError("the model must have byte pieces, and every character of its pieces as a piece")
        # Words can be counted one by one unless some piece reaches from one into the next.
        self.words = WORD if all(map(WORD.fullmatch, self.joined)) else re.compile("(?s).+")

    def __missing__(self, word: str) -> int:
        pairs = list(map(add, word, word[1:]))
        if self.joined.issuperset(pairs):
            count = self._merged(word, pairs)
        else:
            cuts = [i for i, pair in enumerate(pairs, 1) if pair not in self.joined]
            count = sum(self._merged(word[a:b], pairs[a:b - 1]) for a, b in zip([0, *cuts], [*cuts, len(word)]))
        if len(word) <= LONGEST_KEPT:
            if len(self) >= WORDS_KEPT:
                self.clear()
            self[word] = count
        return count

    def _merged(self, part: str, pairs: list[str]) -> int:
        """Tokens of a part, given its pairs of neighbours, all of which may merge."""
        n = len(part)
        if n == 1:
            return 1 if part in self.rank else len(part.encode())
        rank = self.rank.get
        # A symbol is known by its first character: ``end`` has where it stops, ``before`` the symbol on its left.
        end, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(r, i, i + 2) for i, r in enumerate(map(rank, pairs)) if r is not None]
        heapify(heap)
        merges = 0
        while heap:
            _, left, stop = heappop(heap)
            right = end[left]
            if not right or right >= stop or end[right] != stop:
                continue  # one of the two has merged with another symbol meanwhile
            merges += 1
            end[left], end[right] = stop, 0
            if stop < n:
                before[stop] = left
                if (r := rank(part[left:end[stop]])) is not None:
                    heappush(heap, (r, left, end[stop]))
            if left and (r := rank(part[before[left]:stop])) is not None:
                heappush(heap, (r, before[left], stop))
        return n - merges

    def counts(self, texts: list[str]) -> list[int]:
        return [sum(map(self.__getitem__, self.words.findall(text))) for text in self.processor.normalize(texts)]


@lru_cache(maxsize=1)
def _counter(model: bytes) -> TokenCounter:
    """One counter for all tasks of a Python worker, so that it learns common words only once."""
    return TokenCounter(model)


def token_counts(documents: DataFrame, model: bytes) -> DataFrame:
    """Size of each document in bytes and tokens: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``model`` is the content of a sentencepiece byte-pair model. No begin, end or other special
    token is added, and the names of such tokens are ordinary text. Texts are counted whole; null
    and empty ones have no tokens. ``over_limit`` marks documents of more than 4096 tokens.
    There is one row for every input row, repeated ones and those without an id included;
    other columns are not read. Nothing is exchanged between tasks.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for rows in (part for whole in batches for part in slices(whole, "text")):
            texts = rows["text"].fill_null("").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["n_bytes"], pa.array(counter.counts(texts), pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    texts = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    schema = texts.select("doc_id", "n_bytes", F.lit(0).cast("long").alias("n_tokens")).schema
    return texts.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def counted_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table.

    ``tokenizers`` is the folder of tokenizer files; by default ``TOKENIZER_DIR`` names it.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return token_counts(spark.read.parquet(table_path(data_dir, "documents")), file.read())

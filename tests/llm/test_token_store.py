import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockflow.llm import token_store as t

from .brute import documents, prose


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], t.TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


ODD = ["", None, " ", "a", "Don't stop, it's 5 o'clock!", "tab\tand\nline  two", "ÀÉ ß ΣΑΣ ῲ İ", "中文 字", "x́y é.",
       "<|endoftext|> <|startoftext|>a", "wait... what?! #tag ab's ab'd.", "nul\x00   nbsp em", "🙂🙂 ok🙂"]


def test_encodes_like_the_tokenizer_itself(tokenizer_json):
    plain = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(2)
    texts = ODD + [" ".join(rng.choice(ODD[3:]) for _ in range(9)) for _ in range(50)]
    want = [plain.encode(x or "", add_special_tokens=False).ids + [2] for x in texts]
    encoder = t.WordEncoder(tokenizer_json)
    for _ in range(2):
        assert [d.tolist() for d in encoder(pa.array(texts, pa.string()))] == want


def test_compressed_ids_come_back_whole_and_in_part():
    rng = np.random.default_rng(3)
    phrases = [rng.integers(0, 50, rng.integers(2, 12)) for _ in range(12)]
    docs = [np.concatenate([phrases[i] for i in rng.integers(0, 12, n)] or [np.zeros(0, int)]) for n in (0, 400, 1, 900)]
    docs += [np.zeros(3000, int), np.zeros(0, int)]
    data = t.to_bytes([5, 6, None, 8, 9, 10], docs, 50)
    shard, flat = t.Shard(data), np.concatenate(docs)
    assert len(data) < len(flat) * 4 * 0.6 and shard.doc_ids == [5, 6, None, 8, 9, 10]
    assert all((shard.document(i) == d).all() and len(shard.document(i)) == len(d) for i, d in enumerate(docs))
    for _ in range(200):
        a, b = sorted(rng.integers(0, len(flat) + 1, 2))
        assert (shard.tokens(a, b) == flat[a:b]).all()
    assert len(t.Shard(t.to_bytes([], [], 50)).tokens(0, 0)) == 0
    with pytest.raises(ValueError):
        t.Shard(b"something else")


def test_documents_come_back_in_order(spark, scratch, tokenizer_json):
    texts = dict(enumerate(ODD, 3)) | {i: " ".join(prose(i, i)) for i in range(40, 90)}
    df = documents(spark, texts).union(documents(spark, {60: texts[60], None: "no id"})).withColumn("path", F.lit(1))
    folder = os.path.join(scratch, "shards")
    t.write_token_shards(df.repartition(5), tokenizer_json, folder, shard_bytes=1500)
    rows = sorted(t.read_token_shards(spark, folder).collect(), key=lambda r: r.start)
    plain, at = Tokenizer.from_str(tokenizer_json), 0
    order = [(None, "no id")] + sorted([*texts.items(), (60, texts[60])], key=lambda x: x[0])
    assert len(rows) == len(order) and len(os.listdir(folder)) > 5
    for row, (i, text) in zip(rows, order):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (i, at, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)


def test_no_documents(spark, scratch, tokenizer_json):
    folder = os.path.join(scratch, "none")
    t.write_token_shards(documents(spark, {1: "a"}).limit(0), tokenizer_json, folder)
    assert t.read_token_shards(spark, folder).collect() == []


def test_long_copies_and_runs_shrink_to_few_ids():
    passage = np.random.default_rng(4).permutation(1000)[:200]
    for ids in (np.tile(passage, 40), np.zeros(5000, int)):
        short, rules = t.compress(ids, 1000)
        assert len(short) < 100
        data = t.Shard(t.to_bytes([1], [ids], 1000))
        assert (data.document(0) == ids).all()


def test_reading_passes_no_whole_file_through_spark(spark, scratch, tokenizer_json):
    folder = os.path.join(scratch, "large")
    t.write_token_shards(documents(spark, {1: "some words", 2: "more"}), tokenizer_json, folder)
    limit = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(limit, "10")
    try:
        assert sorted(r.doc_id for r in t.read_token_shards(spark, folder).collect()) == [1, 2]
    finally:
        spark.conf.unset(limit)

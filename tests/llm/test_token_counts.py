import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stockflow.llm import token_counts as t

from .brute import by_id, documents


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], t.MODEL_FILE), "rb") as file:
        return file.read()


def test_counts_equal_the_tokenizer(spark, model):
    rng = random.Random(3)
    signs = "   \n\t\r\xa0▁aethnrsoi.,_('{中文é<>0x1ABCﬁ🙂́"
    texts = ["", None, " ", "    ", "<s> a </s><unk><0x0A>", "the theatre's  therapist", "aaaaaaaaaaaa",
             "===== ---- ....", "naïve ＦＵＬＬ ｗｉｄｔｈ", "a\0b", "word " * 5000, "nospace" * 20000]
    texts += ["".join(rng.choice(signs) for _ in range(rng.randrange(80))) for _ in range(500)]
    wanted = SentencePieceProcessor(model_proto=model)
    got = by_id(t.token_counts(documents(spark, texts), model))
    for i, text in enumerate(texts, 1):
        tokens = len(wanted.encode(text or ""))
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (tokens, len((text or "").encode()), tokens > 4096)


def test_all_documents_of_a_folder(spark, small_dir, model):
    wanted = SentencePieceProcessor(model_proto=model)
    rows = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()
    got = by_id(t.counted_documents(spark, small_dir))
    assert {i: r.n_tokens for i, r in got.items()} == {r.doc_id: len(wanted.encode(r.text or "")) for r in rows}


def test_forgetting_words_changes_nothing(model, monkeypatch):
    texts = ["one two three one two three, one!", "four one"]
    whole = t.TokenCounter(model).counts(texts)
    monkeypatch.setattr(t, "WORDS_KEPT", 2)
    assert t.TokenCounter(model).counts(texts) == whole


def test_no_rows_repeated_rows_and_clashing_columns(spark, model):
    df = documents(spark, {1: "a b", None: "b"}).withColumn("n_tokens", F.lit("x")).withColumn("n_bytes", F.lit(None))
    got = t.token_counts(df.union(df), model)
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in got.collect()) == [(0, 1, 1)] * 2 + [(1, 3, 2)] * 2
    assert t.token_counts(df.limit(0), model).collect() == []

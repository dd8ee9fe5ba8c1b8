"""Runs the whole pipeline over a small corpus with one case for every stage; texts are made up."""

import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

from .brute import documents, prose


@pytest.fixture()
def corpus(spark, scratch):
    texts = {i: " ".join(prose(i, 60)) for i in range(200)}
    for i in range(0, 200, 5):
        texts[i] += " blorkish"
    boilerplate = " ".join(prose(900, 10))
    texts[301] = f"{texts[1]}\n{boilerplate}\n{' '.join(prose(905, 50))}"
    texts[302] = f"{' '.join(prose(901, 50))}\n{boilerplate}"
    near = prose(902, 120)
    texts[303] = "\n".join(" ".join(near[i:i + 10]) for i in range(0, 120, 10))
    texts[304] = "\n".join(" ".join(near[i:i + 15]) for i in range(0, 120, 15))
    texts[305] = " ".join(prose(903, 40) + prose(904, 20))
    texts |= {306: None, 307: ""}
    page = [" ".join(prose(910 + i, 12)) for i in range(10)]
    for i in range(3):  # near copies of many lines, each with one line of its own
        texts[310 + i] = "\n".join([*page[:9], " ".join(prose(930 + i, 12))])
    texts[313] = "\n".join([page[0], *(" ".join(prose(940 + i, 12)) for i in range(3))])
    documents(spark, texts).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int") \
        .write.parquet(os.path.join(scratch, "labels.parquet"))
    spark.createDataFrame([(1, " ".join(prose(904, 20)))], "item_id long, text string") \
        .write.parquet(os.path.join(scratch, "benchmark.parquet"))
    return scratch


def test_every_stage_does_its_part(spark, corpus):
    docs = spark.read.parquet(os.path.join(corpus, "documents.parquet"))
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, corpus)
        path = os.path.join(corpus, name)
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        if name != "packing":
            assert docs.columns == columns
            left[name] = {r.doc_id: r for r in docs.collect()}
    assert set(left["toxicity"]) == {i for i in range(200) if i % 5} | set(range(301, 308)) | set(range(310, 314))
    lines = left["line dedup"]
    # Copies of whole pages go, and so do texts without words; what shares a line with them stays.
    assert set(left["toxicity"]) - set(lines) == {306, 307, 311, 312}
    assert lines[310].text.count("\n") == 9 and lines[313].text.count("\n") == 2
    assert lines[301].text.count("\n") == 1 and lines[302].text == " ".join(prose(901, 50))
    assert lines[302].n_chars == len(lines[302].text)
    assert set(lines) - set(left["near duplicates"]) == {304}
    assert set(left["near duplicates"]) - set(left["decontamination"]) == {305}
    assert {r.doc_id for r in docs.collect()} == set(left["decontamination"])


def test_run_returns_the_packed_pieces(spark, corpus):
    assert {"doc_id", "context_id", "offset"} <= set(corpus_pipeline.run(spark, corpus).columns)

"""Turn raw documents into packed training contexts, one cleaning stage after another.

``run`` applies the stages to the ``documents`` table of a data folder. Each stage's result
is written to the session's shared folder before the next one starts, so a lost
executor costs no finished stage. All stages but the last return the columns of
``documents``; ``n_chars`` follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.contamination import contamination
from stockflow.llm.near_duplicates import near_duplicates
from stockflow.llm.packing import pack_documents
from stockflow.llm.repeated_lines import without_repeated_lines
from stockflow.llm.tables import stored
from stockflow.llm.toxicity import REJECT_AT, held_out, learn_toxicity, score_toxicity
from stockflow.sources.tables import table_path

#: A document that repeats this share of its text from earlier ones is a copy.
COPIED = 0.8


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but those with a rejected ``doc_id``; a document without an id stays."""
    return docs.join(stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the learned lexicon finds toxic."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out())
    return _without(docs, score_toxicity(docs, learn_toxicity(docs, labels)).where(F.col("score") >= REJECT_AT))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines out of texts that repeat a line of an earlier document.

    What is left of a copy no longer looks like its original, so a document that loses
    ``COPIED`` of its text or more goes as a whole, as do those without any word.
    """
    cleaned = without_repeated_lines(docs.withColumn("_given", F.length("text")))
    lost = F.when(F.col("n_removed") > 0, 1 - F.length("text") / F.col("_given")).otherwise(0)
    return (cleaned.where((lost < COPIED) & F.col("text").rlike(r"[^ \t-\r]"))
            .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long"))
                        .otherwise(F.col("n_chars"))).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return _without(docs, contamination(docs, benchmark).where("contaminated"))


def pack_contexts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left, which has no near copies, into contexts of equal size; returns the place of every piece."""
    return pack_documents(docs, near_copies=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_contexts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; returns the packed pieces."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

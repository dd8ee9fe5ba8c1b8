"""Toxicity scores from a learned, weighted lexicon.

Texts are folded first: letter case, look-alike letters of other scripts and digits
used as letters are undone. An Aho-Corasick automaton then finds all lexicon terms in
one pass over the text. A term is the beginning of a word, so it also covers inflected
forms. A hit inside an exception phrase, which occurs in harmless texts, doesn't count.
The summed weights, on their own and normalised by length, give the score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.sources.tables import table_path

#: Letters of other scripts that look like the Latin letter below them.
LOOK_ALIKE = "аеорсхуіѕјһԁɡкмтвнαοιρτυκενχ"
LATIN_FORM = "aeopcxyisjhdgkmtbhaoiptukevx"
#: Digits and signs written in place of a letter.
SUBSTITUTE = "0134578@$"
MEANT = "oieastbas"

FOLD = ({i: " " for i in range(128) if not chr(i).isalnum()}
        | {0xFF41 + i: chr(97 + i) for i in range(26)}
        | str.maketrans(LOOK_ALIKE + SUBSTITUTE, LATIN_FORM + MEANT))

PREFIXES = range(4, 11)
REJECT_AT = 0.3


def fold(text: str | None) -> str:
    """Text as the lexicon sees it: folded letters, with a space around every word."""
    return f" {(text or '').lower().translate(FOLD)} "


@dataclass
class ToxicityModel:
    """``terms``: weights of word beginnings, each after a space. ``exceptions``: harmless
    two-word phrases. ``coefficients``: of the logistic score."""

    terms: dict[str, float]
    exceptions: list[str]
    coefficients: list[float]

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), 0.0))
        if len(found):
            found.make_automaton()
        return found


def _hits(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, float]]:
    """Start and weight of every term outside exception phrases."""
    if not len(automaton):
        return []
    found = [(end - size + 1, end, weight) for end, (size, weight) in automaton.iter(text)]
    harmless = [(start, end) for start, end, weight in found if not weight]
    return [(start, weight) for start, end, weight in found
            if weight and not any(a <= start and end <= b for a, b in harmless)]


def _features(texts: pd.Series, automaton: ahocorasick.Automaton) -> np.ndarray:
    """For each text 1, its summed weight and its weight per hundred words (both as logarithms)."""
    rows = []
    for text in map(fold, texts):
        weight = sum(w for _, w in _hits(text, automaton))
        rows.append((1.0, np.log1p(weight), np.log1p(100 * weight / (1 + len(text.split()))) if weight else 0.0))
    return np.array(rows).reshape(-1, 3)


def _probability(features: np.ndarray, coefficients: list[float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ np.array(coefficients), -30, 30)))


def _fit(features: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> list[float]:
    """Logistic regression by Newton's method, with a small penalty."""
    w = np.zeros(features.shape[1])
    for _ in range(50):
        p = _probability(features, w)
        slope = features.T @ (counts * (toxic - p)) - 0.1 * w
        curve = (features * (counts * p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w.tolist()


def _document_counts(train: DataFrame, prepare: Callable[[], Callable[[str], set[str]]]) -> DataFrame:
    """In how many toxic and other documents each pattern occurs.

    ``prepare`` is called once per task and returns what finds a text's patterns.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        patterns = prepare()
        for batch in batches:
            found = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.text, batch.toxic):
                found[int(toxic)].update(patterns(fold(text)))
            keys = list(found[0] | found[1])
            yield pd.DataFrame({"pattern": keys, "toxic": [found[1][k] for k in keys],
                                "clean": [found[0][k] for k in keys]})

    return (train.mapInPandas(count, "pattern string, toxic long, clean long")
            .groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _beginnings(text: str) -> set[str]:
    return {f" {word[:n]}" for word in set(text.split()) for n in PREFIXES if len(word) >= n}


def learn_toxicity(documents: DataFrame, labels: DataFrame, *, sample_rows: int = 20_000,
                   min_documents: int = 8, min_log_odds: float = 3.0) -> ToxicityModel:
    """Fit the lexicon and the score to labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are ignored, and an id
    with several labels counts as toxic if one says so). At most ``sample_rows`` of them are
    used, chosen by a hash of the id. A term must occur in ``min_documents`` toxic
    documents and be ``exp(min_log_odds)`` times as frequent there as in others. Of the
    beginnings of a word that tell the same, the longest one is kept.
    """
    sample = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    train = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    totals = {r.toxic: r["count"] for r in train.groupBy("toxic").count().collect()}
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)

    odds = F.log(((F.col("toxic") + 0.5) / (n_toxic + 1)) / ((F.col("clean") + 0.5) / (n_clean + 1)))
    rows = (_document_counts(train, lambda: _beginnings).where(F.col("toxic") >= min_documents)
            .withColumn("weight", odds).where(F.col("weight") >= min_log_odds).collect())
    found = {r.pattern: r for r in rows}
    terms: dict[str, float] = {}
    for term in sorted(found, key=len):
        if any(term[:n] in terms for n in range(PREFIXES[0] + 1, len(term))):
            continue
        longest = max((t for t in found if t.startswith(term) and found[t].toxic >= 0.95 * found[term].toxic), key=len)
        terms[longest] = found[longest].weight
    terms = {t: w for t, w in terms.items() if not any(t != o and t.startswith(o) for o in terms)}

    model = ToxicityModel(terms, [], [])
    if terms:
        phrases = _document_counts(train, lambda: partial(_phrases, automaton=model.automaton()))
        model.exceptions = sorted(r.pattern for r in phrases.where((F.col("clean") >= min_documents)
                                                                   & (odds <= 0)).collect())

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = model.automaton()
        for batch in batches:
            x = _features(batch.text, automaton).round(2)
            yield pd.DataFrame({"weight": x[:, 1], "density": x[:, 2], "toxic": batch.toxic})

    rows = (train.mapInPandas(examples, "weight double, density double, toxic int")
            .groupBy("weight", "density", "toxic").count().toPandas()
            .sort_values(["weight", "density", "toxic"]))
    x = np.column_stack([np.ones(len(rows)), rows.weight, rows.density])
    model.coefficients = _fit(x, rows.toxic.to_numpy(float), rows["count"].to_numpy(float))
    return model


def _phrases(text: str, automaton: ahocorasick.Automaton) -> set[str]:
    """Word pairs around each term, as candidates for exception phrases."""
    found = set()
    for start, _ in _hits(text, automaton):
        before = text[:start].rsplit(None, 1)[-1:]
        after = text[start:start + 400].split(None, 2)[:2]
        found |= {f" {' '.join(pair)} " for pair in (before + after[:1], after) if len(pair) == 2}
    return found


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) for every row.

    Null and blank texts get the score of a text without terms. Repeated rows are scored
    alike, and other columns are not read.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = model.automaton()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id.astype("Int64"),
                                "score": _probability(_features(batch.text, automaton), model.coefficients)})
    return documents.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")


def held_out(folds: int = 4) -> F.Column:
    """Whether a document is kept from learning: one of ``folds`` parts by its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 2, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the ``documents`` table with what its training part's labels teach."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out())
    return (score_toxicity(documents, learn_toxicity(documents, labels))
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= REJECT_AT).cast("int").alias("predicted")))

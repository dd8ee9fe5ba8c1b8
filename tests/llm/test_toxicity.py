"""The insults and labels here are made up for the tests."""

import random

from pyspark.sql import functions as F

from stockflow.llm.toxicity import ToxicityModel, fold, learn_toxicity, score_toxicity

from .brute import documents, prose


def labelled(spark, seed, n):
    rng = random.Random(seed)
    texts, labels = {}, []
    for i in range(n):
        words = prose(seed * 10_000 + i, rng.randrange(20, 80))
        toxic = i % 5 == 0
        for _ in range(rng.randrange(1, 4)):
            at = rng.randrange(len(words))
            words[at:at] = [rng.choice(["blorkish", "blorked", "snuzzle"])] if toxic else ["snuzzle", "pie"] * (i % 8 == 1)
        texts[i] = " ".join(words)
        labels.append((i, int(toxic)))
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_learns_terms_and_exceptions_and_holds_on_new_texts(spark):
    model = learn_toxicity(*labelled(spark, 1, 400), min_log_odds=1.0)
    assert " blork" in {t[:6] for t in model.terms}
    assert any(t.startswith(" snuz") for t in model.terms)
    assert " snuzzle pie " in model.exceptions
    documents_, labels = labelled(spark, 2, 200)
    scores = score_toxicity(documents_, model).join(labels, "doc_id").collect()
    wrong = sum((r.score >= 0.3) != bool(r.toxic) for r in scores)
    assert wrong <= 4


def test_disguised_words_count_and_long_texts_dilute(spark):
    assert fold("Bl0rk!") == fold("blоrk ") == " blork  "
    model = ToxicityModel({" blork": 3.0}, [" blork pie "], [-3.0, 1.0, 1.0])
    texts = {1: "a blork", 2: "a BL0RKS", 3: "a blork pie", 4: None, 5: "", 6: "a blork " + "and " * 9000, 7: "ablork"}
    df = documents(spark, texts).union(documents(spark, {1: "a blork", None: "x"})).withColumn("score", F.lit("other"))
    rows = score_toxicity(df, model).collect()
    assert len(rows) == 9
    score = {r.doc_id: r.score for r in rows}
    assert score[1] == score[2] > score[6] > score[3] == score[4] == score[5] == score[7] == score[None]
    assert score_toxicity(df.limit(0), model).collect() == []


def test_without_labels_all_texts_score_alike(spark):
    df, labels = labelled(spark, 3, 10)
    odd = labels.limit(0).union(spark.createDataFrame([(None, 1), (3, None)], labels.schema))
    assert len({r.score for r in score_toxicity(df, learn_toxicity(df, odd)).collect()}) == 1

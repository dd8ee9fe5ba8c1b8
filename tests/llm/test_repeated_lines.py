import random

import pytest
from pyspark.sql import functions as F

from stockflow.llm.repeated_lines import without_repeated_lines

from .brute import by_id, documents, lower_ascii, prose, words


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(texts, edit_words=8):
    earlier, out = [], {}
    for i in sorted(texts):
        kept = []
        for line in (texts[i] or "").split("\n"):
            w = words(lower_ascii(line))
            repeats = len(w) >= 3 and any(w == e or min(len(w), len(e)) >= edit_words and word_edits(w, e) <= 1 for e in earlier)
            if not repeats:
                kept.append(line)
            earlier.append(w)
        out[i] = "\n".join(kept)
    return out


@pytest.mark.parametrize("edit_words", [8, 3])
def test_lines_go_as_when_comparing_all_pairs(spark, edit_words):
    rng = random.Random(3)
    pool = [prose(i, rng.choice([1, 2, 3, 5, 7, 8, 9, 12, 13, 30]), 30) for i in range(40)]
    texts = {}
    for i in range(60):
        lines = []
        for _ in range(rng.randrange(0, 7)):
            line = list(rng.choice(pool))
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at = rng.randrange(len(line) + 1)
                edit = rng.randrange(3)
                line[at:at + (edit > 0)] = [f"x{rng.randrange(5)}"] * (edit < 2)
                line = line or ["left"]
            lines.append(rng.choice([" ", "  "]).join(line).capitalize())
        texts[i * 3] = rng.choice(["\n", "\n\n"]).join(lines)
    # Only ASCII white space ends a word, so each number with its non-breaking space is one.
    texts |= {500: "the stock of this shelf is 12\xa0000 units today", 501: "the stock of this shelf is 13\xa0500 units today"}
    got = by_id(without_repeated_lines(documents(spark, texts), edit_words=edit_words))
    assert {i: r.text for i, r in got.items()} == expected(texts, edit_words)
    assert got[501].text == ""
    assert any(r.n_removed for r in got.values())


def test_odd_rows(spark):
    line = " ".join(prose(1, 9))
    df = documents(spark, {1: None, 2: "", 3: line, 5: f"{line}\n\nends\n"}).union(documents(spark, {3: line, None: line}))
    df = df.withColumn("lines", F.lit("kept out")).withColumn("of", F.lit(1))
    got = sorted((r.doc_id or 0, r.text, r.of) for r in without_repeated_lines(df).where("text is not null").collect())
    assert got == [(0, line, 1), (2, "", 1), (3, "", 1), (3, "", 1), (5, "\nends\n", 1)]
    assert without_repeated_lines(df.limit(0)).collect() == []


def test_texts_that_share_an_id_lose_only_their_own_lines(spark):
    first, second, third = (" ".join(prose(i, 9)) for i in range(3))
    df = documents(spark, {1: first, 2: f"{first}\n{second}"}).union(documents(spark, {2: f"{third}\n{first}"}))
    got = sorted(r.text for r in without_repeated_lines(df).where("doc_id = 2").collect())
    assert got == sorted([second, third])


def test_short_lines_go_when_asked_for(spark):
    df = documents(spark, {1: "menu\none", 2: "menu\ntwo"})
    assert by_id(without_repeated_lines(df, least_words=1))[2].text == "two"


def test_a_text_of_very_many_repeated_lines(spark):
    lines = [" ".join(prose(i, 4, 9)) for i in range(200)] * 500
    df = documents(spark, {1: "\n".join(lines[:200]), 2: "\n".join([*lines, "and this one stays"])})
    assert by_id(without_repeated_lines(df))[2].text == "and this one stays"

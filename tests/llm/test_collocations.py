import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockflow.llm import collocations as c

from .brute import DOCUMENTS, lower_ascii


def expected(rows, longest, least, best):
    """Collocations from plain counts of all phrases."""
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out, candidates = [], {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= least}
    inside = Counter()
    for (lang, words), a in candidates.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                inside[lang, words[i:i + k]] = max(inside[lang, words[i:i + k]], a)
    for lang in total:
        found = []
        for (of, words), a in candidates.items():
            if of == lang and 100 * inside[lang, words] < 50 * a:
                cuts = [(1_000_000 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
        out += [(lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:best], 1)]
    return sorted(out)


def texts():
    rng = random.Random(4)
    vocabulary = ["the", "The", "of", "new", "york", "city", "été", "x-y", "ß", "中文", "\x0b", "🙂", "\xa0"] + [f"w{i}" for i in range(40)]
    rows = [(None, "en"), ("", None), (" . ", "en"), ("a a a a a a a a a a a a", None), ("hot " * 4000, "en")]
    for i in range(150):
        words = [rng.choice(vocabulary[:rng.choice([7, 53])]) for _ in range(rng.randrange(1, 120))]
        for _ in range(3):
            words[rng.randrange(len(words)):0] = rng.choice(["new york", "new york city", "rare bird"]).split()
        rows.append(("".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for w in words), rng.choice(["en", "en", "fr", None])))
    return rows + rows[:20]


@pytest.mark.parametrize("bits, longest, best", [(1 << 26, 3, 2000), (64, 4, 15)])
def test_equal_to_counting_all_phrases(spark, monkeypatch, bits, longest, best):
    monkeypatch.setattr(c, "BITS", bits)
    monkeypatch.setattr(c, "HELD", 500)
    rows = texts()
    df = spark.createDataFrame([(i, t, lang, "s", 0) for i, (t, lang) in enumerate(rows)], DOCUMENTS).repartition(3)
    want = expected(rows, longest, 10, best)
    assert len(want) > 30
    assert sorted(map(tuple, c.collocations(df, longest, best=best).collect())) == want


def test_any_number_of_shards_counts_alike(spark):
    rows = texts()
    df = spark.createDataFrame([(i, t, lang, "s", 0) for i, (t, lang) in enumerate(rows)], DOCUMENTS).withColumn("size", F.lit(1))
    one, three = (sorted(map(tuple, c.frequent_phrases(df, shards=n).collect())) for n in (1, 3))
    assert one == three and len(one) > 100


def test_no_rows(spark):
    assert c.collocations(spark.createDataFrame([], DOCUMENTS)).collect() == []
    assert c.collocations(spark.createDataFrame([(1, None, None, None, None)], DOCUMENTS)).collect() == []


def test_counts_of_equal_phrases_add_up():
    keys = [np.array([7, 1 << 63, 7, 2], np.uint64), np.array([1 << 63, 9], np.uint64)]
    rows = pa.Table.from_batches([c._totals(2, [k], 1) for k in keys])
    key, times = c._summed(rows)
    assert dict(zip(key.tolist(), times.tolist())) == {2: 1, 7: 2, 9: 1, 1 << 63: 2}
    assert c._enough(2)(rows)["times"].to_pylist() == [2, 2]

"""Extremes of running totals during spans, against looking at every moment."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from stockflow.functions.spans import extremes_over_spans

START = datetime(2026, 1, 1)


def test_extremes_equal_looking_at_every_moment(spark):
    rng = random.Random(3)
    changes = [(rng.choice("ab"), rng.randrange(200), rng.randrange(-9, 10)) for _ in range(300)]
    spans = []
    for n in range(80):
        start = rng.randrange(-5, 205)
        spans.append((rng.choice("abc"), n, start, start + rng.choice([1, 2, 40, 150])))

    def at(minute):
        return START + timedelta(minutes=minute)

    def total(key, minute):
        return sum(c for k, m, c in changes if m <= minute and k == key)

    moves = spark.createDataFrame([(k, at(m), c) for k, m, c in changes], "key string, at timestamp_ntz, change long")
    times = spark.createDataFrame([(k, n, at(a), at(b)) for k, n, a, b in spans],
                                  "key string, span_id long, start timestamp_ntz, end timestamp_ntz")
    for extreme, plain in ((F.max, max), (F.min, min)):
        found = {r.span_id: r.value for r in extremes_over_spans(moves, times, extreme, "value", ["key"]).collect()}
        assert found == {n: plain(total(k, m) for m in range(a, b)) for k, n, a, b in spans}
    assert extremes_over_spans(moves, times.limit(0), F.max, "value", ["key"]).count() == 0

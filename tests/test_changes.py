import random

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from stockflow.sources import changes
from stockflow.sources.changes import ChangeTable

SCHEMA = StructType([StructField("key", LongType()), StructField("value", LongType())])


@pytest.mark.parametrize("whole_every", [1, 100])
def test_reads_every_key_from_its_newest_version(spark, scratch, monkeypatch, whole_every):
    monkeypatch.setattr(changes, "WHOLE_EVERY", whole_every)
    rng, want, after = random.Random(2), {}, {}
    table = ChangeTable(spark, f"{scratch}/state", SCHEMA, "key")
    assert table.read().collect() == []
    for version in range(0, 18, 3):
        changed = {rng.choice([None, 1, 2, 3, 4, 5]): [rng.randrange(100) for _ in range(rng.randrange(1, 4))] for _ in range(3)}
        table.publish(spark.createDataFrame([(k, v) for k, vs in changed.items() for v in vs], SCHEMA), version)
        want.update(changed)
        after[version] = sorted((k or 0, v) for k, vs in want.items() for v in vs)
    again = ChangeTable(spark, f"{scratch}/state", SCHEMA, "key")
    again.publish(spark.createDataFrame([(1, -1)], SCHEMA), 15)  # finished versions stay
    rows = lambda df: sorted((r.key or 0, r.value) for r in df.collect())
    assert rows(again.read()) == after[15]
    assert rows(again.read(below=15)) == after[12]
    assert rows(again.read(below=1)) == after[0]
    assert list(again.versions()) == list(range(0, 18, 3))

"""Floor events are told from their copies without sorting whole input files."""

from stockflow.sources.ingest import unique_events


def test_copies_are_dropped_after_the_exchange(spark):
    # Events made up for the test.
    rows = [("a", 1, "pick"), ("a", 1, "pick"), ("b", 2, "receive"), (None, 3, "pick"), (None, 3, "pick")]
    unique = unique_events(spark.createDataFrame(rows, "event_id string, product_id long, kind string"))
    assert sorted(map(str, unique.collect())) == sorted(map(str, {r: r for r in unique.collect()}))
    assert unique.count() == 3
    plan = unique._jdf.queryExecution().sparkPlan().toString(), unique._jdf.queryExecution().executedPlan().toString()
    below = plan[1].rsplit("Exchange", 1)[1]
    assert "Exchange" in plan[1] and "Sort" not in below and "Aggregate" not in below

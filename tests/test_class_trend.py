"""ABC classes of all years from one look at the sold lines."""

from datetime import datetime

from stockflow.operators.sales import category_abc_trend


def test_lines_are_read_once_for_all_years(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = [(product, datetime(year, 5, 1), amount) for year, amounts in
            {2022: (90, 6, 4), 2023: (4, 90, 6), 2025: (0, 50, 50)}.items() for product, amount in enumerate(amounts)]
    lines = spark.createDataFrame(rows, "product_id long, ordered_at timestamp_ntz, amount int") \
        .selectExpr("product_id", "ordered_at", "CAST(amount AS DECIMAL(18, 2)) AS amount")
    goods = spark.createDataFrame([(0, "tools"), (1, "tools")], "product_id long, category string")
    moved = category_abc_trend(lines.mapInPandas(counted, lines.schema), lines, goods)
    assert {tuple(r) for r in moved.collect()} == {
        ("tools", 2023, "A", "C", 1), ("tools", 2023, "B", "A", 1), (None, 2023, "C", "B", 1),
        ("tools", 2024, "C", "none", 1), ("tools", 2024, "A", "none", 1), (None, 2024, "B", "none", 1),
        ("tools", 2025, "none", "A", 1), (None, 2025, "none", "A", 1)}
    assert read.value == len(rows)

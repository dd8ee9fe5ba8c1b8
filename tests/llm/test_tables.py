import os

import numpy as np
import pytest

from stockflow.llm.tables import DELETE_EXCHANGED, dealt, discard, packed, stored, unpacked


@pytest.mark.parametrize("values", [
    np.arange(300), np.array([-3, 4]), np.zeros(0), np.zeros(3, np.int64), np.array([1 << 63, 5], np.uint64), np.array([.5, -2])])
def test_packed_arrays_come_back_whole(values):
    again = unpacked(packed(values))
    assert again.dtype == values.dtype and again.tolist() == values.tolist()


def test_dealt_places_are_whole_and_in_order():
    part = np.array([2, 0, 2, 299, 0])
    assert {p: at.tolist() for p, at in dealt(part, 300)} == {0: [1, 4], 2: [0, 2], 299: [3]}


def test_stored_table_can_be_discarded_and_settings_stay(spark):
    before = spark.conf.get(DELETE_EXCHANGED)
    table = stored(spark.range(20).groupBy("id").count(), "numbers")
    folder = os.path.dirname(table.inputFiles()[0].removeprefix("file://"))
    assert table.count() == 20 and spark.conf.get(DELETE_EXCHANGED) == before
    discard(table)
    assert not os.path.exists(folder)
    with pytest.raises(KeyError):
        discard(spark.range(1))

"""What the anonymised client table must keep and lose."""

import os
import shutil

from stockflow.plans.common import Run
from stockflow.plans.registry import write_anonymised


def test_removed_data_is_gone_and_a_second_run_changes_nothing(spark, mid_dir, scratch):
    first = write_anonymised(spark, mid_dir, Run(spark, "first", os.path.join(scratch, "first")))
    before = {r.customer_id: r for r in spark.read.parquet(os.path.join(mid_dir, "persons.parquet")).collect()}
    after = {r.customer_id: r for r in first.collect()}
    gone = {c for c, r in after.items() if r.anonymised}
    assert set(after) == set(before) and 0 < len(gone) < len(before)
    assert all((after[c].name, after[c].phone, after[c].email) == ("", None, None) for c in gone)
    assert all((r.name, r.phone, r.email) == (before[c].name, before[c].phone, before[c].email)
               for c, r in after.items() if c not in gone)
    assert spark.read.parquet(os.path.join(scratch, "first", "anonymised_ids")).columns == ["customer_id"]

    again = os.path.join(scratch, "again")
    os.mkdir(again)
    shutil.copy(os.path.join(mid_dir, "placed_orders.parquet"), again)
    shutil.copytree(os.path.join(scratch, "first", "persons"), os.path.join(again, "persons.parquet"))
    second = write_anonymised(spark, again, Run(spark, "second", os.path.join(scratch, "second")))
    assert {r.customer_id: r for r in second.collect()} == after

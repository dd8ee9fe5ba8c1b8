"""stockflow: warehouse inventory analytics on Apache Spark.

The library keeps a client registry, decides purchase requests in bulk, turns
goods receipts and sold order lines into a signed ledger of stock movements,
and derives the warehouse state over time (StoreState) from that ledger, as a
full rebuild, an incremental refresh or a Structured Streaming job.

Layout:

* ``sources``    declared table schemas, checked typed reads and safe writes,
                 ingestion of raw feeds with quarantine.
* ``functions``  column expressions and reusable DataFrame building blocks
                 (calendars, skew-safe ordered scans, top-k per group).
* ``operators``  the business operators, as pure DataFrame -> DataFrame code.
* ``plans``      runnable jobs: read the tables of a data folder, run the
                 operators, write their outputs, return the result.
* ``streaming``  Structured Streaming versions of the ingest and upkeep jobs.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (the Arrow name
# normalizer, the heavy-hitter summary) are shipped by value, so executors
# need not have the package installed or on their path.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]

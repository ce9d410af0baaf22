"""tillwatch: order/payment reconciliation, feed loading and time normalisation on Spark.

The library is a set of DataFrame-in, DataFrame-out jobs:

* ``operators``  -- table operators (parsing, reconciliation, matching, quality reports)
* ``functions``  -- column expressions (dates, times, zones, strict number parsing)
* ``sources``    -- readers and writers (tables, text lines, labelled outputs, JDBC)
* ``streaming``  -- Structured Streaming jobs (live monitor, dedupe, windows, loaders)
* ``plans``      -- named end-to-end jobs that read a folder of tables and return a result
"""

__all__ = ["operators", "functions", "sources", "streaming", "plans"]

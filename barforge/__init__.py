"""barforge: daily price bars on Spark.

Incremental, idempotent landing of open/high/low/close/volume bars, an
instrument dimension, a fact table with exact-decimal daily returns and
moving averages, data-quality checks and report queries, all written as
DataFrame operators that scale with the number of instruments.

Layout:

* ``functions``  column expressions (date parsing, decimal prices, labels)
* ``sources``    table access: the warehouse of stored tables and the feed
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      jobs that read tables and compose operators
* ``streaming``  the catch-up ingest as a Structured Streaming query
"""

__version__ = "0.1.0"

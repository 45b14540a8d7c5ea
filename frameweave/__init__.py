"""frameweave: batch ETL over messy, semi-structured data on Spark DataFrames.

Operators are plain functions from DataFrame to DataFrame (usable with
``df.transform``) or to a named collection ``dict[str, DataFrame]``.  They
build Column expressions and leave planning and execution to Spark.

Subpackages:

* ``functions`` - Column helpers that read dirty text strictly (integers,
  money amounts, epoch seconds, JSON value types).
* ``operators`` - field mapping, filters and splits, type resolution and
  profiling, JSON parsing, flattening and normalisation of arrays into child
  tables, joins, exact and approximate statistics, graph clustering and
  latest-version merges.
* ``sources`` - readers and writers: JSON, CSV, Parquet, catalog tables, JDBC.
* ``plans`` - the named jobs over the order feed, zip documents, stock
  payloads, membership history and hospital charges.
* ``streaming`` - the same jobs fed by Structured Streaming with restartable
  checkpoints.

Run one job from the command line with ``python -m frameweave <module>.<job>
<data_dir> <output>``.
"""

__version__ = "0.1.0"

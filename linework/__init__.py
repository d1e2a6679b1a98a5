"""linework: Spark-native batch and streaming jobs over landed line files.

The library turns raw text lines (employee records, department records, free
text and key/value exports) into typed tables, counts, sorted outputs and
joins.  Every job is a composition of DataFrame operations so that Catalyst
plans it and the work spreads over the cluster.

Sub-packages:

* ``functions`` - column expressions: comma fields, integer fields, tokens,
  placement arithmetic.
* ``sources``   - readers and writers: landed line tables, record parsing,
  key/value text, plain text folders, SequenceFiles.
* ``operators`` - schema-generic DataFrame operators: sums and averages,
  word counts, partial / total / secondary sorts, joins, latest-row
  selection, sketches.
* ``plans``     - the jobs themselves, each taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming and incremental versions of the jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

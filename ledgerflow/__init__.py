"""ledgerflow: batch and streaming jobs over landed card-transaction, feed and text lines.

The package is a set of ``DataFrame -> DataFrame`` functions built from Spark's
own expressions, grouped as

* ``functions`` - column expressions (field splitting, number parsing, trimming,
  tokens, failure guards),
* ``sources``   - reading landing tables and plain text, writing key-value text,
* ``operators`` - reusable relational steps (parsing, filters, group gates,
  skew-aware row numbering, sketches),
* ``plans``     - the end-to-end jobs, each also available as a function of
  ``(spark, tables_dir)``,
* ``streaming`` - incremental versions of the jobs on Structured Streaming.
"""

__version__ = "0.1.0"

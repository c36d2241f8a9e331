"""emberlake: keep and analyze a day-partitioned copy of a paged incident record feed on Spark.

The package is organised by role:

* ``sources``   – the feed schema, the paged feed reader, the fetch-page log and the Parquet lake.
* ``functions`` – column expressions shared by every job (integer rule, day keys, timestamps,
  text cleaning, coordinates, path decoding).
* ``operators`` – DataFrame-to-DataFrame building blocks (summaries, row diffs, quality checks,
  calendar series).
* ``plans``     – the named jobs and reports, each a function of ``(spark, tables_dir)``.
* ``streaming`` – Structured Streaming jobs over the fetch-page log.
"""

__version__ = "0.1.0"

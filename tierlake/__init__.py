"""tierlake: a layered (bronze, silver, gold) retail data lake on Apache Spark.

The package lands raw CSV extracts listed in a JSON manifest (bronze), curates
them into typed Parquet tables (silver), publishes the tables as catalog views
(gold), and runs the retail analytics and data-quality jobs that a data team
builds on top of such a lake.  Every job is a Spark DataFrame plan: the work
runs on the executors, and the driver only sees small reports.

Subpackages:

* ``functions`` - column expressions (date parsing, text, measures).
* ``sources``   - CSV and Parquet I/O, the landing manifest, gold views.
* ``operators`` - reusable DataFrame operators (as-of lookup, keyed merge,
  keep-first dedupe, co-occurrence pairs, column profiles, k-means).
* ``plans``     - the named jobs; each takes ``(spark, source_dir)``.
* ``streaming`` - Structured Streaming versions of the landing and the
  running aggregates.
"""

__version__ = "0.1.0"

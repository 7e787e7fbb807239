"""nutrilake: weekly nutrition-coaching analytics on Apache Spark.

Client profiles and timestamped food logs go in; cleaned staging tables,
per-client weekly reports and per-goal compliance summaries come out.
Every step is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst plans the whole job and nothing row-level runs in
Python on the hot path.

Packages:

* ``functions`` - column helpers: rounding rules, repeatable hashing, text.
* ``sources``   - table, CSV-upload, layer and JDBC readers and writers.
* ``operators`` - cleaning, targets, reports, quality checks, sketches,
  fault injection, serving reads and models.
* ``plans``     - composite jobs and the named queries over a table folder.
* ``streaming`` - Structured Streaming versions of the cleaning and
  ingestion jobs.
"""

__version__ = "0.1.0"

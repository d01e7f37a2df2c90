"""Weekly prepaid-subscriber feature tables on Spark.

The package turns daily subscriber snapshots and delivered event feeds
(top-ups, pack purchases, balance adjustments, low-balance notices) into
weekly, model-ready feature tables, one row per subscriber and cutoff Sunday.

Layout:

* ``functions`` -- column expressions: calendar labels, key cleaning.
* ``sources``   -- declared schemas, table reads, CSV loads, slice writes.
* ``operators`` -- DataFrame-to-DataFrame building blocks (staging,
  features, ledger, quality reports, sketches, modelling).
* ``plans``     -- runnable jobs that read a folder of tables and compose
  the operators, including the weekly build and its backfill.
* ``streaming`` -- Structured Streaming versions of the loads and totals.
"""

__version__ = "0.1.0"

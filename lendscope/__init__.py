"""lendscope: loan-default analytics on Spark.

The package turns raw loan exports into clean typed tables, derives the
features a default model needs, fits and tunes Spark ML classifiers and
evaluates their scores. Work is expressed as DataFrame operations so that
Catalyst plans it and every step runs distributed.

Layout:

* ``sources``   - reading loan tables with declared schemas, intake with
  quarantine, CSV exports and the append-only trial log.
* ``functions`` - column expressions: dates, tenures, bureau bands, flags,
  ratios and seeded hashes.
* ``operators`` - DataFrame operators: prefix sums and exact quantiles,
  profiling, binning, encodings, entity tiers, sampling, metrics, learners.
* ``plans``     - the named jobs, each a function of ``(spark, folder)``.
* ``streaming`` - the restart-safe merge of streamed score rows.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

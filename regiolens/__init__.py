"""regiolens: regional facility and population analytics on Spark.

The library turns messy administrative registers (a cultural-centre CSV
register, a school register and a sectioned census report) into a keyed
province -> department model and computes facility, population, contact and
per-capita reports from it.  Every job is a lazy Spark plan built from
DataFrame operations; Python runs inside tasks only to parse spreadsheets.

Sub-packages:

* ``sources``   -- reading raw registers (CSV, workbooks, Parquet) and writing CSV.
* ``functions`` -- column expressions: accent folding, title case, e-mail parsing, numbers.
* ``operators`` -- reusable DataFrame -> DataFrame operators (cleaning, ordered scans,
  relational lookups, aggregates, reshaping).
* ``plans``     -- the jobs: register cleaning, the model, reports, audits, exports.
* ``streaming`` -- incremental ingestion of arriving register and census files.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

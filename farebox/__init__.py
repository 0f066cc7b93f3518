"""Trip-record lake on Spark.

Lands monthly yellow and green taxi trip feeds, conforms their drifting
schemas to a contract, cleans and de-duplicates them into layered Parquet
tables, checks and profiles their quality, adds zone coordinates and answers
the dashboard reports. Every step is a DataFrame transformation that Catalyst
plans; only file lists and check results ever reach the Spark driver.

Subpackages:

* ``functions``  - column expressions (casts, predicates, labels).
* ``operators``  - DataFrame -> DataFrame steps (conform, harmonize, clean,
  enrich, reports, quality checks, profiles).
* ``sources``    - reading and writing: layers, zone lookup, JDBC, catalog,
  landing of source files.
* ``plans``      - jobs over a folder of source tables, composed from the
  operators (raw, trusted, refined, curated layers and the reports).
* ``streaming``  - the same layers kept current with Structured Streaming.
"""

from farebox.feeds import GREEN, YELLOW, FEEDS, FeedSpec

__all__ = ["FeedSpec", "YELLOW", "GREEN", "FEEDS"]

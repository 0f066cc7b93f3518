"""The incremental ingest list stated as DuckDB SQL over the landing log.

Compared with :func:`farebox.plans.ingest.ingest_incremental` by the tests.
"""

PENDING_PERIODS_SQL = """
WITH wanted AS (
  SELECT f.feed, CAST(y.range AS INTEGER) AS year, CAST(m.range AS INTEGER) AS month
  FROM (VALUES ('yellow'), ('green')) f(feed), range(2018, 2023) y, range(1, 13) m
)
SELECT w.feed, w.year, w.month,
       EXISTS (SELECT 1 FROM landed_files l
               WHERE l.feed = w.feed AND l.year = w.year AND l.month = w.month) AS tried
FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM landed_files l
                  WHERE l.feed = w.feed AND l.year = w.year AND l.month = w.month AND l.status = 'landed')
"""

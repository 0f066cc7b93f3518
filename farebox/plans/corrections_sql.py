"""Layers after the corrections, stated as DuckDB SQL over the source tables.

Views ``yellow_corrections`` and ``green_corrections`` stand beside those of
the monthly files. The tests compare these with :mod:`farebox.plans.corrections`.
"""

from farebox.plans.layers_sql import (
    CURATED_SQL,
    RAW_GREEN_SQL,
    RAW_YELLOW_SQL,
    REFINED_SQL,
    TRUSTED_GREEN_SQL,
    TRUSTED_YELLOW_SQL,
)


def corrected(sql: str) -> str:
    """``sql`` with each feed's corrections among its rows."""
    for feed in ("yellow", "green"):
        sql = sql.replace(f"FROM {feed}_trips", f"FROM (SELECT * FROM {feed}_trips UNION ALL BY NAME "
                                                f"SELECT * FROM {feed}_corrections)")
    return sql


_LAYERS = (("raw", "yellow", RAW_YELLOW_SQL), ("raw", "green", RAW_GREEN_SQL), ("trusted", "yellow", TRUSTED_YELLOW_SQL),
           ("trusted", "green", TRUSTED_GREEN_SQL), ("refined", "trip_data", REFINED_SQL),
           ("curated", "trip_data", CURATED_SQL))
_COUNTS = " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{entity}' AS entity, year, month, count(*) AS rows FROM ({corrected(sql)}) GROUP BY ALL"
    for layer, entity, sql in _LAYERS)

REBUILT_PERIODS_SQL = f"""
SELECT layer, entity, year, month,
       (year, month) IN (SELECT (year, month) FROM yellow_corrections UNION SELECT (year, month) FROM green_corrections)
         AS rebuilt, rows
FROM ({_COUNTS})
"""

EXPORTED_CORRECTED_YEARS_SQL = f"SELECT * FROM ({corrected(CURATED_SQL)}) WHERE year IN (2018, 2020)"

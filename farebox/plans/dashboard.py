"""The six dashboard reports as SQL text, for tools that send SQL rather than call functions.

The statements read the registered refined table named by ``:table``. They keep
every feed if ``:all_feeds`` is true, else those in ``:sources``. Labels and limits
are those of :mod:`farebox.operators.reports`, which returns the same rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.labels import DAYPARTS, ERROR_LABEL, PAYMENT_LABELS
from farebox.functions.predicates import MAX_DISTANCE


def _label(cases: Iterable[tuple[str, str]]) -> str:
    """The label of the first condition that holds."""
    return f"CASE {' '.join(f"WHEN {test} THEN '{label}'" for test, label in cases)} ELSE '{ERROR_LABEL}' END"


def _report(columns: dict[str, str], order: str, where: str = "true") -> str:
    """A statement that groups by those of ``columns`` that are no aggregates."""
    selected = ", ".join(f"{value} AS {name}" for name, value in columns.items())
    return (f"SELECT {selected} FROM IDENTIFIER(:table) "
            f"WHERE (:all_feeds OR array_contains(:sources, source)) AND {where} GROUP BY ALL ORDER BY {order}")


_MONTH = {"month": "trunc(to_date(pickup_datetime), 'MM')"}
_PAYMENT = _label((f"round(payment_type, 0) = {code}", label) for code, label in PAYMENT_LABELS.items())
_DAYPART = _label((f"hour(pickup_datetime) BETWEEN {first} AND {last}", label) for first, last, label in DAYPARTS)
_POINTS = ("pu_latitude", "pu_longitude", "do_latitude", "do_longitude")

DASHBOARD_SQL = {
    "monthly_distance": _report(
        _MONTH | {"avg_trip_distance": "avg(trip_distance)", "stddev_trip_distance": "stddev_samp(trip_distance)"},
        "month", f"trip_distance <= {MAX_DISTANCE}"),
    "monthly_trips": _report({"source": "source"} | _MONTH | {"total_trips": "count(*)"}, "month, source"),
    "monthly_payments": _report({"payment_type": _PAYMENT} | _MONTH | {"total_usage": "count(*)"},
                                "month, payment_type", "round(payment_type, 0) IN (1, 2)"),
    "monthly_dayparts": _report(_MONTH | {"hour_of_the_day": _DAYPART, "total_trips": "count(*)"},
                                "month, hour_of_the_day"),
    "dropoff_density": _report({"lat": "round(do_latitude, 8)", "lon": "round(do_longitude, 8)", "total": "count(*)"},
                               "total, lat, lon", " AND ".join(f"{c} IS NOT NULL" for c in _POINTS)),
    "monthly_amount": _report({"source": "source"} | _MONTH | {"avg_total_amount": "avg(total_amount)"},
                              "month, source"),
}


def run_report(spark: SparkSession, name: str, table: str = "refined.trip_data",
               sources: Iterable[str] | None = None) -> DataFrame:
    """Run one dashboard statement against ``table``; ``sources`` None keeps every feed."""
    chosen = F.array(*map(F.lit, list(sources or ()) or [""]))
    return spark.sql(DASHBOARD_SQL[name], args={"table": table, "all_feeds": sources is None, "sources": chosen})

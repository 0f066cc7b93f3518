"""Judge web captures by host lists as they stood when each page was fetched.

A list is a log of dated entries: a host was listed or unlisted on a day. The
log becomes validity intervals, and a capture is blocked if an interval of its
host, or of a domain above it, covers the time of the fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.tables import BROADCAST_ROWS, stored


def validity(entries: DataFrame) -> DataFrame:
    """Intervals [``since``, ``until``) in which each ``host`` is listed; open ones have a null ``until``.

    ``entries`` has ``host``, ``listed`` (true: added, false: removed) and
    ``changed_at``. Entries with a null are ignored. Of two changes at the same
    time the removal counts.
    """
    known = (entries.select(F.lower(F.btrim("host", F.lit(". "))).alias("host"), "listed",
                            F.col("changed_at").cast("timestamp").alias("since"))
             .dropna().where("host <> ''").groupBy("host", "since").agg(F.min("listed").alias("listed")))
    order = Window.partitionBy("host").orderBy("since")
    return (known.withColumn("until", F.lead("since").over(order)).where("listed").select("host", "since", "until"))


def host_of(url):
    """Lower-case host of a URL, without user, port and final dot; empty if there is none."""
    found = F.regexp_extract(url, "^\\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\\[[^\\]]*\\]|[^/?#:]*)", 1)
    return F.coalesce(F.rtrim(F.lower(found), F.lit(".")), F.lit(""))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with ``host``, ``blocked`` and ``entry``, the most specific listed host that covers it.

    ``captures`` has ``url`` and ``fetched_at``; its columns of the new names
    are replaced. Captures without a host or a time are never blocked. Hosts
    are matched once each, and the captures then join their host's intervals on
    the host alone. Few intervals are sent to the captures; for many the join moves both
    sides, and its hot keys can be split.
    """
    seen = captures.drop("host", "blocked", "entry").withColumn("host", host_of(F.col("url")))
    above = F.transform(F.sequence(F.lit(1), F.size("parts")), lambda i: F.array_join(
        F.slice("parts", i, F.size("parts") - i + 1), "."))
    domains = (seen.select("host").distinct().where("host <> ''").withColumn("parts", F.split("host", "\\."))
               .select(F.col("host").alias("__host"), F.explode(above).alias("entry")))
    spans = stored(domains.join(validity(entries).withColumnRenamed("host", "entry"), "entry").groupBy("__host")
             .agg(F.sort_array(F.collect_list(F.struct(
                 (-F.length("entry")).alias("rank"), "entry", "since", "until"))).alias("__spans")))
    count = spans.agg(F.coalesce(F.sum(F.size("__spans")), F.lit(0))).first()[0]
    spans = F.broadcast(spans) if count <= BROADCAST_ROWS else spans
    time = F.col("fetched_at").cast("timestamp")
    active = F.filter("__spans", lambda s: (s["since"] <= time) & (s["until"].isNull() | (time < s["until"])))
    return (seen.join(spans, F.col("host") == F.col("__host"), "left")
            .withColumn("entry", F.get(active, F.lit(0))["entry"]).withColumn("blocked", F.col("entry").isNotNull())
            .drop("__host", "__spans"))

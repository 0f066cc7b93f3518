"""Give each feed the common trip columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.feeds import TRIP_COLUMNS, FeedSpec, spark_type


def harmonize(df: DataFrame, feed: FeedSpec) -> DataFrame:
    """Rename the meter-prefixed times, add fillers and the feed name.

    Fillers are typed zeros, not NULL, because the published tables carry
    zeros. The result has exactly the common trip columns in their common
    order; a pure projection, so filters above it still reach the scan.
    """
    renames = feed.time_renames()
    fillers = {name: F.lit(value).cast(spark_type(t)) for name, t, value in feed.fillers}
    cols = []
    for name, t in TRIP_COLUMNS:
        if name == "source":
            cols.append(F.lit(feed.name).alias("source"))
        elif name in fillers:
            cols.append(fillers[name].alias(name))
        else:
            original = next((k for k, v in renames.items() if v == name), name)
            cols.append(F.col(original).alias(name))
    return df.select(*cols)

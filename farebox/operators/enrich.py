"""Zone lookup: clean it and join it to trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The lookup is broadcast only after its row count is checked against this
# bound; a larger lookup goes through a shuffle join (AQE splits skewed keys).
BROADCAST_MAX_ROWS = 1_000_000

ZONE_TIEBREAK = ("Longitude", "Latitude", "borough", "zone")


def clean_zones(zones: DataFrame) -> DataFrame:
    """One row per location_id: the one with the smallest (Longitude, Latitude, borough, zone).

    ``min`` of a struct compares field by field, so this is one aggregate
    with a map-side partial step and no sort.
    """
    best = F.min(F.struct(*[F.col(c) for c in ZONE_TIEBREAK])).alias("best")
    return (zones.groupBy("location_id").agg(best)
            .select("location_id", "best.borough", "best.zone", "best.Longitude", "best.Latitude"))


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      known_small: bool | None = None) -> DataFrame:
    """``small`` marked for broadcast if it has at most ``max_rows`` rows.

    Counting a lookup is a cheap job; it proves the size bound instead of
    trusting a plan estimate. Above the bound the join shuffles instead.
    ``known_small`` passes on a count already made.
    """
    if known_small is None:
        known_small = small.count() <= max_rows
    return F.broadcast(small) if known_small else small


def _pickup_side(zones: DataFrame) -> DataFrame:
    return zones.select(F.col("location_id").alias("_pu_id"),
                        F.col("Longitude").alias("pu_longitude"),
                        F.col("Latitude").alias("pu_latitude"))


def _dropoff_side(zones: DataFrame) -> DataFrame:
    return zones.select(F.col("location_id").alias("_do_id"),
                        F.col("Longitude").alias("do_longitude"),
                        F.col("Latitude").alias("do_latitude"),
                        F.col("borough"), F.col("zone"))


def enrich_pickup(trips: DataFrame, zones: DataFrame, lookup_is_clean: bool = False,
                  max_broadcast_rows: int = BROADCAST_MAX_ROWS, known_small: bool | None = None) -> DataFrame:
    """Add pu_longitude, pu_latitude for PULocationID; unknown or NULL ids get NULL."""
    lookup = zones if lookup_is_clean else clean_zones(zones)
    side = bounded_broadcast(_pickup_side(lookup), max_broadcast_rows, known_small)
    out = trips.join(side, trips["PULocationID"] == side["_pu_id"], "left")
    return out.select(*trips.columns, "pu_longitude", "pu_latitude")


def enrich_dropoff(trips: DataFrame, zones: DataFrame, lookup_is_clean: bool = False,
                   max_broadcast_rows: int = BROADCAST_MAX_ROWS, known_small: bool | None = None) -> DataFrame:
    """Add do_longitude, do_latitude, borough and zone for DOLocationID."""
    lookup = zones if lookup_is_clean else clean_zones(zones)
    side = bounded_broadcast(_dropoff_side(lookup), max_broadcast_rows, known_small)
    out = trips.join(side, trips["DOLocationID"] == side["_do_id"], "left")
    cols = [c for c in trips.columns if c not in ("borough", "zone")]
    return out.select(*cols, "borough", "zone", "do_longitude", "do_latitude")


def enrich(trips: DataFrame, zones: DataFrame, on_duplicate: str = "first",
           max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Pickup then drop-off enrichment: the refined trip table.

    ``on_duplicate`` says what to do with lookup ids that repeat: ``first``
    keeps one row per id (:func:`clean_zones`), ``keep`` joins every copy and
    so multiplies a trip (a copies x b copies rows), ``error`` raises.
    """
    if on_duplicate == "first":
        lookup = clean_zones(zones)
    elif on_duplicate == "keep":
        lookup = zones
    elif on_duplicate == "error":
        dups = lookup_duplicates(zones).limit(1).count()
        if dups:
            raise ValueError("zone lookup has repeated location_id values")
        lookup = zones
    else:
        raise ValueError(f"on_duplicate must be first, keep or error, not {on_duplicate!r}")
    small = lookup.count() <= max_broadcast_rows
    out = enrich_pickup(trips, lookup, True, max_broadcast_rows, small)
    return enrich_dropoff(out, lookup, True, max_broadcast_rows, small)


def lookup_duplicates(zones: DataFrame) -> DataFrame:
    """Zone ids found in more than one lookup row, with their distinct points."""
    per_point = zones.groupBy("location_id", "Longitude", "Latitude").agg(F.count(F.lit(1)).alias("n"))
    return (per_point.groupBy("location_id")
            .agg(F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("distinct_points"))
            .where(F.col("copies") > 1))


def zone_coverage(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per (feed, role, id) whose zone id has no lookup row or is NULL.

    Trips are first counted per (feed, role, id) - at most a few hundred
    groups per feed however many trips there are - and only those counts
    meet the lookup in an anti join.
    """
    roles = trips.select(
        "source",
        F.explode(F.array(
            F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")),
            F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id")),
        )).alias("r"))
    counts = (roles.groupBy(F.col("source").alias("feed"), F.col("r.role").alias("role"),
                            F.col("r.location_id").alias("location_id"))
              .agg(F.count(F.lit(1)).alias("trips")))
    known = bounded_broadcast(zones.select("location_id").distinct())
    return counts.join(known, "location_id", "left_anti").select("feed", "role", "location_id", "trips")

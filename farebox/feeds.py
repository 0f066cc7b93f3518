"""Feed specifications.

A feed is data, not a class: its contract (column names and types in the
order its files carry them), the type each column arrives with, the meter
prefix of its time columns, the filler columns it lacks and which quality
checks apply. A third feed needs only another ``FeedSpec``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Spark SQL type names used throughout; contracts are written with these.
BIGINT = "bigint"
INT = "int"
DOUBLE = "double"
STRING = "string"
TIMESTAMP_NTZ = "timestamp_ntz"

_TYPES = {
    BIGINT: T.LongType(),
    INT: T.IntegerType(),
    DOUBLE: T.DoubleType(),
    STRING: T.StringType(),
    TIMESTAMP_NTZ: T.TimestampNTZType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def spark_type(name: str) -> T.DataType:
    """The Spark data type for a Spark SQL type name such as ``bigint``."""
    return _TYPES[name]


def struct_of(columns: tuple[tuple[str, str], ...]) -> T.StructType:
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in columns])


PERIOD_COLUMNS: tuple[tuple[str, str], ...] = (("year", INT), ("month", INT))

# The common trip columns every harmonized feed ends with, in order.
TRIP_COLUMNS: tuple[tuple[str, str], ...] = (
    ("VendorID", BIGINT),
    ("pickup_datetime", TIMESTAMP_NTZ),
    ("dropoff_datetime", TIMESTAMP_NTZ),
    ("passenger_count", BIGINT),
    ("trip_distance", DOUBLE),
    ("RatecodeID", BIGINT),
    ("store_and_fwd_flag", STRING),
    ("PULocationID", BIGINT),
    ("DOLocationID", BIGINT),
    ("payment_type", BIGINT),
    ("fare_amount", DOUBLE),
    ("extra", DOUBLE),
    ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE),
    ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE),
    ("congestion_surcharge", DOUBLE),
    ("airport_fee", DOUBLE),
    ("ehail_fee", INT),
    ("trip_type", DOUBLE),
    ("source", STRING),
) + PERIOD_COLUMNS

TRIP_COLUMN_NAMES: tuple[str, ...] = tuple(n for n, _ in TRIP_COLUMNS)

# Zone lookup as delivered: semicolon-separated text with this header.
ZONE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("borough", STRING),
    ("location_id", BIGINT),
    ("zone", STRING),
    ("Longitude", DOUBLE),
    ("Latitude", DOUBLE),
)


@dataclass(frozen=True)
class FeedSpec:
    """Everything that differs between trip feeds."""

    name: str
    # Contract: (column, type) in the order the feed's files carry them.
    contract: tuple[tuple[str, str], ...]
    # Types the columns arrive with where the files drift from the contract.
    landed_types: dict[str, str]
    # Meter prefix of the pickup / drop-off columns, e.g. ``tpep_``.
    time_prefix: str
    # Common trip columns this feed lacks: (column, type, filler value).
    fillers: tuple[tuple[str, str, object], ...]
    # Whether the quality suite bounds trip_distance for this feed.
    checks_distance: bool

    @property
    def pickup_column(self) -> str:
        return f"{self.time_prefix}pickup_datetime"

    @property
    def dropoff_column(self) -> str:
        return f"{self.time_prefix}dropoff_datetime"

    @property
    def column_names(self) -> tuple[str, ...]:
        return tuple(n for n, _ in self.contract)

    @property
    def raw_columns(self) -> tuple[tuple[str, str], ...]:
        """Raw layer columns: the contract plus the file period."""
        return self.contract + PERIOD_COLUMNS

    @property
    def landed_columns(self) -> tuple[tuple[str, str], ...]:
        """The columns as the source files carry them, before conforming."""
        return tuple((n, self.landed_types.get(n, t)) for n, t in self.contract)

    def trusted_contract(self) -> tuple[tuple[str, str], ...]:
        """The contract under the harmonized names of the time columns."""
        renames = self.time_renames()
        return tuple((renames.get(n, n), t) for n, t in self.contract)

    def time_renames(self) -> dict[str, str]:
        return {
            self.pickup_column: "pickup_datetime",
            self.dropoff_column: "dropoff_datetime",
        }


YELLOW = FeedSpec(
    name="yellow",
    contract=(
        ("VendorID", BIGINT),
        ("tpep_pickup_datetime", TIMESTAMP_NTZ),
        ("tpep_dropoff_datetime", TIMESTAMP_NTZ),
        ("passenger_count", BIGINT),
        ("trip_distance", DOUBLE),
        ("RatecodeID", BIGINT),
        ("store_and_fwd_flag", STRING),
        ("PULocationID", BIGINT),
        ("DOLocationID", BIGINT),
        ("payment_type", BIGINT),
        ("fare_amount", DOUBLE),
        ("extra", DOUBLE),
        ("mta_tax", DOUBLE),
        ("tip_amount", DOUBLE),
        ("tolls_amount", DOUBLE),
        ("improvement_surcharge", DOUBLE),
        ("total_amount", DOUBLE),
        ("congestion_surcharge", DOUBLE),
        ("airport_fee", DOUBLE),
    ),
    landed_types={"passenger_count": DOUBLE, "RatecodeID": DOUBLE},
    time_prefix="tpep_",
    fillers=(("ehail_fee", INT, 0), ("trip_type", DOUBLE, 0.0)),
    checks_distance=True,
)

GREEN = FeedSpec(
    name="green",
    contract=(
        ("VendorID", BIGINT),
        ("lpep_pickup_datetime", TIMESTAMP_NTZ),
        ("lpep_dropoff_datetime", TIMESTAMP_NTZ),
        ("store_and_fwd_flag", STRING),
        ("RatecodeID", BIGINT),
        ("PULocationID", BIGINT),
        ("DOLocationID", BIGINT),
        ("passenger_count", BIGINT),
        ("trip_distance", DOUBLE),
        ("fare_amount", DOUBLE),
        ("extra", DOUBLE),
        ("mta_tax", DOUBLE),
        ("tip_amount", DOUBLE),
        ("tolls_amount", DOUBLE),
        ("ehail_fee", INT),
        ("improvement_surcharge", DOUBLE),
        ("total_amount", DOUBLE),
        ("payment_type", BIGINT),
        ("trip_type", DOUBLE),
        ("congestion_surcharge", DOUBLE),
    ),
    landed_types={"RatecodeID": DOUBLE, "passenger_count": DOUBLE, "payment_type": DOUBLE},
    time_prefix="lpep_",
    fillers=(("airport_fee", DOUBLE, 0.0),),
    checks_distance=False,
)

FEEDS: dict[str, FeedSpec] = {YELLOW.name: YELLOW, GREEN.name: GREEN}


def feed(name: str) -> FeedSpec:
    try:
        return FEEDS[name]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; known: {sorted(FEEDS)}") from None

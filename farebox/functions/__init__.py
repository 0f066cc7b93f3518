"""Column expressions shared by the operators."""

from farebox.functions.casts import conform_cast, is_missing
from farebox.functions.predicates import (
    in_window,
    valid_distance,
    valid_passengers,
    valid_time_order,
    valid_trip,
)

__all__ = [
    "conform_cast",
    "is_missing",
    "in_window",
    "valid_distance",
    "valid_passengers",
    "valid_time_order",
    "valid_trip",
]

"""Column expressions and distributed ranking helpers shared by the operators."""

from marketlens.functions.exprs import (
    days_between,
    micros_between,
    months_between_buckets,
    ratio,
    short_id,
    whole_days_between,
)
from marketlens.functions.ranking import add_rank, add_ntile

__all__ = [
    "add_ntile",
    "add_rank",
    "days_between",
    "micros_between",
    "months_between_buckets",
    "ratio",
    "short_id",
    "whole_days_between",
]

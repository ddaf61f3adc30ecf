"""Column expressions shared by the warehouse models.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""
from pricemart.functions.keys import NULL_KEY_PART, cents_to_dollars, mean_half_up, round_half_up, surrogate_key
from pricemart.functions.text import parse_decimal, parse_wallclock, trim_spaces

__all__ = [
    "NULL_KEY_PART",
    "cents_to_dollars",
    "parse_decimal",
    "parse_wallclock",
    "mean_half_up",
    "round_half_up",
    "surrogate_key",
    "trim_spaces",
]

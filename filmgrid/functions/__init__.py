"""Column expressions shared by the film jobs (built-in Spark functions only)."""

from filmgrid.functions.columns import (
    double_or_null,
    int_or_null,
    joined_names,
    label,
    mean_half_up,
    money_mean_half_up,
    money_sum,
    placeholder_to_null,
    strict_date,
    to_millions,
    top_names,
    directors,
)

__all__ = [
    "directors",
    "double_or_null",
    "int_or_null",
    "joined_names",
    "label",
    "mean_half_up",
    "money_mean_half_up",
    "money_sum",
    "placeholder_to_null",
    "strict_date",
    "to_millions",
    "top_names",
]

"""Column expressions shared by the operators; all run inside Spark's generated code (no UDFs)."""

from tillflow.functions.exact import discount_ratio, mean_from_parts, mean_parts, round_div, unscaled
from tillflow.functions.rules import composite_key, email_ok, rule_list
from tillflow.functions.times import (
    batch_label,
    month_start,
    offset_minutes,
    parse_iso_utc,
    utc_wall_clock,
    wall_clock_day,
    wall_clock_hour,
    whole_seconds,
)

__all__ = [
    "batch_label",
    "composite_key",
    "discount_ratio",
    "email_ok",
    "mean_from_parts",
    "mean_parts",
    "month_start",
    "offset_minutes",
    "parse_iso_utc",
    "round_div",
    "rule_list",
    "unscaled",
    "utc_wall_clock",
    "wall_clock_day",
    "wall_clock_hour",
    "whole_seconds",
]

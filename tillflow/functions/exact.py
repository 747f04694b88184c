"""Exact decimal arithmetic with half-away-from-zero rounding.

Spark's decimal division keeps a limited number of places and rounds once, so rounding its result
again to 4 or 8 places can round twice. The expressions below work on unscaled integers instead,
which stays exact at any row count: ``R(n, d) = sign(n * d) * floor((2|n| + |d|) / (2|d|))``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"
MONEY_SUM = "decimal(28,4)"
MEAN = "decimal(22,8)"


def unscaled(col: Column, scale: int = 4) -> Column:
    """The decimal ``col`` times 10**scale as an exact integer decimal."""
    return (col * F.lit(10**scale)).cast("decimal(38,0)")


def round_div(n: Column, d: Column) -> Column:
    """n / d for integer decimals, rounded half away from zero; NULL when d is 0 or NULL."""
    an, ad = F.abs(n), F.abs(d)
    twice, over = (an * 2 + ad).cast("decimal(38,0)"), F.when(d != 0, (ad * 2).cast("decimal(38,0)"))
    magnitude = ((twice - twice % over) / over).cast("decimal(38,0)")
    return F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)


def scaled_decimal(units: Column, scale: int, type_: str) -> Column:
    """An integer count of 10**-scale units as a decimal of the given type; NULL where that is too narrow.

    Multiplying a decimal(38,0) would exceed 38 digits and make Spark drop fractional places, so
    the count is narrowed first.
    """
    return (units.try_cast("decimal(28,0)") * F.lit(Decimal(1).scaleb(-scale))).try_cast(type_)


def _ratio_ok(amount: Column, unit_amount: Column, quantity: Column) -> Column:
    return amount.isNotNull() & unit_amount.isNotNull() & (quantity > 0) & (unit_amount != 0)


def _exact_ratio(amount: Column, unit_amount: Column, quantity: Column) -> Column:
    a = unscaled(amount)
    g = (unscaled(unit_amount) * quantity.cast("decimal(10,0)")).cast("decimal(38,0)")
    units = round_div(((g - a) * F.lit(10000)).cast("decimal(38,0)"), g)
    return scaled_decimal(units, 4, MONEY)


def discount_ratio(amount: Column, unit_amount: Column, quantity: Column) -> Column:
    """``1 - amount / (unit_amount * quantity)`` exactly, rounded half away from zero to 4 places.

    NULL when an input is NULL, the quantity is not positive or the price is zero. Negative results
    and results above 1 are kept: the ratio is a fraction, never clamped. This is the plain
    decimal form; :func:`with_discount_ratio` gives the same values faster.
    """
    return F.when(_ratio_ok(amount, unit_amount, quantity), _exact_ratio(amount, unit_amount, quantity))


def with_discount_ratio(df: DataFrame, amount: str, unit_amount: str, quantity: str, name: str) -> DataFrame:
    """``df`` plus column ``name`` = :func:`discount_ratio` of the given columns.

    The integer steps are separate projections so each intermediate is computed once per row, and
    only for rows that have a ratio.
    """
    a, u, q = F.col(amount), F.col(unit_amount), F.col(quantity)
    has_ratio = _ratio_ok(a, u, q)
    gross = (unscaled(u) * q.cast("decimal(10,0)")).cast("decimal(38,0)")
    staged = df.withColumns({"_dr_a": F.when(has_ratio, unscaled(a)), "_dr_g": F.when(has_ratio, gross)})
    staged = staged.withColumn("_dr_n", ((F.col("_dr_g") - F.col("_dr_a")) * F.lit(10000)).cast("decimal(38,0)"))
    units = round_div(F.col("_dr_n"), F.col("_dr_g"))
    return staged.withColumn(name, scaled_decimal(units, 4, MONEY)).drop("_dr_a", "_dr_g", "_dr_n")


def mean_parts(value: Column, prefix: str) -> list[Column]:
    """Aggregates for an exact mean of a decimal(18,4) column: its sum and its count."""
    return [F.sum(value.cast("decimal(28,4)")).alias(f"{prefix}_sum"), F.count(value).alias(f"{prefix}_n")]


def mean_from_parts(prefix: str, out_scale: int = 8, type_: str = MEAN) -> Column:
    """The mean from :func:`mean_parts`, rounded half away from zero to ``out_scale`` places."""
    n = F.col(f"{prefix}_n")
    total = unscaled(F.col(f"{prefix}_sum"), out_scale)
    return F.when(n > 0, scaled_decimal(round_div(total, n.cast("decimal(38,0)")), out_scale, type_))

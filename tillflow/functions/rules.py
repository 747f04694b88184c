"""Scalar rules: composite keys and record rules as arrays of broken-rule names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-formed email: local part of A-Z a-z 0-9 . _ % + -, one '@', then two or more labels of
# letters, digits and '-' joined by single dots, the last label two or more letters. '\z' ends the
# match at the very end of the text ('$' would also accept a trailing line break).
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}\z"


def composite_key(sale_id: Column, line_no: Column) -> Column:
    """'<sale_id>-<line_no>' in plain digits; NULL when either part is NULL (unlike concat_ws)."""
    return F.concat(sale_id.cast("string"), F.lit("-"), line_no.cast("string"))


def rule_list(*rules: tuple[str, Column]) -> Column:
    """The names of the rules whose condition is true, in the given order ([] when none is)."""
    named = [F.when(cond, F.lit(name)) for name, cond in rules]
    return F.filter(F.array(*named), lambda x: x.isNotNull())


def null_safe_true(cond: Column) -> Column:
    """A condition where NULL counts as false."""
    return F.coalesce(cond, F.lit(False))


def email_ok(email: Column) -> Column:
    """True when the whole, untrimmed element is a well-formed address (NULL is not)."""
    return F.coalesce(email.rlike(EMAIL_PATTERN), F.lit(False))

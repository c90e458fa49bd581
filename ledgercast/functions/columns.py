"""Small column expressions shared by the operators.

All of them are built-in Catalyst expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money(col: Column | str) -> Column:
    """An amount as an exact two-decimal number, so sums do not depend on order."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def round_money(col: Column) -> Column:
    """Round half to even to cents and return a double."""
    return F.bround(col, 2).cast("double")


def weekday0(col: Column | str) -> Column:
    """Weekday with Monday = 0 ... Sunday = 6."""
    c = F.col(col) if isinstance(col, str) else col
    return F.weekday(c)


def nan_to_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def int_flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0).cast("int")

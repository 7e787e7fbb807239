"""Rounding and exact summation.

Three rounding rules appear in the reports and each must be reproduced
exactly, because one-decimal values divided by small day counts land on
ties often:

* ``round_half_away`` - SQL-style rounding, ties away from zero.
* ``round_half_even`` - banker's rounding (dataframe-library style).
* truncation toward zero - used when integers are printed in messages.

Both rounding helpers scale by ``10**dp`` first and round the scaled double
at zero decimals.  That matches how vectorised engines round doubles, and it
differs from rounding the exact binary value at ``dp`` decimals near ties.

Sums of one-decimal measures are taken as ``DECIMAL(18, 6)`` so that the
result does not depend on summation order (and therefore not on the
partitioning); the exact sum is turned into a double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Exact accumulator for measures below 10**12 with at most six decimals.
EXACT = DecimalType(18, 6)


def round_half_away(c: Column, dp: int = 0) -> Column:
    """Round ``c`` to ``dp`` decimals, ties away from zero."""
    scale = 10**dp
    return F.round(c * scale, 0) / scale


def round_half_even(c: Column, dp: int = 0) -> Column:
    """Round ``c`` to ``dp`` decimals, ties to the even neighbour."""
    scale = 10**dp
    return F.rint(c * scale) / scale


def trunc_long(c: Column) -> Column:
    """Truncate a double toward zero and return it as a bigint."""
    return c.cast("long")


def exact_sum(c: Column) -> Column:
    """Order-independent sum of a double column (null when all are null)."""
    return F.sum(c.cast(EXACT))


# Micro-units: a per-client sum kept as an exact integer count of 10**-6.
MICRO = 1_000_000


def micro_sum(c: Column) -> Column:
    """Exact sum in integer micro-units (null when all are null).

    As exact as a decimal sum for values with up to six decimals.  The total
    is a 38-digit decimal, so one account may hold any share of the log.
    """
    return F.sum(F.rint(c * MICRO).cast("decimal(28, 0)"))


def micro_to_double(c: Column) -> Column:
    """Micro-units back to a double (correctly rounded, like a decimal-to-double cast)."""
    return c.cast("double") / MICRO


def nan_to_null(c: Column) -> Column:
    """Treat a floating NaN as a missing value."""
    return F.when(~F.isnan(c), c)

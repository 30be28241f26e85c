"""Arithmetic of the warehouse's KPIs.

Rounding follows the two conventions the reports need: ``round_even`` rounds the
binary value half to even (``rint(x * 10**n) / 10**n``), as the staging KPIs and the
dashboard do, and ``round_half_up`` is SQL's decimal rounding of the pupil-teacher
report. Means of 2-place values are taken exactly, as integer hundredths summed and
divided once, so their result does not depend on how Spark partitions the sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_to_one(c: Column) -> Column:
    """A denominator with 0 replaced by 1; NULL stays NULL."""
    return F.when(c == 0, F.lit(1)).otherwise(c)


def round_even(x: Column, places: int) -> Column:
    """Round the binary value to ``places`` decimals, ties to even."""
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def round_half_up(x: Column, places: int) -> Column:
    """SQL rounding: taken to 10 decimals first, then half away from zero."""
    return F.round(x.cast("decimal(28,10)"), places).cast("double")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when either is NULL or den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def staged_ratio(num: Column, den: Column) -> Column:
    """num / z(den) rounded to 2 places, as the staging table stores ratios."""
    return round_even(num.cast("double") / zero_to_one(den).cast("double"), 2)


def staged_percent(num: Column, den: Column) -> Column:
    """num / z(den) * 100, divided before multiplying, rounded to 2 places."""
    return round_even(num.cast("double") / zero_to_one(den).cast("double") * F.lit(100.0), 2)


def hundredths(x: Column) -> Column:
    """A 2-place value as an exact count of hundredths."""
    return F.round(x * F.lit(100.0)).cast("long")


def exact_mean_rounded(sum_hundredths: Column, count: Column, places: int) -> Column:
    """Mean of 2-place values from their hundredths, rounded half-even to ``places``.

    The quotient is formed once from two integers, so an exact tie stays a tie.
    """
    shift = 10 ** (2 - places)
    return F.when(count > 0, F.rint(sum_hundredths.cast("double") / (count * F.lit(shift)).cast("double"))
                  / F.lit(float(10 ** places)))


def exact_mean(sum_hundredths: Column, count: Column) -> Column:
    """Mean of 2-place values, as the double nearest to the exact quotient."""
    return F.when(count > 0, sum_hundredths.cast("double") / (count * F.lit(100)).cast("double"))


def percent_label(x: Column) -> Column:
    """The value written with one decimal, correctly rounded, followed by '%'."""
    return F.when(x.isNotNull(), F.concat(F.call_function("format_number", x, F.lit("0.0")), F.lit("%")))


def add_nulls_as_zero(*cols: Column) -> Column:
    """Sum of the columns with NULL counted as 0."""
    total = None
    for c in cols:
        term = F.coalesce(c, F.lit(0))
        total = term if total is None else total + term
    return total

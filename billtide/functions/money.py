"""Exact money arithmetic.

Amounts are stored as doubles. Summing doubles depends on order and rounds
half-cents unpredictably, so each amount is first turned into the decimal it
denotes (the shortest decimal text of the double), summed exactly as a
decimal, rounded half-up to cents, and only then returned as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Eighteen fractional digits hold every stored amount from a cent up exactly;
# twenty integer digits leave room far beyond any billing total.
EXACT = T.DecimalType(38, 18)


def exact(amount: Column) -> Column:
    """The decimal value of a stored double amount.

    NaN and infinity denote no amount and give null. An amount too large for
    the decimal stops the job, as does a sum: dropping it would falsify totals.
    """
    value = amount.cast("double")
    numeric = ~F.isnan(value) & (F.abs(value) < float("inf"))
    too_large = F.raise_error(F.concat(F.lit("amount too large to sum exactly: "), value.cast("string")))
    return F.when(numeric & (F.abs(value) >= 1e20), too_large).when(numeric, value.try_cast(EXACT))


def exact_sum(amount: Column) -> Column:
    """Exact decimal sum of amounts; nulls skipped, null when there are none."""
    return F.sum(exact(amount))


def unrounded_sum(amount: Column) -> Column:
    """Exact sum as a struct of ``main``, a decimal with 18 places, and ``rest``, what lies beyond them.

    Only amounts near zero have more than 18 places. Equal sums are equal structs.
    """
    fine = T.DecimalType(38, 36)
    near_zero = F.abs(amount.cast("double")) < 10
    rest = F.when(near_zero, amount.cast("double").try_cast(fine) - exact(amount).cast(fine))
    return F.struct(exact_sum(amount).alias("main"), F.sum(rest.cast(fine)).alias("rest"))


def unrounded(total: Column) -> Column:
    """The double nearest to an :func:`unrounded_sum`."""
    main, rest = total["main"], F.coalesce(total["rest"], F.lit(0))
    fine = T.DecimalType(38, 36)
    return F.when((rest != 0) & (F.abs(main) < 10), (main.cast(fine) + rest).cast("double")).otherwise(main.cast("double"))


def money(value: Column) -> Column:
    """Round an exact decimal half-up to 2 places and return it as a double."""
    return F.round(value, 2).cast("double")


def proportion(value: Column, part: Column, whole: Column) -> Column:
    """``value`` x ``part`` / ``whole``, rounded half away from zero to 2 places; null where ``whole`` is 0.

    Worked out in whole numbers of a hundred-millionth, as a decimal division
    would round before the last step and turn half cents into less. Products too
    large for that (above about 10^19 units) are computed as doubles.
    """

    def units(amount: Column) -> Column:
        return (F.abs(amount).cast("decimal(28,8)") * 10**8).cast("decimal(28,0)")

    twice = F.try_multiply(F.try_multiply(units(value), units(part)), F.lit(200).cast("decimal(3,0)"))
    divisor = (units(whole) * 10**8).cast("decimal(38,0)")
    rounded = twice + divisor
    cents = (rounded - rounded % (divisor * 2)) / (divisor * 2)
    sign = (F.signum(value.cast("double")) * F.signum(part.cast("double")) * F.signum(whole.cast("double"))).cast("int")
    roughly = F.round(value.cast("double") * part.cast("double") / whole.cast("double"), 2).cast("decimal(28,2)")
    exactly = (cents.cast("decimal(26,0)") * sign / 100).cast("decimal(28,2)")
    return F.when(whole != 0, F.coalesce(exactly, roughly))

"""Rates, means and ratios that return null instead of raising an error when undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from casecurve.columns import quote_columns

PER_MILLION = 1_000_000

# Published data types for integer rates, and for moving averages of rate changes and count changes.
RATE_TYPE = "decimal(10,0)"
RATE_AVERAGE_TYPE = "decimal(15,4)"
COUNT_AVERAGE_TYPE = "decimal(24,4)"


def rounded_rate(
    count_col: str, population_col: str = "population", base: int = PER_MILLION
) -> Column:
    """Return the count per ``base`` residents, rounded half away from zero to an integer.

    Null if the population is null or zero, or if the rate exceeds ten digits.
    """
    return F.expr(
        f"try_cast({_rounded_quotient_sql(count_col, population_col, base)} AS {RATE_TYPE})"
    )


def exact_mean(
    sum_col: str, count_col: str, result_type: str = COUNT_AVERAGE_TYPE
) -> Column:
    """Divide an integer sum by a count, rounding half away from zero to four decimal places."""
    return F.expr(
        f"CAST({_rounded_quotient_sql(sum_col, count_col, 10_000)} * 0.0001 AS {result_type})"
    )


def safe_ratio(numerator: str, denominator: str, scale: int = 1) -> Column:
    """Return ``numerator * scale / denominator``, unrounded; null unless the denominator is positive."""
    divisor = quote_columns(denominator)
    return F.expr(
        f"double({quote_columns(numerator)}) * {scale:d} / CASE WHEN {divisor} > 0 THEN {divisor} END"
    )


def per_million(count_col: str, population_col: str = "population") -> Column:
    """Return the count per million residents, unrounded; null unless the population is positive."""
    return safe_ratio(count_col, population_col, PER_MILLION)


def reaches_rate(
    count_col: str, threshold: Column, population_col: str = "population"
) -> Column:
    """Return whether the count is at least ``threshold`` per million residents, compared without rounding."""
    return (
        F.expr(_cast_decimal_sql(count_col)) * PER_MILLION
        >= F.expr(_cast_decimal_sql(population_col)) * threshold
    )


def _rounded_quotient_sql(dividend: str, divisor: str, factor: int) -> str:
    """Build SQL that rounds ``dividend * factor / divisor`` to an integer without floating-point arithmetic.

    Uses round(x) = trunc(2x) - trunc(x), which needs only integer division. Decimal division is much
    slower, so it is only a fallback for integer overflow.
    """
    dividend_sql = f"bigint({quote_columns(dividend)})"
    divisor_sql = f"nullif({quote_columns(divisor)}, 0)"
    trunc_2x, trunc_x = (
        f"try_multiply({dividend_sql}, {multiplier:d}) div {divisor_sql}"
        for multiplier in (2 * factor, factor)
    )
    return f"coalesce({trunc_2x} - {trunc_x}, try_cast({_cast_decimal_sql(dividend)} * {factor:d} / {divisor_sql} AS decimal(30,0)))"


def _cast_decimal_sql(column: str) -> str:
    return f"CAST({quote_columns(column)} AS decimal(19,0))"

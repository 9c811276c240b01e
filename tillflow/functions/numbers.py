"""Numeric parsing helpers, and the sums and ratios used in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType

from tillflow.schemas import MONEY_TOTAL


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a BIGINT. Return null on invalid input or overflow."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("long"))


def parse_id(text: Column) -> Column:
    """Parse unsigned ASCII digits as a BIGINT. Return null on invalid input or overflow."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("long"))


def try_parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null on invalid input."""
    return (
        parse_integer(text)
        if isinstance(data_type, LongType)
        else text.try_cast(data_type.simpleString())
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum ``column``, treating nulls as 0."""
    return F.coalesce(F.sum(column), F.lit(0))


def try_sum_or_zero(column: str) -> Column:
    """Sum device-reported values, treating nulls as 0. Overflow returns null instead of failing the job."""
    return F.try_sum(F.coalesce(column, F.lit(0)))


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts as an exact decimal, treating nulls as 0."""
    return sum_or_zero(amount).cast(MONEY_TOTAL.simpleString())


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null if ``denominator`` is 0."""
    return F.try_divide(
        F.col(numerator).cast("double"), F.col(denominator).cast("double")
    )


def divide_half_up(dividend: Column, divisor: Column, places: int = 0) -> Column:
    """Divide an integer by a positive integer, rounding half away from zero to ``places`` decimal places.

    Uses integer arithmetic to avoid double rounding: decimal division already rounds its result, which
    can move it across the halfway point.
    """
    twice_divisor = divisor.cast("decimal(19,0)") * 2
    scaled_dividend = F.abs(dividend.cast("decimal(22,0)")) * (2 * 10**places) + divisor
    scaled_quotient = (
        (scaled_dividend - scaled_dividend % twice_divisor) / twice_divisor
    ).cast("decimal(26,0)")
    return (
        F.when(dividend < 0, -scaled_quotient).otherwise(scaled_quotient) / 10**places
    ).cast(f"decimal(26,{places})")

"""Date and timestamp helpers. Unparseable values become null instead of failing the job."""

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Trial runs, which persist nothing, use this as the current date so that their results are reproducible.
TRIAL_DAY = date(2024, 1, 1)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
# Inclusive epoch millisecond bounds for the years 1 to 9999.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def parse_time(text: Column) -> Column:
    """Parse ``text`` as a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null if invalid."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} \d\d:\d\d:\d\d\z"), text.try_cast("timestamp")
    )


def parse_date(text: Column) -> Column:
    """Parse ``text`` as a date in strict ``yyyy-MM-dd`` format, returning null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def is_valid_epoch_millis(ts: Column) -> Column:
    """Check whether epoch milliseconds fall within the years 1 to 9999."""
    return ts.between(_MIN_EPOCH_MILLIS, _MAX_EPOCH_MILLIS)


def millis_to_date(ts: Column | str) -> Column:
    """Convert epoch milliseconds to a date in the session time zone."""
    return F.to_date(F.timestamp_millis(ts))


def to_millis(duration: timedelta) -> int:
    """Convert ``duration`` to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for ``window`` and ``withWatermark``."""
    return f"{to_millis(duration)} milliseconds"


def resolve_day(spark: SparkSession, day: int) -> date:
    """Convert a ``yyyyMMdd`` integer to a date. 0 means the current date in the shop's time zone."""
    if day == 0:
        return spark.sql("SELECT current_date()").first()[0]
    return date(day // 10_000, day // 100 % 100, day % 100)


def get_time_bounds(
    days: Collection[date], margin: timedelta = timedelta(0)
) -> tuple[str, str]:
    """Return start and end timestamp strings covering ``days``, extended by ``margin`` on both sides.

    The strings sort chronologically, so filters comparing them with a string column are pushed down to the Parquet scan.
    """
    start = datetime.combine(min(days), time.min)
    end = datetime.combine(max(days), time.max)
    start -= min(margin, start - datetime.min)
    end += min(margin, datetime.max - end)
    return start.isoformat(" "), end.isoformat(" ")


def is_in_days(date_col: Column, days: Collection[date]) -> Column:
    """Check whether ``date_col`` is in ``days``. Uses string literals because PySpark cannot pass dates before the year 1000."""
    return date_col.isin([F.lit(day.isoformat()).cast("date") for day in days])


def is_millis_in_days(
    ts: Column, days: Collection[date], end_margin: timedelta = timedelta(0)
) -> Column:
    """Check whether ``ts`` falls on one of ``days`` or within ``end_margin`` (less than a day) after one ends."""
    bounds = get_time_bounds(days)[0], get_time_bounds(days, end_margin)[1]
    start_ms, end_ms = (
        F.unix_millis(F.lit(bound).cast("timestamp")) for bound in bounds
    )
    return ts.between(start_ms, end_ms) & (
        is_in_days(millis_to_date(ts), days)
        | is_in_days(millis_to_date(ts - to_millis(end_margin)), days)
    )

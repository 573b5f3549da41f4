"""Date and time attributes. Times of day are ``HH:mm:ss`` strings, which sort and join correctly without casting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive hour range of each daytime bucket; all other hours are Night.
DAYTIME_HOURS = {"Morning": (6, 11), "Afternoon": (12, 16), "Evening": (17, 20)}
TIME_BUCKETS = (*DAYTIME_HOURS, "Night")
SECONDS_PER_DAY = 86_400
_WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def is_valid_time(time: Column) -> Column:
    """Check that the string is exactly ``HH:mm:ss``, from 00:00:00 to 23:59:59. Returns false for null."""
    return time.isNotNull() & time.rlike(r"\A(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z")


def _parse_time_parts(time: Column) -> list[Column]:
    return [F.substring(time, start, 2).try_cast("int") for start in (1, 4, 7)]


def second_of_day(time: Column) -> Column:
    """Convert a valid time string to seconds since midnight."""
    hour, minute, second = _parse_time_parts(time)
    return hour * 3600 + minute * 60 + second


def make_local_timestamp(date: Column, seconds: Column) -> Column:
    """Build a ``timestamp_ntz`` from a date and seconds since midnight, independent of the session time zone."""
    return date.cast("timestamp_ntz") + seconds * F.expr("INTERVAL 1 SECOND")


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def time_bucket(hour: Column) -> Column:
    """Map an hour to its time-of-day bucket, or ``Unknown`` for null."""
    bucket = F.when(hour.isNull(), "Unknown")
    for name, (first_hour, last_hour) in DAYTIME_HOURS.items():
        bucket = bucket.when(hour.between(first_hour, last_hour), name)
    return bucket.otherwise("Night")


def date_attributes(date: Column) -> dict[str, Column]:
    """Derive the day of month, month, year and English weekday name. All are null for a null date."""
    return {
        "day_num": F.dayofmonth(date),
        "month_num": F.month(date),
        "year_num": F.year(date),
        "weekday": F.get(F.lit(_WEEKDAYS), F.weekday(date)),
    }


def time_attributes(time: Column) -> dict[str, Column]:
    """Derive the hour, minute, AM/PM marker and time-of-day bucket from a valid time string."""
    hour, minute, _ = _parse_time_parts(time)
    return {
        "hour_num": hour,
        "minute_num": minute,
        "am_pm": F.when(hour < 12, "AM").when(hour >= 12, "PM"),
        "time_bucket": time_bucket(hour),
    }

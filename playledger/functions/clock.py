"""Wall-clock times without a zone. Nothing here depends on the session's time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.functions.numbers import truncating_div

MINUTE = 60
HOUR = 3600
DAY = 86_400

EPOCH = datetime(1970, 1, 1)

_MAX_EPOCH_SECONDS = (date.max - EPOCH.date()).days * DAY + DAY

_START_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def timestamp_ntz_lit(value: datetime | date) -> Column:
    """A literal time without a zone; a date stands for its midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(earlier: Column, later: Column) -> Column:
    """The exact seconds from one time to another, fractions kept."""
    return (later - earlier).cast("decimal(18,6)")


def epoch_seconds(time: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 on the same wall clock."""
    return (time - timestamp_ntz_lit(EPOCH)).cast("long")


def epoch_microseconds(time: Column) -> Column:
    """The exact microseconds since 1970-01-01 00:00:00 on the same wall clock."""
    return truncating_div(
        time - timestamp_ntz_lit(EPOCH), F.lit(timedelta(microseconds=1))
    )


def from_epoch(seconds: Column) -> Column:
    """The inverse of ``epoch_seconds``."""
    return timestamp_ntz_lit(EPOCH) + seconds * F.expr("INTERVAL 1 SECOND")


def end_epoch_seconds(start: Column, duration: Column) -> Column:
    """When something ends that starts at these epoch seconds: at the latest with the year 9999."""
    return start + F.least(duration, _MAX_EPOCH_SECONDS - start)


def parse_start_time(text: Column) -> Column:
    """The time written exactly as ``yyyy-MM-dd HH:mm:ss``; null for any other form and for impossible times."""
    return F.when(text.rlike(_START_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_start_time(seconds: Column) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss``. ``date_format`` would shift times in a daylight-saving gap."""
    return from_epoch(seconds).cast("string")


def week_start(time: Column) -> Column:
    """The Monday of the time's week."""
    return F.trunc(time.cast("date"), "week")


def format_month(time: Column) -> Column:
    """The time's month as ``yyyy-MM``."""
    return F.substring(time.cast("date").cast("string"), 1, 7)


def format_duration(seconds: Column) -> Column:
    """Whole hours and remaining whole minutes, each cut toward zero: 90000 gives ``25h 0m``."""
    return F.concat(
        truncating_div(seconds, HOUR),
        F.lit("h "),
        truncating_div(seconds % HOUR, MINUTE),
        F.lit("m"),
    )


def per_hour(amount: Column, seconds: Column) -> Column:
    """An hourly rate, null if no time passed."""
    return F.try_divide(amount.cast("double") * HOUR, seconds.cast("double"))

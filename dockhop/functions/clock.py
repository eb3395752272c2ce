"""SQL expressions for local timestamp arithmetic, independent of the session time zone."""

from datetime import datetime, timedelta

from dockhop.functions.expressions import timestamp_literal, interval_literal
from dockhop.settings import MICROSECOND

HOUR = timedelta(hours=1)


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the elapsed time in fractional seconds."""
    return f"((({end} - {start}) DIV {interval_literal(MICROSECOND)}) / 1e6)"


def time_bucket(timestamp: str, width: timedelta = HOUR) -> str:
    """Return SQL for the timestamp's fixed-width bucket index. Adjacent buckets differ by one."""
    return f"((({timestamp}) - {timestamp_literal(datetime.min)}) DIV {interval_literal(width)})"


def day_type(timestamp: str) -> str:
    """Return SQL that yields ``weekend`` for Saturday and Sunday, and ``weekday`` otherwise."""
    return f"if(weekday({timestamp}) >= 5, 'weekend', 'weekday')"


def month_of(timestamp: str) -> str:
    """Return SQL for the month, formatted as yyyy-MM."""
    return f"left(string(date({timestamp})), 7)"

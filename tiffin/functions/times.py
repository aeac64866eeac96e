"""Arithmetic and formatting for timezone-naive timestamps (``timestamp_ntz``).

Spark's ``date_format``, ``date_trunc`` and ``unix_micros`` use the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    expr,
    lit,
    pmod,
    rpad,
    split_part,
    substring_index,
    trunc,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_EPOCH = datetime(1970, 1, 1)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def format_time(timestamp: datetime) -> str:
    """Format a datetime as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, the format used in load state."""
    return timestamp.isoformat(sep=" ", timespec="microseconds")


def time_literal(timestamp: datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal; ``lit(datetime)`` would apply the system time zone."""
    return lit(str(timestamp)).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(timestamp: Column | str) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00."""
    return micros_between(time_literal(_EPOCH), timestamp)


def floor_divide(micros: Column, divisor: Column | int) -> Column:
    """Divide ``micros`` by ``divisor`` and round down, using integer arithmetic."""
    divisor = lit(divisor)
    return call_function("div", micros - pmod(micros, divisor), divisor)


def floor_time(timestamp: Column | str, window_micros: int) -> Column:
    """Round a timestamp down to the start of its tumbling window of size ``window_micros``."""
    offset_micros = pmod(epoch_micros(timestamp), lit(window_micros))
    return as_column(timestamp) - expr("INTERVAL '0.000001' SECOND") * offset_micros


def format_to_seconds(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)


def format_to_microseconds(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    fraction = split_part(as_column(timestamp).cast("string"), lit("."), lit(2))
    return concat(format_to_seconds(timestamp), lit("."), rpad(fraction, 6, "0"))


def truncate_to_day(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return trunc(truncate_to_day(timestamp), "month")

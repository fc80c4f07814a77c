"""UTC calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_HOUR_MICROS = 3_600_000_000


def _floor_micros(timestamp: str, step_micros: int) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {step_micros}))"


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return expr(f"timestamp_micros({_floor_micros(timestamp, _HOUR_MICROS)})")


def utc_day_number(timestamp: str) -> Column:
    """Return the number of UTC days since the Unix epoch (1970-01-01)."""
    return expr(
        f"int({_floor_micros(timestamp, 24 * _HOUR_MICROS)} DIV {24 * _HOUR_MICROS})"
    )

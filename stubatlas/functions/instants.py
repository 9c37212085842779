"""UTC date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _floor_micros(timestamp: Column | str, interval_micros: int) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(interval_micros))


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_floor_micros(timestamp, MICROS_PER_HOUR))


def to_utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        (_floor_micros(timestamp, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int")
    )

"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def epoch_period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing `timestamp`, from the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, lit(period_micros)), lit(period_micros)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        epoch_period_index(timestamp, MICROS_PER_DAY).cast("int")
    )

"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc`` and ``unix_micros`` first cast to the session time zone, which shifts values that
fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def epoch_micros(time: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    seconds = (time - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(18,6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def time_slot(time: Column, minutes: int) -> Column:
    """Return the index of the tumbling window of length ``minutes`` that contains ``time``."""
    micros = epoch_micros(time)
    window_micros = F.lit(minutes * MICROS_PER_MINUTE)
    return F.call_function("div", micros - F.pmod(micros, window_micros), window_micros)


def start_of_hour(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def start_of_month(time: Column) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(time.cast("date"), "month")

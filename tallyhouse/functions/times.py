"""Date and time expressions that are independent of the session and system time zones."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, pmod, timestamp_micros, unix_micros

from tallyhouse.functions.columns import ColumnOrName, to_column

MICROS_PER_SECOND = 1_000_000
# JSON and CSV writer options that keep microsecond precision. Spark truncates to milliseconds by default.
MICROSECOND_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def to_timestamp_ntz(value: date) -> Column:
    """Convert a datetime, or a date at midnight, to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def floor_timestamp(timestamp: ColumnOrName, interval_seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval_seconds`` since the Unix epoch (UTC)."""
    micros = unix_micros(timestamp)
    return timestamp_micros(
        micros - pmod(micros, lit(interval_seconds * MICROS_PER_SECOND))
    )


def floor_to_utc_hour(timestamp: ColumnOrName) -> Column:
    return floor_timestamp(timestamp, 3600)


def is_session_start(
    timestamp: ColumnOrName, prev_timestamp: ColumnOrName, max_gap_seconds: int
) -> Column:
    """Return true if ``prev_timestamp`` is null or more than ``max_gap_seconds`` before ``timestamp``."""
    gap_micros = unix_micros(timestamp) - unix_micros(prev_timestamp)
    return coalesce(gap_micros > max_gap_seconds * MICROS_PER_SECOND, lit(True))


def period_conditions(
    timestamp: ColumnOrName, boundaries: Sequence[date]
) -> list[Column]:
    """Return one predicate per period, earliest first, splitting the whole timeline at ``boundaries``."""
    at_or_after = [
        lit(True),
        *(
            to_column(timestamp) >= to_timestamp_ntz(boundary)
            for boundary in sorted(set(boundaries))
        ),
        lit(False),
    ]
    return [started & ~ended for started, ended in pairwise(at_or_after)]

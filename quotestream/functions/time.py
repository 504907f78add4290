"""Epoch-millisecond clocks turned into UTC hours, days and timestamps.

All derivations go through integer arithmetic on epoch milliseconds and
``TIMESTAMP_NTZ`` values, so results never depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
#: The start of the year 10000 in epoch milliseconds.
MAX_MS = 253_402_300_800_000


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c, unit: int) -> Column:
    """Integer floor division, correct for negative values too."""
    c = _col(c)
    return ((c - F.pmod(c, F.lit(unit))) / F.lit(unit)).cast("bigint")


def epoch_ms(ts) -> Column:
    """Epoch milliseconds of a ``TIMESTAMP`` column, truncated."""
    return F.unix_millis(_col(ts))


def plausible_ms(ms) -> Column:
    """A clock that a producer set, or null if it can't be in milliseconds (as
    when nanoseconds got in), so that one record never stops a job."""
    return F.when(_col(ms).between(-MAX_MS, MAX_MS - 1), _col(ms))


def tick_time(ingest="ingest_ts_ms", broker="kafka_ts_ms", processing="processing_ts_ms") -> Column:
    """The tick clock: first non-null of ingest, broker and processing time."""
    return F.coalesce(plausible_ms(ingest), _col(broker), _col(processing))


def hour_index(ms) -> Column:
    """Whole UTC hours since the epoch."""
    return floor_div(ms, MS_PER_HOUR)


def day_index(ms) -> Column:
    """Whole UTC days since the epoch."""
    return floor_div(ms, MS_PER_DAY)


def hour_start(h) -> Column:
    """``TIMESTAMP_NTZ`` start of an hour index."""
    return F.timestamp_add("HOUR", _col(h), _epoch_ntz())


def ms_to_ntz(ms) -> Column:
    """``TIMESTAMP_NTZ`` of epoch milliseconds, in UTC."""
    return F.timestamp_add("MILLISECOND", _col(ms), _epoch_ntz())


def day_date(d) -> Column:
    """``DATE`` of a day index."""
    return F.date_add(F.lit("1970-01-01").cast("date"), _col(d).cast("int"))


def utc_parts(ms) -> dict[str, Column]:
    """UTC year, month, day and hour of epoch milliseconds, as integers."""
    ts = ms_to_ntz(ms)
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
    }


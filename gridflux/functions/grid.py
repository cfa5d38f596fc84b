"""Column expressions shared across operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Microseconds per hour / minute, for interval arithmetic on epoch micros.
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def station_of(sensor_id: str | Column = "sensor_id") -> Column:
    """The station id of a sensor: the part before its last hyphen, or the whole id."""
    s = col(sensor_id)
    return F.when(s.contains("-"), F.regexp_extract(s, r"(?s)^(.*)-", 1)).otherwise(s)


def sensor_of(station_id: str | Column, reading_type: str | Column) -> Column:
    """The sensor id a station reports a reading type under: ``<station>-<TYPE>``."""
    return F.concat(col(station_id), F.lit("-"), F.upper(col(reading_type)))


def normalized_type(reading_type: str | Column = "reading_type") -> Column:
    """Reading type trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(col(reading_type), r"^\s+|\s+$", ""))


def hour_start(ts: str | Column = "time") -> Column:
    """UTC hour bucket start (the session runs in UTC, see ``session.use_utc``)."""
    return F.date_trunc("hour", col(ts))


def bucket_start(ts: str | Column, minutes: int) -> Column:
    """UTC-aligned bucket start of a width in minutes, computed on epoch microseconds."""
    width = minutes * MICROS_PER_MINUTE
    micros = F.unix_micros(col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_day(ts: str | Column = "time") -> Column:
    return F.to_date(col(ts))


def minutes_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact difference in minutes as a double."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))).cast(DoubleType()) / float(
        MICROS_PER_MINUTE
    )


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))).cast(DoubleType()) / float(
        MICROS_PER_HOUR
    )


def is_number(value: str | Column = "value") -> Column:
    """Non-NULL and not NaN."""
    v = col(value)
    return v.isNotNull() & ~F.isnan(v)


def band_bounds(base: str | Column = "base", tolerance: str | Column = "tolerance") -> tuple[Column, Column]:
    """Lower and upper band edges, computed exactly in decimal and then taken as doubles."""
    b, t = col(base), col(tolerance)
    return (b - t).cast(DoubleType()), (b + t).cast(DoubleType())


def flagged(quality_flag: str | Column = "quality_flag") -> Column:
    """The sensor's own anomaly flag: strictly positive. NULL and negative flags are not anomalies."""
    return F.coalesce(col(quality_flag) > 0, F.lit(False))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(numerator), F.when(col(denominator) != 0, col(denominator)))

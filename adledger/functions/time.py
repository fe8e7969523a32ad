"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch microseconds of 0001-01-01T00:00:00Z and 10000-01-01T00:00:00Z.
MIN_MICROS = -62135596800 * 1_000_000
END_MICROS = 253402300800 * 1_000_000


def seconds_to_timestamp(col: str) -> Column:
    """Epoch seconds (double) to a timestamp rounded to the microsecond.

    Null for null, NaN, infinite and anything outside 0001-01-01 ..
    9999-12-31; ``timestamp_seconds`` would saturate instead.
    """
    micros = F.expr(f"try_cast(round({col} * 1000000D) AS BIGINT)")
    ok = micros.isNotNull() & (micros >= F.lit(MIN_MICROS)) & (micros < F.lit(END_MICROS))
    return F.when(ok, F.timestamp_micros(micros))


def timestamp_to_seconds(col: str) -> Column:
    """A timestamp as epoch seconds (double), exact to the microsecond."""
    return F.unix_micros(F.col(col)) / F.lit(1e6)


def _floor_div(col: str, unit_micros: int) -> str:
    """Integer floor division of a timestamp's epoch micros by a unit."""
    m = f"unix_micros({col})"
    return f"(({m} - pmod({m}, {unit_micros}L)) div {unit_micros}L)"


def utc_date(col: str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.expr(f"date_from_unix_date(CAST({_floor_div(col, 86400000000)} AS INT))")


def utc_hour(col: str) -> Column:
    """The start of the UTC hour of a timestamp."""
    return F.expr(f"timestamp_micros({_floor_div(col, 3600000000)} * 3600000000L)")


def utc_minute(col: str) -> Column:
    """The start of the UTC minute of a timestamp."""
    return F.expr(f"timestamp_micros({_floor_div(col, 60000000)} * 60000000L)")

"""Timeline row keys: ``<user text>#<MAX_TIMESTAMP_MS - event ms>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adledger.schemas import MAX_TIMESTAMP_MS

# 2^63 itself is a double but no 64-bit integer; a cast alone would clamp it.
_MS = "CASE WHEN {0} * 1000D < 9223372036854775808D THEN try_cast({0} * 1000D AS BIGINT) END"


def event_ms(ts_seconds: str = "event_timestamp") -> Column:
    """Epoch ms, truncated toward zero; null for null, NaN, infinite or out of range."""
    return F.expr(_MS.format(ts_seconds))


def inverted_ms(ts_seconds: str = "event_timestamp") -> Column:
    """MAX_TIMESTAMP_MS minus the event ms; null when either does not fit in 64 bits."""
    return F.expr(f"try_subtract({MAX_TIMESTAMP_MS}L, {_MS.format(ts_seconds)})")


def user_text(user_col: str = "user_id") -> Column:
    """The user part of a key: the id as given, or 'None' when missing or null."""
    return F.coalesce(F.col(user_col), F.lit("None"))


# The characters with the Unicode White_Space property.
_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def canonical_user(user: Column) -> Column:
    """A user id without surrounding Unicode white space, lower-cased: equal for all its spellings."""
    return F.lower(F.regexp_replace(user, f"^{_SPACE}+|{_SPACE}+$", ""))


def row_key(user_col: str = "user_id", ts_seconds: str = "event_timestamp") -> Column:
    """Row key text; '#' inside the user text is not escaped, numbers are unpadded."""
    return F.concat(user_text(user_col), F.lit("#"), inverted_ms(ts_seconds).cast("string"))


def key_user(key_col: str = "row_key") -> Column:
    """The text of a row key before its last '#', never trimmed or case-folded."""
    return F.expr(
        f"substr({key_col}, 1, length({key_col}) - length(substring_index({key_col}, '#', -1)) - 1)"
    )


def key_number(key_col: str = "row_key") -> Column:
    """The text of a row key after its last '#'."""
    return F.substring_index(F.col(key_col), "#", -1)

"""Typing rules for text fields of messages, and calendar helpers.

Everything here is a plain ``Column -> Column`` expression evaluated in the
JVM; external text is always converted with ``try_cast`` so that one bad
value never fails a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A UUID: hex groups of 8-4-4-4-12 characters joined by hyphens, any case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# Integer text as a row image may carry it: optional minus sign and digits.
INTEGER_TEXT_PATTERN = r"^-?[0-9]+\z"

# How date-time text begins; a bare time or year is none, though a cast would take it.
DATE_TIME_START = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"

# Epoch milliseconds of the years 1 to 9999, which fit into a timestamp.
EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_uuid(c: Column | str) -> Column:
    """True when the text is a UUID (nothing else around it); null-safe false."""
    return F.coalesce(_col(c).rlike(UUID_PATTERN), F.lit(False))


def is_integer_text(c: Column | str) -> Column:
    return F.coalesce(_col(c).rlike(INTEGER_TEXT_PATTERN), F.lit(False))


def int_from_text(c: Column | str, sql_type: str = "int") -> Column:
    """Integer text to a number; null for anything else, including overflow."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast(sql_type))


def parse_call_time(c: Column | str) -> Column:
    """ISO date-time text (no offset, UTC) to a timestamp cut to whole seconds.

    Empty or unparseable text gives null, and so does a time without a date.
    """
    c = _col(c)
    return F.date_trunc("second", F.when(c.rlike(DATE_TIME_START), c.try_cast("timestamp")))


def from_epoch_ms(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    c = _col(c)
    return F.timestamp_millis(F.when(c.between(*EPOCH_MS_RANGE), c))


def from_epoch_us(c: Column | str) -> Column:
    """Epoch microseconds to a timestamp truncated to milliseconds."""
    return F.date_trunc("millisecond", F.timestamp_micros(_col(c)))


def from_epoch_days(c: Column | str) -> Column:
    return F.date_from_unix_date(_col(c))


def amount_from_text(c: Column | str, encoding: str = "plain", scale: int = 2,
                     precision: int = 12) -> Column:
    """Money text to ``decimal(precision, scale)``.

    ``plain`` reads numeric text (a JSON number's text or quoted numeric
    text).  ``base64`` reads the change-capture encoding of a ``NUMERIC``
    column: the big-endian two's-complement unscaled value, base64 encoded.
    """
    c = _col(c)
    target = f"decimal({precision},{scale})"
    if encoding == "plain":
        return c.try_cast(target)
    if encoding != "base64":
        raise ValueError(f"unknown amount encoding {encoding!r}")
    raw = F.unbase64(c)
    hex_text = F.hex(raw)
    unsigned = F.conv(hex_text, 16, 10).try_cast("decimal(38,0)")
    negative = F.conv(F.substring(hex_text, 1, 1), 16, 10).try_cast("int") >= 8
    span = F.pow(F.lit(2), F.length(raw) * 8).try_cast("decimal(38,0)")
    unscaled = F.when(negative, unsigned - span).otherwise(unsigned)
    return (unscaled / F.lit(10 ** scale)).try_cast(target)


def call_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp (the session time zone is UTC)."""
    return F.to_date(_col(ts))


def call_hour(ts: Column | str) -> Column:
    return F.date_trunc("hour", _col(ts))

"""Strict ISO-8601 instants and calendar keys, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DDTHH:MM:SS', an optional fraction of 1 to 6 digits, then 'Z' or +HH:MM / -HH:MM.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)

MICROS_PER_DAY = 86_400_000_000


def parse_iso_instant(text: Column) -> Column:
    """Parse ISO-8601 text with a zone designator to a timestamp; other text gives NULL."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))


def truncate_to_millis(ts: Column) -> Column:
    """Drop sub-millisecond digits."""
    return F.date_trunc("millisecond", ts)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def date_key(value: Column) -> Column:
    """``yyyymmdd`` integer of a date, or of a timestamp's UTC date."""
    return F.date_format(value, "yyyyMMdd").cast("int")

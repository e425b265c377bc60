"""Stable identifiers built from built-in hash expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of the RFC 4122 URL namespace UUID 6ba7b811-9dad-11d1-80b4-00c04fd430c8.
URL_NAMESPACE_HEX = "6ba7b8119dad11d180b400c04fd430c8"

CANONICAL_UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def uuid5_url(name: Column) -> Column:
    """Name-based (version 5, SHA-1) UUID of ``name`` in the URL namespace.

    Equal to Python's ``uuid.uuid5(uuid.NAMESPACE_URL, name)`` as lower-case
    hyphenated text. The digest is taken over the namespace bytes followed by
    the UTF-8 bytes of ``name``; the version nibble is forced to 5 and the
    variant bits to ``10``.
    """
    digest = F.sha1(F.concat(F.unhex(F.lit(URL_NAMESPACE_HEX)), F.encode(name, "UTF-8")))

    def part(start: int, length: int) -> Column:
        return F.substring(digest, start, length)

    variant = F.translate(part(17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    text = F.concat(
        part(1, 8), F.lit("-"),
        part(9, 4), F.lit("-"),
        F.lit("5"), part(14, 3), F.lit("-"),
        variant, part(18, 3), F.lit("-"),
        part(21, 12),
    )
    return F.when(name.isNotNull(), text)


def md5_u64(*parts: Column) -> Column:
    """64-bit key: the first 8 bytes of MD5(concat(parts)) as an unsigned little-endian integer.

    Parts are concatenated with no separator; NULL parts count as empty text.
    The result is ``decimal(20,0)`` because values reach 2^64 - 1.
    """
    digest = F.md5(F.concat(*[F.coalesce(p, F.lit("")) for p in parts]))
    # Reverse the first eight bytes (16 hex digits) pairwise: little-endian read.
    little_endian = F.concat(*[F.substring(digest, 15 - 2 * i, 2) for i in range(8)])
    return F.conv(little_endian, 16, 10).cast("decimal(20,0)")


def is_canonical_uuid(value: Column) -> Column:
    """True when ``value`` is 8-4-4-4-12 lower-case hexadecimal text."""
    return value.rlike(CANONICAL_UUID_PATTERN)


def require_canonical_uuid(value: Column, what: str = "node id") -> Column:
    """Pass ``value`` through, failing the query on text that is not a canonical UUID."""
    return F.when(
        value.isNull() | is_canonical_uuid(value), value
    ).otherwise(F.raise_error(F.concat(F.lit(f"malformed {what}: "), value)))

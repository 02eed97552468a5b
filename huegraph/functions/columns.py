"""Column expressions shared by the operators.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Channel numbers of the colour columns: 1 red, 2 green, 3 blue.
CHANNELS = (("red", 1), ("green", 2), ("blue", 3))

# Signs an integer token may start with: pixel text accepts + and -, adjacency text only -.
PIXEL_SIGNS = "+-"
ADJACENCY_SIGNS = "-"
LONG_MIN, LONG_MAX = -9223372036854775808, 9223372036854775807

SHORT_MIN, SHORT_MAX = -32768, 32767
INT_MIN, INT_MAX = -2147483648, 2147483647


def channel_samples(cols=CHANNELS) -> Column:
    """An array of ``struct(channel, intensity)``, one element per colour column.

    ``F.inline`` of this array turns one pixel row into one row per channel in
    a single generator, keeping the scan and the explode in one codegen stage.
    """
    return F.array(*[
        F.struct(F.lit(number).cast("int").alias("channel"), F.col(name).cast("int").alias("intensity"))
        for name, number in cols
    ])


def drop_trailing_cr(col: Column) -> Column:
    """Remove one carriage return at the very end of a text line (no regular expression)."""
    return F.when(col.endswith("\r"), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)


def strip_spaces(col: Column) -> Column:
    """Strip leading and trailing space characters (only U+0020)."""
    return F.trim(col)


def is_integer_token(token: Column, signs: str = "+-") -> Column:
    """True if ``token`` is one optional sign from ``signs`` followed by one or more ASCII digits.

    Checked with ``translate`` and ``length`` rather than a regular
    expression: the same test, several times cheaper per row.
    """
    signed = F.lit(False)
    for sign in signs:
        signed = signed | token.startswith(sign)
    body = F.when(signed, token.substr(F.lit(2), F.length(token))).otherwise(token)
    return (F.length(body) > 0) & (F.length(F.translate(body, "0123456789", "")) == 0)


def parse_int_in_range(token: Column, low: int, high: int, signs: str = "+-") -> Column:
    """The integer value of ``token`` if it is an integer token within [low, high], else null.

    Tokens too long for a 64-bit value are out of range (the cast gives null).
    """
    value = token.try_cast("bigint")
    return F.when(is_integer_token(token, signs) & (value >= F.lit(low)) & (value <= F.lit(high)), value)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_floor(ts: Column, seconds: int) -> Column:
    """Start of the UTC-aligned bucket of ``seconds`` that holds ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(seconds)) * F.lit(seconds))

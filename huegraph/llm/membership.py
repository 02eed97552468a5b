"""Picking few rows out of a large table by key without shuffling the others.

A bit map of fixed size, built and tested by SQL functions, tells which rows
cannot have one of the wanted keys. Those rows stay where they are; only the
rest goes into an exact join. A key that is wanted always passes, so the bit
map never changes a result, however full it gets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The map has 2**25 bits (4 MB) in strings of 2**15 bits, whatever the size of the data.
BITS, BITS_A_STRING = 1 << 25, 1 << 15


def _place(key: Column) -> tuple[Column, Column]:
    """The number of the string and the bit in it that belong to a key."""
    slot = F.pmod(F.xxhash64(key), F.lit(BITS))
    return F.floor(slot / BITS_A_STRING), slot % BITS_A_STRING


def _matching(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: str, how: str) -> DataFrame:
    string, bit = _place(wanted[wanted_key])
    bit_map = wanted.select(string.alias("string"), bit.alias("bit")).groupBy("string").agg(F.bitmap_construct_agg("bit").alias("bits"))
    string, bit = _place(key)
    byte = F.conv(F.hex(F.substring(bit_map["bits"], (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (bit % 8).cast("int")) == 1
    return rows.join(F.broadcast(bit_map), (string == bit_map["string"]) & is_set, how)


def maybe_among(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """``rows`` whose ``key`` is in the column ``wanted_key`` of ``wanted``, and a few others. Null counts as a key."""
    return _matching(rows, key, wanted, wanted_key, "left_semi")


def surely_not_among(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """The rows of ``rows`` that ``maybe_among`` leaves out."""
    return _matching(rows, key, wanted, wanted_key, "left_anti")

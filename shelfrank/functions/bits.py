"""Bitwise operations for bitmaps stored as 64-bit integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def single_bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only bit ``position`` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )

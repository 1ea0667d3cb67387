"""Bitmap encoding of log offsets. Offsets are nearly consecutive, so one 64-bit word per row covers up to 64."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, shiftright


def bitmap_word_index(offset_col: str) -> Column:
    """Return the index of the bitmap word that contains the offset."""
    return shiftright(offset_col, 6)


def bitmap_bit_mask(offset_col: str) -> Column:
    """Return a mask with only the offset's bit set. It is negative for the last offset in a word (the sign bit)."""
    return call_function(
        "shiftleft", lit(1).cast("long"), col(offset_col).bitwiseAND(63).cast("int")
    )

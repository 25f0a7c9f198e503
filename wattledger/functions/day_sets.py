"""Sets of days encoded as bitmaps, which merge with `bit_or` and shuffle at one bit per day.

Days are represented as integers. Each block of 64 consecutive days is packed into one long.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_DAYS = 64


def block(day_number: Column) -> Column:
    """Return the index of the block containing the day."""
    return F.shiftright(day_number, BLOCK_DAYS.bit_length() - 1)


def day_bitmask(day_number: Column) -> Column:
    """Return a bitmask with only this day's bit set within its block."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(day_number, BLOCK_DAYS)
    )


def contains_day(bitmap: Column, day_number: Column) -> Column:
    """Return whether the day's bit is set in its block's bitmap. Null is treated as empty."""
    return F.zeroifnull(bitmap).bitwiseAND(day_bitmask(day_number)) != 0


def runs(bitmap: Column, block_index: Column) -> Column:
    """Return a block's runs of consecutive days as structs of `first` and `last` day numbers."""
    day_numbers = F.sequence(
        block_index * BLOCK_DAYS, (block_index + 1) * BLOCK_DAYS - 1
    )

    def find_edges(shifted_bitmap: Column) -> Column:
        edge_mask = bitmap.bitwiseAND(F.bitwise_not(shifted_bitmap))
        return F.filter(
            day_numbers, lambda _, bit_index: F.getbit(edge_mask, bit_index) == 1
        )

    starts = find_edges(F.shiftleft(bitmap, 1))
    ends = find_edges(F.shiftrightunsigned(bitmap, 1))
    return F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("first"), b.alias("last"))
    )

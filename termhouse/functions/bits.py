"""Bitmaps that store sets of small integers in ``bigint`` words.

Unlike ``collect_set`` or ``count_distinct``, they aggregate in fixed memory and in one shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    getbit,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
)

from termhouse.functions.columns import ColumnOrName, as_column

_POSITION_BITS = 6
WORD_BITS = 2**_POSITION_BITS


def single_bit(value: ColumnOrName) -> Column:
    """Return a bitmask with only bit ``value % 64`` set."""
    position = pmod(value, WORD_BITS).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def bitmap_agg(value: ColumnOrName) -> Column:
    """Aggregate values into a bitmap word, setting bit ``value % 64`` for each."""
    return bit_or(single_bit(value))


def word_index(value: ColumnOrName) -> Column:
    """Return the index of the word that holds ``value`` in a multi-word bitmap."""
    return shiftright(value, _POSITION_BITS)


def lowest_set_bit(word_idx: ColumnOrName, bits: ColumnOrName) -> Column:
    """Return the smallest value in the bitmap word ``bits`` at ``word_idx``, or null if empty."""
    bits = as_column(bits)
    sign_position = WORD_BITS - 1
    # Clear the sign bit so that subtracting one cannot overflow.
    unsigned = bits.bitwiseAND(2**sign_position - 1)
    trailing_zeros = bit_count(bitwise_not(unsigned).bitwiseAND(unsigned - 1))
    return when(
        bits != 0,
        as_column(word_idx) * WORD_BITS + least(trailing_zeros, lit(sign_position)),
    )


def bits_above(bits: ColumnOrName, value: ColumnOrName) -> Column:
    """Clear bit ``value % 64`` and all lower bits."""
    position = pmod(value, WORD_BITS).cast("int")
    mask = call_function("shiftleft", lit(~1).cast("bigint"), position)
    return as_column(bits).bitwiseAND(mask)


def explode_bitmap(bitmap_df: DataFrame, name: str) -> DataFrame:
    """Explode ``word`` and ``bits`` into one row per set bit, with its value in column ``name``."""
    positions = explode(sequence(lit(0), lit(WORD_BITS - 1)))
    return (
        bitmap_df.withColumn(name, positions)
        .filter(getbit("bits", name) == 1)
        .withColumn(name, col("word") * WORD_BITS + col(name))
    )

"""64-bit bitmaps that summarize sets, for cheap row prefiltering."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, bit_count, call_function, lit


def hash_to_bitmask(hash_value: Column) -> Column:
    """Return a 64-bit mask with one bit set, at the index given by the lowest six bits of `hash_value`."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), hash_value.bitwiseAND(63).cast("int")
    )


def set_bitmap(hashes: Column | str) -> Column:
    """Build a set's 64-bit bitmap by XORing the bitmasks of its item `hashes`."""
    return aggregate(
        hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(hash_to_bitmask(x))
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the differing bits of two `set_bitmap` values, a lower bound on the sets' symmetric difference size."""
    return bit_count(left.bitwiseXOR(right))

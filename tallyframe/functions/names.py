"""Account name normalization and similarity functions for fuzzy matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    concat,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
)

NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]+"


def fold(name: Column | str) -> Column:
    """Lowercase `name` and remove non-alphanumeric characters. Accented letters are preserved."""
    return regexp_replace(lower(name), NON_ALPHANUMERIC_PATTERN, "")


def tokenize_name(name: Column | str) -> Column:
    """Split `name` into lowercase alphanumeric tokens. An apostrophe does not split a token."""
    return regexp_extract_all(
        regexp_replace(lower(name), r"['’\p{M}]", ""), lit(r"[\p{L}\p{N}]+"), 0
    )


def is_abbreviation(short: Column, full: Column) -> Column:
    """Return whether token `short` is a proper subsequence of `full` with the same initial, e.g. mtrs for motors."""
    # Match each letter to its next occurrence in `full`, without backtracking.
    pattern = concat(lit(r"\A"), regexp_replace(short, "(.)", "[^$1]*+$1"))
    has_same_initial = F.left(short, lit(1)) == F.left(full, lit(1))
    return (
        (length(short) < length(full)) & has_same_initial & regexp_like(full, pattern)
    )


def trigrams(text: Column | str) -> Column:
    """Return the distinct code point trigrams in `text`."""
    # Consuming one code point per match keeps the search from starting inside a surrogate pair.
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(...))."), 1))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two sets, or 0 if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return intersection_size / greatest(
        size(left) + size(right) - intersection_size, lit(1)
    )

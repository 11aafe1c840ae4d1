"""Column expressions for individual cells of CSV records and spreadsheet rows."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, col, concat, get, lit, replace, when

# Strings that spreadsheets and database exports use for missing values.
MISSING_MARKERS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Unicode whitespace, as defined by `str.strip`. Spark's `trim` only removes the ASCII space.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace from `text`."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return whether `text` is empty or contains only Unicode whitespace."""
    return text.rlike(f"\\A[{WHITE_SPACE}]*+\\z")


def null_if_missing(cell: Column) -> Column:
    """Return `cell`, or null if it is empty or exactly matches a missing-value marker such as `N/A`."""
    return when(~cell.isin(MISSING_MARKERS), cell)


def cell_at(cells: Column | str, index_col: str) -> Column:
    """Return the cell at the zero-based index in `index_col`, or null if it is missing or out of range."""
    return null_if_missing(get(cells, col(index_col)))


def format_csv_field(cell: Column) -> Column:
    """Format `cell` as a CSV field, quoting only when necessary. Null becomes an empty string."""
    quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
    return when(cell.rlike(r'[",\r\n]'), quoted).otherwise(coalesce(cell, lit("")))

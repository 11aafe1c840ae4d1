"""Header validation as column expressions, so that one job can validate any number of files or sheets."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    replace,
    size,
    struct,
    transform,
    when,
)

from tallyframe.functions.cells import strip
from tallyframe.layouts import (
    LAYOUTS,
    LEDGER_HEADERS,
    MISSING_COLUMNS_MESSAGE,
    UNKNOWN_LAYOUT_MESSAGE,
)


def clean_header(header: Column) -> Column:
    """Normalize an invoice header for matching: replace line feeds with spaces and strip surrounding whitespace."""
    return strip(replace(header, lit("\n"), lit(" ")))


def label_headers(headers: Column) -> Column:
    """Assign display names to headers: a blank one becomes `Unnamed: N` and the k-th duplicate gets the suffix `.k`."""

    def label_header(header: Column, index: Column) -> Column:
        prior_count = size(
            F.filter(F.slice(headers, 1, index), lambda previous: previous == header)
        )
        return (
            when(
                header.isNull() | (header == ""),
                concat(lit("Unnamed: "), index.cast("string")),
            )
            .when(prior_count > 0, concat(header, lit("."), prior_count.cast("string")))
            .otherwise(header)
        )

    return transform(headers, label_header)


def clean_invoice_headers(headers: Column) -> Column:
    """Label and then normalize the headers of an invoice."""
    return transform(label_headers(headers), clean_header)


def header_index(headers: Column, header: str) -> Column:
    """Return the zero-based index of the first occurrence of `header`, or -1 if it is absent."""
    return (array_position(headers, header) - 1).cast("int")


def match_layout(
    cleaned_headers: Column, format_header: Callable[[str], str] = str
) -> Column:
    """Return a struct of the first matching `layout` with its `name_col` and `quantity_col`, or null if none matches.

    `format_header` maps a layout's header to the string to search for.
    """
    candidates = []
    for layout in LAYOUTS:
        name_col, quantity_col = (
            header_index(cleaned_headers, format_header(header))
            for header in layout.headers
        )
        layout_struct = struct(
            lit(layout.name).alias("layout"),
            name_col.alias("name_col"),
            quantity_col.alias("quantity_col"),
        )
        candidates.append(when((name_col >= 0) & (quantity_col >= 0), layout_struct))
    return coalesce(*candidates)


def missing_ledger_headers(headers: Column) -> Column:
    """Return the required ledger headers that have no exact match in `headers`, in ascending order."""
    return array_except(lit(sorted(LEDGER_HEADERS)), headers)


def unknown_layout_message(headers: Column) -> Column:
    """Build an invoice error message listing the expected layouts and the headers found."""
    return format_string(
        UNKNOWN_LAYOUT_MESSAGE, concat_ws(", ", clean_invoice_headers(headers))
    )


def missing_columns_message(headers: Column) -> Column:
    """Build a ledger error message listing the missing columns and the headers found."""
    missing = concat_ws(", ", missing_ledger_headers(headers))
    found = concat_ws(", ", label_headers(headers))
    return format_string(MISSING_COLUMNS_MESSAGE, lit("ledger"), missing, found)

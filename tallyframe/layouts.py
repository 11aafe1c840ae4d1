"""Column names for ledgers, invoices and reports, and header validation for a single table.

`tallyframe.functions.headers` provides the same validation as column expressions, for batches of many files.
"""

from collections.abc import Sequence
from typing import NamedTuple

from tallyframe.errors import MissingColumnsError, UnknownLayoutError

# Ledger and report headers.
ACCOUNT_NAME = "Account Name"
CCD_QUANTITY = "CCD Quantity"
TOTAL_QUANTITY = "Total Quantity"
DIFFERENCE = "Difference"
TOTAL_CCD_VALUE = "TOTAL CCD Value"

LEDGER_HEADERS = (ACCOUNT_NAME, CCD_QUANTITY)
# Optional entry id column in ledger exports.
ENTRY = "Entry"

# Account name on the grand total row of a supplier invoice.
FOOTER_NAME = "Total"


def column_name(header: str) -> str:
    """Convert a spreadsheet header to its table column name, e.g. `Ship To` to `ship_to`."""
    return header.lower().replace(" ", "_")


class Layout(NamedTuple):
    """A supplier invoice layout.

    Lines in a `totalled` layout are entered manually: unparseable quantities count as 0, lines without a name are
    dropped and the rest are summed per account. Other layouts are compared line by line, without cleaning.
    """

    name: str
    name_header: str
    quantity_header: str
    totalled: bool

    @property
    def headers(self) -> tuple[str, str]:
        return self.name_header, self.quantity_header

    @property
    def table(self) -> str:
        return f"invoice_{self.name}"


# The supplier's layouts, in order of precedence.
LEGACY = Layout("legacy", "Ship To Dealer", "Shipped", totalled=False)
SUMMARY = Layout("summary", "Ship To", "New Unit", totalled=True)
CUSTOMER = Layout("customer", "Ship to Customer Name", "New Unit", totalled=True)
LAYOUTS = (LEGACY, SUMMARY, CUSTOMER)

LAYOUTS_BY_NAME = {layout.name: layout for layout in LAYOUTS}
TOTALLED_LAYOUTS = [layout.name for layout in LAYOUTS if layout.totalled]
UNKNOWN_LAYOUT = "unknown"


class ReportPart(NamedTuple):
    """One of a report's two tables, defined by its `row_kind`, worksheet name and headers."""

    kind: str
    sheet_name: str
    headers: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [column_name(header) for header in self.headers]


# Report sheets. Despite its name, `TOTAL CCD Value` holds the invoiced quantity.
MATCHED = ReportPart(
    "matched",
    "Matched Accounts",
    (ACCOUNT_NAME, CCD_QUANTITY, TOTAL_QUANTITY, DIFFERENCE),
)
INVOICE_ONLY = ReportPart(
    "invoice_only", "XLSX Only Accounts", (ACCOUNT_NAME, TOTAL_CCD_VALUE)
)
REPORT_PARTS = (MATCHED, INVOICE_ONLY)

EXPECTED_LAYOUTS = "; ".join(
    f"{' + '.join(layout.headers)} ({layout.name})" for layout in LAYOUTS
)
UNKNOWN_LAYOUT_MESSAGE = (
    f"The invoice fits none of these layouts: {EXPECTED_LAYOUTS}. Headers found: %s"
)
MISSING_COLUMNS_MESSAGE = "The %s lacks these columns: %s. Headers found: %s"


def clean_header(header: str) -> str:
    """Normalize an invoice header for matching: replace line feeds with spaces and strip surrounding whitespace."""
    return header.replace("\n", " ").strip()


def detect_layout(headers: Sequence[str]) -> Layout:
    """Return the first layout whose two headers both appear in the cleaned `headers` (case-sensitive)."""
    for layout in LAYOUTS:
        if all(header in headers for header in layout.headers):
            return layout
    raise UnknownLayoutError(UNKNOWN_LAYOUT_MESSAGE % ", ".join(headers))


def require_columns(
    table_name: str, found: Sequence[str], required: Sequence[str]
) -> None:
    """Raise `MissingColumnsError`, listing the missing and found columns, if any `required` column is absent."""
    missing = sorted(name for name in required if name not in found)
    if missing:
        raise MissingColumnsError(
            MISSING_COLUMNS_MESSAGE % (table_name, ", ".join(missing), ", ".join(found))
        )

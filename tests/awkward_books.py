"""Small synthetic test tables in which nearly every row is an edge case.

Values are sampled from short lists, so ties, duplicates and nulls occur in all combinations, and one hot key accounts
for a third of the rows. Some of the generated files are intentionally corrupt.
"""

import csv
import io
from pathlib import Path
from random import Random

from tests.helpers import (
    NAN,
    make_entry,
    timestamp_at_day,
    make_line,
    month,
    make_review,
    write_books,
)
from tests.workbooks import build_workbook

HOT_ACCOUNT_NAME = "Alder Motors"
NAMES = [
    None,
    "",
    " ",
    "\u00a0",
    "Total",
    "N/A",
    "alder motors",
    "Alder Motors ",
    "Alder  Motors",
    "Adler Motors",
    "Birch Auto",
    "Birch Auto.",
    "Birhc Auto",
    "BIRCH AUTO",
    'Cedar "C", Inc.',
    "Cedar\nCars",
    "Cedar\r\nCars",
    "=Elm\\Vans",
    "007",
    "7",
    "Édouard Cars",
    "E\u0301douard Cars",
    "自動車 🚗",
    "自動車 🚙",
    "～ wave",
    "🚗 first",
    "Zelkova",
    "zelkova",
    "<&>",
    "Long " * 70 + "Name",
    "Long " * 70 + "Nome",
]
QUANTITIES = [None, NAN, 0.0, 1.0, 1.0, 2.0, 2.0, 3.0, -1.0, 0.1, 0.2, 0.3, 2.5]
QUANTITY_STRINGS = [
    None,
    "",
    " ",
    "1",
    "1",
    "2",
    "2",
    "3",
    " 4 ",
    "\t1\n",
    "+2",
    "-1",
    ".5",
    "5.",
    "1e1",
    "0.1",
    "0.2",
    "0",
    "400",
    "1,200",
    "(3)",
    "4 ea",
    " 2.5 UNITS ",
    "12,34",
    "NaN",
    "N/A",
    "5d",
    "0x1p3",
    "３",
    "2\u00a0",
    "pending",
]
HEADERS = [
    ["Ship To Dealer", "Shipped"],
    [" Shipped ", None, "Ship To\nDealer", "Shipped"],
    ["Ship To", "New\nUnit"],
    ["New Unit\u00a0", "", "\u3000Ship To", "Ship To", "Ship To"],
    ["Ship to Customer Name", "New Unit", "N/A"],
    ["Ship To", "Ship to Customer Name", "New Unit"],
    ["Ship To", "New Unit", "Ship To Dealer", "Shipped"],
    ["Ship To \nDealer", "Shipped"],
    ["SHIP-TO", "new_unit"],
    ["Ship To Dealer", "New Unit"],
    ["Title", " "],
    [],
]
# Month 5 is omitted from every table to create a gap in the calendar.
MONTHS = [0, 1, 2, 3, 4, 6, 7, 8, 9]


def write_edge_case_books(folder: Path, seed: int = 7) -> str:
    rng = Random(seed)
    choice = rng.choice

    def random_name():
        return HOT_ACCOUNT_NAME if rng.random() < 1 / 3 else choice(NAMES)

    def random_timestamp(in_month: int):
        # Days 0 and 30, 0 and 14, and the sixth of the next month are exact boundaries for some jobs.
        start_day = (month(in_month) - month(1)).days
        return timestamp_at_day(
            start_day + choice([0, 0, 0.2, 14, 14.5, 30, 30.001, 34, 35, 36, 70])
        )

    def generate_lines(quantities: list) -> list[dict]:
        rows = []
        for line_id in range(230):
            in_month = choice(MONTHS)
            overrides = {
                "line_id": line_id,
                "price_cents": choice([None, 0, 100, 250]),
                "shipment_ref": choice(
                    [None, "", "hot", "hot", f"S{rng.randrange(250)}", f"S{line_id}"]
                ),
                "shipped_at": choice(
                    [
                        None,
                        random_timestamp(in_month),
                        random_timestamp(in_month),
                        random_timestamp(in_month - 1),
                    ]
                ),
                "received_at": random_timestamp(in_month),
            }
            rows += [
                make_line(random_name(), choice(quantities), in_month, **overrides)
            ] * choice([1] * 12 + [2, 3])
        return rows + rows[:1] * 40

    def generate_entries() -> list[dict]:
        months = [choice(MONTHS) for _ in range(220)]
        return [
            make_entry(
                random_name(),
                choice(QUANTITIES),
                in_month,
                received_at=random_timestamp(in_month),
            )
            | {
                "entry_kind": choice([None, "Add", "Replace"]),
                "territory": choice([None, "North", "South"]),
            }
            for in_month in months
        ]

    def generate_corrections() -> list[dict]:
        rows = [
            make_entry(
                random_name(),
                choice(QUANTITIES),
                choice(MONTHS),
                correction_id=correction_id,
                changed_at=timestamp_at_day(choice([1, 2, 3])),
            )
            | {"entry_id": choice([5, rng.randrange(260), rng.randrange(200, 230)])}
            | {
                "change_kind": choice(
                    ["add", "replace", "replace", "void", "hold", "Void", None]
                )
            }
            for correction_id in range(150)
        ]
        return rows + rows[:20]

    def generate_sheet_rows() -> list[list]:
        """Generate a header and data rows that mostly conform to it."""
        header = choice(HEADERS[:7] + HEADERS)
        quantity_strings = choice([QUANTITY_STRINGS, ["1", "2.5", None, "N/A", "-3"]])

        def random_cell(column):
            return (
                choice([random_name(), random_name(), "Total"])
                if "ship to" in (column or "").lower()
                else choice(quantity_strings)
            )

        rows = [
            [*map(random_cell, header), "extra"][: choice([0, 1, 9, 9, 9, 9, 9])]
            for _ in range(choice([0, 3, 8, 8, 40]))
        ]
        return choice([[]] * 9 + [[["Units invoiced"], []]]) + [header, *rows]

    def generate_ledger_file() -> bytes:
        required_columns = ["Account Name", "CCD Quantity"]
        header = choice(
            [required_columns] * 4
            + [
                required_columns[::-1],
                ["", *required_columns, *required_columns],
                [" Account Name", "CCD Quantity"],
                ["x"],
            ]
        )
        quantity_strings = choice(
            [QUANTITY_STRINGS] + [["1", " 2 ", "2.5", "", "N/A"]] * 4
        )
        buffer = io.StringIO()
        records = [
            [
                random_name() if "Name" in column else choice(quantity_strings)
                for column in header
            ][: choice([1, 9, 9, 9, 9])]
            for _ in range(choice([0, 5, 30]))
        ]
        csv.writer(buffer, lineterminator=choice(["\n", "\r\n", "\n\n"])).writerows(
            [header, *records]
        )
        content = choice([b"", b"\xef\xbb\xbf"]) + buffer.getvalue().encode()
        return choice(
            [content] * 12
            + [b"", content + b'"open', content + b"\xff", content + b",,,,,,\n"]
        )

    def generate_workbook_file() -> bytes:
        content = build_workbook(*generate_sheet_rows())
        return choice([content] * 12 + [b"", content[:-30], b"Ship To\tNew Unit"])

    def generate_uploads(generate_file) -> list[dict]:
        contents = [generate_file() for _ in range(30)]
        return [
            {
                "content": content,
                "file_path": choice(["a", "b"]),
                "uploaded_at": timestamp_at_day(rng.randrange(5)),
            }
            for content in contents + contents[:1] * 15
        ]

    def random_file_id():
        return choice([1, 1, 1, None, 99, *(rng.randint(1, 30) for _ in range(12))])

    return write_books(
        folder,
        ledger_entries=generate_entries(),
        ledger_corrections=generate_corrections(),
        invoice_legacy=generate_lines(QUANTITIES),
        invoice_summary=generate_lines(QUANTITY_STRINGS),
        invoice_customer=generate_lines(QUANTITY_STRINGS),
        invoice_sheets=[
            {
                "file_path": choice(["hot", "hot", "b", "c", str(index)]),
                "billing_month": month(choice(MONTHS)),
            }
            | {"received_at": timestamp_at_day(choice([1, 100, 200, 300]))}
            for index in range(70)
        ],
        sheet_rows=[
            {"sheet_id": sheet_id, "row_no": row_no, "cells": cells}
            for sheet_id in range(3, 75)
            for row_no, cells in enumerate(
                generate_sheet_rows(), start=choice([0] * 15 + [1])
            )
        ],
        ledger_files=generate_uploads(generate_ledger_file),
        invoice_workbooks=generate_uploads(generate_workbook_file),
        run_requests=[
            {
                "ledger_file_id": random_file_id(),
                "workbook_id": random_file_id(),
                "requested_at": timestamp_at_day(choice([64, 64.99, 200.1])),
            }
            for _ in range(150)
        ],
        name_reviews=[
            make_review(
                choice(NAMES),
                random_name(),
                choice([True, True, False, False, None]),
                choice([1, 2, 200, 300]),
            )
            for _ in range(60)
        ],
    )

"""Tests for `reconcile` on small tables with manually calculated results."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyframe import MissingColumnsError, UnknownLayoutError, reconcile
from tallyframe.layouts import LEDGER_HEADERS, clean_header, detect_layout
from tests import plain_comparison
from tests.helpers import INF, NAN, assert_same_rows, create_df, collect_rows

LEDGER = [
    ("Alder Motors", 10),
    ("Birch Auto", 5),
    ("Birch Auto", 2),
    ("Cedar Cars", 7),
    ("Dogwood", None),
    ("Elm Ledger Only", 4),
    (None, 9),
]
LEGACY_LINES = [
    ("Zelkova", 6),
    ("Alder Motors", 4),
    ("Alder Motors", 6),
    ("Birch Auto", 5),
    ("Birch Auto", 1),
    ("Cedar Cars", None),
    ("Dogwood", 3),
    ("alder motors", 1),
    (None, 2),
    ("Zelkova", 6),
]
STRING_QUANTITY_LINES = [
    ("Zelkova", "6"),
    ("Alder Motors", "4"),
    ("Alder Motors", "6"),
    ("Birch Auto", "2.5"),
    ("Birch Auto", "1,000"),
    ("Cedar Cars", "pending"),
    ("Cedar Cars", None),
    ("Dogwood", "3"),
    ("Alder Motors ", "-1"),
    (None, "2"),
    ("Total", "22.5"),
]


def create_quantity_df(spark, rows, headers, quantity_type="double"):
    return create_df(spark, f"name string, quantity {quantity_type}", rows).toDF(
        *headers
    )


def ledger(spark, rows=LEDGER, quantity_type="double"):
    return create_quantity_df(
        spark, rows, ["Account Name", "CCD Quantity"], quantity_type
    )


def test_legacy_layout_skips_aggregation_and_uses_null_safe_join(spark):
    result = reconcile(
        ledger(spark),
        create_quantity_df(spark, LEGACY_LINES, ["Ship To\nDealer", " Shipped "]),
    )

    assert result.matched.columns == [
        "Account Name",
        "CCD Quantity",
        "Total Quantity",
        "Difference",
    ]
    assert result.invoice_only.columns == ["Account Name", "TOTAL CCD Value"]
    assert_same_rows(
        result.matched,
        [
            ("Alder Motors", 10, 4, 6),
            ("Alder Motors", 10, 6, 4),
            ("Birch Auto", 5, 5, 0),
            ("Birch Auto", 5, 1, 4),
            ("Birch Auto", 2, 5, -3),
            ("Birch Auto", 2, 1, 1),
            ("Cedar Cars", 7, None, None),
            ("Dogwood", None, 3, None),
            (None, 9, 2, 7),
        ],
    )
    assert_same_rows(
        result.invoice_only, [("Zelkova", 6), ("alder motors", 1), ("Zelkova", 6)]
    )


@pytest.mark.parametrize("name_header", ["Ship To", "Ship to Customer Name"])
def test_summary_and_customer_layouts_aggregate_by_account(spark, name_header):
    result = reconcile(
        ledger(spark),
        create_quantity_df(
            spark, STRING_QUANTITY_LINES, [name_header, "New\nUnit"], "string"
        ),
    )

    assert_same_rows(
        result.matched,
        [
            ("Alder Motors", 10, 10, 0),
            ("Birch Auto", 5, 2.5, 2.5),
            ("Birch Auto", 2, 2.5, -0.5),
            ("Cedar Cars", 7, 0, 7),
            ("Dogwood", None, 3, None),
        ],
    )
    assert_same_rows(
        result.invoice_only, [("Alder Motors ", -1), ("Total", 22.5), ("Zelkova", 6)]
    )


@pytest.mark.parametrize(
    ("headers", "layout"),
    [
        (["Ship To", "New Unit", "Ship To Dealer", "Shipped"], "legacy"),
        (["Ship to Customer Name", "Ship To", "New Unit"], "summary"),
        (
            ["2024", "Qty.1", "\xa0Ship to\nCustomer Name\r\n", "New Unit\x1f"],
            "customer",
        ),
    ],
)
def test_detect_layout_returns_first_match(headers, layout):
    assert detect_layout([clean_header(header) for header in headers]).name == layout


@pytest.mark.parametrize(
    "headers",
    [
        ["Ship To Dealer", "New Unit"],
        ["Ship To Customer Name", "New Unit"],
        ["Ship To \nDealer", "Shipped"],
        ["New\r\nUnit", "Ship To"],
    ],
)
def test_unknown_layout_is_reported_before_missing_ledger_columns(spark, headers):
    with pytest.raises(UnknownLayoutError) as exc_info:
        reconcile(
            create_quantity_df(spark, [], ["x", "y"]),
            create_quantity_df(spark, [], headers),
        )
    assert str(exc_info.value).endswith(", ".join(map(clean_header, headers)))
    assert all(
        layout in str(exc_info.value) for layout in ("legacy", "summary", "customer")
    )


def test_ledger_headers_must_match_exactly(spark):
    invoice_df = create_quantity_df(spark, [], ["Ship To", "New Unit"])
    with pytest.raises(
        MissingColumnsError,
        match="Account Name, CCD Quantity. .*: ccd quantity,  Account Name",
    ):
        reconcile(
            create_quantity_df(spark, [], ["ccd quantity", " Account Name"]), invoice_df
        )


def test_ignores_extra_duplicate_and_colliding_columns(spark):
    schema = "a string, b double, c double, d string"
    ledger_df = create_df(spark, schema, [("A", 5, 99, "x")]).toDF(
        "Account Name", "CCD Quantity", "Total Quantity", "Qty.1"
    )
    invoice_df = create_df(spark, schema, [("x", 2, 7, "A")]).toDF(
        "ship to", "New Unit", "New Unit ", "Ship To"
    )
    assert collect_rows(reconcile(ledger_df, invoice_df).matched) == [("A", 5, 2, 3)]


def test_converts_nan_to_null_and_preserves_infinity(spark):
    ledger_df = ledger(spark, [("A", NAN), ("B", INF), ("C", INF)])
    invoice_df = create_quantity_df(
        spark,
        [("A", 1), ("B", 1), ("C", INF), ("D", NAN)],
        ["Ship To Dealer", "Shipped"],
    )
    result = reconcile(ledger_df, invoice_df)
    assert_same_rows(
        result.matched,
        [("A", None, 1, None), ("B", INF, 1, INF), ("C", INF, INF, None)],
    )
    assert_same_rows(result.invoice_only, [("D", None)])


def test_strict_column_rejects_non_numeric_text(spark):
    invoice_df = create_quantity_df(
        spark, [("A", "pending")], ["Ship To Dealer", "Shipped"], "string"
    )
    with pytest.raises(
        Exception, match="Shipped holds text that is not a number: pending"
    ):
        reconcile(ledger(spark, [("A", "1")], "string"), invoice_df).matched.collect()


@pytest.mark.parametrize(
    "headers", [["Ship To Dealer", "Shipped"], ["Ship To", "New Unit"]]
)
def test_reconciles_per_group_and_null_group_keys_never_match(
    spark, either_path, headers
):
    schema = "name string, quantity double, region string"
    ledger_df = create_df(spark, schema, [("A", 5, "north"), ("A", 6, None)] * 20)
    invoice_df = create_df(
        spark, schema, [("A", 1, "north"), ("A", 2, "south"), ("A", 3, None)]
    )
    result = reconcile(
        ledger_df.toDF(*LEDGER_HEADERS, "region"),
        invoice_df.toDF(*headers, "region"),
        by=["region"],
    )
    assert_same_rows(result.matched, [("north", "A", 5, 1, 4)] * 20)
    assert_same_rows(result.invoice_only, [("south", "A", 2), (None, "A", 3)])


rows_strategy = st.lists(
    st.tuples(
        st.sampled_from([None, "", "a", "A", "a ", "b"]),
        st.sampled_from([None, "0", "1", "-2.5"]),
    ),
    max_size=25,
)


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    booked=rows_strategy,
    billed=rows_strategy,
    layout=st.sampled_from(sorted(plain_comparison.LAYOUTS)),
)
def test_reconcile_matches_nested_loop_reference(
    spark, either_path, booked, billed, layout
):
    invoice_df = create_quantity_df(
        spark, billed, plain_comparison.LAYOUTS[layout], "string"
    )
    result = reconcile(ledger(spark, booked, "string"), invoice_df.repartition(3))
    expected = plain_comparison.report_rows(
        booked, plain_comparison.invoice_rows(billed, layout)
    )
    assert Counter(collect_rows(result.rows)) == Counter(expected)

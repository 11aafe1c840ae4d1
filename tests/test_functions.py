"""Tests for column expressions on edge cases where Spark's built-in cast and trim would give incorrect results."""

from datetime import date

from pyspark.sql.functions import col, lit

from tallyframe.functions import dates, headers, names, quantities
from tallyframe.functions.cells import WHITE_SPACE, is_blank
from tests.helpers import INF, NAN, create_df, timestamp_at_day, collect_rows


def evaluate(spark, column_fn, cases: dict, input_type: str = "string") -> dict:
    result_df = create_df(
        spark, f"value {input_type}", [(case,) for case in cases]
    ).select(column_fn(col("value")))
    return {case: result for case, (result,) in zip(cases, collect_rows(result_df))}


def test_parse_number_accepts_only_plain_numeric_strings(spark):
    cases = {
        "3": 3,
        " 4 ": 4,
        "\t4\r\n": 4,
        "+2": 2,
        "1e2": 100,
        "2.0000E+00": 2,
        ".5": 0.5,
        "5.": 5,
        "-2.5": -2.5,
    }
    cases |= {"inf": INF, " -Infinity\n": -INF, "+INF": INF, "1e999": INF}
    invalid_values = [
        "1,000",
        "$5",
        "(3)",
        "NaN",
        "5d",
        "5f",
        "0x1p3",
        "1_000",
        "",
        " ",
        ".",
        "-",
        "1e",
        "３",
        "1 2",
        None,
    ]
    cases |= dict.fromkeys(
        [
            *invalid_values,
            "5\N{NO-BREAK SPACE}",
            "5\N{LINE SEPARATOR}",
            "5\x85",
            "5\x1c",
            "infinit",
        ]
    )
    assert evaluate(spark, quantities.parse_number, cases) == cases


def test_recover_number_parses_formatted_quantities(spark):
    cases = {
        "1,200": 1200,
        " 12,345,678 ": 12345678,
        "(3)": -3,
        "(2.5)": -2.5,
        "4 ea": 4,
        "1.5 UNITS": 1.5,
    }
    cases |= dict.fromkeys(
        [
            "12",
            "1,20",
            "1234,567",
            "1,200.5",
            "(-3)",
            "(3.)",
            "4ea",
            "4  ea",
            "4 ea\n",
            None,
        ]
    )
    assert evaluate(spark, quantities.recover_number, cases) == cases


def test_six_decimals_rounds_half_away_from_zero(spark):
    cases = {
        0.1 + 0.2 - 0.3: 0,
        0.0000005: 0.000001,
        -0.0000005: -0.000001,
        7.0: 7,
        INF: INF,
        NAN: None,
    }
    assert evaluate(spark, quantities.six_decimals, cases, "double") == cases


def test_header_cleaning_is_consistent_between_spark_and_python(spark):
    raw_headers = [f"{WHITE_SPACE}a \nb\r\nc{WHITE_SPACE}", "\u200ba", "\ufeffa", ""]
    cases = {header: header.replace("\n", " ").strip() for header in raw_headers}
    assert evaluate(spark, headers.clean_header, cases) == cases
    blank_cases = {"": True, WHITE_SPACE: True, " a": False, "\u200b": False}
    assert evaluate(spark, is_blank, blank_cases) == blank_cases


def test_labels_blank_and_duplicate_headers(spark):
    cases = {
        ("a", None, "a", "", " ", "a", "a "): (
            "a",
            "Unnamed: 1",
            "a.1",
            "Unnamed: 3",
            " ",
            "a.2",
            "a ",
        ),
        (): (),
    }
    assert evaluate(spark, headers.label_headers, cases, "array<string>") == cases


def test_date_functions_use_24_hour_utc_days(spark):
    utc_cases = {
        timestamp_at_day(64): date(2024, 3, 5),
        timestamp_at_day(64.999): date(2024, 3, 5),
        timestamp_at_day(-19723.5): date(1969, 12, 31),
    }
    assert evaluate(spark, dates.utc_day, utc_cases, "timestamp") == utc_cases
    dst_cases = {timestamp_at_day(64): timestamp_at_day(94)}
    actual = evaluate(
        spark, lambda value: dates.add_days(value, 30), dst_cases, "timestamp"
    )
    assert actual == dst_cases


def test_name_normalisation_and_trigrams_use_code_points(spark):
    normalisation_cases = {
        "É-dou ard_#2²": "édouard2²",
        "自動車 🚗": "自動車",
        "--": "",
    }
    assert evaluate(spark, names.fold, normalisation_cases) == normalisation_cases
    trigram_cases = {
        "ababa": ("aba", "bab"),
        "ab": (),
        "𠀋a𠀌b": ("𠀋a𠀌", "a𠀌b"),
        "𠀋𠀌": (),
    }
    assert evaluate(spark, names.trigrams, trigram_cases) == trigram_cases


def test_abbreviation_requires_same_first_letter_and_letter_order(spark):
    cases = {"mtrs": True, "mo": True, "otors": False, "mrt": False, "motors": False}
    assert (
        evaluate(spark, lambda word: names.is_abbreviation(word, lit("motors")), cases)
        == cases
    )

"""Helpers for building test tables, querying them with DuckDB, and comparing results regardless of row order."""

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyframe.sources.books import SCHEMAS, Books

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
NAN = float("nan")
INF = float("inf")


def month(number: int) -> date:
    """Return the first day of the given month of 2024. Month 0 is December 2023."""
    return date(2024 + (number - 1) // 12, (number - 1) % 12 + 1, 1)


def timestamp_at_day(days: float) -> datetime:
    """Return the UTC timestamp `days` days after the start of 2024."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=days)


def arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema(
        {
            name: ARROW_TYPES[data_type]
            for name, data_type in map(str.split, ddl.split(", "))
        }
    )


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = arrow_schema(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, using defaults for omitted ids, months and timestamps."""
    schema = arrow_schema(SCHEMAS[name])
    defaults = {
        column: timestamp_at_day(0) for column in schema.names if column.endswith("_at")
    }
    defaults |= {"billing_month": month(1), "file_path": "upload", "shipped_at": None}
    rows_with_defaults = [
        {schema.names[0]: row_id, **defaults, **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_defaults, schema)


def write_books(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all source tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def create_books(spark: SparkSession, folder: Path, **tables: Iterable[dict]) -> Books:
    return Books(spark, write_books(folder, **tables))


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_entry(
    name: str | None, quantity: float | None, in_month: int = 1, **overrides
) -> dict:
    return {
        "account_name": name,
        "ccd_quantity": quantity,
        "billing_month": month(in_month),
        **overrides,
    }


def make_line(
    name: str | None, quantity: str | float | None, in_month: int = 1, **overrides
) -> dict:
    """Build a row for any invoice table. Each table uses only the columns in its schema."""
    name_fields = dict.fromkeys(
        ["ship_to_dealer", "ship_to", "ship_to_customer_name"], name
    )
    quantity_string = None if quantity is None else str(quantity)
    return {
        **name_fields,
        "shipped": quantity,
        "new_unit": quantity_string,
        "billing_month": month(in_month),
        **overrides,
    }


def make_review(
    invoice_name: str | None,
    ledger_name: str | None,
    same_account: bool | None,
    day: float = 0,
) -> dict:
    return {
        "invoice_name": invoice_name,
        "ledger_name": ledger_name,
        "same_account": same_account,
        "reviewed_at": timestamp_at_day(day),
    }


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[Iterable]) -> list[tuple]:
    """Collect rows as hashable tuples, with timestamps in UTC and doubles rounded to tolerate summation error."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [tuple(map(_normalize_value, row)) for row in result]


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{round(value, 9):.12g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return tuple(value) if isinstance(value, list) else value


def assert_same_rows(actual, expected) -> None:
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(collect_rows(expected))
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert actual_df.columns == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(actual_df, expected)


def list_visible_names(folder: Path | str) -> list[str]:
    """List the entries in `folder` that Spark's readers do not treat as hidden."""
    return sorted(
        path.name
        for path in Path(folder).iterdir()
        if not path.name.startswith(("_", "."))
    )

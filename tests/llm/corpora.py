"""Small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import assert_same_rows, create_df

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """
    place variant row id size start end starts words bytes lines line site salt salts kept shard bucket label leader
    draw turn rate target weight score notices terms digest offset Count a.b
""".split()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace up to `num_edits` randomly chosen words in `text` with new ones."""
    rng, words = Random(seed), text.split()
    for edit in range(num_edits):
        words[rng.randrange(len(words))] = f"new{seed}x{edit}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blanks, duplicate rows and ids, unusual whitespace and bytes, and very long text."""
    shared_text = random_text(901, 60)
    other_text = random_text(902, 60)
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\x0b\x0c"),
        (1004, "one"),
        (1005, shared_text),
        (1005, shared_text),
        (1006, "\n " + shared_text.replace(" ", " \t\r\n")),
        (1007, shared_text.replace(" ", "\xa0")),
        (1008, shared_text.replace(" ", "\x1c")),
        (1009, other_text),
        (1009, random_text(903, 60)),
        (None, other_text + " and more"),
        (None, None),
        (-7, "é😀\x00 " * 40),
        (1010, "É" + "é😀\x00 " * 45),
        (1011, "\x00" * 120),
        (1012, "\x00" * 70 + "x"),
        (1013, "x" * 100_000),
        (1014, f"{random_text(904, 40_000)} {shared_text} {random_text(905, 40_000)}"),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_clashing_columns(create_df(spark, "doc_id bigint, text string", rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in INTERNAL_COLUMN_NAMES if name not in df.columns}
    )


def place_of(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def shingles(text: bytes) -> set[tuple]:
    words = text.split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(query).to_arrow_table()
    assert actual_df.columns == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(actual_df, expected)

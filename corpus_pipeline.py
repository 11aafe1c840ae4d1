"""Build a training mix from raw documents: filter, clean, deduplicate, decontaminate and mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`, `labels` and
`benchmark` tables. Every stage except the last preserves its input columns.

Extra columns pass through regardless of name, and empty input produces empty output. The first stage drops null and
empty texts; the next three would pass them through, and the last samples them zero times. Texts are never truncated.
A null source is exempt from boilerplate removal and is mixed like any other. The third stage removes duplicate rows,
breaking ties by the smallest id with null ids last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tallyframe.llm.corpus import unwrap_rows, wrap_rows
from tallyframe.llm.decontamination import decontaminate
from tallyframe.llm.jaccard_join import drop_near_duplicates
from tallyframe.llm.line_dedup import drop_boilerplate_lines
from tallyframe.llm.mixing import explode_copies
from tallyframe.llm.quality import filter_by_quality
from tallyframe.llm.queries import (
    read_table,
    build_default_mix,
    train_default_quality_model,
)
from tallyframe.llm.words import WORD, word_count
from tallyframe.storage.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on `docs` and drop the documents it rejects, including those with no words."""
    return filter_by_quality(
        docs, train_default_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, drop boilerplate-only documents and update `n_chars`.

    Duplicate documents count once. Otherwise a heavily duplicated text would be removed entirely here, leaving
    the deduplication stage no copy to keep.
    """
    cleaned = drop_boilerplate_lines(
        wrap_rows(docs, col("text")), col("row.source"), copies_count_once=True
    )
    is_unchanged = col("n_dropped") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    return unwrap_rows(
        cleaned.where(is_unchanged | col("text").rlike(WORD)),
        text=col("text"),
        n_chars=n_chars,
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. `copy` numbers the copies of each document."""
    sized = wrap_rows(
        docs, col("doc_id"), col("source"), word_count(col("text")).alias("size")
    )
    return unwrap_rows(
        explode_copies(build_default_mix(sized, col("size"))), copy=col("copy")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to `documents`, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

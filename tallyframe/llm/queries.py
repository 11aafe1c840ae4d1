"""Queries that run the operators with production parameters on a directory of `<table>.parquet` datasets.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `benchmark` (item_id,
text), `embeddings` (vec_id, embedding) and `pages` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, sha2

from tallyframe.llm.decontamination import find_leaks
from tallyframe.llm.jaccard_join import near_duplicate_groups
from tallyframe.llm.licences import scan_licences, train_licence_model
from tallyframe.llm.line_dedup import drop_boilerplate_lines
from tallyframe.llm.mixing import assign_cyclic_weights, mix_sources
from tallyframe.llm.pages import extract_host, extract_visible_text
from tallyframe.llm.quality import QualityModel, score_quality, train_quality_model
from tallyframe.llm.substring_dedup import remove_repeated_windows
from tallyframe.llm.suffix_dedup import remove_repeated_bytes
from tallyframe.llm.top_k import quantise_vectors, top_inner_products
from tallyframe.llm.words import word_count
from tallyframe.storage.workspace import materialize

QUERY_STRIDE = 50
NEIGHBOURS = 5
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_COPIES = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Check whether a document is in the one-third split held out for evaluating the quality classifier."""
    return (crc32(doc_id.cast("string")) % 3).eqNullSafe(1)


def train_default_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, excluding held-out labels."""
    return train_quality_model(docs, labels.where(~is_held_out(col("doc_id"))))


def build_default_mix(docs: DataFrame, size: Column) -> DataFrame:
    """Build a mix with 1.5 times the token count of `docs` and at most two copies of each document."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), size, MIX_VOLUME, MAX_COPIES
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag those held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(
        docs, train_default_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by quantised inner product, excluding self-matches."""
    vectors = quantise_vectors(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(
        vectors.where(col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document contains the item."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every page and remove its host's boilerplate lines."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_visible_text(col("html")).alias("text"),
    )
    return drop_boilerplate_lines(materialize(texts), col("host"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count(col("text")).alias("size")
    )
    mix = build_default_mix(docs, col("size"))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return byte counts and a hash of the remaining text."""
    deduplicated = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    n_spans = F.size("removed").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences each document declares and the paragraphs that declare them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = scan_licences(docs, train_licence_model(docs))
    return scanned.select("doc_id", "licence", "probability", "licences", "notices")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the id of its group of exact and near duplicates."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))

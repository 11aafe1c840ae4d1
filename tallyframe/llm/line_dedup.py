"""Remove boilerplate lines that appear on a large fraction of a site's pages, using only built-in Spark functions.

Only line hashes are shuffled for counting. Regardless of its page count, a site has at most (mean lines per page) /
ratio boilerplate lines, so they fit in one sorted array that is joined to its pages. Spark broadcasts these arrays
if their total size is small. Otherwise the pages are shuffled, and skewed sites are salted across multiple tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    floor,
    get,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyframe.llm.corpus import unwrap_rows, wrap_rows
from tallyframe.llm.pages import stripped
from tallyframe.operators.hot_keys import MAX_HOT_KEYS
from tallyframe.session import rows_per_task, shuffle_partitions
from tallyframe.storage.workspace import materialize


def drop_boilerplate_lines(
    pages: DataFrame,
    host: Column,
    max_ratio: float = 0.02,
    min_pages: int = 5,
    copies_count_once: bool = False,
) -> DataFrame:
    """Drop lines from `text` that appear on more than `max_ratio` of the pages of the same `host`.

    A line must also appear on at least `min_pages` pages, so that small sites do not lose all their content. Text is
    split on line feeds, and lines are trimmed and compared by 64-bit hash. A line is counted once per page, but all
    its occurrences are removed. Returns all rows and columns with the updated `text`, `n_lines` and `n_dropped`;
    existing columns with these names are overwritten.

    Duplicate rows are counted separately, so a page with enough duplicates loses all its lines in every copy. With
    `copies_count_once`, pages of a host with identical lines count as one page, in both the line counts and the
    host total. Enable it if a downstream deduplication step should retain one of the copies.

    Blank lines are always preserved. Null and empty texts are unchanged and still count as pages, and long texts
    are never truncated. Pages with a null or empty host keep all their lines. Empty input returns no rows.
    """
    site = coalesce(host.cast("string"), lit(""))
    lines = split(col("text").cast("string"), "\n")
    wrapped = wrap_rows(pages, site.alias("site"), lines.alias("lines"))
    counts = _page_counts(wrapped, min_pages, copies_count_once)
    site_totals = counts.where(col("line").isNull()).select(
        "site", col("pages").alias("total")
    )
    skewed_sites = _find_skewed_sites(site_totals)

    line_counts = _add_salt(counts.where(col("line").isNotNull()), skewed_sites, "line")
    line_stats = line_counts.join(
        _explode_salts(site_totals, skewed_sites), ["site", "salt"]
    )
    frequent_lines = line_stats.where(
        (col("pages") / col("total") > max_ratio) & (col("site") != "")
    )
    boilerplate = frequent_lines.groupBy("site").agg(
        sort_array(collect_list("line")).alias("boilerplate")
    )
    joined = _add_salt(wrapped, skewed_sites, "lines").join(
        materialize(_explode_salts(boilerplate, skewed_sites)), ["site", "salt"], "left"
    )

    def null_if_boilerplate(line: Column, fingerprint: Column) -> Column:
        return when(_sorted_contains(col("boilerplate"), fingerprint), None).otherwise(
            line
        )

    retained_lines = array_compact(
        zip_with("lines", transform("lines", _fingerprint), null_if_boilerplate)
    )
    n_lines, n_retained = (
        coalesce(array_size(name), lit(0)).cast("long") for name in ("lines", "kept")
    )
    cleaned = joined.withColumn("kept", retained_lines)
    return unwrap_rows(
        cleaned,
        text=array_join("kept", "\n"),
        n_lines=n_lines,
        n_dropped=n_lines - n_retained,
    )


def _fingerprint(line: Column) -> Column:
    return when(stripped(line) != "", xxhash64(stripped(line)))


def _page_counts(df: DataFrame, min_pages: int, copies_count_once: bool) -> DataFrame:
    """Count `pages` per `site` and `line`, for lines on at least `min_pages`. A null `line` holds the site total."""
    fingerprints = coalesce(
        transform("lines", _fingerprint), array().cast("array<long>")
    )
    distinct_fingerprints = array_distinct(
        array_append(fingerprints, lit(None).cast("long"))
    )
    pages = df.select("site", distinct_fingerprints.alias("lines"))
    pages_to_count = pages.distinct() if copies_count_once else pages
    counts = (
        pages_to_count.select("site", explode_outer("lines").alias("line"))
        .groupBy("site", "line")
        .count()
    )
    filtered_counts = counts.where(col("line").isNull() | (col("count") >= min_pages))
    return materialize(filtered_counts.withColumnRenamed("count", "pages"))


def _find_skewed_sites(site_totals: DataFrame) -> DataFrame:
    """Return the number of `salts` for each site too large for one task, limited to `MAX_HOT_KEYS` sites."""
    spark = site_totals.sparkSession
    n_salts = least(
        ceil(col("total") / rows_per_task(spark)), lit(shuffle_partitions(spark))
    ).cast("int")
    skewed_sites = (
        site_totals.where(n_salts > 1)
        .orderBy(desc("total"), "site")
        .limit(MAX_HOT_KEYS)
    )
    return broadcast(skewed_sites.select("site", n_salts.alias("salts")))


def _add_salt(df: DataFrame, skewed_sites: DataFrame, content_col: str) -> DataFrame:
    """Add a `salt` that is stable across task retries. Hashing the partition id spreads duplicates across salts."""
    salt = pmod(F.hash(content_col, spark_partition_id()), col("salts"))
    return (
        df.join(skewed_sites, "site", "left")
        .withColumn("salt", coalesce(salt, lit(0)))
        .drop("salts")
    )


def _explode_salts(sites: DataFrame, skewed_sites: DataFrame) -> DataFrame:
    salts = sequence(lit(0), coalesce("salts", lit(1)) - 1)
    return (
        sites.join(skewed_sites, "site", "left")
        .withColumn("salt", explode(salts))
        .drop("salts")
    )


def _sorted_contains(values: Column, target: Column) -> Column:
    """Check whether the sorted array `values` contains `target`. Returns null if either input is null.

    Uses binary search, since a long page may have as many lines as its site has boilerplate lines.
    """
    bits = sequence(floor(log2(array_size(values))), lit(0), lit(-1))

    def advance(index: Column, bit: Column) -> Column:
        next_index = index + F.pow(2.0, bit).cast("int")
        return when(get(values, next_index) <= target, next_index).otherwise(index)

    return get(values, aggregate(bits, lit(0), advance)) == target

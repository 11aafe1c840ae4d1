"""Data sketches for approximate queries over the ledger and invoices, with known error bounds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallyframe.functions.bits import hash_to_bitmask
from tallyframe.functions.quantities import is_finite, nan_to_null
from tallyframe.operators.balances import (
    ACCOUNT_MONTH,
    billed_months,
    union_entries_and_lines,
)
from tallyframe.operators.hot_keys import is_broadcastable
from tallyframe.operators.joins import lookup_join, null_safe_join
from tallyframe.operators.running import (
    OrderedScan,
    with_running_aggregates,
    running_sum,
)
from tallyframe.storage.workspace import materialize

# 2^15 registers give a standard error of 0.6% in at most 32 KiB.
HLL_PRECISION = 15

# Three keys per 64-bit word, at seven bits each, give a false positive rate of about 0.2%.
KEYS_PER_WORD = 3
BITS_PER_KEY = 7


def account_sketches(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the account names for each month and `side` (`ledger` or `invoice`)."""
    side = when(col("is_entry"), "ledger").otherwise("invoice").alias("side")
    # Hash the names first because the sketch ignores the empty string, which is a valid name.
    name_hash = when(col("account_name").isNotNull(), xxhash64("account_name"))
    sketch = hll_sketch_agg(name_hash, HLL_PRECISION).alias("sketch")
    return (
        union_entries_and_lines(entries, lines)
        .groupBy("billing_month", side)
        .agg(sketch)
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per month and across all months in `sketches`. The overall row has a null month."""

    def estimate_distinct_accounts(*sides: str) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(when(col("side").isin(*sides), col("sketch")), True)
        )

    measures = [
        estimate_distinct_accounts("ledger").alias("ledger_accounts"),
        estimate_distinct_accounts("invoice").alias("invoice_accounts"),
        estimate_distinct_accounts("ledger", "invoice").alias("all_accounts"),
    ]
    monthly = sketches.groupBy("billing_month").agg(*measures)
    return monthly.unionByName(sketches.agg(*measures), allowMissingColumns=True)


def difference_quantiles(
    entries: DataFrame,
    lines: DataFrame,
    percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
    rank_error: float = 0.004,
) -> DataFrame:
    """Estimate monthly percentiles of entry quantity minus line quantity over all same-account pairs.

    To avoid enumerating the pairs, each side of an account is reduced to a weighted histogram of bounded size and
    only the histograms are joined. `pair_count` is exact, and each `difference` comes from an actual pair within
    `rank_error` of the target rank.
    """
    combined = union_entries_and_lines(
        entries.withColumnRenamed("ccd_quantity", "quantity"), lines
    )
    keys = [*ACCOUNT_MONTH, "is_entry"]
    histogram = (
        combined.where(col("quantity").isNotNull())
        .groupBy(*keys, "quantity")
        .agg(count("*").alias("weight"))
    )
    histogram = _compress_histogram(
        materialize(histogram), keys, bins=round(2 / rank_error)
    )
    ledger_histogram = histogram.where("is_entry").select(
        *ACCOUNT_MONTH, struct("quantity", "weight").alias("entry")
    )
    # Both histograms are now bounded, so each account's pairs fit in a single task.
    pairs = null_safe_join(
        histogram.where(~col("is_entry")), ledger_histogram, ACCOUNT_MONTH
    )
    differences = materialize(
        pairs.withColumn(
            "difference", nan_to_null(col("entry.quantity") - col("quantity"))
        )
        .where(col("difference").isNotNull())
        .groupBy("billing_month", "difference")
        .agg(F.sum(col("entry.weight") * col("weight")).alias("weight"))
    )
    ranked = _with_ranks(differences, ["billing_month"], "difference")
    target_rank = col("percent_point") * col("total").cast("decimal(20, 0)") / 100
    contains_target_rank = (col("rank") - col("weight") < target_rank) & (
        target_rank <= col("rank")
    )
    quantiles = ranked.withColumn(
        "percent_point", explode(lit(list(percentiles)))
    ).where(contains_target_rank)
    return quantiles.select(
        "billing_month", "percent_point", col("total").alias("pair_count"), "difference"
    )


def _with_ranks(histogram: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add each value's cumulative weight as `rank`, and the `total` weight of its key."""
    totals = histogram.groupBy(*keys).agg(F.sum("weight").alias("total"))
    ranked = with_running_aggregates(
        histogram, keys, OrderedScan([value_col], {"rank": running_sum(col("weight"))})
    )
    return lookup_join(ranked, totals, keys, skewed_like=histogram)


def _compress_histogram(
    histogram: DataFrame, keys: Sequence[str], bins: int
) -> DataFrame:
    """Merge adjacent quantities for keys with more than `bins` distinct values. Rank error is at most 1/`bins`."""
    oversized_keys = materialize(
        histogram.groupBy(*keys).count().where(col("count") > bins).select(*keys)
    )
    if oversized_keys.isEmpty():
        return histogram
    ranked = _with_ranks(
        materialize(lookup_join(histogram, oversized_keys, keys, "left_semi")),
        keys,
        "quantity",
    )
    # Infinities get their own bins because the difference of equal infinities is NaN and such pairs are excluded.
    bin_index = floor((col("rank") - col("weight")) / col("total") * bins)
    binned = ranked.withColumn(
        "bin", when(is_finite(col("quantity")), bin_index).otherwise(col("quantity"))
    )
    compressed = binned.groupBy(*keys, "bin").agg(
        F.max("quantity").alias("quantity"), F.sum("weight").alias("weight")
    )
    return lookup_join(histogram, oversized_keys, keys, "left_anti").unionByName(
        materialize(compressed.drop("bin"))
    )


def find_heavy_hitters(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the account names that make up at least `min_share` of their layout's lines with a non-null name.

    Map-side aggregation counts names before the shuffle. This is cheaper than building any sketch outside the JVM,
    so the estimates happen to be exact.
    """
    named_lines = lines.where(col("account_name").isNotNull())
    counts = materialize(
        named_lines.groupBy("layout", "account_name").agg(
            count("*").alias("estimated_lines")
        )
    )
    totals = counts.groupBy("layout").agg(F.sum("estimated_lines").alias("named_lines"))
    # Safe to broadcast: `totals` has one row per layout.
    return counts.join(broadcast(totals), "layout").where(
        col("estimated_lines") / col("named_lines") >= min_share
    )


def build_ledger_bloom_filter(entries: DataFrame) -> DataFrame:
    """Build a Bloom filter of the ledger's (month, name) keys as a table of 64-bit words. No names are stored.

    This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits of a key are in one word, so it is
    built with an aggregation, probed with a join, and never has to fit on a single machine.
    """
    word_count = entries.count() // KEYS_PER_WORD + 1
    word_index, mask = _bloom_word_and_mask(word_count)
    named_entries = entries.where(col("account_name").isNotNull())
    bloom_filter = named_entries.groupBy(word_index.alias("word_no")).agg(
        bit_or(mask).alias("bits")
    )
    return bloom_filter.withColumn("word_count", lit(word_count).cast("bigint"))


def find_definitely_unbooked(lines: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return the `billed_months` rows that definitely have no ledger entry according to `bloom_filter`.

    The filter comes from `build_ledger_bloom_filter`. If Spark will broadcast it, it is probed per line so that only
    unbooked lines are shuffled. Otherwise it is probed after aggregation, when there are no hot account keys.
    """
    first_row = bloom_filter.first()
    word_index, mask = _bloom_word_and_mask(first_row.word_count if first_row else 1)

    def filter_unbooked(rows: DataFrame) -> DataFrame:
        probed = rows.withColumn("word_no", word_index).join(
            bloom_filter.drop("word_count"), "word_no", "left"
        )
        return probed.where(~col("bits").bitwiseAND(mask).eqNullSafe(mask)).drop(
            "word_no", "bits"
        )

    return (
        billed_months(filter_unbooked(lines))
        if is_broadcastable(bloom_filter)
        else filter_unbooked(billed_months(lines))
    )


def _bloom_word_and_mask(word_count: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for a row's month and account name."""
    bit_hash = xxhash64(*ACCOUNT_MONTH, lit("bits"))
    mask = hash_to_bitmask(bit_hash)
    for i in range(1, BITS_PER_KEY):
        mask = mask.bitwiseOR(hash_to_bitmask(shiftright(bit_hash, 6 * i)))
    return pmod(xxhash64(*ACCOUNT_MONTH), lit(word_count)), mask

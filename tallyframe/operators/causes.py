"""Root-cause attribution of each account's monthly difference.

Corrections are applied in sequence, and each cause is assigned the part of the difference that its correction
removes. No unit is double-counted, and the causes plus the `unexplained` residual sum to the difference.

1. `repeated_lines`: redelivered lines and rebilled shipments are removed.
2. `unreadable_quantities`: text like `1,200` is parsed as the intended number.
3. `late_billing`: a line shipped in an earlier month is reassigned to that month.
4. `misspelt_names`: an unbooked name's units are reassigned to the booked account that reviewers confirmed for it,
   or else, if the name never appears in the ledger, to its unique close match by edit distance.
5. `double_entries`: duplicate ledger entries are removed, if that brings the account closer to balance.

Steps 3 and 4 only reassign units, so each of them sums to zero over the whole result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    first,
    greatest,
    inline,
    length,
    lit,
    max_by,
    negate,
    struct,
    when,
)

from tallyframe.functions.dates import utc_month
from tallyframe.functions.names import fold
from tallyframe.functions.quantities import six_decimals, sum_units
from tallyframe.operators.aliases import (
    find_alias_candidates,
    confirmed_aliases,
    get_latest_reviews,
)
from tallyframe.operators.balances import ACCOUNT_MONTH, booked_minus_billed
from tallyframe.operators.duplicates import BILLING_COLUMNS, find_duplicate_lines
from tallyframe.operators.invoice_lines import with_recovered_quantity
from tallyframe.operators.spellings import split_distinct_names, find_nearest_names
from tallyframe.storage.workspace import materialize

LINE_CAUSES = ["repeated_lines", "unreadable_quantities", "late_billing"]
CAUSES = [*LINE_CAUSES, "misspelt_names", "double_entries"]
# A name counts as a typo only if it has more than this many alphanumeric characters per edit.
LETTERS_PER_TYPO = 5


def attribute_differences(
    entries: DataFrame, lines: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one row per account-month with a difference or a cause, naming the largest component in `main_cause`."""
    effects = _line_effects(lines).unionByName(
        _entry_effects(entries), allowMissingColumns=True
    )
    amount_columns = ["entry_count", "booked", "billed", "keyed_twice", *LINE_CAUSES]
    balances = materialize(
        effects.where(col("account_name").isNotNull())
        .groupBy(*ACCOUNT_MONTH)
        .agg(*(sum_units(column).alias(column) for column in amount_columns))
    )
    balances = balances.join(
        _misspelt_units(balances, reviews), ACCOUNT_MONTH, "left"
    ).fillna({"misspelt_names": 0.0})

    residual = col("booked") - _corrected_billed() - col("misspelt_names")
    reduces_residual = F.abs(residual - col("keyed_twice")) < F.abs(residual)
    breakdown = balances.withColumn(
        "double_entries", when(reduces_residual, col("keyed_twice")).otherwise(0.0)
    ).select(
        "billing_month",
        "account_name",
        "booked",
        "billed",
        booked_minus_billed().alias("difference"),
        *(six_decimals(col(cause)).alias(cause) for cause in CAUSES),
        six_decimals(residual - col("double_entries")).alias("unexplained"),
    )
    main_cause = greatest(
        *(
            struct(F.abs(cause).alias("size"), lit(cause).alias("name"))
            for cause in [*CAUSES, "unexplained"]
        )
    )
    return breakdown.where(main_cause["size"] > 0).withColumn(
        "main_cause", main_cause["name"]
    )


def _line_effects(lines: DataFrame) -> DataFrame:
    """Compute the lines' contributions to `billed` and the line-level causes in their billing and shipping months."""
    parsed = with_recovered_quantity(lines).select(
        *BILLING_COLUMNS,
        "quantity",
        "recovered",
        utc_month("shipped_at").alias("ship_month"),
    )
    # Every row has weight 1, and duplicates are offset by additional rows with a negative weight.
    weighted = parsed.withColumn("weight", lit(1)).unionByName(
        find_duplicate_lines(parsed).select(
            *parsed.columns, (-col("surplus")).alias("weight")
        )
    )
    totals = weighted.groupBy(*ACCOUNT_MONTH, "ship_month").agg(
        sum_units("quantity", where=col("weight") > 0).alias("billed"),
        sum_units(col("quantity") * col("weight")).alias("kept"),
        sum_units(col("recovered") * col("weight")).alias("recovered"),
    )

    billed, deduplicated, recovered = map(col, ["billed", "kept", "recovered"])
    is_late = col("ship_month") < col("billing_month")
    late_units = when(is_late, deduplicated + recovered).otherwise(0.0)

    def build_effect(month_column: str, *amounts: Column) -> Column:
        fields = (
            amount.alias(name)
            for amount, name in zip(amounts, ["billed", *LINE_CAUSES], strict=True)
        )
        return struct(col(month_column).alias("billing_month"), *fields)

    zero = lit(0.0)
    billing_effect = build_effect(
        "billing_month", billed, deduplicated - billed, recovered, -late_units
    )
    shipping_effect = build_effect("ship_month", zero, zero, zero, late_units)
    effects = when(is_late, array(billing_effect, shipping_effect)).otherwise(
        array(billing_effect)
    )
    return totals.select("account_name", inline(effects))


def _entry_effects(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*ACCOUNT_MONTH, "ccd_quantity", "entry_kind").agg(
        count("*").alias("entry_count"),
        sum_units("ccd_quantity").alias("booked"),
        (col("ccd_quantity") * (count("*") - 1)).alias("keyed_twice"),
    )


def _corrected_billed() -> Column:
    return sum(map(col, LINE_CAUSES), col("billed"))


def _misspelt_units(balances: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the `misspelt_names` cause: negative for the misspelt name and positive for the intended account."""
    confirmed = confirmed_aliases(reviews).withColumn("is_confirmed", lit(True))
    inferred = _find_likely_typos(balances, reviews).withColumn(
        "is_confirmed", lit(False)
    )
    corrections = (
        find_alias_candidates(balances, confirmed.unionByName(inferred))
        .groupBy(*ACCOUNT_MONTH)
        .agg(
            max_by("alias", "is_confirmed").alias("meant"),
            first(_corrected_billed()).alias("units"),
        )
    )
    legs = array(
        struct("account_name", negate("units").alias("units")),
        struct(col("meant").alias("account_name"), "units"),
    )
    transfers = corrections.select("billing_month", inline(legs))
    return transfers.groupBy(*ACCOUNT_MONTH).agg(
        sum_units("units").alias("misspelt_names")
    )


def _find_likely_typos(balances: DataFrame, reviews: DataFrame) -> DataFrame:
    """Map each never-booked name to its unique nearest ledger name (`alias`), excluding pairs rejected in review."""
    nearest = find_nearest_names(
        *split_distinct_names(balances, col("entry_count")), compared_as=fold
    )
    is_close_match = col("edit_distance") * LETTERS_PER_TYPO < length(
        fold("invoice_name")
    )
    non_matches = get_latest_reviews(reviews).where(~col("same_account"))
    candidates = nearest.where((col("tied_names") == 1) & is_close_match).select(
        "invoice_name", "ledger_name"
    )
    return candidates.join(non_matches, candidates.columns, "left_anti").toDF(
        "account_name", "alias"
    )

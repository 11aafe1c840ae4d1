"""Infer a sheet's account name and quantity columns from its data rows alone."""

from functools import partial

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    min_by,
    posexplode,
    rint,
    struct,
    when,
)

from tallyframe.functions.cells import null_if_missing
from tallyframe.functions.quantities import parse_number
from tallyframe.learning import classifier
from tallyframe.operators.sheets import sheet_layouts
from tallyframe.session import run_concurrently
from tallyframe.storage.workspace import materialize

ROLES = ["name", "quantity"]
# Upper bin edges for profiling a column's numeric values and text lengths.
NUMBER_BIN_EDGES = [0, 1, 2, 3, 5, 10, 20, 50, 100, 1000]
LENGTH_BIN_EDGES = [8, 12, 16, 20, 25, 30]


def infer_columns(
    known_sheets: DataFrame, new_sheets: DataFrame, rows: DataFrame
) -> DataFrame:
    """Train on the `known_sheets` that have a layout, and predict both columns for each of `new_sheets`.

    Sheets with no data row of at least two cells are dropped. `name_col` and `quantity_col` hold the indexes
    derived from the sheet's own headers, if any; they do not affect its predictions.
    """
    indicators = _cell_indicators()
    profiles = materialize(
        _profile_columns(rows, indicators).join(sheet_layouts(rows), "sheet_id", "left")
    )
    features = [*map(col, indicators), *map(col, _context_features())]
    profiles = classifier.with_features(profiles, features)

    examples = profiles.join(known_sheets, "sheet_id", "left_semi").where(
        col("layout").isNotNull()
    )
    scored = profiles.join(new_sheets, "sheet_id", "left_semi")

    def fit_model(role: str) -> LogisticRegressionModel:
        return classifier.fit(
            examples.withColumn("label", col("col_no") == col(f"{role}_col")),
            len(features),
        )

    for role, model in zip(
        ROLES,
        run_concurrently(
            rows.sparkSession, *(partial(fit_model, role) for role in ROLES)
        ),
    ):
        scored = classifier.score(model, scored, f"{role}_score")

    def select_best_column(role: str, is_candidate: Column) -> Column:
        return min_by(
            "col_no", when(is_candidate, struct(-F.round(f"{role}_score", 6), "col_no"))
        )

    with_name_col = scored.withColumn(
        "guessed_name_col",
        select_best_column("name", lit(True)).over(Window.partitionBy("sheet_id")),
    )
    predictions = with_name_col.groupBy(
        "sheet_id", "name_col", "quantity_col", "guessed_name_col"
    ).agg(
        select_best_column("quantity", col("col_no") != col("guessed_name_col")).alias(
            "guessed_quantity_col"
        )
    )
    return predictions.where(col("guessed_quantity_col").isNotNull())


def _profile_columns(rows: DataFrame, indicators: dict[str, Column]) -> DataFrame:
    """Return one profile row per sheet and column. Per-sheet windows run on these aggregates, never on raw cells."""
    cells = (
        rows.where(col("row_no") > 0)
        .select("sheet_id", "row_no", posexplode("cells").alias("col_no", "text"))
        .withColumn("text", null_if_missing(col("text")))
        .withColumn("number", parse_number(col("text")))
        .withColumn("length", when(col("number").isNull(), F.length("text")))
    )
    profiles = cells.groupBy("sheet_id", "col_no").agg(
        count("*").alias("cells"),
        *(
            (count_if(indicator) / count("*")).alias(name)
            for name, indicator in indicators.items()
        ),
    )
    return profiles.withColumns(_context_features())


def _cell_indicators() -> dict[str, Column]:
    """Return boolean cell indicators. The fraction of a column's cells that match each one is a feature."""
    text = col("text")
    number = col("number")
    length = col("length")
    return {
        "numbers": number.isNotNull(),
        "texts": length.isNotNull(),
        "row_numbers": number == col("row_no"),
        "negatives": number < 0,
        "fractions": number != rint(number),
        "with_spaces": length.isNotNull() & text.contains(" "),
        "with_digits": length.isNotNull() & text.rlike(r"\d\d"),
        "capitalised": length.isNotNull() & text.rlike(r"\A\p{Lu}"),
        **{
            f"up_to_{upper_bound}": number <= upper_bound
            for upper_bound in NUMBER_BIN_EDGES
        },
        **{
            f"no_longer_than_{upper_bound}": length <= upper_bound
            for upper_bound in LENGTH_BIN_EDGES
        },
    }


def _context_features() -> dict[str, Column]:
    """Return features that compare a column with the other columns in its sheet."""
    sheet_window = Window.partitionBy("sheet_id")
    preceding_window = sheet_window.orderBy("col_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    count_like_ratio = (
        col("up_to_50") - col("up_to_0") - col("row_numbers") - col("fractions")
    )
    long_text_ratio = col("texts") - col("no_longer_than_20")
    return {
        "is_first": col("col_no") == 0,
        "reach": col("cells") / F.max("cells").over(sheet_window),
        "is_row_number": col("row_numbers") > 0.8,
        "counts_behind_best": F.max(count_like_ratio).over(sheet_window)
        - count_like_ratio,
        "counts_to_the_left": F.max(count_like_ratio).over(preceding_window),
        "long_texts_behind_best": F.max(long_text_ratio).over(sheet_window)
        - long_text_ratio,
        "long_texts_to_the_left": F.max(long_text_ratio).over(preceding_window),
    }

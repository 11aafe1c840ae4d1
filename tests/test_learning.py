"""Tests for model accuracy on holdout data and for data leakage into training."""

from collections import defaultdict

import pandas as pd
import pytest

from tallyframe.learning.name_matcher import NameMatcher
from tallyframe.plans import models
from tallyframe.plans.common_sql import BALANCES_CTES
from tallyframe.sources.books import SCHEMAS
from tests.helpers import (
    assert_same_rows,
    create_df,
    make_line,
    month,
    read_table,
    collect_rows,
    run_sql,
    write_books,
)

INVOICE_TABLES = ["invoice_legacy", "invoice_summary", "invoice_customer"]


def roc_auc(scored_df) -> float:
    """Return the ROC AUC of (label, score) rows: the probability that a positive outranks a negative."""
    scores_pdf = pd.DataFrame(collect_rows(scored_df), columns=["truth", "score"])
    positive_count = scores_pdf.truth.sum()
    concordant_pairs = (
        scores_pdf.score.rank()[scores_pdf.truth].sum()
        - positive_count * (positive_count + 1) / 2
    )
    return concordant_pairs / positive_count / (len(scores_pdf) - positive_count)


def copy_with_updates(
    data_dir: str, output_dir, table_names: list[str], get_updates
) -> str:
    """Copy all tables, applying the values from `get_updates(row)` to each row of the tables in `table_names`."""
    tables = {name: read_table(data_dir, name) for name in SCHEMAS}
    return write_books(
        output_dir,
        **tables
        | {
            name: [row | get_updates(row) for row in tables[name]]
            for name in table_names
        },
    )


def assert_same_scores(left_df, right_df) -> None:
    assert dict(collect_rows(left_df)) == pytest.approx(
        dict(collect_rows(right_df)), abs=1e-5
    )


def copy_with_modified_last_month(data_dir: str, output_dir) -> str:
    updates = {"shipped": 77.0, "new_unit": "77", "ship_to": "Newcomer"}
    return copy_with_updates(
        data_dir,
        output_dir,
        INVOICE_TABLES,
        lambda row: updates if row["billing_month"] == month(9) else {},
    )


def copy_with_flipped_later_labels(data_dir: str, output_dir) -> str:
    def flip_label(row: dict) -> dict:
        return (
            {"same_account": not row["same_account"]}
            if row["reviewed_at"] >= models.TRAINING_CUTOFF
            else {}
        )

    return copy_with_updates(data_dir, output_dir, ["name_reviews"], flip_label)


def test_name_matcher_ranks_holdout_reviews_and_can_be_reloaded(
    spark, large_dir, tmp_path
):
    scored_df = models.learn_name_matcher(spark, large_dir, str(tmp_path))
    assert roc_auc(scored_df.select("same_account", "match_score").dropna()) > 0.93

    invoice_names = [
        "Alderwyn Birchford Mtrs Inc",
        "Alderwyn Birchford Motors East",
        "",
        "🚗",
    ]
    name_pairs = [(name, "Alderwyn Birchford Motors") for name in invoice_names]
    pairs_df = create_df(spark, "invoice_name string, ledger_name string", name_pairs)
    scores = {
        name: score
        for name, _, score in collect_rows(
            NameMatcher.load(f"{tmp_path}/model").score(pairs_df)
        )
    }
    match_score, *non_match_scores = (scores[name] for name in invoice_names)
    assert match_score > 0.5 > max(non_match_scores)


def test_proposed_accounts_match_holdout_reviews(spark, large_dir):
    proposals = {
        name: rest
        for name, *rest in collect_rows(
            models.link_unmatched_accounts(spark, large_dir)
        )
    }
    query = f"WITH {BALANCES_CTES} SELECT account_name, sum(entry_count) > 0 FROM balances GROUP BY 1"
    in_ledger = dict(collect_rows(run_sql(large_dir, query)))
    confirmed_matches = defaultdict(set)
    for row in read_table(large_dir, "name_reviews"):
        if (
            row["reviewed_at"] >= models.TRAINING_CUTOFF
            and row["same_account"]
            and in_ledger.get(row["ledger_name"])
        ):
            confirmed_matches[row["invoice_name"]].add(row["ledger_name"])
    is_correct = [
        account in confirmed_matches[name]
        for name, (account, _) in proposals.items()
        if name in confirmed_matches
    ]

    assert set(proposals) == {
        name for name, has_entries in in_ledger.items() if not has_entries
    }
    for account, score in proposals.values():
        assert (
            score is None if account is None else in_ledger[account] and 0 <= score <= 1
        )
    assert len(is_correct) > 100 and sum(is_correct) > 0.85 * len(is_correct)


def test_holdout_labels_do_not_leak_into_training(spark, awkward_dir, tmp_path):
    data_dirs = awkward_dir, copy_with_flipped_later_labels(awkward_dir, tmp_path)
    score_dfs = (
        models.learn_name_matcher(spark, data_dir).select("review_id", "match_score")
        for data_dir in data_dirs
    )
    assert_same_scores(*score_dfs)
    assert_same_rows(
        *(
            models.link_unmatched_accounts(spark, data_dir).drop("match_score")
            for data_dir in data_dirs
        )
    )


def test_forecast_outperforms_naive_baseline(spark, sample_dir):
    forecast_df = models.forecast_billed_units(spark, sample_dir)
    query = f"""
        WITH {BALANCES_CTES} SELECT account_name, DATE '2024-09-01', p.billed, coalesce(t.billed, 0)
        FROM balances p LEFT JOIN (FROM balances WHERE billing_month = '2024-09-01') t USING (account_name)
        WHERE p.billing_month = '2024-08-01' AND p.line_count > 0
    """
    assert_same_rows(forecast_df.drop("forecast_units"), run_sql(sample_dir, query))
    forecast_pdf = forecast_df.toPandas()
    model_error, naive_error = (
        forecast_pdf[["forecast_units", "previous_units"]]
        .sub(forecast_pdf.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert (
        forecast_pdf.forecast_units.between(0, 1e9).all()
        and model_error < 0.85 * naive_error
    )


def test_forecast_uses_history_from_twenty_months_earlier(spark, tmp_path):
    def run_forecast(oldest_units: int) -> float:
        history = [oldest_units, *[10] * 9, 11, *[30] * 9, 20]
        lines = [
            make_line("A", units, month_no) for month_no, units in enumerate(history)
        ]
        return (
            models.forecast_billed_units(
                spark, write_books(tmp_path, invoice_summary=lines)
            )
            .first()
            .forecast_units
        )

    assert run_forecast(10) != run_forecast(30)


def test_risk_score_ranks_mismatched_accounts_higher(spark, sample_dir):
    risk_df = models.predict_mismatch_risk(spark, sample_dir)
    query = f"""
        WITH {BALANCES_CTES} SELECT account_name, difference <> 0 FROM balances
        WHERE billing_month = '2024-09-01' AND entry_count > 0
    """
    assert_same_rows(risk_df.drop("risk_score"), run_sql(sample_dir, query))
    assert roc_auc(risk_df.select("mismatched", "risk_score")) > 0.7


@pytest.mark.parametrize(
    ("job", "score"),
    [
        (models.forecast_billed_units, "forecast_units"),
        (models.predict_mismatch_risk, "risk_score"),
    ],
)
def test_holdout_month_lines_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, job, score
):
    data_dirs = awkward_dir, copy_with_modified_last_month(awkward_dir, tmp_path)
    assert_same_scores(
        *(job(spark, data_dir).select("account_name", score) for data_dir in data_dirs)
    )


def test_column_predictions_are_accurate_on_holdout_sheets(spark, large_dir):
    predictions = {
        sheet_id: rest
        for sheet_id, *rest in collect_rows(
            models.guess_layout_columns(spark, large_dir)
        )
    }
    query = """
        SELECT sheet_id, max(len(cells)) AS width FROM invoice_sheets JOIN sheet_rows USING (sheet_id)
        WHERE row_no > 0 AND received_at >= '2024-07-01 00:00:00+00' GROUP BY 1 HAVING width >= 2
    """
    widths = dict(collect_rows(run_sql(large_dir, query)))
    is_correct = [
        columns[:2] == columns[2:]
        for columns in predictions.values()
        if columns[0] is not None
    ]

    assert set(predictions) == set(widths)
    assert all(
        a != b and max(a, b) < widths[sheet_id]
        for sheet_id, (_, _, a, b) in predictions.items()
    )
    assert len(is_correct) > 100 and sum(is_correct) > 0.9 * len(is_correct)


def test_holdout_headers_do_not_leak_into_column_predictions(
    spark, awkward_dir, tmp_path
):
    sheets = read_table(awkward_dir, "invoice_sheets")
    holdout_ids = {
        row["sheet_id"]
        for row in sheets
        if row["received_at"] >= models.TRAINING_CUTOFF
    }

    def reverse_header(row: dict) -> dict:
        return (
            {"cells": row["cells"][::-1]}
            if row["row_no"] == 0 and row["sheet_id"] in holdout_ids
            else {}
        )

    data_dirs = awkward_dir, copy_with_updates(
        awkward_dir, tmp_path, ["sheet_rows"], reverse_header
    )
    assert_same_rows(
        *(
            models.guess_layout_columns(spark, data_dir).drop(
                "name_col", "quantity_col"
            )
            for data_dir in data_dirs
        )
    )

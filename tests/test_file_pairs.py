"""Tests for pairing workbooks with ledger files, checked against a brute-force reference."""

from random import Random

from tallyframe.cli import main
from tallyframe.operators.file_pairs import most_similar_ledgers
from tallyframe.session import ROWS_PER_TASK_SETTING
from tests.helpers import assert_same_rows, create_df, timestamp_at_day
from tests.plain_comparison import find_best_matching_ledgers
from tests.workbooks import build_workbook


def test_matches_brute_force_with_skewed_accounts_and_ties(spark, either_path):
    rng = Random(0)

    def generate_files(count: int) -> dict[int, tuple]:
        def generate_accounts() -> set[str]:
            common_accounts = {
                name for name in ("Total", "Big", "Bigger") if rng.random() < 0.5
            }
            return common_accounts | {
                f"dealer {rng.randrange(150)}" for _ in range(rng.randrange(4))
            }

        return {
            file_id: (timestamp_at_day(rng.randrange(12)), generate_accounts())
            for file_id in rng.sample(range(999), count)
        }

    ledgers = generate_files(400)
    workbooks = generate_files(200)
    input_dfs = (
        create_df(
            spark,
            "file_id bigint, uploaded_at timestamp, account_name string",
            [
                (file_id, uploaded_at, name)
                for file_id, (uploaded_at, names) in files.items()
                for name in [*names, *names, None]
            ],
        )
        for files in (ledgers, workbooks)
    )
    if spark.conf.get(ROWS_PER_TASK_SETTING, None):
        spark.conf.set(ROWS_PER_TASK_SETTING, "64")
    assert_same_rows(
        most_similar_ledgers(*input_dfs), find_best_matching_ledgers(ledgers, workbooks)
    )


def test_pair_command_creates_requests_from_drop_folder(spark, tmp_path):
    files = {
        "_march.csv": b"Account Name,CCD Quantity\nA,some\nB,1\n",
        "APRIL.CSV": b"Account Name,CCD Quantity\nB,1\nC,1\nD,1\n",
        "empty.csv": b"",
        "invoice[1].xlsx": build_workbook(
            ["Ship To Dealer", "Shipped"], ["A", "many"], ["B", 2], ["C", 2]
        ),
        "stranger.xlsx": build_workbook(["Ship To", "New Unit"], ["Z", 1]),
        "blank.xlsx": build_workbook(["Ship To", "New Unit"]),
        "other.xlsx": build_workbook(["Kunde", "Menge"], ["A", 1]),
        "notes.txt": b"hello",
    }
    (tmp_path / "drop").mkdir()
    for name, content in files.items():
        (tmp_path / "drop" / name).write_bytes(content)
    assert main(["pair", f"{tmp_path}/drop", "--output", str(tmp_path)]) == 0

    pairs_df, requests_df, unusable_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("pairs", "requests", "unusable")
    )
    to_uri = f"file:{tmp_path}/drop/{{}}".format
    assert_same_rows(
        pairs_df.drop("workbook_id", "ledger_file_id"),
        [(3, 2, 2 / 3), (1, 0, 0), (0, 0, 0)],
    )
    assert_same_rows(
        requests_df.select("ledger_path", "workbook_path"),
        [(to_uri("_march.csv"), to_uri("invoice[1].xlsx"))],
    )
    expected_reasons = {
        "empty.csv": "unreadable",
        "other.xlsx": "unknown_layout",
        "notes.txt": "unknown_kind",
    }
    assert_same_rows(
        unusable_df.drop("message"),
        [(to_uri(name), reason) for name, reason in expected_reasons.items()],
    )

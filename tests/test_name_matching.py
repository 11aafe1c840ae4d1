"""Tests for similarity joins and graph algorithms against brute-force reference implementations."""

from collections import defaultdict
from itertools import combinations, product
from random import Random
from unittest.mock import Mock

import pytest

from tallyframe.operators import graphs
from tallyframe.operators.edit_join import edit_distance_join
from tallyframe.operators.graphs import connected_components, greedy_matching
from tallyframe.operators.trigram_join import find_similar_names
from tallyframe.plans import balances_sql, names
from tallyframe.session import ROWS_PER_TASK_SETTING
from tests.helpers import assert_same_rows, create_df, collect_rows, run_sql


def bounded_edit_distance(a: str, b: str, limit: int) -> int:
    """Return the Levenshtein distance, capped at `limit` + 1."""
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not a or not b or limit == 0 or abs(len(a) - len(b)) > limit:
        return min(max(len(a), len(b)), limit + 1)
    return 1 + min(
        bounded_edit_distance(x, y, limit - 1)
        for x, y in [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    )


def query_balances(data_dir: str) -> list[dict]:
    return run_sql(data_dir, balances_sql.ACCOUNT_MONTH_BALANCES).to_pylist()


def greedy_match(candidates: list[tuple]) -> list[tuple]:
    """Accept (*rank, left, right) candidates in sorted order, skipping any with an already matched endpoint."""
    matches = []
    matched_left = set()
    matched_right = set()
    for *rank, left, right in sorted(candidates):
        if left not in matched_left and right not in matched_right:
            matches.append((*rank, left, right))
            matched_left.add(left)
            matched_right.add(right)
    return matches


def assert_similar_pairs_found(result_df, account_names) -> None:
    normalized = {
        name: "".join(filter(str.isalnum, name.lower()))
        for name in sorted(account_names)
    }
    trigrams = {
        name: {text[i : i + 3] for i in range(len(text) - 2)}
        for name, text in normalized.items()
        if len(text) > 2
    }
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(trigrams, 2)
    )
    expected = set(collect_rows(pair for pair in scored_pairs if pair[2] >= 0.8))
    actual = collect_rows(result_df)
    missed = expected - set(actual)
    assert (
        len(expected) > 10
        and len(actual) == len(set(actual))
        and set(actual) <= expected
    )
    assert len(missed) <= 0.02 * len(expected) and all(
        similarity < 1 for *_, similarity in missed
    )


def assert_close_pairs_found(
    spark, probes: set[str], targets: set[str], limit: int
) -> None:
    input_dfs = create_df(spark, "probe string", zip(probes)), create_df(
        spark, "target string", zip(targets)
    )
    scored_pairs = [
        (a, b, bounded_edit_distance(a, b, limit)) for a, b in product(probes, targets)
    ]
    expected = [pair for pair in scored_pairs if pair[2] <= limit]
    assert len(expected) > 20
    assert_same_rows(edit_distance_join(*input_dfs, limit), expected)


@pytest.mark.parametrize("limit", [1, 3])
def test_edit_distance_join_finds_all_pairs(spark, either_path, limit):
    rng = Random(limit)
    probes, targets = (
        {"".join(rng.choices("ab🚗", k=rng.randrange(9))) for _ in range(120)}
        for _ in range(2)
    )
    assert_close_pairs_found(spark, probes, targets, limit)


@pytest.mark.parametrize(("limit", "probe_count"), [(2, 250), (3, 80)])
def test_edit_distance_join_finds_all_pairs_with_long_common_prefix(
    spark, tiny_tasks, limit, probe_count
):
    rng = Random(limit)
    alphabet = "abcdefghijklmné🚗"

    def add_typos(name: str) -> str:
        for _ in range(rng.randint(1, limit + 1)):
            position = rng.randrange(len(name))
            name = (
                name[:position]
                + rng.choice(["", rng.choice(alphabet)])
                + name[position + rng.randrange(2) :]
            )
        return name

    targets = [
        f"Continental Fleet {''.join(rng.choices(alphabet, k=6))} Branch"
        for _ in range(150)
    ]
    assert_close_pairs_found(
        spark,
        set(map(add_typos, rng.choices(targets, k=probe_count))),
        set(targets),
        limit,
    )


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_edit_distance_join_finds_all_pairs_among_numbered_names(
    spark, tiny_tasks, limit
):
    rng = Random(limit)
    spark.conf.set(ROWS_PER_TASK_SETTING, "400")
    templates = [
        "Dealer No. {}",
        "Dealer No. {}",
        "Dealer No {}",
        "Dealers  No. {}",
        "Dealer No. {}b",
    ]
    probes = {rng.choice(templates).format(rng.randrange(100_000)) for _ in range(300)}
    targets = {f"Dealer No. {rng.randrange(100_000):05d}" for _ in range(500)}
    assert_close_pairs_found(spark, probes, targets, limit)


def test_finds_nearest_ledger_name(spark, data_dir):
    balances = query_balances(data_dir)
    ledger_names = {row["account_name"] for row in balances if row["entry_count"]}
    expected = []
    for name in {row["account_name"] for row in balances} - ledger_names:
        ranked = sorted(
            (bounded_edit_distance(name.lower(), candidate.lower(), 2), candidate)
            for candidate in ledger_names
        )
        distance, nearest = ranked[0]
        tie_count = sum(
            candidate_distance == distance for candidate_distance, _ in ranked
        )
        expected.append(
            (name, nearest, distance, tie_count)
            if distance <= 2
            else (name, None, None, 0)
        )
    assert_same_rows(names.nearest_ledger_name(spark, data_dir), expected)


def test_unmatched_accounts_are_paired_greedily(spark, data_dir):
    accounts_by_month = defaultdict(lambda: defaultdict(list))
    for row in query_balances(data_dir):
        accounts_by_month[row["billing_month"]][row["status"]].append(
            (row["account_name"], row["booked"] + row["billed"])
        )
    expected = []
    for billing_month, accounts_by_status in accounts_by_month.items():
        pairs = [
            (
                abs(round(b[1] - a[1], 6)),
                bounded_edit_distance(a[0].lower(), b[0].lower(), 3),
                a,
                b,
            )
            for a, b in product(
                accounts_by_status["invoice_only"], accounts_by_status["ledger_only"]
            )
        ]
        for _, distance, (invoice_name, billed), (ledger_name, booked) in greedy_match(
            [pair for pair in pairs if pair[1] <= 3]
        ):
            expected.append(
                (
                    billing_month,
                    invoice_name,
                    ledger_name,
                    distance,
                    booked,
                    billed,
                    booked - billed,
                )
            )
    assert expected
    assert_same_rows(names.pair_unmatched_accounts(spark, data_dir), expected)


def test_greedy_matching_equals_sequential_reference_with_shared_endpoints(
    spark, either_path
):
    rng = Random(1)
    candidates = [
        (rng.randrange(3), *edge)
        for edge in rng.sample(list(product(range(12), repeat=2)), 70)
    ]
    scoped_candidates = [(scope, *row) for scope in (1, 2) for row in candidates]
    candidates_df = create_df(
        spark, "scope int, cost int, a int, b int", scoped_candidates
    )
    result_df = greedy_matching(candidates_df, "a", "b", ["cost", "a", "b"], ["scope"])
    assert_same_rows(
        result_df,
        [(scope, *row) for scope in (1, 2) for row in greedy_match(candidates)],
    )


def test_greedy_matching_avoids_one_iteration_per_pair_on_dense_graph(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "20000")
    candidates_df = session.range(200 * 200).selectExpr(
        "1 AS scope", "id DIV 200 AS a", "id % 200 AS b"
    )
    mutual_best_spy = Mock(wraps=graphs._first_for_both_ends)
    monkeypatch.setattr(graphs, "_first_for_both_ends", mutual_best_spy)

    assert_same_rows(
        greedy_matching(candidates_df, "a", "b", ["a", "b"], ["scope"]),
        [(1, node, node) for node in range(200)],
    )
    assert mutual_best_spy.call_count == 2


def test_connected_components_of_chain_star_and_ring(spark, either_path):
    chain = [(f"chain{i}", f"chain{i + 1}") for i in range(80)]
    star = [("star", f"star{i}") for i in range(60)]
    ring = [(f"ring{i}", f"ring{(i + 1) % 5}") for i in range(5)] * 2
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(
            create_df(spark, "a string, b string", chain + star + ring)
        )
    ):
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        sorted(set().union(*edges)) for edges in (chain, ring, star)
    ]


def test_finds_similar_ledger_names(spark, data_dir):
    ledger_names = {
        row["account_name"] for row in query_balances(data_dir) if row["entry_count"]
    }
    assert_similar_pairs_found(
        names.similar_ledger_names(spark, data_dir), ledger_names
    )


def test_finds_similar_names_with_long_common_prefix(spark):
    account_names = {
        f"Continental Fleet Exchange Branch {number}"
        for number in Random(2).sample(range(10**6), 600)
    }
    assert_similar_pairs_found(
        find_similar_names(create_df(spark, "name string", zip(account_names))),
        account_names,
    )

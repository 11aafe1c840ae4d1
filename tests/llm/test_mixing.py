"""Tests for source mixing: token targets, sampling rates and copy counts."""

import math
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyframe.llm import queries
from tallyframe.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from tests.helpers import assert_same_rows, create_df, read_table
from tests.llm.corpora import with_clashing_columns


def create_token_counts_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, "doc_id bigint, source string, tokens bigint", rows)
    )


def weights(spark, rows):
    return create_df(spark, "source string, weight double", rows)


def group_by_source(mix_df) -> dict:
    rows_by_source = defaultdict(list)
    for row in mix_df.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def compute_capped_targets(source_sizes: dict, volume: float) -> dict:
    source_names = sorted(source_sizes, key=lambda name: (name is None, name))
    uncapped_weights, targets = {
        name: (5, 2, 1)[index % 3] for index, name in enumerate(source_names)
    }, {}
    while True:
        remaining_budget = volume * sum(source_sizes.values()) - sum(targets.values())
        shares = {
            name: remaining_budget * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        capped_targets = {
            name: 2 * source_sizes[name]
            for name, share in shares.items()
            if share > 2 * source_sizes[name]
        }
        if not capped_targets:
            return targets | shares
        targets |= capped_targets
        uncapped_weights = {
            name: weight
            for name, weight in uncapped_weights.items()
            if name not in capped_targets
        }


def test_targets_match_hand_computed_values(spark):
    docs_df = create_token_counts_df(
        spark,
        [
            (1, "a", 10),
            (2, "b", 40),
            (3, None, 30),
            (4, "unweighted", 20),
            (5, "empty", None),
        ],
    )
    weights_df = weights(
        spark, [("a", 6.0), ("b", 3.0), (None, 1.0), ("empty", 9.0), ("absent", 9.0)]
    )
    mix_df = mix_sources(docs_df, weights_df, col("tokens"))
    expected = [
        ("a", 20.0, 2.0),
        ("b", 60.0, 1.5),
        (None, 20.0, 0.667),
        ("unweighted", 0.0, 0.0),
        ("empty", 0.0, 0.0),
    ]
    assert_same_rows(mix_df.select("source", "target", F.round("rate", 3)), expected)
    assert_same_rows(
        explode_copies(mix_df).where("doc_id != 2").select("doc_id", "copy"),
        [(1, 1), (1, 2), (3, 1)],
    )


def test_rates_are_exponentially_tilted_and_copies_meet_targets_on_skewed_data(
    spark, either_path
):
    rng = Random(0)
    source_names = ["Z", "a", "é", "😀", "\uffff", None]
    rows = [
        (i, rng.choice(source_names), int(rng.lognormvariate(4, 1.5)))
        for i in range(900)
    ]
    rows += [(i, "a", 77) for i in range(900, 1400)] + [
        (None, "é", 5),
        (7, "Z", None),
        (8, "a", 10**6),
        rows[0],
    ]
    docs_df = create_token_counts_df(spark, rows)
    rows_by_source = group_by_source(
        mix_sources(
            docs_df,
            assign_cyclic_weights(docs_df, (5, 2, 1)),
            col("tokens"),
            volume=0.1,
        )
    )
    targets = compute_capped_targets(
        {
            name: sum(size or 0 for _, source, size in rows if source == name)
            for name in source_names
        },
        0.1,
    )

    assert sum(map(len, rows_by_source.values())) == len(rows)
    for name, source_rows in rows_by_source.items():
        assert [row.target for row in source_rows] == pytest.approx(
            [targets[name]] * len(source_rows)
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            targets[name]
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            targets[name], rel=0.002
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in source_rows
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if 1e-100 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_empty_input_returns_no_rows(spark):
    assert (
        queries.build_default_mix(
            create_token_counts_df(spark, []), col("tokens")
        ).collect()
        == []
    )


def test_sample_mix_meets_targets_and_is_independent_of_partition_count(
    spark, sample_dir
):
    source_sizes = defaultdict(int)
    for row in read_table(sample_dir, "documents"):
        source_sizes[row["source"]] += len(row["text"].encode().split())
    mix_df = queries.source_mix(spark, sample_dir)
    targets = compute_capped_targets(source_sizes, 1.5)
    for name, source_rows in group_by_source(mix_df).items():
        assert (source_rows[0].source_size, source_rows[0].target) == (
            source_sizes[name],
            pytest.approx(targets[name]),
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            targets[name], rel=0.01
        )
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    assert_same_rows(queries.source_mix(other_session, sample_dir), mix_df)

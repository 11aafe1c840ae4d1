"""Tests for licence detection, using synthetic notices that are not in the classifier's training data."""

import pytest

from tallyframe.llm import queries
from tallyframe.llm.licences import scan_licences, train_licence_model
from tests.helpers import assert_same_rows, read_table
from tests.llm.corpora import create_documents_df, edge_case_rows, random_text

HELD_OUT_NOTICES = {
    "This project is released under the terms of the MIT licence, see the file COPYING.": "MIT",
    "# Licensed under the Apache License, Version 2.0 (the 'License');": "Apache",
    "you can redistribute it under the terms of the GNU General Public License as published by the FSF": "GPL",
    "The library is distributed under the GNU Lesser General Public License, version 3.": "LGPL",
    "Our server is licensed under the GNU Affero General Public License v3": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "Photo by A. Nobody, licensed under CC BY 4.0": "CC-BY",
    "ALL CONTENT IS LICENSED UNDER CC BY-SA 3.0": "CC-BY-SA",
    "Slides released under CC BY-NC-SA 4.0.": "CC-BY-NC",
    "This essay is published under a CC BY-ND 3.0 licence": "CC-BY-ND",
    "The data set is released under CC0 1.0 Universal.": "public-domain",
    "Copyright 2031 Example Ltd. All Rights Reserved.": "proprietary",
    "She lost her driving license in 2019.": "unknown",
    "Licensed under the Example Community Licence": "unknown",
    "Ich fahre mit dem Bus": "unknown",
    "The general public has rights": "unknown",
    "The Apache helicopter, version 2": "unknown",
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_licence_model(queries.read_table(spark, sample_dir, "documents"))


def test_classifies_held_out_notices_and_hard_negatives(spark, model):
    scanned_df = scan_licences(
        create_documents_df(spark, enumerate(HELD_OUT_NOTICES)), model
    )
    assert_same_rows(scanned_df.select("text", "licence"), HELD_OUT_NOTICES.items())


def test_detects_notices_anywhere_in_long_document(spark, model):
    lines = [random_text(seed, 20) for seed in range(5000)]
    lines[3], lines[-1] = (
        "All rights reserved.",
        f"{random_text(1, 3000)} Released under the MIT License. {random_text(2, 3000)}",
    )
    [row] = scan_licences(
        create_documents_df(spark, [(1, "\n".join(lines))]), model
    ).collect()
    assert row.licences == ["MIT", "proprietary"] and row.probability > 0.8
    actual = [
        (notice.paragraph, notice.family, notice.similarity) for notice in row.notices
    ]
    assert actual == [(3, "proprietary", 1.0), (4999, "MIT", 1.0)]


def test_prediction_without_matching_template_is_not_confirmed(spark, model):
    [row] = scan_licences(
        create_documents_df(spark, [(1, "Affero, AGPLv3, AGPL, GNU: so many names")]),
        model,
    ).collect()
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("AGPL", False)
    ]
    assert (row.licence, row.probability, row.licences) == ("unknown", None, [])


def test_edge_case_rows_have_unknown_licence(spark):
    docs_df = create_documents_df(spark, edge_case_rows())
    scanned_df = scan_licences(docs_df, train_licence_model(docs_df)).select(
        "doc_id", "licence", "notices", "place"
    )
    assert_same_rows(
        scanned_df, [(doc_id, "unknown", [], "mine") for doc_id, _ in edge_case_rows()]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        scan_licences(
            create_documents_df(spark, []),
            train_licence_model(create_documents_df(spark, [])),
        ).collect()
        == []
    )


def test_error_rate_on_sample_data_is_within_tolerance(spark, large_dir):
    family_by_marker = {
        "Apache L": "Apache",
        "BY-NC 4": "CC-BY-NC",
        "GNU G": "GPL",
        "MIT Li": "MIT",
        "rights res": "proprietary",
    }
    expected = [
        (
            row["doc_id"],
            [
                family
                for marker, family in family_by_marker.items()
                if marker in row["text"]
            ],
        )
        for row in read_table(large_dir, "documents")
    ]
    actual = dict(
        queries.document_licences(spark, large_dir)
        .select("doc_id", "licences")
        .collect()
    )
    misclassified_ids = [
        doc_id for doc_id, families in expected if actual[doc_id] != families
    ]
    assert len(actual) == len(expected) and len(misclassified_ids) <= 0.01 * sum(
        bool(families) for _, families in expected
    )

"""Fault tolerance tests: injected task failures must not change the results."""

import pytest
from pyspark import TaskContext

from tallyframe.llm.corpus import working_tables
from tallyframe.llm.jaccard_join import near_duplicate_groups
from tallyframe.llm.substring_dedup import remove_repeated_windows
from tallyframe.llm.suffix_dedup import remove_repeated_bytes
from tallyframe.storage.filesystem import FileSystemClient
from tallyframe.storage.workspace import materialize
from tests.helpers import assert_same_rows
from tests.llm.corpora import create_documents_df
from tests.llm.test_jaccard_join import groups_of
from tests.llm.test_repeated_passages import (
    duplicate_heavy_rows,
    without_bytes,
    without_words,
)


@pytest.mark.parametrize(
    ("operator", "brute_force"),
    [
        (remove_repeated_windows, without_words),
        (remove_repeated_bytes, without_bytes),
        (near_duplicate_groups, groups_of),
    ],
)
def test_task_retries_with_reordered_rows_do_not_change_results(
    spark, operator, brute_force
):
    def fail_then_reverse(batches):
        if TaskContext.get().attemptNumber() == 0:
            yield from batches
            raise RuntimeError("lost")
        for batch in batches:
            yield batch[::-1]

    docs_df = create_documents_df(spark, duplicate_heavy_rows()).select(
        "doc_id", "text"
    )
    assert_same_rows(
        operator(docs_df.mapInArrow(fail_then_reverse, docs_df.schema)).collect(),
        brute_force(duplicate_heavy_rows()),
    )


def test_working_tables_keeps_only_result_and_restores_session_config(spark):
    original_conf = spark.conf.getAll
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with working_tables(spark) as store_result:
        intermediate_df = materialize(spark.range(10).repartition(2))
        result_df = store_result(intermediate_df.where("id < 3"))
    assert not any(
        map(
            FileSystemClient(spark, checkpoint_dir).exists, intermediate_df.inputFiles()
        )
    )
    assert all(checkpoint_dir in path for path in result_df.inputFiles())
    assert result_df.count() == 3 and spark.conf.getAll == original_conf

"""Tests that results are unchanged when tasks fail partway and are retried. The failures are injected."""

import os

from pyspark import TaskContext
from pyspark.sql.functions import col

from tallyframe.operators.joins import many_to_many_join, null_safe_join
from tallyframe.sinks import files, workbooks
from tallyframe.sinks.files import FolderWriter
from tests.helpers import assert_same_rows, list_visible_names
from tests.workbooks import read_report_rows


def test_workbooks_are_complete_after_writers_crash_between_files(
    spark, tmp_path, monkeypatch
):
    class CrashingWriter(FolderWriter):
        def put(self, name: str, content: bytes) -> None:
            super().put(name, content)
            if TaskContext.get().attemptNumber() == 0:
                super().put(f".died-{TaskContext.get().partitionId()}", content[:100])
                os._exit(1)

    monkeypatch.setattr(files, "FolderWriter", CrashingWriter)
    report_df = spark.range(400).selectExpr(
        "concat(id % 40, '.xlsx') AS file_name",
        "'invoice_only' AS row_kind",
        "string(id) AS account_name",
        "double(id) AS total_ccd_value",
        *(
            f"double(NULL) AS {column}"
            for column in ("ccd_quantity", "total_quantity", "difference")
        ),
    )
    workbooks.write_workbooks(report_df, str(tmp_path))

    written_rows = [
        row
        for name in list_visible_names(tmp_path)
        for row in read_report_rows((tmp_path / name).read_bytes())
    ]
    assert any(tmp_path.glob(".died-*")) and len(list_visible_names(tmp_path)) == 40
    assert_same_rows(
        written_rows,
        [("invoice_only", str(i), None, None, None, i) for i in range(400)],
    )


def test_salted_join_is_correct_when_retry_reorders_rows(spark, tiny_tasks):
    def fail_then_reverse(batches):
        if TaskContext.get().attemptNumber() == 0:
            yield from batches
            raise RuntimeError("lost")
        for batch in batches:
            yield batch[::-1]

    left_df = spark.range(300, numPartitions=4).select(
        (col("id") % 3).alias("key"), col("id").alias("a")
    )
    right_df = left_df.where("a < 60").toDF("key", "b")
    flaky_df = left_df.mapInArrow(fail_then_reverse, left_df.schema)
    assert_same_rows(
        many_to_many_join(flaky_df, right_df, ["key"]),
        null_safe_join(left_df, right_df, ["key"]),
    )

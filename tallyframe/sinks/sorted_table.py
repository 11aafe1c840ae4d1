"""Write a globally sorted table and read it back with row numbers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract

from tallyframe.operators.running import (
    OrderedScan,
    with_running_aggregates,
    running_sum,
)
from tallyframe.storage.publishing import publish_table
from tallyframe.storage.workspace import materialize

# Spark part file names contain the partition ID, the write ID and the file counter within the task.
PART_FILE_PATTERN = r"^part-(\d+)-(.*).c(\d+)\."


def write_sorted_table(df: DataFrame, target_path: str, sort_column: str) -> DataFrame:
    """Write `df` sorted ascending by `sort_column` and return it with a consecutive, 1-based `sort_no`.

    An unpartitioned window would move all rows into one partition. Instead, the sort is range-partitioned, and
    each row number is the row's position in its file plus the row count of all preceding files.
    """
    publish_table(df.orderBy(sort_column), target_path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(target_path)
    indexed_df = stored_df.select("*", "_metadata.file_name", "_metadata.row_index")

    partition_id, write_id, file_no = (
        regexp_extract("file_name", PART_FILE_PATTERN, group) for group in (1, 2, 3)
    )
    file_counts_df = (
        indexed_df.groupBy("file_name").count().withColumn("write_id", write_id)
    )
    count_scan = OrderedScan(
        [partition_id.cast("int"), file_no.cast("int")],
        {"rows_so_far": running_sum(col("count"))},
    )
    joined_df = indexed_df.join(
        materialize(with_running_aggregates(file_counts_df, ["write_id"], count_scan)),
        "file_name",
    )
    sort_no = col("rows_so_far") - col("count") + col("row_index") + 1
    return joined_df.select(*df.columns, sort_no.alias("sort_no"))

"""A fixity audit of replicated WARC archives with Merkle trees.

Records are hashed in the tasks that read the files, and only hashes are shuffled. A leaf covers the ordered records
that start in one offset range, and each parent covers a fixed number of adjacent child nodes. The audit compares
replicas at their roots and descends only into mismatched nodes, so the number of comparisons scales with the amount
of corruption rather than the size of the collection.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from tallyframe.llm.warc import hash_records
from tallyframe.storage.workspace import materialize

MAX_FILE_BYTES = 2**31


class MerkleTrees(NamedTuple):
    """One Merkle tree per replica and archive. `levels` are ordered from leaves to roots, and `spans` gives the
    bytes covered per node at each level. A node has `replica`, `archive`, its start `offset` and a `digest`.
    """

    records: DataFrame
    levels: list[DataFrame]
    spans: list[int]

    @property
    def roots(self) -> DataFrame:
        """The root `digest` per `replica` and `archive`, for use as a fixity manifest."""
        return self.levels[-1].drop("offset")


def build_trees(
    files: DataFrame, leaf_bytes: int = 64 * 1024, fan_out: int = 32
) -> MerkleTrees:
    """Build Merkle trees from `files` (`replica`, `archive`, `content`).

    Tree height depends only on `leaf_bytes` and `fan_out`. A null `archive` defaults to the SHA-256 of the content,
    and files with null `content` are treated as missing. Duplicate rows count once, and other columns are ignored.
    Empty input produces no nodes.
    """
    if leaf_bytes < 1 or fan_out < 2:
        raise ValueError(
            "A leaf needs at least one byte, and a node at least two children"
        )
    named_files = files.select(
        "replica", coalesce("archive", sha2("content", 256)).alias("archive"), "content"
    )
    records = materialize(hash_records(named_files))
    levels = [_build_parent_level(records, leaf_bytes)]
    spans = [leaf_bytes]
    while spans[-1] < MAX_FILE_BYTES:
        spans.append(spans[-1] * fan_out)
        levels.append(_build_parent_level(levels[-1], spans[-1]))
    return MerkleTrees(records, levels, spans)


def audit_replicas(trees: MerkleTrees, replicas: Sequence[str]) -> DataFrame:
    """Report each record where one of `replicas` differs from the majority. The result is empty if all agree.

    Returns `archive`, `replica`, `offset`, `length`, `record_id`, `url`, the actual `digest`, the `expected_digest`
    and one of the following as `finding`:

    - `altered`: the record at this offset has different content;
    - `missing`: no record starts at this offset, e.g. because the file is truncated or lost;
    - `unexpected`: most replicas have no record starting at this offset;
    - `moved`: the record is intact, but bytes were deleted or inserted before it;
    - `disputed`: there is no majority, e.g. with two replicas, so every replica's version is listed.

    Files with an unlisted or null replica are ignored.
    """
    replicas = sorted(set(replicas))
    candidates = find_mismatched_records(trees, replicas).distinct()
    record_key = ["archive", "offset"]
    replica_offsets = (
        candidates.select(*record_key)
        .distinct()
        .withColumn("replica", explode(lit(replicas)))
    )
    versions = replica_offsets.join(candidates, [*record_key, "replica"], "left")

    with_votes = versions.withColumn(
        "votes", count("*").over(Window.partitionBy(*record_key, "digest"))
    )
    majority = when(
        2 * col("votes") > len(replicas), struct("digest", "length", "record_id", "url")
    )
    with_expected = with_votes.withColumn(
        "expected", F.max(majority).over(Window.partitionBy(*record_key))
    )
    actual = col("digest")
    expected = col("expected.digest")
    mismatches = with_expected.where(
        col("expected").isNull() | ~actual.eqNullSafe(expected)
    )

    digest_window = Window.partitionBy("archive", "replica", coalesce(actual, expected))
    is_relocated = bool_or(actual.isNull()).over(digest_window) & bool_or(
        actual.isNotNull()
    ).over(digest_window)
    finding = (
        when(col("expected").isNull(), "disputed")
        .when(is_relocated & (actual.isNull() | expected.isNull()), "moved")
        .when(actual.isNull(), "missing")
        .when(expected.isNull(), "unexpected")
        .otherwise("altered")
    )
    metadata = (
        coalesce(f"expected.{name}", name).alias(name)
        for name in ("length", "record_id", "url")
    )
    report = mismatches.select(
        "archive",
        "replica",
        "offset",
        *metadata,
        finding.alias("finding"),
        actual,
        expected.alias("expected_digest"),
    )
    # Report a moved record only at its actual offset, not also at its expected offset.
    return report.where((col("finding") != "moved") | actual.isNotNull())


def find_mismatched_records(trees: MerkleTrees, replicas: Sequence[str]) -> DataFrame:
    """Traverse the trees top-down and return the records under leaves that differ across `replicas`."""
    nodes, *lower_levels = (
        level.where(col("replica").isin(*replicas))
        for level in [*trees.levels[::-1], trees.records]
    )
    for children, span in zip(lower_levels, reversed(trees.spans)):
        is_mismatch = (F.min("digest") != F.max("digest")) | (
            count("*") < len(replicas)
        )
        compared = nodes.groupBy("archive", col("offset").alias("parent")).agg(
            is_mismatch.alias("disagree")
        )
        nodes = _with_parent(children, span).join(
            compared.where("disagree"), ["archive", "parent"], "left_semi"
        )
        nodes = nodes.drop("parent")
    return nodes


def _with_parent(children: DataFrame, span: int) -> DataFrame:
    return children.withColumn("parent", col("offset") - col("offset") % span)


def _build_parent_level(children: DataFrame, span: int) -> DataFrame:
    """Build parent nodes by hashing each child's offset and digest, prefixed with `span` for domain separation."""
    sorted_children = sort_array(collect_set(struct("offset", "digest")))
    digest = sha2(concat(lit(f"{span}:"), to_json(sorted_children)), 256).alias(
        "digest"
    )
    nodes = (
        _with_parent(children, span).groupBy("replica", "archive", "parent").agg(digest)
    )
    return materialize(nodes.withColumnRenamed("parent", "offset"))

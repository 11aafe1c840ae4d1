"""Test the fixity audit on synthetic, intentionally corrupted WARC files."""

import gzip
from hashlib import sha256
from itertools import accumulate

import pytest

from tallyframe.llm.fixity import audit_replicas, build_trees, find_mismatched_records
from tallyframe.llm.warc import hash_records, read_replicas
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpora import random_text, with_clashing_columns

REPLICAS = ["a", "b", "c"]
FINDING_COLUMNS = ["archive", "replica", "offset", "record_id", "finding"]


def record(number: int, body: bytes | None = None) -> bytes:
    body = random_text(number, 50).encode() if body is None else body
    header = f"WARC/1.0\r\nWARC-Record-ID: <{number}>\r\nwarc-target-uri: http://example.org/{number}\r\n"
    return f"{header}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def offsets(records: list[bytes]) -> list[int]:
    return list(accumulate(map(len, records), initial=0))


def flip_bit(content: bytes, position: int) -> bytes:
    return content[:position] + bytes([content[position] ^ 1]) + content[position + 1 :]


def files(spark, rows):
    return with_clashing_columns(
        create_df(spark, "replica string, archive string, content binary", rows)
    )


@pytest.fixture(params=["plain", "gzip"])
def records(request) -> list[bytes]:
    """Provide WARC records, including an empty one, a very long one, and one whose body looks like a record."""
    uncompressed = [
        record(0, b""),
        record(1, record(99)),
        record(2, random_text(2, 200_000).encode()),
        *map(record, range(3, 40)),
    ]
    return (
        uncompressed
        if request.param == "plain"
        else [gzip.compress(record_bytes, mtime=0) for record_bytes in uncompressed]
    )


def test_hashed_records_cover_entire_file(spark, records):
    actual_df = hash_records(
        files(spark, [("a", "x", b"".join(records) + b"junk")])
    ).select("offset", "length", "url")
    expected = [
        (offsets(records)[n], len(record_bytes), f"http://example.org/{n}")
        for n, record_bytes in enumerate(records)
    ]
    assert_same_rows(actual_df, [*expected, (offsets(records)[-1], 4, None)])


def test_audit_locates_each_corruption_type(spark, records):
    intact = b"".join(records)
    record_offsets = offsets(records)
    variants = {
        "sound": intact,
        "body": flip_bit(intact, record_offsets[21] - 20),
        "magic": flip_bit(intact, record_offsets[7]),
        "cut": intact[: record_offsets[38] + 30],
        "grown": intact + b"junk",
        "gap": intact[: record_offsets[37] + 90] + intact[record_offsets[37] + 95 :],
    }
    rows = [(replica, name, intact) for name in variants for replica in "ac"] + [
        ("b", *file) for file in variants.items()
    ]
    expected = [
        ("body", "b", record_offsets[20], "<20>", "altered"),
        ("magic", "b", record_offsets[7], "<7>", "altered"),
        ("cut", "b", record_offsets[38], "<38>", "altered"),
        ("cut", "b", record_offsets[39], "<39>", "missing"),
        ("grown", "b", record_offsets[40], None, "unexpected"),
        ("gap", "b", record_offsets[37], "<37>", "altered"),
        ("gap", "b", record_offsets[38] - 5, "<38>", "moved"),
        ("gap", "b", record_offsets[39] - 5, "<39>", "moved"),
    ]
    assert_same_rows(
        audit_replicas(build_trees(files(spark, rows)), REPLICAS).select(
            FINDING_COLUMNS
        ),
        expected,
    )


def test_audit_traverses_only_mismatched_branch(spark, tmp_path):
    records = [record(number) for number in range(2000)]
    intact = b"".join(records)
    record_offsets = offsets(records)
    for replica, second_archive in (
        ("a", intact),
        ("b", flip_bit(intact, record_offsets[1234] + 200)),
    ):
        (tmp_path / replica / "2024 x").mkdir(parents=True)
        (tmp_path / replica / "one.warc").write_bytes(intact)
        (tmp_path / replica / "2024 x" / "two.warc").write_bytes(second_archive)
    trees = build_trees(
        read_replicas(spark, {name: str(tmp_path / name) for name in "ab"}),
        leaf_bytes=2048,
    )

    root_counts_df = trees.roots.drop("replica").distinct().groupBy("archive").count()
    assert_same_rows(root_counts_df, [("one.warc", 1), ("2024 x/two.warc", 2)])
    leaf_records = [
        (replica, start)
        for replica in "ab"
        for start in record_offsets
        if start // 2048 == record_offsets[1234] // 2048
    ]
    assert_same_rows(
        find_mismatched_records(trees, ["a", "b"]).select("replica", "offset"),
        leaf_records,
    )
    disputed = [
        ("2024 x/two.warc", replica, record_offsets[1234], "<1234>", "disputed")
        for replica in "ab"
    ]
    assert_same_rows(
        audit_replicas(trees, ["a", "b"]).select(FINDING_COLUMNS), disputed
    )


def test_audit_handles_missing_null_empty_and_duplicate_files(spark):
    content = record(1)
    rows = [
        (replica, name, content)
        for replica in "ab"
        for name in ("lost", "null", "emptied", "twice", None)
    ]
    rows += [
        ("c", "null", None),
        ("c", "emptied", b""),
        ("c", "twice", content),
        ("c", "twice", content),
        (None, "lost", b"?"),
    ]
    findings = {
        "lost": "missing",
        "null": "missing",
        sha256(content).hexdigest(): "missing",
        "emptied": "altered",
    }
    expected = [(name, "c", 0, "<1>", finding) for name, finding in findings.items()]
    assert_same_rows(
        audit_replicas(build_trees(files(spark, rows)), REPLICAS).select(
            FINDING_COLUMNS
        ),
        expected,
    )


def test_empty_input_returns_no_findings(spark):
    assert audit_replicas(build_trees(files(spark, [])), REPLICAS).collect() == []

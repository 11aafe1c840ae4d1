"""Tests for reading session configuration and running task code without the package installed on executors."""

import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from tallyframe.session import broadcast_threshold, shuffle_partitions
from tallyframe.sources.xlsx import read_sheet
from tests.workbooks import build_workbook


@pytest.mark.parametrize(
    ("setting", "size"),
    [("-1", -1), ("512", 512), ("64k", 65_536), ("10MB", 10 * 1024**2)],
)
def test_broadcast_threshold_parses_size_units(spark, setting, size):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
    assert broadcast_threshold(session) == size


@pytest.mark.parametrize(
    ("master", "cores", "asked", "partitions"),
    [
        ("local[4]", 4, None, 4),
        ("yarn", 2, None, 200),
        ("yarn", 4000, None, 4000),
        ("yarn", 4000, "50000", 50_000),
    ],
)
def test_shuffle_partitions_uses_config_or_derives_from_cores(
    spark, master, cores, asked, partitions
):
    conf = spark.newSession().conf
    conf.unset("spark.sql.shuffle.partitions")
    if asked:
        conf.set("spark.sql.shuffle.partitions", asked)
    context = SimpleNamespace(master=master, defaultParallelism=cores)
    assert (
        shuffle_partitions(SimpleNamespace(conf=conf, sparkContext=context))
        == partitions
    )


def test_pickled_task_runs_without_package_installed():
    script = """
import pickle, sys
sys.modules["tallyframe"] = None
read, content = pickle.load(sys.stdin.buffer)
print(*read(content).header)
"""
    payload = cloudpickle.dumps((read_sheet, build_workbook(["Ship To", 7])))
    result = subprocess.run(
        [sys.executable, "-c", script], input=payload, capture_output=True, check=True
    )
    assert result.stdout.strip() == b"Ship To 7"

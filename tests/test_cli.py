"""The command-line runner resolves jobs by module and function and writes their result."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir
from tidemark.__main__ import main, resolve
from tidemark.plans import feeds


def test_resolve_finds_plan_functions_and_rejects_others():
    assert resolve("feeds.missing_partitions") is feeds.missing_partitions
    for bad in ("feeds", "os.system", "feeds._valid", "feeds.nothing_here"):
        with pytest.raises(SystemExit):
            resolve(bad)


def test_main_writes_the_result(spark, scratch):
    out = os.path.join(scratch, "freshness")
    main(["feeds.source_freshness", data_dir("sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(
        os.path.join(data_dir("sf0.001"), "categories.parquet")).count()

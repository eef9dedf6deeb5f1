"""Readers for the input tables, always with a declared schema."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources import schemas


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` at ``path`` with its declared schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(path)


class Inputs:
    """Lazy access to the input tables of one folder, ``<folder>/<name>.parquet``.

    Each property opens its table once per instance with the declared schema;
    nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    @cached_property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @cached_property
    def partition_defs(self) -> DataFrame:
        return self.table("partition_defs")

    @cached_property
    def daily_raw(self) -> DataFrame:
        return self.table("daily_raw")

    @cached_property
    def weekly_raw(self) -> DataFrame:
        return self.table("weekly_raw")

    @cached_property
    def readings(self) -> DataFrame:
        return self.table("readings")

    @cached_property
    def daily_mart_state(self) -> DataFrame:
        return self.table("daily_mart_state")

    @cached_property
    def load_runs(self) -> DataFrame:
        return self.table("load_runs")

    @cached_property
    def backfill_requests(self) -> DataFrame:
        return self.table("backfill_requests")

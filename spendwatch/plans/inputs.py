"""Helpers for the built-in queries to read input tables and create writable scratch stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendwatch.operators.star import StarSchema
from spendwatch.schema import FLAGS, Table
from spendwatch.sources import scratch
from spendwatch.sources.store import Store


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table from the store at `folder`."""
    return Store.open(spark, folder).read(table)


def read_star(spark: SparkSession, folder: str) -> StarSchema:
    """Read the star schema (records, vendors and contracts) from `folder`."""
    return StarSchema.read(Store.open(spark, folder))


def read_star_and_flags(
    spark: SparkSession, folder: str
) -> tuple[StarSchema, DataFrame]:
    """Read the star schema and the anomaly flags table from `folder`."""
    store = Store.open(spark, folder)
    return StarSchema.read(store), store.read(FLAGS)


def create_scratch_branch(spark: SparkSession, folder: str) -> Store:
    """Create a writable scratch store initialized with the tables in `folder`."""
    return Store.open(spark, folder).branch(scratch.new_scratch_path(spark, "branch"))


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty, writable scratch store."""
    return Store(spark, scratch.new_scratch_path(spark, "store"))

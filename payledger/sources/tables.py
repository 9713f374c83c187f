"""Typed scans of the warehouse tables.

Every table is read with its declared schema (``payledger.schema``), so a file
whose physical types drift fails loudly instead of being silently inferred.
Column pruning and filter pushdown happen in the Parquet scan because the jobs
only ever express projections and predicates declaratively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payledger.schema import TABLES, TableSpec


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one table below ``base`` with its declared schema."""
    spec = TABLES[name]
    return spark.read.schema(spec.schema).parquet(table_path(base, name))


def stream_files(spark: SparkSession, folder: str, spec: TableSpec, name: str | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder``; with ``name``, a pattern, those of its entries that match.

    An entry is one file or, like any table that Spark writes, a folder of files.
    """
    # In braces even a plain name is a pattern; Spark streams one file only by a pattern.
    path = f"{folder.rstrip('/')}/{{{name}}}" if name else folder
    return spark.readStream.schema(spec.schema).parquet(path)


class Tables:
    """Lazy access to the tables below one folder: ``Tables(spark, base).fact_payment``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

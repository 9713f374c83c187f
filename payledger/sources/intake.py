"""Reading delivered files into a table's declared shape.

A delivered file may omit columns that have a default (``is_active`` true,
``is_refund`` and ``is_deleted`` false).  Reading it with the declared schema
alone would turn an omitted column into nulls, indistinguishable from nulls
sent explicitly, so the file's own column list (from its footer, no data is
read) decides which columns were omitted: those get their default, or null
when they have none, while an explicit null is kept and later reported as a
violation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger.schema import TableSpec


def conform(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows in the table's column order and types; omitted columns take their default (or null)."""
    present = set(rows.columns)
    cols = []
    for c in spec.columns:
        if c.name in present:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        else:
            default = spec.defaults.get(c.name)
            cols.append(F.lit(default).cast(c.dtype).alias(c.name))
    return rows.select(*cols)


def read_delivered(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a delivered Parquet file with the declared types of the columns it carries, then conform it."""
    carried = set(spark.read.parquet(path).columns)
    fields = [f for f in spec.schema.fields if f.name in carried]
    return conform(spark.read.schema(T.StructType(fields)).parquet(path), spec)

"""A warehouse of versioned Parquet tables below one root folder.

Overwriting a Parquet table from a plan that reads it can destroy the table,
so a table is never overwritten: each write goes to a new version folder, and
the version becomes current only after its data is fully written, by
appending one row to the warehouse manifest (itself a Parquet dataset).
Readers take the latest committed version.  A job that stops half-way leaves
at most an uncommitted folder that nobody reads; the previous version stays
current.  A single writer per warehouse is assumed.

Fact tables are written laid out by month (``yyyymm`` of their day key):
range-partitioned on (month, lookup keys) so each task writes a contiguous
slice, sorted inside files by the lookup keys, so day filters prune folders
and key filters skip row groups by their min/max statistics.  A version of a
laid-out fact records which folder holds each month, so a change that touches
a few months writes only those months; the other month folders of the
previous version are shared, never copied.  New rows can also be appended:
their files join the version beside the existing ones, and are folded into a
month the next time that month is rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger.functions.exprs import month_of
from payledger.schema import TABLES, TableSpec

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("by_month", T.BooleanType()),
        T.StructField("parts", T.MapType(T.IntegerType(), T.StringType())),
        T.StructField("added", T.MapType(T.StringType(), T.IntegerType())),
        T.StructField("last_id", T.LongType()),
        T.StructField("made_from", T.StringType()),
    ]
)

# Columns with Parquet bloom filters, for point lookups on non-sort keys.
BLOOM_COLUMNS = {"fact_payment": ("customer_id", "reference"), "fact_transfer": ("to_wallet_id",)}


#: Month folder of the rows whose day key is null.
NO_MONTH = 0


def _folders(months) -> set[int] | None:
    return None if months is None else {NO_MONTH if m is None else int(m) for m in months}


class Warehouse:
    """Versioned tables below ``root``; one writer per warehouse at a time.

    The manifest is read once and then kept in step with this writer's own
    commits, so looking up a table's current version costs no Spark job.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions: dict[str, dict] | None = None

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except AnalysisException:
            return None

    def _load_versions(self) -> dict[str, dict]:
        if self._versions is None:
            latest: dict[str, dict] = {}
            m = self.manifest()
            if m is not None:
                newest = m.groupBy("table_name").agg(F.max_by(F.struct(*m.columns), "version").alias("r")).select("r.*")
                latest = {r["table_name"]: r.asDict() for r in newest.collect()}
            self._versions = latest
        return self._versions

    def current(self, name: str):
        return self._load_versions().get(name)

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str, with_month: bool = False, months=None) -> DataFrame:
        """The current version of ``name``; ``months`` limits a month-laid-out fact to those month folders."""
        row = self.current(name)
        if row is None:
            raise KeyError(f"table {name} has no committed version in {self.root}")
        spec = TABLES.get(name)
        added = row.get("added") or {}
        if spec is None:
            return self.spark.read.parquet(row["path"], *added)
        parts, months = row.get("parts"), _folders(months)
        if parts is not None:
            wanted = sorted(m for m in parts if months is None or m in months)
            paths = [parts[m] for m in wanted]
            if not paths:
                df = self.spark.createDataFrame([], spec.schema)
            else:
                df = self.spark.read.schema(spec.schema).parquet(*paths)
        else:
            df = self.spark.read.schema(spec.schema).parquet(row["path"])
            if months is not None and spec.month_from:
                df = df.where(F.coalesce(month_of(spec.month_from), F.lit(NO_MONTH)).isin(list(months)))
        added = sorted(path for path, m in added.items() if months is None or m in months)
        if added:
            df = df.unionByName(self.spark.read.schema(spec.schema).parquet(*added))
        if spec.month_from:
            df = df.withColumn("month", month_of(spec.month_from))
        cols = spec.column_names + (["month"] if with_month and spec.month_from else [])
        return df.select(*cols)

    def highest_id(self, name: str) -> int:
        """The highest id ever given in ``name``, even if its row is gone."""
        kept = (self.current(name) or {}).get("last_id") or 0
        here = self.read(name).agg(F.max(TABLES[name].primary_key[0])).first()[0]
        return max(kept, int(here or 0))

    def _commit(
        self, name: str, version: int, path: str, rows: int | None, by_month: bool, parts=None, added=None, last_id=None, made_from=None
    ) -> None:
        last_id = last_id or (self.current(name) or {}).get("last_id")
        row = (name, version, path, rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), by_month, parts, added, last_id, made_from)
        self.spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest_path)
        self._load_versions()[name] = dict(zip(MANIFEST_SCHEMA.names, row))

    def adopt(self, name: str, path: str) -> None:
        """Make an existing Parquet table the current version of ``name`` without copying it.

        The adopted files are only ever read; later versions go below the root.
        """
        current = self.current(name)
        version = 0 if current is None else current["version"] + 1
        self._commit(name, version, path, None, False)

    def write(
        self, df: DataFrame, name: str, spec: TableSpec | None = None, months=None, last_id: int | None = None, made_from: str | None = None
    ) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and commit it; returns the committed table.

        For a month-laid-out fact, ``months`` makes the write partial: ``df``
        is the complete new content of exactly those months (rows of other
        months are dropped), and every other month folder of the current
        version is carried into the new version unchanged, not rewritten.
        ``last_id`` is the highest id ever given before this write, kept with the
        table from then on; ``made_from`` identifies the data that ``df`` was made from.
        """
        spec = spec or TABLES.get(name)
        current = self.current(name)
        by_month = bool(spec is not None and spec.month_from)
        months = _folders(months)
        if months is not None and not (by_month and current is not None and current.get("parts") is not None):
            months = None  # no month map yet: the first laid-out version is written whole
        version, path, written = self._write_files(df, name, spec, months)
        parts = added = None
        if by_month:
            parts = {} if months is None else {m: p for m, p in current["parts"].items() if m not in months}
            parts.update({m: p for p, m in written.items()})
            if months is not None:
                added = {p: m for p, m in (current.get("added") or {}).items() if m not in months}
        self._commit(name, version, path, None, by_month, parts, added, last_id, made_from)
        return self.read(name)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Add the rows of ``df`` to ``name`` as new files; no existing file is read or rewritten."""
        current = self.current(name)
        if current is None:
            return self.write(df, name)
        version, path, written = self._write_files(df, name, TABLES.get(name), None)
        added = {**(current.get("added") or {}), **written}
        self._commit(name, version, current["path"], None, current["by_month"], current.get("parts"), added)
        return self.read(name)

    def _write_files(self, df: DataFrame, name: str, spec: TableSpec | None, months) -> tuple[int, str, dict[str, int]]:
        """Write ``df`` to a new folder; returns the next version, the folder, and the month of each folder with rows."""
        current = self.current(name)
        version = 1 if current is None else current["version"] + 1
        path = f"{self.root}/{name}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        by_month = bool(spec is not None and spec.month_from)
        if spec is not None:
            df = df.select(*spec.column_names)
        if by_month:
            # The primary key lets a range end inside one wallet or customer with very many rows.
            keys = list(dict.fromkeys(["month", *spec.sort_by, *spec.primary_key]))
            df = df.withColumn("month", F.coalesce(month_of(spec.month_from), F.lit(NO_MONTH)))
            if months is not None:
                df = df.where(F.col("month").isin(list(months)))
            n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            df = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
        elif spec is not None and spec.sort_by:
            df = df.sortWithinPartitions(*spec.sort_by)
        writer = df.write.partitionBy("month") if by_month else df.write
        for c in BLOOM_COLUMNS.get(name, ()):
            writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
        writer.mode("errorifexists").parquet(path)
        if not by_month:
            return version, path, {path: NO_MONTH}
        try:
            found = [int(r[0]) for r in self.spark.read.parquet(path).select("month").distinct().collect()]
        except AnalysisException:
            found = []  # nothing was written: there is no month folder
        return version, path, {f"{path}/month={m}": m for m in found}

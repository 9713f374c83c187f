"""Runs of consecutive flagged rows per key, without a per-key window.

A window partitioned by the key puts all of one key's rows in one task; a key
holding a third of the rows would stall the job.  Here rows are range-
partitioned on (key, order columns), so a hot key spreads over many balanced
partitions, and materialised so partition contents are fixed.  Each partition
streams its sorted rows batch by batch (``mapInPandas``, vectorised per
batch) and emits its runs.  A run can only cross a partition edge at the
partition's first or last row, so each partition emits at most two open-ended
runs plus a one-row summary of its first row; joining runs across edges needs
only those records, a table bounded by the number of partitions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger.session import ensure_checkpoint_dir

RUN_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),  # 'run', or 'head' for a partition's first row
        T.StructField("part", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.LongType()),
        T.StructField("first_id", T.LongType()),
        T.StructField("first_day", T.IntegerType()),
        T.StructField("last_id", T.LongType()),
        T.StructField("last_day", T.IntegerType()),
        T.StructField("length", T.LongType()),
        T.StructField("next_ok", T.BooleanType()),  # the key's next row exists and is 'ok'; null if not yet known
        T.StructField("at_start", T.BooleanType()),
        T.StructField("at_end", T.BooleanType()),
        T.StructField("head_flag", T.BooleanType()),
        T.StructField("head_ok", T.BooleanType()),
    ]
)
_COLS = [f.name for f in RUN_SCHEMA.fields]


def _frame(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame([[r.get(c) for c in _COLS] for r in rows], columns=_COLS)


def _partition_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of flagged rows of one sorted partition; rows arrive in order, batch by batch."""
    run = None
    prev_key, prev_flag = None, False
    seen = 0
    seq = 0
    for pdf in batches:
        if pdf.empty:
            continue
        out: list[dict] = []
        keys = pdf["key"].to_numpy()
        ids = pdf["row_id"].to_numpy()
        days = pdf["day"].to_numpy()
        flags = pdf["flag"].to_numpy(dtype=bool)
        oks = pdf["ok"].to_numpy(dtype=bool)
        part = int(pdf["_part"].iloc[0])
        if seen == 0:
            out.append(dict(kind="head", part=part, seq=0, key=int(keys[0]), head_flag=bool(flags[0]), head_ok=bool(oks[0])))
        first_same = prev_key is not None and keys[0] == prev_key
        same = np.concatenate(([first_same], keys[1:] == keys[:-1]))
        prev_flags = np.concatenate(([prev_flag], flags[:-1]))
        starts = flags & ~(prev_flags & same)
        if run is not None and not (flags[0] and same[0]):
            run["next_ok"] = bool(oks[0]) if same[0] else False
            out.append(run)
            run = None
        idx = np.flatnonzero(flags)
        if idx.size:
            run_no = np.cumsum(starts)[idx]
            for g in np.split(idx, np.flatnonzero(np.diff(run_no)) + 1):
                lo, hi = int(g[0]), int(g[-1])
                if run is not None and lo == 0 and not starts[0]:
                    run["last_id"], run["last_day"] = int(ids[hi]), int(days[hi])
                    run["length"] += hi - lo + 1
                else:
                    seq += 1
                    run = dict(
                        kind="run", part=part, seq=seq, key=int(keys[lo]), first_id=int(ids[lo]), first_day=int(days[lo]),
                        last_id=int(ids[hi]), last_day=int(days[hi]), length=hi - lo + 1, next_ok=None,
                        at_start=seen + lo == 0, at_end=False,
                    )
                if hi + 1 < len(keys):
                    run["next_ok"] = bool(oks[hi + 1]) if keys[hi + 1] == keys[hi] else False
                    out.append(run)
                    run = None
        prev_key, prev_flag = keys[-1], bool(flags[-1])
        seen += len(keys)
        if out:
            yield _frame(out)
    if run is not None:
        run["at_end"] = True
        yield _frame([run])


def flagged_runs(
    df: DataFrame, key: str, day: str, row_id: str, flag, ok, min_length: int = 1, partitions: int | None = None
) -> DataFrame:
    """Maximal runs of consecutive ``flag`` rows per ``key`` in (``day``, ``row_id``) order.

    Returns key, first_id, first_day, last_id, last_day, length and
    ``next_ok``: whether the key's row right after the run exists and
    satisfies ``ok``.  ``row_id`` must be unique within a key.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(
        F.col(key).cast("bigint").alias("key"),
        F.col(day).cast("int").alias("day"),
        F.col(row_id).cast("bigint").alias("row_id"),
        F.coalesce(flag, F.lit(False)).alias("flag"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )
    order = ["key", "day", "row_id"]
    ranged = (
        rows.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    # Ship the partition function by value: Python workers need numpy and
    # pandas, not this package on their path.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    found = ranged.mapInPandas(_partition_runs, RUN_SCHEMA).checkpoint(eager=True)

    runs = found.where(F.col("kind") == "run")
    inner = runs.where(~F.col("at_start") & ~F.col("at_end"))
    # Edge records: at most two runs and one head per partition.
    by_part = Window.orderBy("part")
    heads = found.where(F.col("kind") == "head").select(
        "part",
        F.lag("part").over(by_part).alias("prev_part"),
        F.lead("key").over(by_part).alias("next_key"),
        F.lead("head_ok").over(by_part).alias("next_head_ok"),
    )
    edge = runs.where(F.col("at_start") | F.col("at_end")).join(heads, "part")
    in_order = Window.orderBy("part", "seq")
    before = F.lag(F.struct("part", "key", "at_end")).over(in_order)
    continues = (
        F.col("at_start")
        & F.coalesce(before["at_end"], F.lit(False))
        & (before["part"] == F.col("prev_part"))
        & (before["key"] == F.col("key"))
    )
    grouped = edge.withColumn("_cont", F.coalesce(continues, F.lit(False))).withColumn(
        "_grp", F.sum(F.when(F.col("_cont"), 0).otherwise(1)).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    ends_next = F.when(
        F.col("at_end"), F.coalesce((F.col("next_key") == F.col("key")) & F.col("next_head_ok"), F.lit(False))
    ).otherwise(F.col("next_ok"))
    merged = grouped.groupBy("_grp").agg(
        F.first("key").alias("key"),
        F.min(F.struct("part", "seq", "first_id", "first_day")).alias("_f"),
        F.max(F.struct("part", "seq", "last_id", "last_day", ends_next.alias("nx"))).alias("_l"),
        F.sum("length").alias("length"),
    )
    result_cols = ["key", "first_id", "first_day", "last_id", "last_day", "length", "next_ok"]
    joined = merged.select(
        "key",
        F.col("_f.first_id").alias("first_id"),
        F.col("_f.first_day").alias("first_day"),
        F.col("_l.last_id").alias("last_id"),
        F.col("_l.last_day").alias("last_day"),
        F.col("length").cast("bigint").alias("length"),
        F.col("_l.nx").alias("next_ok"),
    )
    return inner.select(*result_cols).unionByName(joined).where(F.col("length") >= min_length)

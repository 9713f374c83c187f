"""The incremental loads driven by Structured Streaming.

The change feeds are read as file streams; every micro-batch is applied with
``foreachBatch`` using the same merge as the batch load, then the bookmark is
advanced.  Exactly-once comes from two facts: the stream's checkpoint records
which files a committed batch consumed, and applying a batch twice (a batch
replayed after a stop between its table write and the stream's commit)
changes nothing, because re-applied inserts now match their own rows by
business key and keep their ids.

Only rows newer than the starting bookmark are applied, whatever order files
arrive in: the newest change of a key wins within a batch, and a change that a
later one has overtaken in an earlier batch is left out.  For that the key and
time of every applied change are appended to a table of their own.  The
bookmark table records progress for the batch loader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.operators.merge import fresh, newest, require_unique, resolve_fee_changes, restrict
from payledger.plans.incremental import (
    BOOKMARK_SCHEMA,
    DEFAULT_MARK,
    init_bookmarks,
    keep_rejects,
    read_bookmarks,
    warehouse_over,
    write_merged_fees,
    write_merged_payments,
)
from payledger.schema import FEES_BOOKMARK, PAYMENT_BOOKMARK, STG_FEES, STG_PAYMENT, TableSpec
from payledger.session import ensure_checkpoint_dir
from payledger.sources.store import Warehouse
from payledger.sources.tables import stream_files


def change_stream(wh: Warehouse, folder: str, spec: TableSpec, file_glob: str | None = None) -> DataFrame:
    """A file stream of change rows with the declared schema (files, or folders of files, matching ``file_glob`` in ``folder``)."""
    return stream_files(wh.spark, folder, spec, file_glob)


def not_overtaken(wh: Warehouse, changes: DataFrame, keys: list[str], table: str) -> DataFrame:
    """Changes without those older than a change of the same key that an earlier batch applied."""
    if not wh.exists(table):
        return changes
    applied = restrict(wh.read(table), changes, keys).groupBy(*keys).agg(F.max("last_updated").alias("_applied"))
    joined = changes.join(applied, keys, "left")
    return joined.where(F.col("_applied").isNull() | (F.col("last_updated") >= F.col("_applied"))).select(*changes.columns)


def _advance(wh: Warehouse, process: str, batch: DataFrame) -> None:
    marks = read_bookmarks(wh)
    latest = batch.agg(F.max("last_updated")).first()[0]
    stored = marks.get(process)
    if latest is not None and (stored is None or latest > stored):
        marks[process] = latest
        wh.write(wh.spark.createDataFrame(sorted(marks.items()), BOOKMARK_SCHEMA), "etl_watermark")


def _run(stream: DataFrame, apply, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_payment_changes(
    wh: Warehouse, folder: str, checkpoint: str, file_glob: str | None = None, start_mark: dt.datetime | None = DEFAULT_MARK
) -> DataFrame:
    """Apply the payment change stream to ``fact_payment`` in ``wh``; returns the drained fact."""
    ensure_checkpoint_dir(wh.spark)
    init_bookmarks(wh, start_mark)
    keys = ["payment_reference"]

    def apply(batch: DataFrame, epoch_id: int) -> None:
        latest = newest(fresh(batch, start_mark), keys)
        changes = not_overtaken(wh, latest, keys, "applied_payment_changes").checkpoint(eager=True)
        if changes.isEmpty():
            return
        require_unique(changes, keys, "stg_payment")
        write_merged_payments(wh, changes)
        wh.append(changes.select(*keys, "last_updated"), "applied_payment_changes")
        _advance(wh, PAYMENT_BOOKMARK, changes)

    _run(change_stream(wh, folder, STG_PAYMENT, file_glob), apply, checkpoint)
    return wh.read("fact_payment")


def stream_fee_changes(
    wh: Warehouse, folder: str, checkpoint: str, file_glob: str | None = None, start_mark: dt.datetime | None = DEFAULT_MARK
) -> DataFrame:
    """Apply the fee change stream to ``fact_fees`` against the payments in ``wh``; rejects are kept."""
    ensure_checkpoint_dir(wh.spark)
    init_bookmarks(wh, start_mark)
    keys = ["payment_reference", "fee_type"]

    def apply(batch: DataFrame, epoch_id: int) -> None:
        latest = newest(fresh(batch, start_mark), keys)
        changes = not_overtaken(wh, latest, keys, "applied_fee_changes").checkpoint(eager=True)
        if changes.isEmpty():
            return
        require_unique(changes, keys, "stg_fees")
        resolved, rejected = resolve_fee_changes(changes, wh.read("fact_payment"))
        resolved = resolved.checkpoint(eager=True)
        write_merged_fees(wh, resolved)
        keep_rejects(wh, rejected)
        wh.append(changes.select(*keys, "last_updated"), "applied_fee_changes")
        _advance(wh, FEES_BOOKMARK, changes)

    _run(change_stream(wh, folder, STG_FEES, file_glob), apply, checkpoint)
    return wh.read("fact_fees")


def run_stream_payment_changes(spark, base: str) -> DataFrame:
    wh = warehouse_over(spark, base, "stream_payment_changes", tables=("fact_payment",))
    return stream_payment_changes(wh, base, f"{wh.root}/_stream_payments", "stg_payment.parquet")


def run_stream_fee_changes(spark, base: str) -> DataFrame:
    wh = warehouse_over(spark, base, "stream_fee_changes")
    stream_payment_changes(wh, base, f"{wh.root}/_stream_payments", "stg_payment.parquet")
    return stream_fee_changes(wh, base, f"{wh.root}/_stream_fees", "stg_fees.parquet")


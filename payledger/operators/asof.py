"""As-of lookup: attach to each event the latest snapshot on or before its day.

Spark has no as-of join.  Joining events to snapshots on the key alone and
keeping the latest earlier one would pair every event with every snapshot of
its key.  Instead each snapshot is turned into the half-open day interval it
stands for, ``[its day, next snapshot day)``, using a window over the
snapshots of one key (bounded by the number of snapshot days).  Intervals are
then cut into fixed day buckets, and events join intervals on
``(key, bucket)`` with the interval condition: an equi-join whose build side
per key holds at most a bucket's worth of intervals, and where each event
matches exactly one interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_DAYS = 32


def intervals(snapshots: DataFrame, key: str, day: str, horizon_day: int) -> DataFrame:
    """Snapshots with ``_from``/``_to`` day numbers and the buckets they cover.

    ``snapshots`` must hold one row per (key, day) with ``day`` a day number.
    The last interval of a key is open-ended and covers buckets up to
    ``horizon_day``.
    """
    nxt = F.lead(day).over(Window.partitionBy(key).orderBy(day))
    with_to = snapshots.withColumn("_from", F.col(day)).withColumn("_to", nxt)
    last_day = F.coalesce(F.col("_to") - 1, F.greatest(F.lit(horizon_day), F.col("_from")))
    return with_to.withColumn(
        "_bucket",
        F.explode(F.sequence(F.floor(F.col("_from") / BUCKET_DAYS), F.floor(last_day / BUCKET_DAYS))),
    )


def asof_join(events: DataFrame, snapshots: DataFrame, key: str, event_day: str, snapshot_day: str) -> DataFrame:
    """Left-join each event to the snapshot of the same key with the latest day <= the event's day.

    ``event_day`` and ``snapshot_day`` are day numbers; snapshots must be one
    row per (key, day).  Events with a null day get no snapshot.
    """
    horizon = events.agg(F.max(event_day)).first()[0]
    horizon = int(horizon) if horizon is not None else 0
    iv = intervals(snapshots.withColumnRenamed(snapshot_day, "_sday"), key, "_sday", horizon).alias("_s")
    ev = events.withColumn("_bucket", F.floor(F.col(event_day) / BUCKET_DAYS)).alias("_e")
    cond = (
        (F.col(f"_e.{key}") == F.col(f"_s.{key}"))
        & (F.col("_e._bucket") == F.col("_s._bucket"))
        & (F.col(f"_e.{event_day}") >= F.col("_s._from"))
        & ((F.col(f"_e.{event_day}") < F.col("_s._to")) | F.col("_s._to").isNull())
    )
    snap_cols = [c for c in iv.columns if c not in (key, "_bucket", "_from", "_to")]
    return ev.join(iv, cond, "left").select(
        *[F.col(f"_e.{c}") for c in events.columns], *[F.col(f"_s.{c}") for c in snap_cols]
    )

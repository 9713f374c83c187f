"""Surrogate keys without a single-partition window.

``row_number() OVER (ORDER BY key)`` without a partition moves every row into
one task.  Instead rows are range-partitioned on the ordering key, sorted
inside each partition and materialised (so partition contents cannot change
between the two passes below); each partition then counts its rows, a
running total over the per-partition counts (one row per partition, a table
bounded by the partition count) gives each partition its offset, and every row
gets ``start + offset + position in partition``.  The result equals
``start + row_number() OVER (ORDER BY key)`` for any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payledger.session import ensure_checkpoint_dir


def assign_sequential_ids(
    df: DataFrame,
    order_by: list[str],
    id_col: str,
    start_after,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col = start_after + rank`` where rank is 1, 2, ... in ``order_by`` order.

    ``order_by`` must be unique across rows (ties would get arbitrary order).
    ``start_after`` is an int or a one-value Column expression evaluated per row.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    # One row per partition: the running total runs over at most ``n`` rows.
    offsets = per_part.select(
        "_part",
        "_first",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    start = start_after if not isinstance(start_after, int) else F.lit(start_after)
    return ranged.join(F.broadcast(offsets), "_part").select(
        *[c for c in df.columns],
        (start.cast("bigint") + F.col("_before") + (F.col("_pos") - F.col("_first")) + 1).cast("bigint").alias(id_col),
    )

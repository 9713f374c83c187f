"""Exact duplicates by sorting content.

Texts are compared after removing ASCII white space.  Sampled splitters cut the
sorted order of all texts into ranges, each range is sorted externally by Spark,
and every text is compared in full with its neighbour.  The row to keep is part of
the sort order, so it comes first in its group.  A group may be larger than a
range: splitters can fall inside it, and the parts at the edges of neighbouring
ranges are put together afterwards from one row per part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger.llm.text import read_table, written

#: Characters of the normalised text on which ranges are cut; the digest orders texts that agree in them.
HEAD = 32
WHITE_SPACE = " \t\n\x0b\f\r"
FOUND = "shard int, doc_id long, digest binary, keep_id long, group_size long, first boolean, edge boolean"


def sorted_texts(documents: DataFrame, prefer: tuple[str, ...]) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    plain = documents.select(*prefer, F.translate(text, WHITE_SPACE, "").alias("plain"), F.length(text).alias("length"))
    keyed = plain.select(
        F.substring("plain", 1, HEAD).alias("head"), F.unhex(F.sha2(F.col("plain").cast("binary"), 256)).alias("digest"), "length", *prefer, "plain"
    )
    order = ["head", "digest", F.desc("length"), *map(F.asc_nulls_last, prefer)]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order)


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of equal neighbours within one sorted range; the first and the last may go on in another."""

    def copied(column: pa.Array) -> pa.Array:  # else the column would keep its batch, texts included, in memory
        return column.take(pa.array(np.arange(len(column))))

    ids, digests, breaks, before = [], [], [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        plain = batch.column("plain")
        new = np.ones(len(plain), bool)
        new[0] = before is None or plain[0].as_py() != before
        new[1:] = pc.not_equal(plain[1:], plain[:-1]).to_numpy(zero_copy_only=False)
        before = plain[-1].as_py()
        ids.append(copied(batch.column("doc_id")))
        digests.append(copied(batch.column("digest")))
        breaks.append(new)
    if not ids:
        return
    first, doc_ids = np.concatenate(breaks), pa.concat_arrays(ids)
    starts = np.flatnonzero(first)
    sizes = np.diff(np.append(starts, len(first)))
    edge = np.zeros(len(starts), bool)
    edge[[0, -1]] = True
    shard = np.full(len(first), TaskContext.get().partitionId(), np.int32)
    keep, size, edge = doc_ids.take(pa.array(np.repeat(starts, sizes))), np.repeat(sizes, sizes), np.repeat(edge, sizes)
    columns = [pa.array(shard), doc_ids, pa.concat_arrays(digests), keep, pa.array(size), pa.array(first), pa.array(edge)]
    yield from pa.Table.from_arrays(columns, [c.split()[0] for c in FOUND.split(", ")]).to_batches(max_chunksize=100_000)


def exact_duplicates(documents: DataFrame, prefer: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per document: the row of its group that stays, the group's size and the SHA-256 of its text.

    Of texts equal but for ASCII white space, the longest original stays, then the
    smallest ``doc_id``.  Null counts as an empty text.  A null id gives way to any
    other id; ``kept`` marks one row of each group even where ids repeat.  ``prefer`` names
    the columns, ``doc_id`` among them, whose smallest values decide between equally long texts.
    """
    found = written(sorted_texts(documents, prefer).mapInArrow(compare_neighbours, FOUND), "exact_dedup")
    parts = found.where("edge and first").groupBy("digest")  # at most two rows for each sorted range
    whole = parts.agg(F.min("shard").alias("from"), F.min_by("keep_id", "shard").alias("keep"), F.sum("group_size").alias("size"))
    joined = found.join(F.broadcast(whole), "digest", "left")
    across = F.col("from").isNotNull()
    return joined.select(
        "doc_id",
        F.when(across, F.col("keep")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", "group_size").alias("group_size"),
        (F.col("first") & (~across | (F.col("from") == F.col("shard")))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_white_space(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"[\t-\r ]+", "")


def distinct_documents(documents: DataFrame) -> DataFrame:
    """The rows that stay of ``documents``, with all their columns, by the rules of ``exact_duplicates``.

    Rows travel once, through the sort that brings equal texts together.  Every row counts for itself, even if
    ids are null or repeated.  An empty table stays empty.
    """
    text = F.coalesce("text", F.lit(""))
    plain = F.translate(text, WHITE_SPACE, "")
    digest = F.unhex(F.sha2(plain.cast("binary"), 256))
    keyed = documents.select(F.substring(plain, 1, HEAD).alias("head"), digest.alias("digest"), F.length(text).alias("length"), F.col("doc_id").alias("id"), F.struct("*").alias("row"))
    order = ["head", "digest", F.desc("length"), F.asc_nulls_last("id")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, place, last, last_text = TaskContext.get().partitionId(), 0, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            digests = pa.concat_arrays([pa.array([last], pa.binary()), batch.column("digest")])
            new = pc.fill_null(pc.not_equal(digests[1:], digests[:-1]), True).to_numpy(zero_copy_only=False).copy()
            texts = pa.concat_arrays([pa.array([last_text], pa.string()), batch.column("row").field("text")])
            alike = np.flatnonzero(~new)  # compared in full, as digests might agree by chance
            pairs = [without_white_space(pc.fill_null(texts.take(pa.array(alike + k)), "")) for k in range(2)]
            new[alike] = pc.not_equal(*pairs).to_numpy(zero_copy_only=False)
            last, last_text = digests[-1].as_py(), texts[-1].as_py()
            kept = batch.filter(pa.array(new))
            places = pa.array(np.arange(place, place + kept.num_rows))
            place += kept.num_rows
            yield pa.record_batch([pa.repeat(pa.scalar(shard, pa.int32()), kept.num_rows), places, kept.column("digest"), kept.column("row")], ["shard", "place", "digest", "row"])

    kind = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("place", T.LongType()), keyed.schema["digest"], keyed.schema["row"]])
    found = written(keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, kind), "exact_dedup")
    ends = found.groupBy("shard").agg(F.min_by("digest", "place").alias("first"), F.max_by("digest", "place").alias("last"))
    before = F.lag("last").over(Window.orderBy("shard"))  # one row for each sorted range
    goes_on = ends.select("shard", F.lit(0).cast("long").alias("place"), (F.col("first") == before).alias("again")).where("again")
    return found.join(F.broadcast(goes_on), ["shard", "place"], "left_anti").select("row.*")


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return exact_duplicates(read_table(spark, folder, "documents"))

"""Turn raw documents into token ids for training a language model.

Each stage takes the documents that the stage before it returned.  All but the last return
the columns of ``documents``; the last returns the tokens.  Every row is a document
of its own, even if its ``doc_id`` is null or occurs again.  Null and empty texts, empty tables and extra
columns of any name are fine for every stage.

The result of a stage must be written before the next stage is called, which
deletes the files that the stage before worked with.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payledger.llm import bpe, exact_dedup, jaccard, mixing, quality
from payledger.llm.encoding import tokenizer_file
from payledger.llm.text import delete_written, noting, read_table, written

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Folders behind the result of the last stage.
LEFT: list[str] = []


def tidy(stage: Stage) -> Stage:
    """Delete what the stage before has left, and remember what this one leaves."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        delete_written(spark, LEFT)
        with noting(LEFT):
            return stage(spark, docs, folder)

    return run


def with_row_key(documents: DataFrame) -> DataFrame:
    """``row`` (all columns) and ``row_key``, a number of its own for each row, the same whenever the row is read.

    Rows of files are numbered by their place, so texts aren't copied; other documents are written once.
    """
    try:
        placed = documents.select(F.struct("*").alias("row"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    except AnalysisException:
        return written(documents.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_key")), "pipeline")
    files = placed.groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.orderBy("file")) - F.col("rows")  # one row for each file
    starts = written(files.select("file", before.alias("before")), "pipeline")
    return placed.join(F.broadcast(starts), "file").select("row", (F.col("before") + F.col("at")).alias("row_key"))


@tidy
def drop_bad_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose lines are mostly good; without labels to learn from, keep all."""
    return quality.good_documents(docs, quality.train_on_the_rest(spark, docs, folder))


@tidy
def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of texts equal but for white space, keep the longest, then the one with the smallest id."""
    return exact_dedup.distinct_documents(docs)


@tidy
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by similar sets of five-word shingles, one with the smallest id stays; null gives way to any id."""
    keyed = with_row_key(docs)
    texts = keyed.select(F.col("row_key").alias("doc_id"), F.col("row.doc_id").alias("own_id"), F.col("row.text").alias("text"))
    found = written(jaccard.similar_documents(texts).join(texts.select("doc_id", "own_id"), "doc_id"), "pipeline")
    smallest = F.min_by("doc_id", F.struct(F.col("own_id").isNull(), "own_id", "doc_id"))
    stay = found.groupBy("component_id").agg(smallest.alias("doc_id"))
    gone = found.join(stay, "doc_id", "left_anti").select(F.col("doc_id").alias("row_key"))
    # Merged at every size: the rows to drop grow with the documents, so they are never broadcast.
    return keyed.join(gone.hint("merge"), "row_key", "left_anti").select("row.*")


@tidy
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Small sources, languages and topics may need some documents more than once to reach their share."""
    return mixing.mixture(docs)


@tidy
def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every text, and the text that they decode to."""
    return bpe.encode_and_decode(docs, tokenizer_file(None))


STAGES = [
    ("quality classifier", drop_bad_quality),
    ("exact dedup", drop_exact_duplicates),
    ("near-duplicate join", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents below ``folder``; each result is written before the next stage reads it."""
    docs, results = read_table(spark, folder, "documents"), []
    for _, stage in STAGES:
        result = stage(spark, docs, folder)
        with noting(results):
            docs = written(result, "pipeline")
        old = results[:-1]
        delete_written(spark, old)
        results = results[-1:]
    delete_written(spark, LEFT)
    return docs

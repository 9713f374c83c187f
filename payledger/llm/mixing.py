"""Mix documents to target shares of tokens by source, language and topic.

Documents fall into cells of (source, language, topic).  Iterative proportional
fitting rakes the cells' token weights: it scales them to the target share of each
source, then of each language, then of each topic, and repeats until all three hold.
A document is then sampled with a probability in proportion to its cell's raked weight
over the tokens the cell has.  Everything is a DataFrame operation; only the table
of cells, not the documents, goes through the repeated steps.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payledger.llm.text import read_table, written

MARGINS = ("source", "lang", "topic")
#: Largest relative gap to a target share at which raking ends, and the rounds before and between looks at it.
TOLERANCE = 1e-3
ROUNDS = 4


def topic_by_form() -> Column:
    """A coarse topic for corpora that bring none: tabular, factual (with figures) or narrative text."""
    text = F.coalesce("text", F.lit(""))
    return F.when(text.contains(" | "), "tabular").when(text.rlike("[0-9]"), "factual").otherwise("narrative")


def count_words() -> Column:
    """Words between white space, the measure of a document's size."""
    text = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"\s+", " "))
    return F.when(text == "", 0).otherwise(F.length(text) - F.length(F.translate(text, " ", "")) + 1).cast("long")


def with_targets(cells: DataFrame, flatten: float, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Add target shares for each margin and leave out cells of which nothing is wanted.

    Values without a share in ``targets`` divide what the others leave by their observed
    shares to the power ``flatten``.
    """
    for margin in MARGINS:
        sizes = cells.groupBy(F.col(margin).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(flatten)).alias("size"))
        if margin in targets:
            asked = targets[margin].groupBy(F.col(margin).alias("_value")).agg(F.sum("share").cast("double").alias("asked"))
            least, total = asked.agg(F.min("asked"), F.sum("asked")).first()
            if least is not None and (least < 0 or total > 1 + 1e-9):
                raise ValueError(f"target shares of {margin} must not be negative or exceed 1 together")
            sizes = sizes.join(asked, F.col("value").eqNullSafe(F.col("_value")), "left").drop("_value")
        else:
            sizes = sizes.withColumn("asked", F.lit(None).cast("double"))
        taken, rest = sizes.agg(F.sum("asked"), F.sum(F.when(F.col("asked").isNull(), F.col("size")))).first()
        left = max(0.0, 1 - (taken or 0.0)) if rest else 0.0
        share = F.coalesce("asked", F.col("size") * (left / (rest or 1.0))) / ((taken or 0.0) + left or 1.0)
        shares = sizes.select("value", share.alias(f"{margin}_share")).where(F.col(f"{margin}_share") > 1e-12)
        cells = cells.join(shares, F.col(margin).eqNullSafe(F.col("value"))).drop("value")
    return cells


def rake(cells: DataFrame, tolerance: float = TOLERANCE, looks: int = 25) -> DataFrame:
    """Add ``weight``: each cell's share of tokens, fitted to ``source_share``, ``lang_share`` and ``topic_share``.

    Where missing cells make the targets unreachable together, fitting ends after
    ``looks`` looks with the topic shares met and the others as near as they came.
    """
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(looks):
        for margin in MARGINS * ROUNDS:
            now = F.sum("weight").over(Window.partitionBy(margin))
            cells = cells.withColumn("weight", F.col("weight") * F.col(f"{margin}_share") / now)
        cells = written(cells, "mixing")
        values = F.explode(F.array(*(F.struct(F.lit(m).alias("margin"), F.col(m).alias("value"), F.col(f"{m}_share").alias("share")) for m in MARGINS)))
        sums = cells.select("weight", values.alias("of")).groupBy("of").agg(F.sum("weight").alias("weight"))
        if (sums.agg(F.max(F.abs(F.col("weight") / F.col("of.share") - 1))).first()[0] or 0) <= tolerance:
            break
    return cells


def sampling_rates(sized: DataFrame, flatten: float, keep: float, targets: Mapping[str, DataFrame] | None) -> DataFrame:
    """Per cell, its names with a leading underscore and ``_rate``: how often each of its tokens should be in the sample."""
    cells = written(sized.where("n_tokens > 0").groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")), "mixing")
    raked = rake(with_targets(cells, flatten, targets or {}))
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    return raked.select(*(F.col(m).alias(f"_{m}") for m in MARGINS), (F.col("weight") * total * keep / F.col("tokens")).alias("_rate"))


def in_cell(topic: Column) -> Column:
    """Whether a document with this topic belongs to a cell of ``sampling_rates``."""
    return F.col("source").eqNullSafe(F.col("_source")) & F.col("lang").eqNullSafe(F.col("_lang")) & topic.eqNullSafe(F.col("_topic"))


def draw(seed: int, *of: str | Column) -> Column:
    """A number from 0 up to 1 that depends on ``seed`` and the given columns only."""
    return F.pmod(F.xxhash64(F.lit(seed), *of), F.lit(1 << 40)) / F.lit(1 << 40)


def mixed(
    documents: DataFrame, topic: Column | None = None, flatten: float = 0.5, keep: float = 0.5, seed: int = 0, targets: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Per document: its cell, ``n_tokens``, ``probability`` of being sampled, ``weight`` and ``sampled``.

    ``targets`` may hold a table for each of source, lang and topic, with a column of that name
    and ``share``, the part of all sampled tokens that a value should get.  The other values
    divide the rest: ``flatten`` 1 keeps their observed shares and 0 asks for equal ones.  ``keep`` is the
    share of all tokens to sample.  A cell that is asked for more than it has is taken
    whole; ``weight`` says how often each of its tokens should count to meet the targets.
    Null sources, languages and topics are values of their own; documents without words
    have probability 0.  The draw depends on ``doc_id`` and ``seed`` only, so rows with the same id
    are drawn together.
    """
    topic = topic_by_form() if topic is None else topic
    sized = written(documents.select("doc_id", "source", "lang", topic.alias("topic"), count_words().alias("n_tokens")), "mixing")
    rate = F.when(F.col("n_tokens") > 0, F.coalesce("_rate", F.lit(0.0))).otherwise(0.0)
    return sized.join(sampling_rates(sized, flatten, keep, targets), in_cell(F.col("topic")), "left").select(
        "doc_id", *MARGINS, "n_tokens", F.least(rate, F.lit(1.0)).alias("probability"), F.greatest(rate, F.lit(1.0)).alias("weight"), (draw(seed, "doc_id") < rate).alias("sampled")
    )


def mixture(
    documents: DataFrame, topic: Column | None = None, flatten: float = 0.5, keep: float = 0.5, seed: int = 0, targets: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """The sample itself: rows of ``documents``, with all their columns, whose tokens have the target shares.

    The options are those of ``mixed``.  Rows of a cell that is asked for more than it has
    are repeated: at a rate of 2.3 each comes twice, and three in ten come once more.
    Rows are drawn by id and text, so the sample does not depend on how they are stored;
    rows without an id are drawn by their place.
    """
    topic = topic_by_form() if topic is None else topic
    sized = documents.select("source", "lang", topic.alias("topic"), count_words().alias("n_tokens"))
    place = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    drawn = draw(seed, "doc_id", "text", place).alias("drawn")
    rows = documents.where(F.col("text").rlike(r"\S")).select(F.struct("*").alias("row"), "source", "lang", topic.alias("topic"), drawn)
    rated = rows.join(sampling_rates(sized, flatten, keep, targets), in_cell(F.col("topic")))
    copies = F.array_repeat(F.lit(0), F.ceil(F.col("_rate") - F.col("drawn")).cast("int"))
    return rated.select("row", F.explode(copies)).select("row.*")


def run_source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    return mixed(read_table(spark, folder, "documents"))

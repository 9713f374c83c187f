"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  A line's features and those of its two neighbours give
its own score, and a transition score ties neighbouring labels together.  Forward and
backward sums give each line's probability of being good; weighted by line length,
these average into the quality of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm.text import SMALL_SLICE, read_table, slices, split_words

#: Characters whose share of a line is a feature.
CHARACTER_GROUPS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "!?", ".,;:", "|", "#$%&*+=<>^~\\/_{}[]@", "()'\"-", " \t")
N_FEATURES = len(CHARACTER_GROUPS) + 6
#: Labelled documents that training looks at; longer ones are cut into runs of so many lines, of which it takes so many.
TRAINING_DOCUMENTS = 4000
TRAINING_LINES = 400
TRAINING_RUNS = 6000
#: Documents scored lower are rejected.
GOOD = 0.7


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line, its length in bytes, and the first line of each text (with the end last)."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines = lists.flatten()
    size = pc.binary_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.concatenate(([0], np.cumsum(size)))
    data = lines.buffers()[2]
    letters = np.frombuffer(data, np.uint8)[: ends[-1]] if data is not None else np.empty(0, np.uint8)
    out = np.zeros((len(lines), N_FEATURES), np.float32)
    some = np.maximum(size, 1)
    for column, group in enumerate(CHARACTER_GROUPS):
        table = np.zeros(256, np.uint8)
        table[list(group.encode())] = 1
        out[:, column] = np.diff(np.concatenate(([0], np.cumsum(table[letters], dtype=np.int64)))[ends]) / some
    _, codes, firsts = split_words(lines)
    words = np.diff(firsts)
    line = np.repeat(np.arange(len(lines)), words)
    again = np.zeros(len(codes) + 1, np.int64)
    again[2:] = np.cumsum((codes[1:] == codes[:-1]) & (line[1:] == line[:-1]))
    distinct = np.bincount(np.unique(line * (int(codes.max(initial=0)) + 1) + codes) // (int(codes.max(initial=0)) + 1), minlength=len(lines))
    column = len(CHARACTER_GROUPS)
    out[:, column] = np.diff(again[firsts]) / np.maximum(words, 1)
    out[:, column + 1] = (1 - distinct / np.maximum(words, 1)) * (words > 0) * np.minimum(1, 30 / np.maximum(words, 1))
    out = np.sqrt(np.maximum(out, 0))
    out[:, column + 2] = np.log1p(size) / 8
    out[:, column + 3] = np.minimum(some / np.maximum(words, 1) / 20, 3)
    out[:, column + 4] = words == 0
    out[:, column + 5] = 1
    return out, size, lists.offsets.to_numpy().astype(np.int64)


def with_neighbours(features: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after it in the same text."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    filled = np.diff(firsts) > 0
    before[firsts[:-1][filled]] = 0
    after[firsts[1:][filled] - 1] = 0
    return np.hstack((features, before, after))


@dataclass
class LineModel:
    """Weights of a line being good, and scores of the label pairs (bad, good) x (bad, good)."""

    weights: np.ndarray
    pairs: np.ndarray

    def marginals(self, features: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and the expected number of each label pair."""
        scores = np.zeros((len(features), 2))
        scores[:, 1] = features @ self.weights
        sizes = np.diff(firsts)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = firsts[:-1][order], sizes[order]
        active = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0) + 1), side="right")  # texts with so many lines
        forward, backward, step = scores.copy(), np.zeros_like(scores), self.pairs[None]
        for t, n in enumerate(active[1:], 1):
            at = starts[:n] + t
            forward[at] += np.logaddexp(forward[at - 1][:, :1] + step[:, 0], forward[at - 1][:, 1:] + step[:, 1])
        expected = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            at = starts[: active[t]] + t
            ahead = scores[at] + backward[at]
            both = forward[at - 1][:, :, None] + step + ahead[:, None, :]
            backward[at - 1] = np.logaddexp(step[:, :, 0] + ahead[:, :1], step[:, :, 1] + ahead[:, 1:])
            expected += np.exp(both - np.logaddexp.reduce(both, axis=(1, 2), keepdims=True)).sum(0)
        total = forward + backward
        return 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -50, 50))), expected

    def quality(self, texts: pa.Array) -> np.ndarray:
        """Mean probability over the lines of each text, weighted by length; an empty text counts as one empty line."""
        features, size, firsts = line_features(texts)
        good, _ = self.marginals(with_neighbours(features, firsts), firsts)
        weight = size + 1.0
        sums = np.concatenate(([0], np.cumsum(good * weight))), np.concatenate(([0], np.cumsum(weight)))
        return np.clip(np.diff(sums[0][firsts]) / np.diff(sums[1][firsts]), 0, 1)


def fit(features: np.ndarray, firsts: np.ndarray, labels: np.ndarray, rounds: int = 3, steps: int = 150, decay: float = 1e-4) -> LineModel:
    """Maximum likelihood from labels of whole texts.

    All lines start with the label of their text.  A bad text may hold good lines, so
    after each round those that the model finds good are relabelled, but never all.
    """
    x, n_lines = with_neighbours(features, firsts), np.diff(firsts)
    of_text = np.repeat(labels, n_lines).astype(float)
    y = of_text.copy()
    inner = np.ones(len(x), bool)
    inner[firsts[:-1]] = False
    model = LineModel(np.zeros(x.shape[1]), np.zeros((2, 2)))
    size = x.shape[1]
    for round_ in range(rounds):
        mean, square = np.zeros(size + 4), np.zeros(size + 4)
        now, last = y[1:][inner[1:]].astype(int), y[:-1][inner[1:]].astype(int)
        seen = np.bincount(2 * last + now, minlength=4).reshape(2, 2)
        for step in range(1, steps + 1):
            good, expected = model.marginals(x, firsts)
            slope = np.concatenate((x.T @ (y - good), (seen - expected).ravel())) / len(x)
            slope -= decay * np.concatenate((model.weights, model.pairs.ravel()))
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            model = LineModel(model.weights + move[:size], model.pairs + move[size:].reshape(2, 2))
        if round_ < rounds - 1:
            good, _ = model.marginals(x, firsts)
            worst = np.repeat(np.minimum.reduceat(good, firsts[:-1]), n_lines)
            y = np.where(of_text == 1, 1.0, (good > 0.5) & (good > worst))
    return model


def train(documents: DataFrame, labels: DataFrame) -> LineModel:
    """Fit the model on at most ``TRAINING_DOCUMENTS`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null labels are left out, and of several for one
    document the lower counts.  Without any labelled document nothing is known to be bad, and every text scores 1.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SMALL_SLICE):
            features, _, firsts = line_features(batch.column("text"))
            runs = -(-np.diff(firsts) // TRAINING_LINES)
            text = np.repeat(np.arange(len(runs)), runs)
            part = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
            starts = np.append(firsts[text] + part * TRAINING_LINES, firsts[-1]) * N_FEATURES
            rows = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(features.ravel()))
            ids, labelled = (batch.column(c).take(pa.array(text)) for c in ("doc_id", "label"))
            yield pa.record_batch([ids, pa.array(part), labelled, rows], ["doc_id", "part", "label", "features"])

    sample = documents.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "label", "text")
    runs = sample.mapInArrow(run, "doc_id long, part long, label int, features array<float>")
    rows = runs.orderBy(F.xxhash64("doc_id", "part"), "doc_id", "part").limit(TRAINING_RUNS).toArrow().sort_by([("doc_id", "ascending"), ("part", "ascending")])
    if not rows.num_rows:
        always_good = np.zeros(3 * N_FEATURES)
        always_good[N_FEATURES - 1] = 50
        return LineModel(always_good, np.zeros((2, 2)))
    lists = rows.column("features").combine_chunks()
    firsts = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy()))) // N_FEATURES
    return fit(lists.flatten().to_numpy().reshape(-1, N_FEATURES), firsts, rows.column("label").to_numpy())


def score(documents: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text; null is an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SMALL_SLICE):
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.quality(batch.column("text")))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def good_documents(documents: DataFrame, model: LineModel, least: float = GOOD) -> DataFrame:
    """The rows, with all their columns, whose text scores at least ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SMALL_SLICE):
            yield batch.filter(pa.array(model.quality(batch.column("text")) >= least))

    return documents.mapInArrow(run, documents.schema)


def held_out() -> Column:
    """A quarter of all ids, never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on_the_rest(spark: SparkSession, documents: DataFrame, folder: str) -> LineModel:
    return train(documents, read_table(spark, folder, "labels").where(~held_out()))


def run_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model learnt from the labels that are not held out.

    Every row is scored for itself, repeated ones alike; an empty table gives an empty result.
    """
    documents = read_table(spark, folder, "documents")
    scored = score(documents, train_on_the_rest(spark, documents, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))

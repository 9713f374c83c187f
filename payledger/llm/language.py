"""Tell the language of a text from the pieces of its words.

Each language has a probability for every piece of a fixed public vocabulary.  A word can be
cut into pieces in many ways, and its probability is the sum over all of them.  The forward algorithm adds
them up from the first letter to the last, for all languages at once.  Learning goes through the letters
in both directions: each piece is credited with the share of a word's segmentations that use it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm.hashing import mixed_pair
from payledger.llm.text import read_table, slices, split_words, written

#: Stands before each word, as in the vocabulary.
BEGIN = "▁"
#: Letters scored together; a longer word is cut into stretches of so many.
STRETCH = 32
#: Factor for each letter that keeps the product of many probabilities away from 0.
LIFT = 20.0
#: Languages told apart at most, those with the most documents.
LANGUAGES = 100
#: Words cut into pieces at once, and scores of words remembered in a task.
PART = 20_000
HELD = 3_000_000
#: Uses of a piece assumed in every language before any text is seen.
SMOOTHING = 0.1
UNKNOWN = "und"


def letters_of(words: pa.Array) -> pa.Array:
    """Lower-case words without anything but letters, the mark before each; empty if there is no letter."""
    plain = pc.utf8_lower(words)
    odd = pc.invert(pc.utf8_is_alpha(plain))
    cleaned = pc.utf8_trim_whitespace(pc.replace_substring_regex(plain.filter(odd), r"[^\p{L}\p{M}]+", " "))
    marked = pc.replace_substring(pc.binary_join_element_wise("", cleaned, BEGIN), " ", BEGIN)
    marked = pc.if_else(pc.match_substring_regex(cleaned, r"\p{L}"), marked, "")
    return pc.replace_with_mask(pc.binary_join_element_wise("", plain, BEGIN), odd, marked)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), np.fromiter(map(len, texts), np.int64, len(texts))


class Vocabulary:
    """Pieces found letter by letter: a sorted list of all their beginnings tells when to stop looking."""

    def __init__(self, pieces: list[str]) -> None:
        letters, self.sizes = code_points(pieces)
        starts = np.cumsum(self.sizes) - self.sizes
        rows, state = np.arange(len(pieces)), np.zeros(len(pieces), np.uint64)
        hashes, ids = [], []
        for depth in range(int(self.sizes.max())):
            more = self.sizes[rows] > depth
            rows, state = rows[more], mixed_pair(state[more], letters[starts[rows[more]] + depth].astype(np.uint64) + np.uint64(1))
            hashes.append(state)
            ids.append(np.where(self.sizes[rows] == depth + 1, rows, -1))
        order = np.lexsort((-np.concatenate(ids), np.concatenate(hashes)))
        self.begun, first = np.unique(np.concatenate(hashes)[order], return_index=True)
        self.ids = np.concatenate(ids)[order][first]

    def step(self, state: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Read one more letter: the new states, whether a piece begins so, and the piece that ends here or -1."""
        state = mixed_pair(state, letters.astype(np.uint64) + np.uint64(1))
        at = np.minimum(np.searchsorted(self.begun, state), len(self.begun) - 1)
        found = self.begun[at] == state
        return state, found, np.where(found, self.ids[at], -1)


def read_vocabulary(path: str | None) -> Vocabulary:
    """The pieces made of letters in the sentencepiece model at ``path``, by default one in $TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))}
    return Vocabulary(sorted(p for p in pieces if p == BEGIN or p.removeprefix(BEGIN).isalpha()))


class Lattice:
    """All ways to cut some words into pieces.  Letters that no piece holds are pieces of their own, the last id."""

    def __init__(self, vocabulary: Vocabulary, words: list[str]) -> None:
        letters, sizes = code_points(words)
        parts = -(-sizes // STRETCH)
        self.word = np.repeat(np.arange(len(words)), parts)
        at = np.arange(len(self.word)) - np.repeat(np.cumsum(parts) - parts, parts)
        self.sizes = np.minimum(STRETCH, sizes[self.word] - at * STRETCH)
        ends = np.cumsum(self.sizes)
        part = np.repeat(np.arange(len(ends)), self.sizes)
        self.last, self.first = ends + np.arange(len(ends)), ends - self.sizes + np.arange(len(ends))
        alive, state, found = np.arange(len(letters)), np.zeros(len(letters), np.uint64), []
        for length in range(1, STRETCH + 1):
            inside = alive + length <= ends[part[alive]]
            alive = alive[inside]
            if not len(alive):
                break
            state, begun, ids = vocabulary.step(state[inside], letters[alive + length - 1])
            if length == 1:
                ids, begun = np.where(ids < 0, len(vocabulary.sizes), ids), begun | True
            whole = ids >= 0
            found.append((alive[whole], np.full(int(whole.sum()), length), ids[whole]))
            alive, state = alive[begun], state[begun]
        begin, length, ids = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int),) * 3
        # Steps in the order of their ends; those of one length that end at the same letter of their words go together.
        key = ((begin + length - (ends - self.sizes)[part[begin]]) * (STRETCH + 1) + length).astype(np.int16)
        order = np.argsort(key, kind="stable")
        self.begin = (begin + part[begin])[order]
        self.end, self.piece, self.of_part = self.begin + length[order], ids[order], part[begin][order]
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(key[order])) + 1, [len(key)])) if len(key) else np.zeros(1, int)
        self.groups = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]

    def forward(self, chances: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(self.last) + int(self.sizes.sum()), chances.shape[1]), chances.dtype)
        sums[self.first] = 1
        for g in self.groups:
            sums[self.end[g]] += sums[self.begin[g]] * chances[self.piece[g]]
        return sums

    def log_chances(self, chances: np.ndarray, n_words: int) -> np.ndarray:
        """Logarithm of each word's probability in each language; 0 for an empty word."""
        sums = np.log(np.maximum(self.forward(chances)[self.last], 1e-300)) - self.sizes[:, None] * np.log(LIFT)
        return np.column_stack([np.bincount(self.word, column, n_words) for column in sums.T])

    def shares(self, chances: np.ndarray) -> np.ndarray:
        """For each step, the share of its word's segmentations that take it, weighted by their probability."""
        ahead = self.forward(chances)
        behind = np.zeros_like(ahead)
        behind[self.last] = 1
        for g in reversed(self.groups):
            behind[self.begin[g]] += behind[self.end[g]] * chances[self.piece[g]]
        through = ahead[self.begin] * chances[self.piece] * behind[self.end]
        return (through / ahead[self.last[self.of_part]])[:, 0]


@dataclass
class LanguageModel:
    """The languages, how common each is (logarithm), and the lifted probability of each piece in each."""

    vocabulary: Vocabulary
    languages: list[str]
    common: np.ndarray
    chances: np.ndarray


class Scorer:
    """Scores texts and remembers their words, as most come again."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.known = np.zeros((0, len(self.model.languages) + 1))

    def of_words(self, words: pa.Array) -> np.ndarray:
        """The logarithm of each word's probability in each language, and whether it has a letter."""
        if self.known.size > HELD:
            self.forget()
        names = words.to_pylist()
        places = np.fromiter((self.places.get(x, -1) for x in names), np.int64, len(names))
        fresh = np.flatnonzero(places < 0)
        found = [self.known]
        for i in range(0, len(fresh), PART):
            part = letters_of(words.take(pa.array(fresh[i : i + PART]))).to_pylist()
            scores = Lattice(self.model.vocabulary, part).log_chances(self.model.chances, len(part))
            found.append(np.column_stack((scores, np.fromiter(map(bool, part), bool, len(part)))))
        places[fresh] = len(self.known) + np.arange(len(fresh))
        self.places.update((names[i], place) for i, place in zip(fresh.tolist(), places[fresh].tolist()))
        self.known = np.concatenate(found)
        return self.known[places]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        if not self.model.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        distinct, codes, firsts = split_words(texts)
        text = np.repeat(np.arange(len(texts)), np.diff(firsts))
        sums = np.column_stack([np.bincount(text, column[codes], len(texts)) for column in self.of_words(distinct).T])
        lettered, sums = sums[:, -1] > 0, sums[:, :-1] + self.model.common
        chance = np.exp(sums - sums.max(1, keepdims=True))
        names = [self.model.languages[i] if known else UNKNOWN for i, known in zip(chance.argmax(1).tolist(), lettered.tolist())]
        return names, np.where(lettered, 1 / chance.sum(1), 0.0)


def count_words(documents: DataFrame) -> DataFrame:
    """``lang``, ``word`` (letters only, as in the vocabulary) and ``n``; the empty word counts the documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for lang in batch.column("lang").unique():
                texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
                distinct, codes, _ = split_words(texts)
                words = letters_of(distinct)
                some = pc.not_equal(words, "")
                words = pa.concat_arrays([words.filter(some), pa.array([""])])
                counts = pa.array(np.append(np.bincount(codes, minlength=len(distinct))[some.to_numpy(zero_copy_only=False)], len(texts)))
                yield pa.record_batch([pa.repeat(lang, len(words)), words, counts], ["lang", "word", "n"])

    return documents.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def count_pieces(words: DataFrame, vocabulary: Vocabulary, lifted: np.ndarray) -> DataFrame:
    """``lang``, ``piece`` and ``n``: how often each piece is used, in thousandths, if all pieces are equally likely."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lattice = Lattice(vocabulary, batch.column("word").to_pylist())
            word = lattice.word[lattice.of_part]
            uses = lattice.shares(lifted / len(vocabulary.sizes)) * batch.column("n").to_numpy()[word]
            langs = batch.column("lang").dictionary_encode()
            cells = langs.indices.to_numpy()[word].astype(np.int64) * len(lifted) + lattice.piece
            sums = (np.bincount(cells, uses) * 1000).round().astype(np.int64)  # whole numbers add up alike in any order
            some = np.flatnonzero(sums)
            columns = [langs.dictionary.take(pa.array(some // len(lifted))), pa.array(some % len(lifted)), pa.array(sums[some])]
            yield pa.record_batch(columns, ["lang", "piece", "n"])

    return words.mapInArrow(run, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))


def learn(documents: DataFrame, path: str | None = None) -> LanguageModel:
    """Learn from all ``documents``, which have ``lang`` and ``text``; rows without either are left out.

    Only the sums for each language and piece reach the driver, for at most ``LANGUAGES`` languages.
    """
    vocabulary = read_vocabulary(path)
    lifted = LIFT ** np.append(vocabulary.sizes, 1).astype(float)[:, None]
    words = written(count_words(documents.where("lang is not null and text is not null").select("lang", "text")), "language")
    texts = words.where("word = ''").select("lang", F.col("n").alias("texts")).orderBy(F.desc("texts"), "lang").limit(LANGUAGES).toArrow().sort_by("lang")
    languages = texts.column("lang").to_pylist()
    rows = count_pieces(words.where(F.col("lang").isin(languages) & (F.col("word") != "")), vocabulary, lifted).toArrow()
    uses = np.full((len(lifted), len(languages)), SMOOTHING)
    uses[rows.column("piece").to_numpy(), np.searchsorted(np.array(languages), rows.column("lang").to_numpy().astype(str))] += rows.column("n").to_numpy() / 1000
    common = np.log(texts.column("texts").to_numpy() / max(1, pc.sum(texts.column("texts")).as_py() or 0))
    return LanguageModel(vocabulary, languages, common, uses / uses.sum(0) * lifted)


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the probability of that language among those learnt.

    Reads whole texts and nothing else.  A text without letters, null included, is ``und`` with score 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in slices(batches):
            names, scores = scorer.predict(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out() -> Column:
    """A fifth of all ids, never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents with a model learnt from those that are not held out."""
    documents = read_table(spark, folder, "documents")
    found = predict(documents, learn(documents.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

"""Token counts of whole texts under a unigram model, shared between words by a trie.

The best segmentation of a word is found by a forward pass: the score of a prefix is
the best score of a shorter prefix plus the score of the piece between them.  Words
with the same beginning share those scores, so each trie node is scored once, when
the first word through it is inserted, and keeps the number of pieces on the best
path to it.  A word's count is then read at its terminal node.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from payledger.llm.text import read_table, slices, split_words

#: Written before each word, as the vocabulary does.
WORD_START = "▁"


def piece_scores(path: str | None = None) -> dict[str, float]:
    """Log-probability of each piece of the vocabulary at ``path`` (by default piece_bpe_32k.model in $TOKENIZER_DIR).

    A unigram model brings its own.  A vocabulary made by merging pairs gives the pieces' ranks only, as whole
    numbers; there Zipf's law turns the rank into a probability.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    if not all(model.get_score(i).is_integer() for i in pieces):
        return {model.id_to_piece(i): model.get_score(i) for i in pieces}
    pieces.sort(key=model.get_score, reverse=True)
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {model.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(pieces, 1)}


class CountingTrie:
    """Numbers of tokens of words; emptied whenever it has more than ``limit`` nodes."""

    def __init__(self, scores: dict[str, float], limit: int = 2_000_000) -> None:
        self.scores, self.limit = scores, limit
        self.longest = max(map(len, scores))
        self.missing = min(scores.values()) - 10  # for each byte of a character that no piece covers
        self.forget()

    def forget(self) -> None:
        self.children: dict[tuple[int, str], int] = {}
        self.best, self.tokens = [0.0], [0]

    def count(self, word: str) -> int:
        text, node, path = WORD_START + word, 0, [0]
        children, best, tokens, scores = self.children, self.best, self.tokens, self.scores
        for end, letter in enumerate(text, 1):
            child = children.get((node, letter))
            if child is None:
                size = len(letter.encode("utf-8", "surrogatepass"))
                top, n = best[node] + size * self.missing, tokens[node] + size
                for start in range(max(0, end - self.longest), end):
                    score = scores.get(text[start:end])
                    if score is not None and best[path[start]] + score > top:
                        top, n = best[path[start]] + score, tokens[path[start]] + 1
                child = children[node, letter] = len(best)
                best.append(top)
                tokens.append(n)
            path.append(node := child)
        return tokens[node]

    def counts(self, words: list[str]) -> np.ndarray:
        if len(self.best) > self.limit:
            self.forget()
        return np.fromiter(map(self.count, words), np.int64, len(words))


def token_counts(documents: DataFrame, scores: dict[str, float]) -> DataFrame:
    """Per document: ``n_words`` between ASCII white space and ``n_tokens`` over all of them.

    A null or blank text has neither; repeated and null ids give one row each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = CountingTrie(scores)
        for batch in slices(batches):
            words, codes, firsts = split_words(batch.column("text"))
            sums = np.concatenate(([0], np.cumsum(trie.counts(words.to_pylist())[codes]))).astype(np.int64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(firsts)), pa.array(np.diff(sums[firsts]))], ["doc_id", "n_words", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def run_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Count the tokens of all documents under the vocabulary file ``vocabulary``."""
    return token_counts(read_table(spark, folder, "documents"), piece_scores(vocabulary))

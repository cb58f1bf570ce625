"""Count a unigram tokenizer's tokens without building them.

An Aho-Corasick automaton lists every vocabulary piece that ends at a
character; a Viterbi pass carries only the best score and its number of
pieces.  No piece crosses the start of a word, so each distinct word needs
one pass per task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seoframe.llm.tokens import tokenizer_path
from seoframe.llm.wordarrays import text_pieces
from seoframe.session import ensure_python_workers

SPACE = "▁"  # stands for a space within pieces
_UNKNOWN_PENALTY = 10.0
_REMEMBERED_WORDS = 300_000


class Vocabulary(NamedTuple):
    scores: dict[str, float]
    byte_fallback: bool  # an unknown character costs one token per UTF-8 byte instead of one


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces and scores of a sentencepiece model file, without control and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return Vocabulary({model.id_to_piece(i): model.get_score(i) for i in plain}, any(map(model.is_byte, ids)))


class PieceCounter(dict):
    """Number of pieces of each word's best segmentation, computed when first asked for.

    The segmentation has the greatest sum of scores.  Of equal sums the one
    whose last piece starts first wins, at every character, as in the
    tokenizers themselves.  A character without a piece of its own scores
    less than any piece.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece in vocabulary.scores if len(piece) == 1}
        self.unknown = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self.byte_fallback = vocabulary.byte_fallback
        # line ends and tabs stand alone when no piece has them; so do words, when no piece goes on into the next
        alone = "".join(c for c in "\n\r\t" if not any(c in piece for piece in vocabulary.scores))
        inside = any(SPACE in piece.lstrip(SPACE) for piece in vocabulary.scores)
        words = f"(?:{SPACE}*[^{SPACE}{alone}]+|{SPACE}+)" if not inside else f"[^{alone}]+"
        self.words = re.compile(f"{words}|[{alone}]" if alone else words)

    def __missing__(self, word: str) -> int:
        best, count, at = [0.0] + [float("-inf")] * len(word), [0] * (len(word) + 1), 0
        for last, (size, score) in self.automaton.iter(word):
            if at < last:
                self._unknown(word, best, count, at, last)
                at = last
            total = best[last + 1 - size] + score
            if total > best[last + 1]:
                best[last + 1], count[last + 1] = total, count[last + 1 - size] + 1
        self._unknown(word, best, count, at, len(word))
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        self[word] = count[-1]
        return count[-1]

    def _unknown(self, word: str, best: list[float], count: list[int], start: int, stop: int) -> None:
        """Completes the characters from ``start`` to ``stop`` that have no piece of their own."""
        for i in range(start, stop):
            if word[i] not in self.single and best[i] + self.unknown > best[i + 1]:
                best[i + 1] = best[i] + self.unknown
                count[i + 1] = count[i] + (len(word[i].encode()) if self.byte_fallback else 1)

    def tokens(self, text: str) -> int:
        """Tokens of a text, which gets a space in front; an empty text has none."""
        return sum(map(self.__getitem__, self.words.findall(SPACE + text.replace(" ", SPACE)))) if text else 0


def token_counts(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_chars, n_tokens; null texts count as empty."""

    ensure_python_workers(docs.sparkSession)
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary)
        for piece in text_pieces(batches):
            found = [counter.tokens(text) for text in piece.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("n_chars"), pa.array(found, pa.int64())],
                ["doc_id", "n_chars", "n_tokens"])

    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    texts = docs.select(docs[id_col].alias("doc_id"), F.length(text).cast("long").alias("n_chars"), text.alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(count, f"doc_id {id_type}, n_chars long, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, to plan sampling and training budgets."""
    return token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        read_vocabulary(tokenizer_path("piece_bpe_32k.model")))

"""Spelling variants: words that differ by one letter, and the common form behind each rare one.

A word with an end mark can be rotated so that any letter stands last.  Without
that last letter, all words that differ only in it begin alike; a word that
lacks the letter is exactly that beginning.  So one sort of all rotations puts
every pair of near words into one group, without comparing words.  Members of a
group differ in one letter, so a group is never larger than the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seoframe.llm.wordarrays import fingerprints, text_bytes, text_pieces
from seoframe.session import checkpoint_dir, ensure_python_workers

_END = "$"
_TWO_BYTES = 0xC3  # the first byte in UTF-8 of the letters À to ÿ


class LetterRuns(NamedTuple):
    """Longest stretches of the letters A-Z, a-z and À-ÿ in consecutive texts."""

    data: np.ndarray  # bytes of all texts, A-Z in lower case, padded with 8 zero bytes
    begin: np.ndarray  # byte offset of each run within ``data``
    end: np.ndarray
    letters: np.ndarray  # length of each run in characters
    text_begin: np.ndarray  # byte offset of each text, and of the end


def letter_runs(texts: pa.Array) -> LetterRuns:
    data, borders = text_bytes(texts)
    wide = data == _TWO_BYTES
    inside = ((data >= ord("a")) & (data <= ord("z"))) | wide
    inside[1:] |= wide[:-1]
    first = np.zeros(len(data) + 1, bool)
    first[borders] = True
    before = np.append(False, inside[:-1]) & ~first[:-1]
    after = np.append(inside[1:], False) & ~first[1:]
    begin, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    seen = np.append(0, np.cumsum(wide))
    return LetterRuns(data, begin, end, end - begin - (seen[end] - seen[begin]), borders)


def word_counts(docs: DataFrame, text_col: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """Word and number of occurrences ``n``; words are runs of letters with A-Z in lower case."""
    ensure_python_workers(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            runs = letter_runs(piece.column("text"))
            long = runs.letters >= least_length
            begin, end = runs.begin[long], runs.end[long]
            _, at, n = np.unique(fingerprints(runs.data, begin, end), return_index=True, return_counts=True)
            data = runs.data.tobytes()
            words = [data[i:j] for i, j in zip(begin[at].tolist(), end[at].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(n)], ["word", "n"])

    texts = docs.select(docs[text_col].cast("string").alias("text"))
    return (texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


def _rotations(words: DataFrame) -> DataFrame:
    """Every rotation of each word, as ``begins`` without its last letter and as a whole.

    ``letter`` is the last letter, null for whole rotations.  ``leaves_gap`` marks
    one letter of each stretch of equal letters: leaving out any of them gives
    the same shorter word, which must count once.
    """
    def rotated(i, kept):
        return F.concat(F.substr("word", i + 1), F.lit(_END), F.substr("word", F.lit(1), kept))

    def skipped(i):
        letter = F.substr("word", i, F.lit(1))
        return F.struct(rotated(i, i - 1).alias("begins"), letter.alias("letter"),
                        ((i == 1) | (letter != F.substr("word", i - 1, F.lit(1)))).alias("leaves_gap"))

    def whole(i):
        return F.struct(rotated(i, i).alias("begins"), F.lit(None).cast("string").alias("letter"), F.lit(False).alias("leaves_gap"))

    length = F.length("word")
    both = F.concat(F.transform(F.sequence(F.lit(1), length), skipped), F.transform(F.sequence(F.lit(0), length), whole))
    return words.select("n", F.inline(both))


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near words: their number ``n_near``, and the most frequent word ``best`` (``best_n``) around it.

    That is the first of equal ones in code-point order, and the word itself
    where no near word is more frequent.
    """
    ends = F.substring_index("begins", _END, 1)
    starts = F.substring_index("begins", _END, -1)
    members = _rotations(words).select(
        "begins", "n", "letter", "leaves_gap", F.concat(starts, F.coalesce("letter", F.lit("")), ends).alias("word"))
    group = Window.partitionBy("begins")
    seen = members.select(
        "word", "letter", "leaves_gap", F.count("*").over(group).alias("size"), F.count("letter").over(group).alias("alike"),
        F.count_if("leaves_gap").over(group).alias("longer"),
        F.min(F.struct((-F.col("n")).alias("rank"), "word")).over(group).alias("first")).where("size > 1")
    near = F.when(F.col("letter").isNull(), F.col("longer")).otherwise(
        F.col("alike") - 1 + F.when(F.col("leaves_gap"), F.col("size") - F.col("alike")).otherwise(0))
    return seen.groupBy("word").agg(F.sum(near).alias("n_near"), F.min("first").alias("b")).select(
        "word", "n_near", F.col("b.word").alias("best"), (-F.col("b.rank")).alias("best_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follows ``form`` to the last word.  Each pass doubles the steps taken; every step multiplies the count."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if not reached.where("moved").head(1):
            return reached.drop("moved")
        reached = reached.drop("moved")


def spelling_groups(docs: DataFrame, text_col: str = "text", least_length: int = 7, least_count: int = 2,
                    times: int = 10) -> DataFrame:
    """One row per word: word, n, n_near, form, form_n, root.

    ``form`` is the near word of largest count (of equal ones the first in
    code-point order) if it is at least ``times`` as frequent, else null;
    ``root`` is the end of the chain of forms, or the word itself.  Null and
    empty texts hold no words, repeated rows count each time, and an empty
    table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, text_col, least_length, least_count).checkpoint()
    common = F.col("best_n") >= times * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best")).alias("form"), F.when(common, F.col("best_n")).alias("form_n")).checkpoint()
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))

"""Remove passages that repeat across documents, sentence by sentence.

The shortest runs of consecutive sentences that reach a number of words are
hashed, from each sentence on and up to each sentence; every longer run is
made of these.  A hash that occurs again anywhere in the corpus is a repeated
passage: its first occurrence stays, and sentences covered by any later one go.

Sentences of more than 50 words are cut into pieces of at most 8 words, at
places that depend only on the words close by.  So a long sentence or a text
without any marks is found as a run of pieces, also when only a part of it
repeats.  What stays: a repeat with fewer than two whole sentences, all of up to
50 words, and up to 22 words at each end of a repeat that begins or ends inside
a longer sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seoframe.llm.wordarrays import WHITE_SPACE, Words, fingerprints, mix, split_words, text_pieces
from seoframe.session import ensure_python_workers

_ENDS = b".!?\n\r"
# Sentence ends of other scripts, by their length in UTF-8.
_OTHER_ENDS = {2: "[؟۔։\u0085]", 3: "[。！？．｡।॥።፧།။។…‼⁇⁈⁉\u2028\u2029]"}
_LONGEST = 50  # words of a sentence that stays whole
_WINDOW = 8  # words that decide on a cut
_PART_WORDS = 22  # least words of a run that begins or ends inside a sentence
_BASE = 0x9E3779B97F4A7C15
_WHITE = np.isin(np.arange(256), list(WHITE_SPACE))


class Pieces(NamedTuple):
    """Sentences, the long ones in several pieces."""

    found: Words
    words: np.ndarray  # number of words before each piece, and of all
    opens: np.ndarray  # whether a sentence begins there; one more entry than there are pieces


def _word_starts(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each word in the sentences.

    Scripts without spaces get a word at every second character (Chinese,
    Japanese) or every fourth (Thai, Lao, Khmer, Burmese) on average, chosen by
    the character itself.
    """
    inside = np.zeros(len(data) + 1, np.int8)
    inside[begin] = 1
    inside[end] -= 1  # sentences of two texts may touch
    solid = np.cumsum(inside, dtype=np.int8)[:-1].astype(bool) & ~_WHITE[data]
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    starts[begin] = True
    lead = np.flatnonzero((data >= 0xE0) & (data <= 0xE9) & solid)
    if len(lead):
        one, two, three = (data[lead + k].astype(np.uint64) for k in range(3))
        east = one >= 0xE3
        south = ((one == 0xE0) & (two >= 0xB8) & (two <= 0xBB)) | ((one == 0xE1) & np.isin(two, [0x80, 0x81, 0x9E, 0x9F]))
        chosen = mix(one << np.uint64(16) | two << np.uint64(8) | three) & np.where(east, 1, 3).astype(np.uint64)
        starts[lead[(east | south) & (chosen == 0)]] = True
    stops = solid.copy()
    stops[:-1] &= ~solid[1:] | starts[1:]
    return np.flatnonzero(starts), np.flatnonzero(stops) + 1


def _cuts(hashes: np.ndarray, sentence_end: np.ndarray) -> np.ndarray:
    """Words with the least hash among some ``_WINDOW`` consecutive ones of their sentence, the last of equal ones."""
    at = np.flatnonzero(np.arange(len(hashes)) + _WINDOW <= sentence_end)
    least, place = hashes[at], at.copy()
    for k in range(1, _WINDOW):
        other = hashes[at + k]
        lower = other <= least
        least[lower], place[lower] = other[lower], at[lower] + k
    return place


def sentences(texts: pa.Array) -> Pieces:
    """Sentences without the white space around them; a line end also ends a sentence."""
    for size, marks in _OTHER_ENDS.items():  # as many bytes as before
        texts = pc.replace_substring_regex(texts, marks, "." * size)
    found = split_words(texts, _ENDS)
    begin, end = found.begin.copy(), found.end.copy()
    at = np.arange(len(begin))
    while len(at := at[(begin[at] < end[at]) & _WHITE[found.data[begin[at]]]]):
        begin[at] += 1
    at = np.arange(len(end))
    while len(at := at[(begin[at] < end[at]) & _WHITE[found.data[end[at] - 1]]]):
        end[at] -= 1
    some = begin < end
    begin, end = begin[some], end[some]
    word, word_end = _word_starts(found.data, begin, end)
    opening = np.searchsorted(word, begin)
    size = np.diff(np.append(opening, len(word)))
    # the words of long sentences, and where each one's sentence ends among them
    long = np.flatnonzero(np.repeat(size > _LONGEST, size))
    long_end = np.repeat(np.cumsum(size[size > _LONGEST]), size[size > _LONGEST])
    opens = np.zeros(len(word) + 1, bool)
    opens[opening] = True
    borders = opens[:-1].copy()
    borders[long[_cuts(fingerprints(found.data, word[long], word_end[long]), long_end)]] = True
    border = np.flatnonzero(borders)
    closing = np.append(border, len(word))[1:] - 1
    begin, end = word[border], word_end[closing]
    return Pieces(found._replace(hashes=fingerprints(found.data, begin, end), begin=begin, end=end,
                                 first=np.searchsorted(begin, np.append(found.text_begin, len(found.data)))),
                  np.append(border, len(word)), np.append(opens[border], True))


def _shortest(words: np.ndarray, borders: np.ndarray, least_units: int, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(begin, end) of the shortest long-enough run from each border on and of that up to each border.

    Together they cover every longer run, to its last sentence.  ``words``
    counts the words before each unit and ``borders`` are those where runs may
    begin and end, both with one more entry for the end.
    """
    count = words[borders]
    place = np.arange(len(borders))
    after = np.maximum(np.searchsorted(count, count + least_words), np.searchsorted(borders, borders + least_units))
    before = np.minimum(np.searchsorted(count, count - least_words, "right"),
                        np.searchsorted(borders, borders - least_units, "right")) - 1
    ahead, back = after < len(borders), before >= 0
    back[back] = after[before[back]] != place[back]  # the others are there already
    return (borders[np.concatenate([place[ahead], before[back]])], borders[np.concatenate([after[ahead], place[back]])])


def _runs(pieces: Pieces, least_sentences: int, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first, last piece) of the shortest long-enough runs from each piece on and up to each piece."""
    found, words, opens = pieces
    n = len(found.hashes)
    first, after = _shortest(words, np.flatnonzero(opens), least_sentences, least_words)
    if not opens.all():
        begin, end = _shortest(words, np.arange(n + 1), least_sentences, max(least_words, _PART_WORDS))
        part = ~(opens[begin] & opens[end])
        first, after = np.concatenate([first, begin[part]]), np.concatenate([after, end[part]])
    doc = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    inside = doc[first] == doc[after - 1]
    first, after = first[inside], after[inside]
    # a run's hash is a difference of prefix sums, shifted back to the run's start
    with np.errstate(over="ignore"):
        one = np.ones(1, np.uint64)
        power = np.cumprod(np.concatenate([one, np.full(n, _BASE, np.uint64)]))
        back = np.cumprod(np.concatenate([one, np.full(n, pow(_BASE, -1, 2**64), np.uint64)]))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(found.hashes * power[:-1])])
        return ((sums[after] - sums[first]) * back[first]).view(np.int64), first, after - 1


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    ensure_python_workers(docs.sparkSession)
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    return docs.select(docs[id_col].alias("doc_id"), F.xxhash64(docs[id_col], text).alias("row_key"), text.alias("text"))


def repeated_runs(docs: DataFrame, least_sentences: int = 2, least_words: int = 12,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Later occurrences of runs: row_key of the document, first and last piece."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            pieces = sentences(piece.column("text"))
            found = pieces.found
            run, first, last = _runs(pieces, least_sentences, least_words)
            doc = np.searchsorted(found.first, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(run), piece.column("doc_id").take(pa.array(doc)), piece.column("row_key").take(pa.array(doc)),
                 pa.array((first - found.first[doc]).astype(np.int32)), pa.array((last - found.first[doc]).astype(np.int32))],
                ["run", "doc_id", "row_key", "first", "last"])

    runs = _keyed(docs, id_col, text_col).mapInArrow(
        hashed, f"run long, doc_id {id_type}, row_key long, first int, last int")
    place = F.struct("doc_id", "row_key", "first")
    repeated = (runs.groupBy("run").agg(F.min(place).alias("origin"), F.max(place).alias("latest"))
                .where(~F.col("origin").eqNullSafe(F.col("latest"))).select("run", "origin"))
    return (runs.join(repeated, "run").where(~place.eqNullSafe(F.col("origin")))
            .select("row_key", "first", "last"))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in text_pieces(batches):
        found, _, opens = sentences(piece.column("text"))
        texts, number, removed = piece.column("text").to_pylist(), [], []
        for i, spans in enumerate(piece.column("spans").to_pylist()):
            gone = np.zeros(found.first[i + 1] - found.first[i] + 1, np.int64)
            for span in spans or ():
                gone[span["first"]] += 1
                gone[span["last"] + 1] -= 1
            gone = np.cumsum(gone)[:-1] > 0
            own = opens[found.first[i]:found.first[i + 1]]
            number.append(int(own.sum()))
            removed.append(len(np.unique(np.cumsum(own)[gone])))
            if gone.any():  # a piece reaches to the start of the next one
                raw = texts[i].encode()
                starts = found.begin[found.first[i]:found.first[i + 1]] - found.text_begin[i]
                stops = np.append(starts[1:], len(raw))
                kept = [raw[a:b] for a, b, g in zip(starts, stops, gone) if not g]
                texts[i] = b"".join([raw[:starts[0]], *kept]).decode()
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(texts, pa.string()), pa.array(number, pa.int32()), pa.array(removed, pa.int32())], ["doc_id", "text", "n_sentences", "n_removed"])


def without_repeats(docs: DataFrame, least_sentences: int = 2, least_words: int = 12,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, text without repeated passages, n_sentences, n_removed.

    A passage is a run of at least ``least_sentences`` sentences and
    ``least_words`` words, or of pieces of a long sentence, equal apart from
    A-Z's case and the space around sentences.  ``n_removed`` counts sentences
    that went whole or in part.  The occurrence in the smallest id, then the earliest in its
    text, stays.  Null and empty texts come back empty.  Rows that repeat both
    id and text count as one document and keep the same text.
    """
    runs = repeated_runs(docs, least_sentences, least_words, id_col, text_col)
    spans = runs.groupBy("row_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    joined = _keyed(docs, id_col, text_col).join(spans, "row_key", "left").select("doc_id", "text", "spans")
    id_type = docs.schema[id_col].dataType.simpleString()
    return joined.mapInArrow(_without, f"doc_id {id_type}, text string, n_sentences int, n_removed int")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, each passage kept only where it first occurs."""
    return without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))

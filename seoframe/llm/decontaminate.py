"""Find benchmark passages in training documents.

Each shard of documents becomes a full-text index over word numbers, in which
all benchmark windows are searched backwards at once.  The alphabet is the
benchmark's own words: any other word, and any document border, is one symbol
that no window contains, and stretches of benchmark words too short for a
window are left out of the index.  Overlapping occurrences are merged into
the spans to remove.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seoframe.llm.fm_index import PhraseIndex
from seoframe.llm.wordarrays import NOT_ALPHANUMERIC, split_words, text_pieces
from seoframe.session import ensure_python_workers



class Windows(NamedTuple):
    """Distinct benchmark windows as word numbers from 1, and the items that hold each."""

    vocabulary: np.ndarray  # sorted fingerprints; word number = place + 1
    symbols: np.ndarray  # one row per window, short ones padded with 0
    lengths: np.ndarray
    window: np.ndarray  # pairs (window, item)
    item: np.ndarray


def benchmark_windows(items: pa.Table, words: int) -> Windows:
    """All runs of ``words`` consecutive words of each item; a shorter item is one window."""
    texts = items.column("text").combine_chunks()
    found = split_words(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts, NOT_ALPHANUMERIC)
    vocabulary, number = np.unique(found.hashes, return_inverse=True)
    rows, lengths, owners = [], [], []
    for i, name in enumerate(items.column("item_id").to_pylist()):
        own = number[found.first[i]:found.first[i + 1]] + 1
        size = min(words, len(own))
        if size:
            part = np.lib.stride_tricks.sliding_window_view(own, size)
            rows.append(np.pad(part, ((0, 0), (0, words - size))))
            lengths.append(np.full(len(part), size))
            owners.append(np.full(len(part), str(name), object))
    if not rows:
        return Windows(vocabulary, np.zeros((0, words), np.int64), *[np.zeros(0, np.int64)] * 3)
    symbols, window = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
    return Windows(vocabulary, symbols, (symbols > 0).sum(axis=1), window.ravel(), np.concatenate(owners))


def _occurrences(hashes: np.ndarray, first: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """(window, place of its first word) of every occurrence in one shard's words."""
    spot = np.minimum(np.searchsorted(windows.vocabulary, hashes), len(windows.vocabulary) - 1)
    number = np.where(windows.vocabulary[spot] == hashes, spot + 1, 0)
    # stretches of benchmark words within one document
    known = number > 0
    starts = known.copy()
    starts[1:] &= ~known[:-1]
    border = first[:-1][first[:-1] < len(known)]
    starts[border] = known[border]
    begin = np.flatnonzero(starts)
    if not len(begin):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    length = np.add.reduceat(known.astype(np.int64), begin)  # what follows a stretch counts 0
    keep = length >= windows.lengths.min()
    begin, length = begin[keep], length[keep]
    if not len(begin):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # each stretch, then a symbol that parts it from the next
    offset = np.concatenate([[0], np.cumsum(length + 1)])
    place = np.arange(offset[-1]) - np.repeat(offset[:-1] - begin, length + 1)
    text = number[np.minimum(place, len(number) - 1)]
    text[offset[1:] - 1] = 0
    window, at = PhraseIndex(text, len(windows.vocabulary) + 1).find(windows.symbols, windows.lengths)
    return window, place[at]


def _search(windows: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    items_of = np.argsort(windows.window, kind="stable")
    bounds = np.searchsorted(windows.window[items_of], np.arange(len(windows.symbols) + 1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            words = split_words(piece.column("text"), NOT_ALPHANUMERIC)
            spans, items = piece.column("spans").to_pylist(), piece.column("items").to_pylist()
            if len(windows.symbols) and len(words.hashes):
                window, begin = _occurrences(words.hashes, words.first, windows)
                end = begin + windows.lengths[window]
                doc = np.searchsorted(words.first, begin, "right") - 1
                by = np.lexsort((begin, doc))
                doc, begin, end, window = doc[by], begin[by], end[by], window[by]
                for i in np.unique(doc):
                    own = slice(*np.searchsorted(doc, [i, i + 1]))
                    spans[i] = _merged(spans[i], begin[own] - words.first[i], end[own] - words.first[i])
                    names = [windows.item[items_of[bounds[w]:bounds[w + 1]]] for w in np.unique(window[own])]
                    items[i] = sorted({*items[i], *np.concatenate(names).tolist()})
            span_type, item_type = piece.schema.field("spans").type, piece.schema.field("items").type
            yield pa.RecordBatch.from_arrays(
                [piece.column("row"), piece.column("text"), pa.array(np.diff(words.first), pa.int64()),
                 pa.array(spans, span_type), pa.array(items, item_type)], piece.schema.names)

    return search


def _merged(before: list[dict], begin: np.ndarray, end: np.ndarray) -> list[dict]:
    """Spans that touch or overlap become one; ``last`` is the last word inside."""
    begin = np.concatenate([[s["first"] for s in before], begin]).astype(np.int64)
    end = np.concatenate([[s["last"] + 1 for s in before], end]).astype(np.int64)
    by = np.argsort(begin, kind="stable")
    begin, end = begin[by], np.maximum.accumulate(end[by])
    new = np.concatenate([[True], begin[1:] > end[:-1]])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(begin[new], end[last])]


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, id_col: str = "doc_id",
                    text_col: str = "text", keep_rows: bool = False, block_items: int = 20_000) -> DataFrame:
    """One row per document: doc_id, n_words, spans of benchmark words, items they come from.

    Words are runs of ASCII letters and digits and any other non-ASCII
    characters, compared with A-Z in lower case.  A document word is in a span
    when any benchmark window of ``window_words`` consecutive words covers it;
    an item with fewer words is one window.  Null and wordless texts have
    neither words nor spans; null, repeated and wordless items are harmless.
    With ``keep_rows`` the whole input row comes first, as the struct ``row``.

    The benchmark is read in blocks of ``block_items`` items, each searched in
    its own pass over the documents, so that no task holds more than a block.
    """
    ensure_python_workers(docs.sparkSession)
    row = F.struct(*[docs[c] for c in docs.columns]) if keep_rows else F.struct(docs[id_col].alias("doc_id"))
    out = docs.select(row.alias("row"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"),
                      F.lit(0).cast("long").alias("n_words"),
                      F.expr("cast(array() as array<struct<first:long,last:long>>)").alias("spans"),
                      F.expr("cast(array() as array<string>)").alias("items"))
    items = benchmark.select("item_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blocks = max(1, -(-items.count() // block_items))
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        out = out.mapInArrow(_search(benchmark_windows(part.toArrow(), window_words)), out.schema)
    return out.select("row" if keep_rows else "row.doc_id", "n_words", "spans", "items")


def uncontaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """The documents without any benchmark span, with all their columns."""
    found = benchmark_spans(docs, benchmark, window_words, keep_rows=True)
    return found.where(F.size("spans") == 0).select("row.*")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    found = benchmark_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                            spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"), "spans")

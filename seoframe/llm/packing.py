"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents are packed best-fit decreasing in groups that fit a task.  For each
group a lower bound from dual feasible functions says how few sequences could
hold its pieces.  Groups above their bound hand back every sequence with a
gap, the others only their emptiest one; what was handed back is dealt into
fewer groups and packed again, as long as that saves sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seoframe.llm.tokens import read_tokenizer, token_ids, tokenizer_path
from seoframe.llm.wordarrays import text_pieces
from seoframe.session import checkpoint_dir, ensure_python_workers

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_json: str, length: int = 1024, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's token ids plus ``end_id``, cut into pieces of at most ``length`` tokens.

    Only longer documents are cut; then the first piece takes what is left
    over, so that all others are full.  A null text is empty and has just the
    end token.  Pieces carry the CRC-32 of their ids as 32-bit little-endian
    numbers.
    """
    ensure_python_workers(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches):
            rows: list[tuple[int, int, int, int, int]] = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(token_ids(tokenizer_json, text), end_id).astype("<u4")
                start, number, stop = 0, 0, len(ids) % length or length
                while start < len(ids):
                    rows.append((i, number, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
                    start, number, stop = stop, number + 1, stop + length
            row, *values = zip(*rows)
            ids_column = batch.column("doc_id").take(pa.array(row))
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([ids_column, *map(pa.array, values, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(docs[id_col].alias("doc_id"),
                        F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(cut, _PIECES.replace("doc_id long", f"doc_id {id_type}"))


def least_bins(sizes: np.ndarray, capacity: int) -> int:
    """A number of bins below which no packing can go, from two families of dual feasible functions."""
    count = np.bincount(sizes, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    items, volume = np.cumsum(count), np.cumsum(count * size)
    small = np.arange(capacity // 2 + 1)  # leave out items below this, count those too large to join it as full
    middle = volume[capacity - small] - np.where(small > 0, volume[small - 1], 0)
    best = int(np.max(items[-1] - items[capacity - small] + -(-middle // capacity)))
    for k in range(1, 33):  # round sizes down to k-ths, keeping those that are exact
        exact = (k + 1) * size % capacity == 0
        value = np.where(exact, size * k, (k + 1) * size // capacity * capacity)
        best = max(best, -(-int((count * value).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin, offset) of each item and the fill of each bin; items of one size are placed together."""
    by = np.argsort(-sizes, kind="stable")
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, made, at = np.zeros(capacity + 1, bool), 0, 0
    while at < len(by):
        size = int(sizes[by[at]])
        stop = int(np.searchsorted(-sizes[by], -size, "right"))
        while at < stop:
            fits = size + int(np.argmax(rooms[size:]))
            if not rooms[fits]:  # open new bins
                fits = capacity
                new = -(-(stop - at) // (capacity // size))
                by_room[fits], made = list(range(made, made + new)), made + new
            each = fits // size  # a bin stays the best fit until the size no longer fits
            used = min(len(by_room[fits]), -(-(stop - at) // each))
            chosen, by_room[fits] = by_room[fits][:used], by_room[fits][used:]
            placed = min(stop - at, used * each)
            item = by[at:at + placed]
            bins[item] = np.repeat(chosen, each)[:placed]
            turn = np.tile(np.arange(each), used)[:placed]
            offsets[item] = capacity - fits + turn * size
            full = placed // each
            by_room[fits - each * size] += chosen[:full]
            if full < used:
                by_room[fits - (placed - full * each) * size].append(chosen[full])
            touched = [fits, fits - each * size, fits - (placed - full * each) * size]
            rooms[touched] = [bool(by_room[r]) for r in touched]
            at += placed
    return bins, offsets, np.bincount(bins, weights=sizes, minlength=made).astype(np.int64)


def _pack(capacity: int, level: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        sizes = group["length"].to_numpy()
        bins, offsets, fill = best_fit_decreasing(sizes, capacity)
        loose = fill < capacity if len(fill) > least_bins(sizes, capacity) else fill == fill.min()
        # groups of one level are numbered below 2**31, levels keep their sequences apart
        first = (level << 58) + (int(group["_group"].iloc[0]) << 27)
        return group.assign(sequence_id=first + bins, offset=offsets, _loose=loose[bins] & (fill[bins] < capacity))

    return pack


def packed_sequences(pieces: DataFrame, length: int = 1024, group_pieces: int = 100_000, levels: int = 4) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``length`` tokens.

    Offsets are gapless from 0 within a sequence.  Full pieces are sequences of
    their own.  An empty table gives no sequences; repeated rows are packed one
    by one.
    """
    ensure_python_workers(pieces.sparkSession)
    checkpoint_dir(pieces.sparkSession)
    saved = pieces.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    done = saved.where(F.col("length") == length).select(
        *pieces.columns, F.col("_at").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left, before = saved.where(F.col("length") < length), None
    for level in range(1, levels + 1):
        groups = -(-left.count() // group_pieces)
        if groups == 0:
            break
        dealt = left.withColumn("_group", F.pmod(F.xxhash64("_at", F.lit(level)), F.lit(groups)))
        schema = T.StructType([*dealt.schema.fields]).add("sequence_id", "long").add("offset", "long").add("_loose", "boolean")
        packed = dealt.groupBy("_group").applyInPandas(_pack(length, level), schema).checkpoint()
        if before is not None and _sequences(packed) >= _sequences(before):
            break  # nothing was saved: the earlier places stay
        before = None
        final = packed if groups == 1 or level == levels else packed.where(~F.col("_loose"))
        done = done.unionByName(final.select(*done.columns))
        if groups == 1 or level == levels:
            return done
        before = packed.where("_loose")
        left = before.select(*saved.columns)
    return done if before is None else done.unionByName(before.select(*done.columns))


def _sequences(packed: DataFrame) -> int:
    return packed.select("sequence_id").distinct().count()


def packed_documents(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """Token pieces of all documents and their places in sequences of at most ``length`` tokens."""
    return packed_sequences(token_pieces(docs, read_tokenizer(tokenizer_file), length, end_id), length)


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return packed_documents(docs, tokenizer_path("byte_bpe_50k.json"), length=1024)

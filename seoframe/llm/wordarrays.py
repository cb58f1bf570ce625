"""Words of whole text columns as numpy arrays, read straight from Arrow buffers.

Operators that look at every word of a corpus would spend most of their time
building Python strings.  Here a column's UTF-8 bytes are classified once and
each word becomes a 64-bit fingerprint with its byte range, so that later
steps (counting, shingling, looking words up) are array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# Every ASCII byte that is neither a digit nor a letter.
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_PIECE_BYTES = 2 << 20
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)


class Words(NamedTuple):
    """Words of consecutive texts; text ``i`` owns words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray  # uint64 fingerprint of each word's lower-cased bytes
    begin: np.ndarray  # byte offset of each word within ``data``
    end: np.ndarray
    first: np.ndarray  # one more entry than there are texts
    data: np.ndarray  # the bytes of all texts, padded with 8 zero bytes
    text_begin: np.ndarray  # byte offset of each text within ``data``


def mix(x: np.ndarray) -> np.ndarray:
    """Scatters 64-bit values so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fingerprints(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of byte ranges; ``data`` must have 8 spare bytes at its end."""
    eights = np.lib.stride_tricks.as_strided(data.view(np.uint8)[:8].view(np.uint64), (len(data) - 7,), (1,))
    length = end - begin
    out = mix(length.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    out = mix(out ^ (eights[begin] & _MASKS[np.minimum(length, 8)]))
    at, left = np.flatnonzero(length > 8), 8
    while len(at):
        more = eights[begin[at] + left] & _MASKS[np.minimum(length[at] - left, 8)]
        out[at] = mix(out[at] * np.uint64(3) ^ more)
        left += 8
        at = at[length[at] > left]
    return out


def text_bytes(texts: pa.Array, keep_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, A-Z in lower case unless ``keep_case`` and padded with 8 zero bytes, and where each
    text begins, with the end of the last one (for no texts just 0)."""
    texts = texts.cast(pa.large_string()) if not pa.types.is_large_string(texts.type) else texts
    n = len(texts)
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset:texts.offset + n + 1]
    low, high = (int(offsets[0]), int(offsets[-1])) if n else (0, 0)
    data = np.zeros(high - low + 8, np.uint8)
    if high > low:
        raw = np.frombuffer(data_buffer, np.uint8)[low:high]
        data[:-8] = raw if keep_case else _LOWER[raw]
    return data, offsets - low if n else np.zeros(1, np.int64)


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE, keep_case: bool = False) -> Words:
    """Splits texts, with A-Z in lower case unless ``keep_case``, at the separator bytes; null texts have no words."""
    n = len(texts)
    data, text_begin = text_bytes(texts, keep_case)
    size = len(data) - 8
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:-8] = in_word[data[:-8]] if size else 0
    # a text border always splits words, even where no separator byte stands there
    step = inside[1:] - inside[:-1]
    begin, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    inner = text_begin[1:-1]
    inner = np.unique(inner[(inner > 0) & (inner < size)])
    joined = inner[(inside[inner] == 1) & (inside[inner + 1] == 1)] if len(inner) else inner
    if len(joined):
        begin, end = np.sort(np.concatenate([begin, joined])), np.sort(np.concatenate([end, joined]))
    first = np.searchsorted(begin, text_begin)
    return Words(fingerprints(data, begin, end), begin, end, first, data, text_begin[:-1] if n else text_begin[:0])


def text_pieces(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts record batches at whole rows into pieces of a few megabytes of text, to bound memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(batch.schema.get_field_index(column)).fill_null("").cast(pa.large_string())
        offsets = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(sizes) + 1]
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _PIECE_BYTES, "right")) - 1)
            yield batch.slice(row, min(stop, batch.num_rows) - row)
            row = stop


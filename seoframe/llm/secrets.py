"""Find credentials in texts, by known patterns and by a model of what surrounds them.

The patterns always count.  A linear-chain conditional random field then tags
every token as the begin, inside or outside of a secret, from its shape, its
neighbouring words and the kind of file it stands in.

It learns from texts whose secrets the patterns know.  So that it finds secrets
of other kinds, it also sees each of them written in other alphabets and with
other words around it: what stays the same is that a secret is a long string
without a pattern.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seoframe.llm.wordarrays import Words, split_words, text_pieces
from seoframe.session import ensure_python_workers

ASSIGN, ACCESS, HEX, MODEL = KINDS = ("assign", "access", "hex", "model")
# Kind, pattern, the group that must have a least length, and that length.
PATTERNS = (
    (ASSIGN, re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII), 2, 12),
    (ACCESS, re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    (HEX, re.compile(r"[0-9a-f]+"), 0, 16),
)
# Every text with a match of the patterns above matches this one, which is quick to search for.
_ANY = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]{14}|[0-9a-f]{16}"""

_TOKEN_BYTES = b"+/_.-"
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum() and b not in _TOKEN_BYTES)
_LENGTHS, _SHARES, _SWITCHES = (3, 6, 9, 12, 16, 20, 32), (0.001, 0.25, 0.6, 0.999), (1, 2, 4, 8)
_SHAPES = (8, 5, 5, 8, 5)  # values of length, digit share, switches between kinds, kinds present, byte before
_WORDS = 1024
_TEXTS = 24  # kinds of file: by digits, by the signs that programs use, and by the length of lines
_PROGRAM_SIGNS = [*b"{}[]()=;<>\"'_/\\"]
# Alphabets of secrets: letters and digits, capitals and digits, Base64 as used in addresses.
_ALPHABETS = tuple(np.frombuffer(letters, np.uint8) for letters in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"))
_OUT = 2  # tags: 0 begins a secret, 1 goes on with it, 2 is outside
_WINDOW = 9


class Field(NamedTuple):
    """Scores of each tag by feature, and of each pair of consecutive tags."""

    shape: np.ndarray
    before: np.ndarray
    after: np.ndarray
    text: np.ndarray
    pairs: np.ndarray


def pattern_spans(text: str) -> list[tuple[int, int, str, int]]:
    """(start, end, kind, start of the secret itself) of all pattern matches, by start and kind."""
    found = [(m.start(), m.end(), kind, m.start(group)) for kind, pattern, group, least in PATTERNS
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _features(words: Words) -> np.ndarray:
    """Shape code, previous word, next word and kind of text of every token."""
    data, begin, end = words.data, words.begin, words.end
    length = end - begin
    kind = np.zeros(256, np.int8)
    kind[[*range(48, 58)]], kind[[*range(65, 91)]], kind[[*range(97, 123)]], kind[128:] = 1, 2, 3, 3
    kinds = kind[data]
    sums = [np.concatenate([[0], np.cumsum(x, dtype=np.int32)]) for x in
            (kinds == 1, kinds == 2, kinds == 3, np.append(kinds[1:] != kinds[:-1], False))]
    digits, upper, lower = (s[end] - s[begin] for s in sums[:3])
    switches = sums[3][end - 1] - sums[3][begin]
    previous = np.where(begin > 0, data[begin - 1], 32)
    delimiter = np.select([previous == ord("="), previous == ord(":"), np.isin(previous, [34, 39]), previous == 32], [0, 1, 2, 3], 4)
    parts = (np.digitize(length, _LENGTHS), np.digitize(digits / np.maximum(length, 1), _SHARES), np.digitize(switches, _SWITCHES),
             (digits > 0) + 2 * (upper > 0) + 4 * (lower > 0), delimiter)
    shape = np.ravel_multi_index(parts, _SHAPES)
    word = (words.hashes % np.uint64(_WORDS - 1)).astype(np.int64) + 1
    doc_first = np.zeros(len(word), bool)
    doc_first[words.first[:-1][words.first[:-1] < len(word)]] = True
    before = np.where(doc_first, 0, np.roll(word, 1))
    after = np.where(np.roll(doc_first, -1), 0, np.roll(word, -1))
    stop = np.append(words.text_begin[1:], len(data) - 8)

    def share(seen: np.ndarray) -> np.ndarray:
        return (seen[stop] - seen[words.text_begin]) / np.maximum(stop - words.text_begin, 1)

    program, lines = (np.append(0, np.cumsum(np.isin(data, signs), dtype=np.int32)) for signs in (_PROGRAM_SIGNS, [10]))
    file = (np.digitize(share(sums[0]), (0.002, 0.01, 0.05)) * 3 + np.digitize(share(program), (0.01, 0.05))) * 2 + (
        share(lines) > 1 / 50)
    return np.stack([shape, before, after, np.repeat(file, np.diff(words.first))])


def _rewritten(words: Words, secret: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """Features of the same tokens when the secret ones are written in another alphabet, among other words."""
    data = words.data.copy()
    draw = np.random.default_rng(len(secret))
    for at in secret.tolist():
        data[words.begin[at]:words.end[at]] = draw.choice(alphabet, words.end[at] - words.begin[at])
    features = _features(words._replace(data=data))
    beside = np.unique(np.clip(np.concatenate([secret - 1, secret, secret + 1]), 0, len(words.hashes) - 1))
    features[1:3, beside] = features[1:3, draw.integers(0, len(words.hashes), len(beside))]
    return features


def _emissions(field: Field, features: np.ndarray) -> np.ndarray:
    return field.shape[features[0]] + field.before[features[1]] + field.after[features[2]] + field.text[features[3]]


def decode(field: Field, emissions: np.ndarray) -> np.ndarray:
    """The best tag sequence (Viterbi).

    Where being outside beats the other tags by more than any two neighbours
    could make up for, the tag is settled; the best sequence is then searched
    between such tokens only.
    """
    pairs = field.pairs
    lead = emissions[:, _OUT] - emissions[:, :_OUT].max(axis=1)
    swing = (pairs[:, :_OUT] - pairs[:, [_OUT]]).max() + (pairs[:_OUT] - pairs[_OUT]).max()
    tags = np.full(len(emissions), _OUT)
    open_ = np.flatnonzero(lead <= swing)
    for stretch in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1) if len(open_) else []:
        best = emissions[stretch[0]] + (pairs[_OUT] if stretch[0] else 0)
        came = []
        for t in stretch[1:]:
            ways = best[:, None] + pairs
            came.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + emissions[t]
        tag = int((best + (pairs[:, _OUT] if stretch[-1] + 1 < len(emissions) else 0)).argmax())
        for t, back in zip(stretch[::-1], [*came[::-1], None]):
            tags[t] = tag
            tag = int(back[tag]) if back is not None else tag
    return tags


def fit_field(features: np.ndarray, tags: np.ndarray, steps: int = 150, rate: float = 0.1, decay: float = 1e-4) -> Field:
    """Maximises the likelihood of tagged windows: features (4, windows, tokens) and tags (windows, tokens)."""
    # a shape scores as a whole and by each of its parts, so that new shapes score like similar ones
    parts = np.unravel_index(features[0], _SHAPES)
    features = [*features, *parts]
    sizes = (int(np.prod(_SHAPES)), _WORDS, _WORDS, _TEXTS, *_SHAPES)
    weights = [np.zeros((size, 3)) for size in (*sizes, 3)]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    n, length = tags.shape
    truth = np.eye(3)[tags]
    seen = [np.unique(f) for f in features]
    for step in range(1, steps + 1):
        scores, pairs = sum(w[f] for w, f in zip(weights, features)), weights[-1]
        own, step_pairs = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(pairs - pairs.max())
        ahead, behind, both = own.copy(), np.ones_like(own), np.zeros((3, 3))  # each scaled to a sum of 1
        for t in range(1, length):
            ahead[:, t - 1] /= ahead[:, t - 1].sum(axis=1, keepdims=True)
            ahead[:, t] *= ahead[:, t - 1] @ step_pairs
        for t in range(length - 2, -1, -1):
            after = own[:, t + 1] * behind[:, t + 1]
            behind[:, t] = after @ step_pairs.T
            total = (ahead[:, t] * behind[:, t]).sum(axis=1, keepdims=True)
            both += (ahead[:, t] / total).T @ after * step_pairs
            behind[:, t] /= behind[:, t].sum(axis=1, keepdims=True)
        chance = ahead * behind
        slope = chance / chance.sum(axis=2, keepdims=True) - truth
        slopes = [np.stack([np.bincount(f.ravel(), slope[:, :, k].ravel(), size) for k in range(3)], axis=1)
                  for f, size in zip(features, sizes)]
        slopes.append(both - np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:]))
        for w, g, a, b, rows in zip(weights, slopes, first, second, [*seen, np.arange(3)]):
            g = g[rows] / n + decay * w[rows]
            a[rows], b[rows] = 0.9 * a[rows] + 0.1 * g, 0.99 * b[rows] + 0.01 * g * g
            w[rows] -= rate * a[rows] / (1 - 0.9**step) / (np.sqrt(b[rows] / (1 - 0.99**step)) + 1e-8)
    every = np.unravel_index(np.arange(sizes[0]), _SHAPES)
    shape = weights[0] + sum(w[part] for w, part in zip(weights[4:-1], every))
    return Field(shape, *weights[1:4], weights[-1])


def _code_points(words: Words, doc: int) -> np.ndarray:
    """Maps byte offsets of one text to code points."""
    stop = words.text_begin[doc + 1] if doc + 1 < len(words.text_begin) else len(words.data) - 8
    return np.concatenate([[0], np.cumsum((words.data[words.text_begin[doc]:stop] & 0xC0) != 0x80)])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of tagged tokens: around secrets, around the most secret-like other tokens, and elsewhere."""
    for piece in text_pieces(batches):
        column = piece.column("text")
        words = split_words(column, _SEPARATORS, keep_case=True)
        if len(words.hashes) < _WINDOW:
            continue
        features, tags = _features(words), np.full(len(words.hashes), _OUT)
        for doc in np.flatnonzero(pc.match_substring_regex(column, _ANY).to_numpy(zero_copy_only=False)):
            own, points = slice(words.first[doc], words.first[doc + 1]), _code_points(words, doc)
            begin, end = (points[x[own] - words.text_begin[doc]] for x in (words.begin, words.end))
            for _, stop, _, start in pattern_spans(column[int(doc)].as_py()):
                inside = np.flatnonzero((begin < stop) & (end > start)) + words.first[doc]
                tags[inside[1:]], tags[inside[:1]] = 1, 0
        secret = np.flatnonzero(tags != _OUT)
        length = words.end - words.begin
        other = np.flatnonzero(tags == _OUT)
        odd = other[np.argsort(-length[other], kind="stable")[:len(other) // 400 + 10]]
        centre = np.unique(np.concatenate([secret, odd, other[::4999]])) - _WINDOW // 2
        at = np.clip(centre, 0, len(tags) - _WINDOW)[:, None] + np.arange(_WINDOW)
        shown = np.unique(secret - _WINDOW // 2)
        shown = np.clip(shown, 0, len(tags) - _WINDOW)[:, None] + np.arange(_WINDOW)
        others = [_rewritten(words, secret, alphabet) for alphabet in _ALPHABETS] if len(secret) else []
        columns = [np.concatenate([f[at], *(other[k][shown] for other in others)]) for k, f in enumerate(features)]
        columns.append(np.concatenate([tags[at], *(tags[shown] for _ in others)]))
        yield pa.RecordBatch.from_arrays([pa.array(list(c.astype(np.int32)), pa.list_(pa.int32())) for c in columns],
                                         ["shape", "before", "after", "kind", "tags"])


def _with_pattern(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, _ANY).to_numpy(zero_copy_only=False)


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in text_pieces(batches):
        found = int(_with_pattern(piece.column("text")).sum())
        yield pa.RecordBatch.from_arrays([pa.array([found]), pa.array([len(piece) - found])], ["found", "other"])


def learn_secrets(docs: DataFrame, most_texts: int = 10_000, id_col: str = "doc_id", text_col: str = "text") -> Field | None:
    """Learns from a bounded number of texts, chosen by hash; None if no text has a secret.

    These are about ``most_texts`` texts without a pattern match and a tenth as
    many with one, or all there are, so that rare secrets are learnt as well.
    """
    ensure_python_workers(docs.sparkSession)
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    texts = docs.select(text.alias("text"), F.pmod(F.xxhash64(docs[id_col], text), F.lit(1_000_003)).alias("draw"))
    counts = texts.select("text").mapInArrow(_count_texts, "found long, other long").agg(F.sum("found"), F.sum("other")).first()
    with_match, without = (int(min(1.0, most / max(n or 0, 1)) * 1_000_003) + 1
                           for most, n in zip((most_texts // 10, most_texts), counts))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = []
        for piece in text_pieces(batches):
            limit = np.where(_with_pattern(piece.column("text")), with_match, without)
            chosen.append(piece.filter(pa.array(piece.column("draw").to_numpy() < limit)))
        if chosen:  # few texts of each piece, so they are put together
            yield from _windows(iter(pa.Table.from_batches(chosen).combine_chunks().to_batches()))

    lists = ", ".join(f"{c} array<int>" for c in ("shape", "before", "after", "kind", "tags"))
    rows = texts.mapInArrow(windows, lists).toArrow()
    if not rows.num_rows:
        return None
    *features, tags = (np.array(c.combine_chunks().flatten()).reshape(-1, _WINDOW) for c in rows.columns)
    return fit_field(np.stack(features), tags) if (tags != _OUT).any() else None


def _model_spans(field: Field, words: Words) -> dict[int, list[tuple[int, int, str, int]]]:
    """Spans of tagged tokens by text number, in code points."""
    tags = decode(field, _emissions(field, _features(words)))
    spans: dict[int, list[tuple[int, int, str, int]]] = {}
    docs = np.searchsorted(words.first, found := np.flatnonzero(tags != _OUT), "right") - 1
    points, last = np.zeros(0), -1
    for at, doc in zip(found.tolist(), docs.tolist()):
        if doc != last:
            points, last = _code_points(words, doc), doc
        start, end = (int(points[x[at] - words.text_begin[doc]]) for x in (words.begin, words.end))
        own = spans.setdefault(doc, [])
        if tags[at] == 1 and own and tags[at - 1] != _OUT and own[-1][1] <= start:
            own[-1] = (own[-1][0], end, MODEL, own[-1][3])
        else:
            own.append((start, end, MODEL, start))
    return spans


def _apart(spans: list[tuple[int, int, str, int]], known: list[tuple[int, int, str, int]]) -> list[tuple[int, int, str, int]]:
    """The spans that touch none of ``known``, which are ordered by start."""
    if not known:
        return spans
    starts, ends = np.array([s[:2] for s in known]).T
    reach = np.append(0, np.maximum.accumulate(ends))
    before = np.searchsorted(starts, [s[1] for s in spans])
    return [s for s, i in zip(spans, before) if reach[i] <= s[0]]


def secret_spans(docs: DataFrame, field: Field | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and its secrets as structs of kind, start and end.

    Positions are code points, ``end`` exclusive, ordered by start and then
    kind.  All pattern matches are there; spans of the model follow where they
    touch none of those.  Null and empty texts have no secrets, repeated rows are
    each answered, and an empty table gives no rows.
    """

    ensure_python_workers(docs.sparkSession)
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            column = piece.column("text")
            rows: list[list[tuple[int, int, str, int]]] = [[] for _ in range(len(column))]
            for doc in np.flatnonzero(pc.match_substring_regex(column, _ANY).to_numpy(zero_copy_only=False)).tolist():
                rows[doc] = pattern_spans(column[doc].as_py())
            if field is not None and len((words := split_words(column, _SEPARATORS, keep_case=True)).hashes):
                for doc, spans in _model_spans(field, words).items():
                    rows[doc] = sorted([*rows[doc], *_apart(spans, rows[doc])], key=lambda s: (s[0], KINDS.index(s[2])))
            spans = [[{"kind": kind, "start": start, "end": end} for start, end, kind, _ in row] for row in rows]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    texts = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(find, f"doc_id {id_type}, spans array<struct<kind:string,start:long,end:long>>")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document, with counts per pattern."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = secret_spans(docs, learn_secrets(docs))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != MODEL)
    return found.select("doc_id", number(ASSIGN), number(ACCESS), number(HEX),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))

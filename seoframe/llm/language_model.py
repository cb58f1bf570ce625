"""Log-probabilities of whole texts under a hashed maximum-entropy model.

A word is chosen in three steps: its class, which follows from its first
letters; its part of the class, which follows from its last letters; and the
word itself.  Class and part are each drawn from a softmax over hashed features
of what stands before: the previous word, the two previous words and the word
before the previous one; for the class also how often each class came up
earlier in the text.  The word within its part has its smoothed share of the
part's count in the whole training corpus.

The number of feature buckets rises with the cube root of the training tokens,
so that a larger corpus tells more word pairs apart and weights still fit a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seoframe.llm.wordarrays import mix, split_words, text_pieces
from seoframe.session import checkpoint_dir, ensure_python_workers

_CLASSES = 32
_PARTS = 32  # of each class
_LEAVES = _CLASSES * _PARTS
_BUCKETS = 4096  # per kind of hashed feature, for up to so many training tokens:
_FEW_TOKENS = 20_000_000
_KINDS = 3
_STEP = 16384
_HEAD_TOKENS = 1 << 18  # counts of the most frequent tokens, which every task keeps
_END = np.uint64(0x5851F42D4C957F00)


class Tokens(NamedTuple):
    """Tokens of consecutive texts, each ended by the end token; its last bits hold a token's part and then its class."""

    ids: np.ndarray
    first: np.ndarray


class Step(NamedTuple):
    """A stretch of tokens: what was chosen, and what stands before it."""

    classes: np.ndarray
    class_rows: np.ndarray  # hashed features of each kind, as rows of the weights
    share: np.ndarray  # of each class among the text's earlier tokens
    parts: np.ndarray
    part_rows: np.ndarray  # the class, and hashed features of each kind together with the class


class Weights(NamedTuple):
    """Classes: hashed features of each kind, one row per class seen before, one constant.  Parts: hashed features of
    each kind, one row per class."""

    classes: np.ndarray
    parts: np.ndarray

    @property
    def buckets(self) -> int:
        return (len(self.parts) - _CLASSES) // _KINDS


def tokens_of(texts: pa.Array) -> Tokens:
    words = split_words(texts)
    length = words.end - words.begin

    def letters(places: list[tuple[np.ndarray, int]]) -> np.ndarray:
        out = np.zeros(len(length), np.uint64)
        for place, k in places:
            letter = np.where(length > k, words.data[np.clip(place, 0, len(words.data) - 1)], 0)
            out = out << np.uint64(8) | letter.astype(np.uint64)
        return out

    first = mix(letters([(words.begin + k, k) for k in range(3)])) % np.uint64(_CLASSES)
    last = mix(letters([(words.end - 1 - k, k) for k in range(3)])) % np.uint64(_PARTS)
    ids = words.hashes // np.uint64(_LEAVES) * np.uint64(_LEAVES) + last * np.uint64(_CLASSES) + first
    return Tokens(np.insert(ids, words.first[1:], _END), words.first + np.arange(len(words.first)))


def _step(tokens: Tokens, begin: int, end: int, seen: np.ndarray, buckets: int) -> tuple[Step, np.ndarray]:
    """A stretch of tokens, and the class counts of its last text so far."""
    at = np.arange(begin, end)
    start = tokens.first[np.searchsorted(tokens.first, at, "right") - 1]
    one = np.where(at - 1 >= start, tokens.ids[at - 1], np.uint64(1))
    two = np.where(at - 2 >= start, tokens.ids[at - 2], np.uint64(2))
    kinds = (mix(one), mix(one * np.uint64(3) ^ two), mix(two + np.uint64(7)))
    leaves = (tokens.ids[at] % np.uint64(_LEAVES)).astype(np.int64)
    classes, parts = leaves % _CLASSES, leaves // _CLASSES
    own = (classes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)

    def rows(hashes: list[np.ndarray]) -> list[np.ndarray]:
        return [(k % np.uint64(buckets)).astype(np.int64) + i * buckets for i, k in enumerate(hashes)]

    counts = np.zeros((len(at) + 1, _CLASSES), np.float32)
    counts[np.arange(1, len(at) + 1), classes] = 1
    np.cumsum(counts, axis=0, out=counts)
    before = counts[:-1] - counts[np.maximum(start - begin, 0)]
    before[start < begin] += seen
    share = before / (at - start + 4)[:, None].astype(np.float32) * np.float32(4)
    last = start[-1]
    after = counts[-1] - counts[max(last - begin, 0)] + (seen if last < begin else 0)
    part_rows = [classes + _KINDS * buckets, *rows([mix(k ^ own) for k in kinds])]
    return Step(classes, np.stack(rows(kinds)), share, parts, np.stack(part_rows)), after


def _steps(tokens: Tokens, buckets: int) -> Iterator[Step]:
    seen = np.zeros(_CLASSES, np.float32)
    for begin in range(0, len(tokens.ids), _STEP):
        step, seen = _step(tokens, begin, min(begin + _STEP, len(tokens.ids)), seen, buckets)
        yield step


def _logits(weights: np.ndarray, rows: np.ndarray, share: np.ndarray | None) -> np.ndarray:
    logits = weights.take(rows[0], axis=0)
    for kind in rows[1:]:
        logits += weights.take(kind, axis=0)
    if share is not None:
        logits += share @ weights[-_CLASSES - 1:-1]
        logits += weights[-1]
    return np.clip(logits, -60, 60, out=logits)  # so that no exponential overflows


def _log_chances(weights: np.ndarray, chosen: np.ndarray, rows: np.ndarray, share: np.ndarray | None) -> np.ndarray:
    """Natural logarithm of the probability of each choice."""
    logits = _logits(weights, rows, share)
    own = logits[np.arange(len(chosen)), chosen]
    return own - np.log(np.exp(logits, out=logits) @ np.ones(logits.shape[1], np.float32))


def _improve(weights: np.ndarray, squares: np.ndarray, chosen: np.ndarray, rows: np.ndarray, share: np.ndarray | None,
             rate: float) -> None:
    """An adaptive gradient step, in place."""
    slope = _logits(weights, rows, share)
    np.exp(slope, out=slope)
    slope /= (slope @ np.ones(slope.shape[1], np.float32) * np.float32(len(chosen)))[:, None]
    slope[np.arange(len(chosen)), chosen] -= np.float32(1 / len(chosen))
    parts = []
    if share is not None:
        parts = [(slice(-_CLASSES - 1, -1), share.T @ slope), (slice(-1, None), slope.sum(axis=0, keepdims=True))]
    for kind in rows:
        place = kind - kind.min()
        by = np.argsort(place.astype(np.uint16) if place.max() < 1 << 16 else place, kind="stable")
        ordered = kind[by]
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        parts.append((ordered[starts], np.add.reduceat(slope.take(by, axis=0), starts, axis=0)))
    for where, part in parts:
        total = squares[where] + part * part
        squares[where] = total
        weights[where] -= np.float32(rate) * part / (np.sqrt(total) + np.float32(1e-6))


def update(weights: Weights, squares: Weights, tokens: Tokens, rate: float = 0.15) -> None:
    """One pass over the tokens, in place."""
    for step in _steps(tokens, weights.buckets):
        _improve(weights.classes, squares.classes, step.classes, step.class_rows, step.share, rate)
        _improve(weights.parts, squares.parts, step.parts, step.part_rows, None, rate)


def _vocabulary(texts: DataFrame) -> DataFrame:
    """Number of times each token occurs: token, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            token, times = np.unique(tokens_of(piece.column("text")).ids, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(times)], ["token", "n"])

    return texts.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).checkpoint()


def _train(texts: DataFrame, weights: Weights) -> Weights:
    """Each task improves the weights on its own texts; the result is the mean of all changes, by tokens seen."""
    together, border = np.concatenate(weights), len(weights.classes)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, squares, seen = together.copy(), np.full_like(together, 1e-8), 0
        parts = [Weights(w[:border], w[border:]) for w in (own, squares)]
        for piece in text_pieces(batches):
            tokens = tokens_of(piece.column("text"))
            update(*parts, tokens)
            seen += len(tokens.ids)
        if seen:
            changes = np.array_split((own - together) * np.float32(seen), 64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(changes)), pa.int32()), pa.array([c.tobytes() for c in changes]),
                 pa.array([seen] * len(changes), pa.int64())], ["part", "change", "seen"])

    def mean(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(change, np.float32) for change in rows["change"]], axis=0, dtype=np.float64)
        change = (total / rows["seen"].sum()).astype(np.float32).tobytes()
        return pd.DataFrame({"part": rows["part"].iloc[:1], "change": [change]})

    changes = (texts.mapInArrow(steps, "part int, change binary, seen long")
               .groupBy("part").applyInPandas(mean, "part int, change binary").collect())  # as large as the weights
    if not changes:
        return weights
    whole = b"".join(row["change"] for row in sorted(changes, key=lambda row: row["part"]))
    together = together + np.frombuffer(whole, np.float32).reshape(together.shape)
    return Weights(together[:border], together[border:])


def first_weights(counts: np.ndarray) -> Weights:
    """Weights that give classes and parts their shares of the training tokens, whatever stands before them."""
    tokens = counts.sum()
    buckets = round(_BUCKETS * max(1.0, tokens / _FEW_TOKENS) ** (1 / 3))
    table = counts.reshape(_PARTS, _CLASSES).T + 1
    classes = np.zeros((_KINDS * buckets + _CLASSES + 1, _CLASSES), np.float32)
    classes[-1] = np.log(table.sum(axis=1) / table.sum())
    parts = np.zeros((_KINDS * buckets + _CLASSES, _PARTS), np.float32)
    parts[-_CLASSES:] = np.log(table / table.sum(axis=1, keepdims=True))
    return Weights(classes, parts)


def text_scores(docs: DataFrame, training: Column, passes: int = 1,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the rows where ``training`` holds and scores all
    rows.  Tokens are words between ASCII white space, A-Z in lower case, and
    one end per text, so that null and empty texts have one token.  ``score``
    is the sum of the tokens' log10 probabilities; ``base_score`` is that of
    add-one smoothed token counts alone.  ``n_known`` counts tokens that occur
    in the training rows.  With no training row all tokens are unknown.
    """
    ensure_python_workers(docs.sparkSession)
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text")
    learnt_from = docs.where(training).select(text)
    vocabulary = _vocabulary(learnt_from)
    leaf = F.col("token").bitwiseAND(F.lit(_LEAVES - 1)).alias("leaf")
    leaves = np.zeros((2, _LEAVES))
    for row in vocabulary.groupBy(leaf).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        leaves[:, row["leaf"]] = row["n"], row["v"]
    train_tokens, all_words = int(leaves[0].sum()), int(leaves.sum())
    weights = first_weights(leaves[0])
    for _ in range(passes):
        weights = _train(learnt_from, weights)
    head = vocabulary.orderBy(F.desc("n"), "token").limit(_HEAD_TOKENS).toArrow()
    by = np.argsort(head.column("token").to_numpy())
    tokens, counts = head.column("token").to_numpy()[by], head.column("n").to_numpy()[by]
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = np.log10(leaves.sum(axis=0) + 1)
        for piece in text_pieces(batches):
            own = tokens_of(piece.column("text"))
            chances = [(_log_chances(weights.classes, s.classes, s.class_rows, s.share)
                        + _log_chances(weights.parts, s.parts, s.part_rows, None)) / np.log(10)
                       - share[s.parts * _CLASSES + s.classes] for s in _steps(own, weights.buckets)]
            ids = own.ids.view(np.int64)
            spot = np.minimum(np.searchsorted(tokens, ids), max(len(tokens) - 1, 0))
            known = tokens[spot] == ids if len(tokens) else np.zeros(len(ids), bool)
            times = np.where(known, counts[spot], 0) if len(tokens) else np.zeros(len(ids))
            rare = np.concatenate([[0], np.cumsum(~known)])[own.first].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(np.diff(own.first)), pa.array(np.add.reduceat(known.astype(np.int64), own.first[:-1])),
                 pa.array(np.add.reduceat(np.concatenate(chances).astype(np.float64), own.first[:-1])),
                 pa.array(np.add.reduceat(np.log10(times + 1.0), own.first[:-1])),
                 pa.ListArray.from_arrays(pa.array(rare), pa.array(ids[~known]))],
                ["doc_id", "n_tokens", "n_head", "model", "frequent", "rare"])

    scored = (docs.select(docs[id_col].alias("doc_id"), text)
              .mapInArrow(score, f"doc_id {id_type}, n_tokens long, n_head long, model double, frequent double, rare array<long>")
              .checkpoint().withColumn("row", F.monotonically_increasing_id()))
    # counts of all other tokens are too many to send around: their tokens go to the counts
    rest = (scored.select("row", F.explode("rare").alias("token")).join(vocabulary, "token")
            .groupBy("row").agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("seldom")))
    counted = F.col("frequent") + F.coalesce("seldom", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_head") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(np.log10(all_words + 1))).alias("base_score"),
        (counted + F.col("model")).alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document's text is, learnt without every seventh fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    scores = text_scores(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])

"""Toxicity scores learnt from confirmed toxic examples and unlabelled text.

Unlabelled text holds toxic documents too, so it is no set of negatives.  The
classifiers minimise a risk in which the toxic part of the unlabelled text,
known from the class prior, is subtracted again and the rest is never allowed
below zero (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seoframe.llm.wordarrays import NOT_ALPHANUMERIC, split_words, text_pieces
from seoframe.session import ensure_python_workers

_BUCKETS = 1 << 20


class Classifier(NamedTuple):
    buckets: np.ndarray  # sorted word buckets that carry a weight
    weights: np.ndarray
    bias: float


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold number, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds))


def _bounded(rows: DataFrame, most: int, id_col: str) -> DataFrame:
    """All rows if there are at most ``most``, else about so many, chosen by the hash of their id."""
    share = min(1.0, most / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_003)) < int(share * 1_000_003) + 1)


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct word buckets of each document."""
    for piece in text_pieces(batches):
        words = split_words(piece.column("text"), NOT_ALPHANUMERIC)
        bucket = (words.hashes % np.uint64(_BUCKETS)).astype(np.int32)
        sets = [np.unique(bucket[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
        yield pa.RecordBatch.from_arrays([piece.column("toxic"), pa.array(sets, pa.list_(pa.int32()))], ["toxic", "words"])


def _informative(toxic: list[np.ndarray], other: list[np.ndarray], evidence: float) -> np.ndarray:
    """Buckets in clearly more toxic documents than chance allows, by log-likelihood ratio."""
    p, u = (np.bincount(np.concatenate(sets), minlength=_BUCKETS).astype(float) for sets in (toxic, other))
    share = len(toxic) / (len(toxic) + len(other))
    expected_p, expected_u = np.maximum((p + u) * share, 1e-9), np.maximum((p + u) * (1 - share), 1e-9)
    ratio = 2 * (p * np.log(np.maximum(p, 1e-9) / expected_p) + u * np.log(np.maximum(u, 1e-9) / expected_u))
    return np.flatnonzero((ratio >= evidence) & (p > expected_p) & (p >= 0.01 * len(toxic)))


def _matrix(sets: list[np.ndarray], buckets: np.ndarray) -> np.ndarray:
    """Which of the words each text has, and a constant."""
    words, doc = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(words) for words in sets])
    spot = np.minimum(np.searchsorted(buckets, words), len(buckets) - 1)
    known = buckets[spot] == words
    out = np.zeros((len(sets), len(buckets) + 1))
    out[doc[known], spot[known]] = 1
    out[:, -1] = 1
    return out


def _fit(p: np.ndarray, u: np.ndarray, prior: float, steps: int = 400, rate: float = 0.1) -> tuple[np.ndarray, float]:
    """Minimises prior * risk(toxic as toxic) + max(0, risk(unlabelled as clean) - prior * risk(toxic as clean))."""
    w = np.zeros(p.shape[1])
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    decay = np.append(np.full(len(w) - 1, 1e-4), 0)
    for step in range(1, steps + 1):
        at_p, at_u = p @ w, u @ w
        clean_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        chance_p, chance_u = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
        clean_slope = u.T @ chance_u / len(u) - prior * (p.T @ chance_p) / len(p)
        # below zero the clean risk is overfitted: step back from it
        slope = prior * (p.T @ (chance_p - 1)) / len(p) + clean_slope if clean_risk >= 0 else -clean_slope
        slope = slope + decay * w
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return w[:-1], float(w[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_toxic: int = 5000, most_unlabelled: int = 20_000,
                   classifiers: int = 3, evidence: float = 15.0, id_col: str = "doc_id", text_col: str = "text") -> Classifier:
    """Learns from at most about ``most_toxic`` toxic and ``most_unlabelled`` other documents.

    ``labels`` has ``id_col`` and ``toxic`` (0, 1 or null).  Only the toxic
    examples and the toxic share of the labelled rows are used; what other
    labels say about single documents is not.  The result is the mean of
    ``classifiers`` linear models, each with its own part of the unlabelled
    text; its features are words with an ``evidence`` (log-likelihood ratio)
    of being toxic.  Without any, every document gets the toxic share as score.
    """
    ensure_python_workers(docs.sparkSession)
    texts = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    known = labels.where("toxic is not null").groupBy(labels[id_col].alias("doc_id")).agg(F.max("toxic").alias("toxic"))
    shares = known.agg(F.avg("toxic").alias("toxic"), F.count(F.lit(1)).alias("rows")).first()
    prior = min(max(shares["toxic"] or 0.0, 0.001), 0.5)
    # about most_toxic ids at most, so that the texts needn't move
    toxic_ids = _bounded(known.where("toxic = 1").select("doc_id"), most_toxic, "doc_id")
    toxic = texts.join(F.broadcast(toxic_ids), "doc_id").select("text", F.lit(1).alias("toxic"))
    unlabelled = _bounded(texts, most_unlabelled, "doc_id").select("text", F.lit(0).alias("toxic"))
    rows = toxic.unionByName(unlabelled).mapInArrow(_word_sets, "toxic int, words array<int>").toArrow()
    flags, sets = rows.column("toxic").to_numpy(), rows.column("words").to_numpy()
    p, u = list(sets[flags == 1]), list(sets[flags == 0])
    buckets = _informative(p, u, evidence) if p and u else np.zeros(0, np.int64)
    if not len(buckets):
        return Classifier(buckets, np.zeros(0), float(np.log(prior / (1 - prior))))
    at_p = _matrix(p, buckets)
    # one part's matrix at a time, as they are the largest things that the driver holds
    fitted = [_fit(at_p, _matrix(part, buckets), prior) for part in (u[k::classifiers] for k in range(classifiers)) if part]
    return Classifier(buckets, np.mean([w for w, _ in fitted], axis=0), float(np.mean([b for _, b in fitted])))


def toxicity_scores(docs: DataFrame, model: Classifier, id_col: str = "doc_id", text_col: str = "text",
                    keep_rows: bool = False) -> DataFrame:
    """One row per document: doc_id and score (0 to 1, higher is likelier toxic) of its whole text.

    Each of a text's words counts once.  Null and empty texts get the score of
    a text without any telling word.  With ``keep_rows`` the input row comes
    first, as the struct ``row``.
    """

    ensure_python_workers(docs.sparkSession)
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(_BUCKETS, -1, np.int32)
        place[model.buckets] = np.arange(len(model.buckets))
        for piece in text_pieces(batches):
            words = split_words(piece.column("text"), NOT_ALPHANUMERIC)
            spot = place[(words.hashes % np.uint64(_BUCKETS)).astype(np.int64)]
            at = np.flatnonzero(spot >= 0)
            doc = np.searchsorted(words.first, at, "right") - 1
            pair = np.unique(doc * max(len(model.buckets), 1) + spot[at])
            doc, spot = np.divmod(pair, max(len(model.buckets), 1))
            total = np.bincount(doc, weights=model.weights[spot], minlength=piece.num_rows) + model.bias
            yield pa.RecordBatch.from_arrays([piece.column("row"), pa.array(1 / (1 + np.exp(-total)))], ["row", "score"])

    row = F.struct(*[docs[c] for c in docs.columns]) if keep_rows else F.struct(docs[id_col].alias("doc_id"))
    texts = docs.select(row.alias("row"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    found = texts.mapInArrow(score, T.StructType([texts.schema["row"]]).add("score", "double"))
    return found if keep_rows else found.select("row.doc_id", "score")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt without the labels and texts of every fourth fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = learn_toxicity(docs.where(fold(F.col("doc_id"), 4) != 2), labels.where(fold(F.col("doc_id"), 4) != 2))
    return toxicity_scores(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))

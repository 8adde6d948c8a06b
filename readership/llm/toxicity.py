"""Toxicity scores by a factorization machine over hashed terms.

A linear model adds up words one by one. The factorization machine also learns, through a
short vector per term, which pairs of terms are toxic together, such as an insult beside the
name of a group. Terms are whole lower-case words hashed to ``BUCKETS``; a document counts
each term once, so a long text is judged by what it says and not by its length.

The model is fitted on a sample of at most ``SAMPLE_ROWS`` labelled documents, taken by a hash
of their ids. Terms enter it when their presence tells the labels apart beyond chance, either
in all texts or in those with another such term: the name of a group may say nothing alone, but
much beside an insult. ``BUCKETS`` bounds the model whatever the size of the corpus. Every
document is scored, over its whole text.

Rules: a null text counts as the empty text and gets the score of a text without known terms;
rows with a null label or id are not learned from. Without labels of both kinds nothing can
be learned, and all scores are 0. An empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readership.llm.rows import slices, table, text_of, texts

BUCKETS = 1 << 20
SAMPLE_ROWS = 20_000
FACTORS = 8
#: Least G statistic of a term against the labels; chance reaches it for one term in 100,000.
LEAST_G = 20
TOXIC_FROM = 0.7
_WORD = re.compile(r"\w+")


def hashed_terms(text: str) -> np.ndarray:
    """The distinct hashed terms of a text."""
    words = {w for w in _WORD.findall(text.lower())}
    return np.unique(np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) % BUCKETS for w in words), dtype=np.int64, count=len(words)))


@dataclass(frozen=True)
class Model:
    """``index`` maps a hashed term to its row in ``weights`` and ``vectors``, or to -1."""

    index: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, terms: np.ndarray) -> float:
        rows = self.index[terms]
        rows = rows[rows >= 0]
        v = self.vectors[rows]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v ** 2).sum(axis=0)).sum())
        return float(_sigmoid(self.bias + float(self.weights[rows].sum()) + pairs))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(rows: list[np.ndarray], toxic: np.ndarray, n_terms: int, epochs: int = 30, rate: float = 0.1, shrink: float = 1e-3) -> tuple:
    """Bias, weights and vectors of a factorization machine, by AdaGrad on the logistic loss.

    ``rows`` holds each document's term numbers below ``n_terms``, each once.
    """
    dice = np.random.default_rng(7)
    rare = np.sqrt((1 - toxic.mean()) / toxic.mean())  # what the rarer label weighs
    bias, w, v = float(np.log((toxic.mean() + 1e-3) / (1 - toxic.mean() + 1e-3))), np.zeros(n_terms), dice.normal(0, 0.02, (n_terms, FACTORS))
    seen_b, seen_w, seen_v = 1e-8, np.full(n_terms, 1e-8), np.full((n_terms, FACTORS), 1e-8)
    column = np.empty(n_terms, dtype=np.int64)
    for _ in range(epochs):
        order = dice.permutation(len(rows))
        for start in range(0, len(order), 128):
            some = order[start:start + 128]
            terms = np.concatenate([rows[i] for i in some])
            own = np.flatnonzero(np.bincount(terms, minlength=n_terms))
            column[own] = np.arange(len(own))
            holds = np.zeros((len(some), len(own)), dtype=np.float32)  # which of these documents holds which of their terms
            holds[np.repeat(np.arange(len(some)), [len(rows[i]) for i in some]), column[terms]] = 1
            held = holds @ np.c_[w[own], (v[own] ** 2).sum(axis=1), v[own]].astype(np.float32)
            sums = held[:, 2:].astype(float)
            raw = bias + held[:, 0] + 0.5 * ((sums ** 2).sum(axis=1) - held[:, 1])
            error = (_sigmoid(raw) - toxic[some]) * np.where(toxic[some], rare, 1) / len(some)
            slope = holds.T @ np.c_[error, error[:, None] * sums].astype(np.float32)
            slope_w = slope[:, 0] + shrink * w[own] / len(some)
            slope_v = slope[:, 1:] - slope[:, :1] * v[own] + shrink * v[own] / len(some)
            seen_b += error.sum() ** 2
            seen_w[own] += slope_w ** 2
            seen_v[own] += slope_v ** 2
            bias -= rate * error.sum() / np.sqrt(seen_b)
            w[own] -= rate * slope_w / np.sqrt(seen_w[own])
            v[own] -= rate * slope_v / np.sqrt(seen_v[own])
    return bias, w, v


def _told(n: np.ndarray, hits: np.ndarray, rate: float) -> np.ndarray:
    """G statistic of terms in ``n`` texts, ``hits`` of them toxic, where ``rate`` of all are."""
    share = lambda seen, expected: seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))
    return 2 * (share(hits, n * rate) + share(n - hits, n * (1 - rate)))


def telling_terms(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Numbers of the terms that tell the labels apart, alone or beside one that does so alone.

    Beside others a term has as many chances as there are others, so more is asked of it there.
    """
    terms, doc = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    size = int(terms.max(initial=-1)) + 1

    def told(terms: np.ndarray, hits: np.ndarray, rate: float, tries: int = 1) -> np.ndarray:
        n, hits = np.bincount(terms, minlength=size), np.bincount(hits, minlength=size)
        seen = np.flatnonzero(n)
        return seen[_told(n[seen], hits[seen], rate) >= LEAST_G + 2 * np.log(tries)]

    alone = told(terms, terms[toxic[doc] == 1], toxic.mean())
    found = np.zeros(size, dtype=bool)
    found[alone] = True
    holds = np.flatnonzero(found[terms])
    holds = holds[np.argsort(terms[holds], kind="stable")]
    for some in np.split(doc[holds], np.flatnonzero(np.diff(terms[holds])) + 1):
        hits = some[toxic[some] == 1]
        if 0 < len(hits) < len(some):
            found[told(np.concatenate([rows[i] for i in some]), np.concatenate([rows[i] for i in hits]), len(hits) / len(some), len(alone))] = True
    return np.flatnonzero(found)


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
          sample_rows: int = SAMPLE_ROWS) -> Model | None:
    """Fit on at most ``sample_rows`` of the labelled documents; None if a label is missing altogether."""
    rows = labels.where(F.col(id).isNotNull() & F.col(label).isNotNull()).select(F.col(id).alias("id"), F.col(label).cast("int").alias("toxic"))
    sample = rows.orderBy(F.xxhash64("id"), "toxic").limit(sample_rows)  # its size is bounded, so it may be broadcast

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([hashed_terms(t) for t in texts(batch)], pa.list_(pa.int32()))], ["toxic", "terms"])

    chosen = docs.select(F.col(id).alias("id"), text_of(text).alias("text")).join(F.broadcast(sample), "id").select("toxic", "text")
    chosen = chosen.mapInArrow(terms, "toxic int, terms array<int>").toArrow().combine_chunks()  # at most sample_rows
    toxic = chosen.column("toxic").to_numpy()
    if not toxic.any() or toxic.all():
        return None
    lists = chosen.column("terms").combine_chunks()
    words, numbers = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    rows = np.split(numbers.astype(np.int32), np.cumsum(lists.value_lengths().to_numpy())[:-1])
    known = words[telling_terms(rows, toxic)]
    index = np.full(BUCKETS, -1, dtype=np.int32)
    index[known] = np.arange(len(known))
    small = [index[words[r]] for r in rows]
    return Model(index, *fit([r[r >= 0] for r in small], toxic, len(known)))


def score(docs: DataFrame, model: Model | None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher: more likely toxic) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS bounds its size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in slices(batches):
            scores = [fitted.score(hashed_terms(t)) if fitted else 0.0 for t in texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("id"), text_of(text).alias("text")).mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id)


def held_out(id: str, folds: int = 3, fold: int = 1):
    """Whether a row is kept from training, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every stored document, learned from two thirds of the labelled ones."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    scores = score(docs, train(docs, labels.where(~held_out("doc_id"))))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The documents that score below ``toxic_from``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels, id, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in slices(batches):
            if fitted:
                batch = batch.filter(pa.array([fitted.score(hashed_terms(t or "")) < toxic_from for t in texts(batch, text)], pa.bool_()))
            yield batch

    return docs.mapInArrow(run, docs.schema)

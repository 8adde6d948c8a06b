"""Language identification by multinomial naive Bayes over hashed character n-grams.

Every run of one to three characters of the lower-case text, with blanks for anything that is
no letter, counts in one of ``BUCKETS`` buckets. Spark adds up the counts of all labelled
documents by language; the model is one column of log-probabilities per language and is
broadcast, its size being ``BUCKETS`` times the number of languages. Texts are scored in
numpy, many at once, by looking up only the buckets that they hold.

Rules: a text that is null or has no letter is ``und`` with score 0. Rows with a null language
are not learned from. The score is the winner's share of the probability, which long texts
push towards 1; equal candidates go to the first in alphabetical order. Without any labelled
text all predictions are ``und``. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readership.llm.rows import slices, table, text_of, texts

BUCKETS = 1 << 16
UNKNOWN = "und"
_OTHER = re.compile(r"[\W\d_]+")


def grams(documents: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the texts, and where each text's n-grams begin."""
    clean = [f" {_OTHER.sub(' ', t.lower()).strip()} " for t in documents]
    letters = np.frombuffer("".join(clean).encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
    lengths = np.array([len(t) for t in clean], dtype=np.int64)
    ends = np.cumsum(lengths)
    two = np.roll(letters, -1)
    three = np.roll(letters, -2)
    last = np.zeros(len(letters), dtype=np.int64)  # characters left in the text, at most 2
    last[ends - 1], last[ends - 2] = 2, 1
    found = np.empty((len(letters), 3), dtype=np.int64)
    for n, parts in enumerate(((letters,), (letters, two), (letters, two, three))):
        key = np.full(len(letters), n + 1, dtype=np.uint64)
        for part in parts:
            key = (key ^ part) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        found[:, n] = np.where(last + n > 2, -1, (key >> np.uint64(40)) % np.uint64(BUCKETS))
    return found.ravel(), (ends - lengths) * 3


@dataclass(frozen=True)
class Model:
    languages: list[str]
    weights: np.ndarray  # log-probabilities, buckets x languages; the last row is zero
    prior: np.ndarray

    def predict(self, documents: list[str]) -> tuple[list[str], np.ndarray]:
        buckets, starts = grams(documents)
        scores = np.stack([np.add.reduceat(column[buckets], starts) for column in self.weights.T], axis=1) + self.prior
        scores -= scores.max(axis=1, keepdims=True)
        best = scores.argmax(axis=1)
        return [self.languages[i] for i in best], 1 / np.exp(scores).sum(axis=1)


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> Model | None:
    """Learn from all documents with text and language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        for batch in slices(batches, 1 << 20):
            by = {}
            for name, t in zip(texts(batch, "lang"), texts(batch)):
                by.setdefault(name, []).append(t)
            for name, some in by.items():
                found, _ = grams(some)
                counts[name] = counts.get(name, 0) + np.bincount(found + 1, minlength=BUCKETS + 1)
                rows[name] = rows.get(name, 0) + len(some)
        for name, total in counts.items():
            total[0] = rows[name]  # bucket -1 holds the number of documents
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at - 1), pa.array(total[at])], ["lang", "bucket", "n"])

    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text"))
    sums = known.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    if sums.empty:
        return None
    languages = sorted(sums.lang.unique())
    column = {name: i for i, name in enumerate(languages)}
    counts = np.full((BUCKETS + 1, len(languages)), 0.5)
    counts[sums.bucket.to_numpy(), sums.lang.map(column).to_numpy()] += sums.n.to_numpy()
    documents, counts = counts[-1].copy(), counts[:-1]
    weights = np.append(np.log(counts / counts.sum(axis=0)), np.zeros((1, len(languages))), axis=0)
    return Model(languages, np.asfortranarray(weights), np.log(documents / documents.sum()))


def identify(docs: DataFrame, model: Model | None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``lang_pred`` and ``score`` (0 to 1) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in slices(batches, 1 << 20):
            every = texts(batch)
            names, scores = np.full(len(every), UNKNOWN, dtype=object), np.zeros(len(every))
            some = [i for i, t in enumerate(every) if fitted and any(map(str.isalpha, t))]
            if some:
                names[some], scores[some] = fitted.predict([every[i] for i in some])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["id", "lang_pred", "score"])

    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.col(id).alias("id"), text_of(text).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id)


def held_out(id: str, folds: int = 4, fold: int = 2):
    """Whether a row is kept from training, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every stored document, learned from three quarters of them."""
    docs = table(spark, root, "documents")
    found = identify(docs, train(docs.where(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")

"""Find benchmark items that leaked into documents, also edited or paraphrased copies.

Three consecutive words of an item are a seed. Where a document holds a seed that chance would
rarely produce, the item is aligned with the words around it by Smith-Waterman: a matching
word adds 1, a replaced, missing or added word takes 0.5. The similarity is the best score
divided by the item's words: 1 for a verbatim copy, about 0.7 with every fifth word replaced.

Whether a seed is rare follows from the frequencies of its words in all documents, and not
from its own frequency, as a passage that leaked into many documents is frequent itself.
Items made of common words only keep all their seeds.

Items are compared with the documents in blocks of at most ``BLOCK_BYTES`` of text, which
bounds what is broadcast; documents are never moved.

Rules: words are runs of letters and digits with ASCII letters in lower case; punctuation does
not count. Null texts and items match nothing, nor do items of fewer than three words. A pair
of document and item is reported once, with its best alignment. Empty tables give an empty
result.
"""

from __future__ import annotations

import functools
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from readership.llm.rows import encoded, keep, slices, table

SEED_WORDS = 3
SIMILAR_FROM = 0.5
BLOCK_BYTES = 16 << 20
#: Seeds are rare when chance would start them at fewer than one word in a million.
RARE = 1e-6
PENALTY = 0.5
_APART = bytes(32 if b < 128 and not chr(b).isalnum() else b for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return text.lower().translate(_APART).split() if text else []


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment score of two word sequences, and where it ends in ``passage``."""
    steps = PENALTY * np.arange(1, len(passage) + 1)
    above, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        row = np.maximum(above[:-1] + np.where(passage == word, 1.0, -PENALTY), above[1:] - PENALTY)
        row = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + steps) - steps, 0)
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top + 1
        above[1:] = row
    return best, end


class Items:
    """A block of benchmark items, prepared for looking up seeds."""

    def __init__(self, items: list[tuple[object, bytes]]):
        self.ids = [i for i, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        self.words = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(t)], dtype=np.int64) for _, t in items]
        self.seeds, self.owners, self.offsets = (np.empty(0, dtype=np.int64),) * 3

    def keys(self, words: np.ndarray) -> np.ndarray:
        """A number for each three consecutive words; -1 if one of them is in no item."""
        if len(words) < SEED_WORDS:
            return np.empty(0, dtype=np.int64)
        parts, size = [words[i:len(words) - SEED_WORDS + 1 + i] for i in range(SEED_WORDS)], len(self.vocabulary) + 1
        keys = functools.reduce(lambda key, part: key * size + part, parts)
        return np.where(functools.reduce(np.minimum, parts) > 0, keys, -1)

    def choose_seeds(self, counts: dict[bytes, int], total: int) -> None:
        share = np.ones(len(self.vocabulary) + 1)
        for word, number in self.vocabulary.items():
            share[number] = counts.get(word, 0) / max(1, total)
        found = []
        for owner, words in enumerate(self.words):
            if len(words) >= SEED_WORDS:
                chance = functools.reduce(np.multiply, (share[words[i:len(words) - SEED_WORDS + 1 + i]] for i in range(SEED_WORDS)))
                at = np.flatnonzero(chance < RARE)
                at = at if len(at) else np.arange(len(chance))
                found.append(np.stack([self.keys(words)[at], np.full(len(at), owner), at]))
        if found:
            self.seeds, self.owners, self.offsets = (rows := np.concatenate(found, axis=1))[:, np.argsort(rows[0], kind="stable")]

    def matches(self, text: bytes | None, similar_from: float) -> list[tuple[object, float, int, int]]:
        """(item id, similarity, first word, end word) of the items found in a text."""
        known = self.vocabulary.get
        words = np.array([known(w, 0) for w in words_of(text)], dtype=np.int64)
        keys = self.keys(words)
        at = np.flatnonzero(keys >= 0)
        low, high = (np.searchsorted(self.seeds, keys[at], side) for side in ("left", "right"))
        around = defaultdict(list)
        for position, a, b in zip(at[high > low], low[high > low], high[high > low]):
            for seed in range(a, b):
                around[int(self.owners[seed])].append(int(position - self.offsets[seed]))
        found = []
        for owner, starts in around.items():
            item = self.words[owner]
            slack = len(item) // 2 + 1  # inserted words move the rest of a copy
            best = (0.0, 0, 0)
            for first, last in _joined(sorted(starts), len(item) + 2 * slack):
                begin = max(0, first - slack)
                value, end = align(item, words[begin:last + len(item) + slack])
                best = max(best, (value / len(item), -max(0, begin + end - len(item)), begin + end))
            if best[0] >= similar_from:
                found.append((self.ids[owner], best[0], -best[1], best[2]))
        return found


def _joined(starts: list[int], reach: int) -> Iterator[tuple[int, int]]:
    """Runs of starts whose surroundings overlap."""
    first = last = starts[0]
    for start in starts[1:]:
        if start - last > reach:
            yield first, last
            first = start
        last = start
    yield first, last


def _blocks(benchmark: DataFrame, id: str, text: str) -> Iterator[Items]:
    held, size = [], 0
    for row in benchmark.where(F.col(text).isNotNull()).select(id, F.col(text).cast("binary")).toLocalIterator():
        if held and size + len(row[1]) > BLOCK_BYTES:
            yield Items(held)
            held, size = [], 0
        held.append((row[0], bytes(row[1])))
        size += len(row[1])
    if held:
        yield Items(held)


def _with_seeds(docs: DataFrame, items: Items, text: str) -> Items:
    """Count the items' words in all documents and choose the rare seeds."""
    shared = docs.sparkSession.sparkContext.broadcast(items.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total, known = Counter(), 0, shared.value
        for batch in slices(batches):
            every = Counter()
            for t in encoded(batch):
                every.update(words_of(t))
            total += every.total()
            counts.update({w: n for w, n in every.items() if w in known})
        yield pa.RecordBatch.from_arrays([pa.array([None, *counts], pa.binary()), pa.array([total, *counts.values()], pa.int64())], ["word", "n"])

    rows = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {None if r.word is None else bytes(r.word): r.n for r in rows}
    items.choose_seeds(counts, counts.get(None, 0))
    return items


def leaks(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id",
          item_text: str = "text", similar_from: float = SIMILAR_FROM) -> DataFrame:
    """One row per document and item found in it: ids, ``similarity``, ``first_word``, ``end_word``."""
    spark = docs.sparkSession
    schema = (f"{id} {docs.schema[id].dataType.simpleString()}, {item_id} {benchmark.schema[item_id].dataType.simpleString()}, "
              "similarity double, first_word bigint, end_word bigint")
    result = spark.createDataFrame([], schema)
    for items in _blocks(benchmark, item_id, item_text):
        shared = spark.sparkContext.broadcast(_with_seeds(docs, items, text))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                ids = batch.column(0).to_pylist()
                rows = [(i, *m) for i, t in zip(ids, encoded(batch)) for m in shared.value.matches(t, similar_from)]
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        kinds = [_arrow(docs.schema, id), _arrow(benchmark.schema, item_id), pa.float64(), pa.int64(), pa.int64()]
        names = [id, item_id, "similarity", "first_word", "end_word"]
        found = docs.select(F.col(id), F.col(text).cast("string").alias("text")).mapInArrow(run, schema)
        result = result.unionByName(keep(found))
    return result


def _arrow(schema: StructType, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(schema[column].dataType)


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                  similar_from: float = SIMILAR_FROM) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for items in _blocks(benchmark, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(_with_seeds(docs, items, text))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                yield batch.filter(pa.array([not shared.value.matches(t, similar_from) for t in encoded(batch, text)], pa.bool_()))

        docs = keep(docs.mapInArrow(run, docs.schema))
    return docs


def leaks_report(spark: SparkSession, root: str) -> DataFrame:
    """Which stored documents hold which benchmark items, and how closely."""
    return leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))

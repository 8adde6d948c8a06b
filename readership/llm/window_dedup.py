"""Remove passages that repeat anywhere in the corpus, found by a count-min prefilter.

A passage is ``WINDOW`` consecutive words. The anchor of a window (see ``anchors``) occurs at
least as often as the window itself. The first pass counts anchors in a count-min sketch:
every partition adds up its own cells, Spark merges them, and the least of an anchor's cells
is never below the true count. The second pass keeps only windows whose anchor is estimated
to repeat and groups those exactly, so nothing that repeats is lost.

The merged sketch is sent to all executors as one bit per cell (repeated or not), so its size
is ``SKETCH_ROWS`` times ``sketch.CELLS`` bits however large the corpus is. More anchors than cells only
let more windows through to the exact pass.

Rules: words are runs without ASCII white space and are compared unchanged. Every copy of a
repeated window is removed, the first one too; windows are judged on the input. A null text
has no words. Rows that repeat both id and text are two documents. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readership.llm.anchors import Runs, blocks, covered, find_runs
from readership.llm.rows import encoded, keep, slices, table, text_of
from readership.llm.sketch import CELLS, as_bits, count_anchors, repeated

WINDOW = 35
GRAM = 10
SKETCH_ROWS = 2


def _word_runs(documents: list[bytes], window: int) -> Iterator[tuple[list, np.ndarray, Runs]]:
    """Runs of equal-anchor windows: the blocks' parts, the parts' ends and the runs."""
    words = [np.fromiter(map(xxhash.xxh64_intdigest, d.split()), dtype=np.uint64) for d in documents]
    for block in blocks([len(w) for w in words], window):
        ends = np.cumsum([end - start for _, start, end in block])
        yield block, ends, find_runs(np.concatenate([words[s][start:end] for s, start, end in block]), ends, window, min(GRAM, window))


def _runs(docs: DataFrame, bits: bytes, window: int, hashes: bool = False) -> DataFrame:
    """Runs whose anchor is marked in ``bits``, on demand with a hash of each of their windows."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for block, ends, runs in _word_runs(encoded(batch), window):
                some = repeated(shared.value, runs.anchor)
                first, count = runs.first[some], runs.count[some]
                part = np.searchsorted(ends, first, "right")
                sequence, _, end = np.array(block).T[:, part]
                columns = [batch.column(0).take(pa.array(sequence)), batch.column(1).take(pa.array(sequence)), pa.array(first - (ends[part] - end)), pa.array(count),
                           pa.array(runs.anchor[some].view(np.int64)), pa.array(runs.content(first, first + count + window - 1).view(np.int64))]
                if hashes:
                    offsets = np.r_[0, np.cumsum(count)]
                    starts = np.repeat(first - offsets[:-1], count) + np.arange(offsets[-1])
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(runs.content(starts, starts + window).view(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, ["id", "print", "first", "count", "anchor", "content", "windows"][:len(columns)])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, print bigint, first bigint, count bigint, anchor bigint, content bigint" + ", windows array<bigint>" * hashes)


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where repeated windows start: runs of ``count`` starts from word ``first``.

    ``docs`` has the columns ``id``, ``print`` (a hash of the text) and ``text``. Runs that occur
    twice as a whole are told by their content. Only where runs with the same anchor differ,
    their windows are grouped one by one.
    """
    runs = _runs(docs, count_anchors(docs, lambda documents: _word_runs(documents, window), SKETCH_ROWS), window)
    kinds = runs.groupBy("anchor", "content").agg(F.count("*").alias("n"))
    whole = runs.join(kinds.where("n > 1"), ["anchor", "content"]).select("id", "print", "first", "count")

    contested = kinds.groupBy("anchor").count().where("count > 1").select(F.expr(f"pmod(anchor, {CELLS})").alias("cell"))
    edges = _runs(docs, as_bits(contested), window, hashes=True).groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.any_value(F.struct("id", "print", "first", "windows")).alias("one"))
    edges = keep(edges.select("anchor", "n", "one.*"))
    often = edges.select("anchor", "n", F.explode("windows").alias("window")).groupBy("anchor", "window").agg(F.sum("n").alias("n")).where("n > 1")
    single = edges.where("n = 1").select("id", "print", "first", "anchor", F.posexplode("windows").alias("at", "window"))
    single = single.join(often.drop("n"), ["anchor", "window"]).select("id", "print", (F.col("first") + F.col("at")).alias("first"), F.lit(1).cast("long").alias("count"))
    return whole.unionByName(single)


def remove_repeated(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``id``, ``n_words``, ``n_removed`` and ``kept_text`` (words joined by a blank) of every document."""
    every = docs.select(F.col(id).alias("id"), F.xxhash64(text_of(text)).alias("print"), text_of(text).alias("text"))
    found = repeated_windows(every, window).groupBy("id", "print").agg(F.collect_list(F.struct("first", "count")).alias("runs"))
    d, r = every.alias("d"), found.alias("r")
    joined = d.join(r, F.col("d.id").eqNullSafe(F.col("r.id")) & (F.col("d.print") == F.col("r.print")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            total, removed, kept = [], [], []
            for document, runs in zip(encoded(batch), batch.column(2)):
                words = document.split()
                if runs.is_valid:
                    left = [words[i] for i in np.flatnonzero(~covered(runs, window, len(words)))]
                else:
                    left = words
                total.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept_text"])

    kind = docs.schema[id].dataType.simpleString()
    return joined.select("d.id", "d.text", "r.runs").mapInArrow(
        cut, f"id {kind}, n_words bigint, n_removed bigint, kept_text string").withColumnRenamed("id", id)


def repeated_windows_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of every stored document repeats elsewhere, and a digest of what is left."""
    found = remove_repeated(table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

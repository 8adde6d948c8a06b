"""A count-min sketch of window anchors, merged by Spark and held as one bit per cell."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readership.llm.rows import encoded, slices

CELLS = 1 << 27
_CHUNK = 1 << 20


def cells(anchors: np.ndarray, rows: int) -> np.ndarray:
    """The cell of each anchor in every row of the sketch."""
    return np.stack([(anchors >> np.uint64(32 * row)) % np.uint64(CELLS) + np.uint64(row * CELLS) for row in range(rows)]).astype(np.int64)


def repeated(bits: bytes, anchors: np.ndarray) -> np.ndarray:
    """Which anchors may have been counted more than once; the others certainly were not."""
    held = np.frombuffer(bits, dtype=np.uint8)
    at = cells(anchors, len(held) * 8 // CELLS)
    return (held[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool).all(axis=0)


def count_anchors(docs: DataFrame, runs_of: Callable, rows: int) -> bytes:
    """Count the anchors of all texts. Every partition adds up its own cells before they are merged."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            anchors = [runs.anchor for _, _, runs in runs_of(encoded(batch))]
            if anchors:
                found, n = np.unique(cells(np.concatenate(anchors), rows), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["cell", "n"])

    counts = docs.select("text").mapInArrow(count, "cell bigint, n bigint")
    return as_bits(counts.groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1"), rows)


def as_bits(found: DataFrame, rows: int = 1) -> bytes:
    """One bit for each cell, set for those in the column ``cell``; ``rows * CELLS / 8`` bytes."""

    def pack(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        held = np.zeros(_CHUNK, dtype=bool)
        held[pdf.cell % _CHUNK] = True
        return pd.DataFrame({"chunk": [key[0]], "bits": [np.packbits(held, bitorder="little").tobytes()]})

    chunks = found.select("cell", F.expr(f"cell div {_CHUNK}").alias("chunk")).groupBy("chunk").applyInPandas(pack, "chunk bigint, bits binary")
    bits = np.zeros(rows * CELLS // 8, dtype=np.uint8)
    for row in chunks.toLocalIterator():
        bits[row.chunk * _CHUNK // 8:(row.chunk + 1) * _CHUNK // 8] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits.tobytes()

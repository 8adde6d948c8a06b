"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Fingerprints are 64 bits; two documents are linked when at most ``max_bits`` of them differ.
Links are found by meeting in the middle: every distinct fingerprint emits all variants
within half the distance, and fingerprints that share a variant are near each other. So
that an odd distance halves too, each variant leaves out one third of the bits. Two
fingerprints that differ in three bits either differ in exactly one bit of some third, and
then meet with one flipped bit on each side of the rest, or in three bits of the same third,
and then agree on the rest unflipped. Every candidate link is verified on the full
fingerprints.

Within a group of fingerprints that share a variant, those equal in the left-out third are
all near each other and are linked to their first only, so links grow with the group and
not with its square, while every component stays whole.

Rules: letters A-Z count as a-z, words are runs without ASCII white space, repeated shingles
count each time. A text with fewer words than a shingle is one shingle; a text without words,
or a null text, has fingerprint zero and is linked like any other. Components are named by
their smallest id; rows without an id join a component but never name it, unless none of its
rows has an id. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readership.llm.components import components
from readership.llm.rows import encoded, keep, slices, table, text_of

HASH_SEED = 42
#: The thirds of the 64 bits that variants leave out in turn.
THIRDS = tuple(np.uint64(sum(1 << bit for bit in range(first, 64, 3))) for first in range(3))
_PART = 1 << 14


def fingerprint(text: bytes, shingle: int) -> int:
    """Bits that are set in over half of the text's shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _PART):
        part = hashes[start:start + _PART].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (64 bits in a long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([fingerprint(t, shingle) for t in encoded(batch)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("id"), text_of(text).alias("text")).mapInArrow(run, f"id {kind}, fingerprint bigint")


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (group, variant, fingerprint). Groups 0 to 2 flip up to one bit, 3 to 5 none."""
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        for start in range(0, len(prints), 4096):
            part = prints[start:start + 4096]
            for group, third in enumerate(THIRDS):
                flips = np.array([0] + [1 << bit for bit in range(64) if not int(third) >> bit & 1], dtype=np.uint64)
                rest = part & ~third
                variants = np.concatenate([(rest[:, None] ^ flips).ravel(), rest])
                owners = np.concatenate([np.repeat(part, len(flips)), part])
                groups = np.full(len(variants), group, dtype=np.int8)
                groups[-len(rest):] += 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array(groups), pa.array(variants.view(np.int64)), pa.array(owners.view(np.int64))],
                    ["part", "variant", "fingerprint"])


def _near(part: np.ndarray, variant: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Links (2 x n) between fingerprints of rows that lie together by part and variant."""
    bucket = np.cumsum(np.r_[False, (part[1:] != part[:-1]) | (variant[1:] != variant[:-1])])
    shared = np.bincount(bucket)[bucket] > 1
    part, prints, bucket = part[shared], prints[shared], bucket[shared]
    if not len(part):
        return np.empty((2, 0), dtype=np.uint64)
    left_out = prints & np.array(THIRDS)[part % 3]
    order = np.lexsort((prints, left_out, bucket))
    prints, left_out, bucket = prints[order], left_out[order], bucket[order]
    first = np.r_[True, (bucket[1:] != bucket[:-1]) | (left_out[1:] != left_out[:-1])]
    found = [np.stack([prints[first][np.cumsum(first) - 1], prints])[:, ~first]]
    prints, bucket = prints[first], bucket[first]
    at, step = np.arange(len(prints)), 0
    while len(at):
        step += 1
        at = at[at + step < len(prints)]
        at = at[bucket[at + step] == bucket[at]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        found.append(np.stack([prints[near], prints[near + step]]))
    return np.unique(np.concatenate(found, axis=1), axis=1)


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints within ``max_bits`` (2 or 3)."""
    if max_bits not in (2, 3):
        raise ValueError("max_bits must be 2 or 3")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = [batch.column(i).to_numpy() for i in range(3)]
            if held is not None:
                rows = [np.concatenate(pair) for pair in zip(held, rows)]
            if not len(rows[0]):
                continue
            last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
            cut = last[-1] + 1 if len(last) else 0  # the last variant may go on in the next batch
            held = [column[cut:] for column in rows]
            yield links([column[:cut] for column in rows])
        if held is not None:
            yield links(held)

    def links(rows: list[np.ndarray]) -> pa.RecordBatch:
        found = _near(rows[0], rows[1], rows[2].view(np.uint64), max_bits) if len(rows[0]) else np.empty((2, 0), np.uint64)
        return pa.RecordBatch.from_arrays([pa.array(side.view(np.int64)) for side in np.ascontiguousarray(found)], ["a", "b"])

    variants = prints.select("fingerprint").mapInArrow(_variants, "part tinyint, variant bigint, fingerprint bigint")
    dealt = variants.repartition("part", "variant").sortWithinPartitions("part", "variant")
    return dealt.mapInArrow(link, "a bigint, b bigint").distinct()


def near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``id``, ``fingerprint`` (16 hexadecimal digits), ``component_id``."""
    prints = keep(fingerprints(docs, id, text, shingle))
    nodes = keep(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    roots = components(near_links(nodes, max_bits))
    nodes = keep(nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    names = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = nodes.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents, with only the one of smallest id left of every component.

    Rows without an id stay, as nothing tells them apart.
    """
    found = near_copies(docs, id, text, shingle, max_bits)
    leaving = found.where(F.col(id) != F.col("component_id")).select(F.col(id).alias("leaving")).distinct()
    return docs.join(leaving, docs[id] == leaving.leaving, "left_anti")


def near_copies_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every stored document."""
    return near_copies(table(spark, root, "documents"))

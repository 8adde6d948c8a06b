"""Exact deduplication of an arriving batch against an immutable snapshot.

The snapshot keeps a static binary-fuse filter per bucket of text digests. Digests of the
batch are screened by these filters: what the filter does not know is new, and only the
rest is joined with the exact buckets. Copies inside the batch are grouped on their own.
Before a row counts as a copy, its text is compared byte by byte with the row that stays.

Rules: texts are equal when identical; a null text counts as the empty text. Of equal texts
the row with the largest id stays; rows without an id lose against rows with one. Rows that
repeat both id and text count as copies of one another and are reported as kept together,
while ``distinct_documents`` returns exactly one of them. An empty table gives an empty result.
Other columns are carried along whatever their names are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readership.llm import binary_fuse
from readership.llm.rows import keep, table, text_of

KEYS_PER_FILTER = 1 << 13


@dataclass(frozen=True)
class Snapshot:
    """Digest groups of the stored documents, with a filter for each bucket of digests."""

    groups: DataFrame  # bucket, digest, keep_id, size
    filters: DataFrame  # bucket, filter
    buckets: int


def _keyed(docs: DataFrame, id: str, text: str) -> DataFrame:
    return docs.select(F.col(id).alias("id"), text_of(text).alias("text"), F.struct("*").alias("row")).withColumn(
        "digest", F.unhex(F.sha2("text", 256)))


def _text(side: str, text: str):
    """The text within ``row``, so that it is not moved twice."""
    return F.coalesce(F.col(f"{side}.row").getField(text).cast("string"), F.lit(""))


def _grouped(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("size"))


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket")


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in digests), dtype="<u8")


def build_snapshot(digests: DataFrame, keys_per_filter: int = KEYS_PER_FILTER) -> Snapshot:
    """Freeze the digests (columns ``id``, ``digest``) of stored documents.

    Buckets are dealt by a hash of the distinct digests, so they stay near
    ``keys_per_filter`` however often a text is repeated.
    """
    groups = keep(_grouped(digests))
    buckets = max(1, -(-groups.count() // keys_per_filter))
    groups = groups.select(_bucket(buckets), "*")

    def build(key, pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": [key[0]], "filter": [binary_fuse.build(_keys(pdf.digest))]})

    filters = groups.select("bucket", "digest").groupBy("bucket").applyInPandas(build, "bucket int, filter binary")
    return Snapshot(groups, filters, buckets)


def screen(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add ``maybe_known``: false means that the snapshot certainly lacks the digest."""

    def test(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        known = np.zeros(len(left), dtype=bool)
        if len(right) and len(left):
            known = binary_fuse.contains(right["filter"].iloc[0], _keys(left.digest))
        return left.drop(columns="bucket").assign(maybe_known=known)

    incoming = groups.select(_bucket(snapshot.buckets), "digest", "keep_id", "size")
    schema = f"digest binary, keep_id {groups.schema['keep_id'].dataType.simpleString()}, size bigint, maybe_known boolean"
    return incoming.groupBy("bucket").cogroup(snapshot.filters.groupBy("bucket")).applyInPandas(test, schema)


def merge(batch: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Digest groups of snapshot and batch (``id``, ``digest``) together."""
    screened = keep(screen(_grouped(batch), snapshot))
    columns = ["digest", "keep_id", "size"]
    old, new = snapshot.groups.select(*columns).alias("old"), screened.where("maybe_known").select(*columns).alias("new")
    both = old.join(new, F.col("old.digest") == F.col("new.digest"), "full_outer").select(
        F.coalesce("old.digest", "new.digest").alias("digest"),
        F.greatest("old.keep_id", "new.keep_id").alias("keep_id"),
        (F.coalesce("old.size", F.lit(0)) + F.coalesce("new.size", F.lit(0))).alias("size"))
    return both.unionByName(screened.where("not maybe_known").select(*columns))


def _staying(docs: DataFrame, id: str, text: str) -> tuple[DataFrame, DataFrame]:
    """The keyed documents, and for each repeated text the one row that stays.

    The earlier half of the ids is the snapshot and the later half is the arriving batch.
    """
    keyed = _keyed(docs, id, text)
    digests = keep(keyed.select("id", "digest"))
    middle = digests.agg(F.percentile_approx("id", 0.5)).first()[0]
    late = F.col("id").isNull() | (F.col("id") > F.lit(middle))
    groups = merge(digests.where(late), build_snapshot(digests.where(~late)))
    repeated = groups.where("size > 1").alias("g")
    staying = keyed.drop("text").alias("d").join(
        repeated, (F.col("d.digest") == F.col("g.digest")) & F.col("d.id").eqNullSafe(F.col("g.keep_id")))
    staying = staying.select("g.digest", "g.keep_id", "g.size", _text("d", text).alias("text"), "d.row").dropDuplicates(["digest"])
    return keyed, keep(staying)


def exact_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``."""
    keyed, staying = _staying(docs, id, text)
    d, s = keyed.drop("row").alias("d"), staying.drop("row").alias("s")
    same = (F.col("d.digest") == F.col("s.digest")) & (F.col("d.text") == F.col("s.text"))
    keep_id = F.when(F.col("s.digest").isNull(), F.col("d.id")).otherwise(F.col("s.keep_id"))
    return d.join(s, same, "left").select(
        F.col("d.id").alias(id), keep_id.alias("keep_id"), F.coalesce("s.size", F.lit(1)).cast("long").alias("group_size"),
        F.col("d.id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("d.digest")).alias("text_sha256"))


def distinct_documents(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without copies, with all their columns."""
    keyed, staying = _staying(docs, id, text)
    d, s = keyed.drop("text").alias("d"), staying.select("digest", "text").alias("s")
    same = (F.col("d.digest") == F.col("s.digest")) & (_text("d", text) == F.col("s.text"))
    return d.join(s, same, "left_anti").select("row.*").unionByName(staying.select("row.*"))


def exact_copies_report(spark: SparkSession, root: str) -> DataFrame:
    """Which stored documents are exact copies, and which copy of each text stays."""
    return exact_copies(table(spark, root, "documents"))

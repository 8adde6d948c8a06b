"""Phrases whose words occur together far more often than their parts would suggest.

Every task counts the word sequences of its documents in weighted acyclic automata (see
``count_automaton``), one per language and about ``SHARD_WORDS`` words, and cuts them into ranges of
phrases. The ranges are dealt out, and the automata of one range are united: the counts of equal
phrases add up. A very common first word is no hot spot, as ranges are also cut by second words.
Phrases below ``fewest`` go there; their parts are at least as frequent, so none is missed later.
The counts of all parts are then composed with the phrases by joins.

A phrase can be cut into two parts after each of its words. Its score is a million times its count
squared over the product of the parts' counts, for the cut where that is lowest. A phrase is left
out if a longer candidate holds it in ``share`` percent of its occurrences or more.

Rules: A-Z count as lower case. Phrases do not cross punctuation, line ends or texts. Null texts are
empty, a null language is ``und``. Repeated rows count as often as they are there. Phrases with equal
scores are ranked by count, then by their bytes. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readership.llm import count_automaton
from readership.llm.rows import encoded, keep, slices, table, text_of, texts

LONGEST = 3
FEWEST = 10
SHARE = 50
MOST = 2000
UNKNOWN = "und"
#: Words counted in one automaton; bounds the memory of a task.
SHARD_WORDS = 1 << 22
_BREAKS = b".,;:!?\n\v\f\r"
_PLAIN = bytes.maketrans(_BREAKS + b"\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * len(_BREAKS) + b" abcdefghijklmnopqrstuvwxyz")
_BLOCK = 1 << 20


class _Numbers(dict):
    """Numbers words in the order of their arrival."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self) - 2
        return self[word]


class _Shard:
    """Words of several texts by language, as numbers."""

    def __init__(self):
        self.size = 0
        self.numbers = _Numbers({b"": -2, b"\n": -1})
        self.words: dict[str, list[np.ndarray]] = {}

    def add(self, language: str, text: bytes) -> None:
        text = text.translate(_PLAIN).replace(b"\n", b" \n ") + b" \n"
        start = 0
        while start < len(text):
            end = text.find(b" ", start + _BLOCK)
            end = len(text) if end < 0 else end
            words = np.fromiter(map(self.numbers.__getitem__, text[start:end].split(b" ")), dtype=np.int64)
            self.words.setdefault(language, []).append(words[words > -2])
            self.size += len(words)
            start = end

    def automata(self, bounds: dict[str, list[tuple[bytes, bytes]]], longest: int) -> Iterator[dict]:
        words = sorted(self.numbers.keys() - {b"", b"\n"})
        rank = np.empty(len(words) + 1, dtype=np.int64)
        rank[[self.numbers[w] for w in words]] = np.arange(len(words))
        rank[-1] = -1
        for language, parts in self.words.items():
            levels = count_automaton.count_phrases(rank[np.concatenate(parts)], longest)
            for number, part in count_automaton.cut(levels, words, bounds.get(language, [])):
                yield {"lang": language, "range": number} | count_automaton.freeze(levels, part, words)


_AUTOMATON = pa.schema([("lang", pa.string()), ("range", pa.int64()), ("words", pa.binary()), ("single", pa.binary()), ("double", pa.binary()),
                        ("arcs", pa.list_(pa.binary()))])


def _bounds(docs: DataFrame, ranges: int) -> dict[str, list[tuple[bytes, bytes]]]:
    """Word pairs that cut the phrases of all languages into about ``ranges`` equal ranges.

    Each document names the pair at one place. They decide how even the ranges are, not what is found.
    """
    at = F.pmod(F.xxhash64("text"), F.greatest(F.length("text"), F.lit(1))).cast("int")
    words = F.regexp_extract_all(F.lower(F.substring(F.col("text"), at + 1, F.lit(100))), F.lit(r"([^ \t-\r.,;:!?]+)"), 1)
    pairs = docs.select("lang", words.alias("words")).where(F.size("words") > 3).select("lang", F.col("words")[1].alias("one"), F.col("words")[2].alias("two"))
    dealt = pairs.repartitionByRange(ranges, "lang", "one", "two").groupBy(F.spark_partition_id()).agg(F.min(F.struct("lang", "one", "two")).alias("least"))
    bounds: dict[str, list[tuple[bytes, bytes]]] = {}
    for language, one, two in sorted(tuple(row.least) for row in dealt.collect()):
        bounds.setdefault(language, []).append((one.encode(), two.encode()))
    return bounds


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, fewest: int = FEWEST) -> DataFrame:
    """``lang``, ``phrase``, ``size`` (its words) and ``f`` of every phrase that occurs ``fewest`` times or more.

    The empty phrase stands for all words of a language; it may have several rows, which add up.
    """
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), text_of(text).alias("text"))
    bounds = _bounds(docs, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard()
        for batch in slices(batches):
            for language, document in zip(texts(batch, "lang"), encoded(batch)):
                shard.add(language, document)
            if shard.size >= SHARD_WORDS:
                yield from written(shard)
                shard = _Shard()
        yield from written(shard)

    def written(shard: _Shard) -> Iterator[pa.RecordBatch]:
        for automaton in shard.automata(bounds, longest):
            yield pa.RecordBatch.from_pylist([automaton], _AUTOMATON)

    def unite(automata: pa.Table) -> pa.Table:
        number: dict[bytes, int] = {}
        shards = [count_automaton.unroll(a, number) for a in automata.to_pylist()]
        words = np.array([*number, b""], dtype=object)[:-1]
        found = [("", 0, int(sum(shard[0][1].sum() for shard in shards)))]
        for size, parts in enumerate(zip(*shards), 1):
            phrases, counts = count_automaton.add_up(np.concatenate([p for p, _ in parts]), np.concatenate([c for _, c in parts]))
            often = counts >= fewest
            found += [(b" ".join(phrase).decode(), size, n) for phrase, n in zip(words[phrases[often]].tolist(), counts[often].tolist())]
        phrases, sizes, counts = zip(*found)
        return pa.table({"lang": pa.array([automata["lang"][0].as_py()] * len(found)), "phrase": phrases, "size": pa.array(sizes, pa.int64()), "f": pa.array(counts, pa.int64())})

    automata = docs.mapInArrow(count, "lang string, range bigint, words binary, single binary, double binary, arcs array<binary>")
    return automata.groupBy("lang", "range").applyInArrow(unite, "lang string, phrase string, size bigint, f bigint")


def _words(phrase: Column, first: Column, count: Column) -> Column:
    return F.array_join(F.slice(phrase, first, count), " ")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, fewest: int = FEWEST,
                 share: int = SHARE, most: int = MOST) -> DataFrame:
    """The ``most`` highest-scoring phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` is the count of the phrase, ``l`` and ``r`` those of its parts, ``n`` that of all words.
    """
    counts = keep(phrase_counts(docs, text, lang, longest, fewest))
    totals = counts.where("size = 0").groupBy("lang").agg(F.sum("f").alias("n"))
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))

    cuts = phrases.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size").cast("int") - 1)).alias("k"))
    parts = cuts.select("lang", "phrase", "a", "k", _words(F.col("words"), F.lit(1), F.col("k")).alias("first"),
                        _words(F.col("words"), F.col("k") + 1, F.col("size").cast("int")).alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        parts = parts.join(counts.where("size > 0").select("lang", F.col("phrase").alias(part), F.col("f").alias(name)), ["lang", part])
    exact = [F.col(c).cast("decimal(15,0)") for c in "alr"]
    parts = parts.withColumn("score", F.call_function("div", exact[0] * exact[0] * F.lit(1_000_000).cast("decimal(7,0)"), exact[1] * exact[2]))
    scored = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inside = F.expr("flatten(transform(sequence(2, cast(size - 1 as int)), n -> transform(sequence(1, cast(size as int) - n + 1), i -> array_join(slice(words, i, n), ' '))))")
    longer = phrases.where("size > 2").select("lang", F.explode(inside).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = scored.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {share} * a").select("lang", "phrase", "a", "cut.*")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for group in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):  # no single task ranks all phrases of a language
        own = own.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return own.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_report(spark: SparkSession, root: str) -> DataFrame:
    """The closest collocations of every language in the stored documents."""
    return collocations(table(spark, root, "documents"))

"""Find passwords, keys and tokens in documents, with DataFrame functions only.

Three patterns find secrets by their form: assignments to names such as ``password``, access
key ids, and long hexadecimal runs. Random strings without such a form are told from ordinary
identifiers by two character Markov models. Both are learned from labelled samples of all
documents, as secrets may be rare: how often a character follows another in random strings and
in ordinary words. A long string is reported
as ``random`` when its log-likelihood ratio reaches ``LEAST_RATIO``.

Rules: positions count characters (code points), the end is exclusive. Matches of one pattern
do not overlap; matches of different patterns may. A random string that overlaps a pattern's
match is not reported again. A null text counts as the empty text. Without samples of both
kinds only the patterns are used. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readership.llm.rows import table, text_of

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
LEAST_VALUE = 6
#: Natural logarithm of how much likelier a random string must be.
LEAST_RATIO = 12.0
_SPANS = "array<struct<start:int,kind:int,end:int>>"
_SYMBOLS = 128


def _once(value: Column, use) -> Column:
    """``use(value)``, where the value is worked out only once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _parts(array: Column) -> Column:
    """An array that is at hand, cut into about as many parts as each part has items."""
    return _once(F.greatest(F.ceil(F.sqrt(F.size(array))).cast("int"), F.lit(1)), lambda size: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(array) - 1) / size).cast("int")), lambda i: F.slice(array, i * size + 1, size)))


def _totals(steps: Column) -> Column:
    """Running totals of an array of numbers."""
    return F.aggregate(steps, F.array().cast("array<int>"), lambda so_far, step: F.array_append(so_far, F.coalesce(F.try_element_at(so_far, F.lit(-1)), F.lit(0)) + step))


def _spans(text: Column, pattern: str, kind: str, accept=lambda match: F.lit(True)) -> Column:
    """Accepted matches of a pattern, placed by the lengths of matches and of the gaps between.

    Appending to an array copies it, so places are added up within parts of the matches first,
    and then over the parts.
    """
    matches = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1), lambda match, gap: F.struct(
        F.length(gap).alias("gap"), F.coalesce(F.length(match), F.lit(0)).alias("length"), (match.isNotNull() & accept(match)).alias("accepted")))
    with_ends = lambda part: F.struct(part.alias("matches"), _totals(F.transform(part, lambda m: m["gap"] + m["length"])).alias("ends"))

    def place(part: Column, end: Column) -> Column:
        """The part's spans; ``end`` is where its last match ends in the text."""
        before = end - F.try_element_at(part["ends"], F.lit(-1))
        spans = F.zip_with(part["matches"], part["ends"], lambda match, end: F.when(match["accepted"], F.struct(
            (before + end - match["length"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (before + end).alias("end"))))
        return F.filter(spans, lambda s: s.isNotNull())

    def placed(parts: Column) -> Column:
        return F.flatten(F.zip_with(parts, _totals(F.transform(parts, lambda p: F.try_element_at(p["ends"], F.lit(-1)))), place))

    found = _once(matches, lambda matches: _once(F.transform(_parts(matches), with_ends), placed))
    return F.when(text.rlike(pattern), found.cast(_SPANS)).otherwise(F.array().cast(_SPANS))


def _apart(found: Column, base: Column) -> Column:
    """The spans of ``found`` that overlap none of ``base``; both are at hand and ``found`` is in order."""
    overlap = lambda a, start, end: (a["start"] < end) & (start < a["end"])

    def part_apart(part: Column) -> Column:
        near = F.filter(base, lambda b: overlap(b, F.get(part, F.lit(0))["start"], F.try_element_at(part, F.lit(-1))["end"]))
        return _once(near, lambda near: F.filter(part, lambda x: ~F.exists(near, lambda b: overlap(b, x["start"], x["end"]))))

    return F.when(F.size(found) > 0, F.flatten(F.transform(_parts(found), part_apart))).otherwise(found)


def pattern_spans(text: Column) -> Column:
    """Spans of the three patterns, by start and then in the order of ``KINDS``."""
    long = lambda match: F.length(F.regexp_extract(match, ASSIGN, 2)) >= LEAST_VALUE
    return F.array_sort(F.concat(_spans(text, ASSIGN, "assign", long), _spans(text, ACCESS, "access"), _spans(text, HEX, "hex")))


def _pair(string: Column, at: Column) -> Column:
    """Number of the two characters at a position; characters beyond ASCII share their numbers."""
    return F.ascii(F.substring(string, at, F.lit(1))) % _SYMBOLS * _SYMBOLS + F.ascii(F.substring(string, at + 1, F.lit(1))) % _SYMBOLS


def labelled_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """Strings with ``random``: the values that the patterns find, and ordinary long words."""
    every = docs.select(text_of(text).alias("text"))
    values = F.concat(F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2)), F.regexp_extract_all("text", F.lit(ACCESS), F.lit(0)))
    random = every.select(F.explode(values).alias("string")).where(F.length("string") >= LEAST_VALUE)
    words = every.select(F.explode(F.regexp_extract_all("text", F.lit(r"(?<![\w=:'\"])[A-Za-z]?[a-z_]{7,}(?=[\s.,])"), F.lit(0))).alias("string"))
    return random.withColumn("random", F.lit(True)).unionByName(words.withColumn("random", F.lit(False)))


def _forms(word: str) -> Column:
    """A word as identifiers and paths write it: size, size_size, SIZE_SIZE, sizeSize, size-size, size/size."""
    snake = F.concat_ws("_", word, word)
    return F.array(F.col(word), snake, F.upper(snake), F.concat(word, F.initcap(word)), F.concat_ws("-", word, word), F.concat_ws("/", word, word))


def train(samples: DataFrame) -> list[float] | None:
    """Log-likelihood ratio of every pair of characters, from ``string`` and ``random``.

    Every distinct string counts once, ordinary ones in each form that identifiers give them.
    """
    strings = samples.where(F.length("string") > 1).select("string", "random").distinct()
    strings = strings.select("random", F.explode(F.when(F.col("random"), F.array("string")).otherwise(_forms("string"))).alias("string"))
    pairs = strings.select("random", F.explode(F.transform(F.sequence(F.lit(1), F.length("string") - 1), lambda i: _pair(F.col("string"), i))).alias("pair"))
    rows = pairs.groupBy("random", "pair").count().collect()  # two for each pair of symbols at most
    counts = {kind: [0.5] * _SYMBOLS ** 2 for kind in (True, False)}
    for row in rows:
        counts[row.random][row.pair] += row["count"]
    if {row.random for row in rows} != {True, False}:
        return None
    from math import log
    ratio = []
    for first in range(_SYMBOLS):
        part = {kind: counts[kind][first * _SYMBOLS:(first + 1) * _SYMBOLS] for kind in counts}
        ratio += [log(a / sum(part[True])) - log(b / sum(part[False])) for a, b in zip(part[True], part[False])]
    return ratio


def secrets(docs: DataFrame, ratio: list[float] | None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``base`` (spans of the patterns) and ``spans`` (all spans) of every document."""
    rows = docs.select(F.col(id).alias("id"), text_of(text).alias("text")).withColumn("base", pattern_spans(F.col("text")))
    added = F.array().cast(_SPANS)
    if ratio:
        model = F.split(F.lit(",".join(f"{x:.3f}" for x in ratio)), ",").cast("array<float>")
        likelier = lambda match: F.aggregate(
            F.sequence(F.lit(1), F.length(match) - 1), F.lit(0.0), lambda total, i: total + F.get(model, _pair(match, i)).cast("double")) >= LEAST_RATIO
        found = _spans(F.col("text"), CANDIDATE, "random", likelier)
        rows = rows.withColumn("found", found)
        added = _apart(F.col("found"), F.col("base"))
    return rows.select(F.col("id").alias(id), "base", F.array_sort(F.concat("base", added)).alias("spans"))


def _written(spans: str) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def secrets_report(spark: SparkSession, root: str) -> DataFrame:
    """Where secrets lie in every stored document, and how many each pattern finds."""
    docs = table(spark, root, "documents")
    found = secrets(docs, train(labelled_samples(docs)))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(_written("base"), 256).alias("base_sha256"), _written("spans").alias("spans"))

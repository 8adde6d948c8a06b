"""Group the spelling variants of words: typing errors point to the form they were meant to be.

Two words are near when one inserted, deleted or replaced letter turns one into the other. They
are found with asymmetric chunks. A word of length L gives two disjoint chunks, its halves. Words
of length L or L + 1 give their positional grams of the same sizes. One edit leaves one of the
halves whole, so near words agree in a chunk whose place differs by one at most: by none before
the edit, and by one behind an inserted letter. Many words share a common first or last half. The
rule is therefore used once more on the half that holds the edit, of which a half is whole too. What
is joined is thus a word without a quarter, and few words share that. Every pair found is verified.

A word's form is its near word with the most occurrences, if it has at least ``times`` as many as
the word. Forms lead on to further forms; the last one is the root of the group.

Rules: words are compared with A-Z in lower case and all other letters unchanged. A null or empty
text has no words. Repeated rows count as often as they are there. Words as frequent as each other
are ranked by code point. An empty table gives an empty result.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readership.llm.rows import keep, text_of

LETTERS = "[A-Za-z\u00C0-\u00FF]+"
SHORTEST = 5
FEWEST = 3
TIMES = 2


def letter_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """The other columns of ``docs`` once for each run of letters in its text, as ``word``."""
    lower = F.translate(text_of(text), ascii_uppercase, ascii_lowercase)
    return docs.withColumn("word", F.explode(F.regexp_extract_all(lower, F.lit(f"({LETTERS})"), 1))).drop(text)


def frequent_words(words: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """``word`` and its occurrences ``n``, without short and rare words."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest)


def _quarters(words: DataFrame, longer: int) -> DataFrame:
    """Each word four times, cut into a ``quarter`` and the ``rest``.

    The quarters are those of a word with ``length`` letters, one of them with ``longer`` letters more.
    The whole half is the chunk; the quarter beside the one cut out is what stays whole of the other half.
    """
    length = F.length("word") - longer
    half = F.floor(length / 2)
    cuts = [c.cast("int") for c in (F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length)]
    word = F.col("word")
    return words.select("word", length.alias("length"), F.inline(F.array(*[
        F.struct(F.lit(place).alias("place"),
                 F.substring(word, cuts[place] + 1, cuts[place + 1] - cuts[place] + longer).alias("quarter"),
                 F.concat(F.substring(word, F.lit(1), cuts[place]), F.substring(word, cuts[place + 1] + longer + 1, length)).alias("rest"))
        for place in range(4)])))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (``word``, ``near``) of distinct words of ``words`` that are one edit apart, both ways round."""
    chunks = _quarters(words, 0)
    grams = chunks.unionByName(_quarters(words, 1)).withColumnsRenamed({"word": "near", "quarter": "other"})
    once = (F.length("near") > F.col("length")) | (F.col("near") > F.col("word"))
    found = chunks.join(grams, ["length", "place", "rest"]).where(once & (F.levenshtein("quarter", "other") == 1)).select("word", "near").distinct()
    return found.union(found.select("near", "word"))


def variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """From ``word`` and ``n``: also ``n_near``, ``form``, ``form_n`` and ``root``."""
    words = keep(words.select("word", "n"))
    near = near_words(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    formed = keep(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")))
    return formed.join(_roots(formed.where("form is not null").select("word", F.col("form").alias("root"))), "word", "left").withColumn(
        "root", F.coalesce("root", "word"))


def _roots(steps: DataFrame) -> DataFrame:
    """Follow ``word`` to ``root`` until no further step leads on; each pass doubles the steps taken.

    A form is always more frequent than its word, so the steps never lead back.
    """
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = keep(steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.drop("moved")
        steps = steps.drop("moved")

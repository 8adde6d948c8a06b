"""Fingerprints, collocations and spelling variants against brute force. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from readership.llm.collocations import collocations, phrase_counts
from readership.llm.piecewise_hash import fingerprint, fingerprint_of, likeness, likeness_of
from readership.llm.spelling import frequent_words, letter_runs, variants

SCHEMA = "doc_id bigint, text string, lang string, word string, n string, a string"
SYLLABLES = "an the ing éa ou st er Ra".split()


def prose(seed, count):
    dice = random.Random(seed)
    return "".join(dice.choice(SYLLABLES) + dice.choice(["", "", " ", " ", "  ", "\t", ", ", ".\n", "; "]) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    texts = [prose(i % 9, 400) for i in range(14)] + ["", None, " \t\n", "!", "The the THE the", prose(50, 60_000), "Éa éa × ÷ ñandú ñandu", "x" * 5000]
    found = [(i, t, [None, "en", "de"][i % 3], "w", None, "a") for i, t in enumerate(texts)]
    return [*found, found[2], (None, prose(3, 50), "en", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain(text):
    return (text or "").encode().lower().decode()  # A-Z alone


def phrases_by_hand(rows, longest):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", plain(text)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return counts, totals


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrase_counts(docs, rows, longest):
    counts, totals = phrases_by_hand(rows, longest)
    found = phrase_counts(docs, longest=longest, fewest=3).groupBy("lang", "phrase").agg(F.sum("f")).collect()
    wanted = {(lang, " ".join(p), n) for lang, by in counts.items() for p, n in by.items() if n >= 3}
    assert {tuple(r) for r in found if r.phrase} == wanted
    assert {r[0]: r[2] for r in found if not r.phrase and r[2]} == {k: n for k, n in totals.items() if n}


@pytest.mark.parametrize("longest, most", [(3, 2000), (4, 7)])
def test_collocations(docs, rows, empty, longest, most):
    counts, totals = phrases_by_hand(rows, longest)
    wanted = []
    for lang, by in counts.items():
        candidates = {p: a for p, a in by.items() if len(p) > 1 and a >= 5}
        inside = {q for p, a in candidates.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                  for q in [p[i:i + size]] if 100 * a >= 50 * by[q]}
        scored = [(-score, -a, " ".join(p).encode(), by[p[:k]], by[p[k:]]) for p, a in candidates.items() if p not in inside
                  for score, k in [min((1_000_000 * a * a // (by[p[:k]] * by[p[k:]]), k) for k in range(1, len(p)))]]
        wanted += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    found = collocations(docs, longest=longest, fewest=5, most=most)
    assert sorted(map(tuple, found.collect())) == sorted(wanted)
    assert collocations(empty).count() == 0


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants(spark, docs, rows, empty):
    dice = random.Random(4)
    words = {"".join(dice.choice("abé") for _ in range(dice.randint(5, 9))): 2 ** dice.randint(2, 12) for _ in range(500)}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for word, around in near.items():
        best = min(around, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 2 * words[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    found = variants(spark.createDataFrame(list(words.items()), "word string, n bigint")).select("word", "n", "n_near", "form", "form_n", "root")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        ((w, n, len(near[w]), form.get(w), words.get(form.get(w)), root(w)) for w, n in words.items()), key=str)
    runs = Counter(run for _, text, *_ in rows for run in re.findall("[A-Za-zÀ-ÿ]+", plain(text)))
    assert {tuple(r) for r in frequent_words(letter_runs(docs)).collect()} == {(w, n) for w, n in runs.items() if len(w) >= 5 and n >= 3}
    assert variants(frequent_words(letter_runs(empty))).count() == 0


def test_fingerprints_survive_edits(docs, empty):
    dice = random.Random(5)
    alike, apart = [], []
    for seed in range(60):
        text = prose(seed, dice.choice([30, 300, 3000]))
        at = dice.randrange(len(text))
        alike.append(likeness_of(fingerprint_of(text), fingerprint_of(text[:at] + "Q" + text[at + dice.randrange(5):])))
        apart.append(likeness_of(fingerprint_of(text), fingerprint_of(" ".join(str(dice.random()) for _ in range(len(text) // 18 + 1)))))
    assert min(alike) > 0.6 and max(apart) < 0.2
    half = fingerprint_of(prose(1, 3000) + prose(2, 3000)), fingerprint_of(prose(1, 3000) + prose(3, 3000))
    assert 0.35 < likeness_of(*half) < 0.65 and likeness_of(*half) == likeness_of(*half[::-1])

    printed = docs.withColumn("print", fingerprint("text"))
    assert {(r.text or "", r.print) for r in printed.collect()} == {(r.text or "", fingerprint_of(r.text or "")) for r in docs.collect()}
    assert {r[0] for r in printed.select(likeness("print", "print")).collect()} == {1.0}
    assert likeness_of(fingerprint_of(""), fingerprint_of("a")) == 0
    assert empty.select(fingerprint("text")).count() == 0


def test_fingerprint_of_a_text_longer_than_a_block(monkeypatch):
    text = prose(7, 5000)
    whole = fingerprint_of(text)
    monkeypatch.setattr("readership.llm.piecewise_hash.BLOCK", 1000)
    assert fingerprint_of(text) == whole

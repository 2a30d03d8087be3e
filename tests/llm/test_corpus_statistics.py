"""Phrases, spellings and repeated passages against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from stoplens.llm import phrases, repeats, spelling

# Made-up texts: null, empty, blank, repeated, with odd blanks and punctuation, and one very long word.
ODD = [None, "", " \t\n", "a", "a\tB  a b.a b", "é ñ é ñ,é ñ", "x" * 70_000, "one two " * 400, "one two " * 400]


def upper_to_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_collocations(rows, least, longest, top):
    counts, totals = collections.Counter(), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\f\r]", upper_to_lower(text)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for m in range(1, longest + 1):
                counts.update((lang, *words[i : i + m]) for i in range(len(words) - m + 1))
    often = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = set()
    for (lang, *words), a in often.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words) and a >= often[lang, *words[i:j]]:
                    inside.add((lang, *words[i:j]))
    found = collections.defaultdict(list)
    for (lang, *words), a in often.items():
        if (lang, *words) not in inside:
            cuts = [(1000 * a * totals[lang] // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found[lang].append((-score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]]))
    return [(lang, rank, p.decode(), -a, l, r, totals[lang], -score) for lang in found
            for rank, (score, a, p, l, r) in enumerate(sorted(found[lang])[:top], 1)]


@pytest.mark.parametrize(("least", "longest", "top"), [(3, 5, 2000), (8, 3, 7), (2, 2, 50)])
def test_collocations(spark, least, longest, top):
    random_ = random.Random(least)
    say = lambda: "".join(random_.choice("aAbcdeé") + random_.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(random_.randrange(60)))
    rows = [(say(), random_.choice(["xx", "yy", "und", None])) for _ in range(150)] + [(t, "zz") for t in ODD]
    table = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, words int")
    got = phrases.collocations(table, least=least, longest=longest, top=top)
    assert sorted(map(tuple, got.collect())) == sorted(plain_collocations(rows, least, longest, top))


def test_no_phrases_without_texts(spark):
    table = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(table).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :])


def test_spelling_forms(spark):
    random_ = random.Random(6)
    stems = ["".join(random_.choices("abé", k=random_.randrange(5, 11))) for _ in range(60)]
    words = []
    for stem in stems:
        for times in (150, 30, 6, 5, 1):
            words += [stem] * times
            at = random_.randrange(len(stem))
            stem = stem[:at] + random_.choice(["", "a", "b", "é", stem[at] + "a"]) + stem[at + 1 :]
    counts = {w: n for w, n in collections.Counter(words).items() if len(w) >= 6 and n >= 5}
    want = {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        form = best if best and counts[best] >= 5 * n else None
        want[w] = (n, len(near), form, counts.get(form))
    root = {}
    for w in want:
        root[w] = w
        while want[root[w]][2]:
            root[w] = want[root[w]][2]
    table = spark.createDataFrame([(w, 1) for w in [*words, None, ""]], "word string, n int")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_forms(table).collect()}
    assert got == {w: (*x, root[w]) for w, x in want.items()}
    assert any(root[w] != x[2] for w, x in want.items() if x[2])
    assert spelling.spelling_forms(table.limit(0)).count() == 0


def test_runs_of_letters(spark):
    table = spark.createDataFrame([(1, "Ab-ÀÉ c1×d"), (2, None), (3, "")], "word int, text string")
    assert [r.word for r in spelling.letter_runs(table).collect()] == ["ab", "ÀÉ", "c", "×d"]


def plain_kept(rows, size):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (doc, _), words in zip(rows, texts, strict=True):
        for i in range(len(words) - size + 1):
            if doc is not None:
                first[tuple(words[i : i + size])] = min(doc, first.get(tuple(words[i : i + size]), doc))
    for (doc, _), words in zip(rows, texts, strict=True):
        gone = {i + j for i in range(len(words) - size + 1) if doc is not None and first[tuple(words[i : i + size])] < doc for j in range(size)}
        yield doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("size", [50, 7, 4])
def test_repeated_passages(spark, size):
    random_ = random.Random(size)
    fresh = lambda n: [f"{random_.choice('aé')}{random_.randrange(10**6)}" for _ in range(n)]
    passages = [fresh(random_.randrange(size - 2, 3 * size)) for _ in range(12)]
    rows = []
    for k in range(200):
        words = []
        for _ in range(random_.randrange(4)):
            passage = random_.choice(passages)
            words += fresh(random_.randrange(30)) + passage[random_.randrange(3) : len(passage) - random_.randrange(3)]
        rows.append((random_.randrange(10**9), random_.choice([" ", "\n", "  "]).join(words)))
    # A text many times over, an id with two texts, rows given twice, and rows without an id.
    rows += [(k, " ".join(passages[0] * 3)) for k in (5, 5, 7, 2**40, -3)] + [(7, " ".join(passages[1] + passages[0])), (None, " ".join(passages[0] * 3))]
    rows += [(100 + k, t) for k, t in enumerate(ODD)] + [(None, None)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, tag string").repartition(5)
    got = sorted(map(tuple, repeats.remove_repeats(table, size=size).collect()), key=repr)
    assert got == sorted(plain_kept(rows, size), key=repr)
    assert sum(r[2] for r in got) > 1000
    assert repeats.remove_repeats(table.limit(0)).count() == 0

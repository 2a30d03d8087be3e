"""Rows that share ids, texts or everything: none is lost and none is doubled. All rows are made up for the tests."""

from __future__ import annotations

import collections
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from stoplens.llm import jaccard_join, mixing, neighbours


def said(seed, n=60):
    random_ = random.Random(seed)
    return " ".join(f"w{random_.randrange(10**6)}" for _ in range(n))


def test_one_of_each_group_stays_whatever_the_ids(spark):
    rows = [(1, said(1)), (1, said(2)), (2, said(1) + " end"), (2, said(3)), (None, said(4)), (None, said(5)), (3, said(4)),
            (4, said(6)), (4, said(6)), (4, said(6)), (5, None), (5, None), (6, ""), (None, said(5))]
    docs = spark.createDataFrame([(*r, k) for k, r in enumerate(rows)], "doc_id long, text string, n int").repartition(3)
    left = jaccard_join.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    got = collections.Counter((r.doc_id, r.text) for r in left.collect())
    assert got == collections.Counter([(1, said(1)), (1, said(2)), (2, said(3)), (None, said(4)), (None, said(5)), (4, said(6)), (5, None), (5, None), (6, "")])
    assert jaccard_join.drop_near_duplicates(docs.limit(0)).count() == 0


def test_mixing_counts_each_row(spark):
    rows = [(1, said(1), "a"), (1, said(1), "a"), (1, said(1), "b"), (1, said(2), "a"), (None, said(3), None), (None, said(3), None), (2, None, "a"), (2, None, "a")]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, source string, lang string")
    got = mixing.words_taken(docs, block_words=4).collect()
    assert sorted((r.doc_id or 0, r["size"], r.source_size) for r in got) == sorted((r[0] or 0, 60 if r[1] else 0, {"a": 180, "b": 60, None: 120}[r[2]]) for r in rows)
    mixed = mixing.mixed_documents(docs, block_words=4).collect()
    taken = collections.Counter()
    for r in mixed:
        taken[r.source] += len(r.text.split())
    target = {r.source_size: r.target for r in got}
    assert sum(taken.values()) == sum(r.taken for r in got)
    assert all(abs(taken[s] - target[n]) <= 8 for s, n in {"a": 180, "b": 60, None: 120}.items())


def test_neighbours_with_ties_and_repeats(spark):
    # Vectors of small whole numbers, so that many are equally far; one is there three times.
    random_ = np.random.default_rng(3)
    vectors = [v for v in random_.integers(-1, 2, size=(260, 3)).astype(float).tolist() if any(v)]
    rows = [*enumerate(vectors), (0, vectors[0]), (0, vectors[0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.score, r.vec_id))
    for q in range(0, len(vectors), 20):
        far = sorted((float(np.linalg.norm(np.subtract(v, vectors[q]))), k) for k, v in enumerate(vectors) if k != q)
        assert got[q] == far[:10]
    star = [(0, [9.0, 0.0])] + [(100 - k, [9 + np.cos(a), np.sin(a)]) for k, a in enumerate([0, np.pi / 2, np.pi, -np.pi / 2] * 3)]
    star = [(k, [float(round(x)) for x in v]) for k, v in star]
    near = neighbours.nearest(spark.createDataFrame(star, table.schema), F.col("vec_id") == 0, k=5).orderBy("rank").collect()
    assert [r.vec_id for r in near] == [89, 90, 91, 92, 93]


def test_the_whole_pipeline(spark, scratch):
    syllables = {"aa": ["ka", "lo", "mi", "su"], "bb": ["str", "und", "ich", "ben"]}  # two made-up languages
    random_ = random.Random(7)
    say = lambda lang: " ".join("".join(random_.choices(syllables[lang], k=3)) for _ in range(150))
    rows = [(k, say(lang), lang, f"s{k % 3}") for k, lang in enumerate(["aa", "bb"] * 30)]
    rows += [(100, rows[0][1], "aa", "s0"), (0, rows[1][1] + " more", "bb", "s1"), (101, None, None, None), (102, "", "aa", "s0"), (103, "12 !", "bb", "s1")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in got} <= set(range(60)) and len({r.doc_id for r in got}) > 40
    assert all(r.n_tokens == len(r.token_ids) > 0 for r in got)

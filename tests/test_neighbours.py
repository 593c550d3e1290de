"""Related keywords: planted subjects, and nearest vectors against a full comparison."""

import random

import numpy as np

from newsgrain.operators.neighbours import lemma_vectors, nearest_lemmas


def test_words_of_one_subject_are_nearest(spark):
    pick = random.Random(4)
    subjects = [[f"{a}{b}ово" for b in "бвгдж"] for a in ("ко", "ма", "ту")]
    titles = [" ".join(pick.sample(pick.choice(subjects), 3)) for _ in range(300)] + ["один редкий", None]
    clean = spark.createDataFrame([(2020, t) for t in titles], "year int, title string")
    vectors = lemma_vectors(clean, spark.createDataFrame([], "word string, lemma string")).checkpoint()
    assert vectors.count() == 15
    for row in nearest_lemmas(vectors, k=4).collect():
        assert row["lemma"][:2] == row["neighbor"][:2]


def test_blocks_give_the_full_comparison(spark):
    table = np.random.default_rng(3).normal(size=(90, 8)).astype(np.float32)
    table[7] = table[8]
    names = [f"w{i:02}" for i in range(90)]
    vectors = spark.createDataFrame([(n, v.tolist()) for n, v in zip(names, table, strict=True)], "lemma string, vector array<float>")
    unit = table.astype(float) / np.linalg.norm(table.astype(float), axis=1, keepdims=True)
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -2)
    for block in (25, 1000):
        got = {(r["lemma"], r["rn"]): r for r in nearest_lemmas(vectors, 10, block).collect()}
        assert len(got) == 900
        for i, name in enumerate(names):
            best = np.sort(cosine[i])[::-1][:10]
            assert np.allclose([got[name, rn]["similarity"] for rn in range(1, 11)], best)
            assert len({got[name, rn]["neighbor"] for rn in range(1, 11)} - {name}) == 10


def test_few_lemmas(spark):
    schema = "lemma string, vector array<float>"
    assert nearest_lemmas(spark.createDataFrame([], schema)).count() == 0
    assert nearest_lemmas(spark.createDataFrame([("a", [1.0])], schema)).count() == 0

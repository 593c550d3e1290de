"""Sketch estimates within their stated error of the exact answers; similarity against brute force."""

import pytest
from pyspark.sql import functions as F

from newsgrain.operators import keywords, sketches
from newsgrain.operators.clean import clean_articles
from newsgrain.sources.tables import load


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def inputs(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    return clean_articles(load(spark, folder, "articles_raw")), load(spark, folder, "lexicon")


def test_distinct_lemmas_within_five_percent(inputs):
    clean, lex = inputs
    exact = {r["year"]: r["n"] for r in keywords.keywords_year(clean, lex).groupBy("year")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    est = {r["year"]: r["distinct_lemmas"] for r in sketches.approx_distinct_lemmas(clean, lex).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


def test_distinct_urls_within_five_percent(inputs):
    clean, _ = inputs
    exact = {(r["year"], r["month"]): r["n"] for r in clean.groupBy("year", "month")
             .agg(F.count_distinct("url").alias("n")).collect()}
    est = {(r["year"], r["month"]): r["distinct_urls"] for r in sketches.approx_distinct_urls(clean).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_top_keywords_sketch(inputs):
    clean, lex = inputs
    kw = keywords.keywords_year(clean, lex)
    freq = {(r["year"], r["lemma"]): r["freq"] for r in kw.collect()}
    kth = {}
    for r in keywords.top_keywords_per_year(kw, 20).collect():
        kth[r["year"]] = min(kth.get(r["year"], r["freq"]), r["freq"])
    got = sketches.approx_top_keywords(clean, lex, 20).collect()
    per_year = {}
    for r in got:
        per_year.setdefault(r["year"], []).append(r["lemma"])
        f = freq[(r["year"], r["lemma"])]
        assert f >= 0.9 * kth[r["year"]]
        assert abs(r["est_freq"] - f) <= 0.05 * f
    for y, lemmas in per_year.items():
        assert len(lemmas) == len(set(lemmas)) == min(20, sum(1 for k in freq if k[0] == y))

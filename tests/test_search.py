"""The search index on a few made-up articles."""

import math

from newsgrain.operators.search import build_index, search

ARTICLES = [
    ("u1", "Рынок растёт", "Рынок и цены, цены."),
    ("u2", "Погода", None),
    ("u3", "Цены на погоду", "Погода погода погода"),
    ("u2", "Погода", None),
    ("u4", "Да", "12 ..."),
]
FORMS = [("цены", "цена"), ("погоду", "погода"), ("растёт", "расти")]


def index(spark, tmp_path):
    articles = spark.createDataFrame(ARTICLES, "url string, title string, text string")
    lexicon = spark.createDataFrame(FORMS, "word string, lemma string")
    build_index(articles, lexicon, str(tmp_path / "index"))
    return str(tmp_path / "index"), lexicon


def test_scores_follow_the_formula(spark, tmp_path):
    folder, lexicon = index(spark, tmp_path)
    got = search(spark, folder, ["цены"], lexicon).collect()
    # u1 has the lemmas рынок, расти, рынок, цена, цена; u2 twice погода; u3 цена and four times погода; u4 none.
    mean = (5 + 1 + 5 + 1 + 0) / 5
    rarity = math.log(1 + (5 - 2 + 0.5) / (2 + 0.5))
    expected = [rarity * 2.2 * f / (f + 0.3 + 0.9 * 5 / mean) for f in (2, 1)]
    assert [(r["rn"], r["url"]) for r in got] == [(1, "u1"), (2, "u3")]
    assert all(math.isclose(r["score"], want) for r, want in zip(got, expected, strict=True))


def test_case_order_and_repetition_do_not_matter(spark, tmp_path):
    folder, lexicon = index(spark, tmp_path)
    asked = ["цены погода", "ПОГОДУ, цена цены", "и да", "нигде", "цены погода"]
    found = {}
    for row in search(spark, folder, asked, lexicon).collect():
        found.setdefault(row["query"], []).append((row["rn"], row["url"], round(row["score"], 9)))
    assert set(found) == set(asked[:2])
    assert found[asked[0]] == found[asked[1]]
    # Repeated articles tie and are both listed.
    assert [url for _, url, _ in found[asked[0]]].count("u2") == 2


def test_a_search_reads_the_index_alone(spark, tmp_path):
    folder, lexicon = index(spark, tmp_path)
    plan = search(spark, folder, ["рынок"], lexicon, k=1)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(lemma), EqualTo(lemma,рынок)" in plan or "In(lemma, [рынок])" in plan
    assert search(spark, folder, ["рынок"], lexicon, k=1).count() == 1


def test_more_documents_are_counted_by_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("newsgrain.operators.search.PART_DOCUMENTS", 5, raising=False)
    rows = [(f"u{i}", f"слово номер{chr(1072 + i % 32)}", "цены на рынке") for i in range(400)]
    lexicon = spark.createDataFrame(FORMS, "word string, lemma string")
    build_index(spark.createDataFrame(rows, "url string, title string, text string"), lexicon, str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/postings")
    assert len(stored.inputFiles()) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert search(spark, str(tmp_path), ["цены"], lexicon).count() == 10

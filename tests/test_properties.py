"""Laws that hold for any archive, checked on small generated ones (made up for the test)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsgrain.operators import calendar, clean, keywords, volume
from newsgrain.schemas import RAW_SCHEMA

WORDS = ["нефть", "нефти", "цены", "глава", "региона", "ёлка", "мира", "россия", "COVID-19", "XR-7", "и", "США"]
TOPICS = ["Россия", "Мир", "Экономика", "Спорт", "Бывший СССР", "Культура", "россия", "Мир "]
DATES = ["2019-01-05", "2019-12-31", "2020-02-29", "2020-1-5", "2021-02-30", "2021-07-14", "2022-05-01",
         "2023-12-31", "2024-01-01", "2018-12-31", " 2020-03-01", "2020-03-01 10:05", None, "n/a"]

record = st.tuples(
    st.sampled_from(["u1", "u2", "u3", "u4"]),
    st.one_of(st.none(), st.lists(st.sampled_from(WORDS), max_size=6).map(" ".join)),
    st.just("т"),
    st.one_of(st.none(), st.sampled_from(TOPICS)),
    st.one_of(st.none(), st.just("Наука, Футбол")),
    st.one_of(st.none(), st.sampled_from(DATES)),
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
LEXICON = [("нефти", "нефть"), ("цены", "цена"), ("региона", "регион"), ("мира", "мир")]


def collect(df):
    return sorted(tuple(r) for r in df.collect())


@SETTINGS
@given(st.lists(record, max_size=25))
def test_volume_laws(spark, rows):
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    audit = clean.row_count_audit(raw).first()
    articles = clean.clean_articles(raw)
    assert audit["raw_rows"] == len(rows)
    assert audit["raw_rows"] - audit["clean_rows"] == clean.rejected_rows(raw).count()
    monthly = volume.monthly_total(articles)
    assert sum(r["articles"] for r in monthly.collect()) == audit["clean_rows"]
    assert sum(r["total"] for r in volume.yearly_total(monthly).collect()) == audit["clean_rows"]
    per_month = {(r["year"], r["month"]): r["articles"] for r in monthly.collect()}
    tracked = {}
    for r in volume.topic_monthly(articles).collect():
        tracked[(r["year"], r["month"])] = tracked.get((r["year"], r["month"]), 0) + r["articles"]
    assert all(n <= per_month[k] for k, n in tracked.items())
    gaps = calendar.coverage_gaps(monthly).collect()
    assert len(gaps) == 60 and sum(r["articles"] for r in gaps) == audit["clean_rows"]


@SETTINGS
@given(st.lists(record, max_size=25))
def test_keyword_laws(spark, rows):
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    lex = spark.createDataFrame(LEXICON, "word string, lemma string")
    articles = clean.clean_articles(raw)
    kw = keywords.keywords_year(articles, lex)
    assert collect(kw) == collect(keywords.keywords_year(articles.repartition(3), lex))
    by_month = keywords.keyword_counts(articles, lex, ("year", "month")).groupBy("year", "lemma").agg(
        F.sum("freq").alias("freq"))
    assert collect(kw) == collect(by_month.select("year", "lemma", F.col("freq").cast("bigint")))
    freq = {(r["year"], r["lemma"]): r["freq"] for r in kw.collect()}
    for r in keywords.keyword_article_frequency(articles, lex).collect():
        assert 1 <= r["articles"] <= r["freq"] == freq[(r["year"], r["lemma"])]
    assert all(len(r["lemma"]) >= 4 for r in kw.collect())

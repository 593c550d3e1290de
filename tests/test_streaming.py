"""Streaming marts over a small made-up delivery feed, against a batch brute force."""

import datetime as dt

import pytest

from compare import rows_of
from newsgrain.operators import feed as feeds
from newsgrain.operators import keywords, volume
from newsgrain.schemas import FEED_SCHEMA
from newsgrain.streaming import feed_stream as fs

T0 = dt.datetime(2021, 3, 1, 8, 0)


def delivery(seq, hours, url, title, topic, date):
    return (seq, T0 + dt.timedelta(hours=hours), url, title, "т", topic, None, date)


# Made-up deliveries: a new article, its correction moving it to another month
# and rubric, a repeated seq, a failing record, and a very late first delivery.
BATCHES = [
    [
        delivery(1, 0, "a", "Нефть дорожает", "Экономика", "2021-02-27"),
        delivery(2, 1, "b", "Спортивные новости", "Спорт", "2021-02-28"),
        delivery(2, 1, "b", "Спортивные новости", "Спорт", "2021-02-28"),
        delivery(3, 2, "c", None, "Мир", "2021-02-28"),
    ],
    [
        delivery(4, 30, "a", "Нефть дешевеет", "Россия", "2021-03-01"),
        delivery(5, 31, "d", "Старая заметка нашлась", "Мир", "2019-12-05"),
        delivery(2, 1, "b", "Спортивные новости", "Спорт", "2021-02-28"),
    ],
    [
        delivery(6, 60, "b", "Спортивные новости", "Спорт", "2021-02-28"),
        delivery(7, 61, "a", "Нефть дешевеет снова", "Россия", "2021-03-01"),
    ],
]


@pytest.fixture()
def staged(spark, tmp_path):
    source = tmp_path / "feed"

    def deliver(i):
        spark.createDataFrame(BATCHES[i], FEED_SCHEMA).coalesce(1).write.parquet(str(source / f"part{i}"))

    return source, deliver, spark.createDataFrame([r for b in BATCHES for r in b], FEED_SCHEMA)


def run_in_two_phases(deliver, start, tmp_path):
    deliver(0)
    start(str(tmp_path / "ck")).awaitTermination()
    deliver(1)
    deliver(2)
    start(str(tmp_path / "ck")).awaitTermination()


def test_monthly_total_follows_corrections(spark, staged, tmp_path):
    source, deliver, everything = staged
    out = str(tmp_path / "monthly")
    run_in_two_phases(deliver, lambda ck: fs.start_monthly_total(spark, str(source), out, ck, 1), tmp_path)
    got = fs.read_counts(spark, out, ["year", "month", "articles"], "articles").collect()
    brute = volume.monthly_total(feeds.current_versions(feeds.clean_feed(everything))).collect()
    assert rows_of(got) == rows_of(brute)
    assert rows_of(got) == rows_of([(2021, 2, 1), (2021, 3, 1), (2019, 12, 1)])


def test_topic_monthly_moves_corrected_topic(spark, staged, tmp_path):
    source, deliver, everything = staged
    out = str(tmp_path / "topics")
    run_in_two_phases(deliver, lambda ck: fs.start_topic_monthly(spark, str(source), out, ck, max_files_per_trigger=1),
                      tmp_path)
    got = fs.read_counts(spark, out, ["year", "month", "topic", "articles"], "articles").collect()
    assert rows_of(got) == rows_of([(2021, 2, "Спорт", 1), (2021, 3, "Россия", 1), (2019, 12, "Мир", 1)])


def test_keywords_count_latest_headline_only(spark, staged, tmp_path):
    source, deliver, everything = staged
    lex = spark.createDataFrame([("нефть", "нефть")], "word string, lemma string")
    out = str(tmp_path / "kw")
    run_in_two_phases(deliver, lambda ck: fs.start_keywords_year(spark, str(source), lex, out, ck, 1), tmp_path)
    got = fs.read_counts(spark, out, ["year", "lemma", "freq"], "freq").collect()
    brute = keywords.keywords_year(feeds.current_versions(feeds.clean_feed(everything)), lex).collect()
    assert rows_of(got) == rows_of(brute)
    assert "дорожает" not in {r["lemma"] for r in got}


def test_clean_feed_keeps_each_seq_once(spark, staged, tmp_path):
    source, deliver, everything = staged
    out, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    run_in_two_phases(deliver, lambda ck: fs.start_clean_feed(spark, str(source), out, quarantine, ck, 1), tmp_path)
    got = fs.read_clean_feed(spark, out)
    assert sorted(r["seq"] for r in got.collect()) == [1, 2, 4, 5, 6, 7]
    assert [tuple(r) for r in spark.read.parquet(quarantine).select("seq", "reason").collect()] == [(3, "null_title")]


def test_schema_is_checked_before_start(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "wrong"))
    with pytest.raises(ValueError):
        fs.feed_stream(spark, str(tmp_path / "wrong"))

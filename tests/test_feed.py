"""Crawl-feed operators on made-up deliveries (all rows below are invented for the test)."""

import datetime as dt

from newsgrain.operators import feed as feeds
from newsgrain.schemas import ARTICLES_SCHEMA, FEED_SCHEMA

T = dt.datetime(2022, 3, 1, 6, 0)


def d(seq, hours, url, title, topic, date, text="т"):
    return (seq, T + dt.timedelta(hours=hours), url, title, text, topic, None, date)


DELIVERIES = [
    d(1, 0, "a", "Первая версия", "Мир", "2022-03-01"),
    d(1, 0, "a", "Первая версия", "Мир", "2022-03-01"),
    d(2, 30, "a", "Исправленная версия", "Россия", "2022-02-28"),
    d(3, 40, "a", None, "Россия", "2022-02-28"),
    d(4, 50, "b", "Другая статья", "Спорт", "2022-03-01"),
    d(5, 60, "b", "Другая статья", "Спорт", "2022-03-01"),
    d(6, 70, "c", "Вне окна", "Мир", "2024-01-01"),
]


def test_current_version_is_the_latest_passing_delivery(spark):
    deliveries = spark.createDataFrame(DELIVERIES, FEED_SCHEMA)
    current = {r["url"]: (r["seq"], r["title"]) for r in
               feeds.current_versions(feeds.clean_feed(deliveries)).collect()}
    assert current == {"a": (2, "Исправленная версия"), "b": (5, "Другая статья")}


def test_content_dedup_counts_distinct_seqs(spark):
    deliveries = spark.createDataFrame(DELIVERIES, FEED_SCHEMA)
    rows = {(r["url"], r["title"]): (r["first_seq"], r["deliveries"]) for r in
            feeds.content_dedup(deliveries).collect()}
    assert rows[("a", "Первая версия")] == (1, 1)
    assert rows[("b", "Другая статья")] == (4, 2)
    assert len(rows) == 5


def test_delivery_lag_in_hours_from_publication_midnight(spark):
    deliveries = spark.createDataFrame(DELIVERIES, FEED_SCHEMA)
    lag = {(r["year"], r["month"]): tuple(r)[2:] for r in
           feeds.delivery_lag(feeds.clean_feed(deliveries)).collect()}
    # March: seq 1 (6 h), 4 (56 h), 5 (66 h); February: seq 2, fetched 2022-03-02 12:00,
    # 60 h after 2022-02-28 00:00.
    assert lag[(2022, 3)] == (3, 2, 66.0)
    assert lag[(2022, 2)] == (1, 1, 60.0)


def test_merge_replaces_all_rows_of_updated_urls(spark):
    target = spark.createDataFrame(
        [("a", "Старая", "т", "Мир", None, dt.date(2022, 1, 5), 2022, 1),
         ("a", "Старая", "т", "Мир", None, dt.date(2022, 1, 5), 2022, 1),
         ("z", "Нетронутая", "т", "Мир", None, dt.date(2021, 6, 1), 2021, 6)],
        ARTICLES_SCHEMA,
    )
    versions = feeds.current_versions(feeds.clean_feed(spark.createDataFrame(DELIVERIES, FEED_SCHEMA)))
    merged = sorted((r["url"], r["title"], r["month"]) for r in feeds.merge_feed(target, versions).collect())
    assert merged == [("a", "Исправленная версия", 2), ("b", "Другая статья", 3), ("z", "Нетронутая", 6)]
    touched = sorted(tuple(r) for r in feeds.touched_months(target, versions).collect())
    assert touched == [(2022, 1), (2022, 2), (2022, 3)]
    again = sorted((r["url"], r["title"]) for r in feeds.merge_feed(feeds.merge_feed(target, versions),
                                                                    versions).collect())
    assert again == [(u, t) for u, t, _ in merged]


def test_quarantine_summary_counts_each_seq_once(spark):
    deliveries = spark.createDataFrame(DELIVERIES, FEED_SCHEMA)
    rows = sorted(tuple(r) for r in feeds.quarantine_summary(deliveries).collect())
    # seq 3 arrives 2022-03-02 22:00, seq 6 2022-03-04 04:00.
    assert rows == [(dt.date(2022, 3, 2), "null_title", 1), (dt.date(2022, 3, 4), "out_of_window", 1)]

"""Merges, runs and fits on thin, late or interrupted data. All rows are made up for the test."""

import datetime as dt

import pytest
from newsgrain.operators.components import connected_components
from newsgrain.plans import incremental, jobs
from newsgrain.plans.layout import Layout
from newsgrain.schemas import FEED_SCHEMA, RAW_SCHEMA
from newsgrain.streaming import feed_stream


def article(url, date, title="Заголовок"):
    return (url, title, "Текст", "Россия", None, date)


def delivery(seq, *fields):
    return (seq, dt.datetime(2023, 1, 1) + dt.timedelta(days=seq), *article(*fields))


@pytest.fixture
def stored(spark, tmp_path):
    layout = Layout(str(tmp_path / "root"))
    jobs.clean_job(spark.createDataFrame([article("a", "2020-05-01"), article("b", "2021-02-03")], RAW_SCHEMA), layout)
    return layout


def merge(spark, layout, tmp_path, *deliveries):
    touched = str(tmp_path / "touched")
    incremental.upsert_job(
        spark, layout.clean, spark.createDataFrame(list(deliveries), FEED_SCHEMA), str(tmp_path / "staging"), touched
    )
    return touched


def dates(spark, layout):
    return sorted((r["url"], str(r["date"])) for r in jobs.read_clean(spark, layout).collect())


def test_a_year_that_loses_its_only_article_is_emptied(spark, stored, tmp_path):
    merge(spark, stored, tmp_path, delivery(1, "a", "2021-05-01"))
    assert dates(spark, stored) == [("a", "2021-05-01"), ("b", "2021-02-03")]


def test_a_delivery_equal_to_the_stored_row_touches_no_month(spark, stored, tmp_path):
    touched = merge(spark, stored, tmp_path, delivery(1, "a", "2020-05-01"))
    assert spark.read.schema("year int, month int").parquet(touched).count() == 0


def test_a_merge_stopped_in_the_swap_is_finished_by_the_next(spark, stored, tmp_path, monkeypatch):
    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "_dynamic_overwrite", stop)
        with pytest.raises(KeyboardInterrupt):
            merge(spark, stored, tmp_path, delivery(1, "a", "2021-05-01"))
    merge(spark, stored, tmp_path, delivery(2, "b", "2021-02-04"))
    assert dates(spark, stored) == [("a", "2021-05-01"), ("b", "2021-02-04")]


def test_a_refresh_recounts_only_what_later_merges_touched(spark, stored, tmp_path):
    mart = tmp_path / "root" / "mart_monthly_total"
    incremental.store_monthly_partitioned(jobs.read_clean(spark, stored), str(mart))
    touched = merge(spark, stored, tmp_path, delivery(1, "a", "2020-06-01"))
    got = incremental.refresh_monthly(spark, stored.clean, touched, str(mart)).collect()
    assert sorted(map(tuple, got)) == [(2020, 6, 1), (2021, 2, 1)]

    files = sorted(mart.glob("year=2020/*/*.parquet"))
    merge(spark, stored, tmp_path, delivery(2, "b", "2021-03-03"))
    for _ in range(2):
        got = incremental.refresh_monthly(spark, stored.clean, touched, str(mart)).collect()
        assert sorted(map(tuple, got)) == [(2020, 6, 1), (2021, 3, 1)]
        assert sorted(mart.glob("year=2020/*/*.parquet")) == files


def lemmas(spark, tmp_path):
    return {r["lemma"] for r in jobs.read_mart(spark, Layout(str(tmp_path / "root")), "keywords_year").collect()}


def test_an_export_without_a_usable_row_gives_an_empty_table(spark, tmp_path):
    layout = Layout(str(tmp_path / "root"))
    jobs.clean_job(spark.createDataFrame([article("a", "n/a")], RAW_SCHEMA), layout)
    assert jobs.read_clean(spark, layout).count() == 0


def test_components_ignore_loops_nulls_and_repeats(spark):
    edges = spark.createDataFrame([(1, 1), (2, 3), (3, 2), (5, 4), (None, 4), (4, 6)], "a long, b long")
    assert sorted(map(tuple, connected_components(edges).collect())) == [(2, 2), (3, 2), (4, 4), (5, 4), (6, 4)]


def test_a_delivery_that_lands_days_late_is_kept(spark, tmp_path):
    source, out = str(tmp_path / "feed"), str(tmp_path / "clean")

    def land(*deliveries):
        spark.createDataFrame(list(deliveries), FEED_SCHEMA).write.mode("append").parquet(source)
        feed_stream.start_clean_feed(spark, source, out, str(tmp_path / "rejected"), str(tmp_path / "check")).awaitTermination()

    land(delivery(9, "a", "2020-05-01"))
    land(delivery(2, "b", "2021-02-03"), delivery(9, "a", "2020-05-01"))
    assert sorted(r["seq"] for r in feed_stream.read_clean_feed(spark, out).collect()) == [2, 9]

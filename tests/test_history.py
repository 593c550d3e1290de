"""Article versions: portions, repeats and stops change nothing. Input tables are read as they are."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from newsgrain.operators import feed as feeds
from newsgrain.plans import history, queries


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def inputs(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    return queries.clean_rows(spark, folder), queries.feed(spark, folder)


def test_portions_give_what_one_load_gives(spark, inputs, tmp_path, monkeypatch):
    clean, feed = inputs
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    history.start_history(clean, whole)
    history.add_deliveries(feed, whole)
    expected = rows_of(history.read_history(spark, whole).collect())

    history.start_history(clean, parts)
    low, high = feed.agg(F.min("seq"), F.max("seq")).first()
    bounds = [low - 1, low + (high - low) // 5, low + (high - low) // 2, high]
    for after, last in zip(bounds, bounds[1:], strict=False):
        portion = feed.where(F.col("seq").between(after + 1, last))
        # A load that stops before its note leaves nothing behind, and loading again is harmless.
        with monkeypatch.context() as patched:
            patched.setattr(history, "_note", None)
            with pytest.raises(TypeError):
                history.add_deliveries(portion, parts)
        history.add_deliveries(portion, parts)
        history.add_deliveries(portion, parts)
    assert rows_of(history.read_history(spark, parts).collect()) == expected


def test_open_versions_are_the_merged_articles(spark, inputs, tmp_path):
    clean, feed = inputs
    history.start_history(clean, str(tmp_path))
    assert history.as_of(history.read_history(spark, str(tmp_path)), dt.datetime(2030, 1, 1)).count() == clean.count()
    history.add_deliveries(feed, str(tmp_path))
    columns = ("url", *history.VALUES)
    merged = feeds.merge_feed(clean, feeds.current_versions(feeds.clean_feed(feed)))
    current = history.read_history(spark, str(tmp_path)).where("valid_to IS NULL")
    assert rows_of(current.select(*columns).collect()) == rows_of(merged.select(*columns).collect())
    late = history.as_of(history.read_history(spark, str(tmp_path)), dt.datetime(2030, 1, 1))
    assert rows_of(late.select(*columns).collect()) == rows_of(merged.select(*columns).collect())

"""Mart releases: readers find whole releases only. Rows are made up for the test."""

import pytest

from newsgrain.plans import jobs, releases
from newsgrain.schemas import ARTICLES_SCHEMA


def marts_of(spark, days, fail_after_volume=False):
    rows = [(f"u{i}", "Новости рынка", None, "Мир", None, None, 2021, month) for i, month in enumerate(days)]
    clean = spark.createDataFrame(rows, ARTICLES_SCHEMA)
    lexicon = spark.createDataFrame([("рынка", "рынок")], "word string, lemma string")

    def store(layout):
        jobs.volume_marts_job(clean, layout)
        if fail_after_volume:
            raise RuntimeError("stopped")
        jobs.keywords_job(clean, lexicon, layout)

    return store


def found(spark, root, release=None):
    layout = releases.find_release(spark, root, release)
    return jobs.mart_summary(spark, layout, ["monthly_total", "keywords_year"]).collect()


def test_readers_find_whole_releases_only(spark, tmp_path):
    root = str(tmp_path / "marts")
    with pytest.raises(RuntimeError):
        releases.publish(spark, root, marts_of(spark, [1], fail_after_volume=True))
    with pytest.raises(ValueError):
        releases.find_release(spark, root)
    with pytest.raises(ValueError):
        releases.release_summary(spark, root)

    assert releases.publish(spark, root, marts_of(spark, [1, 1, 2])) == 1
    first = found(spark, root)
    with pytest.raises(RuntimeError):
        releases.publish(spark, root, marts_of(spark, [5], fail_after_volume=True))
    assert found(spark, root) == first

    assert releases.publish(spark, root, marts_of(spark, [3] * 7)) == 2
    second = found(spark, root)
    assert [row["measure_sum"] for row in second] == [7.0, 14.0]

    releases.go_back(spark, root, 1)
    assert found(spark, root) == first
    assert found(spark, root, 2) == second
    with pytest.raises(ValueError):
        releases.go_back(spark, root, 3)
    assert releases.publish(spark, root, marts_of(spark, [])) == 3
    summary = {(r["release"], r["mart"]): (r["rows"], r["measure_sum"], r["current"])
               for r in releases.release_summary(spark, root).collect()}
    assert len(summary) == 12
    assert summary[3, "keywords_year"] == (0, 0.0, True)
    assert summary[1, "monthly_total"] == (2, 3.0, False)

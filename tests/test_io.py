"""CSV, relational and catalog sources and sinks, and the resumable pipeline."""

import uuid

import pytest

from compare import rows_of
from newsgrain.plans.layout import Layout
from newsgrain.schemas import RAW_COLUMNS

# Awkward values made up for the test: separators, quotes, breaks, padding, nulls.
AWKWARD = [
    ("a,b", 'q"q', "  pad  ", None, "line1\r\nline2"),
    ("x\ny", "\t tab", " ", " nb", "back\\slash"),
    ("Ёлка", "«кавычки»", "\r", "", "tail "),
]


def test_feed_merge_is_rerunnable_and_refresh_equals_recount(spark, data_root, tmp_path):
    from newsgrain.operators import volume
    from newsgrain.plans import incremental, jobs
    from newsgrain.sources.tables import load as load_table

    folder = f"{data_root}/odd"
    layout = Layout(str(tmp_path / "root"))
    jobs.clean_job(load_table(spark, folder, "articles_raw"), layout)
    mart = layout.mart("monthly_total")
    incremental.store_monthly_partitioned(jobs.read_clean(spark, layout), mart)
    deliveries = load_table(spark, folder, "article_feed")
    touched = str(tmp_path / "touched")
    incremental.upsert_job(spark, layout.clean, deliveries, str(tmp_path / "s1"), touched)
    once = rows_of(jobs.read_clean(spark, layout).collect())
    # A rerun with the same deliveries (as after a stop before the refresh) changes nothing.
    incremental.upsert_job(spark, layout.clean, deliveries, str(tmp_path / "s2"), touched)
    assert rows_of(jobs.read_clean(spark, layout).collect()) == once
    refreshed = incremental.refresh_monthly(spark, layout.clean, touched, mart).collect()
    assert rows_of(refreshed) == rows_of(volume.monthly_total(jobs.read_clean(spark, layout)).collect())

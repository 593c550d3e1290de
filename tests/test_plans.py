"""Physical plans: pruned scans, pushed filters, per-group limits, no Python on the main path."""

import contextlib
import io

import pytest

from newsgrain.plans import queries as q


def plan_of(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("name", ["monthly_total", "topic_monthly", "seasonality", "keywords_year",
                                  "top_keywords_per_year", "coverage_gaps", "rejected_rows"])
def test_article_bodies_are_not_read(spark, folder, name):
    df = {"monthly_total": q._monthly, "topic_monthly": q._topic_monthly, "keywords_year": q.keywords,
          "seasonality": lambda s, d: q.volume.seasonality(q._monthly(s, d)),
          "top_keywords_per_year": q.top_keywords_per_year, "coverage_gaps": q.coverage_gaps,
          "rejected_rows": lambda s, d: q.cleaning.rejected_rows(q.raw_articles(s, d))}[name](spark, folder)
    plan = plan_of(df)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "articles_raw" not in line]
    raw_scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert raw_scans
    assert all("text:" not in line for line in raw_scans), schemas


def test_null_checks_reach_the_scan(spark, folder):
    plan = plan_of(q._monthly(spark, folder))
    assert "PushedFilters: [IsNotNull(title), IsNotNull(topic)" in plan


def test_topic_list_reaches_the_scan(spark, folder):
    plan = plan_of(q._topic_monthly(spark, folder))
    assert "In(topic," in plan


def test_top_k_uses_a_group_limit(spark, folder):
    plan = plan_of(q.top_keywords_per_year(spark, folder))
    assert "WindowGroupLimit" in plan


def test_dictionary_lemmatization_stays_in_the_jvm(spark, folder):
    plan = plan_of(q.keywords(spark, folder))
    assert "Python" not in plan
    assert "BroadcastHashJoin" in plan


def test_volume_aggregates_combine_map_side(spark, folder):
    plan = plan_of(q._monthly(spark, folder))
    assert plan.count("HashAggregate") >= 2

"""What a merge of crawl deliveries changes in the published marts, figure by figure.

Nothing is recounted that did not change. Rows that a merge removes count -1 and rows
that it adds count +1; the sums, added to the stored marts, give the new figures. Only the
small seasonal mart is worked out anew, from the monthly one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgrain.operators import feed as feeds
from newsgrain.operators import keywords as kw
from newsgrain.operators import volume
from newsgrain.operators.clean import CLEAN_ROWS_SQL
from newsgrain.schemas import TRACKED_TOPICS

REVISION_COLUMNS = ("mart", "year", "month", "item", "old_value", "new_value")


def signed_changes(clean: DataFrame, versions: DataFrame) -> DataFrame:
    """(year, month, topic, title, sign): rows that merging `versions` takes out and puts in.

    versions: each updated url's current version, as `current_versions` gives them.
    """
    columns = ("year", "month", "topic", "title")
    replaced = clean.join(feeds.updated_urls(versions), "url", "left_semi").select(*columns, F.lit(-1).alias("sign"))
    return replaced.unionByName(versions.select(*columns, F.lit(1).alias("sign")))


def _revised(mart: DataFrame, changes: DataFrame, keys: tuple[str, ...], measure: str) -> DataFrame:
    """(*keys, old_value, new_value) of the figures that `changes` (*keys, change) moves."""
    moved = changes.where("change != 0").join(mart, list(keys), "left")
    old = F.coalesce(F.col(measure), F.lit(0))
    return moved.select(*keys, old.cast("double").alias("old_value"), (old + F.col("change")).cast("double").alias("new_value"))


def mart_revisions(marts: Mapping[str, DataFrame], changes: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row for each mart figure that `changes` gives another value.

    marts: the stored monthly_total, topic_monthly, seasonality and keywords_year.
    changes: what `signed_changes` returns, stored, as it is read several times. Columns:
    mart, year, month, item (topic or lemma), old_value and new_value, 0 where that side
    has no such row.
    """
    moved = changes.groupBy("year", "month", "topic").agg(F.sum("sign").alias("change"))
    by_month = moved.groupBy("year", "month").agg(F.sum("change").alias("change"))
    monthly = _revised(marts["monthly_total"], by_month, ("year", "month"), "articles")
    topics = _revised(marts["topic_monthly"], moved.where(F.col("topic").isin(list(TRACKED_TOPICS))),
                      ("year", "month", "topic"), "articles")

    total = marts["monthly_total"].join(by_month, ["year", "month"], "full").select(
        "year", "month", (F.coalesce("articles", F.lit(0)) + F.coalesce("change", F.lit(0))).alias("articles")
    )
    before = marts["seasonality"].select("month", F.col("avg_articles").cast("double").alias("old_value"))
    after = volume.seasonality(total.where("articles > 0")).select("month", F.col("avg_articles").cast("double").alias("new_value"))
    seasons = before.join(after, "month", "full").na.fill(0.0, ["old_value", "new_value"]).where("old_value != new_value")

    words = changes.select("year", "sign", F.explode(kw.title_tokens("title")).alias("word"))
    words = words.groupBy("year", "word").agg(F.sum("sign").alias("n")).where("n != 0")
    lemmas = kw.lemmatize(words, kw.prepare_lexicon(lexicon)).where(kw.keep_lemma(F.col("lemma")))
    by_lemma = lemmas.groupBy("year", "lemma").agg(F.sum("n").alias("change"))
    keywords = _revised(marts["keywords_year"], by_lemma, ("year", "lemma"), "freq")

    none = F.lit(None)
    parts = [
        monthly.select(F.lit("monthly_total").alias("mart"), "year", "month", none.cast("string").alias("item"), "old_value", "new_value"),
        topics.select(F.lit("topic_monthly").alias("mart"), "year", "month", F.col("topic").alias("item"), "old_value", "new_value"),
        seasons.select(F.lit("seasonality").alias("mart"), none.cast("int").alias("year"), "month",
                       none.cast("string").alias("item"), "old_value", "new_value"),
        keywords.select(F.lit("keywords_year").alias("mart"), "year", none.cast("int").alias("month"),
                        F.col("lemma").alias("item"), "old_value", "new_value"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def _marts_sql(clean_sql: str) -> str:
    """The four marts over `clean_sql` as rows (mart, year, month, item, value)."""
    return f"""
SELECT 'monthly_total' AS mart, year, month, NULL AS item, count(*) AS value FROM ({clean_sql}) GROUP BY year, month
UNION ALL
SELECT 'topic_monthly', year, month, topic, count(*) FROM ({clean_sql})
WHERE topic IN ({", ".join(f"'{t}'" for t in TRACKED_TOPICS)}) GROUP BY year, month, topic
UNION ALL
SELECT 'seasonality', NULL, month, NULL, round(avg(n), 0)
FROM (SELECT year, month, count(*) AS n FROM ({clean_sql}) WHERE year >= 2020 GROUP BY year, month) GROUP BY month
UNION ALL
SELECT 'keywords_year', year, NULL, lemma, count(*) FROM ({kw.kept_lemmas_sql(clean_sql)}) GROUP BY year, lemma
"""


# Plain-SQL statement of the revisions, by counting everything twice (DuckDB dialect).
MART_REVISIONS_SQL = f"""
WITH clean AS MATERIALIZED ({CLEAN_ROWS_SQL}), merged AS MATERIALIZED ({feeds.FEED_UPSERT_ARTICLES_SQL}),
old AS ({_marts_sql("SELECT * FROM clean")}), new AS ({_marts_sql("SELECT * FROM merged")})
SELECT coalesce(o.mart, n.mart) AS mart, coalesce(o.year, n.year) AS year, coalesce(o.month, n.month) AS month,
       coalesce(o.item, n.item) AS item, CAST(coalesce(o.value, 0) AS DOUBLE) AS old_value, CAST(coalesce(n.value, 0) AS DOUBLE) AS new_value
FROM old o FULL JOIN new n
  ON o.mart = n.mart AND o.year IS NOT DISTINCT FROM n.year AND o.month IS NOT DISTINCT FROM n.month
 AND o.item IS NOT DISTINCT FROM n.item
WHERE coalesce(o.value, 0) != coalesce(n.value, 0)
"""

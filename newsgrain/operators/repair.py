"""Mending the archive's known flaws: lost publication days, topic spellings, exact repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgrain.functions.dates import in_years, iso_date
from newsgrain.functions.text import fold_topic
from newsgrain.operators.clean import with_calendar
from newsgrain.operators.volume import FOLDED_TOPIC_SQL
from newsgrain.schemas import ARTICLE_COLUMNS, FIRST_YEAR, LAST_YEAR
from newsgrain.sources.tables import bounded_broadcast


def url_day(url: str = "url") -> Column:
    """The day in a url's first /dddd/dd/dd/, or null if there is none or it is no real day."""
    return F.try_to_date(F.regexp_extract(url, "/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1), "yyyy/MM/dd")


def dated_rows(raw: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """The article columns of every row with title, topic and a day from `first` to `last`.

    The day is the one that `date` names, else the one in the url; `recovered` tells which.
    """
    named = iso_date("date")
    days = raw.withColumns({"recovered": named.isNull(), "date": F.coalesce(named, url_day())})
    kept = days.where(F.col("title").isNotNull() & F.col("topic").isNotNull() & in_years("date", first, last))
    return with_calendar(kept).select(*ARTICLE_COLUMNS, "recovered")


def respelled_topics(rows: DataFrame) -> DataFrame:
    """(topic, n, spelling): topics, and their rows, that differ from a more frequent one only in case or white space.

    `spelling` is the most frequent form; equally frequent ones go by code points, smallest first.
    """
    counts = rows.groupBy("topic").agg(F.count(F.lit(1)).alias("n")).withColumn("folded", fold_topic("topic"))
    best = counts.groupBy("folded").agg(F.min(F.struct((-F.col("n")).alias("order"), "topic"))["topic"].alias("spelling"))
    return counts.join(best, "folded").where("topic != spelling").select("topic", "n", "spelling")


def with_one_spelling(rows: DataFrame, respelled: DataFrame) -> DataFrame:
    """`rows` with each topic in its most frequent spelling; `respelled` is read twice, so store it."""
    joined = rows.join(bounded_broadcast(respelled.select("topic", "spelling")), "topic", "left")
    return joined.withColumn("topic", F.coalesce("spelling", "topic")).select(*rows.columns)


# Plain-SQL statement of the repaired archive (DuckDB dialect, input tables as views).

REPAIRED_ARTICLES_SQL = f"""
WITH named AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS own,
         CAST(try_strptime(regexp_extract(url, '/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 1), '%Y/%m/%d') AS DATE) AS in_url
  FROM articles_raw WHERE title IS NOT NULL AND topic IS NOT NULL
),
dated AS (
  SELECT *, {FOLDED_TOPIC_SQL.format(c="topic")} AS folded, coalesce(own, in_url) AS day FROM named
  WHERE coalesce(own, in_url) BETWEEN DATE '2019-01-01' AND DATE '2023-12-31'
),
spellings AS (
  SELECT folded, topic AS spelling, row_number() OVER (PARTITION BY folded ORDER BY count(*) DESC, topic) AS place
  FROM dated GROUP BY folded, topic
)
SELECT DISTINCT url, title, text, spelling AS topic, tags, day AS date,
       CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month
FROM dated JOIN spellings USING (folded) WHERE place = 1
"""

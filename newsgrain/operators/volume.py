"""Publication volume: the monthly, rubric and seasonality marts and their roll-ups.

All of these are small aggregates of the clean table. Each groups by a handful
of low-cardinality keys, so Spark's partial (map-side) aggregation reduces the
data to a few rows per task before the only exchange, and a rubric holding a
large share of all articles costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsgrain.functions.text import fold_topic
from newsgrain.operators.clean import CLEAN_ROWS_SQL
from newsgrain.schemas import TRACKED_TOPICS
from newsgrain.sources.tables import shared_root

SEASONALITY_FROM_YEAR = 2020


def _count(name: str = "articles"):
    return F.count(F.lit(1)).alias(name)


def monthly_total(clean: DataFrame) -> DataFrame:
    """Articles per (year, month) with at least one clean record; repeats counted."""
    return clean.groupBy("year", "month").agg(_count())


def topic_counts(clean: DataFrame) -> DataFrame:
    """Articles per (year, month, topic as stored); the base the volume marts share."""
    return clean.groupBy("year", "month", "topic").agg(_count())


def stored_topic_counts(clean: DataFrame) -> DataFrame:
    """topic_counts computed once and checkpointed to the shared folder.

    The table has at most months x rubric spellings rows. Queries that need it
    in several shapes (filtered to tracked rubrics, summed per month, ranked)
    read the checkpoint instead of scanning the articles once per shape.
    """
    shared_root(clean.sparkSession)
    return topic_counts(clean.select("year", "month", "topic")).checkpoint()


def stored_monthly(clean: DataFrame) -> DataFrame:
    """monthly_total computed once and checkpointed (at most 12 rows per year).

    For questions that join the monthly series with itself or with a calendar
    built from its range, so the articles are scanned once rather than once per
    reference.
    """
    shared_root(clean.sparkSession)
    return monthly_total(clean.select("year", "month")).checkpoint()


def only_topics(df: DataFrame, topics: Sequence[str] = TRACKED_TOPICS) -> DataFrame:
    """Rows whose topic equals one of `topics` exactly (case and spaces matter)."""
    return df.where(F.col("topic").isin(list(topics)))


def topic_monthly(clean: DataFrame, topics: Sequence[str] = TRACKED_TOPICS) -> DataFrame:
    """Monthly counts of the tracked rubrics, one row per month and rubric present."""
    return topic_counts(only_topics(clean.select("year", "month", "topic"), topics))


def monthly_from_topics(counts: DataFrame) -> DataFrame:
    """monthly_total re-aggregated from topic_counts (all topics)."""
    return counts.groupBy("year", "month").agg(F.sum("articles").alias("articles"))


def seasonality(monthly: DataFrame, from_year: int = SEASONALITY_FROM_YEAR) -> DataFrame:
    """Mean count of each calendar month over the years it has rows, from `from_year` on.

    An absent month is not a zero. The mean is rounded half away from zero to a
    whole number and kept as a double.
    """
    return (
        monthly.where(F.col("year") >= from_year)
        .groupBy("month")
        .agg(F.round(F.avg("articles"), 0).cast("double").alias("avg_articles"))
    )


def yearly_total(monthly: DataFrame) -> DataFrame:
    """Articles per year, rolled up from the monthly mart."""
    return monthly.groupBy("year").agg(F.sum("articles").cast("bigint").alias("total"))


def daily_volume(clean: DataFrame) -> DataFrame:
    """Articles per publication day with at least one record."""
    return clean.groupBy("date").agg(_count())


def top_topics(clean: DataFrame, k: int = 5) -> DataFrame:
    """The k rubrics (exact stored strings) with most clean articles, ties by name."""
    counts = clean.groupBy("topic").agg(_count())
    return counts.orderBy(F.desc("articles"), F.asc("topic")).limit(k)


def topic_monthly_dynamic(clean: DataFrame, k: int = 5) -> DataFrame:
    """Monthly counts of the k rubrics that are actually largest in the data.

    The articles are aggregated once to (year, month, topic) counts; the k
    leaders are ranked from that small table and joined back as a broadcast of
    k rows.
    """
    counts = stored_topic_counts(clean)
    totals = counts.groupBy("topic").agg(F.sum("articles").alias("total"))
    leaders = F.broadcast(totals.orderBy(F.desc("total"), F.asc("topic")).limit(k).select("topic"))
    return counts.join(leaders, "topic", "left_semi").select("year", "month", "topic", "articles")


def topic_rank_by_year(clean: DataFrame) -> DataFrame:
    """Every rubric's yearly count and its rank within the year (ties by name)."""
    counts = clean.groupBy("year", "topic").agg(_count())
    w = Window.partitionBy("year").orderBy(F.desc("articles"), F.asc("topic"))
    return counts.withColumn("rn", F.row_number().over(w))


def topic_seasonality(topic_monthly_df: DataFrame, from_year: int = SEASONALITY_FROM_YEAR) -> DataFrame:
    """Per tracked rubric, the mean count of each calendar month over the years present."""
    return (
        topic_monthly_df.where(F.col("year") >= from_year)
        .groupBy("topic", "month")
        .agg(F.round(F.avg("articles"), 0).cast("double").alias("avg_articles"))
    )


def topic_share(clean: DataFrame, topics: Sequence[str] = TRACKED_TOPICS) -> DataFrame:
    """Each tracked rubric's share of everything published in its month.

    One aggregation to (year, month, topic) counts; the month total is a window
    sum over that month's rubric rows (at most the number of rubric spellings),
    so the articles are scanned once.
    """
    counts = topic_counts(clean.select("year", "month", "topic"))
    month_total = F.sum("articles").over(Window.partitionBy("year", "month"))
    shares = counts.withColumn("share", F.col("articles") / month_total)
    return only_topics(shares, topics).select("year", "month", "topic", "articles", "share")


TAG_SEPARATOR = ", "


def tag_monthly(clean: DataFrame, separator: str = TAG_SEPARATOR) -> DataFrame:
    """Articles per (year, month, tag): tags are the distinct names in the tags string.

    The tags column joins zero or more tag names with ", "; each name counts
    once per record, records without tags count nowhere, repeats of a record
    each count.
    """
    tags = F.array_distinct(F.split(F.col("tags"), separator, -1))
    exploded = clean.select("year", "month", F.explode(tags).alias("tag")).where(F.col("tag") != "")
    return exploded.groupBy("year", "month", "tag").agg(_count())


def topic_variants(clean: DataFrame, topics: Sequence[str] = TRACKED_TOPICS) -> DataFrame:
    """Rubric spellings that miss a tracked name only by case or white space.

    The tracked names form a five-row table joined on the folded spelling.
    """
    names = F.explode(F.array(*[F.lit(t) for t in topics])).alias("tracked_topic")
    tracked = clean.sparkSession.range(1).select(names).withColumn("folded", fold_topic("tracked_topic"))
    counts = clean.groupBy("topic").agg(_count())
    return (
        counts.where(~F.col("topic").isin(list(topics)))
        .withColumn("folded", fold_topic("topic"))
        .join(F.broadcast(tracked), "folded")
        .select("topic", "tracked_topic", "articles")
    )


# Plain-SQL statements of the results above (DuckDB dialect, input tables as views).

_TRACKED_SQL = ", ".join(f"'{t}'" for t in TRACKED_TOPICS)

MONTHLY_TOTAL_SQL = f"""
SELECT year, month, count(*) AS articles FROM ({CLEAN_ROWS_SQL}) GROUP BY year, month
"""

TOPIC_MONTHLY_SQL = f"""
SELECT year, month, topic, count(*) AS articles FROM ({CLEAN_ROWS_SQL})
WHERE topic IN ({_TRACKED_SQL}) GROUP BY year, month, topic
"""

SEASONALITY_SQL = f"""
SELECT month, CAST(round(avg(articles), 0) AS DOUBLE) AS avg_articles
FROM ({MONTHLY_TOTAL_SQL}) WHERE year >= 2020 GROUP BY month
"""

YEARLY_TOTAL_SQL = f"""
SELECT year, CAST(sum(articles) AS BIGINT) AS total FROM ({MONTHLY_TOTAL_SQL}) GROUP BY year
"""

MART_PREVIEW_SQL = f"SELECT * FROM ({MONTHLY_TOTAL_SQL}) ORDER BY year, month LIMIT 60"

DAILY_VOLUME_SQL = f"SELECT date, count(*) AS articles FROM ({CLEAN_ROWS_SQL}) GROUP BY date"

TOP_TOPICS_SQL = f"""
SELECT topic, count(*) AS articles FROM ({CLEAN_ROWS_SQL})
GROUP BY topic ORDER BY articles DESC, topic LIMIT 5
"""

TOPIC_MONTHLY_DYNAMIC_TOP5_SQL = f"""
SELECT year, month, topic, count(*) AS articles FROM ({CLEAN_ROWS_SQL})
WHERE topic IN (SELECT topic FROM ({TOP_TOPICS_SQL}))
GROUP BY year, month, topic
"""

TOPIC_RANK_BY_YEAR_SQL = f"""
SELECT year, topic, articles,
       CAST(row_number() OVER (PARTITION BY year ORDER BY articles DESC, topic) AS INTEGER) AS rn
FROM (SELECT year, topic, count(*) AS articles FROM ({CLEAN_ROWS_SQL}) GROUP BY year, topic)
"""

TOPIC_SEASONALITY_SQL = f"""
SELECT topic, month, CAST(round(avg(articles), 0) AS DOUBLE) AS avg_articles
FROM ({TOPIC_MONTHLY_SQL}) WHERE year >= 2020 GROUP BY topic, month
"""

TOPIC_SHARE_SQL = f"""
SELECT t.year, t.month, t.topic, t.articles, t.articles / m.articles AS share
FROM ({TOPIC_MONTHLY_SQL}) t JOIN ({MONTHLY_TOTAL_SQL}) m USING (year, month)
"""

FOLDED_TOPIC_SQL = (
    "trim(regexp_replace(lower({c}), '[\\t\\n\\x0B\\f\\r \\x{{0085}}\\x{{00A0}}\\x{{1680}}"
    "\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+', ' ', 'g'), ' ')"
)

TAG_MONTHLY_SQL = f"""
SELECT year, month, tag, count(*) AS articles
FROM (SELECT year, month, unnest(list_distinct(string_split(tags, ', '))) AS tag FROM ({CLEAN_ROWS_SQL}))
WHERE tag <> ''
GROUP BY year, month, tag
"""

TOPIC_VARIANTS_AUDIT_SQL = f"""
WITH tracked AS (SELECT unnest([{_TRACKED_SQL}]) AS tracked_topic),
counts AS (SELECT topic, count(*) AS articles FROM ({CLEAN_ROWS_SQL}) GROUP BY topic)
SELECT c.topic, t.tracked_topic, c.articles
FROM counts c JOIN tracked t ON {FOLDED_TOPIC_SQL.format(c="c.topic")} = {FOLDED_TOPIC_SQL.format(c="t.tracked_topic")}
WHERE c.topic NOT IN ({_TRACKED_SQL})
"""

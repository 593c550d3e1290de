"""Crawl deliveries: cleaning, current versions, content de-duplication, lag, merging.

A delivery is one row of the feed: a numbered (seq) and timestamped copy of an
export record. The same seq may arrive more than once, always identical. The
current version of a url is its passing delivery with the largest seq.

Per-url and per-content reductions are written as aggregations (max_by,
min_by, count) rather than windows, so Spark combines rows map-side and a url
or a content delivered very many times never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgrain.operators.clean import (
    CLEAN_ROWS_SQL,
    clean_articles,
    clean_rows_sql,
    rejection_reason,
    row_fingerprint,
)
from newsgrain.schemas import ARTICLE_COLUMNS, FEED_SCHEMA, RAW_COLUMNS
from newsgrain.sources.tables import bounded_broadcast

FEED_COLUMNS = tuple(FEED_SCHEMA.fieldNames())
CLEAN_FEED_COLUMNS = ("seq", "fetched_at") + ARTICLE_COLUMNS


def clean_feed(feed: DataFrame) -> DataFrame:
    """Deliveries that pass the cleaning rules, typed like the clean table plus seq and fetched_at.

    Repeated seqs are not removed here; callers reduce by seq or url.
    """
    return clean_articles(feed.select(*FEED_COLUMNS), leading=("seq", "fetched_at"))


def feed_rejections(feed: DataFrame) -> DataFrame:
    """Deliveries that fail cleaning: seq and the first rule they fail."""
    return feed.select("seq", rejection_reason().alias("reason")).where(F.col("reason").isNotNull())


def quarantine_summary(feed: DataFrame) -> DataFrame:
    """Failing deliveries per delivery day and reason (each seq once), to watch crawler quality."""
    failing = feed.select("seq", F.to_date("fetched_at").alias("fetch_date"), rejection_reason().alias("reason"))
    return (
        failing.where(F.col("reason").isNotNull())
        .groupBy("fetch_date", "reason")
        .agg(F.count_distinct("seq").alias("deliveries"))
    )


def distinct_deliveries(clean: DataFrame) -> DataFrame:
    """One row per seq (repeated deliveries of a seq are identical)."""
    return clean.dropDuplicates(["seq"])


def current_versions(clean: DataFrame) -> DataFrame:
    """Each url's passing delivery with the largest seq, with seq and fetched_at."""
    latest = clean.groupBy("url").agg(F.max_by(F.struct(*CLEAN_FEED_COLUMNS), "seq").alias("v"))
    return latest.select("v.*")


def content_dedup(feed: DataFrame) -> DataFrame:
    """One row per distinct content (the six export strings) with first delivery and count.

    Contents are counted by a 256-bit digest of the six strings, without their
    bodies. The strings are then fetched for the first deliveries only.
    """
    keyed = feed.select(row_fingerprint(RAW_COLUMNS).alias("fp"), "seq").distinct()
    counted = keyed.groupBy("fp").agg(F.min("seq").alias("seq"), F.count(F.lit(1)).alias("deliveries"))
    first = feed.join(counted.select("seq", "deliveries"), "seq").dropDuplicates(["seq"])
    return first.select(
        F.col("seq").alias("first_seq"), F.col("fetched_at").alias("first_fetched_at"), *RAW_COLUMNS, "deliveries"
    )


def lag_hours(fetched_at: str = "fetched_at", date: str = "date"):
    """Hours from midnight at the start of the publication day to the delivery."""
    start = F.col(date).cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", start, F.col(fetched_at).cast("timestamp_ntz")) / 3.6e9


def delivery_lag(clean: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per publication month: distinct passing deliveries, late ones, and the largest lag."""
    lagged = distinct_deliveries(clean).withColumn("lag", lag_hours())
    return lagged.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("lag") > late_after_hours).cast("bigint").alias("late_deliveries"),
        F.max("lag").cast("double").alias("max_lag_hours"),
    )


def updated_urls(versions: DataFrame) -> DataFrame:
    """The urls a feed updates, broadcast when provably small (one row per url)."""
    return bounded_broadcast(versions.select("url"))


def unchanged_urls(target: DataFrame, versions: DataFrame) -> DataFrame:
    """(url) of versions whose url has one target row, equal to the version in every column."""
    content = F.sha2(F.to_json(F.struct(*ARTICLE_COLUMNS), {"ignoreNullFields": "false"}), 256)
    stored = target.join(updated_urls(versions), "url", "left_semi").select("url", content.alias("stored"))
    return (
        stored.join(versions.select("url", content.alias("delivered")), "url")
        .groupBy("url").agg(F.count(F.lit(1)).alias("n"), F.bool_and(F.col("stored") == F.col("delivered")).alias("same"))
        .where("n = 1 AND same").select("url")
    )


def merge_feed(target: DataFrame, versions: DataFrame) -> DataFrame:
    """Upsert by url: a url with a current version keeps only that version; others stay.

    Target rows of updated urls are removed with an anti join on url (the
    versions side is one row per url, broadcast when its count is within the
    bound, so the clean table is not shuffled); new urls are inserted.
    """
    updated = versions.select(*ARTICLE_COLUMNS)
    kept = target.join(updated_urls(versions), "url", "left_anti").select(*ARTICLE_COLUMNS)
    return kept.unionByName(updated)


def touched_months(target: DataFrame, versions: DataFrame) -> DataFrame:
    """(year, month) of every target row replaced and every version inserted."""
    replaced = target.join(updated_urls(versions), "url", "left_semi").select("year", "month")
    return replaced.unionByName(versions.select("year", "month")).distinct()


# Plain-SQL statements of the results above (DuckDB dialect, input tables as views).

_FEED_CLEAN_SQL = clean_rows_sql("article_feed", "seq, fetched_at, ")

CURRENT_VERSIONS_SQL = f"""
SELECT * FROM ({_FEED_CLEAN_SQL})
QUALIFY row_number() OVER (PARTITION BY url ORDER BY seq DESC) = 1
"""

FEED_CONTENT_DEDUP_SQL = """
SELECT min(seq) AS first_seq, arg_min(fetched_at, seq) AS first_fetched_at,
       url, title, text, topic, tags, date, count(DISTINCT seq) AS deliveries
FROM article_feed
GROUP BY url, title, text, topic, tags, date
"""

FEED_DELIVERY_LAG_SQL = f"""
SELECT year, month, count(*) AS deliveries,
       count(*) FILTER (WHERE lag > 24) AS late_deliveries,
       CAST(max(lag) AS DOUBLE) AS max_lag_hours
FROM (
  SELECT DISTINCT seq, year, month,
         (epoch_us(fetched_at) - epoch_us(CAST(date AS TIMESTAMP))) / 3.6e9 AS lag
  FROM ({_FEED_CLEAN_SQL})
)
GROUP BY year, month
"""

FEED_QUARANTINE_SUMMARY_SQL = """
SELECT CAST(fetched_at AS DATE) AS fetch_date, reason, count(DISTINCT seq) AS deliveries
FROM (
  SELECT seq, fetched_at,
         CASE WHEN title IS NULL THEN 'null_title'
              WHEN topic IS NULL THEN 'null_topic'
              WHEN d IS NULL THEN 'bad_date'
              WHEN d NOT BETWEEN DATE '2019-01-01' AND DATE '2023-12-31' THEN 'out_of_window' END AS reason
  FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d
        FROM article_feed)
)
WHERE reason IS NOT NULL
GROUP BY ALL
"""

FEED_UPSERT_ARTICLES_SQL = f"""
WITH cur AS ({CURRENT_VERSIONS_SQL})
SELECT url, title, text, topic, tags, date, year, month
FROM ({CLEAN_ROWS_SQL}) t WHERE url NOT IN (SELECT url FROM cur)
UNION ALL
SELECT url, title, text, topic, tags, date, year, month FROM cur
"""

INCREMENTAL_MARTS_REFRESH_SQL = f"""
SELECT year, month, count(*) AS articles FROM ({FEED_UPSERT_ARTICLES_SQL}) GROUP BY year, month
"""

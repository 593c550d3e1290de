"""The archive's history: every version of every article with the time it was valid.

Only the openings of versions are stored, load by load, and never changed. A version ends
when the next one of its url opens, which is worked out on reading. So a load writes no
more than the versions it opens, and a correction never rewrites old rows.

A load is stored first and noted second. One that stopped before its note is invisible
to readers, and the next load takes its place. Deliveries up to the last noted number
have been dealt with, so loading a portion again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsgrain.operators import feed as feeds
from newsgrain.operators.clean import CLEAN_ROWS_SQL, clean_rows_sql, row_fingerprint
from newsgrain.sources.tables import bounded_broadcast, write_table

VALUES = ("title", "text", "topic", "tags", "date")
HISTORY_COLUMNS = ("url", "version", *VALUES, "valid_from", "valid_to")
_LOADS = "load int, last_seq long"


def _note(spark: SparkSession, folder: str, load: int, last_seq: int | None) -> None:
    spark.createDataFrame([(load, last_seq)], _LOADS).coalesce(1).write.mode("overwrite").json(f"{folder}/loads/{load:06d}")


def _noted(spark: SparkSession, folder: str) -> tuple[int, int | None]:
    """The last complete load and the highest delivery number of all loads."""
    notes = spark.read.schema(_LOADS).option("recursiveFileLookup", True).json(f"{folder}/loads")
    return tuple(notes.agg(F.max("load"), F.max("last_seq")).first())


def start_history(clean: DataFrame, folder: str) -> None:
    """Begin a history with the clean articles as version 0, repeated rows included."""
    rows = clean.select("url", F.lit(0).alias("version"), *VALUES, F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                        F.lit(None).cast("long").alias("seq"))
    write_table(rows, f"{folder}/openings/load=0")
    _note(clean.sparkSession, folder, 0, None)


def openings(spark: SparkSession, folder: str) -> DataFrame:
    """All opened versions of complete loads."""
    load, _ = _noted(spark, folder)
    return spark.read.parquet(f"{folder}/openings").where(F.col("load") <= load).drop("load")


def add_deliveries(feed: DataFrame, folder: str) -> None:
    """Take the next portion of crawl deliveries into the history, in order of seq.

    Only deliveries that pass cleaning count. One opens a version if it differs in title,
    text, topic, tags or date from the url's delivery before it, or is its first.
    Contents are compared by digest, so article bodies are not sorted.
    """
    spark = feed.sparkSession
    load, last_seq = _noted(spark, folder)
    if last_seq is not None:
        feed = feed.where(F.col("seq") > last_seq)
    highest = feed.agg(F.max("seq")).first()[0]
    if highest is None:
        return
    passing = feeds.clean_feed(feed)
    digest = row_fingerprint(VALUES).alias("digest")
    fresh = passing.select("url", "seq", digest).distinct()
    urls = bounded_broadcast(fresh.select("url").distinct())
    latest = (
        openings(spark, folder).where("version > 0").join(urls, "url", "left_semi")
        .select("url", "seq", digest, "version").groupBy("url").agg(F.max_by(F.struct("seq", "digest", "version"), "version").alias("v"))
        .select("url", "v.*")
    )
    chain = Window.partitionBy("url").orderBy("seq")
    follows = fresh.withColumn("version", F.lit(None).cast("int")).unionByName(latest)
    changed = F.col("version").isNull() & ~F.col("digest").eqNullSafe(F.lag("digest").over(chain))
    counted = follows.withColumn("opens", changed.cast("int"))
    number = F.coalesce(F.first("version", ignorenulls=True).over(chain), F.lit(0)) + F.sum("opens").over(chain)
    opened = counted.withColumn("version", number.cast("int")).where("opens = 1").select("seq", "version")
    rows = passing.dropDuplicates(["seq"]).join(opened, "seq").select(
        "url", "version", *VALUES, F.col("fetched_at").cast("timestamp_ntz").alias("valid_from"), "seq"
    )
    write_table(rows, f"{folder}/openings/load={load + 1}")
    _note(spark, folder, load + 1, highest)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version with valid_from and valid_to; a version still valid has a null valid_to."""
    rows = openings(spark, folder)
    ends = rows.where("version > 0").select("url", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return rows.join(ends, ["url", "version"], "left").select(*HISTORY_COLUMNS)


def as_of(history: DataFrame, moment) -> DataFrame:
    """The articles as they were at `moment` (a datetime): the versions valid then."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= at))
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


# Plain-SQL statement of the whole history (DuckDB dialect, input tables as views).
ARTICLE_VERSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT seq, fetched_at, url, title, text, topic, tags, date
           FROM ({clean_rows_sql("article_feed", "seq, fetched_at, ")})),
c AS (
  SELECT *, lag(seq) OVER w IS NULL OR lag({{'a': title, 'b': text, 'c': topic, 'd': tags, 'e': date}}) OVER w
            IS DISTINCT FROM {{'a': title, 'b': text, 'c': topic, 'd': tags, 'e': date}} AS opens
  FROM d WINDOW w AS (PARTITION BY url ORDER BY seq)
),
v AS (
  SELECT *, row_number() OVER w AS version, lead(fetched_at) OVER w AS valid_to
  FROM c WHERE opens WINDOW w AS (PARTITION BY url ORDER BY seq)
)
SELECT url, CAST(version AS INTEGER) AS version, title, text, topic, tags, date, fetched_at AS valid_from, valid_to FROM v
UNION ALL
SELECT a.url, 0, a.title, a.text, a.topic, a.tags, a.date, NULL, v.fetched_at
FROM ({CLEAN_ROWS_SQL}) a LEFT JOIN v ON v.url = a.url AND v.version = 1
"""

"""Merging crawl deliveries into the stored clean table and refreshing the monthly mart in place.

The clean table is partitioned by year and the monthly mart by (year, month).
A merge leaves out deliveries equal to what is stored, finds the months the
others touch, and rebuilds the touched years in a staging folder (a table
cannot be overwritten while it is read). A note that the staged years are
complete is written before they replace the old ones and another after, so a
merge that starts after a stop first finishes the swap. The monthly refresh
recounts only the touched months, reading only their years, and rewrites only
their partitions. A month that lost all its rows is stored with a zero count,
which readers skip.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgrain.operators import feed as feeds
from newsgrain.operators import volume
from newsgrain.schemas import ARTICLE_COLUMNS, ARTICLES_SCHEMA
from newsgrain.sources.tables import is_stored, read_stored, shared_root, write_table


NOTE_SCHEMA = "at long, state string, years array<int>"


def _dynamic_overwrite(df: DataFrame, path: str, partition_by) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def upsert_job(spark: SparkSession, clean_path: str, feed: DataFrame, staging_path: str,
               touched_path: str) -> None:
    """Merge the current versions of `feed` into the clean table at `clean_path`.

    Only passing deliveries take part; each url with a current version keeps
    exactly that version; other urls keep all their rows. The touched
    (year, month) pairs, none for a delivery equal to the stored row, are appended to `touched_path` before the clean table
    changes, so a refresh after a stop at any point still sees the months that
    lost rows (recounting a month that did not change is harmless).
    """
    shared_root(spark)
    notes = f"{staging_path.rstrip('/')}-notes"
    _note(spark, notes, "opened", [])
    _finish_swap(spark, clean_path, staging_path, notes)
    target = read_stored(spark, clean_path, ARTICLE_COLUMNS, ARTICLES_SCHEMA)
    versions = feeds.current_versions(feeds.clean_feed(feed)).checkpoint()
    versions = versions.join(feeds.unchanged_urls(target, versions), "url", "left_anti").checkpoint()
    touched = feeds.touched_months(target, versions).checkpoint()
    touched.withColumn("merge", F.lit(time.time_ns())).write.mode("append").parquet(touched_path)
    years = [r["year"] for r in touched.select("year").distinct().collect()]
    if not years:
        return
    affected = target.where(F.col("year").isin(years))
    merged = feeds.merge_feed(affected, versions)
    write_table(merged, staging_path, partition_by=["year"])
    _note(spark, notes, "staged", years)
    _finish_swap(spark, clean_path, staging_path, notes)


def _note(spark: SparkSession, notes: str, state: str, years: list[int]) -> None:
    """Add a line on how far a merge has come."""
    row = spark.createDataFrame([(time.time_ns(), state, years)], NOTE_SCHEMA)
    row.coalesce(1).write.mode("append").json(notes)


def _finish_swap(spark: SparkSession, clean_path: str, staging_path: str, notes: str) -> None:
    """Put the staged years into the clean table unless that is done already.

    Years left without rows are overwritten with an empty file, which a
    partitioned write would not do.
    """
    known = spark.read.schema(NOTE_SCHEMA).json(notes).where("state != 'opened'")
    last = known.agg(F.max(F.struct("at", "state", "years")).alias("last")).first()["last"]
    if last is None or last["state"] != "staged":
        return
    staged = read_stored(spark, staging_path, ARTICLE_COLUMNS, ARTICLES_SCHEMA)
    _dynamic_overwrite(staged, clean_path, ["year"])
    filled = {r["year"] for r in staged.select("year").distinct().collect()}
    for year in set(last["years"]) - filled:
        staged.where("false").drop("year").write.mode("overwrite").parquet(f"{clean_path.rstrip('/')}/year={year}")
    _note(spark, notes, "swapped", last["years"])


def store_monthly_partitioned(clean: DataFrame, mart_path: str) -> None:
    """Store monthly_total partitioned by (year, month)."""
    write_table(volume.monthly_total(clean), mart_path, partition_by=["year", "month"])


def read_monthly(spark: SparkSession, mart_path: str) -> DataFrame:
    """The stored monthly mart, months emptied by a merge left out."""
    return read_stored(spark, mart_path, ["year", "month", "articles"]).where(F.col("articles") > 0)


def refresh_monthly(spark: SparkSession, clean_path: str, touched_path: str, mart_path: str) -> DataFrame:
    """Recount the touched months from the merged clean table and rewrite only their partitions.

    Merges whose months were recounted are noted beside `touched_path` at the end, so each
    refresh recounts only what later merges touched; one that stops early is repeated whole.
    Touched months are at most one row per calendar month, so they are joined
    as a broadcast; their years are also applied as a filter, which prunes the
    clean table's year partitions.
    """
    notes = f"{touched_path.rstrip('/')}-recounted"
    merges = spark.read.parquet(touched_path).select("merge").distinct()
    if is_stored(spark, notes):
        merges = merges.join(spark.read.parquet(notes), "merge", "left_anti")
    merges = merges.checkpoint()
    touched = spark.read.parquet(touched_path).join(F.broadcast(merges), "merge").select("year", "month").distinct()
    years = [r["year"] for r in touched.select("year").distinct().collect()]
    merged = read_stored(spark, clean_path, ARTICLE_COLUMNS, ARTICLES_SCHEMA).where(F.col("year").isin(years))
    months = F.broadcast(touched)
    recounted = volume.monthly_total(merged.join(months, ["year", "month"], "left_semi"))
    refreshed = months.join(recounted, ["year", "month"], "left").select(
        "year", "month", F.coalesce(F.col("articles"), F.lit(0)).cast("bigint").alias("articles")
    )
    _dynamic_overwrite(refreshed, mart_path, ["year", "month"])
    merges.coalesce(1).write.mode("append").parquet(notes)
    return read_monthly(spark, mart_path)

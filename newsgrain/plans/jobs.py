"""Batch jobs that store tables: cleaning, the volume marts and the keyword mart.

Every job replaces its outputs (Parquet overwrite), so running it again leaves
the same rows. Jobs take input DataFrames and output folders; where the folders
live is the caller's choice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from newsgrain.operators import clean as cleaning
from newsgrain.operators import keywords as kw
from newsgrain.operators import repair, volume
from newsgrain.plans.layout import Layout
from newsgrain.schemas import ARTICLE_COLUMNS, ARTICLES_SCHEMA, MART_MEASURES, MART_SCHEMAS, RAW_COLUMNS
from newsgrain.sources.tables import read_stored, require_columns, shared_root, write_table

log = logging.getLogger(__name__)


def clean_job(raw: DataFrame, layout: Layout) -> dict[str, int]:
    """Clean the raw archive into `layout.clean` and quarantine drops in `layout.quarantine`.

    The clean table is partitioned by year so that year filters prune files,
    and each task sorts its rows by date before writing (a local sort, no
    shuffle), so Parquet row-group statistics on date are narrow and date or
    month filters skip row groups. Raw and clean counts are observed while the
    clean table is written, so the counts cost no extra pass; the quarantine
    write reads no article bodies.
    Returns {"raw_rows", "clean_rows", "rejected_rows"}.
    """
    raw = require_columns(raw, RAW_COLUMNS, "archive export")
    seen = Observation("raw_rows")
    kept = Observation("clean_rows")
    counted_raw = raw.observe(seen, F.count(F.lit(1)).alias("rows"))
    clean = cleaning.clean_articles(counted_raw).observe(kept, F.count(F.lit(1)).alias("rows"))
    write_table(clean.sortWithinPartitions("year", "date"), layout.clean, partition_by=["year"])
    rejected = Observation("rejected_rows")
    write_table(cleaning.rejected_rows(raw).observe(rejected, F.count(F.lit(1)).alias("rows")), layout.quarantine)
    counts = {
        "raw_rows": int(seen.get["rows"]),
        "clean_rows": int(kept.get["rows"]),
        "rejected_rows": int(rejected.get["rows"]),
    }
    log.info("cleaned %(raw_rows)d raw records: %(clean_rows)d kept, %(rejected_rows)d quarantined", counts)
    return counts


def read_clean(spark: SparkSession, layout: Layout) -> DataFrame:
    """The stored clean table with its columns in declared order."""
    return read_stored(spark, layout.clean, ARTICLE_COLUMNS, ARTICLES_SCHEMA)


def read_mart(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    """A stored mart with its declared columns."""
    return read_stored(spark, layout.mart(name), MART_SCHEMAS[name].fieldNames())


def volume_marts_job(clean: DataFrame, layout: Layout) -> None:
    """Build and store monthly_total, topic_monthly and seasonality in one job.

    The clean table is aggregated once to (year, month, topic) counts, a table
    of at most months x rubrics rows, and checkpointed to the shared folder;
    all three marts are re-aggregations of that small table, so the articles
    are scanned once instead of three times.
    """
    shared_root(clean.sparkSession)
    base = volume.topic_counts(clean.select("year", "month", "topic")).checkpoint(eager=True)
    monthly = volume.monthly_from_topics(base)
    write_table(monthly.select(*MART_SCHEMAS["monthly_total"].fieldNames()), layout.mart("monthly_total"))
    write_table(
        volume.only_topics(base).select(*MART_SCHEMAS["topic_monthly"].fieldNames()),
        layout.mart("topic_monthly"),
    )
    write_table(volume.seasonality(monthly), layout.mart("seasonality"))


def keywords_job(clean: DataFrame, lexicon: DataFrame, layout: Layout, stop_words: DataFrame | None = None) -> None:
    """Build and store the complete keyword mart (year, lemma, freq)."""
    write_table(kw.keywords_year(clean, lexicon, stop_words), layout.mart("keywords_year"))


def repair_job(raw: DataFrame, folder: str) -> None:
    """Store the repaired archive in `folder`/articles and what was mended in `folder`/repairs.

    Both replace what an earlier run stored. repairs (repair, rows) counts the rows whose day
    came from the url, those whose topic was respelled, and the repeats left out; its counts
    read no bodies.
    """
    spark = raw.sparkSession
    shared_root(spark)
    rows = repair.dated_rows(require_columns(raw, RAW_COLUMNS, "archive export"))
    respelled = repair.respelled_topics(rows).checkpoint()
    mended = repair.with_one_spelling(rows, respelled).select(*ARTICLE_COLUMNS)
    write_table(mended.distinct(), f"{folder}/articles", partition_by=["year"])
    seen = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("recovered").alias("recovered")).first()
    topics = respelled.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows")).first()["rows"]
    stored = read_repaired(spark, folder).count()
    repairs = [("day_from_url", seen["recovered"]), ("topic_respelled", topics), ("repeat_removed", seen["rows"] - stored)]
    write_table(spark.createDataFrame(repairs, "repair string, rows long").coalesce(1), f"{folder}/repairs")


def read_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """The repaired archive that `repair_job` stored, with its columns in declared order."""
    return read_stored(spark, f"{folder}/articles", ARTICLE_COLUMNS, ARTICLES_SCHEMA)


def mart_summary(spark: SparkSession, layout: Layout, names) -> DataFrame:
    """(mart, rows, measure_sum) of stored marts, read back from their folders."""
    parts = [
        read_mart(spark, layout, name).agg(
            F.lit(name).alias("mart"),
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(MART_MEASURES[name]).cast("double"), F.lit(0.0)).alias("measure_sum"),
        )
        for name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Named analyses over a folder of input tables, one function per question.

Each function takes a SparkSession and the folder holding the input tables
(articles_raw, article_feed, lexicon, stop_words as Parquet) and returns a
DataFrame. Analyses that store tables write them under a fresh folder inside
the cluster's shared folder (spark.checkpoint.dir) and return what they stored,
read back.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgrain.operators import (
    calendar,
    lemma_rules,
    neighbours,
    phrases,
    search,
    shifts,
    sketches,
    volume,
)
from newsgrain.operators import clean as cleaning
from newsgrain.operators import feed as feeds
from newsgrain.operators import keywords as kw
from newsgrain.plans import history, incremental, jobs, releases, revisions
from newsgrain.plans.layout import Layout
from newsgrain.schemas import MART_SCHEMAS, RAW_COLUMNS, TRACKED_TOPICS
from newsgrain.sources.tables import load, new_run_folder, require_columns, shared_root, write_table


# ---------------------------------------------------------------- inputs


def raw_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive export as six string columns, names checked."""
    return require_columns(load(spark, data_dir, "articles_raw"), RAW_COLUMNS, "articles_raw")


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean articles computed from the raw export (not stored)."""
    return cleaning.clean_articles(raw_articles(spark, data_dir))


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-form dictionary (word, lemma)."""
    return load(spark, data_dir, "lexicon")


def themed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean articles of the second export, whose headlines follow themes."""
    return cleaning.clean_articles(require_columns(load(spark, data_dir, "articles_themed"), RAW_COLUMNS, "articles_themed"))


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user's extra stop words (word)."""
    return load(spark, data_dir, "stop_words")


def keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword mart computed from the inputs (not stored)."""
    return kw.keywords_year(clean_rows(spark, data_dir), lexicon(spark, data_dir))


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """monthly_total computed from the raw export (not stored)."""
    return volume.monthly_total(clean_rows(spark, data_dir))


def _topic_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """topic_monthly computed from the raw export (not stored)."""
    return volume.topic_monthly(clean_rows(spark, data_dir))


# ---------------------------------------------------------------- cleaning


def clean_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export, store clean table and quarantine, return the stored clean table."""
    layout = Layout(new_run_folder(spark, "clean"))
    jobs.clean_job(raw_articles(spark, data_dir), layout)
    return jobs.read_clean(spark, layout)


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records and records kept by cleaning, in one pass."""
    return cleaning.row_count_audit(raw_articles(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job (clean table and quarantine beside it); return the quarantine."""
    layout = Layout(new_run_folder(spark, "quarantine"))
    jobs.clean_job(raw_articles(spark, data_dir), layout)
    return spark.read.parquet(layout.quarantine)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urls exported more than once, with copies and differing versions."""
    return cleaning.duplicate_audit(raw_articles(spark, data_dir))


def distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean articles with exact repeated records collapsed."""
    return cleaning.distinct_articles(clean_rows(spark, data_dir))


def repaired_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive with lost days recovered, topic spellings unified and exact repeats removed, as stored."""
    folder = new_run_folder(spark, "repaired")
    jobs.repair_job(raw_articles(spark, data_dir), folder)
    return jobs.read_repaired(spark, folder)


# ---------------------------------------------------------------- volume


def monthly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly mart and return it as stored."""
    layout = Layout(new_run_folder(spark, "monthly"))
    write_table(_monthly(spark, data_dir), layout.mart("monthly_total"))
    return jobs.read_mart(spark, layout, "monthly_total")


def topic_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the tracked-rubric monthly mart and return it as stored."""
    layout = Layout(new_run_folder(spark, "topic-monthly"))
    write_table(_topic_monthly(spark, data_dir), layout.mart("topic_monthly"))
    return jobs.read_mart(spark, layout, "topic_monthly")


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the seasonality mart (years 2020 on) and return it as stored."""
    layout = Layout(new_run_folder(spark, "seasonality"))
    write_table(volume.seasonality(_monthly(spark, data_dir)), layout.mart("seasonality"))
    return jobs.read_mart(spark, layout, "seasonality")


def volume_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the three volume marts in one job; one summary row per mart."""
    layout = Layout(new_run_folder(spark, "volume"))
    jobs.volume_marts_job(clean_rows(spark, data_dir), layout)
    return jobs.mart_summary(spark, layout, ["monthly_total", "topic_monthly", "seasonality"])


def yearly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per year, rolled up from the monthly mart."""
    return volume.yearly_total(_monthly(spark, data_dir))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per publication day."""
    return volume.daily_volume(clean_rows(spark, data_dir))


def top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rubric spellings with most clean articles."""
    return volume.top_topics(clean_rows(spark, data_dir))


def topic_monthly_dynamic_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts of the five rubrics actually largest in the data."""
    return volume.topic_monthly_dynamic(clean_rows(spark, data_dir), 5)


def topic_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rubric ranked by articles within each year."""
    return volume.topic_rank_by_year(clean_rows(spark, data_dir))


def topic_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked rubric, mean articles per calendar month from 2020 on."""
    return volume.topic_seasonality(_topic_monthly(spark, data_dir))


def topic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tracked rubric's share of all articles of its month."""
    return volume.topic_share(clean_rows(spark, data_dir))


def topic_variants_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rubric spellings that miss a tracked name only by case or white space."""
    return volume.topic_variants(clean_rows(spark, data_dir))


def tag_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per month and tag."""
    return volume.tag_monthly(clean_rows(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month of 2019-2023 flagged missing, sparse or ok."""
    return calendar.coverage_gaps(_monthly(spark, data_dir))


def seasonal_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quietest and the busiest calendar month of the seasonality profile."""
    return calendar.seasonal_extremes(volume.seasonality(_monthly(spark, data_dir)))


def monthly_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month against the same month a year earlier."""
    return calendar.monthly_yoy_change(volume.stored_monthly(clean_rows(spark, data_dir)))


def monthly_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free monthly series with a three-month moving average."""
    return calendar.monthly_moving_average(volume.stored_monthly(clean_rows(spark, data_dir)))


def topic_monthly_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free monthly panel of the tracked rubrics with explicit zeros."""
    counts = volume.stored_topic_counts(clean_rows(spark, data_dir))
    return calendar.topic_monthly_dense(
        volume.only_topics(counts), volume.monthly_from_topics(counts), TRACKED_TOPICS
    )


def volume_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of days with one level of volume, overall and for every rubric."""
    return shifts.volume_shifts(clean_rows(spark, data_dir))


# ---------------------------------------------------------------- keywords


def keywords_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the complete keyword mart and return it as stored."""
    layout = Layout(new_run_folder(spark, "keywords"))
    jobs.keywords_job(clean_rows(spark, data_dir), lexicon(spark, data_dir), layout)
    return jobs.read_mart(spark, layout, "keywords_year")


def top_keywords_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent headline lemmas of each year, numbered."""
    return kw.top_keywords_per_year(keywords(spark, data_dir), 20)


def top_keywords_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent headline lemmas of 2022."""
    return kw.top_keywords_in_year(keywords(spark, data_dir), 2022, 10)


def keywords_custom_stoplist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword mart with the user's stop words also removed."""
    return kw.keywords_year(clean_rows(spark, data_dir), lexicon(spark, data_dir), stop_words(spark, data_dir))


def keywords_topic_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword frequencies per year and rubric."""
    counts = kw.keyword_counts(clean_rows(spark, data_dir), lexicon(spark, data_dir), ("year", "topic"))
    return counts.select("year", "topic", "lemma", "freq")


def keywords_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword frequencies per month."""
    return kw.keyword_counts(clean_rows(spark, data_dir), lexicon(spark, data_dir), ("year", "month"))


def keyword_article_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and lemma: records whose headline yields it, and its occurrences."""
    return kw.keyword_article_frequency(clean_rows(spark, data_dir), lexicon(spark, data_dir))


def _stored_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return kw.stored_keywords(clean_rows(spark, data_dir), lexicon(spark, data_dir))


def emerging_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's 20 most frequent lemmas that were absent the year before."""
    return kw.emerging_keywords(_stored_keywords(spark, data_dir), 20)


def keyword_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lemma's share of its year's kept occurrences."""
    return kw.keyword_share(_stored_keywords(spark, data_dir))


def keyword_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of every lemma's frequency."""
    return kw.keyword_trends(_stored_keywords(spark, data_dir))


def top_keywords_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten leading lemmas of each tracked rubric in each year."""
    counts = kw.keyword_counts(clean_rows(spark, data_dir), lexicon(spark, data_dir), ("year", "topic"))
    return kw.top_keywords_per_topic(counts, TRACKED_TOPICS, 10)


def keyword_bursts_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a lemma's frequency jumps far above its recent level."""
    months = kw.keyword_counts(clean_rows(spark, data_dir), lexicon(spark, data_dir), ("year", "month"))
    return kw.keyword_bursts(months)


def title_vocabulary_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct headline vocabulary with lemma, dictionary membership and occurrences."""
    return kw.title_vocabulary(clean_rows(spark, data_dir), lexicon(spark, data_dir))


def unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline words the dictionary lacks, per year with occurrences."""
    return kw.unknown_words(clean_rows(spark, data_dir), lexicon(spark, data_dir))


def guess_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmas for headline words the dictionary lacks, and for held-out words to judge the guesses by.

    Words whose lemma begins with one of three letters are kept out of the rules (part
    'test'). The guesses for unknown words are stored as a dictionary for the keyword
    mart, next to the share of held-out words guessed right.
    """
    folder = new_run_folder(spark, "guessed-lemmas")
    lex = lexicon(spark, data_dir)
    held_out = F.left("lemma", F.lit(1)).isin("к", "м", "т")
    unknown = kw.unknown_words(clean_rows(spark, data_dir), lex).select("word", F.lit("unknown").alias("part")).distinct()
    words = unknown.unionByName(lex.where(held_out).select("word", F.lit("test").alias("part")))
    write_table(words, f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    guesses = words.join(lemma_rules.guess_lemmas(words, lex.where(~held_out)), "word").select("word", "part", "lemma")
    write_table(guesses, f"{folder}/guesses")
    guesses = spark.read.parquet(f"{folder}/guesses")
    write_table(guesses.where("part = 'unknown'").select("word", "lemma"), f"{folder}/dictionary")
    write_table(lemma_rules.share_right(guesses, lex), f"{folder}/accuracy")
    return guesses


def headline_phrases_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed phrases of each year's headlines, and how far each exceeds chance."""
    return phrases.headline_phrases(themed_rows(spark, data_dir), lexicon(spark, data_dir))


def nearest_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten lemmas closest to each frequent headline lemma, from stored vectors."""
    folder = new_run_folder(spark, "lemma-vectors")
    write_table(neighbours.lemma_vectors(themed_rows(spark, data_dir), lexicon(spark, data_dir)), folder)
    return neighbours.nearest_lemmas(spark.read.parquet(folder))


# ---------------------------------------------------------------- search


SEARCHES = ("цены на рынке", "выборы власти", "погода в городе", "рост компании")


def search_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the distinct articles, store the index, and answer four word searches from it."""
    folder = new_run_folder(spark, "search-index")
    lex = lexicon(spark, data_dir)
    search.build_index(cleaning.distinct_articles(clean_rows(spark, data_dir)), lex, folder)
    return search.search(spark, folder, SEARCHES, lex)


# ---------------------------------------------------------------- storage and publication


def stored_marts(spark: SparkSession, data_dir: str, label: str = "marts") -> Layout:
    """Clean the export and store all four marts under a fresh root; return its layout."""
    layout = Layout(new_run_folder(spark, label))
    clean = clean_rows(spark, data_dir)
    jobs.volume_marts_job(clean, layout)
    jobs.keywords_job(clean, lexicon(spark, data_dir), layout)
    return layout


def _namespace_location(spark: SparkSession) -> str:
    """Where namespace news keeps its own folder: the shared folder, not the working directory."""
    return f"{shared_root(spark)}/newsgrain/catalog/news.db"


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly mart to the same folder twice; the second write replaces the first."""
    layout = Layout(new_run_folder(spark, "overwrite"))
    mart = _monthly(spark, data_dir)
    write_table(mart, layout.mart("monthly_total"))
    write_table(mart, layout.mart("monthly_total"))
    return jobs.read_mart(spark, layout, "monthly_total")


# ---------------------------------------------------------------- crawl deliveries


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl deliveries, columns checked."""
    return require_columns(load(spark, data_dir, "article_feed"), feeds.FEED_COLUMNS, "article_feed")


def feed_content_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliveries of identical content collapsed, with first delivery and count."""
    return feeds.content_dedup(feed(spark, data_dir))


def feed_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publication month: passing deliveries, late ones and the largest lag."""
    return feeds.delivery_lag(feeds.clean_feed(feed(spark, data_dir)))


def feed_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing crawl deliveries per delivery day and reason."""
    return feeds.quarantine_summary(feed(spark, data_dir))


def feed_upsert_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean table, merge the deliveries into it in place, return the merged table."""
    layout = Layout(new_run_folder(spark, "upsert"))
    jobs.clean_job(raw_articles(spark, data_dir), layout)
    incremental.upsert_job(spark, layout.clean, feed(spark, data_dir), f"{layout.root}/staging",
                           f"{layout.root}/touched")
    return jobs.read_clean(spark, layout)


def incremental_marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store clean table and partitioned monthly mart, merge deliveries, refresh touched months."""
    layout = Layout(new_run_folder(spark, "refresh"))
    jobs.clean_job(raw_articles(spark, data_dir), layout)
    mart = layout.mart("monthly_total")
    incremental.store_monthly_partitioned(jobs.read_clean(spark, layout), mart)
    touched = f"{layout.root}/touched"
    incremental.upsert_job(spark, layout.clean, feed(spark, data_dir), f"{layout.root}/staging", touched)
    return incremental.refresh_monthly(spark, layout.clean, touched, mart)


def article_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every article, from the archive and the deliveries, with its validity."""
    folder = new_run_folder(spark, "history")
    history.start_history(clean_rows(spark, data_dir), folder)
    history.add_deliveries(feed(spark, data_dir), folder)
    return history.read_history(spark, folder)


def mart_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure of the stored marts that merging the deliveries changes, old and new."""
    layout = stored_marts(spark, data_dir, "revisions")
    versions = feeds.current_versions(feeds.clean_feed(feed(spark, data_dir))).checkpoint()
    write_table(revisions.signed_changes(clean_rows(spark, data_dir), versions), f"{layout.root}/changes")
    marts = {name: jobs.read_mart(spark, layout, name) for name in layout.marts()}
    return revisions.mart_revisions(marts, spark.read.parquet(f"{layout.root}/changes"), lexicon(spark, data_dir))


def mart_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the marts of the archive, then those with the deliveries merged in, then go back to the first."""
    root = new_run_folder(spark, "releases")
    lex = lexicon(spark, data_dir)

    def marts_of(clean: DataFrame):
        def store(layout: Layout) -> None:
            jobs.volume_marts_job(clean, layout)
            jobs.keywords_job(clean, lex, layout)

        return store

    first = releases.publish(spark, root, marts_of(clean_rows(spark, data_dir)))
    releases.publish(spark, root, marts_of(feed_upsert_articles(spark, data_dir)))
    releases.go_back(spark, root, first)
    return releases.release_summary(spark, root)


# ---------------------------------------------------------------- estimates and similarity


def approx_distinct_lemmas_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct kept lemmas per year (HyperLogLog)."""
    return sketches.approx_distinct_lemmas(clean_rows(spark, data_dir), lexicon(spark, data_dir))


def approx_distinct_urls_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct urls per month (HyperLogLog)."""
    return sketches.approx_distinct_urls(clean_rows(spark, data_dir))


def approx_top_keywords_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's 20 leading lemmas from a frequent-items sketch."""
    return sketches.approx_top_keywords(clean_rows(spark, data_dir), lexicon(spark, data_dir), 20)


# ---------------------------------------------------------------- keyword graphs


# ---------------------------------------------------------------- learning


# Plain-SQL statements of what the storage and publication queries return
# (DuckDB dialect, input tables as views).

_MART_SQL = {
    "monthly_total": (volume.MONTHLY_TOTAL_SQL, "articles"),
    "topic_monthly": (volume.TOPIC_MONTHLY_SQL, "articles"),
    "seasonality": (volume.SEASONALITY_SQL, "avg_articles"),
    "keywords_year": (kw.KEYWORDS_YEAR_SQL, "freq"),
}


def _summary_sql(label: str, names, marts=_MART_SQL) -> str:
    """SQL of (label, rows, measure_sum) over the marts' SQL statements."""
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS {label}, count(*) AS rows, CAST(coalesce(sum({m}), 0) AS DOUBLE) AS measure_sum "
        f"FROM ({sql})"
        for n, (sql, m) in ((n, marts[n]) for n in names)
    )


SEARCH_ARTICLES_SQL = search.search_sql(SEARCHES)

VOLUME_MARTS_SQL = _summary_sql("mart", ["monthly_total", "topic_monthly", "seasonality"])

EXPORT_MARTS_CSV_SQL = _summary_sql("mart", list(_MART_SQL))

EXPORT_MARTS_JDBC_SQL = _summary_sql("table_name", list(_MART_SQL))

PARQUET_OVERWRITE_SQL = volume.MONTHLY_TOTAL_SQL

CSV_EXPORT_ROUNDTRIP_SQL = "SELECT url, title, topic, tags, date FROM articles_raw"

CSV_TYPED_SCAN_SQL = kw.KEYWORDS_YEAR_SQL

JDBC_TYPED_TABLE_SQL = """
SELECT * FROM (VALUES
  ('monthly_total', 1, 'year', 'INT', CAST(NULL AS INTEGER)),
  ('monthly_total', 2, 'month', 'INT', NULL),
  ('monthly_total', 3, 'articles', 'INT', NULL),
  ('topic_monthly', 1, 'year', 'INT', NULL),
  ('topic_monthly', 2, 'month', 'INT', NULL),
  ('topic_monthly', 3, 'topic', 'VARCHAR', 100),
  ('topic_monthly', 4, 'articles', 'INT', NULL),
  ('seasonality', 1, 'month', 'INT', NULL),
  ('seasonality', 2, 'avg_articles', 'DOUBLE', NULL),
  ('keywords_year', 1, 'year', 'INT', NULL),
  ('keywords_year', 2, 'lemma', 'VARCHAR', 150),
  ('keywords_year', 3, 'freq', 'INT', NULL)
) t(table_name, position, column_name, data_type, max_length)
"""

JDBC_APPEND_SQL = f"""
SELECT year, lemma, CAST(freq AS INTEGER) AS freq, CAST(2 AS BIGINT) AS copies
FROM ({kw.KEYWORDS_YEAR_SQL}) WHERE year = 2022
"""

EXTERNAL_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, 'EXTERNAL' AS kind, count(*) AS rows FROM ({sql})"
    for n, (sql, _) in _MART_SQL.items()
)

CATALOG_PUBLISH_SQL = f"""
SELECT 'top_lemmas_2022' AS "check", 2022 AS year, lemma, freq AS value
FROM ({kw.TOP_KEYWORDS_IN_YEAR_SQL})
UNION ALL
SELECT 'yearly_total', year, NULL, total FROM ({volume.YEARLY_TOTAL_SQL})
"""

PUBLISHED_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS target, '{n}' AS table_name, count(*) AS rows FROM ({sql})"
    for n, (sql, _) in _MART_SQL.items()
    for t in ("jdbc", "catalog")
)

_MERGED_MART_SQL = {
    name: (sql.replace(cleaning.CLEAN_ROWS_SQL, feeds.FEED_UPSERT_ARTICLES_SQL), measure)
    for name, (sql, measure) in _MART_SQL.items()
}

MART_RELEASES_SQL = f"""
SELECT 1 AS release, *, true AS current FROM ({_summary_sql("mart", _MART_SQL)})
UNION ALL
SELECT 2, *, false FROM ({_summary_sql("mart", _MERGED_MART_SQL, _MERGED_MART_SQL)})
"""

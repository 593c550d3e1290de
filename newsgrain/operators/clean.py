"""Cleaning the archive export into typed articles, and auditing what it drops.

The clean table keeps a record when its title and topic are present and its
date is a real ISO day inside the publication window. Nothing else is changed:
repeated records, white-space titles and odd rubric spellings all stay, so
counts downstream equal what the export holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgrain.functions.dates import in_years, iso_date
from newsgrain.schemas import ARTICLE_COLUMNS, FIRST_YEAR, LAST_YEAR, RAW_COLUMNS


def parsed_date(first: int = FIRST_YEAR, last: int = LAST_YEAR) -> Column:
    """The publication day when it is a real ISO day inside the window, else null."""
    d = iso_date("date")
    return F.when(in_years(d, first, last), d)


def keep_condition(first: int = FIRST_YEAR, last: int = LAST_YEAR) -> Column:
    """True for exactly the raw records the clean table keeps (never null)."""
    return F.col("title").isNotNull() & F.col("topic").isNotNull() & parsed_date(first, last).isNotNull()


def with_calendar(df: DataFrame, date: str = "date") -> DataFrame:
    """Add the grouping columns year and month (1-12) of a DATE column."""
    return df.withColumns({"year": F.year(date), "month": F.month(date)})


def clean_articles(raw: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR,
                   leading: Sequence[str] = ()) -> DataFrame:
    """Typed clean articles: url, title, text, topic, tags, date, year, month.

    One output row per kept input row; a narrow transformation with no shuffle.
    `leading` names extra input columns to keep in front (such as a delivery
    number).
    """
    typed = raw.withColumn("date", iso_date("date"))
    kept = typed.where(
        F.col("title").isNotNull() & F.col("topic").isNotNull() & in_years(F.col("date"), first, last)
    )
    return with_calendar(kept).select(*leading, *ARTICLE_COLUMNS)


def rejection_reason(first: int = FIRST_YEAR, last: int = LAST_YEAR) -> Column:
    """The first cleaning rule a raw record fails, or null when it is kept."""
    d = iso_date("date")
    return (
        F.when(F.col("title").isNull(), "null_title")
        .when(F.col("topic").isNull(), "null_topic")
        .when(d.isNull(), "bad_date")
        .when(~in_years(d, first, last), "out_of_window")
    )


def rejected_rows(raw: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Every raw record cleaning drops, with the first rule it fails.

    Columns url, title, topic, date (as exported) and reason; the body is not
    read, so the scan stays narrow.
    """
    reason = rejection_reason(first, last)
    return raw.select("url", "title", "topic", "date", reason.alias("reason")).where(F.col("reason").isNotNull())


def row_count_audit(raw: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """One row: all raw records and the records cleaning keeps, in a single pass."""
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(keep_condition(first, last)).cast("bigint").alias("clean_rows"),
    )


def row_fingerprint(cols) -> Column:
    """A 256-bit digest of several string columns that tells nulls from values.

    Each value is written as a JSON string (null as JSON null) inside a JSON
    array, which is an unambiguous encoding, and the array text is hashed.
    """
    return F.sha2(F.to_json(F.array(*[F.to_json(F.struct(F.col(c).alias("v"))) for c in cols])), 256)


def duplicate_audit(raw: DataFrame) -> DataFrame:
    """Urls exported more than once: copies, and how many differing versions.

    Versions compare all six fields exactly through a digest of the record, so
    the shuffle carries a url and 64 hex characters per record rather than the
    bodies. Partial aggregation on (url, digest) collapses repeated records
    before the exchange, which also absorbs a url that holds many copies.
    """
    per_version = raw.groupBy("url", row_fingerprint(RAW_COLUMNS).alias("fp")).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy("url")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
    )


def distinct_articles(clean: DataFrame) -> DataFrame:
    """Clean articles with exact repeated records collapsed to one."""
    return clean.dropDuplicates().select(*ARTICLE_COLUMNS)


# Plain-SQL statements of the results above, in DuckDB's dialect, over the input
# tables registered as views under their own names. Tests run them next to the
# Spark plans to confirm both give the same rows.

def clean_rows_sql(table: str = "articles_raw", leading: str = "") -> str:
    """SQL for the clean rows of an export-shaped table; `leading` adds columns in front."""
    return f"""
SELECT {leading}url, title, text, topic, tags, d AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
FROM (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d
  FROM {table}
)
WHERE title IS NOT NULL AND topic IS NOT NULL
  AND d BETWEEN DATE '2019-01-01' AND DATE '2023-12-31'
"""


CLEAN_ROWS_SQL = clean_rows_sql()

CLEAN_ARTICLES_SQL = CLEAN_ROWS_SQL

ROW_COUNT_AUDIT_SQL = f"""
SELECT (SELECT count(*) FROM articles_raw) AS raw_rows,
       (SELECT count(*) FROM ({CLEAN_ROWS_SQL})) AS clean_rows
"""

REJECTED_ROWS_SQL = """
SELECT url, title, topic, date,
       CASE WHEN title IS NULL THEN 'null_title'
            WHEN topic IS NULL THEN 'null_topic'
            WHEN d IS NULL THEN 'bad_date'
            ELSE 'out_of_window' END AS reason
FROM (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d
  FROM articles_raw
)
WHERE title IS NULL OR topic IS NULL OR d IS NULL
   OR d NOT BETWEEN DATE '2019-01-01' AND DATE '2023-12-31'
"""

DUPLICATE_AUDIT_SQL = """
SELECT url, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM (SELECT url, title, text, topic, tags, date, count(*) AS n
      FROM articles_raw GROUP BY url, title, text, topic, tags, date)
GROUP BY url
HAVING sum(n) > 1
"""

DISTINCT_ARTICLES_SQL = f"SELECT DISTINCT * FROM ({CLEAN_ROWS_SQL})"

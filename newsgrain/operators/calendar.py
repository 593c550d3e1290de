"""Calendar views of the monthly series: gaps, moving averages, year-over-year.

The monthly series has at most twelve rows per year, so the windows here run
over a few dozen rows. Calendars are generated from the series' own range with
sequence/explode rather than joined against a fixed month table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsgrain.operators.volume import MONTHLY_TOTAL_SQL, SEASONALITY_SQL, TOPIC_MONTHLY_SQL
from newsgrain.schemas import FIRST_YEAR, LAST_YEAR, TRACKED_TOPICS


def _month_index():
    return F.col("year") * 12 + F.col("month") - 1


def _from_index(idx: str = "idx"):
    return {
        "year": F.floor(F.col(idx) / 12).cast("int"),
        "month": (F.col(idx) % 12 + 1).cast("int"),
    }


def month_range(monthly: DataFrame) -> DataFrame:
    """Every calendar month (year, month) from the earliest to the latest row of `monthly`."""
    bounds = monthly.agg(F.min(_month_index()).alias("lo"), F.max(_month_index()).alias("hi"))
    months = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("idx"))
    return months.withColumns(_from_index()).select("year", "month")


def window_months(spark, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Every calendar month of the years first..last."""
    months = spark.range((last - first + 1) * 12).select((F.col("id") + first * 12).alias("idx"))
    return months.withColumns(_from_index()).select("year", "month")


def coverage_gaps(monthly: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Each month of the window flagged missing (0 articles), sparse or ok.

    A month is sparse when it has articles but fewer than half the median of
    the non-empty months (the median averages the two middle values).
    """
    spark = monthly.sparkSession
    filled = window_months(spark, first, last).join(monthly, ["year", "month"], "left").select(
        "year", "month", F.coalesce(F.col("articles"), F.lit(0)).cast("bigint").alias("articles")
    )
    everything = Window.partitionBy()
    m = F.median(F.when(F.col("articles") > 0, F.col("articles"))).over(everything)
    status = (
        F.when(F.col("articles") == 0, "missing")
        .when(F.col("articles") < m / 2, "sparse")
        .otherwise("ok")
    )
    return filled.withColumn("status", status)


def monthly_moving_average(monthly: DataFrame, span: int = 3) -> DataFrame:
    """Gap-free monthly series with the mean of each month and the span - 1 before it."""
    calendar = month_range(monthly)
    filled = calendar.join(monthly, ["year", "month"], "left").select(
        "year", "month", F.coalesce(F.col("articles"), F.lit(0)).cast("bigint").alias("articles")
    )
    w = Window.orderBy(_month_index()).rowsBetween(-(span - 1), 0)
    return filled.withColumn("avg3", F.avg("articles").over(w).cast("double"))


def monthly_yoy_change(monthly: DataFrame) -> DataFrame:
    """Each month against the same month one year earlier (absent counts as 0)."""
    prev = monthly.select(
        (F.col("year") + 1).alias("year"), "month", F.col("articles").alias("prev_articles")
    )
    joined = monthly.join(prev, ["year", "month"], "left").withColumn(
        "prev_articles", F.coalesce(F.col("prev_articles"), F.lit(0)).cast("bigint")
    )
    change = F.col("articles") - F.col("prev_articles")
    return joined.select(
        "year",
        "month",
        "articles",
        "prev_articles",
        change.alias("change"),
        F.when(F.col("prev_articles") != 0, change / F.col("prev_articles")).alias("pct_change"),
    )


def topic_monthly_dense(
    topic_monthly_df: DataFrame, monthly: DataFrame, topics: Sequence[str] = TRACKED_TOPICS
) -> DataFrame:
    """Every tracked rubric in every month of the series' range, zeros explicit."""
    grid = month_range(monthly).withColumn("topic", F.explode(F.array(*[F.lit(t) for t in topics])))
    return grid.join(topic_monthly_df, ["year", "month", "topic"], "left").select(
        "year", "month", "topic", F.coalesce(F.col("articles"), F.lit(0)).cast("bigint").alias("articles")
    )


def seasonal_extremes(season: DataFrame) -> DataFrame:
    """The quietest and the busiest calendar month of a seasonality profile.

    Ties go to the earlier month; an empty profile gives no rows.
    """
    low = Window.orderBy(F.asc("avg_articles"), F.asc("month"))
    high = Window.orderBy(F.desc("avg_articles"), F.asc("month"))
    ranked = season.withColumns({"lo": F.row_number().over(low), "hi": F.row_number().over(high)})
    return ranked.where((F.col("lo") == 1) | (F.col("hi") == 1)).select(
        F.explode(
            F.filter(
                F.array(
                    F.when(F.col("lo") == 1, F.struct(F.lit("lowest").alias("kind"), "month", "avg_articles")),
                    F.when(F.col("hi") == 1, F.struct(F.lit("highest").alias("kind"), "month", "avg_articles")),
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("r")
    ).select("r.kind", "r.month", "r.avg_articles")


# Plain-SQL statements of the results above (DuckDB dialect, input tables as views).

_WINDOW_MONTHS_SQL = """
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month
FROM range(2019, 2024) r(y), range(1, 13) s(m)
"""

COVERAGE_GAPS_SQL = f"""
WITH filled AS (
  SELECT w.year, w.month, CAST(coalesce(t.articles, 0) AS BIGINT) AS articles
  FROM ({_WINDOW_MONTHS_SQL}) w LEFT JOIN ({MONTHLY_TOTAL_SQL}) t USING (year, month)
), med AS (SELECT median(articles) AS m FROM filled WHERE articles > 0)
SELECT year, month, articles,
       CASE WHEN articles = 0 THEN 'missing' WHEN articles < m / 2 THEN 'sparse' ELSE 'ok' END AS status
FROM filled, med
"""

MONTHLY_YOY_CHANGE_SQL = f"""
WITH m AS ({MONTHLY_TOTAL_SQL})
SELECT a.year, a.month, a.articles, CAST(coalesce(b.articles, 0) AS BIGINT) AS prev_articles,
       a.articles - coalesce(b.articles, 0) AS change,
       CASE WHEN coalesce(b.articles, 0) <> 0
            THEN (a.articles - b.articles) / b.articles END AS pct_change
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month
"""

_RANGE_MONTHS_SQL = f"""
SELECT CAST(idx // 12 AS INTEGER) AS year, CAST(idx % 12 + 1 AS INTEGER) AS month, idx
FROM (SELECT min(year * 12 + month - 1) AS lo, max(year * 12 + month - 1) AS hi
      FROM ({MONTHLY_TOTAL_SQL})) b, range(b.lo, b.hi + 1) r(idx)
"""

MONTHLY_MOVING_AVERAGE_SQL = f"""
WITH filled AS (
  SELECT c.year, c.month, c.idx, CAST(coalesce(t.articles, 0) AS BIGINT) AS articles
  FROM ({_RANGE_MONTHS_SQL}) c LEFT JOIN ({MONTHLY_TOTAL_SQL}) t USING (year, month)
)
SELECT year, month, articles,
       avg(articles) OVER (ORDER BY idx ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg3
FROM filled
"""

TOPIC_MONTHLY_DENSE_SQL = f"""
SELECT c.year, c.month, t.topic, CAST(coalesce(m.articles, 0) AS BIGINT) AS articles
FROM ({_RANGE_MONTHS_SQL}) c
CROSS JOIN (SELECT unnest(['Россия', 'Мир', 'Экономика', 'Спорт', 'Бывший СССР']) AS topic) t
LEFT JOIN ({TOPIC_MONTHLY_SQL}) m ON m.year = c.year AND m.month = c.month AND m.topic = t.topic
"""

SEASONAL_EXTREMES_SQL = f"""
WITH s AS ({SEASONALITY_SQL})
SELECT * FROM (SELECT 'lowest' AS kind, month, avg_articles FROM s ORDER BY avg_articles, month LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'highest' AS kind, month, avg_articles FROM s ORDER BY avg_articles DESC, month LIMIT 1)
"""

"""Headline keywords: tokens, lemmas, stop words, frequencies and rankings.

A headline's keywords are its lower-cased Cyrillic words of four or more
letters, mapped to a lemma through a word-form dictionary (a word it does not
list is its own lemma), keeping lemmas of four or more letters that are not
stop words. Frequencies count occurrences.

Plan shape: words are first counted per grouping key and word, which Spark
aggregates map-side, so a very frequent word never becomes one hot task. Only
that distinct vocabulary meets the dictionary; the dictionary is broadcast when
its row count is proven small, and otherwise joined with a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsgrain.functions.text import title_tokens
from newsgrain.operators.clean import CLEAN_ROWS_SQL
from newsgrain.schemas import MIN_WORD_LENGTH, STOP_WORDS
from newsgrain.sources.tables import bounded_broadcast, shared_root

TOP_K = 20


def prepare_lexicon(lexicon: DataFrame) -> DataFrame:
    """The dictionary as word -> lemma, one lemma per word, ready to join.

    Should a word be listed twice, the smallest lemma wins, so a join can never
    multiply counts.
    """
    unique = lexicon.where(F.col("word").isNotNull() & F.col("lemma").isNotNull()).groupBy("word").agg(
        F.min("lemma").alias("lemma")
    )
    return bounded_broadcast(unique, bound_by=lexicon)


def prepare_stop_words(stop_words: DataFrame | None) -> DataFrame | None:
    """A user stop table as distinct, non-null words (exact spelling kept)."""
    if stop_words is None:
        return None
    words = stop_words.select("word").where(F.col("word").isNotNull()).distinct()
    return bounded_broadcast(words, bound_by=stop_words)


def keep_lemma(lemma: Column, min_length: int = MIN_WORD_LENGTH, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """A lemma counts when it is long enough and not on the built-in stop list."""
    words = sorted(w for w in stop_words if w is not None)
    return lemma.isNotNull() & (F.length(lemma) >= min_length) & ~lemma.isin(words)


def word_counts(clean: DataFrame, by: Sequence[str] = ("year",)) -> DataFrame:
    """Occurrences of each headline word per grouping key: (*by, word, n)."""
    words = clean.select(*by, F.explode(title_tokens("title")).alias("word"))
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def lemmatize(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add lemma (dictionary lemma, else the word) and listed (whether it is listed)."""
    lex = lexicon.select("word", F.col("lemma").alias("_lemma"), F.lit(True).alias("_listed"))
    joined = words.join(lex, "word", "left")
    return joined.withColumns(
        {
            "lemma": F.coalesce(F.col("_lemma"), F.col("word")),
            "listed": F.coalesce(F.col("_listed"), F.lit(False)),
        }
    ).drop("_lemma", "_listed")


def keyword_counts(
    clean: DataFrame,
    lexicon: DataFrame,
    by: Sequence[str] = ("year",),
    stop_words: DataFrame | None = None,
    min_length: int = MIN_WORD_LENGTH,
) -> DataFrame:
    """Kept lemma occurrences per grouping key: (*by, lemma, freq).

    `stop_words`, when given, is a table whose `word` column lists further
    lemmas to drop, matched exactly; nulls and repeats in it change nothing.
    """
    lemmas = lemmatize(word_counts(clean, by), prepare_lexicon(lexicon))
    kept = lemmas.where(keep_lemma(F.col("lemma"), min_length))
    extra = prepare_stop_words(stop_words)
    if extra is not None:
        kept = kept.join(extra, kept["lemma"] == extra["word"], "left_anti")
    return kept.groupBy(*by, "lemma").agg(F.sum("n").cast("bigint").alias("freq"))


def keywords_year(clean: DataFrame, lexicon: DataFrame, stop_words: DataFrame | None = None) -> DataFrame:
    """The keyword mart: (year, lemma, freq)."""
    return keyword_counts(clean, lexicon, ("year",), stop_words)


def stored_keywords(clean: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The keyword mart computed once and checkpointed to the shared folder.

    It has one row per (year, lemma), bounded by the vocabulary, not by the
    number of articles. Questions that join the mart with itself (trends,
    emerging lemmas, shares of the year) read the checkpoint instead of
    scanning the articles once per reference.
    """
    shared_root(clean.sparkSession)
    return keywords_year(clean, lexicon).checkpoint()


def row_lemmas(clean: DataFrame, lexicon: DataFrame, by: Sequence[str] = ("year",)) -> DataFrame:
    """Kept lemma occurrences tagged with the record they come from: (rid, *by, lemma).

    rid numbers the clean records as read (stable across task retries because
    it derives from the input split), so repeated records stay distinct.
    """
    rows = clean.select(*by, "title").withColumn("rid", F.monotonically_increasing_id())
    words = rows.select("rid", *by, F.explode(title_tokens("title")).alias("word"))
    lemmas = lemmatize(words, prepare_lexicon(lexicon))
    return lemmas.where(keep_lemma(F.col("lemma"))).select("rid", *by, "lemma")


def keyword_article_frequency(clean: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per (year, lemma): records whose headline yields it, and its occurrences."""
    per_row = row_lemmas(clean, lexicon).groupBy("rid", "year", "lemma").agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("year", "lemma").agg(
        F.count(F.lit(1)).alias("articles"), F.sum("n").cast("bigint").alias("freq")
    )


def rank_within(df: DataFrame, by: Sequence[str], k: int | None = TOP_K, score: str = "freq") -> DataFrame:
    """Number rows within each group by `score` descending, ties by lemma; keep rn <= k.

    With a literal k Spark applies a per-group limit before the window's
    exchange, so only k candidates per group and task are shuffled.
    """
    w = Window.partitionBy(*by).orderBy(F.desc(score), F.asc("lemma"))
    ranked = df.withColumn("rn", F.row_number().over(w))
    return ranked.where(F.col("rn") <= k) if k is not None else ranked


def top_keywords_per_year(keywords: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most frequent lemmas of each year, numbered from 1."""
    return rank_within(keywords, ["year"], k).select("year", "lemma", "freq", "rn")


def top_keywords_in_year(keywords: DataFrame, year: int = 2022, k: int = 10) -> DataFrame:
    """The k most frequent lemmas of one year, ties by lemma."""
    return (
        keywords.where(F.col("year") == year)
        .orderBy(F.desc("freq"), F.asc("lemma"))
        .limit(k)
        .select("lemma", "freq")
    )


def top_keywords_per_topic(keywords_topic: DataFrame, topics: Sequence[str], k: int = 10) -> DataFrame:
    """The k leading lemmas of each listed rubric in each year."""
    tracked = keywords_topic.where(F.col("topic").isin(list(topics)))
    return rank_within(tracked, ["year", "topic"], k).select("year", "topic", "lemma", "freq", "rn")


def emerging_keywords(keywords: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per year Y whose Y - 1 has keywords: the k most frequent lemmas absent in Y - 1."""
    previous = keywords.select((F.col("year") + 1).alias("year"), "lemma")
    years_with_previous = keywords.select((F.col("year") + 1).alias("year")).distinct()
    fresh = keywords.join(F.broadcast(years_with_previous), "year", "left_semi").join(
        previous, ["year", "lemma"], "left_anti"
    )
    return rank_within(fresh, ["year"], k).select("year", "lemma", "freq", "rn")


def keyword_share(keywords: DataFrame) -> DataFrame:
    """Each lemma's share of its year's kept occurrences.

    Year totals are a one-row-per-year aggregate joined back by broadcast,
    instead of a window that would gather a whole year into one task.
    """
    totals = keywords.groupBy("year").agg(F.sum("freq").alias("_total"))
    return keywords.join(F.broadcast(totals), "year").select(
        "year", "lemma", "freq", (F.col("freq") / F.col("_total")).cast("double").alias("share")
    )


def keyword_trends(keywords: DataFrame) -> DataFrame:
    """Each (year, lemma) against the same lemma in the calendar year before (absent = 0)."""
    prev = keywords.select((F.col("year") + 1).alias("year"), "lemma", F.col("freq").alias("prev_freq"))
    joined = keywords.join(prev, ["year", "lemma"], "left").withColumn(
        "prev_freq", F.coalesce(F.col("prev_freq"), F.lit(0)).cast("bigint")
    )
    return joined.select("year", "lemma", "freq", "prev_freq", (F.col("freq") - F.col("prev_freq")).alias("delta"))


def keyword_bursts(keywords_month: DataFrame, lookback: int = 3, ratio: float = 3.0,
                   min_freq: int = 5) -> DataFrame:
    """Months in which a lemma's frequency jumps far above its recent level.

    baseline is the mean frequency over the `lookback` calendar months before
    (absent months count as 0). A month is a burst when freq >= min_freq and
    freq >= ratio * (baseline + 1); the +1 keeps a lemma that was absent from
    needing only one occurrence. Each (year, month, lemma) row contributes to
    the baselines of the months after it through one explode and one
    aggregation, so no lemma's series is gathered in one task.
    Columns: year, month, lemma, freq, baseline.
    """
    idx = F.col("year") * 12 + F.col("month") - 1
    later = keywords_month.select(
        "lemma", F.explode(F.sequence(idx + 1, idx + lookback)).alias("target"), "freq"
    )
    baselines = later.groupBy("lemma", "target").agg((F.sum("freq") / lookback).alias("baseline"))
    current = keywords_month.where(F.col("freq") >= min_freq).withColumn("target", idx)
    joined = current.join(baselines, ["lemma", "target"], "left").withColumn(
        "baseline", F.coalesce(F.col("baseline"), F.lit(0.0))
    )
    return joined.where(F.col("freq") >= F.lit(ratio) * (F.col("baseline") + 1)).select(
        "year", "month", "lemma", "freq", "baseline"
    )


def title_vocabulary(clean: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Distinct headline words with lemma, whether listed, and occurrences."""
    counts = word_counts(clean, ()).withColumnRenamed("n", "occurrences")
    return lemmatize(counts, prepare_lexicon(lexicon)).select("word", "lemma", "listed", "occurrences")


def unknown_words(clean: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Headline words the dictionary lacks, with their occurrences per year."""
    counts = word_counts(clean, ("year",))
    known = prepare_lexicon(lexicon).select("word")
    return counts.join(known, "word", "left_anti").select("year", "word", F.col("n").alias("freq"))


# Plain-SQL statements of the results above (DuckDB dialect, input tables as views).

# The built-in stop list as a SQL IN-list body.
STOP_LIST_SQL = ", ".join(f"'{w}'" for w in sorted(STOP_WORDS))


def tokens_sql(clean_sql: str) -> str:
    """SQL for one row per headline word occurrence of the clean rows `clean_sql`."""
    return f"""
SELECT year, month, topic, unnest(regexp_extract_all(lower(title), '[а-яё]{{4,}}')) AS word
FROM ({clean_sql})
"""


def kept_lemmas_sql(clean_sql: str) -> str:
    """SQL for one row per kept lemma occurrence of the clean rows `clean_sql`."""
    return f"""
SELECT t.year, t.month, t.topic, t.word, coalesce(l.lemma, t.word) AS lemma
FROM ({tokens_sql(clean_sql)}) t LEFT JOIN lexicon l ON l.word = t.word
WHERE length(coalesce(l.lemma, t.word)) >= 4 AND coalesce(l.lemma, t.word) NOT IN ({STOP_LIST_SQL})
"""


_TOKENS_SQL = tokens_sql(CLEAN_ROWS_SQL)
_KEPT_SQL = kept_lemmas_sql(CLEAN_ROWS_SQL)

KEYWORDS_YEAR_SQL = f"SELECT year, lemma, count(*) AS freq FROM ({_KEPT_SQL}) GROUP BY year, lemma"

KEYWORDS_MONTH_SQL = f"SELECT year, month, lemma, count(*) AS freq FROM ({_KEPT_SQL}) GROUP BY year, month, lemma"

KEYWORDS_TOPIC_YEAR_SQL = f"SELECT year, topic, lemma, count(*) AS freq FROM ({_KEPT_SQL}) GROUP BY year, topic, lemma"

KEYWORDS_CUSTOM_STOPLIST_SQL = f"""
SELECT * FROM ({KEYWORDS_YEAR_SQL}) k
WHERE NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.word = k.lemma)
"""

TOP_KEYWORDS_PER_YEAR_SQL = f"""
SELECT * FROM (
  SELECT year, lemma, freq,
         CAST(row_number() OVER (PARTITION BY year ORDER BY freq DESC, lemma) AS INTEGER) AS rn
  FROM ({KEYWORDS_YEAR_SQL})
) WHERE rn <= 20
"""

TOP_KEYWORDS_IN_YEAR_SQL = f"""
SELECT lemma, freq FROM ({KEYWORDS_YEAR_SQL}) WHERE year = 2022 ORDER BY freq DESC, lemma LIMIT 10
"""

TOP_KEYWORDS_PER_TOPIC_SQL = f"""
SELECT * FROM (
  SELECT year, topic, lemma, freq,
         CAST(row_number() OVER (PARTITION BY year, topic ORDER BY freq DESC, lemma) AS INTEGER) AS rn
  FROM ({KEYWORDS_TOPIC_YEAR_SQL})
  WHERE topic IN ('Россия', 'Мир', 'Экономика', 'Спорт', 'Бывший СССР')
) WHERE rn <= 10
"""

EMERGING_KEYWORDS_SQL = f"""
WITH k AS ({KEYWORDS_YEAR_SQL})
SELECT * FROM (
  SELECT year, lemma, freq,
         CAST(row_number() OVER (PARTITION BY year ORDER BY freq DESC, lemma) AS INTEGER) AS rn
  FROM k a
  WHERE EXISTS (SELECT 1 FROM k b WHERE b.year = a.year - 1)
    AND NOT EXISTS (SELECT 1 FROM k b WHERE b.year = a.year - 1 AND b.lemma = a.lemma)
) WHERE rn <= 20
"""

KEYWORD_SHARE_SQL = f"""
SELECT year, lemma, freq, freq / sum(freq) OVER (PARTITION BY year) AS share
FROM ({KEYWORDS_YEAR_SQL})
"""

KEYWORD_TRENDS_SQL = f"""
WITH k AS ({KEYWORDS_YEAR_SQL})
SELECT a.year, a.lemma, a.freq, coalesce(b.freq, 0) AS prev_freq, a.freq - coalesce(b.freq, 0) AS delta
FROM k a LEFT JOIN k b ON b.year = a.year - 1 AND b.lemma = a.lemma
"""

KEYWORD_ARTICLE_FREQUENCY_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS rid FROM ({CLEAN_ROWS_SQL})),
occ AS (
  SELECT t.rid, t.year, coalesce(l.lemma, t.word) AS lemma
  FROM (SELECT rid, year, unnest(regexp_extract_all(lower(title), '[а-яё]{{4,}}')) AS word FROM numbered) t
  LEFT JOIN lexicon l ON l.word = t.word
  WHERE length(coalesce(l.lemma, t.word)) >= 4 AND coalesce(l.lemma, t.word) NOT IN ({STOP_LIST_SQL})
)
SELECT year, lemma, count(DISTINCT rid) AS articles, count(*) AS freq FROM occ GROUP BY year, lemma
"""

KEYWORD_BURSTS_MONTH_SQL = f"""
WITH k AS ({KEYWORDS_MONTH_SQL}),
b AS (
  SELECT cur.year, cur.month, cur.lemma, cur.freq,
         coalesce(sum(prev.freq), 0) / 3.0 AS baseline
  FROM k cur LEFT JOIN k prev
    ON prev.lemma = cur.lemma
   AND (cur.year * 12 + cur.month) - (prev.year * 12 + prev.month) BETWEEN 1 AND 3
  WHERE cur.freq >= 5
  GROUP BY cur.year, cur.month, cur.lemma, cur.freq
)
SELECT * FROM b WHERE freq >= 3.0 * (baseline + 1)
"""

TITLE_VOCABULARY_LEMMAS_SQL = f"""
SELECT t.word, coalesce(l.lemma, t.word) AS lemma, l.word IS NOT NULL AS listed, t.occurrences
FROM (SELECT word, count(*) AS occurrences FROM ({_TOKENS_SQL}) GROUP BY word) t
LEFT JOIN lexicon l ON l.word = t.word
"""

UNKNOWN_WORDS_SQL = f"""
SELECT year, word, count(*) AS freq FROM ({_TOKENS_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM lexicon l WHERE l.word = t.word)
GROUP BY year, word
"""

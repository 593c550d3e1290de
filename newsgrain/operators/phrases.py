"""Fixed phrases of headlines: lemmas that follow each other far more often than by chance.

Phrases grow by one lemma at a time. A phrase can only be frequent where the two shorter
ones that overlap in it are, so each level looks only at the places where both were, and
the search ends by itself when no place is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgrain.operators.clean import clean_rows_sql
from newsgrain.operators.keywords import STOP_LIST_SQL, keep_lemma, lemmatize, prepare_lexicon
from newsgrain.functions.text import title_tokens
from newsgrain.sources.tables import new_run_folder


def headline_lemmas(clean: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(year, url, lemmas): the kept lemmas of each different headline of a url, in order."""
    titles = clean.select("year", "url", "title").distinct().withColumn("rid", F.monotonically_increasing_id())
    words = titles.select("rid", "year", "url", F.posexplode(title_tokens("title")).alias("at", "word"))
    kept = lemmatize(words, prepare_lexicon(lexicon)).where(keep_lemma(F.col("lemma")))
    ordered = kept.groupBy("rid", "year", "url").agg(F.array_sort(F.collect_list(F.struct("at", "lemma"))).alias("found"))
    return ordered.select("year", "url", F.col("found.lemma").alias("lemmas"))


def headline_phrases(clean: DataFrame, lexicon: DataFrame, least: int = 3) -> DataFrame:
    """(year, phrase, articles, score): phrases of two lemmas or more, of any length.

    A phrase is a run of kept lemmas within a headline. articles counts the different
    urls of the year that have it, at least `least`. score tells by how many standard
    deviations that exceeds what its parts would give by chance, at the cut where it
    exceeds it least.
    """
    spark = clean.sparkSession
    folder = new_run_folder(spark, "phrases")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = stored(headline_lemmas(clean, lexicon).withColumn("row", F.monotonically_increasing_id()), "lemmas")
    places = rows.select("row", "year", "url", F.posexplode("lemmas").alias("at", "lemma")).select(
        "row", "year", "url", "at", F.array("lemma").alias("phrase")
    )
    counts, length = None, 1
    while True:
        found = places.groupBy("year", "phrase").agg(F.count_distinct("url").alias("articles")).where(F.col("articles") >= least)
        found = stored(found, f"phrases-{length}")
        if found.isEmpty():
            break
        counts = found if counts is None else counts.unionByName(found)
        # A longer phrase begins where a frequent one is followed by another, one lemma on.
        places = stored(places.join(found, ["year", "phrase"], "left_semi"), f"places-{length}")
        following = places.select("row", (F.col("at") - 1).alias("at"), F.element_at("phrase", -1).alias("next"))
        places = places.join(following, ["row", "at"]).select(
            "row", "year", "url", "at", F.concat("phrase", F.array("next")).alias("phrase")
        )
        length += 1
    if counts is None:
        return spark.createDataFrame([], "year int, phrase array<string>, articles long, score double")
    urls = F.broadcast(clean.groupBy("year").agg(F.count_distinct("url").alias("urls")))
    cuts = counts.where(F.size("phrase") > 1).select("*", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("cut"))
    parts = cuts.select("*", F.slice("phrase", F.lit(1), F.col("cut")).alias("first"),
                        F.slice("phrase", F.col("cut") + 1, F.size("phrase")).alias("rest"))
    first = counts.select("year", F.col("phrase").alias("first"), F.col("articles").alias("a"))
    rest = counts.select("year", F.col("phrase").alias("rest"), F.col("articles").alias("b"))
    chance = F.col("a") * F.col("b") / F.col("urls")
    scored = parts.join(first, ["year", "first"]).join(rest, ["year", "rest"]).join(urls, "year")
    return scored.groupBy("year", "phrase", "articles").agg(
        F.min((F.col("articles") - chance) / F.sqrt("articles")).alias("score")
    )


# Plain-SQL statement of the same phrases, by counting every run of lemmas (DuckDB dialect).
HEADLINE_PHRASES_SQL = f"""
WITH c AS MATERIALIZED (SELECT DISTINCT year, url, title FROM ({clean_rows_sql("articles_themed")})),
w AS (SELECT year, url, title, unnest(regexp_extract_all(lower(title), '[а-яё]{{4,}}')) AS word,
             generate_subscripts(regexp_extract_all(lower(title), '[а-яё]{{4,}}'), 1) AS pos FROM c),
s AS (
  SELECT year, url, list(coalesce(l.lemma, w.word) ORDER BY pos) AS lemmas FROM w LEFT JOIN lexicon l ON l.word = w.word
  WHERE length(coalesce(l.lemma, w.word)) >= 4 AND coalesce(l.lemma, w.word) NOT IN ({STOP_LIST_SQL})
  GROUP BY year, url, title
),
i AS (SELECT year, url, lemmas, unnest(range(1, len(lemmas) + 1)) AS i FROM s),
p AS (SELECT year, url, lemmas[i:j] AS phrase FROM (SELECT *, unnest(range(i, len(lemmas) + 1)) AS j FROM i)),
f AS MATERIALIZED (SELECT year, phrase, count(DISTINCT url) AS n FROM p GROUP BY year, phrase HAVING count(DISTINCT url) >= 3),
u AS (SELECT year, count(DISTINCT url) AS urls FROM c GROUP BY year),
k AS (SELECT year, phrase, n, unnest(range(1, len(phrase))) AS cut FROM f WHERE len(phrase) > 1)
SELECT k.year, k.phrase, k.n AS articles, min((k.n - a.n * b.n / urls) / sqrt(k.n)) AS score
FROM k JOIN u ON u.year = k.year
JOIN f a ON a.year = k.year AND a.phrase = k.phrase[1:cut]
JOIN f b ON b.year = k.year AND b.phrase = k.phrase[cut + 1:]
GROUP BY k.year, k.phrase, k.n
"""

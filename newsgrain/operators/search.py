"""Word search over the archive: a stored index of lemmas, and ranked answers from it.

The index has a row for every lemma of every article, in order of lemmas, so a search
reads only the row groups of its own lemmas and never the articles. A common lemma's
rows are spread over many files. Scores follow the usual ranking by word frequency:
rare lemmas count more, repetitions count less and less, and long articles are held to
a higher standard (BM25 with k1 = 1.2 and b = 0.75).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsgrain.functions.text import title_tokens
from newsgrain.operators.clean import DISTINCT_ARTICLES_SQL
from newsgrain.operators.keywords import STOP_LIST_SQL, keep_lemma, lemmatize, prepare_lexicon
from newsgrain.sources.tables import write_table

# Documents whose words one task counts, on average, so that its memory does not follow the archive's size.
PART_DOCUMENTS = 10_000


def build_index(articles: DataFrame, lexicon: DataFrame, folder: str) -> None:
    """Index titles and bodies (url, title, text); replaces an earlier index in `folder`.

    Stored tables: documents (doc, url, title, words), postings (lemma, doc, f, terms),
    lemmas (lemma, n: articles with it) and totals (one row: documents, mean_terms).
    Every row of `articles` is a document, also one without any kept lemma.
    """
    spark = articles.sparkSession
    words = F.concat(title_tokens("title"), title_tokens("text")).alias("words")
    numbered = articles.select("url", "title", words).withColumn("doc", F.monotonically_increasing_id())
    write_table(numbered, f"{folder}/documents")

    # One exchange by document serves both counts below.
    stored = spark.read.parquet(f"{folder}/documents")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-stored.count() // PART_DOCUMENTS))
    spread = stored.select("doc", "words").repartition(parts, "doc")
    counts = spread.select("doc", F.explode("words").alias("word")).groupBy("doc", "word").agg(F.count(F.lit(1)).alias("n"))
    lemmas = lemmatize(counts, prepare_lexicon(lexicon)).where(keep_lemma(F.col("lemma")))
    per_lemma = lemmas.groupBy("doc", "lemma").agg(F.sum("n").alias("f"))
    per_document = per_lemma.groupBy("doc").agg(
        F.sum("f").alias("terms"), F.collect_list(F.struct("lemma", "f")).alias("found")
    )
    postings = per_document.select("doc", "terms", F.explode("found").alias("hit")).select("hit.lemma", "doc", "hit.f", "terms")
    write_table(postings.repartitionByRange(parts, "lemma", "doc").sortWithinPartitions("lemma", "doc"), f"{folder}/postings")

    stored = spark.read.parquet(f"{folder}/postings")
    write_table(stored.groupBy("lemma").agg(F.count(F.lit(1)).alias("n")), f"{folder}/lemmas")
    documents = spark.read.parquet(f"{folder}/documents").agg(F.count(F.lit(1)).alias("documents"))
    terms = stored.agg(F.coalesce(F.sum("f"), F.lit(0)).alias("terms"))
    write_table(
        documents.join(terms).select("documents", (F.col("terms") / F.greatest("documents", F.lit(1))).alias("mean_terms")),
        f"{folder}/totals",
    )


def search(spark: SparkSession, folder: str, queries: Sequence[str], lexicon: DataFrame, k: int = 10) -> DataFrame:
    """(query, rn, url, title, score): the k best articles for each query, from the index alone.

    A query is turned into its set of kept lemmas like a headline, so case, order and
    repetition of its words don't matter; one without kept lemmas finds nothing. Scores
    are compared to nine decimals; ties go by url, then title.
    """
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    words = asked.select("query", F.explode(title_tokens("query")).alias("word"))
    wanted = lemmatize(words, prepare_lexicon(lexicon)).where(keep_lemma(F.col("lemma"))).select("query", "lemma").distinct()
    pairs = [tuple(row) for row in wanted.collect()]
    named = sorted({lemma for _, lemma in pairs})
    asked = F.broadcast(spark.createDataFrame(pairs, "query string, lemma string"))

    known = F.broadcast(spark.read.parquet(f"{folder}/lemmas").where(F.col("lemma").isin(named)))
    total = spark.read.parquet(f"{folder}/totals").first()
    rarity = F.log(1 + (total["documents"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weight = 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("terms") / F.lit(total["mean_terms"]))
    hits = spark.read.parquet(f"{folder}/postings").where(F.col("lemma").isin(named)).join(known, "lemma").join(asked, "lemma")
    scored = hits.groupBy("query", "doc").agg(F.sum(rarity * weight).alias("score")).withColumn("rounded", F.round("score", 9))

    best = Window.partitionBy("query").orderBy(F.desc("rounded"))
    leading = scored.withColumn("place", F.rank().over(best)).where(F.col("place") <= k)
    titled = leading.join(spark.read.parquet(f"{folder}/documents").select("doc", "url", "title"), "doc")
    final = Window.partitionBy("query").orderBy(F.desc("rounded"), "url", "title")
    return titled.withColumn("rn", F.row_number().over(final)).where(F.col("rn") <= k).select(
        "query", "rn", "url", "title", "score"
    )


def search_sql(queries: Sequence[str], k: int = 10) -> str:
    """The same answers in plain SQL (DuckDB dialect, input tables as views), without an index."""
    values = ", ".join(f"('{q}')" for q in queries)
    kept = f"length(coalesce(l.lemma, t.word)) >= 4 AND coalesce(l.lemma, t.word) NOT IN ({STOP_LIST_SQL})"
    return f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, * FROM ({DISTINCT_ARTICLES_SQL})),
words AS (
  SELECT doc, unnest(regexp_extract_all(lower(title || ' ' || coalesce(text, '')), '[а-яё]{{4,}}')) AS word FROM docs
),
occ AS (
  SELECT t.doc, coalesce(l.lemma, t.word) AS lemma FROM words t LEFT JOIN lexicon l ON l.word = t.word WHERE {kept}
),
postings AS (SELECT doc, lemma, count(*) AS f, sum(count(*)) OVER (PARTITION BY doc) AS d FROM occ GROUP BY doc, lemma),
asked AS (
  SELECT DISTINCT t.query, coalesce(l.lemma, t.word) AS lemma
  FROM (SELECT query, unnest(regexp_extract_all(lower(query), '[а-яё]{{4,}}')) AS word FROM (VALUES {values}) v(query)) t
  LEFT JOIN lexicon l ON l.word = t.word WHERE {kept}
),
known AS (SELECT lemma, count(*) AS n FROM postings GROUP BY lemma),
totals AS (SELECT (SELECT count(*) FROM docs) AS n_docs, (SELECT count(*) FROM occ) / (SELECT count(*) FROM docs) AS mean),
scored AS (
  SELECT query, doc, sum(ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * d / mean)) AS score
  FROM postings JOIN known USING (lemma) JOIN asked USING (lemma), totals GROUP BY query, doc
)
SELECT query, CAST(rn AS INTEGER) AS rn, url, title, score FROM (
  SELECT query, url, title, score,
         row_number() OVER (PARTITION BY query ORDER BY round(score, 9) DESC, url, title) AS rn
  FROM scored JOIN docs USING (doc)
) WHERE rn <= {k}
"""

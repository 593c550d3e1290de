"""Alerts on given subjects from the stream of crawl deliveries.

A watch is a name and the lemmas that an article must all mention, in its title or text.
The few word forms of those lemmas are looked up once, when the watch starts. After that
a delivery is judged by itself, without a join or shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsgrain.functions.text import title_tokens
from newsgrain.operators.clean import clean_rows_sql
from newsgrain.operators.feed import clean_feed
from newsgrain.operators.keywords import STOP_LIST_SQL, keep_lemma
from newsgrain.streaming.feed_stream import feed_stream, start_query

Watches = Mapping[str, Sequence[str]]

SUBJECTS: Watches = {
    "market": ("рынок", "цена"),
    "elections": ("выборы", "власть"),
    "city": ("город", "погода"),
    "sport": ("матч",),
}

ALERT_SCHEMA = "watch string, url string, seq long, fetched_at timestamp_ntz, title string"


def word_forms(lexicon: DataFrame, watches: Watches) -> dict[str, list[str]]:
    """The words that stand for each watched lemma; a word the dictionary lacks is its own lemma."""
    spark = lexicon.sparkSession
    wanted = spark.createDataFrame([(lemma,) for lemma in sorted({x for w in watches.values() for x in w})], "lemma string")
    listed = lexicon.groupBy("word").agg(F.min("lemma").alias("lemma"))
    unlisted = wanted.join(listed.select(F.col("word").alias("lemma")), "lemma", "left_anti").withColumn("word", F.col("lemma"))
    forms = listed.join(F.broadcast(wanted), "lemma").unionByName(unlisted).where(keep_lemma(F.col("lemma")))
    found: dict[str, list[str]] = {}
    for row in forms.orderBy("lemma", "word").collect():
        found.setdefault(row["lemma"], []).append(row["word"])
    return found


def matching_watches(watches: Watches, forms: Mapping[str, Sequence[str]]) -> Column:
    """The names of the watches that an article (title, text) matches. A null text has no words."""
    words = F.concat(title_tokens("title"), title_tokens("text"))

    def mentions(lemma: str) -> Column:
        return F.arrays_overlap(words, F.array(*map(F.lit, forms[lemma]))) if lemma in forms else F.lit(False)

    names = []
    for name, lemmas in watches.items():
        matches = F.lit(bool(lemmas))
        for lemma in lemmas:
            matches = matches & mentions(lemma)
        names.append(F.when(matches, F.lit(name)))
    return F.array_compact(F.array(*names))


def first_alerts(deliveries: DataFrame, watches: Watches, forms: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per watch and url: the first delivery by seq that passes cleaning and matches."""
    found = clean_feed(deliveries).select(
        "url", "seq", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "title",
        F.explode(matching_watches(watches, forms)).alias("watch"),
    )
    first = found.groupBy("watch", "url").agg(F.min_by(F.struct("seq", "fetched_at", "title"), "seq").alias("first"))
    return first.select("watch", "url", "first.*")


def start_media_watch(spark: SparkSession, source: str, lexicon: DataFrame, out: str, checkpoint: str,
                      watches: Watches = SUBJECTS, max_files_per_trigger: int | None = None,
                      available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Append an alert to `out` the first time a url matches a watch, and never again.

    Deliveries arrive in order of seq. Each batch writes its own folder and looks only at
    alerts of earlier batches, so a batch that runs again after a stop writes the same
    alerts in the same place.
    """
    forms = word_forms(lexicon, watches)
    spark.createDataFrame([], ALERT_SCHEMA).write.mode("ignore").parquet(f"{out}/batch=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        raised = batch.sparkSession.read.schema(f"{ALERT_SCHEMA}, batch long").parquet(out).where(F.col("batch") < batch_id)
        fresh = first_alerts(batch, watches, forms).join(raised.select("watch", "url"), ["watch", "url"], "left_anti")
        fresh.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    stream = feed_stream(spark, source, max_files_per_trigger)
    return start_query(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now, spark, state_partitions)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(f"{ALERT_SCHEMA}, batch long").parquet(out).drop("batch")


# Plain-SQL statement of the alerts for SUBJECTS (DuckDB dialect, input tables as views).
MEDIA_WATCH_SQL = f"""
WITH d AS (SELECT DISTINCT seq, fetched_at, url, title, text FROM ({clean_rows_sql("article_feed", "seq, fetched_at, ")})),
w AS (
  SELECT DISTINCT t.seq, coalesce(l.lemma, t.word) AS lemma
  FROM (SELECT seq, unnest(regexp_extract_all(lower(title || ' ' || coalesce(text, '')), '[а-яё]{{4,}}')) AS word FROM d) t
  LEFT JOIN lexicon l ON l.word = t.word
  WHERE length(coalesce(l.lemma, t.word)) >= 4 AND coalesce(l.lemma, t.word) NOT IN ({STOP_LIST_SQL})
),
s(watch, lemma) AS (VALUES {", ".join(f"('{name}', '{lemma}')" for name, lemmas in SUBJECTS.items() for lemma in lemmas)}),
m AS (
  SELECT watch, seq FROM w JOIN s USING (lemma) GROUP BY watch, seq
  HAVING count(*) = (SELECT count(*) FROM s x WHERE x.watch = s.watch)
)
SELECT watch, url, seq, fetched_at, title FROM m JOIN d USING (seq)
QUALIFY row_number() OVER (PARTITION BY watch, url ORDER BY seq) = 1
"""

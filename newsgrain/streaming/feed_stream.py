"""Structured Streaming over the crawl feed: cleaning, and marts that follow corrections.

Inputs are folders of Parquet deliveries read as a file stream. Progress,
source offsets and operator state live in a checkpoint folder, so a stopped
query restarted on the same checkpoint resumes exactly where it stopped.
Sinks are written per micro-batch in a way that a replayed batch rewrites the
same output, which together with the checkpoint gives exactly-once results.

The marts count each url once, by its current version (the passing delivery
with the largest seq). A keyed state per url remembers that version; when a
later delivery supersedes it, the state emits a retraction of the old version
and an insertion of the new one, and plain streaming aggregations sum those
signed rows. A month, rubric or keyword therefore loses an article when a
correction moves it elsewhere, however late the correction arrives.

Per-url state grows with the number of distinct urls; on a cluster use the
RocksDB state store (spark.sql.streaming.stateStore.providerClass) so state
lives on local disk with checkpointed snapshots rather than in executor heap.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from newsgrain.functions.text import title_tokens
from newsgrain.operators import feed as feeds
from newsgrain.operators.keywords import keep_lemma, prepare_lexicon
from newsgrain.schemas import FEED_SCHEMA, TRACKED_TOPICS
from newsgrain.session import ship_package



def check_feed_schema(spark: SparkSession, source: str) -> None:
    """Fail before starting unless the files at `source` carry the feed's columns and types."""
    found = {f.name: f.dataType for f in spark.read.option("recursiveFileLookup", True).parquet(source).schema}
    wanted = {f.name: f.dataType for f in FEED_SCHEMA}
    if found != wanted:
        raise ValueError(f"feed files at {source} have schema {found}; expected {wanted}")


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The deliveries at `source` as a stream, schema checked first."""
    check_feed_schema(spark, source)
    reader = spark.readStream.schema(FEED_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_query(writer, checkpoint: str, available_now: bool, spark: SparkSession | None = None,
                state_partitions: int | None = None) -> StreamingQuery:
    """Start a query on `checkpoint`.

    state_partitions sets how many partitions the query's shuffles and state
    store use; Spark records it in a new checkpoint and keeps it on restart, so
    size it for the expected state when a query is first started (default: the
    session's spark.sql.shuffle.partitions). The query copies the session's
    settings when it starts, so the setting is restored right after.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if spark is None or not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


# ---------------------------------------------------------------- cleaning


def start_clean_feed(spark: SparkSession, source: str, clean_out: str, quarantine_out: str,
                     checkpoint: str, max_files_per_trigger: int | None = None,
                     available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Clean deliveries as they arrive: passing ones to `clean_out`, failing ones to `quarantine_out`.

    A seq delivered twice is kept once, however late either delivery lands. The
    state holds every seq seen, so keep it in the RocksDB state store on a
    cluster. Each micro-batch writes its rows into its own batch partition
    with dynamic partition overwrite, so a replayed batch replaces exactly what
    it wrote before.
    """
    stream = feed_stream(spark, source, max_files_per_trigger).dropDuplicates(["seq"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        tagged = feeds.clean_feed(batch).withColumn("batch", F.lit(batch_id))
        rejected = feeds.feed_rejections(batch).withColumn("batch", F.lit(batch_id))
        for df, path in ((tagged, clean_out), (rejected, quarantine_out)):
            df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)
        batch.unpersist()

    return start_query(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now, spark, state_partitions)


def read_clean_feed(spark: SparkSession, clean_out: str) -> DataFrame:
    """The streamed clean deliveries, one row per seq."""
    return spark.read.parquet(clean_out).select(*feeds.CLEAN_FEED_COLUMNS)


# ---------------------------------------------------------------- current versions


def _version_changes(clean: DataFrame, attrs: Sequence[StructField]) -> DataFrame:
    """Signed changes of each url's current version: -1 for the superseded, +1 for the new.

    `attrs` are the columns of a version the downstream aggregation needs.
    """
    ship_package(clean.sparkSession)
    names = [f.name for f in attrs]
    state_schema = StructType([StructField("seq", LongType())] + list(attrs))
    out_schema = StructType(list(attrs) + [StructField("sign", IntegerType())])

    def step(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        best = None
        for pdf in chunks:
            top = pdf.loc[pdf["seq"].idxmax()]
            if best is None or top["seq"] > best["seq"]:
                best = top
        rows = []
        if state.exists:
            old = state.get
            if best["seq"] <= old[0]:
                return
            rows.append(list(old[1:]) + [-1])
        new = [best[n] for n in names]
        rows.append(new + [1])
        state.update(tuple([int(best["seq"])] + [_plain(v) for v in new]))
        yield pd.DataFrame(rows, columns=names + ["sign"])

    return clean.select("url", "seq", *names).groupBy("url").applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def _plain(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


_YEAR = StructField("year", IntegerType())
_MONTH = StructField("month", IntegerType())
_TOPIC = StructField("topic", StringType())
_TITLE = StructField("title", StringType())


def _clean_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    return feeds.clean_feed(feed_stream(spark, source, max_files_per_trigger))


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_monthly_total(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Keep (year, month, articles) current: distinct urls by the month of their current version."""
    changes = _version_changes(_clean_stream(spark, source, max_files_per_trigger), [_YEAR, _MONTH])
    counts = changes.groupBy("year", "month").agg(F.sum("sign").cast("bigint").alias("articles"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(out))
    return start_query(writer, checkpoint, available_now, spark, state_partitions)


def start_topic_monthly(spark: SparkSession, source: str, out: str, checkpoint: str,
                        topics: Sequence[str] = TRACKED_TOPICS, max_files_per_trigger: int | None = None,
                        available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Keep tracked-rubric monthly counts current; a topic correction moves the url."""
    changes = _version_changes(_clean_stream(spark, source, max_files_per_trigger), [_YEAR, _MONTH, _TOPIC])
    counts = (
        changes.where(F.col("topic").isin(list(topics)))
        .groupBy("year", "month", "topic")
        .agg(F.sum("sign").cast("bigint").alias("articles"))
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(out))
    return start_query(writer, checkpoint, available_now, spark, state_partitions)


def start_keywords_year(spark: SparkSession, source: str, lexicon: DataFrame, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Keep yearly keyword frequencies over each url's latest headline current.

    A superseded headline's words are retracted. Words meet the dictionary in
    a stream-static join (the dictionary is broadcast when provably small).
    """
    changes = _version_changes(_clean_stream(spark, source, max_files_per_trigger), [_YEAR, _TITLE])
    words = changes.select("year", "sign", F.explode(title_tokens("title")).alias("word"))
    lex = prepare_lexicon(lexicon)
    lemmas = words.join(lex.withColumnRenamed("lemma", "_lemma"), "word", "left").withColumn(
        "lemma", F.coalesce(F.col("_lemma"), F.col("word"))
    )
    counts = (
        lemmas.where(keep_lemma(F.col("lemma")))
        .groupBy("year", "lemma")
        .agg(F.sum("sign").cast("bigint").alias("freq"))
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(out))
    return start_query(writer, checkpoint, available_now, spark, state_partitions)


def read_counts(spark: SparkSession, out: str, columns: Sequence[str], measure: str) -> DataFrame:
    """A streamed mart as it stands: groups whose count fell to zero are left out."""
    return spark.read.parquet(out).select(*columns).where(F.col(measure) > 0)


"""Quality rules: plain text statistics and a likeness to trusted text.

Likeness is a log-likelihood ratio. Single words and word pairs are hashed into a fixed
number of buckets; one multinomial counts them over trusted documents, one over all.
A document's score is the mean log ratio of its own buckets, so length does not matter,
and every document is judged by the same threshold. Plain DataFrame functions throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgrain.sources.tables import bounded_broadcast, load, shared_root

BUCKETS = 1 << 16
# Mean log ratio below which a document is unlike trusted text.
THRESHOLD = -0.2
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

_SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """Runs without white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SPACE), "")


def joined_codes(codes: str, distance: int) -> Column:
    """Each code with the one `distance` places on (none past the end) as one code."""
    following = F.slice(codes, F.lit(distance + 1), F.greatest(F.size(codes), F.lit(1)))
    return F.zip_with(codes, following, lambda one, two: F.xxhash64(one, two))


def with_codes(documents: DataFrame) -> DataFrame:
    """The rows with `codes`, each word's hash, and `pairs`, that of every two neighbouring words."""
    named = documents.withColumn("words", words_of(F.col("text")))
    return named.withColumn("codes", F.transform("words", lambda w: F.xxhash64(w))).withColumn("pairs", joined_codes("codes", 1))


def grams() -> Column:
    """Codes of all single words and pairs."""
    return F.concat("codes", "pairs")


def bucket(gram: str, buckets: int) -> Column:
    """A gram's place among a fixed number."""
    return F.pmod(gram, F.lit(buckets)).cast("int").alias("bucket")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(F.translate(line, "\t\x0b\x0c\r", "    "))) > 0)
    return F.when(F.contains(text, F.lit("\n")), F.size(lines) - F.size(F.array_distinct(lines))).otherwise(0)


def repeated_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more, given each window's hash.

    Most texts repeat no window and need no more than the first comparison. In the
    others equal windows are brought together by sorting, and the places of repeated
    ones, in order, each add the words that the one before has not covered.
    """
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(sorted_windows: Column) -> Column:
        marked = F.transform(
            sorted_windows,
            lambda x, k: F.when(
                F.coalesce(F.get(sorted_windows, k - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(sorted_windows, k + 1)["h"] == x["h"], F.lit(False)), x["i"]
            ),
        )
        return F.array_sort(F.array_compact(marked))

    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    covered = F.aggregate(
        # One-element array: binds the sorted windows once for all uses.
        F.flatten(F.transform(F.array(ordered), repeated)),
        start,
        lambda s, i: F.struct((i + WINDOW).alias("end"), (s["total"] + i + WINDOW - F.greatest(s["end"], i)).alias("total")),
        lambda s: s["total"],
    )
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered).otherwise(0)


def text_statistics(documents: DataFrame) -> DataFrame:
    """(doc_id, version, codes, pairs, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    text = F.coalesce("text", F.lit(""))
    # Pairs two apart make four words, and those four apart make a window of eight.
    windows = F.slice("eights", F.lit(1), F.greatest(F.size("eights") - WINDOW + 1, F.lit(0)))
    counts = (
        with_codes(documents.select("doc_id", text.alias("text")))
        .withColumn("fours", joined_codes("pairs", 2)).withColumn("eights", joined_codes("fours", 4))
        .select(
            "doc_id",
            F.xxhash64("text").alias("version"),
            "codes",
            "pairs",
            F.size("codes").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
            duplicate_lines(F.col("text")).cast("long").alias("n_dup_lines"),
            windows.alias("windows"),
        )
    )
    return counts.withColumn("n_repeat_words", repeated_words(F.col("windows")).cast("long")).drop("windows")


def trust_ratios(documents: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, ratio): log of each bucket's share in trusted text over its share in all text.

    At most `buckets` rows, whatever the corpus. Each count is raised by one, so a
    bucket unseen in trusted text has a finite ratio.
    """
    marked = documents.select("doc_id", "text").join(
        bounded_broadcast(trusted.select("doc_id").distinct().withColumn("trusted", F.lit(1))), "doc_id", "left"
    )
    shared_root(documents.sparkSession)
    counts = (
        with_codes(marked).select("trusted", F.explode(grams()).alias("gram"))
        .groupBy(bucket("gram", buckets)).agg(F.count("trusted").alias("own"), F.count(F.lit(1)).alias("all"))
        .checkpoint()
    )
    totals = counts.agg(F.coalesce(F.sum("own"), F.lit(0)).alias("own_total"), F.coalesce(F.sum("all"), F.lit(0)).alias("all_total"))
    own, every = (F.col("own") + 1) / (F.col("own_total") + buckets), (F.col("all") + 1) / (F.col("all_total") + buckets)
    return counts.join(F.broadcast(totals)).select("bucket", F.log(own / every).alias("ratio"))


def judged(documents: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD, buckets: int = BUCKETS) -> DataFrame:
    """Statistics, score and verdict of every document.

    documents: (doc_id, text); trusted: (doc_id) of trusted ones; other columns are
    ignored. base_failed marks texts under 20 words or with over 30 of 100 words in
    repeated eight-word windows. kept is false for those, else whether the mean log
    ratio reaches `threshold`. A null or empty text has no words and fails. Every row is
    returned, repeats included. Without trusted documents the ratios
    only follow how common a bucket is.
    """
    statistics = text_statistics(documents)
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ratios = trust_ratios(documents, trusted, buckets)
    scored = (
        statistics.select("doc_id", "version", *measures, F.explode_outer(grams()).alias("gram"))
        .withColumn("bucket", bucket("gram", buckets))
        .join(F.broadcast(ratios), "bucket", "left")
        .groupBy("doc_id", "version")
        .agg(*(F.first(m).alias(m) for m in measures), F.avg("ratio").alias("score"), F.count(F.lit(1)).alias("grams"))
        # Equal rows were judged as one; give each its own row again.
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.expr("int(grams / greatest(1, 2 * n_words))"))))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return scored.select(
        "doc_id", *measures, failed.alias("base_failed"), (~failed & (F.col("score") >= threshold)).alias("kept"), "score"
    )


def document_quality_rules(spark, data_dir: str) -> DataFrame:
    """Every document judged by its statistics and its likeness to documents labelled good."""
    good = load(spark, data_dir, "labels").where("quality = 1")
    return judged(load(spark, data_dir, "documents"), good)

"""Bounded-memory estimates: distinct counts and frequent items per group.

These answer the same questions as the exact marts with a fixed-size sketch
per group instead of the full distinct set or frequency table. Sketches are
built per task and merged in the final aggregation, so the shuffle carries one
sketch per group and task, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgrain.operators.keywords import row_lemmas

# Relative standard deviation of the HyperLogLog++ distinct counts (about 1%).
DISTINCT_RSD = 0.01
# Items a frequent-items sketch tracks per group; counts are exact while a
# group has fewer distinct items, and otherwise off by at most about
# 3.5 / ITEMS_TRACKED of the group's total.
ITEMS_TRACKED = 100_000


def approx_distinct_lemmas(clean: DataFrame, lexicon: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct kept lemmas per year."""
    lemmas = row_lemmas(clean, lexicon)
    return lemmas.groupBy("year").agg(F.approx_count_distinct("lemma", rsd).cast("double").alias("distinct_lemmas"))


def approx_distinct_urls(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct urls per (year, month)."""
    return clean.groupBy("year", "month").agg(
        F.approx_count_distinct("url", rsd).cast("double").alias("distinct_urls")
    )


def approx_top_keywords(clean: DataFrame, lexicon: DataFrame, k: int = 20,
                        items_tracked: int = ITEMS_TRACKED) -> DataFrame:
    """Each year's k most frequent kept lemmas from a frequent-items sketch, with estimated counts."""
    lemmas = row_lemmas(clean, lexicon)
    top = lemmas.groupBy("year").agg(F.expr(f"approx_top_k(lemma, {int(k)}, {int(items_tracked)})").alias("top"))
    return top.select("year", F.explode("top").alias("t")).select(
        "year", F.col("t.item").alias("lemma"), F.col("t.count").cast("double").alias("est_freq")
    )

"""Related keywords: a vector for every frequent lemma, and the nearest others.

A lemma's vector sums up which lemmas it shares headlines with. Each lemma has a fixed
random direction (its digest's bits as +1 and -1), and a vector adds the directions of
the lemmas it meets, weighted by how much more often than by chance they meet. So words
of one subject point the same way, and no model has to pass through the driver.

Vectors are compared block by block: every task holds its own lemmas against one block
of all others at a time and keeps the best, so no table of all pairs is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgrain.functions.text import pairs_of
from newsgrain.operators.keywords import row_lemmas
from newsgrain.session import ship_package
from newsgrain.sources.tables import shared_root

DIMENSIONS = 256
# Lemmas sent to all tasks at once (50 MB of vectors).
BLOCK = 50_000


def lemma_vectors(clean: DataFrame, lexicon: DataFrame, min_count: int = 20) -> DataFrame:
    """(lemma, vector): unit vectors of the lemmas with `min_count` headline occurrences or more."""
    spark = clean.sparkSession
    shared_root(spark)
    ship_package(spark)
    rows = row_lemmas(clean, lexicon).checkpoint()
    frequent = rows.groupBy("lemma").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    headlines = (
        rows.join(frequent, "lemma", "left_semi").groupBy("rid").agg(F.array_sort(F.collect_set("lemma")).alias("lemmas"))
    ).checkpoint()
    alone = headlines.select(F.explode("lemmas").alias("lemma")).groupBy("lemma").agg(F.count(F.lit(1)).alias("t"))
    together = (
        headlines.select(F.explode(pairs_of(F.col("lemmas"))).alias("pair")).groupBy("pair.a", "pair.b")
        .agg(F.count(F.lit(1)).alias("both"))
    )
    met = together.unionByName(together.select(F.col("b").alias("a"), F.col("a").alias("b"), "both"))
    total = headlines.count()
    # One more expected meeting than chance gives keeps single coincidences small.
    expected = F.col("t_a") * F.col("t_b") / F.lit(max(total, 1)) + 1
    weighted = (
        met.join(alone.select(F.col("lemma").alias("a"), F.col("t").alias("t_a")), "a")
        .join(alone.select(F.col("lemma").alias("b"), F.col("t").alias("t_b")), "b")
        .select(F.col("a").alias("lemma"), F.col("b").alias("other"), F.log(F.col("both") / expected).alias("weight"))
        .where("weight > 0")
        # Its own direction gives every lemma a vector, also one that meets no other.
        .unionByName(alone.select("lemma", F.col("lemma").alias("other"), F.lit(0.1).alias("weight")))
        .withColumn("direction", F.unhex(F.sha2("other", DIMENSIONS)))
    )

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("other")
        bits = np.unpackbits(np.frombuffer(b"".join(map(bytes, group["direction"])), np.uint8).reshape(len(group), -1), axis=1)
        vector = group["weight"].to_numpy() @ (2.0 * bits - 1)
        return pd.DataFrame({"lemma": group["lemma"].iloc[:1], "vector": [(vector / np.linalg.norm(vector)).astype(np.float32)]})

    return weighted.groupBy("lemma").applyInPandas(add_up, "lemma string, vector array<float>")


def nearest_lemmas(vectors: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """(lemma, rn, neighbor, similarity, vector): each lemma's k closest others by cosine, closest first.

    vectors: (lemma, vector), different lemmas, no vector all zeros; it is read several
    times, so pass a stored table. Equal similarities go by neighbor.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    blocks = max(1, -(-vectors.count() // block))
    found = None
    for part in range(blocks):
        rows = vectors.where(F.pmod(F.xxhash64("lemma"), F.lit(blocks)) == part).orderBy("lemma").toArrow()
        names = np.array(rows.column("lemma").to_pylist(), dtype=object)
        others = spark.sparkContext.broadcast((names, _unit(rows.column("vector").combine_chunks())))
        nearest = vectors.select("lemma", "vector").mapInArrow(
            _closest_in(others, k), "lemma string, neighbor string, similarity double"
        )
        found = nearest if found is None else found.unionByName(nearest)
    best = found.groupBy("lemma").agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("similarity")).alias("far"), "neighbor"))), 1, k).alias("best")
    )
    ranked = best.select("lemma", F.posexplode("best").alias("place", "near"))
    return ranked.join(vectors, "lemma").select(
        "lemma", (F.col("place") + 1).alias("rn"), "near.neighbor", (-F.col("near.far")).alias("similarity"), "vector"
    )


def _unit(vectors: pa.Array) -> np.ndarray:
    if not len(vectors):
        return np.zeros((0, 1))
    table = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def _closest_in(others, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = others.value
        for batch in batches:
            for start in range(0, len(batch) if len(names) else 0, 256):
                part = batch.slice(start, 256)
                own = part.column("lemma").to_numpy(zero_copy_only=False)
                close = _unit(part.column("vector")) @ table.T
                close[own[:, None] == names[None, :]] = -np.inf
                best = np.argsort(-close, axis=1, kind="stable")[:, :k]
                row = np.repeat(np.arange(len(part)), best.shape[1])
                similarity = close[row, best.ravel()]
                kept = np.isfinite(similarity)
                yield pa.record_batch({
                    "lemma": pa.array(own[row[kept]], pa.string()), "neighbor": pa.array(names[best.ravel()[kept]], pa.string()),
                    "similarity": similarity[kept],
                })

    return run

"""Removal of passages that an earlier document already holds.

Repeats are found level by level. Short windows come first, and only a sample of them
that every longer window is sure to hold (the smallest hash among its short windows).
Short windows found in one document alone are dropped; the others are extended to
about twice their length, and so on up to the wanted length. Most of a corpus is
unique, so most of it leaves at the first, sampled level. Whole copies need no windows
beyond that level: an earlier text has all of theirs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgrain.llm.words import Words, blocks, split_words
from newsgrain.session import ship_package
from newsgrain.sources.tables import load

WINDOW = 13


def anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window its smallest half-length window hash, and which windows lie in one text."""
    short, _ = words.windows(max(1, window // 2))
    _, whole = words.windows(window)
    spread, least = window - max(1, window // 2) + 1, short
    reach = 1
    while reach < spread:
        step = min(reach, spread - reach)
        moved = np.full(len(least), np.iinfo(np.uint64).max, np.uint64)
        moved[:len(least) - step] = least[step:]
        least = np.minimum(least, moved)
        reach += step
    return least, whole


def _rows(values: np.ndarray, words: Words, chosen: np.ndarray, ids: pa.Array) -> pa.RecordBatch:
    """(window, doc_id) of the chosen windows, a window repeated in a row given once."""
    place = np.flatnonzero(chosen)
    row = np.searchsorted(words.first, place, side="right") - 1
    window = values[place].view(np.int64)
    if len(place):
        new = np.ones(len(place), dtype=bool)
        new[1:] = (window[1:] != window[:-1]) | (row[1:] != row[:-1])
        window, row = window[new], row[new]
    return pa.record_batch({"window": window, "doc_id": ids.take(pa.array(row))})


def _repeated(windows: DataFrame) -> DataFrame:
    """(window, first_id) of the windows given more than once."""
    held = windows.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("times"))
    return held.where("times > 1").select("window", "first_id")


def _copies(texts: DataFrame) -> DataFrame:
    """(doc_id) of documents whose whole text a document with a smaller doc_id has too."""
    named = texts.select("doc_id", F.md5("text").alias("name"))
    first = named.groupBy("name").agg(F.min("doc_id").alias("first_id"))
    copied = F.bool_and(F.coalesce(F.col("first_id") < F.col("doc_id"), F.lit(False)))
    return named.join(first, "name", "left").groupBy("doc_id").agg(copied.alias("copied")).where("copied").select("doc_id")


def without_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text, n_words, n_removed): each text without the words it repeats.

    documents: (doc_id, text); other columns are ignored. A word goes when it lies
    in `window` consecutive words that also start somewhere in a document with a
    smaller doc_id. Windows are judged on the texts as given, not on what is left.
    Words are runs without white space; kept words are joined by one space. Repeats
    within one document stay, and so do rows that repeat a doc_id; a null text has no
    words; a row without doc_id neither loses words nor takes them from others.
    """
    ship_package(documents.sparkSession)
    # One shuffle of the texts by doc_id serves both joins below, so both read it alike.
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    nameless = documents.select("doc_id", "text").where("doc_id IS NULL")

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = split_words(batch.column("text"))
            least, whole = anchors(words, window)
            yield _rows(least, words, whole, batch.column("doc_id"))

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = split_words(batch.column("text"))
            least, whole = anchors(words, window)
            repeated = batch.column("repeated").flatten().to_numpy().view(np.uint64)
            yield _rows(words.windows(window)[0], words, whole & np.isin(least, repeated), batch.column("doc_id"))

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield _without(batch, window)

    short = texts.mapInArrow(sampled, "window long, doc_id long")
    copies = _copies(texts)
    candidates = (
        short.join(_repeated(short), "window").groupBy("doc_id").agg(F.collect_set("window").alias("repeated"))
        .join(copies, "doc_id", "left_anti")
    )
    full = texts.join(candidates, "doc_id").mapInArrow(extended, "window long, doc_id long")
    earlier = (
        full.join(_repeated(full), "window").where("first_id < doc_id")
        .groupBy("doc_id").agg(F.collect_set("window").alias("repeated"))
    )
    found = earlier.withColumn("copied", F.lit(False)).unionByName(
        copies.select("doc_id", F.array().cast("array<bigint>").alias("repeated"), F.lit(True).alias("copied"))
    )
    judged = texts.join(found, "doc_id", "left").unionByName(nameless, allowMissingColumns=True)
    return judged.mapInArrow(shortened, "doc_id long, text string, n_words long, n_removed long")


def _without(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Drop the words covered by each row's repeated windows."""
    words = split_words(batch.column("text"))
    hashes, whole = words.windows(window)
    repeated = batch.column("repeated")
    lengths = np.nan_to_num(repeated.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    values = repeated.flatten().to_numpy().view(np.uint64)
    edges = np.zeros(len(hashes) + window + 1, dtype=np.int64)
    ends = np.cumsum(lengths)
    for row in np.flatnonzero(lengths).tolist():
        first, last = words.first[row], words.first[row + 1]
        own = values[ends[row] - lengths[row]:ends[row]]
        start = first + np.flatnonzero(np.isin(hashes[first:last], own) & whole[first:last])
        edges[start] += 1
        edges[start + window] -= 1
    for row in np.flatnonzero(batch.column("copied").fill_null(False).to_numpy(zero_copy_only=False)).tolist():
        first, last = words.first[row], words.first[row + 1]
        if last - first >= window:
            edges[first] += 1
            edges[last] -= 1
    kept = np.cumsum(edges)[:len(hashes)] == 0
    row_of = np.repeat(np.arange(len(batch)), np.diff(words.first))[kept]
    starts, ends_of = words.starts[kept], words.ends[kept]
    # Each kept word is followed by one space unless it is its text's last.
    more = np.zeros(len(row_of), dtype=np.int64)
    more[:-1] = row_of[1:] == row_of[:-1]
    sizes = ends_of - starts + more
    heads = np.cumsum(sizes) - sizes
    total = int(sizes.sum())
    data = np.full(total, 0x20, dtype=np.uint8)
    place = np.arange(total) - np.repeat(heads - starts, sizes)
    letter = np.ones(total, dtype=bool)
    letter[(heads + sizes - 1)[more == 1]] = False
    data[letter] = words.data[place[letter]]
    offsets = np.zeros(len(batch) + 1, dtype=np.int32)
    np.add.at(offsets, row_of + 1, sizes)
    text = pa.StringArray.from_buffers(len(batch), pa.py_buffer(np.cumsum(offsets, dtype=np.int32)), pa.py_buffer(data))
    counts = np.diff(words.first)
    return pa.record_batch({
        "doc_id": batch.column("doc_id"), "text": text, "n_words": counts,
        "n_removed": counts - np.bincount(row_of, minlength=len(batch)),
    })


def documents_without_repeats(spark, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier documents, and a digest of what is left."""
    kept = without_repeats(load(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

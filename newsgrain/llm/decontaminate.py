"""Benchmark decontamination: find and remove test-set passages in training text.

The benchmark's word windows are the small side: they are hashed, sent to every
task, and each task slides a window of the same length over its own documents.
Documents are never shuffled. A hash hit counts only when the words agree too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgrain.llm.words import ALPHANUMERIC, Words, blocks, split_words, text_bytes
from newsgrain.session import ship_package
from newsgrain.sources.tables import load, shared_root

WINDOW = 10
# Windows sent to every task at once (about 250 bytes each). A larger benchmark is
# scanned in several passes over the documents, each with a part that fits.
BLOCK_WINDOWS = 400_000
_FILTER_BITS = np.uint64((1 << 20) - 1)

SPANS = "array<struct<start: long, end: long>>"
HITS = f"doc_id long, text string, spans {SPANS}, items array<string>, n_words long"


class WindowIndex:
    """Benchmark windows by length: their hashes, words and items."""

    def __init__(self) -> None:
        self.windows: dict[int, dict[int, tuple[bytes, set[str]]]] = {}
        self.size = 0

    def add(self, item: str, words: Words, row: int, window: int) -> None:
        """Add the windows of text `row`; a text of fewer words is one window."""
        first, last = int(words.first[row]), int(words.first[row + 1])
        if first == last:
            return
        length = min(window, last - first)
        hashes, _ = words.windows(length)
        table = self.windows.setdefault(length, {})
        for at in range(first, last - length + 1):
            _, items = table.setdefault(int(hashes[at]), (words_at(words, at, length), set()))
            items.add(item)
            self.size += 1

    def lookup(self) -> list[tuple[int, np.ndarray, np.ndarray, list]]:
        """(window length, sorted hashes, bitmap of their low bits, entries) for each length."""
        out = []
        for length, table in self.windows.items():
            hashes = np.array(sorted(table), dtype=np.uint64)
            bitmap = np.zeros(int(_FILTER_BITS) + 1, dtype=bool)
            bitmap[hashes & _FILTER_BITS] = True
            out.append((length, hashes, bitmap, [table[h] for h in hashes.tolist()]))
        return out


def words_at(words: Words, at: int, length: int) -> bytes:
    """`length` words from word `at` on, joined by one space."""
    ends = words.ends[at:at + length].tolist()
    return b" ".join(words.data[s:e].tobytes() for s, e in zip(words.starts[at:at + length].tolist(), ends, strict=True))


def benchmark_indexes(benchmark: DataFrame, window: int, block_windows: int) -> Iterator[WindowIndex]:
    """The benchmark's windows in parts of about `block_windows`, read item by item."""
    index = WindowIndex()
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where(
        F.col("item_id").isNotNull() & F.col("text").isNotNull()
    )
    for item, text in items.toLocalIterator():
        index.add(item, split_words(pa.array([text], pa.string()), ALPHANUMERIC, lower=True), 0, window)
        if index.size >= block_windows:
            yield index
            index = WindowIndex()
    yield index


def find_hits(words: Words, lookup: list) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Which words lie in a benchmark window, and the items met by text."""
    edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    items: dict[int, set[str]] = {}
    for length, hashes, bitmap, entries in lookup:
        rolled, whole = words.windows(length)
        likely = np.flatnonzero(bitmap[rolled & _FILTER_BITS] & whole)
        at = np.minimum(np.searchsorted(hashes, rolled[likely]), len(hashes) - 1)
        same = hashes[at] == rolled[likely]
        likely, at = likely[same], at[same]
        rows = np.searchsorted(words.first, likely, side="right") - 1
        for start, row, entry in zip(likely.tolist(), rows.tolist(), at.tolist(), strict=True):
            expected, owners = entries[entry]
            if words_at(words, start, length) == expected:
                edges[start] += 1
                edges[start + length] -= 1
                items.setdefault(row, set()).update(owners)
    return np.cumsum(edges[:-1]) > 0, items


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """(doc_id, text, spans, items, n_words) for every document row.

    documents: (doc_id, text); benchmark: (item_id, text); other columns are
    ignored. Words are runs of letters and digits, A-Z in lower case. spans are
    the ranges of words [start, end) inside any occurrence of a benchmark window,
    overlaps joined; items the ids whose windows occur, in order. A null or
    wordless text has no words and no spans; rows are kept as they are, repeats
    included; an item without words or id never matches; without any item nothing
    is contaminated.
    """
    spark = documents.sparkSession
    ship_package(spark)
    found = documents.select(
        "doc_id", "text", F.lit(None).cast(SPANS).alias("spans"),
        F.array().cast("array<string>").alias("items"), F.lit(0).cast("long").alias("n_words"),
    )
    for part, index in enumerate(benchmark_indexes(benchmark, window, block_windows)):
        if part:
            shared_root(spark)
            found = found.checkpoint()
        shared = spark.sparkContext.broadcast(index.lookup())
        found = found.mapInArrow(lambda batches, shared=shared: _scan(batches, shared.value), HITS)
    return found


def _scan(batches: Iterator[pa.RecordBatch], lookup: list) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
        hit, items = find_hits(words, lookup)
        spans, named = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
        for row, met in items.items():
            spans[row] = joined(spans[row], hit[words.first[row]:words.first[row + 1]])
            named[row] = sorted({*named[row], *met})
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "text": batch.column("text"),
            "spans": span_array(spans),
            "items": pa.array(named, pa.list_(pa.string())),
            "n_words": np.diff(words.first),
        })


def joined(spans: list[dict] | None, inside: np.ndarray) -> list[dict]:
    """A text's earlier spans together with its marked words."""
    for old in spans or ():
        inside[old["start"]:old["end"]] = True
    return [{"start": s, "end": e} for s, e in runs(inside)]


def span_array(spans: list[list[dict] | None]) -> pa.Array:
    """Spans of several texts as a column."""
    return pa.array([x or [] for x in spans], pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})))


def runs(marked: np.ndarray) -> list[tuple[int, int]]:
    """[start, end) of every run of marked places."""
    change = np.flatnonzero(np.diff(np.concatenate(([0], marked.astype(np.int8), [0]))))
    return list(zip(change[::2].tolist(), change[1::2].tolist(), strict=True))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                        spans_only: bool = False, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """The documents, all columns kept, without those that hold a benchmark window.

    With `spans_only` every document stays and loses just the words in such
    windows (its n_chars, if there, then counts what is left). All windows are found
    in the whole text before anything is cut. Rows without a hit are returned
    unchanged, null texts too.
    """
    ship_package(documents.sparkSession)
    schema, spans = documents.schema, "_".join(["spans", *documents.columns])
    if spans_only:
        documents = documents.withColumn(spans, F.lit(None).cast(SPANS))
    step = _marked if spans_only else _clean
    for index in benchmark_indexes(benchmark, window, block_windows):
        shared = documents.sparkSession.sparkContext.broadcast(index.lookup())
        documents = documents.mapInArrow(lambda batches, shared=shared: step(batches, shared.value), documents.schema)
    return documents.mapInArrow(_cut, schema) if spans_only else documents


def _clean(batches: Iterator[pa.RecordBatch], lookup: list) -> Iterator[pa.RecordBatch]:
    """The rows without a hit."""
    for batch in blocks(batches):
        _, items = find_hits(split_words(batch.column("text"), ALPHANUMERIC, lower=True), lookup)
        yield batch.filter(pa.array(~np.isin(np.arange(len(batch)), list(items))))


def _marked(batches: Iterator[pa.RecordBatch], lookup: list) -> Iterator[pa.RecordBatch]:
    """All rows, with the hits added to the spans in the last column."""
    for batch in blocks(batches):
        words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
        hit, items = find_hits(words, lookup)
        last = batch.num_columns - 1
        spans = batch.column(last).to_pylist()
        for row in items:
            spans[row] = joined(spans[row], hit[words.first[row]:words.first[row + 1]])
        yield batch.set_column(last, batch.schema.names[last], span_array(spans))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows without the words in the spans of the last column, and without that column."""
    for batch in blocks(batches):
        last = batch.num_columns - 1
        spans = {row: found for row, found in enumerate(batch.column(last).to_pylist()) if found}
        batch = batch.select(list(range(last)))
        if spans:
            column = batch.column("text")
            words, (_, offsets) = split_words(column, ALPHANUMERIC, lower=True), text_bytes(column)
            texts = column.to_pylist()
            for row, found in spans.items():
                data, first, base = texts[row].encode(), words.first[row], int(offsets[row])
                kept, at = [], 0
                for span in found:
                    kept.append(data[at:int(words.starts[first + span["start"]]) - base])
                    at = int(words.ends[first + span["end"] - 1]) - base
                texts[row] = b"".join([*kept, data[at:]]).decode()
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, column.type))
            place = batch.schema.get_field_index("n_chars")
            if place >= 0:
                counts = batch.column("n_chars").to_pylist()
                for row in spans:
                    counts[row] = len(texts[row])
                batch = batch.set_column(place, "n_chars", pa.array(counts, batch.schema.field(place).type))
        yield batch


def benchmark_contamination(spark, data_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, how many words, and of which items."""
    found = contamination(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )

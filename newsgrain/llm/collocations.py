"""Fixed phrases of each language: words that occur together more often than apart.

Phrases grow word by word. A phrase can only be frequent if all its shorter parts are, so
a sieve of the frequent parts leaves out most windows of text before they are gathered.
The phrases found are dealt out by their first two words and go into double-array tries of
bounded size, one for each part. The texts are read once more: the words from every
position go to the part of the first two. There they move through the trie together,
and where they arrive is counted.

All scores are exact: counts are multiplied as decimals of up to 38 digits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsgrain.llm.phrase_trie import PhraseTrie, phrase_trie, windows
from newsgrain.llm.words import NOT_SPACE, Words, blocks, mixed, split_words
from newsgrain.session import bounded_batches, ship_package
from newsgrain.sources.tables import load, new_run_folder

NO_LANGUAGE = "und"
# These end a piece of text; no phrase reaches over them.
ENDS = b".,;:!?\n\x0b\x0c\r"
WORD_BYTES = NOT_SPACE.copy()
WORD_BYTES[list(ENDS)] = False
# Bits of the sieve: 8 MB, whatever the number of phrases. A fuller sieve only lets more through.
SIEVE_BITS = 26
# Phrases of one trie, on average; more phrases make more tries.
TRIE_PHRASES = 250_000
# Text positions gathered before they are dealt out, and before they move through a trie.
POSITIONS = 1 << 19
# Parts whose rows leave a task in one batch.
PARTS_AT_ONCE = 32

_STEP = np.uint64(0x9E3779B97F4A7C15)


def language_words(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """(words, keys, piece): the texts' words, a key for each word of each language, and pieces."""
    words = split_words(batch.column("text"), WORD_BYTES, lower=True)
    row = np.repeat(np.arange(len(batch)), np.diff(words.first))
    language = batch.column("lang").dictionary_encode()
    names = [hashlib.blake2b(name.encode(), digest_size=8).digest() for name in language.dictionary.to_pylist()]
    of_row = language.indices.to_numpy(zero_copy_only=False)
    keys = mixed(words.hashes ^ np.frombuffer(b"".join(names), "<u8")[of_row][row]) | np.uint64(1)
    stops = np.zeros(256, bool)
    stops[list(ENDS)] = True
    return words, keys, np.searchsorted(np.flatnonzero(stops[words.data]), words.starts) + row


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").where("text IS NOT NULL")


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, word, key, n): how often each word occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words, keys, _ = language_words(batch)
            keys, at, times = np.unique(keys, return_index=True, return_counts=True)
            sizes = words.ends[at] - words.starts[at]
            heads = np.cumsum(sizes) - sizes
            letters = words.data[np.arange(int(sizes.sum())) - np.repeat(heads - words.starts[at], sizes)]
            offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
            row = np.searchsorted(words.first, at, side="right") - 1
            yield pa.record_batch({
                "lang": batch.column("lang").take(pa.array(row)),
                "word": pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(letters)),
                "key": keys.view(np.int64), "n": times.astype(np.int64),
            })

    found = texts.mapInArrow(run, "lang string, word string, key long, n long")
    return found.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def _hash(keys: list[np.ndarray]) -> np.ndarray:
    """One hash for each sequence of keys."""
    value = keys[0]
    for key in keys[1:]:
        value = mixed(value * _STEP + key)
    return value


def _sieve(phrases: DataFrame, length: int) -> np.ndarray:
    """A bit for the hash of every phrase of `length` keys (columns k0, k1 and so on)."""
    shift = np.uint64(64 - SIEVE_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = _hash([batch.column(f"k{i}").to_numpy().view(np.uint64) for i in range(length)]) >> shift
            yield pa.record_batch({
                "place": (bit >> np.uint64(6)).astype(np.int64),
                "bits": (np.uint64(1) << (bit & np.uint64(63))).view(np.int64),
            })

    rows = phrases.mapInArrow(run, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    sieve = np.zeros(1 << (SIEVE_BITS - 6), np.int64)
    sieve[rows.column("place").to_numpy()] = rows.column("bits").to_numpy()
    return sieve.view(np.uint64)


def _passes(sieve: np.ndarray, keys: list[np.ndarray]) -> np.ndarray:
    """Whether the sieve has a bit for each sequence of keys."""
    bit = _hash(keys) >> np.uint64(64 - SIEVE_BITS)
    return sieve[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1) == 1


def frequent_phrases(texts: DataFrame, parts: DataFrame, length: int, least: int) -> DataFrame:
    """(k0, k1, ...): phrases of `length` words that occur `least` times or more.

    parts: the same for one word less. Windows with an infrequent part are left out.
    """
    sieve = texts.sparkSession.sparkContext.broadcast(_sieve(parts, length - 1))
    columns = [f"k{i}" for i in range(length)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            _, keys, piece = language_words(batch)
            size = max(0, len(keys) - length + 1)
            passes = _passes(sieve.value, [keys[i:i + size + 1] for i in range(length - 1)])
            at = np.flatnonzero(passes[:size] & passes[1:size + 1] & (piece[:size] == piece[length - 1:length - 1 + size]))
            _, first, times = np.unique(_hash([keys[at + i] for i in range(length)]), return_index=True, return_counts=True)
            found = {c: keys[at[first] + i].view(np.int64) for i, c in enumerate(columns)}
            yield pa.record_batch(found | {"n": times.astype(np.int64)})

    rows = texts.mapInArrow(run, ", ".join(f"{c} long" for c in [*columns, "n"]))
    return rows.groupBy(*columns).agg(F.sum("n").alias("n")).where(F.col("n") >= least).select(*columns)


def count_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """(phrase, n): how often each phrase occurs within one piece of text, overlaps included.

    phrases: (phrase), different arrays of two or more word keys, stored, as they are read
    several times. Phrases without occurrence are left out. The texts are read once.
    """
    spark = texts.sparkSession
    size = phrases.agg(F.count(F.lit(1)).alias("phrases"), F.max(F.size("phrase")).alias("longest")).first()
    if not size["phrases"]:
        return spark.createDataFrame([], "phrase array<long>, n long")
    longest = size["longest"]
    parts = max(-(-size["phrases"] // TRIE_PHRASES), 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    heads = phrases.select(F.col("phrase")[0].alias("k0"), F.col("phrase")[1].alias("k1"))
    sieve = spark.sparkContext.broadcast(_sieve(heads, 2))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("phrase")
            table = np.zeros((len(lists), longest + 1), np.uint64)
            table[np.arange(longest + 1) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy().view(np.uint64)
            yield from _dealt(table, parts, in_text=False)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, positions = [], 0
        for batch in blocks(batches):
            _, keys, piece = language_words(batch)
            at = np.flatnonzero(_passes(sieve.value, [keys[:-1], keys[1:]]) & (piece[:-1] == piece[1:]))
            waiting.append(windows(keys, piece, at, longest))
            positions += len(at)
            if positions >= POSITIONS:
                yield from _dealt(_counted(np.concatenate(waiting)), parts, in_text=True)
                waiting, positions = [], 0
        if positions:
            yield from _dealt(_counted(np.concatenate(waiting)), parts, in_text=True)

    schema = "part int, in_text boolean, rows binary"
    both = phrases.mapInArrow(known, schema).unionByName(texts.mapInArrow(read, schema))
    # In every part the phrases come first.
    ordered = both.repartition("part").sortWithinPartitions("part", "in_text")
    return ordered.mapInArrow(_trie_counts(longest), "phrase array<long>, n long")


def _counted(found: np.ndarray) -> np.ndarray:
    """The different rows of `found`, each followed by how often it occurs."""
    _, first, times = np.unique(_hash(list(found.T)), return_index=True, return_counts=True)
    return np.column_stack([found[first], times.astype(np.uint64)])


def _dealt(rows: np.ndarray, parts: int, in_text: bool) -> Iterator[pa.RecordBatch]:
    """The rows of each part, chosen by their first two keys, as the bytes of one value."""
    part = (_hash([rows[:, 0], rows[:, 1]]) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    part, rows = part[order], rows[order]
    first = np.flatnonzero(np.diff(part, prepend=-1))
    values = [rows[a:b].tobytes() for a, b in zip(first.tolist(), [*first[1:].tolist(), len(rows)], strict=True)]
    dealt = pa.record_batch({
        "part": part[first], "in_text": pa.array([in_text] * len(first), pa.bool_()), "rows": pa.array(values, pa.binary()),
    })
    for start in range(0, len(dealt), PARTS_AT_ONCE):
        yield dealt.slice(start, PARTS_AT_ONCE)


def _trie_counts(longest: int):
    """Counts the phrases of one part after another, each part by a trie of its own."""

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, np.ndarray]]:
        for batch in batches:
            for part, in_text, rows in zip(*(batch.column(c) for c in ("part", "in_text", "rows")), strict=True):
                yield part.as_py(), in_text.as_py(), np.frombuffer(rows.as_buffer(), np.uint64).reshape(-1, longest + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, of_part in groupby(values(batches), key=lambda value: value[0]):
            trie, total, waiting, positions = None, None, [], 0
            for in_text, group in groupby(of_part, key=lambda value: value[1]):
                if not in_text:
                    trie = phrase_trie(np.concatenate([rows for _, _, rows in group])[:, :longest])
                    total = np.zeros(len(trie.phrases), np.int64)
                elif trie is not None:
                    for _, _, rows in group:
                        waiting.append(rows)
                        positions += len(rows)
                        if positions >= POSITIONS:
                            total += _moved(trie, waiting)
                            waiting, positions = [], 0
            if waiting:
                total += _moved(trie, waiting)
            if trie is not None and total.any():
                at = np.flatnonzero(total)
                keys = trie.phrases[at]
                offsets = np.append(0, np.cumsum(np.count_nonzero(keys, axis=1))).astype(np.int32)
                yield pa.record_batch({
                    "phrase": pa.ListArray.from_arrays(offsets, pa.array(keys[keys > 0].view(np.int64))), "n": total[at],
                })

    return run


def _moved(trie: PhraseTrie, waiting: list[np.ndarray]) -> np.ndarray:
    rows = np.concatenate(waiting)
    return trie.window_counts(rows[:, :-1], rows[:, -1].astype(np.int64))


def stored(table: DataFrame, path: str) -> DataFrame:
    """The table, written to `path` and read back. Its Python functions get small batches."""
    spark = table.sparkSession
    with bounded_batches(spark):
        table.write.parquet(path)
    return spark.read.parquet(path)


def _exact(count: str) -> Column:
    return F.col(count).cast("decimal(15,0)")


def scored_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """(phrase, a, l, r, score): each phrase at the cut where its parts explain it best.

    counts: (phrase, n) of all phrases and single words. For a cut into parts that occur
    l and r times, the score is a * a * 1,000,000 / (l * r), rounded down. The lowest
    counts; the earliest cut among equals.
    """
    cuts = phrases.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("cut"))
    cuts = cuts.withColumns({
        "first": F.slice("phrase", F.lit(1), F.col("cut")),
        "rest": F.slice("phrase", F.col("cut") + 1, F.size("phrase")),
    })
    left = counts.select(F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = counts.select(F.col("phrase").alias("rest"), F.col("n").alias("r"))
    above = _exact("a") * _exact("a") * F.lit(1_000_000).cast("decimal(7,0)")
    cuts = cuts.join(left, "first").join(right, "rest").withColumns({"above": above, "below": _exact("l") * _exact("r")})
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r"))
    return cuts.groupBy("phrase", "a").agg(lowest.alias("best")).select("phrase", "a", "best.l", "best.r", "best.score")


def inside_longer(phrases: DataFrame) -> DataFrame:
    """(phrase, longer): the highest count of a longer phrase that holds all words of this one in a row."""
    size = F.size("phrase")
    lengths = F.when(size > 2, F.sequence(F.lit(2), size - 1)).otherwise(F.array().cast("array<int>"))
    parts = F.flatten(F.transform(lengths, lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda start: F.slice("phrase", start, n)
    )))
    return phrases.select(F.explode(parts).alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("longer"))


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `top` phrases of each language, best first.

    documents: (lang, text); other columns are ignored. A null lang is `und`; a null text
    has no words. Words are runs without white space or any of . , ; : ! ? and lower-cased
    for A-Z; phrases of 2 to `longest` words never reach over such a mark or a line's end.
    A phrase occurs a times, at least `least`; l and r are its parts' counts (see
    `scored_phrases`) and n all words of the language. A phrase is left out if a longer
    one that holds it has at least `share` percent of its occurrences. Equal scores go by
    a, then by the phrase. Repeated rows count each time.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = new_run_folder(spark, "collocations")
    texts = _texts(documents)

    words = stored(word_counts(texts), f"{folder}/words")
    found = words.where(F.col("n") >= least).select(F.col("key").alias("k0"))
    candidates = spark.createDataFrame([], "phrase array<long>")
    for length in range(2, longest + 1):
        found = stored(frequent_phrases(texts, found, length, least), f"{folder}/phrases-{length}")
        candidates = candidates.unionByName(found.select(F.array(*found.columns).alias("phrase")))
    phrases = stored(count_phrases(texts, candidates).where(F.col("n") >= least), f"{folder}/counts")

    counts = phrases.unionByName(words.where(F.col("n") >= least).select(F.array("key").alias("phrase"), "n"))
    alone = F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a"))
    kept = scored_phrases(phrases, counts).join(inside_longer(phrases), "phrase", "left").where(alone)
    spelled = (
        kept.select("*", F.posexplode("phrase").alias("place", "key")).join(words.select("lang", "word", "key"), "key")
        .groupBy("lang", "phrase", "a", "l", "r", "score")
        .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
        .withColumn("phrase", F.array_join("words.word", " "))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark, data_dir: str) -> DataFrame:
    """The leading fixed phrases of every language of the documents."""
    return collocations(load(spark, data_dir, "documents"))

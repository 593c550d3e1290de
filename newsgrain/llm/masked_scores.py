"""Masked pseudo-likelihood: how well each word is predicted from both its sides.

A document's score is the sum, over its words, of the log-probability of that word
given the three words before and the three after it. Words fall into a fixed number of
classes: the commonest have one each, the others share. A small window network in numpy
gives the class from both sides, and corpus counts give the word within its class.

Everything is learned from the whole corpus. Word counts are summed over all
documents and stored as a table, which grows with the vocabulary. Tasks hold only the
commonest words' counts; the counts of the others are joined to the documents' words.
Every task trains a copy of the network on its own documents, and the copies are
averaged by how many words each has seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgrain.llm.words import Words, blocks, split_words
from newsgrain.session import ship_package
from newsgrain.sources.tables import load, new_run_folder

# Words whose counts every task holds (16 bytes each). The others' are joined, and as
# none of them is common, no word's rows crowd one task of the join.
COMMON = 1 << 18
# Words counted at once in a task.
COUNTED = 1 << 21
CLASSES, OWN_CLASS = 128, 96
SIDE, WIDTH = 3, 16
# Words per training step, and models averaged in one place.
STEP_WORDS, MERGE = 512, 64
# Rows per matrix product. Larger products start threads that cost more than they save.
ROWS = 96


@dataclass
class CommonWords:
    """What every task knows of the vocabulary: classes, and counts of the commonest words.

    A word's share of its class is (its count + 1) / the class's total. Words never seen
    have count 0, and each class's total has room for one of them.
    """

    own: np.ndarray
    own_class: np.ndarray
    words: np.ndarray
    log_count: np.ndarray
    log_total: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, counts: np.ndarray, shared: np.ndarray) -> CommonWords:
        """words: the commonest first; shared: sum of count + 1 by shared class, over all words."""
        total = np.concatenate((np.ones(OWN_CLASS), shared + 1.0))
        own = words[:OWN_CLASS]
        total[:len(own)] = counts[:OWN_CLASS] + 1.0
        np.subtract.at(total, shared_class(own), counts[:OWN_CLASS] + 1.0)
        by_own, by_word = np.argsort(own), np.argsort(words)
        return cls(own[by_own], by_own, words[by_word], np.log1p(counts[by_word]), np.log(total))

    def classes(self, words: np.ndarray) -> np.ndarray:
        """Each word's class."""
        at, found = places(self.own, words)
        out = shared_class(words)
        out[found] = self.own_class[at[found]]
        return out


@dataclass
class Vocabulary:
    """Every word of the corpus in a stored table (word, count), and what tasks hold of it."""

    counts: DataFrame
    common: CommonWords


def shared_class(words: np.ndarray) -> np.ndarray:
    """The class of each word that has none of its own."""
    return OWN_CLASS + words % (CLASSES - OWN_CLASS)


def places(known: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word is in the sorted array `known`, and whether it is there."""
    if not len(known):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return at, known[at] == words


class WindowNetwork:
    """Class codes for each place around a word, one hidden layer, and class scores."""

    def __init__(self, values: np.ndarray | None = None) -> None:
        codes = 2 * SIDE * (CLASSES + 1) * WIDTH
        if values is None:
            draw = np.random.default_rng(3).normal
            values = np.concatenate([draw(0, 0.3, codes), np.zeros(WIDTH), draw(0, 0.1, WIDTH * CLASSES), np.zeros(CLASSES)])
        self.values = values.astype(np.float32)
        self.codes = self.values[:codes].reshape(2 * SIDE, CLASSES + 1, WIDTH)
        self.hidden_bias = self.values[codes:codes + WIDTH]
        self.weights = self.values[codes + WIDTH:-CLASSES].reshape(WIDTH, CLASSES)
        self.bias = self.values[-CLASSES:]

    def odds(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(hidden layer, odds of every class) for each word, given its neighbours.

        The hidden layer lies between -1 and 1, so the exponent stays far from overflow.
        """
        total = self.hidden_bias + self.codes[0].take(around[0], axis=0)
        for place in range(1, 2 * SIDE):
            total += self.codes[place].take(around[place], axis=0)
        hidden = np.tanh(total, out=total)
        scores = by_rows(hidden, self.weights)
        scores += self.bias
        return hidden, np.exp(scores, out=scores)

    def learn(self, around: np.ndarray, target: np.ndarray, rate: float) -> None:
        """One step of gradient descent on these words."""
        hidden, error = self.odds(around)
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(target)), target] -= 1
        error *= rate / math.sqrt(len(target))
        back = by_rows(error, self.weights.T) * (1 - hidden * hidden)
        for at in range(0, len(target), ROWS):
            self.weights -= hidden[at:at + ROWS].T @ error[at:at + ROWS]
        self.bias -= error.sum(axis=0)
        self.hidden_bias -= back.sum(axis=0)
        slopes, cells = back.ravel(), np.arange(WIDTH)
        for place in range(2 * SIDE):
            cell = (around[place][:, None] * WIDTH + cells).ravel()
            self.codes[place] -= np.bincount(cell, slopes, (CLASSES + 1) * WIDTH).reshape(-1, WIDTH)


def by_rows(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The matrix product, ROWS rows at a time."""
    out = np.empty((len(left), right.shape[1]), np.float32)
    for at in range(0, len(left), ROWS):
        np.matmul(left[at:at + ROWS], right, out=out[at:at + ROWS])
    return out


def word_values(words: Words) -> np.ndarray:
    """Each word's hash as Spark stores it, in a signed number."""
    return words.hashes.view(np.int64)


def neighbours(classes: np.ndarray, words: Words) -> np.ndarray:
    """Classes SIDE words before and after each word; CLASSES where the text ends."""
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    out = np.full((2 * SIDE, len(classes)), CLASSES, dtype=np.int64)
    for distance in range(1, min(SIDE, len(classes) - 1) + 1):
        same = row[distance:] == row[:-distance]
        out[distance - 1, distance:][same] = classes[:-distance][same]
        out[SIDE + distance - 1, :-distance][same] = classes[distance:][same]
    return out


def count_words(documents: DataFrame, common: int = COMMON) -> Vocabulary:
    """Word counts over all documents; tasks will hold those of the `common` commonest."""
    spark = documents.sparkSession

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *held]), return_counts=True)
        return pa.record_batch({"word": words, "count": counts})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in blocks(batches):
            held.append(word_values(split_words(batch.column("text"))))
            size += len(held[-1])
            if size >= COUNTED:
                yield counted(held)
                held, size = [], 0
        yield counted(held)

    folder = new_run_folder(spark, "word-counts")
    counted_parts = documents.select("text").mapInArrow(run, "word long, count long")
    counted_parts.groupBy("word").agg(F.sum("count").alias("count")).write.parquet(folder)
    counts = spark.read.parquet(folder)
    shared = np.zeros(CLASSES - OWN_CLASS)
    group = F.pmod("word", F.lit(len(shared))).alias("group")
    for row in counts.groupBy(group).agg(F.sum(F.col("count") + 1).alias("total")).collect():
        shared[row["group"]] = row["total"]
    top = counts.orderBy(F.desc("count"), "word").limit(max(common, OWN_CLASS)).toArrow()
    return Vocabulary(counts, CommonWords.of(top.column("word").to_numpy(), top.column("count").to_numpy(), shared))


def train(documents: DataFrame, vocabulary: Vocabulary, rounds: int = 1) -> WindowNetwork:
    """Train on every document, each task its own copy, then average the copies.

    Copies are averaged MERGE at a time, weighted by words seen, until one is left, so
    neither a task nor the driver ever holds them all.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary.common)
    net = WindowNetwork()
    for _ in range(rounds):
        start = net.values

        def run(batches: Iterator[pa.RecordBatch], start: np.ndarray = start) -> Iterator[pa.RecordBatch]:
            own, seen = WindowNetwork(start.copy()), 0
            for batch in blocks(batches):
                words = split_words(batch.column("text"))
                classes = shared.value.classes(word_values(words))
                around = neighbours(classes, words)
                for at in range(0, len(classes), STEP_WORDS):
                    own.learn(around[:, at:at + STEP_WORDS], classes[at:at + STEP_WORDS], 0.2 / (1 + seen / 500_000))
                    seen += len(classes[at:at + STEP_WORDS])
            yield model_row(own.values.astype(np.float64) * seen, seen)

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, seen = np.zeros(len(start)), 0
            for batch in batches:
                for values, count in zip(batch.column("summed").to_pylist(), batch.column("seen").to_pylist(), strict=True):
                    total += np.frombuffer(values)
                    seen += count
            yield model_row(total, seen)

        schema = "summed binary, seen long"
        folder = new_run_folder(spark, "window-networks")
        documents.select("text").mapInArrow(run, schema).write.parquet(f"{folder}/0")
        models, level = spark.read.parquet(f"{folder}/0"), 0
        while (left := models.count()) > 1:
            level += 1
            models.repartition(-(-left // MERGE)).mapInArrow(merge, schema).write.parquet(f"{folder}/{level}")
            models = spark.read.parquet(f"{folder}/{level}")
        row = models.first()
        if row is None or not row["seen"]:
            break
        net = WindowNetwork(np.frombuffer(row["summed"]) / row["seen"])
    return net


def model_row(summed: np.ndarray, seen: int) -> pa.RecordBatch:
    """One model as a row: its values times the words it has seen, and that number."""
    return pa.record_batch({"summed": pa.array([summed.tobytes()], pa.binary()), "seen": pa.array([seen], pa.int64())})


def score(documents: DataFrame, vocabulary: Vocabulary, net: WindowNetwork) -> DataFrame:
    """(doc_id, n_words, log_likelihood, per_word) of every document row.

    documents: (doc_id, text); other columns are ignored. log_likelihood sums over all
    words; per_word is its mean, null for a null text or one without words.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((vocabulary.common, net.values))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        known, values = shared.value
        own, row = WindowNetwork(values), TaskContext.get().partitionId() << 40
        for batch in blocks(batches):
            words = split_words(batch.column("text"))
            word = word_values(words)
            classes = known.classes(word)
            around = neighbours(classes, words)
            at, found = places(known.words, word)
            chance = -known.log_total[classes]
            chance[found] += known.log_count[at[found]]
            for start in range(0, len(word), 4096):
                _, odds = own.odds(around[:, start:start + 4096])
                chance[start:start + 4096] += np.log(odds[np.arange(len(odds)), classes[start:start + 4096]] / odds.sum(axis=1))
            total = np.diff(np.concatenate(([0.0], np.cumsum(chance)))[words.first])
            rare = np.concatenate(([0], np.cumsum(~found)))[words.first]
            yield pa.record_batch({
                "row": np.arange(row, row + len(batch)),
                "doc_id": batch.column("doc_id"),
                "n_words": np.diff(words.first),
                "known": total,
                "rare": pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(word[~found])),
            })
            row += len(batch)

    folder = new_run_folder(spark, "word-chances")
    schema = "row long, doc_id long, n_words long, known double, rare array<long>"
    documents.select("doc_id", "text").mapInArrow(run, schema).write.parquet(folder)
    scored = spark.read.parquet(folder)
    rare = (
        scored.select("row", F.explode("rare").alias("word")).join(vocabulary.counts, "word")
        .groupBy("row").agg(F.sum(F.log1p("count")).alias("joined"))
    )
    total = F.col("known") + F.coalesce("joined", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("per_word")
    )


def document_pseudo_likelihood(spark, data_dir: str) -> DataFrame:
    """How predictable every document is to a network trained on all of them."""
    ship_package(spark)
    documents = load(spark, data_dir, "documents")
    vocabulary = count_words(documents)
    return score(documents, vocabulary, train(documents, vocabulary))

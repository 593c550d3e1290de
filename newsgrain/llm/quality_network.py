"""A quality classifier that reads bytes: a small convolutional network in numpy.

Filters look at overlapping chunks of 16 bytes, a new chunk every 4 bytes, over the
whole text. Each filter's strongest response anywhere in the text is kept, and these
are combined into one probability. No words, languages or hand-made features are used.

The network is fitted on a bounded sample of labelled texts; every text is scored
where it lies, without a shuffle.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsgrain.llm.words import blocks, text_bytes
from newsgrain.session import ship_package
from newsgrain.sources.tables import load

STEP, TAPS = 4, 4
CODES, FILTERS = 8, 32
# Most labelled texts used for fitting, half of them (if there are enough) of each label.
SAMPLE = 3000
# Bytes of text used for fitting; the longest sampled texts beyond that are left out.
SAMPLE_BYTES = 1 << 27
# Rows that fitting looks at together, so that memory does not follow the longest text.
PART = 1 << 18
THRESHOLD = 0.3


@dataclass
class Network:
    """Byte codes, filters over STEP * TAPS bytes, and the weights of their responses."""

    codes: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, seed: int = 1) -> Network:
        draw = np.random.default_rng(seed).normal
        return cls(
            draw(0, 0.5, (257, CODES)).astype(np.float32),
            draw(0, (STEP * TAPS * CODES) ** -0.5, (STEP * CODES, TAPS, FILTERS)).astype(np.float32),
            np.zeros(FILTERS, np.float32),
            draw(0, FILTERS**-0.5, FILTERS).astype(np.float32),
            np.zeros(1, np.float32),
        )


def chunked(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of STEP bytes, and each text's first row; 256 stands for no byte.

    Every text has at least one row and is followed by TAPS - 1 empty ones. A chunk that
    starts in the text's own rows thus ends before the next text; one that starts in the
    empty rows may not, and belongs to no text.
    """
    lengths = np.diff(offsets)
    rows = np.maximum(-(-lengths // STEP), 1) + TAPS - 1
    first = np.concatenate(([0], np.cumsum(rows)))
    out = np.full(first[-1] * STEP, 256, dtype=np.int16)
    for row, start, end in zip(first.tolist(), offsets.tolist(), offsets[1:].tolist(), strict=False):
        out[row * STEP:row * STEP + end - start] = data[start:end]
    return out.reshape(-1, STEP), first


def responses(net: Network, rows: np.ndarray) -> np.ndarray:
    """Every filter's response to the chunk that starts at each row."""
    coded = net.codes.take(rows, axis=0).reshape(len(rows), -1)
    parts = (coded @ net.filters.reshape(STEP * CODES, -1)).reshape(len(rows), TAPS, FILTERS)
    out = np.zeros((len(rows), FILTERS), np.float32) + net.filter_bias
    for tap in range(min(TAPS, len(rows))):
        out[:len(rows) - tap] += parts[tap:, tap]
    return out


def probability(net: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The network's probability for each text, long texts in parts that overlap."""
    rows, first = chunked(data, offsets)
    strongest = np.full((len(offsets) - 1, FILTERS), -np.inf, np.float32)
    part = 1 << 15
    for start in range(0, len(rows), part):
        found = responses(net, rows[start:start + part + TAPS - 1])[:part]
        low = np.searchsorted(first, start, side="right") - 1
        high = np.searchsorted(first, min(start + part, len(rows)), side="left")
        for text in range(low, high):
            own = found[max(first[text] - start, 0):max(first[text + 1] - (TAPS - 1) - start, 0)]
            strongest[text] = np.maximum(strongest[text], own.max(axis=0, initial=-np.inf))
    return 1 / (1 + np.exp(-(np.maximum(strongest, 0) @ net.weights + net.bias[0]).astype(np.float64)))


def fit(texts: list[bytes], labels: np.ndarray, share: float, passes: int = 10, batch: int = 24, seed: int = 1) -> Network:
    """Fit by Adam on log loss. share: how often label 1 is expected outside the sample."""
    net, order = Network.random(seed), np.random.default_rng(seed)
    names = [f.name for f in fields(net)]
    mean = {n: np.zeros_like(getattr(net, n)) for n in names}
    square = {n: np.zeros_like(getattr(net, n)) for n in names}
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-6), 0.5 / max(1 - labels.mean(), 1e-6))
    steps, total = 0, passes * -(-len(texts) // batch)
    for _ in range(passes):
        shuffled = order.permutation(len(texts))
        for start in range(0, len(texts), batch):
            chosen = shuffled[start:start + batch]
            slopes = _gradient(net, [texts[i] for i in chosen], labels[chosen], weight[chosen])
            steps += 1
            rate = 0.004 * (1 - steps / (total + 1))
            for n in names:
                mean[n] = 0.9 * mean[n] + 0.1 * slopes[n]
                square[n] = 0.999 * square[n] + 0.001 * slopes[n] ** 2
                change = mean[n] / (1 - 0.9**steps) / (np.sqrt(square[n] / (1 - 0.999**steps)) + 1e-8)
                setattr(net, n, (getattr(net, n) - rate * change).astype(np.float32))
    share = min(max(share, 1e-3), 1 - 1e-3)
    net.bias = (net.bias + np.log(share / (1 - share))).astype(np.float32)
    return net


def _gradient(net: Network, texts: list[bytes], labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    """Mean slopes of the loss; only each filter's strongest chunk in a text matters."""
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    rows, first = chunked(np.frombuffer(b"".join(texts), np.uint8), offsets)
    best = np.repeat(first[:-1, None], FILTERS, axis=1)
    strongest = np.full(best.shape, -np.inf, np.float32)
    for start in range(0, len(rows), PART):
        found = responses(net, rows[start:start + PART + TAPS - 1])[:PART]
        for text, (a, b) in enumerate(zip(first[:-1].tolist(), (first[1:] - (TAPS - 1)).tolist(), strict=True)):
            low, high = max(a - start, 0), min(b - start, len(found))
            if low < high:
                place = found[low:high].argmax(axis=0)
                response = np.take_along_axis(found[low:high], place[None], axis=0)[0]
                best[text] = np.where(response > strongest[text], start + low + place, best[text])
                strongest[text] = np.maximum(response, strongest[text])
    strongest = np.maximum(strongest, 0)
    score = 1 / (1 + np.exp(-(strongest @ net.weights + net.bias[0])))
    error = ((score - labels) * weight / len(texts)).astype(np.float32)
    back = error[:, None] * net.weights * (strongest > 0)
    slopes = {
        "weights": strongest.T @ error + 1e-4 * net.weights, "bias": np.array([error.sum()], np.float32),
        "filter_bias": back.sum(axis=0), "codes": np.zeros_like(net.codes), "filters": np.zeros_like(net.filters),
    }
    for tap in range(TAPS):
        chunk = rows[best + tap]
        coded = net.codes[chunk].reshape(*best.shape, -1)
        slopes["filters"][:, tap] = np.einsum("dfc,df->cf", coded, back)
        to_codes = back[..., None] * net.filters[:, tap].T
        np.add.at(slopes["codes"], chunk.ravel(), to_codes.reshape(-1, CODES))
    return slopes


def fit_on_labels(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE, sample_bytes: int = SAMPLE_BYTES) -> Network:
    """Fit on at most `sample` labelled documents, chosen by a hash of their ids.

    Of these, the shortest are used, as many as `sample_bytes` hold; texts are never cut.

    labels: (doc_id, label) with label 0 or 1. The share of label 1 is counted over
    all of them. Without both labels the network says what the share says.
    """
    known = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").select("doc_id", "label").distinct()
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = counts.get(1, 0) / max(1, sum(counts.values())) if counts else 0.5
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2)
        chosen = part if chosen is None else chosen.unionByName(part)
    by_size = Window.orderBy(F.octet_length("text"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
        .withColumn("upto", F.sum(F.octet_length("text").cast("long")).over(by_size)).where(F.col("upto") <= sample_bytes)
        .select("doc_id", "text", "label").repartition(1).sortWithinPartitions("doc_id", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, values = [], []
        for batch in batches:
            texts += [t.encode() for t in batch.column("text").to_pylist()]
            values += batch.column("label").to_pylist()
        if len(set(values)) == 2:
            yield pa.record_batch({"net": [pickle.dumps(fit(texts, np.array(values, np.float32), share))]})

    # The texts stay with the task that fits; only the network comes back.
    ship_package(documents.sparkSession)
    for row in found.mapInArrow(run, "net binary").collect():
        return pickle.loads(row["net"])
    net = Network.random()
    net.weights[:] = 0
    net.bias[:] = np.log(min(max(share, 1e-3), 1 - 1e-3) / (1 - min(max(share, 1e-3), 1 - 1e-3)))
    return net


def score(documents: DataFrame, net: Network) -> DataFrame:
    """(doc_id, score) of every document row: the probability that its label is 1.

    A null text counts as empty and gets what the network says of no bytes at all.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "score": probability(shared.value, *text_bytes(batch.column("text")))
            })

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def accepted(documents: DataFrame, net: Network, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, all columns unchanged, that score at least `threshold`."""
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield batch.filter(pa.array(probability(shared.value, *text_bytes(batch.column("text"))) >= threshold))

    return documents.mapInArrow(run, documents.schema)


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels are kept from fitting, to measure the network on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_network(documents: DataFrame, labels: DataFrame) -> Network:
    """The network fitted on the quality labels (doc_id, quality) that are not held out."""
    known = labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return fit_on_labels(documents, known)


def document_quality(spark, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, and the verdict."""
    documents = load(spark, data_dir, "documents")
    scored = score(documents, quality_network(documents, load(spark, data_dir, "labels")))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )

"""Packing tokenized documents into training sequences of fixed length.

Vector best fit: a sequence has three capacities (tokens, documents, attention cost,
the sum of squared piece lengths), and every piece uses some of each. Pieces are
placed from the longest to the shortest. Each goes where all three still suffice, to
the sequence whose remaining capacities suit it best.

Tokenizing and packing both run in parallel: pieces that fill a sequence get one where
they lie. The shorter ones are dealt into groups of bounded size, and every group is
packed by itself, at the cost of at most one half-empty sequence a group.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgrain.llm.words import blocks
from newsgrain.session import ship_package
from newsgrain.sources.tables import load, new_run_folder

TOKENIZER = "byte_bpe_50k.json"
# How this vocabulary's tokenizer cuts text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 2
GROUP = 20_000
# Sequences of one full piece are numbered from here, beyond those of all groups.
FULL = 1 << 62


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold. The defaults for documents and attention never bind."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024


def byte_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """The vocabulary of a byte-level BPE file as bytes to id, which is also the merge order.

    Such files spell each byte as one printable character: printable Latin-1
    characters stand for themselves, the other bytes, in order, for U+0100 and on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    model = json.loads(tokenizer_json)
    special = {t["content"] for t in model.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}


def added_tokens(tokenizer_json: str) -> dict[str, int]:
    """The file's added tokens, which stay whole wherever a text spells them."""
    return {t["content"]: t["id"] for t in json.loads(tokenizer_json).get("added_tokens", [])}


def read_text(spark, path: str) -> str:
    """A small file from any storage Spark reads, or from this machine."""
    if os.path.isfile(path):
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def token_pieces(documents: DataFrame, tokenizer: str, length: int = 1024) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, ids): every document's tokens in pieces.

    A document is its tokens and an end token. Only longer ones than `length` are
    cut, into pieces of `length` with the remainder first. tokenizer: path of a
    byte-level BPE vocabulary file; it is read once and sent to the tasks.
    """
    spark = documents.sparkSession
    ship_package(spark)
    vocabulary = read_text(spark, tokenizer)
    shared = spark.sparkContext.broadcast((byte_ranks(vocabulary), added_tokens(vocabulary), vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        from tokenizers import Tokenizer

        merged, added, whole = shared.value
        encoder = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=merged, special_tokens=added)

        def encode(text: str) -> np.ndarray:
            try:
                return encoder.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                # Its pattern search gives up on white space without end; the slower library does not.
                return np.array(Tokenizer.from_str(whole).encode(text, add_special_tokens=False).ids, np.uint32)

        for batch in blocks(batches):
            row_of, piece_of, starts, pieces = [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(encode(text or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4", copy=False)
                cuts = [0, *range(len(ids) % length or length, len(ids), length), len(ids)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    row_of.append(row)
                    piece_of.append(piece)
                    starts.append(start)
                    pieces.append(ids[start:end])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(row_of, pa.int32())),
                "piece": pa.array(piece_of, pa.int32()),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array([len(x) for x in pieces], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(x.tobytes()) for x in pieces], pa.int64()),
                "ids": pa.array([x.view("<i4") for x in pieces], pa.list_(pa.int32())),
            })

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
    )


def best_fit(lengths: np.ndarray, capacity: Capacity, choose: str = "residual_norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    Among the open sequences where every capacity suffices, `residual_norm` takes the
    one left with the smallest vector of remaining shares, `dot_product` the one whose
    remaining shares weigh most against the piece's. Ties go to the oldest sequence.
    A piece too large for an empty sequence gets one of its own.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=np.float64)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    smallest = int(lengths.min(initial=capacity.tokens))
    left = np.zeros((len(lengths), 3))
    number = np.zeros(len(lengths), np.int64)
    used, made = 0, 0
    for at in order.tolist():
        size = int(lengths[at])
        need = np.array([size, 1, size * size], dtype=np.float64)
        fits = np.flatnonzero((left[:used, 0] >= size) & (left[:used, 1] >= 1) & (left[:used, 2] >= need[2]))
        if len(fits):
            if choose == "dot_product":
                best = fits[np.argmax((left[fits] / full) @ (need / full))]
            else:
                best = fits[np.argmin((((left[fits] - need) / full) ** 2).sum(axis=1))]
        else:
            best = used
            left[best], number[best] = full, made
            used, made = used + 1, made + 1
        sequence[at] = number[best]
        offset[at] = capacity.tokens - left[best, 0]
        left[best] -= need
        if left[best, 0] < smallest or left[best, 1] < 1 or left[best, 2] < smallest * smallest:
            used -= 1
            left[best], number[best] = left[used], number[used]
    return sequence, offset


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), group: int = GROUP,
         choose: str = "residual_norm") -> DataFrame:
    """The pieces with sequence_id and offset: which sequence holds each, and from where.

    pieces: (doc_id, piece, length, ...) with unique names, none of them sequence_id
    or offset. Every row is placed once, repeated rows too. Full pieces need no search.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    short = pieces.where(F.col("length") < capacity.tokens)
    full = pieces.where(F.col("length") >= capacity.tokens)
    groups = max(1, -(-short.count() // group))
    columns = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        dealt = [batch for batch in batches if len(batch)]
        if not dealt:
            return
        table = pa.Table.from_batches(dealt).sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = best_fit(table.column("length").to_numpy(), capacity, choose)
        first = TaskContext.get().partitionId() << 40
        for name, values in (("sequence_id", sequence + first), ("offset", offset)):
            table = table.append_column(name, pa.array(values))
        yield from table.to_batches(max_chunksize=10_000)

    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long"
    dealt = short.repartition(groups, F.xxhash64("doc_id", "piece", "length"))
    alone = full.withColumn("sequence_id", F.lit(FULL) + F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    return dealt.mapInArrow(run, schema).select(*columns, "sequence_id", "offset").unionByName(alone)


def packed_documents(documents: DataFrame, tokenizer: str, capacity: Capacity = Capacity()) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every piece.

    documents: (doc_id, text); other columns are ignored. A null or empty text is a
    document of its end token alone. Repeated rows are packed like any other.
    """
    folder = new_run_folder(documents.sparkSession, "pieces")
    token_pieces(documents, tokenizer, capacity.tokens).drop("ids").write.parquet(folder)
    return pack(documents.sparkSession.read.parquet(folder), capacity)


def document_packing(spark, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packed_documents(load(spark, data_dir, "documents"), path)

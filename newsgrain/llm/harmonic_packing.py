"""Harmonic packing: whole documents in classes of one over k of a sequence.

A document of more than 1/(k+1) and at most 1/k of a sequence belongs to class k, and k
such documents always fit into one sequence. So a sequence takes a fixed number of
documents of one class, without any search. The room that is left is filled with pieces
of a few documents, the longest ones, which are cut for it. What remains of them ends in
sequences whose length is a power of two. No sequence needs padding.

Every task tokenizes and packs its own documents, block by block: nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgrain.llm.packing import read_text
from newsgrain.llm.words import blocks
from newsgrain.session import ship_package
from newsgrain.sources.tables import load

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
CAPACITY = 4096
# Tokens packed together; a longer document is packed alone.
BLOCK_TOKENS = 1 << 22
# Encoded words that a worker remembers before it starts afresh.
REMEMBERED = 500_000

LATIN = "".join(chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7))
SMALL = "".join(sorted({c.lower() for c in LATIN}))


class WordEncoder:
    """Token ids of whole texts for a tokenizer that encodes every word by itself.

    Such a tokenizer drops white space, so a text's ids are those of its words in a
    row, and each different word is encoded once. Words of Latin letters are cut here;
    all others, and texts that spell an added token, go through the tokenizer itself.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.plain = re.compile(f"[!-~{LATIN}]+").fullmatch
        self.cut = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[a-z{SMALL}]+|[0-9]|[^a-z0-9{SMALL}]+").findall
        sample = "it's the 21st!?"
        if [shown for word in sample.split() for shown in self.cut(word)] != [s for s, _ in self._pieces(sample)]:
            raise ValueError("the tokenizer does not encode words one by one")
        self.shown = {ord(c): self._pieces(c)[0][0] for c in SMALL}
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _pieces(self, text: str):
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))

    def _part(self, shown: str) -> bytes:
        ids = self.parts.get(shown)
        if ids is None:
            ids = self.parts[shown] = array("I", [t.id for t in self.tokenizer.model.tokenize(shown)]).tobytes()
        return ids

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if self.plain(text):
            shown = [part.translate(self.shown) for part in self.cut(text.lower())]
        else:
            shown = [part for part, _ in self._pieces(text)]
        ids = self.words[word] = b"".join(map(self._part, shown))
        return ids

    def __call__(self, text: str) -> bytes:
        """The ids as unsigned 32-bit integers in a row."""
        if any(token in text for token in self.added):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self.words) > REMEMBERED:
            self.words.clear()
            self.parts.clear()
        known = self.words.get
        return b"".join([known(word) or self._word(word) for word in text.encode().split()])


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of a Python worker, which keeps the words it knows from task to task."""
    return WordEncoder(vocabulary)


def _binned(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence of each document, lengths ascending, or -1 where a class has too few to fill one."""
    kind = capacity // lengths
    first = np.flatnonzero(np.diff(kind, prepend=-1))
    place = np.arange(len(lengths)) - np.repeat(first, np.diff(first, append=len(lengths)))
    opens = place % kind == 0
    sequence = np.cumsum(opens) - 1
    full = np.bincount(sequence, minlength=1) == kind[opens] if len(lengths) else np.zeros(0, bool)
    number = np.where(full, np.cumsum(full) - 1, -1)
    return number[sequence], kind


def harmonic_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Rows (document, start, length, sequence, offset) that place every token once.

    lengths: tokens of each document, at least 1. Sequences are full or end at a power
    of two. Runs of `capacity` tokens at a document's head get sequences of their own.
    """
    whole = lengths // capacity
    heads = np.repeat(np.arange(len(lengths)), whole)
    run = np.arange(len(heads)) - np.repeat(np.cumsum(whole) - whole, whole)
    zero = np.zeros(len(heads), np.int64)
    rows = [np.column_stack([heads, run * capacity, zero + capacity, np.arange(len(heads)), zero])]
    made = len(heads)

    rest = lengths % capacity
    order = np.argsort(rest, kind="stable")
    order = order[np.count_nonzero(rest == 0):]
    size = rest[order]

    # Cut as few documents as fill the room that the others leave.
    fewest, enough = 0, len(size)
    while fewest < enough:
        cut = (fewest + enough) // 2
        sequence, _ = _binned(size[:len(size) - cut], capacity)
        kept = int(size[:len(size) - cut][sequence >= 0].sum())
        room = (int(sequence.max(initial=-1)) + 1) * capacity - kept
        if int(size.sum()) - kept >= room:
            enough = cut
        else:
            fewest = cut + 1
    sequence = np.full(len(size), -1)
    sequence[:len(size) - enough], _ = _binned(size[:len(size) - enough], capacity)
    stays = sequence >= 0
    bins = int(sequence.max(initial=-1)) + 1
    used = np.bincount(sequence[stays], size[stays], minlength=bins).astype(np.int64)
    before = np.cumsum(size[stays]) - size[stays]
    offset = before - np.repeat(np.cumsum(used) - used, np.bincount(sequence[stays], minlength=bins))
    document = order[stays]
    rows.append(np.column_stack([document, whole[document] * capacity, size[stays], made + sequence[stays], offset]))

    # One run of the cut documents' tokens against one run of all the room there is.
    document, size = order[~stays], size[~stays]
    spare = int(size.sum()) - int((capacity - used).sum())
    tail = [1 << bit for bit in reversed(range(capacity.bit_length())) if (spare % capacity) >> bit & 1]
    room = np.concatenate([capacity - used, np.full(spare // capacity, capacity), np.array(tail, np.int64)]).astype(np.int64)
    filled = np.concatenate([used, np.zeros(len(room) - bins, np.int64)])
    ends, room_ends = np.cumsum(size), np.cumsum(room)
    edges = np.union1d(np.union1d(ends, room_ends), [0]).astype(np.int64)
    left, length = edges[:-1], np.diff(edges)
    of = np.searchsorted(ends, left, side="right")
    into = np.searchsorted(room_ends, left, side="right")
    start = left - (ends - size)[of] + whole[document[of]] * capacity
    rows.append(np.column_stack([document[of], start, length, made + into, filled[into] + left - (room_ends - room)[into]]))
    return np.concatenate(rows)


def packed_sequences(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, start, length, doc_tokens, sequence_id, offset, ids) for every piece.

    documents: (doc_id, text); other columns are ignored. A document is its tokens and
    an end token; a null or empty text is its end token alone. ids holds the piece's
    tokens as unsigned little-endian 32-bit integers, as training files do. Repeated
    rows and rows without doc_id are packed like any other.
    tokenizer: path of the vocabulary file, which is read once and sent to the tasks.
    """
    spark = documents.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(read_text(spark, tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = word_encoder(vocabulary.value)
        end = array("I", [END_OF_DOCUMENT]).tobytes()
        next_sequence = TaskContext.get().partitionId() << 40
        names, texts, held = [], [], 0
        for batch in blocks(batches):
            names.append(batch.column("doc_id"))
            tokens = [encode(text or "") + end for text in batch.column("text").to_pylist()]
            texts += tokens
            held += sum(map(len, tokens)) // 4
            if held >= BLOCK_TOKENS:
                yield from placed(names, texts, next_sequence)
                next_sequence += held
                names, texts, held = [], [], 0
        if texts:
            yield from placed(names, texts, next_sequence)

    def placed(names: list[pa.Array], texts: list[bytes], first: int) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(text) // 4 for text in texts], np.int64)
        rows = harmonic_fit(lengths, capacity)
        doc_ids = pa.chunked_array(names, pa.int64()).combine_chunks()
        for part in np.array_split(rows, len(rows) // 10_000 + 1):
            document, start, length, sequence, offset = part.T
            ids = [texts[d][4 * s:4 * (s + n)] for d, s, n in zip(document.tolist(), start.tolist(), length.tolist(), strict=True)]
            yield pa.record_batch({
                "doc_id": doc_ids.take(pa.array(document)), "start": start, "length": length,
                "doc_tokens": lengths[document], "sequence_id": first + sequence, "offset": offset,
                "ids": pa.array(ids, pa.binary()),
            })

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )


def document_sequences(spark, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens, with a checksum of its ids."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = packed_sequences(load(spark, data_dir, "documents"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

"""Harmonic packing: every token once, no padding, and the tokenizer's own ids."""

import os

import numpy as np
import pytest

from newsgrain.llm.harmonic_packing import TOKENIZER, harmonic_fit, packed_sequences


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def check_places(pieces, lengths, capacity):
    """Pieces (document, start, length, sequence, offset) hold all tokens once and leave no padding."""
    documents, sequences = {}, {}
    for document, start, length, sequence, offset in pieces:
        assert length > 0
        documents.setdefault(document, []).append((start, length))
        sequences.setdefault(sequence, []).append((offset, length))
    for runs, totals in ((documents, lengths), (sequences, None)):
        for name, parts in runs.items():
            end = 0
            for start, length in sorted(parts):
                assert start == end
                end += length
            assert end == totals[name] if totals else end <= capacity and end & (end - 1) == 0
    assert documents.keys() == dict(lengths).keys()


@pytest.mark.parametrize("capacity", [1, 8, 64])
def test_every_token_has_one_place(capacity):
    pick = np.random.default_rng(capacity)
    for documents in (0, 1, 2, 7, 50, 400):
        lengths = pick.integers(1, 3 * capacity + 2, documents)
        check_places(harmonic_fit(lengths, capacity).tolist(), dict(enumerate(lengths.tolist())), capacity)


def test_most_documents_stay_whole():
    lengths = np.random.default_rng(1).integers(1, 1500, 5000)
    pieces = harmonic_fit(lengths)
    assert np.count_nonzero(np.bincount(pieces[:, 0]) == 1) > 0.85 * len(lengths)


def test_ids_are_those_of_the_tokenizer(spark, tokenizer):
    from tokenizers import Tokenizer

    texts = [
        "It's 12°C, DON'T panic!!", "", None, " \t\n ", "ΑΣ ΟΔΥΣΣΕΥΣ İstanbul é ́x", "a\x1cb\x85c d ½² \x00",
        "straße GROẞ ÀÉ×÷ 中文字 привет", "end<|endoftext|>of text", "x" * 9000, "word " * 9000, " " * 300_000 + "far",
    ]
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(None, "no id", 1), (3, "twice", 1), (3, "twice", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    pieces = packed_sequences(documents, tokenizer).collect()
    whole = Tokenizer.from_file(tokenizer)
    for i, text in enumerate(texts):
        if i == 3:
            continue
        ids = b"".join(bytes(p.ids) for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start))
        expected = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert {p.doc_tokens for p in pieces if p.doc_id == i} == {len(expected)}
    assert sum(p.length for p in pieces if p.doc_id == 3) == 1 + 2 * 2
    assert sum(p.length for p in pieces if p.doc_id is None) == 3


def test_no_documents(spark, tokenizer):
    assert packed_sequences(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0

"""Document operators against brute force on small rows made up for the test."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsgrain.llm import (
    decontaminate,
    masked_scores,
    near_duplicates,
    packing,
    quality_network,
    quality_rules,
    repeated_passages,
    secrets,
)
from newsgrain.llm.words import split_words

SCHEMA = "doc_id long, text string, n_chars long, items string, window long, band long"
OPERATORS = {
    "contamination": lambda d, tmp: decontaminate.contamination(d, d.selectExpr("doc_id AS item_id", "text")),
    "near duplicates": lambda d, tmp: near_duplicates.near_duplicate_groups(d),
    "passages": lambda d, tmp: repeated_passages.without_repeats(d),
    "secrets": lambda d, tmp: secrets.find_secrets(d, f"{tmp}/ledger"),
    "masked": lambda d, tmp: secrets.without_secrets(d, f"{tmp}/ledger"),
    "rules": lambda d, tmp: quality_rules.judged(d, d),
    "network": lambda d, tmp: quality_network.score(d, quality_network.Network.random()),
    "likelihood": lambda d, tmp: masked_scores.score(
        d, vocabulary := masked_scores.count_words(d), masked_scores.train(d, vocabulary)
    ),
}


def prose(seed, words=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, t, len(t or ""), "x", 1, 2) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, an empty text, repeated rows, a repeated id, white space, a long text."""
    long_text = prose(1, 30_000)
    return table(spark, [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (4, prose(2)), (None, prose(2)),
                         (None, None), (7, long_text), (8, long_text + " end")])


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_are_all_returned(odd, tmp_path, name):
    got = OPERATORS[name](odd, tmp_path).select("doc_id").collect()
    assert Counter(r[0] for r in got) == Counter(r[0] for r in odd.select("doc_id").collect())


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_no_rows(odd, tmp_path, name):
    assert OPERATORS[name](odd.limit(0), tmp_path).count() == 0


def test_near_copies_share_a_group_and_others_do_not(spark):
    base = prose(3, 200)
    rows = [(5, base), (3, base.upper()), (9, base + " more words here"), (1, prose(4, 200)), (2, base[:400])]
    got = {r["doc_id"]: (r["component_id"], r["kept"]) for r in near_duplicates.near_duplicate_groups(table(spark, rows)).collect()}
    assert got == {5: (3, False), 3: (3, True), 9: (3, False), 1: (1, True), 2: (2, True)}


def test_sketches_merge_and_estimate():
    draw = np.random.default_rng(1).integers(0, 2**63, 3000, dtype=np.uint64)
    left, right = draw[:2400], draw[600:]
    sketches = [near_duplicates.sketch(x) for x in (left, right, draw)]
    assert (near_duplicates.merged(*sketches[:2]) == sketches[2]).all()
    sizes = np.array([2400.0])
    assert abs(near_duplicates.estimate(sketches[0][None], sketches[1][None], sizes, sizes)[0] - 0.6) < 0.1


def test_only_later_documents_lose_a_shared_passage(spark):
    passage = prose(5, 20)
    rows = [(2, f"{prose(6)} {passage}"), (1, f"{passage} {prose(7)}"), (3, " ".join(passage.split()[:12]))]
    got = {r["doc_id"]: r["n_removed"] for r in repeated_passages.without_repeats(table(spark, rows)).collect()}
    assert got == {1: 0, 2: 20, 3: 0}


def test_benchmark_passages_are_found_in_parts_and_cut_out(spark):
    items = spark.createDataFrame([(1, prose(8, 12)), (2, "short item"), (3, None)], "item_id long, text string")
    documents = table(spark, [(1, f"Start {prose(8, 12).upper()}, end."), (2, "a SHORT, item!"), (3, prose(9))])
    found = decontaminate.contamination(documents, items, block_windows=1).collect()
    assert {r["doc_id"]: (r["items"], [tuple(s) for s in r["spans"]]) for r in found} == {
        1: (["1"], [(1, 13)]), 2: (["2"], [(1, 3)]), 3: ([], [])
    }
    cut = {r["doc_id"]: r["text"] for r in decontaminate.remove_contaminated(documents, items, spans_only=True).collect()}
    assert cut == {1: "Start , end.", 2: "a !", 3: prose(9)}
    assert [r["doc_id"] for r in decontaminate.remove_contaminated(documents, items).collect()] == [3]


def test_overlapping_passages_are_cut_whole_in_one_part_or_several(spark):
    words = prose(12, 20).split()
    items = spark.createDataFrame([(1, " ".join(words[:12])), (2, " ".join(words[8:]))], "item_id long, text string")
    documents = table(spark, [(1, f"Start {' '.join(words)} end"), (2, None), (3, prose(9))])
    for block_windows in (1, 1000):
        cut = decontaminate.remove_contaminated(documents, items, spans_only=True, block_windows=block_windows)
        assert cut.columns == documents.columns
        assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in cut.collect()} == {
            1: ("Start  end", 10), 2: (None, 0), 3: (prose(9), len(prose(9)))
        }


def test_known_contents_are_not_scanned_again(spark, tmp_path):
    # An invented credential.
    rows = table(spark, [(1, "x password = hunter2222 y"), (2, "x password = hunter2222 y"), (3, "token: abc")])
    first = secrets.find_secrets(rows, f"{tmp_path}/one").collect()
    assert {r["doc_id"]: [(f["start"], f["end"]) for f in r["findings"]] for r in first} == {1: [(2, 23)], 2: [(2, 23)], 3: []}
    ledger = spark.read.parquet(f"{tmp_path}/one")
    assert ledger.count() == 2
    again = secrets.find_secrets(rows, f"{tmp_path}/two", ledger=ledger).collect()
    assert sorted(again, key=str) == sorted(first, key=str)
    assert spark.read.parquet(f"{tmp_path}/two").count() == 0
    assert secrets.without_secrets(rows, f"{tmp_path}/three").where("doc_id = 1").first()["text"] == "x [SECRET] y"


def test_sequences_respect_every_capacity():
    lengths = np.random.default_rng(2).integers(1, 500, 400)
    capacity = packing.Capacity(tokens=1024, documents=4, attention=300_000)
    for choose in ("residual_norm", "dot_product"):
        sequence, offset = packing.best_fit(lengths, capacity, choose)
        for s in np.unique(sequence):
            own = lengths[sequence == s]
            assert own.sum() <= 1024 and len(own) <= 4 and (own**2).sum() <= 300_000
            places = sorted(zip(offset[sequence == s].tolist(), own.tolist(), strict=True))
            assert [at for at, _ in places] == [sum(size for _, size in places[:k]) for k in range(len(places))]


def test_full_pieces_are_not_brought_together(spark):
    pieces = spark.range(0, 400, 1, 8).selectExpr("id AS doc_id", "0 AS piece", "IF(id % 10 = 0, 100L, 1024L) AS length")
    rows = packing.pack(pieces).withColumn("task", F.spark_partition_id()).collect()
    full, short = [r for r in rows if r["length"] == 1024], [r for r in rows if r["length"] == 100]
    assert (len(full), len(short)) == (360, 40)
    assert max(Counter(r["task"] for r in full).values()) <= 50
    assert len({r["sequence_id"] for r in full}) == 360 and {r["offset"] for r in full} == {0}
    assert Counter(r["sequence_id"] for r in short).most_common(1)[0][1] == 10
    assert not {r["sequence_id"] for r in full} & {r["sequence_id"] for r in short}


def test_pieces_hold_the_tokenizer_ids(odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.token_pieces(odd.where("doc_id = 7"), path).orderBy("piece").collect()
    want = [*tokenizer.encode(odd.where("doc_id = 7").first()["text"], add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
    assert [i for p in pieces for i in p["ids"]] == want
    assert all(p["length"] == 1024 for p in pieces[1:])


def test_added_tokens_inside_a_text_stay_whole(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    texts = ["one <|endoftext|> two", "<|endoftext|><|endoftext|>\n\n x  <|endoftext|>", "a<|endoftext|>b <|endoftext", "it's  <|endoftext|>  's"]
    pieces = packing.token_pieces(table(spark, list(enumerate(texts))), path).orderBy("doc_id").collect()
    assert [p["ids"][:-1] for p in pieces] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_the_byte_network_learns_from_labels():
    good, bad = [prose(s).encode() for s in range(150)], [prose(s).replace(" ", "## ").encode() for s in range(150)]
    labels = np.repeat([1.0, 0.0], 100).astype(np.float32)
    net = quality_network.fit(good[:100] + bad[:100], labels, 0.5)
    held = good[100:] + bad[100:]
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in held])))
    scores = quality_network.probability(net, np.frombuffer(b"".join(held), np.uint8), offsets)
    assert ((scores >= 0.5) == np.repeat([True, False], 50)).mean() > 0.95


def byte_scores(net, texts):
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    return quality_network.probability(net, np.frombuffer(b"".join(texts), np.uint8), offsets)


def test_a_text_scores_the_same_alone_and_between_others():
    net = quality_network.Network.random(5)
    texts = [b"", b"a", b"#### ####", b"", prose(20, 30_000).encode(), b"zz", *(prose(s, s % 5).encode() for s in range(40)), b""]
    alone = [byte_scores(net, [t])[0] for t in texts]
    assert byte_scores(net, texts) == pytest.approx(alone, abs=1e-5)
    assert byte_scores(net, texts[::-1]) == pytest.approx(alone[::-1], abs=1e-5)


@pytest.mark.parametrize("left", range(1, 5))
def test_a_text_that_just_passes_the_end_of_a_part_is_scored(left):
    rows = (1 << 15) + left
    text = prose(21, 40_000).encode()[:quality_network.STEP * (rows - quality_network.TAPS + 1)]
    net = quality_network.Network.random(5)
    chunks, _ = quality_network.chunked(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert len(chunks) == rows
    strongest = quality_network.responses(net, chunks)[:1 - quality_network.TAPS].max(axis=0)
    expected = 1 / (1 + np.exp(-(np.maximum(strongest, 0) @ net.weights + net.bias[0])))
    assert byte_scores(net, [text])[0] == pytest.approx(expected, abs=1e-5)


def test_slopes_do_not_depend_on_the_order_of_texts():
    net, texts = quality_network.Network.random(5), [prose(s, s % 4).encode() for s in range(24)]
    labels, weight = np.arange(24, dtype=np.float32) % 2, np.ones(24, np.float32)
    one = quality_network._gradient(net, texts, labels, weight)
    other = quality_network._gradient(net, texts[::-1], labels[::-1], weight)
    assert all(one[n] == pytest.approx(other[n], abs=1e-5) for n in one)


def test_words_in_their_usual_order_are_likelier(spark):
    usual = " ".join(["red green blue black white"] * 40)
    mixed = usual.split()
    random.Random(3).shuffle(mixed)
    documents = table(spark, [(i, usual) for i in range(60)])
    vocabulary = masked_scores.count_words(documents)
    net = masked_scores.train(documents, vocabulary)
    scored = masked_scores.score(table(spark, [(1, usual), (2, " ".join(mixed))]), vocabulary, net)
    first, second = (r["per_word"] for r in scored.orderBy("doc_id").collect())
    assert first > second + 0.5


def test_every_word_has_its_own_count(spark):
    words = sorted(set(prose(11, 20_000).split()))
    alike = {}
    for word, value in zip(words, (split_words(pa.array([" ".join(words)])).hashes >> np.uint64(44)).tolist(), strict=True):
        alike.setdefault(value, []).append(word)
    often, once = next(pair for pair in alike.values() if len(pair) == 2)
    others = " ".join([w for w in words if w not in (often, once)][:150] * 400)
    documents = table(spark, [(1, others), (2, " ".join([often] * 300)), (3, once)])
    single = table(spark, [(1, often), (2, once), (3, "neverseen"), (4, f"{often} {once} {once}")])
    results = []
    for common in (0, 10_000):
        vocabulary = masked_scores.count_words(documents, common)
        scored = masked_scores.score(single, vocabulary, masked_scores.WindowNetwork())
        results.append([r["log_likelihood"] for r in scored.orderBy("doc_id").collect()])
    assert results[0] == pytest.approx(results[1])
    assert results[0][0] > results[0][1] + 3


def test_slopes_are_the_same_in_small_parts(monkeypatch):
    net, texts = quality_network.Network.random(5), [prose(s, 40 * (s % 4)).encode() for s in range(12)]
    labels, weight = np.arange(12, dtype=np.float32) % 2, np.ones(12, np.float32)
    whole = quality_network._gradient(net, texts, labels, weight)
    monkeypatch.setattr(quality_network, "PART", 37)
    parts = quality_network._gradient(net, texts, labels, weight)
    assert all(np.allclose(whole[name], parts[name], atol=1e-5) for name in whole)


def test_the_longest_labelled_texts_are_left_out_of_a_full_sample(spark):
    documents = table(spark, [(i, prose(i, 20)) for i in range(20)] + [(20, "z" * 50_000)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(21)], "doc_id long, label int")
    bounded = quality_network.fit_on_labels(documents, labels, sample_bytes=10_000)
    without = quality_network.fit_on_labels(documents.where("doc_id < 20"), labels, sample_bytes=10_000)
    assert np.allclose(bounded.weights, without.weights)

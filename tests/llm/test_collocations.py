"""Fixed phrases against counts made word by word in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from newsgrain.llm import collocations as collocations_module
from newsgrain.llm.collocations import collocations, stored
from newsgrain.llm.phrase_trie import phrase_trie

DOCUMENTS = "doc_id long, lang string, text string"


def brute_force(rows, longest=3, least=10, share=50, top=2000):
    counts, totals = {}, Counter()
    for _, lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for at in range(len(words) - size + 1):
                    counts.setdefault(lang or "und", Counter())[tuple(words[at:at + size])] += 1
    found = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in phrases.items():
            score, cut = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            holders = (q for q in phrases if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))))
            if not any(100 * phrases[q] >= share * a for q in holders):
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def made_up_rows(count=400):
    pick = random.Random(3)
    words = ["New", "york", "city", "ÉTÉ", "été", "так", "a", "b", "a", "x-1", " "]
    marks = [" ", " ", " ", " ", "\t ", ", ", ".", "\n", "\r\n", "?"]
    rows = []
    for i in range(count):
        text = "".join(pick.choice(words) + pick.choice(marks) for _ in range(pick.choice([0, 1, 5, 40, 90])))
        rows.append((i, pick.choice(["en", "en", "fr", None, "und"]), pick.choice([text, text, text, text, None])))
    return rows + rows[:40]


def test_equals_plain_counting(spark, monkeypatch):
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, DOCUMENTS).repartition(5)
    expected = brute_force(rows)
    assert len(expected) > 100
    assert sorted(map(tuple, collocations(documents).collect())) == expected
    # Several small tries, longer phrases and a short list give the same as plain counting too.
    monkeypatch.setattr(collocations_module, "TRIE_PHRASES", 40)
    found = collocations(documents, longest=4, least=5, share=70, top=30).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, longest=4, least=5, share=70, top=30)


def test_trie_holds_many_phrases():
    pick = np.random.default_rng(2)
    keys = pick.integers(1, 2**63, 3000).astype(np.uint64)
    text = keys[np.minimum(pick.zipf(1.3, 60_000), 3000) - 1]
    pairs, times = np.unique(np.column_stack([text[:-1], text[1:]]), axis=0, return_counts=True)
    got = phrase_trie(pairs).counts(text, np.zeros(len(text), int))
    assert got.tolist() == times.tolist()


def test_no_phrases(spark):
    assert collocations(spark.createDataFrame([], DOCUMENTS)).count() == 0
    assert collocations(spark.createDataFrame([(1, "en", "one two three")], DOCUMENTS)).count() == 0


def test_long_texts_reach_tasks_in_small_batches(spark, tmp_path):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [batch.nbytes]})

    texts = spark.range(2000, numPartitions=1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    found = [row["bytes"] for row in stored(texts.mapInArrow(sizes, "bytes long"), str(tmp_path / "sizes")).collect()]
    assert sum(found) > 20_000_000
    assert max(found) < 5_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before

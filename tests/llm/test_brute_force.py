"""Whole results of the document operators against plain Python that follows their definitions.

All texts, passages and credentials below are made up for the test.
"""

import hashlib
import random
import re

import pytest

from newsgrain.llm import decontaminate, near_duplicates, packing, quality_rules, repeated_passages, secrets

WORD = re.compile(r"[^ \t-\r]+")
SECRETS = ['password = "hunter2hunter2"', "api_key:Ab/9+_-.x", "TOKEN='ab'", "AKIA" + "Q7" * 9, "0123456789abcdef" * 2, "secret=x"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts(seed=6):
    """Near and exact copies, shared passages, repeated lines, secrets, and odd texts."""
    pick = random.Random(seed)
    words = ["Über", "the", "a", "x-1", "#", "Ж", "and|or", *("".join(pick.choices("abcde", k=4)) for _ in range(200))]
    passages = [" ".join(pick.choices(words, k=pick.choice([9, 10, 14, 30]))) for _ in range(8)]
    texts = [None, "", " \n\t ", "One", "one", "one two three four", "ONE two three four", "a\n" * 30]
    for _ in range(40):
        parts = [" ".join(pick.choices(words, k=pick.choice([0, 5, 40, 120]))) for _ in range(3)]
        parts.insert(1, pick.choice([*passages, "", ""]))
        parts.insert(pick.randrange(4), pick.choice([*SECRETS, "", "", ""]))
        texts.append(pick.choice([" ", "\n", "\r\n"]).join(parts))
    for text in texts[8:30]:
        changed = text.split(" ")
        for _ in range(pick.choice([0, 1, 2, 4, 9])):
            changed[pick.randrange(len(changed))] = pick.choice(words)
        texts.append(" ".join(changed))
    pick.shuffle(texts)
    return dict(enumerate(texts, 1)), passages


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    texts, passages = made_up_texts()
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, "en", "web", len(text or "")) for i, text in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.repartition(3).write.parquet(f"{folder}/documents.parquet")
    items = {str(i): p.upper() for i, p in enumerate(passages)} | {"short": "two three", "none": " - ", "null": None}
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, items


def shingles(text):
    words = WORD.findall(lower(text))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_of(texts):
    """The smallest id that links of at least 75 in 100 common shingles reach from each text."""
    sets = {i: shingles(text) for i, text in texts.items()}
    reached = {i: i for i in texts}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(reached[a], reached[b])
            changed |= reached[a] != reached[b]
            reached[a] = reached[b] = low
    return {i: (len(sets[i]), reached[i], reached[i] == i) for i in texts}


@pytest.mark.parametrize("block", [256, 2])
def test_near_duplicate_groups(spark, made_up, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    folder, texts, _ = made_up
    got = near_duplicates.near_duplicate_documents(spark, folder).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == groups_of(texts)


@pytest.mark.parametrize("block", [256, 3])
def test_pages_of_one_template(spark, monkeypatch, block):
    """Many pages share most of their words; some of them are near copies, others are just below."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    pick = random.Random(2)
    frame = " ".join(f"menu{i}" for i in range(200))
    own = [" ".join(f"w{pick.randrange(10**6)}" for _ in range(60)) for _ in range(40)]
    texts = dict(enumerate((f"{frame} {text}" for text in own), 1))
    for i in range(41, 71):
        words = texts[pick.randrange(1, 41)].split()
        for _ in range(pick.choice([1, 4, 6, 8])):
            words[pick.randrange(len(words))] = f"new{i}"
        texts[i] = " ".join(words)
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(documents).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == groups_of(texts)


def test_benchmark_windows(spark, made_up):
    folder, texts, items = made_up
    words_of = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items.items():
        words = words_of.findall(lower(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item)
    expected = {}
    for i, text in texts.items():
        words, hit, found = words_of.findall(lower(text)), set(), set()
        for window, named in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= named
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[i] = (len(words), len(hit), len(found), digest, bool(hit))
    got = decontaminate.benchmark_contamination(spark, folder).collect()
    columns = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in got} == expected


def test_repeated_passages(spark, made_up):
    folder, texts, _ = made_up
    first, expected = {}, {}
    for i in sorted(texts):
        words, covered = WORD.findall(texts[i] or ""), set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at:at + 13]), i) < i:
                covered |= set(range(at, at + 13))
        kept = " ".join(w for at, w in enumerate(words) if at not in covered)
        expected[i] = (len(words), len(covered), hashlib.sha256(kept.encode()).hexdigest())
    got = repeated_passages.documents_without_repeats(spark, folder).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in got} == expected
    assert sum(removed for _, removed, _ in expected.values()) > 100


def test_secrets(spark, made_up):
    folder, texts, _ = made_up
    kinds = {
        "assign": re.compile(r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
                             r"""|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        "access": re.compile(r"AKIA[A-Z0-9]+"),
        "hex": re.compile(r"[0-9a-f]+"),
    }
    least = {"assign": 6, "access": 20, "hex": 24}
    expected = {}
    for i, text in texts.items():
        spans = [
            (m.start(), order, kind, m.end()) for order, (kind, pattern) in enumerate(kinds.items())
            for m in pattern.finditer(text or "") if len(m[2] if kind == "assign" else m[0]) >= least[kind]
        ]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        expected[i] = (*(sum(s[2] == kind for s in spans) for kind in kinds), hashlib.sha256(listed.encode()).hexdigest())
    got = secrets.document_secrets(spark, folder).collect()
    assert {r["doc_id"]: (r["n_assign"], r["n_access"], r["n_hex"], r["base_sha256"]) for r in got} == expected


def test_quality_rules(spark, made_up):
    folder, texts, _ = made_up
    spark.createDataFrame([(i, i % 2, 0) for i in texts], "doc_id long, quality int, toxic int").write.mode("overwrite").parquet(
        f"{folder}/labels.parquet")
    expected = {}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[at:at + 8]) for at in range(len(words) - 7)]
        repeated = {at + k for at, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        expected[i] = (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
                       len(lines) - len(set(lines)), len(repeated), failed)
    got = quality_rules.document_quality_rules(spark, folder).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in got} == expected
    assert not any(r["kept"] for r in got if r["base_failed"])


def test_white_space_without_end_is_packed(spark):
    import os

    import numpy as np
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    texts = {1: "a" + " " * 1_000_000 + "b", 2: "\n" * 1_000_000}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    pieces = packing.token_pieces(documents, path).orderBy("doc_id", "piece").collect()
    whole = Tokenizer.from_file(path)
    for doc_id, text in texts.items():
        ids = np.concatenate([p["ids"] for p in pieces if p["doc_id"] == doc_id])
        assert ids.tolist() == [*whole.encode(text, add_special_tokens=False).ids, packing.END_OF_DOCUMENT]

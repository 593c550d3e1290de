"""The prefix tree against a tree built turn by turn in plain Python."""

import hashlib
import random

from newsgrain.llm.conversation_tree import conversation_blocks, prefix_tree, tree_report

TURNS = "conv_id long, turn int, role string, text string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for path, found in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(c for c in found if len(conversations[c]) == len(path)))
        parent = min(members[path[:-1]]) if path else None
        rows.add((min(found), len(path), parent, len(found), len(children), len(leaves), saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_equals_a_tree_built_turn_by_turn(spark):
    # Made-up chat turns: few different ones, so that conversations share openings of all lengths.
    pick = random.Random(5)
    said = [("user", "да"), ("assistant", "no"), ("user", ""), ("", "ok then"), ("assistant", "no")]
    conversations = {c: [pick.choice(said) for _ in range(pick.choice([0, 1, 2, 3, 4, 5, 9, 14]))] for c in range(300)}
    conversations |= {c: [("user", "hello")] * 8 for c in range(300, 340)}
    rows = [(c, n, role, text) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = tree_report(spark.createDataFrame(rows, TURNS), ids)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, brute_force(conversations)))


def test_odd_rows(spark):
    # Made-up chat turns with nulls, a repeated row and a column of a clashing name.
    rows = [
        (1, 0, "user", "a", 9), (1, None, None, None, 9),
        (2, None, "", "", 9), (2, 1, "user", "a", 9), (2, 1, "user", "a", 9),
        (None, 0, "user", "a", 9),
    ]
    turns = spark.createDataFrame(rows, TURNS + ", depth int")
    tree = [(r.depth, r.conv_id, r.n_convs, r.n_children) for r in prefix_tree(conversation_blocks(turns)).collect()]
    assert sorted(tree) == [(0, 1, 2, 1), (1, 1, 2, 1), (2, 1, 2, 1), (3, 2, 1, 0)]


def test_no_conversations(spark):
    assert tree_report(spark.createDataFrame([], TURNS)).count() == 0

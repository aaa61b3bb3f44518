"""The tree of shared beginnings against one built turn by turn, on chat turns made up for the tests."""

import random

import pytest

from sensorwatch.llm.prefix_trie import conversation_paths, prefix_trie


def tree(conversations):
    members, below = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for node in members:
        if node:
            below.setdefault(node[:-1], []).append(node)

    def totals(node):
        parts = [totals(n) for n in below.get(node, [])]
        own = (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(below.get(n, [])), *totals(n)) for n, m in members.items()}


@pytest.mark.parametrize("n, slice_turns", [(0, 10), (1, 10), (60, 10**6), (250, 40)])
def test_nodes(spark, n, slice_turns):
    pick = random.Random(n)
    conversations = {c: [(pick.choice(["user", "bot"]), pick.choice(["a b", "c", "d e f", ""])) for _ in range(pick.choice([0, 1, 2, 3, 5, 5, 12]))]
                     for c in pick.sample(range(1000), n)}
    rows = [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    paths = conversation_paths(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    got = prefix_trie(paths, slice_turns).collect()
    assert len(got) == len(set(got)) and {tuple(r)[:7] for r in got} == tree(conversations)
    assert sum(r["path_id"] is not None for r in got) == len({tuple(t) for t in conversations.values()})


def test_odd_turns(spark):
    rows = [(1, None, None, "x y"), (1, 1, "", None), (2, 1, None, ""), (2, None, "", "x y"), (3, 5, "x", "y"), (4, 5, None, "xy"), (5, 2, "a", "b"), (5, 2, "a", "b"), (5, 2, "a", "c"),
            (6, 2, "a", "c"), (6, 2, "a", "b"), (6, 2, "a", "b")]
    got = {tuple(r)[:7] for r in prefix_trie(conversation_paths(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    # 1 and 2 are alike, since null and empty are; 3 and 4 are not; 5 and 6 hold the same turns with one number.
    assert {(r[0], r[1], r[3]) for r in got} == {(1, 0, 6), (1, 1, 2), (1, 2, 2), (3, 1, 1), (4, 1, 1), (5, 1, 2), (5, 2, 2), (5, 3, 2)}

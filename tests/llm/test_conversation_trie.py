"""The prefix trie against a brute-force one."""

import hashlib
from collections import defaultdict

import pytest

from cabflow.llm.conversation_trie import NODE_COLUMNS, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_trie(conversations):
    """Nodes of a dictionary from conversation id to its list of (role, text)."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    below = defaultdict(list)
    for path in members:
        for depth in range(len(path) + 1):
            below[path[:depth]].append(path)
    parents = {path[:-1] for path in members if path}
    nodes = []
    for path, ids in members.items():
        ends = sorted(i for i in ids if len(conversations[i]) == len(path))
        nodes.append(
            (
                min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
                sum(len(p) == len(path) + 1 for p in below[path]),
                sum(p not in parents for p in below[path]),
                sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below[path] if p),
                hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return sorted(nodes, key=lambda n: n[:2])


def rows_of(conversations):
    return [(c, k, role, text, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]


def nodes_of(trie):
    return sorted(map(tuple, trie.select(*NODE_COLUMNS).collect()), key=lambda n: n[:2])


# Made-up chat turns: copies, a common opening, one long conversation, one without turns.
def made_up():
    conversations = {}
    for c in range(60):
        opening = [("system", "Be brief.")] * (c % 3 > 0) + [("user", f"hello {c % 4}é")]
        conversations[c * 977 % 4999] = opening + [("assistant", f"answer {c % 7 * (k + 1) % 5}") for k in range(c % 6)]
    conversations[7001] = [("user", f"again {k}") for k in range(300)]
    conversations[7002] = conversations[7001][:250]
    conversations[7003] = []
    return conversations


@pytest.mark.parametrize("max_subtree_turns", [200_000, 12])
def test_trie_equals_brute_force(spark, max_subtree_turns):
    conversations = made_up()
    if max_subtree_turns < 100:  # the long ones would be peeled one depth at a time
        conversations = {c: turns[:7] for c, turns in conversations.items()}
    rows = spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert nodes_of(conversation_trie(rows, ids, max_subtree_turns)) == brute_trie(conversations)


def test_missing_values_and_repeated_turns(spark):
    rows = [(1, None, None, "b", ""), (1, 1, "user", None, ""), (2, 5, "", "b", ""), (2, 6, "user", "", ""), (None, 1, "user", "x", "")]
    rows += [(3, 1, "user", "same", ""), (3, 1, "user", "same", "")]
    expected = {1: [("", "b"), ("user", "")], 2: [("", "b"), ("user", "")], 3: [("user", "same")] * 2}
    assert nodes_of(conversation_trie(spark.createDataFrame(rows, SCHEMA))) == brute_trie(expected)
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0

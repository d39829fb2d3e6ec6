"""The trie of conversations against one built from plain dictionaries; all turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from parley.llm.prefix_trie import RadixTree, conversation_trie, turn_ids

FIELDS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        children = [other for other in subtree if len(other) == len(node) + 1]
        leaves = [a for a in subtree if not any(b[: len(a)] == a and len(b) > len(a) for b in subtree)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in subtree if other)
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.append((ids[0], len(node), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("block_turns", [1, 7, 200_000])
def test_nodes_equal_a_plain_trie(spark, block_turns):
    rng = random.Random(block_turns)
    turns = [(role, "x" * size) for role in ("user", "assistant", "") for size in (0, 1, 5)]
    made: dict[int, list] = {}
    for conv_id in range(150):
        shared = made[rng.randrange(conv_id)] if conv_id and rng.random() < 0.7 else []
        made[conv_id] = shared[: rng.randint(0, 9)] + [rng.choice(turns) for _ in range(rng.choice([0, 0, 1, 2, 9]))]
    made |= {conv_id: made[3] for conv_id in range(200_000, 200_040)}
    rows = [(c, i, role or None, text or None, "extra") for c, said in made.items() for i, (role, text) in enumerate(said)]
    rows.append((None, 0, "user", "lost", "extra"))
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string").repartition(5)
    everyone = spark.createDataFrame([(c,) for c in made], "conv_id long")
    found = conversation_trie(turn_ids(frame), everyone, block_turns).select(*FIELDS).collect()
    assert sorted(map(tuple, found), key=str) == plain_trie(made)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie(turn_ids(empty)).count() == 0


def test_layouts_grow_and_keep_every_string():
    tree = RadixTree()
    strings = [bytes([a]) + b"shared" + bytes([b]) for a in (1, 2) for b in range(256)] + [b"", bytes([1]) + b"sha"]
    for string in strings:
        tree.add(string)
    assert {tree.strings[node.own] for node, _, _ in tree.walk() if node.own is not None} == set(strings)
    assert {type(node.children).__name__ for node, _, _ in tree.walk()} == {"FewChildren", "AllChildren"}

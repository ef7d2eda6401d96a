"""The conversation trie against a plain one, on made-up chat turns."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from merchlens.llm import conversation_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string, node int"


def _conversations():
    """Shared openings, much repeated conversations, prefixes of others, one very long, and odd rows."""
    draw = random.Random(8)
    turns = [(role, text) for role in ("user", "assistant", None) for text in ("hello there", "one  more\tword", "", None)]
    rows = [[draw.choice(turns[:5]) for _ in range(draw.randint(0, 5))] for _ in range(300)]
    long = [draw.choice(turns) for _ in range(200)]
    rows += [[turns[0], turns[1]]] * 150 + [long, long[:130], [*long[:129], ("user", "else")], long, None, [None, turns[0]]]
    return [(7 * i % 1009, row, "kept out", 1) for i, row in enumerate(rows)] + [(None, [turns[0]], "", 0), (7, rows[1], "", 0)]


def _brute_force(rows):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns, *_ in rows:
        if conv is None:
            continue
        path = tuple((turn[0] or "", turn[1] or "") if turn else ("", "") for turn in turns or [])
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            children[path[:depth]] |= {path[: depth + 1]} if depth < len(path) else set()
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(WORD.findall(path[-1][1])) if path else 0
    return sorted(
        (
            min(convs), len(path), min(members[path[:-1]]) if path else -1, len(convs), len(children[path]), leaves[path], saved[path],
            sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest(),
        )
        for path, convs in members.items()
    )


@pytest.mark.parametrize("shard_turns", [1_000_000, 40], ids=["some shards", "many shards"])
def test_equals_plain_trie(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    rows = _conversations()
    got = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(tuple(-1 if value is None else value for value in row) for row in got.collect()) == _brute_force(rows)


def test_empty_table_and_lone_root(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    root = conversation_trie.prefix_trie(spark.createDataFrame([(5, [], "", 0)], SCHEMA)).collect()
    assert [tuple(row) for row in root] == [(5, 0, None, 1, 0, 1, 0, sha256(b"5").hexdigest())]


def test_gathers_turns_in_order(spark):
    rows = [(1, 2, "b", "late"), (1, None, None, "first"), (1, 2, "a", None), (2, 0, "user", "only"), (None, 0, "user", "lost")]
    got = conversation_trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    turns = {row.conv_id: [tuple(turn) for turn in row.turns] for row in got.collect()}
    assert turns == {1: [("", "first"), ("a", ""), ("b", "late")], 2: [("user", "only")]}

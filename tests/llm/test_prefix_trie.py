"""The prefix trie against one built from dictionaries."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from parcelvault.llm import prefix_trie
from parcelvault.llm.prefix_trie import Parentheses

TURNS = "conv_id long, turn long, role string, text string, path string, key int, step int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * words
    return [(min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, own in members.items()]


def test_closing_places():
    rng = random.Random(5)
    for _ in range(200):
        opens, depth = [True], 1
        while depth:
            up = rng.random() < (0.5 if len(opens) < 60 else 0.3)
            opens.append(up)
            depth += 1 if up else -1
        stack, close = [], {}
        for k, up in enumerate(opens):
            if up:
                stack.append(k)
            else:
                close[stack.pop()] = k
        places = np.flatnonzero(opens)
        assert Parentheses(np.array(opens)).close(places).tolist() == [close[p] for p in places.tolist()]


@pytest.mark.parametrize("shard", [1, 7, 60, 1 << 19])
def test_trie_equals_plain_one(spark, monkeypatch, shard):
    """Made-up conversations of few different turns, so that many start alike."""
    rng = random.Random(shard)
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "no  no", "a\x0bb c", "é \x00"]))
    conversations = {c * 40000 + 3: [say() for _ in range(rng.choice([0, 1, 2, 3, 9]))] for c in range(120)}
    for c in range(40):
        conversations[10**7 + c] = [("user", "yes"), ("user", "same")]
    conversations[5] = [("user", "yes")] * 300
    rows = [(c, k, r or None, t or None, "x", 1, 2) for c, turns in conversations.items() for k, (r, t) in enumerate(turns, 1)]
    rows = [(c, None if k == 1 else k, *rest) for c, k, *rest in rows] + [(None, 1, "user", "nobody's", None, None, None)]
    rng.shuffle(rows)
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    turns = spark.createDataFrame(rows, TURNS)
    got = prefix_trie.prefix_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_trie(conversations), key=str)


def test_repeated_rows_are_turns(spark):
    turns = spark.createDataFrame([(1, 1, "user", "a b")] * 2 + [(2, 1, "user", "a b")], "conv_id long, turn long, role string, text string")
    got = sorted(tuple(r)[:7] for r in prefix_trie.prefix_trie(turns).collect())
    assert got == sorted(r[:7] for r in plain_trie({1: [("user", "a b")] * 2, 2: [("user", "a b")]}))


def test_no_rows(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []

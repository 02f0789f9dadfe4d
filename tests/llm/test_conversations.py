from __future__ import annotations

import hashlib
import random

import pytest

from pitchline.llm import conversations
from pitchline.llm.conversations import prefix_trie


def brute_force(dialogues):
    members = {}
    for i, turns in dialogues.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(i)
    out = set()
    for node, ids in members.items():
        below = [m for m in members if m[:len(node)] == node]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        leaves = sum(all(o[:len(m)] != m or o == m for o in members) for m in below)
        ends = ",".join(map(str, sorted(i for i in ids if dialogues[i] == node)))
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                 sum(len(m) == len(node) + 1 for m in below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block", [3, 40, 10_000])  # blocks so small that most nodes reach beyond theirs
def test_trie_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block)
    monkeypatch.setattr(conversations, "IDS_AT_ONCE", 2)
    random.seed(block)
    # Made-up turns.
    said = [("user", "hi"), ("user", "né"), ("bot", ""), ("bot", "hi"), ("", "x:y")]
    dialogues = {i: tuple(random.choice(said[:3 if i % 2 else 5]) for _ in range(random.randint(0, 5))) for i in range(100)}
    dialogues |= {200 + i: (said[0],) * 4 for i in range(30)} | {300: (said[1],) * 60}
    rows = [(i, t, r or None, x or None, 0) for i, turns in dialogues.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "hi", 0)], "conv_id long, turn long, role string, text string, node int")
    found = prefix_trie(turns.repartition(3), spark.createDataFrame([(i,) for i in dialogues], "conv_id long")).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == brute_force(dialogues)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0

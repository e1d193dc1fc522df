"""The trie of conversations against one built from the definition, on turns that are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from callcast.llm import prefix_trie

_pick = random.Random(8)
CONVERSATIONS = {c: [("user" if k % 2 else "system", _pick.choice(["hello", "héllo", ""])) for k in range(_pick.choice([1, 2, 3, 5, 9]))] for c in range(80)}
CONVERSATIONS |= {100 + c: CONVERSATIONS[3] for c in range(40)}
CONVERSATIONS |= {200 + c: [("user", "long")] * 11 + [("assistant", str(c % 3))] * c for c in range(6)}
CONVERSATIONS |= {300: [], 301: []}


def _expected() -> set[tuple]:
    members, children = collections.defaultdict(list), collections.defaultdict(set)
    for conv, turns in CONVERSATIONS.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(node[-1][1].encode()) * (len(members[node]) - 1) if node else 0)
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node]))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(conv, None if k == 0 else k, role, text or None, 0) for conv, turns in CONVERSATIONS.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node int").repartition(4)
    return turns, spark.createDataFrame([(conv,) for conv in CONVERSATIONS], "conv_id long")


@pytest.mark.parametrize("group_turns", [1, 50, 100_000])
def test_nodes(tables, monkeypatch, group_turns):
    """Groups of any size, peeled turn by turn or several turns at once, give the same nodes."""
    monkeypatch.setattr(prefix_trie, "GROUP_TURNS", group_turns)
    nodes = prefix_trie.build_trie(*tables).nodes.drop("node", "parent").collect()
    assert len(nodes) == len(set(nodes)) and {tuple(node) for node in nodes} == _expected()


def test_where_conversations_end(tables):
    trie = prefix_trie.build_trie(*tables)
    digests = prefix_trie.digest_ends(trie.ends).join(trie.nodes, "node").collect()
    ends = collections.defaultdict(list)
    for conv, turns in CONVERSATIONS.items():
        ends[tuple(turns)].append(conv)
    want = {(len(turns), hashlib.sha256(",".join(map(str, sorted(convs))).encode()).hexdigest()) for turns, convs in ends.items()}
    assert len(digests) == len(ends) and {(r["depth"], r["ends_sha256"]) for r in digests} == want


def test_no_conversations(tables):
    trie = prefix_trie.build_trie(tables[0].limit(0))
    assert trie.nodes.count() == 0 and prefix_trie.digest_ends(trie.ends).count() == 0

"""The prefix trie against one built from nested prefixes in plain Python."""

import hashlib
import random
import re

import pytest

from landledger.llm.prefix_trie import conversation_paths, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, digest string, words string, path string"


def plain_trie(rows, turnless=()):
    """All nodes of ``rows`` (conversation, turn, role, text) by smallest conversation and depth."""
    turns = {conv: [] for conv in turnless}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(t[2:] for t in sorted(each)) for conv, each in turns.items()}
    members = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    nodes = {}
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        saved = sum((len(members[b]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", b[-1][1])) for b in below if b)
        ends = ",".join(str(c) for c in sorted(convs) if paths[c] == node)
        nodes[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(convs),
            sum(len(b) == len(node) + 1 for b in below),
            sum(not any(len(o) > len(b) and o[: len(b)] == b for o in below) for b in below),
            saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return nodes


def trie(spark, rows, turns_per_shard):
    # Columns named like the operator's own must not disturb it.
    conversations = spark.createDataFrame([(*row, "a", "b", "c") for row in rows], SCHEMA)
    found = prefix_trie(conversation_paths(conversations), turns_per_shard).collect()
    nodes = {(r.conv_id, r.depth): tuple(r)[2:] for r in found}
    assert len(nodes) == len(found)
    return nodes


@pytest.fixture(scope="module")
def turns():
    """Made-up conversations: many share their first turns, and one of them is a third of all."""
    rng = random.Random(11)
    rows = []
    for conv in range(150):
        same = conv % 3 == 0
        for turn in range(4 if same else rng.randrange(1, 7)):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", "the same words" if same else f"turn {rng.randrange(2)}"))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("turns_per_shard", [5, 60, 1_000_000])
def test_nodes_match_a_plain_trie(spark, turns, turns_per_shard):
    assert trie(spark, turns, turns_per_shard) == plain_trie(turns)


def test_unusual_turns(spark):
    # Made-up turns with nulls, repeats and a very long text.
    rows = [
        (7, None, "user", "first"),
        (7, 0, None, None),
        (7, 0, None, None),
        (8, 3, "user", "first"),
        (8, 9, "", ""),
        (9, -1, "user", "word " * 100_000),
        (10, -1, "user", "word " * 100_000),
        (11, 0, "us", "erfirst"),
        (None, 0, "user", "nobody's"),
        *[(12, turn, "user", "again") for turn in range(300)],
    ]
    assert trie(spark, rows, 4) == plain_trie(rows)


def test_an_empty_table_has_no_nodes(spark):
    assert trie(spark, [], 10) == {}


def test_a_conversation_without_turns_ends_at_the_root(spark):
    paths = spark.createDataFrame([(3, []), (2, [])], "conv_id long, turns array<struct<digest:binary,words:int>>")
    (root,) = prefix_trie(paths).collect()
    assert tuple(root) == (2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,3").hexdigest())

"""The tree of shared openings against one built turn by turn."""

import hashlib
import random
from collections import defaultdict

import pytest

from farebox.llm import conversation_tree as module
from farebox.llm.queries import shared_openings

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int"


def brute_force(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
        ends[turns].append(conv)
    rows = []
    for opening, convs in members.items():
        below = [o for o in members if o[: len(opening)] == opening]
        parents = {o[:-1] for o in members if o}
        rows.append(
            (
                min(convs),
                len(opening),
                min(members[opening[:-1]]) if opening else None,
                len(convs),
                sum(len(o) == len(opening) + 1 for o in below),
                sum(o not in parents for o in below),
                sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o),
                hashlib.sha256(",".join(map(str, sorted(ends[opening]))).encode()).hexdigest(),
            )
        )
    return sorted(rows, key=str)


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


@pytest.mark.parametrize("part_turns", [1, 5, 40, 10_000])
def test_equals_brute_force(spark, monkeypatch, part_turns):
    """Made-up chats: long ones, many that share an opening, equal ones, and some without turns."""
    monkeypatch.setattr(module.subtree_sums, "__defaults__", (part_turns,))
    source = random.Random(part_turns)
    chats = {7: (), 3: (), 11: (("user", "hi"),)}
    for conv in source.sample(range(100, 1000), 45):
        start = source.choice(list(chats.values()))
        own = tuple((source.choice(["user", ""]), source.choice(["hi", "", "é\U0001f600", "long text"])) for _ in range(source.randrange(4)))
        chats[conv] = start[: source.randrange(len(start) + 1)] + own
    chats[5000] = chats[5001] = tuple(("user", str(i)) for i in range(70))
    rows = [(c, i if i else None, role or None, text or None, "x", 0) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    source.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = shared_openings(spark.createDataFrame(rows, SCHEMA), ids).select(*COLUMNS).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(chats)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert shared_openings(empty, empty.select("conv_id")).count() == 0

"""Prefix tries and conversation repairs, against plain versions on small made-up conversations."""

import random
import re
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from flarewatch.llm.prefix_trie import SlotTable, prefix_trie
from flarewatch.llm.turn_repair import repair_conversations, repairs

SCHEMA = "conv_id long, turn long, role string, text string"


def test_slots_are_minimal_and_verified():
    high, low = np.random.default_rng(1).integers(-1 << 62, 1 << 62, (2, 20_000))
    low[:5_000] = 7  # digests that agree in one half
    table = SlotTable(high, low)
    assert sorted(table.slots) == list(range(20_000))
    assert (table.find(high, low) == table.slots).all()
    assert (table.find(high, low + 1) == -1).all()
    assert len(SlotTable(high[:0], low[:0]).find(high, low)) == 20_000


def plain_trie(conversations):
    """``{(smallest member, depth): (parent, members, children, leaves, saved, ending members)}`` by going through all prefixes."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    below = {node: [other for other in members if other[:len(node)] == node] for node in members}
    return {(ids[0], len(node)): (
        members[node[:-1]][0] if node else None, len(ids), sum(len(other) == len(node) + 1 for other in below[node]),
        sum(len(below[other]) == 1 for other in below[node]),
        sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below[node] if other),
        [i for i in ids if tuple(conversations[i]) == node]) for node, ids in members.items()}


@pytest.mark.parametrize("most", [2, 3, 4096])
def test_trie_equals_plain_trie(spark, most):
    dice = random.Random(most)
    talks = {i: [(dice.choice(["user", "", "assistant"]), dice.choice(["", "é", "abc"])) for _ in range(dice.choice([0, 1, 2, 5]))] for i in range(60)}
    talks |= {100 + i: [("user", "same")] * 3 for i in range(50)} | {200: [("user", "x")] * 300}
    rows = [(i, None if turn == 0 else turn, role or None, text or None) for i, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost")], SCHEMA).selectExpr("*", "1 AS depth", "2 AS high")
    nodes, ends = prefix_trie(turns, spark.createDataFrame([(i,) for i in talks], "conv_id long"), most=most)
    ended = defaultdict(list)
    for row in ends.collect():
        ended[row.node_conv_id, row.node_depth].append(row.conv_id)
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, sorted(ended[r.conv_id, r.depth]))
             for r in nodes.collect()}
    assert found == plain_trie(talks)


def test_trie_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert [table.count() for table in prefix_trie(none)] == [0, 0]
    nodes, ends = prefix_trie(none, spark.createDataFrame([(4,), (3,)], "conv_id long"))
    assert [tuple(r) for r in nodes.collect()] == [(3, 0, None, 2, 0, 1, 0)]
    assert sorted(tuple(r) for r in ends.collect()) == [(3, 3, 0), (4, 3, 0)]


def plain_repair(signature):
    """Cheapest edits by trying all, with up to three new turns."""
    best = None
    for length in range(len(signature), len(signature) + 4):
        for edits in product("DIKR", repeat=length):
            if length - edits.count("I") != len(signature):
                continue
            for new in product("ua", repeat=sum(e in "IR" for e in edits)):
                rows, given, roles, cost = iter(signature), iter(new), "", 0
                for edit in edits:
                    row = None if edit == "I" else next(rows)
                    cost += {"K": 0, "R": 1, "D": 2, "I": 5}[edit] + 5 * (edit in "KR" and row.isupper())
                    cost += 1000 * (row == "x" and edit != "D")
                    roles += next(given) if edit in "IR" else row.lower() if edit == "K" else ""
                if re.fullmatch("(s?(ua)+)?", roles):
                    best = min(best or (cost, edits), (cost, edits))
    return best[0], "".join(best[1])


def test_cheapest_repair_equals_trying_all():
    signatures = sorted("".join(s) for n in range(4) for s in product("suaoSUAOx" if n < 3 else "suAx", repeat=n))
    found = {signature: (cost, audit) for signature, cost, audit, _, _ in repairs(signatures)}
    assert found == {s: plain_repair(s[::-1]) for s in signatures}


def test_faults_and_repaired_turns(spark):
    talk = [(1, None, "system", "Be kind."), (1, 0, "user", "Hi?"), (1, 0, "user", "Hi?"), (1, 2, "assistant", "Hello"), (1, 5, "assistant", "Hello. \n"),
            (2, 1, "tool", "\x1f."), (3, 1, None, None), (None, 1, "user", "x."), (4, 3, "user", "One." * 50_000), (4, 4, "assistant", "Two!")]
    turns = spark.createDataFrame(talk, SCHEMA).selectExpr("*", "1 AS row", "2 AS position")
    found, repaired = repair_conversations(turns, spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 9)], "conv_id long"))
    assert {r.conv_id: tuple(r)[1:] for r in found.collect()} == {
        1: (3, 0, 1, 1, 2, 4, "KKDDK"), 2: (0, 0, 0, 0, 0, 2, "D"), 3: (0, 1, 0, 0, 0, 2, "D"), 4: (0, 0, 0, 0, 0, 0, "KK"), 9: (0, 0, 0, 0, 0, 0, "")}
    assert [tuple(r) for r in repaired.filter("conv_id = 1").orderBy("position").collect()] == [
        (1, 0, "system", "Be kind.", 1), (1, 1, "user", "Hi?", 2), (1, 2, "assistant", "Hello. \n", 5)]
    assert repaired.filter("conv_id = 4").count() == 2
    empty, nothing = repair_conversations(turns.limit(0))
    assert empty.count() == nothing.count() == 0

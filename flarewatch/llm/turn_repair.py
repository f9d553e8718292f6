"""Repair of broken conversations with the cheapest edits.

A conversation is in order when its roles read: perhaps a system turn, then
user and assistant in turn.  What may be done to a turn depends only on its role
and its fault, so a conversation is reduced to a signature of one letter a
turn.  Different signatures share their ends in an automaton: a node stands for
one ending, and the cheapest way to repair it is found once for each state of
the grammar, whatever number of conversations end like this.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flarewatch.sources.tables import new_run_dir

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
ROLES = {"u": "user", "a": "assistant"}

# The grammar: from each state, the state after each role that may come next.
START, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
_WANTED = "uuau"  # the role that a changed or new turn gets in each state
_NEVER = 1 << 60

# Signature letters: the initial of the role (o: any other), a capital for a truncated turn, x for one that must go.
_GOES = "x"
_SPACE = r"\x20\x09-\x0D"


def _with_inserts(node: list[tuple]) -> list[tuple]:
    """Let each state also begin with a new turn, where that is cheaper, or as cheap and first by letter."""
    changed = True
    while changed:
        changed = False
        for state, best in enumerate(node):
            after = _AFTER[state][_WANTED[state]]
            inserted = (COST[INSERT] + node[after][0], INSERT, after)
            if inserted < best:
                node[state], changed = inserted, True
    return node


def ending() -> list[tuple]:
    """The node of the empty ending: ``(cost, edit, next state)`` for each state."""
    return _with_inserts([(0, "", START), (_NEVER, "", SYSTEM), (_NEVER, "", USER), (0, "", ASSISTANT)])


def lengthened(letter: str, rest: list[tuple]) -> list[tuple]:
    """The node of a turn with signature ``letter`` before the ending ``rest``.

    Each edit leads to one state only, so of two equally cheap ways the one
    with the smaller first letter is also the smaller one as a whole.
    """
    node = []
    for state in range(4):
        ways = [(COST[DELETE] + rest[state][0], DELETE, state)]
        if letter != _GOES:
            role, extra = letter.lower(), TRUNCATED_COST * letter.isupper()
            if role in _AFTER[state]:
                after = _AFTER[state][role]
                ways.append((COST[KEEP] + extra + rest[after][0], KEEP, after))
            if role != _WANTED[state]:
                after = _AFTER[state][_WANTED[state]]
                ways.append((COST[REROLE] + extra + rest[after][0], REROLE, after))
        node.append(min(ways))
    return _with_inserts(node)


def repairs(backwards: Iterable[str]) -> Iterator[tuple[str, int, str, list, list]]:
    """For each signature, read from its end and in sorted order: cost, edits, and the row and new role of each turn that stays.

    Sorted like this, signatures with a common ending follow each other, so only the nodes along the last
    one are kept and none is made twice.
    """
    nodes, last = [ending()], ""
    for signature in backwards:
        shared = len(os.path.commonprefix([last, signature]))
        del nodes[shared + 1:]
        for letter in signature[shared:]:
            nodes.append(lengthened(letter, nodes[-1]))
        last = signature
        state, row, edits, rows, roles = START, 0, [], [], []
        while True:
            _, edit, after = nodes[len(signature) - row][state]
            if not edit:
                break
            edits.append(edit)
            row += edit != INSERT
            if edit != DELETE:
                rows.append(None if edit == INSERT else row)
                roles.append(None if edit == KEEP else ROLES[_WANTED[state]])
            state = after
        yield signature, nodes[-1][START][0], "".join(edits), rows, roles


def _repair_batches(batches):
    import pyarrow as pa

    schema = pa.schema([("backwards", pa.string()), ("cost", pa.int64()), ("audit", pa.string()),
                        ("rows", pa.list_(pa.int32())), ("roles", pa.list_(pa.string()))])
    found = repairs(signature for batch in batches for signature in batch["backwards"].to_pylist())
    while rows := list(islice(found, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


class Repair(NamedTuple):
    """``conversations``: faults, cost and edits of each; ``turns``: the repaired turns."""

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> Repair:
    """Find faults in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored) and repair them.

    Turns are ordered by ``turn`` (null first), then role and text.  A null role or text is an
    empty one; rows without ``conv_id`` are left out.  ``conversations`` names all
    conversations (``conv_id``), those without turns included.

    ``conversations`` of the result counts ``gaps`` in the turn numbers, turns
    whose first fault is ``blank``, ``duplicate`` or ``truncated``, and ``illegal`` pairs of neighbouring roles; ``cost`` and
    ``audit`` are the cheapest edits, one letter each (of equally cheap ones the first
    by letters).  ``turns`` has ``conv_id``, ``position``, ``role``, ``text`` and ``row``, the place
    of the turn before the repair (null for a new one).  Of each turn of a conversation one task holds about 20 bytes, never the texts.
    """
    spark, folder = turns.sparkSession, new_run_dir(turns.sparkSession, "turn-repair")
    role, text = F.col("role"), F.col("text")
    rows = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    said = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    initial = F.substring(role, 1, 1)
    legal = F.concat(F.lag(initial).over(order), initial).isin("su", "ua", "au")
    rows = rows.select(
        "*", F.row_number().over(order).alias("row"), said.alias("said"), initial.alias("initial"), (~legal).alias("illegal"),
        (~F.col("turn").eqNullSafe(F.lag("turn").over(order)) & F.col("turn").isNotNull()).alias("new_turn"),
        (~text.rlike(f"[^{_SPACE}]")).alias("blank"), (~text.rlike(rf"[.!?][{_SPACE}]*\z")).alias("open"))
    again = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy("row")) > 1
    fault = F.when(F.col("blank"), "blank").when(again, "duplicate").when(F.col("open"), "truncated").otherwise("")
    rows.withColumn("fault", fault).drop("said", "blank", "open").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    letter = F.when(F.col("fault").isin("blank", "duplicate"), _GOES).otherwise(F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o"))
    letter = F.when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    backwards = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("row", letter.alias("letter"))), asc=False), lambda x: x["letter"]), "")
    counted = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"), backwards.alias("backwards"))
    counted.write.parquet(f"{folder}/signatures")
    counted = spark.read.parquet(f"{folder}/signatures")

    schema = "backwards string, cost long, audit string, rows array<int>, roles array<string>"
    counted.select("backwards").distinct().repartitionByRange("backwards").sortWithinPartitions("backwards").mapInArrow(
        _repair_batches, schema).write.parquet(f"{folder}/repairs")
    found = counted.join(spark.read.parquet(f"{folder}/repairs"), "backwards").drop("backwards")

    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    ids = (turns if conversations is None else conversations).select("conv_id").dropna().distinct()
    summary = ids.join(found.select("conv_id", *numbers, "audit"), "conv_id", "left").fillna(0, numbers).fillna("", ["audit"])
    stay = found.select("conv_id", F.posexplode(F.arrays_zip("rows", "roles")).alias("position", "turn")).select(
        "conv_id", "position", F.col("turn.rows").alias("row"), F.col("turn.roles").alias("new_role"))
    repaired = stay.join(rows.select("conv_id", "row", "role", "text"), ["conv_id", "row"], "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "row")
    return Repair(summary, repaired)

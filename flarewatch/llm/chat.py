"""Roles and canonical turns of chat transcripts, by a hidden Markov model.

A transcript is a sequence of lines.  The speaker of a line is hidden; seen are
its speaker marker, which may be missing, unknown or wrong, and features of its
text.  How speakers follow each other and what their lines look like is counted
over all lines whose marker names a role.  The Viterbi path gives the most
likely roles, from which the turns are rendered.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flarewatch.llm.linkage import map_parts
from flarewatch.operators.ordering import with_positions

ROLES = ("system", "user", "assistant")
# Names that transcripts give to the three roles.
SPEAKERS = {
    "system": ("system", "instruction", "instructions", "context", "developer"),
    "user": ("user", "human", "customer", "question", "q", "prompter", "client", "me"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a", "model", "gpt", "chatbot", "support"),
}
_MARKER = r"^\s*[\[<(*#|]*\s*(" + "|".join(sorted({n for names in SPEAKERS.values() for n in names}, key=len, reverse=True)) \
    + r")\s*[\])*|]*\s*[:>]\s*[*]*\s*"
START = -1  # in place of the role before the first line of a transcript
SCALE, NEVER = 1 << 20, -10**18
MISSING, WRONG = 0.1, 0.01  # assumed shares of lines without a marker, and with a marker of another role


def marked_role(name: Column) -> Column:
    """Number of the role that a speaker's name stands for; null if it stands for none."""
    name = F.lower(F.trim(name))
    role = F.lit(None).cast("int")
    for number, names in enumerate(SPEAKERS.values()):
        role = F.when(name.isin(*names), number).otherwise(role)
    return role


def _looks(text: Column, followed: Column) -> Column:
    """Class of a line: whether it asks, is ``followed`` by more lines of its turn, and is long."""
    asks = text.rlike(r"[?？]\s*$").cast("int")
    return asks + 2 * followed.cast("int") + 4 * (F.length(text) > 400).cast("int")


def fit_roles(lines: DataFrame) -> dict:
    """Log probabilities of first roles, next roles and looks, each count plus one, over all ``lines``.

    ``before`` is the marked role of the turn before, and null where ``first``.
    ``inner`` lines follow another line of the same text; ``begins`` is the share
    of those without a marker that begin a turn, half at most.
    """
    follows, seen, inner = Counter(), Counter(), Counter()
    counts = lines.filter("marked IS NOT NULL OR inner").groupBy("first", "before", "marked", "looks", "inner").count()
    for row in counts.collect():  # at most 512 rows
        inner[row.marked is not None] += row["count"] * row.inner
        if row.marked is None:
            seen[None, row.looks] += row["count"]
            continue
        seen[row.marked, row.looks] += row["count"]
        if row.first or row.before is not None:
            follows[row.before, row.marked] += row["count"]

    def chances(counts, given, outcomes):
        row = [counts[given, x] + 1 for x in range(outcomes)]
        return [log(n / sum(row)) for n in row]

    return {"first": chances(follows, None, 3), "next": [chances(follows, role, 3) for role in range(3)],
            "looks": [chances(seen, role, 8) for role in range(3)], "inner": chances(seen, None, 8),
            "begins": min(0.5, inner[True] * MISSING / (1 - MISSING) / max(1, inner[False]))}


def transitions(model: dict) -> tuple[dict, dict]:
    """Scores of each role of a line given the role before it, by ``(marked, looks, inner)``: inside a transcript, and at its start.

    An inner line without a marker goes on with its turn or begins one whose
    marker is missing.  One tuple for each role of the line holds the scores by role before.  Scores
    are whole numbers, so that sums do not depend on the order of adding.
    """
    inside, start = {}, {}
    for mark in (None, 0, 1, 2):
        for look in range(8):
            seen = [model["looks"][role][look] + log(MISSING if mark is None else (1 - MISSING) * (
                1 - WRONG if mark == role else WRONG / 2)) for role in range(3)]
            turn = [[round(SCALE * (model["next"][old][role] + seen[role])) for old in range(3)] for role in range(3)]
            inside[mark, look, False] = inside[mark, look, True] = turn
            if mark is None:
                share = model["begins"]
                stays = round(SCALE * (log(1 - share) + model["inner"][look]))
                inside[mark, look, True] = [[max(stays if old == role else NEVER, score + round(SCALE * log(share / MISSING)) if share else NEVER)
                                             for old, score in enumerate(scores)] for role, scores in enumerate(turn)]
            start[mark, look, False] = [(round(SCALE * (model["first"][role] + seen[role])),) * 3 for role in range(3)]
    return inside, start


def best_paths(seen: list[tuple], steps: tuple[dict, dict], entry: int) -> tuple[list[int], list[tuple]]:
    """Viterbi scores of each last role, and for each line the best role before it by its own role.

    ``entry`` is the role of the line before, or ``START`` where the transcript starts.
    """
    inside, start = steps
    a, b, c = (0 if role == max(entry, 0) else NEVER for role in range(3))
    back = []
    for i, key in enumerate(seen):
        score, best = [], []
        for x, y, z in (start if entry == START and not i else inside)[key]:
            x, y, z = x + a, y + b, z + c
            old = 0 if x >= y and x >= z else 1 if y >= z else 2
            score.append((x, y, z)[old])
            best.append(old)
        a, b, c = score
        back.append(best)
    return [a, b, c], back


def trace(back: list[tuple], last: int) -> list[int]:
    """The roles of a best path that ends in ``last``."""
    path = [last]
    for best in reversed(back[1:]):
        path.append(best[path[-1]])
    return path[::-1]


def summary(seen: list[tuple], steps: tuple[dict, dict]) -> list[int]:
    """What joining the pieces of a transcript needs of one piece: for each entry (three roles, then ``START``) and
    last role the best score, the rank of its path among equal scores, and the first role of that path."""
    found = {}
    for entry in (0, 1, 2, START):
        score, back = best_paths(seen, steps, entry)
        for last in range(3):
            found[entry, last] = score[last], trace(back, last)
    ranks = {last: sorted(range(3), key=lambda entry: (found[entry, last][1][::-1], entry)) for last in range(3)}
    return [value for (entry, last), (score, path) in found.items()
            for value in (score, ranks[last].index(entry) if entry != START else 0, path[0])]


def join_pieces(pieces: list[list[int]]) -> list[tuple[int, int, int]]:
    """For each piece of one transcript, from their summaries: the role before it, its last role, and the role after it.

    These are the roles on the best path through the whole transcript; ``START`` stands for no role.
    """
    def part(piece, entry, last):
        at = 9 * (entry if entry != START else 3) + 3 * last
        return piece[at:at + 3]

    scores = [[part(pieces[0], START, last)[0] for last in range(3)]]
    for piece in pieces[1:]:
        scores.append([max(scores[-1][entry] + part(piece, entry, last)[0] for entry in range(3)) for last in range(3)])
    last, after, found = max(range(3), key=lambda role: (scores[-1][role], -role)), START, []
    for i in range(len(pieces) - 1, -1, -1):
        entry = START if not i else max(range(3), key=lambda role: (
            scores[i - 1][role] + part(pieces[i], role, last)[0], -part(pieces[i], role, last)[1]))
        found.append((entry, last, after))
        after, last = part(pieces[i], entry, last)[2], entry
    return found[::-1]


def format_turns(lines: DataFrame, chunk: int = 512, margin: int = 1) -> DataFrame:
    """Recover the role of every line and render it: ``conv_id, turn, line, role, rendered``.

    ``lines`` has ``conv_id``, ``turn`` (order), ``role`` (the speaker marker as
    logged, or null) and ``text``.  A text without a marker may be a transcript
    itself: each of its lines may carry a marker, which is then taken off, and
    each turn in it gives a row, where ``line`` counts the lines of the text
    before it.  A line without any marker that has the role of the line before
    continues its turn.  The rendered rows of a transcript, one after another,
    are its canonical form.  Null texts are
    empty; lines of equal ``turn`` are ordered by marker and a hash of their
    text; lines without ``conv_id`` form one transcript.

    All rows are numbered in order and decoded in chunks of ``chunk`` rows, so
    a transcript of any length is spread over tasks.  The best scores through
    each piece of a transcript are joined first, which gives the roles at both
    ends of each piece, so the result is that of decoding the transcript whole.
    For counting who follows whom, a chunk sees ``margin`` rows before it; one is enough.
    """
    raw = lines.select("conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    raw = raw.withColumn("text_key", F.xxhash64("text")).withColumn("copy", F.monotonically_increasing_id())
    numbered = with_positions(raw, ["conv_id", "turn", "role", "text_key", "copy"], "row")

    pattern = "(?i)" + _MARKER
    at, open_text = F.col("row") - 1, F.col("role").isNull()
    own = F.floor(at / chunk).cast("long")
    texts = F.when(open_text, F.split(F.regexp_replace("text", rf"(?i)^\s+(?={_MARKER[1:]})", ""), "\n", -1)).otherwise(F.array("text"))
    split = numbered.withColumn("texts", texts).select("row", "conv_id", "turn", "role", F.posexplode(F.transform(
        "texts", lambda text, i: F.struct(text.alias("text"), F.get("texts", i + 1).alias("next")))).alias("line", "found"))
    text = F.col("found.text")
    inside = F.when(open_text, F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")))
    followed = F.when(open_text, F.coalesce(~F.col("found.next").rlike(pattern), F.lit(False))).otherwise(text.contains("\n"))
    dealt = split.select(
        "row", "line", "conv_id", "turn", F.coalesce(marked_role(F.col("role")), marked_role(inside)).alias("marked"),
        F.when(inside.isNotNull(), F.regexp_replace(text, pattern, "")).otherwise(text).alias("text"),
        followed.alias("followed"), (F.col("line") > 0).alias("inner"), own.alias("part"))
    dealt = dealt.withColumn("looks", _looks(F.substring_index("text", "\n", 1), F.col("followed"))).drop("followed")

    seen_by = F.array_distinct(F.array(own, F.floor((at + max(1, margin)) / chunk).cast("long")))
    before = Window.partitionBy("part").orderBy("row", "line").rowsBetween(Window.unboundedPreceding, -1)  # chunk + margin rows
    begins = F.when(~F.col("inner") | F.col("marked").isNotNull(), F.struct("conv_id", "marked"))
    pairs = dealt.drop("turn", "text").withColumn("part", F.explode(seen_by)).withColumn(
        "last", F.last(begins, ignorenulls=True).over(before)).filter(own == F.col("part"))
    first = F.col("last").isNull() | ~F.col("last.conv_id").eqNullSafe(F.col("conv_id"))
    steps = transitions(fit_roles(pairs.withColumn("first", first).withColumn(
        "before", F.when(~F.col("first") & (~F.col("inner") | F.col("marked").isNotNull()), F.col("last.marked")))))

    def transcripts(part, *columns):
        rows = sorted(zip(*(part[c].to_pylist() for c in ("row", "line", "conv_id", "marked", "looks", "inner", *columns))),
                      key=lambda row: row[:2])
        return [(conv_id, list(found)) for conv_id, found in groupby(rows, key=lambda row: row[2])]

    def columns_of(rows, width):
        import numpy as np

        return tuple(np.fromiter(column, object, len(column)) for column in (list(zip(*rows)) or [()] * width))

    def summarise(part):
        pieces = transcripts(part)  # only the first and the last may go on in other chunks
        return columns_of([(part["part"][0].as_py(), place, conv_id, summary([row[3:6] for row in rows], steps), rows[0][3] is not None)
                           for place, (conv_id, rows) in enumerate(pieces[:1] + pieces[1:][-1:])], 5)

    def connect(part):
        pieces, found = defaultdict(list), []
        for conv_id, *piece in zip(*(part[c].to_pylist() for c in ("conv_id", "chunk", "place", "summary", "opens"))):
            pieces[conv_id].append(piece)
        for group in pieces.values():
            group.sort(key=lambda piece: piece[0])
            opens = [piece[3] for piece in group[1:]] + [True]
            for (chunk_number, place, *_), (entry, last, after), next_opens in zip(group, join_pieces([p[2] for p in group]), opens):
                found.append((chunk_number, place, entry, last, next_opens or after != last))
        return columns_of(found, 5)

    def decode(part):
        pieces, found = transcripts(part, "turn", "text"), []
        ends = {end["place"]: (end["entry"], end["last"], end["closed"]) for end in part["ends"][0].as_py()}
        for i, (conv_id, rows) in enumerate(pieces):
            entry, last, closed = ends[0] if not i else ends[1] if i + 1 == len(pieces) else (START, None, True)
            score, back = best_paths([row[3:6] for row in rows], steps, entry)
            path = trace(back, max(range(3), key=lambda role: (score[role], -role)) if last is None else last)
            starts = [row[3] is not None or role != old for row, role, old in zip(rows, path, [entry, *path])] + [closed]
            last_row = None
            for (row, line, _, _, _, _, turn, text), role, begins, ends_here in zip(rows, path, starts, starts[1:]):
                if begins or row != last_row:
                    found.append((conv_id, turn, line, ROLES[role], []))
                    found[-1][-1].append(f"<|im_start|>{ROLES[role]}\n" if begins else "\n")
                elif not bare:
                    found[-1][-1].append("\n")
                found[-1][-1].append(text + ("<|im_end|>\n" if ends_here else ""))
                last_row, bare = row, begins and not text  # a marker may have a line of its own
        return columns_of([(*row, "".join(rendered)) for *row, rendered in found], 5)

    kind = lines.schema["conv_id"].dataType.simpleString()
    pieces = map_parts(dealt.drop("turn", "text"), summarise,
                       f"chunk long, place int, conv_id {kind}, summary array<long>, opens boolean")
    ends = map_parts(pieces.withColumn("part", F.xxhash64("conv_id")), connect,
                     "part long, place int, entry int, last int, closed boolean")
    ends = ends.groupBy("part").agg(F.collect_list(F.struct("place", "entry", "last", "closed")).alias("ends"))  # two at most
    return map_parts(dealt.join(ends, "part"), decode, f"conv_id {kind}, turn long, line int, role string, rendered string")

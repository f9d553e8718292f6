"""Benchmark passages in documents, found with one Aho-Corasick automaton.

Words are runs of letters A-Z (in either case), digits and non-ASCII
characters; case of A-Z is ignored.  Every ``window`` consecutive words of a
benchmark item form a pattern, and an item of fewer words is one pattern.  The
automaton holds all patterns; a document is scanned once, and matches are
mapped back to word numbers and character offsets of its original text.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_WORD = b"0123456789abcdefghijklmnopqrstuvwxyz"
# Lower-cases A-Z and turns every other ASCII character outside words into a space, byte for byte.
NORMAL = bytes(b if b >= 128 or b in _WORD else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

FINDINGS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_words", T.ArrayType(T.LongType())),
    T.StructField("hit_spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()


def windows(words: list[bytes], window: int) -> Iterator[bytes]:
    """Patterns of one item, each with a space before and after every word."""
    for i in range(max(1, len(words) - window + 1) if words else 0):
        yield b" " + b" ".join(words[i:i + window]) + b" "


def _automaton(items: list[tuple[str | None, str | None]], window: int):
    import ahocorasick

    found: dict[bytes, set] = {}
    lengths: dict[bytes, int] = {}
    for item_id, text in items:
        words = words_of(text)
        for pattern in windows(words, window):
            found.setdefault(pattern, set()).add(item_id)
            lengths[pattern] = min(window, len(words))
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in found.items():
        automaton.add_word(pattern.decode("latin-1"), (lengths[pattern], item_ids - {None}))
    if found:
        automaton.make_automaton()
    return automaton


def scan(automaton, text: str | None) -> tuple[int, list[tuple[int, int]], set[str], bytes]:
    """Number of words, merged runs ``[first, end)`` of hit words, items found, normalised text."""
    import numpy as np

    normal = (text or "").encode("utf-8", "surrogatepass").translate(NORMAL)
    words = normal.split()
    if not words or not len(automaton):
        return len(words), [], set(), normal
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
    spaces, runs, items = None, [], set()
    for end, (length, item_ids) in automaton.iter(line):
        if spaces is None:
            spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        last = int(np.searchsorted(spaces, end))  # the space after the pattern's last word
        first = last - length
        while runs and runs[-1][0] >= first:
            runs.pop()
        if runs and runs[-1][1] >= first:
            runs[-1] = (runs[-1][0], last)
        else:
            runs.append((first, last))
        items |= item_ids
    return len(words), runs, items, normal


def character_spans(normal: bytes, runs: list[tuple[int, int]]) -> list[list[int]]:
    """Offsets of the runs in the original text: first character, and one past the last."""
    import numpy as np

    codes = np.frombuffer(normal, np.uint8)
    inside = np.concatenate(([False], codes != 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    characters = np.concatenate(([0], np.cumsum((codes & 0xC0) != 0x80)))
    return [[int(characters[edges[2 * a]]), int(characters[edges[2 * b - 1]])] for a, b in runs]


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple]]:
    block, size = [], 0
    for row in benchmark.selectExpr("string(item_id) AS id", "string(text) AS text").distinct().toLocalIterator():
        block.append((row.id, row.text))
        size += len(row.text or "")
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                        block_chars: int = 16_000_000) -> DataFrame:
    """Add a column ``benchmark_text`` (``FINDINGS``) to every row of ``docs``.

    ``hit_words`` are the numbers of the first words and one past the last
    words of the runs covered by patterns, flattened to pairs; ``hit_spans``
    are the same runs as character offsets; ``item_ids`` the items found,
    sorted as strings.  Null texts have no words; items without words match
    nothing; matches of items without an id count as hits but name no item.
    A column of ``docs`` named ``benchmark_text`` is replaced.

    The benchmark is sent to the workers in blocks of about ``block_chars``
    characters.  A larger benchmark takes several scans, none of them larger.
    """
    docs = docs.drop("benchmark_text")
    place = docs.columns.index("text")
    spark = docs.sparkSession
    found = T.StructType([*docs.schema.fields, T.StructField("benchmark_text", FINDINGS)])

    def scan_block(items, first: bool):
        def run(batches):
            import pyarrow as pa
            from pyspark.sql.pandas.types import to_arrow_type

            kind = to_arrow_type(FINDINGS)
            automaton = _automaton(items.value, window)
            for batch in batches:
                before = [None] * batch.num_rows if first else batch.column(batch.num_columns - 1).to_pylist()
                findings = []
                for text, old in zip(batch.column(place), before):
                    n_words, runs, ids, normal = scan(automaton, text.as_py())
                    if old and old["hit_words"]:
                        flat = old["hit_words"]
                        runs = merge_runs([*runs, *zip(flat[::2], flat[1::2])])
                        ids = ids | set(old["item_ids"])
                    findings.append({
                        "n_words": n_words, "hit_words": [x for run in runs for x in run],
                        "hit_spans": character_spans(normal, runs) if runs else [], "item_ids": sorted(ids)})
                columns = batch.columns if first else batch.columns[:-1]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(findings, kind)], names=found.names)
        return run

    first = True
    for block in _blocks(benchmark, block_chars):
        docs = docs.mapInArrow(scan_block(spark.sparkContext.broadcast(block), first), found)
        first = False
    if first:  # nothing to look for; words are still counted
        docs = docs.mapInArrow(scan_block(spark.sparkContext.broadcast([]), True), found)
    return docs


def merge_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, end in sorted(runs):
        if merged and merged[-1][1] >= first:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((first, end))
    return merged


def without_benchmark_text(text: str, spans: list[list[int]]) -> str:
    """``text`` without the given character spans."""
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return "".join([*kept, text[at:]])

"""Packing of tokenised documents into training sequences of a fixed capacity.

Harmonic packing: a piece of more than ``capacity / (k + 1)`` and at most
``capacity / k`` tokens belongs to class ``k``, whose sequences hold exactly
``k`` pieces.  Every partition fills its own sequences, so the job needs no
shuffle and a lost task is simply run again.

Documents may be cut.  A piece that would leave more than ``slack`` of its
slot empty gives up a part that fills a slot of the next class, and the rest
is classed anew.  Pieces of classes that are still incomplete when a partition
ends are poured end to end into full sequences; what remains after them is cut
into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from flarewatch.llm.tokens import shared_tokenizer, tokenizer_file

MOST_PIECES = 256
_PARTITION_SHIFT = 33


class HarmonicPacker:
    """Packs byte strings of 4-byte ids; emits lists of pieces, one list per sequence."""

    def __init__(self, capacity: int, slack: float):
        self.capacity, self.slack = capacity, slack
        self.most = min(MOST_PIECES, capacity)
        self.open: dict[int, list[tuple]] = {}

    def _take(self, length: int) -> tuple[int, int]:
        """Class of the next piece of a rest of ``length`` tokens, and the piece's length."""
        if length >= self.capacity:
            return 1, self.capacity
        pieces = min(self.capacity // length, self.most)
        if pieces == self.most or length >= (1 - self.slack) * (self.capacity // pieces):
            return pieces, length
        return pieces + 1, self.capacity // (pieces + 1)

    def add(self, document, ids: bytes) -> Iterator[list[tuple]]:
        """Cut one document into pieces ``(document, start, ids)``; yield sequences that are now full."""
        total, start = len(ids) // 4, 0
        while start < total:
            pieces, length = self._take(total - start)
            waiting = self.open.setdefault(pieces, [])
            waiting.append((document, start, ids[4 * start:4 * (start + length)]))
            if len(waiting) == pieces:
                yield self.open.pop(pieces)
            start += length

    def finish(self) -> Iterator[list[tuple]]:
        """Pour the pieces of unfinished classes into full sequences, then into powers of two."""
        waiting = [piece for pieces in sorted(self.open) for piece in self.open[pieces]]
        self.open = {}
        left = sum(len(ids) // 4 for _, _, ids in waiting)
        sequence, room = [], 0
        for document, start, ids in waiting:
            while ids:
                if not room:
                    room = min(self.capacity, 1 << (left.bit_length() - 1))
                    left -= room
                part = ids[:4 * room]
                sequence.append((document, start, part))
                ids, start, room = ids[4 * room:], start + len(part) // 4, room - len(part) // 4
                if not room:
                    yield sequence
                    sequence = []


def pack_documents(docs: DataFrame, capacity: int = 2048, end_id: int = 1, slack: float = 0.01,
                   tokenizer_path: str | None = None) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.  A null or
    empty text is a document of just ``end_id``; repeated rows are packed each.
    ``capacity`` must be a power of two.  An empty table gives an empty result.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ])
    end = end_id.to_bytes(4, "little")

    def pack(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        tokenizer = shared_tokenizer(tokenizer_file(tokenizer_path))
        packer = HarmonicPacker(capacity, slack)
        number = TaskContext.get().partitionId() << _PARTITION_SHIFT
        rows: list[list] = [[] for _ in arrow]
        waiting = 0

        def place(sequence):
            nonlocal number, waiting
            offset = 0
            for (doc_id, total), start, ids in sequence:
                length = len(ids) // 4
                for column, value in zip(rows, (doc_id, start, length, ids, total, number, offset)):
                    column.append(value)
                offset += length
            number += 1
            waiting += offset

        def flush():
            nonlocal waiting
            batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(rows, arrow)], schema=arrow)
            for column in rows:
                column.clear()
            waiting = 0
            return batch

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], tokenizer.encode(batch["text"])):
                ids += end
                for sequence in packer.add((doc_id.as_py(), len(ids) // 4), ids):
                    place(sequence)
                if waiting >= 1 << 21:
                    yield flush()
        for sequence in packer.finish():
            place(sequence)
        yield flush()
        batch = None
        pa.default_memory_pool().release_unused()  # the worker may wait long for its next task

    return docs.select("doc_id", "text").mapInArrow(pack, schema)

"""Removal of long passages that an earlier document already holds, byte for byte.

Every ``length``-byte string (window) of every text counts.  Sorting all
suffixes of a corpus would move about eighty bytes for each byte of text, so
only suffixes at *anchors* are sorted: of the 16-byte strings inside a window,
the one with the smallest hash is its anchor.  Equal windows have their anchors
at the same place, and one anchor serves about eighteen windows in a row.

1. Documents are dealt into blocks.  Each block sends the hashes of its
   anchors, and learns which of them occur in another document too.
2. For those, each block sorts the suffixes that start at the anchors, together
   with the text left of them that their windows need, and sends them as
   front-coded runs: each entry only has the bytes in which it differs from the
   one before it.
3. A loser tree merges the runs of all blocks.  It keeps the length of the
   prefix that entries share with the last one put out, so known prefixes are
   never compared again, and those lengths also tell which entries are equal.
   The smallest document of each window goes back to the blocks.
4. Each block removes the bytes of windows that a smaller document has.

A block sends one entry for all its copies of a passage, so a passage in a
third of all documents costs one entry a block.  Hashes only choose candidates:
the merge compares bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRAM = 16
_CHUNK = 1 << 15  # windows whose hashes are compared at a time; fits a core's cache
_REPLY = "block long, bucket long, step int, payload binary, more binary"


class Texts:
    """The texts of one block as one array of bytes, with the windows and anchors in it."""

    def __init__(self, ids, texts, length: int, buckets: int):
        import numpy as np

        raw = [(text or "").encode("utf-8", "surrogatepass") for text in texts.to_pylist()]
        self.bytes = np.frombuffer(b"".join(raw), np.uint8)
        self.starts = np.concatenate(([0], np.cumsum([len(text) for text in raw], dtype=np.int64)))
        ids = ids.to_pylist()
        known = [x is not None for x in ids]
        self.doc = np.array([x or 0 for x in ids], np.int64)
        self.length, self.buckets = length, buckets
        self._find(np, known)

    def _find(self, np, known) -> None:
        """Groups of neighbouring windows with one anchor: ``anchor, first, last`` start, ``key``, ``owner``."""
        size, length = len(self.bytes), self.length
        valid = np.zeros(size + 1, bool)
        for start, end, has_id in zip(self.starts[:-1].tolist(), self.starts[1:].tolist(), known):
            if has_id and end - start >= length:
                valid[start:end - length + 1] = True
        found = []
        for at in range(0, size - length + 1, _CHUNK):
            starts = min(_CHUNK, size - length + 1 - at)
            if not valid[at:at + starts].any():
                continue
            grams = starts + length - GRAM
            mixed = self._hash(np, at, grams)
            # The smallest hash, and of equal ones the leftmost: positions are in the low bits.
            low = (mixed & ~np.uint64(0xFFFF)) | np.arange(grams, dtype=np.uint64)
            width, span = length - GRAM + 1, 1
            while 2 * span <= width:
                low = np.minimum(low[:len(low) - span], low[span:])
                span *= 2
            if span < width:
                low = np.minimum(low[:starts], low[width - span:width - span + starts])
            place = (low[:starts] & np.uint64(0xFFFF)).astype(np.int64)
            ok = valid[at:at + starts]
            edge = np.flatnonzero((place[1:] != place[:-1]) | (ok[1:] != ok[:-1])) + 1
            first, end = np.concatenate(([0], edge)), np.concatenate((edge, [starts]))
            use = ok[first]
            first, end = first[use], end[use]
            found.append((place[first] + at, first + at, end - 1 + at, mixed[place[first]]))
        empty = np.zeros(0, np.int64)
        columns = [np.concatenate(c) for c in zip(*found)] if found else [empty, empty, empty, empty.astype(np.uint64)]
        anchor, first, last, mixed = columns
        # A group cut by a chunk's end is one again, so groups do not depend on the order of the texts.
        head = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (first[1:] != last[:-1] + 1)))[:len(anchor)]
        self.anchor, self.first, mixed = anchor[head], first[head], mixed[head]
        self.last = last[np.concatenate((head[1:], [True]))[:len(last)]]
        self.key = ((mixed >> np.uint64(32)) % np.uint64(self.buckets) << np.uint64(32)) | (mixed & np.uint64(0xFFFFFFFF))
        self.owner = np.searchsorted(self.starts, self.first, "right") - 1

    def _hash(self, np, at: int, count: int):
        """Hashes of the ``count`` grams from ``at`` on."""
        mixed, span = self.bytes[at:at + count + GRAM - 1] + np.uint64(1), 1
        factor = 0x9E3779B97F4A7C15
        while span < GRAM:  # a polynomial over twice as many bytes each time
            mixed = mixed[:len(mixed) - span] * np.uint64(factor) + mixed[span:]
            factor, span = factor * factor % 2**64, 2 * span
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        return mixed

    def hashes(self):
        """Distinct anchor keys, sorted, and whether two documents of the block have them."""
        import numpy as np

        order = np.lexsort((self.doc[self.owner], self.key))
        key, doc = self.key[order], self.doc[self.owner][order]
        new = np.concatenate(([True], key[1:] != key[:-1]))[:len(key)]
        twice = np.zeros(int(new.sum()), bool)
        twice[(np.cumsum(new) - 1)[1:][(doc[1:] != doc[:-1]) & ~new[1:]]] = True
        return key[new], twice

    def suffixes(self, shared):
        """Sorted distinct entries of the groups whose key is in ``shared``, and the entry of each such group.

        An entry: the suffix at the anchor as far as windows reach, padded; the
        text left of it, padded; both lengths, plus one so that none is zero.
        """
        import numpy as np

        place = np.searchsorted(shared, self.key)
        place[place == len(shared)] = 0
        groups = np.flatnonzero(shared[place] == self.key) if len(shared) else np.zeros(0, np.int64)
        anchor, first, last = self.anchor[groups], self.first[groups], self.last[groups]
        right, left = last + self.length - anchor, anchor - first
        wide = self.length - GRAM
        padded = np.concatenate((self.bytes, np.zeros(self.length, np.uint8)))
        view = np.lib.stride_tricks.sliding_window_view
        rows = np.empty((len(groups), self.length + wide + 2), np.uint8)
        np.multiply(view(padded, self.length)[anchor], np.arange(self.length) < right[:, None], out=rows[:, :self.length])
        np.multiply(view(padded, wide)[first], np.arange(wide) < left[:, None], out=rows[:, self.length:-2])
        rows[:, -2], rows[:, -1] = right + 1, left + 1
        text = rows.view(f"S{rows.shape[1]}")[:, 0]
        order = np.argsort(text, kind="stable")
        new = np.concatenate(([True], text[order[1:]] != text[order[:-1]]))[:len(order)]
        entry = np.empty(len(order), np.int64)
        entry[order] = np.cumsum(new) - 1
        smallest = np.minimum.reduceat(self.doc[self.owner[groups[order]]], np.flatnonzero(new)) if len(order) else self.doc[:0]
        heads = order[new]
        return groups, entry, rows[heads], smallest, self.key[groups[heads]] >> np.uint64(32)


def places_by_value(values) -> dict:
    """The places of each distinct value, in order; found by one sort, however many values there are."""
    import numpy as np

    order = np.argsort(values, kind="stable")
    found, first = np.unique(values[order], return_index=True)
    return dict(zip(found.tolist(), np.split(order, first[1:])))


def front_code(rows) -> tuple[Sequence[int], bytes]:
    """Shared prefix lengths of sorted rows, and the bytes after those prefixes."""
    import numpy as np

    shared = np.zeros(len(rows), np.uint16)
    if len(rows) > 1:
        shared[1:] = np.argmin(rows[1:] == rows[:-1], axis=1)  # rows are distinct
    return shared, rows[np.arange(rows.shape[1]) >= shared[:, None]].tobytes()


def front_decode(shared: Sequence[int], tails: bytes, width: int) -> list[bytes]:
    """The rows that ``front_code`` was given."""
    rows, row, at = [], b"", 0
    for length in shared:
        end = at + width - length
        row = row[:length] + tails[at:end]
        rows.append(row)
        at = end
    return rows


def merge_runs(runs: list[tuple[Sequence[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of equally long strings with a loser tree.

    Each run has, for each string, the length of the prefix shared with the
    string before it, and its strings.  Yields ``(shared, run, index)`` in order, where
    ``shared`` is the prefix length shared with the string yielded before.
    """
    count = len(runs)
    known = [0] * count  # prefix that a run's head shares with the string that last beat it
    heads = [strings[0] if strings else None for _, strings in runs]
    at = [0] * count
    losers = [0] * count  # runs that lost at the inner nodes 1 to count - 1; the leaves are count to 2 * count - 1

    def play(one: int, two: int) -> tuple[int, int]:
        """Winner and loser of two runs whose known prefixes refer to the same string."""
        mine, theirs = heads[one], heads[two]
        if theirs is None or mine is None:
            return (two, one) if mine is None else (one, two)
        if known[one] != known[two]:  # the one that shares more with the last smallest string is smaller
            return (one, two) if known[one] > known[two] else (two, one)
        mine, theirs = mine[known[one]:], theirs[known[two]:]  # what is known to be equal is not compared again
        if mine == theirs:
            known[two] += len(mine)
            return one, two
        differ = int.from_bytes(mine, "big") ^ int.from_bytes(theirs, "big")
        winner, loser = (one, two) if mine < theirs else (two, one)
        known[loser] += len(mine) - (differ.bit_length() + 7) // 8
        return winner, loser

    def first_winner(node: int) -> int:
        if node >= count:
            return node - count
        winner, losers[node] = play(first_winner(2 * node), first_winner(2 * node + 1))
        return winner

    winner = first_winner(1) if count else 0
    while count and heads[winner] is not None:
        yield known[winner], winner, at[winner]
        shared, strings = runs[winner]
        at[winner] += 1
        more = at[winner] < len(strings)
        heads[winner] = strings[at[winner]] if more else None
        known[winner] = shared[at[winner]] if more else 0
        node = (winner + count) >> 1
        while node:
            other = losers[node]
            if known[other] >= known[winner] or heads[winner] is None:
                winner, losers[node] = play(winner, other)
            node >>= 1


def smallest_documents(runs, docs, length: int):
    """For each entry of each run: the smallest document of all its windows, or a list with one for each window."""
    found = [[0] * len(strings) for _, strings in runs]
    left_at = length
    cluster: dict[bytes, list] = {}  # distinct entries around one anchor string: smallest document, and places

    def settle():
        if len(cluster) == 1:
            for smallest, places in cluster.values():
                for run, index in places:
                    found[run][index] = smallest
            return
        best: dict[bytes, int] = {}
        spans = []
        for entry, (smallest, places) in cluster.items():
            right, left = entry[-2] - 1, entry[-1] - 1
            text = entry[left_at:left_at + left] + entry[:right]
            windows = [text[j:j + length] for j in range(len(text) - length + 1)]
            spans.append((windows, places))
            for window in windows:
                if best.get(window, smallest) >= smallest:
                    best[window] = smallest
        for windows, places in spans:
            smallest = [best[window] for window in windows]
            value = smallest[0] if min(smallest) == max(smallest) else smallest
            for run, index in places:
                found[run][index] = value

    last = None
    for shared, run, index in merge_runs(runs):
        if shared < GRAM and cluster:
            settle()
            cluster = {}
        entry, doc = runs[run][1][index], docs[run][index]
        if last is not None and shared == len(entry):
            last[0] = min(last[0], doc)
            last[1].append((run, index))
        else:
            last = cluster[entry] = [doc, [(run, index)]]
    if cluster:
        settle()
    return found


def remove_repeated_passages(docs: DataFrame, length: int = 50, block_bytes: int = 4_000_000,
                             as_text: bool = False) -> DataFrame:
    """Add what is left of each text without the bytes that a smaller document repeats.

    A byte goes if a ``length``-byte string (UTF-8) covering it also starts in
    a document with a smaller ``doc_id``; strings are judged on the input.  All
    columns are kept, and these added (replacing any of the same name):
    ``kept_bytes``, ``n_bytes``, ``n_removed`` and ``n_spans``.  A removed run may
    end inside a character; with ``as_text``, ``kept_text`` takes the place of
    ``kept_bytes`` and lacks such characters.  Null texts count as empty.  Rows with equal
    ids are one document to each other.  Rows without an id lose nothing and
    make nobody lose anything.  ``length`` must be from 25 to 250.
    """
    if not GRAM < length <= 250:
        raise ValueError(f"length must be from {GRAM + 1} to 250")
    added = ["kept_text" if as_text else "kept_bytes", "n_bytes", "n_removed", "n_spans"]
    docs = docs.drop(*added)
    names = docs.columns
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    buckets = blocks // 4 + 1
    width = 2 * length - GRAM + 2
    block = F.pmod(F.xxhash64(F.col("doc_id").cast("long"), F.octet_length("text")), F.lit(blocks))
    by_block = docs.select(block.alias("block"), F.struct(*names).alias("row")).groupBy("block")

    def read(table):
        rows = table["row"].combine_chunks()
        return Texts(rows.field("doc_id"), rows.field("text"), length, buckets)

    def send_hashes(table):
        import numpy as np
        import pyarrow as pa

        key, twice = read(table).hashes()
        bucket = (key >> np.uint64(32)).astype(np.int64)
        found, first = np.unique(bucket, return_index=True)
        ends = [*first[1:].tolist(), len(key)]
        low = key.astype(np.uint32)
        n = len(found)
        return pa.table({
            "block": pa.array([table["block"][0].as_py()] * n, pa.int64()), "bucket": pa.array(found, pa.int64()),
            "payload": pa.array([low[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
            "more": pa.array([np.packbits(twice[a:b]).tobytes() for a, b in zip(first, ends)], pa.binary())})

    def find_shared(table):
        import numpy as np
        import pyarrow as pa

        runs = [np.frombuffer(x, np.uint32) for x in table["payload"].to_pylist()]
        twice = [run[np.unpackbits(np.frombuffer(x, np.uint8), count=len(run)).astype(bool)]
                 for run, x in zip(runs, table["more"].to_pylist())]
        every = np.sort(np.concatenate([*runs, *twice]))
        shared = np.unique(every[1:][every[1:] == every[:-1]])
        hits = [run[np.isin(run, shared, assume_unique=True)].tobytes() for run in runs]
        use = [i for i, hit in enumerate(hits) if hit]
        return pa.table({
            "block": table["block"].take(use), "bucket": table["bucket"].take(use),
            "step": pa.array([1] * len(use), pa.int32()), "payload": pa.array([hits[i] for i in use], pa.binary()),
            "more": pa.array([None] * len(use), pa.binary())})

    def shared_keys(replies):
        import numpy as np

        parts = [np.frombuffer(x, np.uint32).astype(np.uint64) | np.uint64(bucket << 32)
                 for bucket, step, x in zip(*(replies[c].to_pylist() for c in ("bucket", "step", "payload"))) if step == 1]
        return np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)

    def send_suffixes(table, replies):
        import pyarrow as pa

        columns = {"block": [], "bucket": [], "shared": [], "tails": [], "docs": []}
        if table.num_rows and replies.num_rows:
            _, _, rows, docs, bucket = read(table).suffixes(shared_keys(replies))
            for b, mine in places_by_value(bucket).items():
                shared, tails = front_code(rows[mine])
                for column, value in zip(columns.values(), (table["block"][0].as_py(), b, shared.tobytes(), tails, docs[mine].tobytes())):
                    column.append(value)
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(columns.items(), kinds)})

    def merge(table):
        import numpy as np
        import pyarrow as pa

        runs, docs = [], []
        for shared, tails, ids in zip(*(table[c].to_pylist() for c in ("shared", "tails", "docs"))):
            lengths = np.frombuffer(shared, np.uint16).tolist()
            runs.append((lengths, front_decode(lengths, tails, width)))
            docs.append(np.frombuffer(ids, np.int64).tolist())
        common, single = [], []
        for answers in smallest_documents(runs, docs, length):
            mixed = [(i, j, doc) for i, a in enumerate(answers) if isinstance(a, list) for j, doc in enumerate(a)]
            common.append(np.array([a if isinstance(a, int) else np.iinfo(np.int64).max for a in answers], np.int64).tobytes())
            single.append(np.array(mixed, np.int64).tobytes())
        return pa.table({"block": table["block"], "bucket": table["bucket"], "step": pa.array([2] * len(runs), pa.int32()),
                         "payload": pa.array(common, pa.binary()), "more": pa.array(single, pa.binary())})

    def remove(table, replies):
        import numpy as np
        import pyarrow as pa

        texts = read(table) if table.num_rows else None
        if texts is None:
            return out_type.empty_table()
        change = np.zeros(len(texts.bytes) + 1, np.int32)
        answers = sorted((bucket, x, y) for bucket, step, x, y in zip(
            *(replies[c].to_pylist() for c in ("bucket", "step", "payload", "more"))) if step == 2)
        if answers:
            groups, entry, _, _, bucket = texts.suffixes(shared_keys(replies))
            smallest, places = np.empty(len(bucket), np.int64), places_by_value(bucket)
            for b, common, single in answers:
                mine = places[b]
                smallest[mine] = np.frombuffer(common, np.int64)
                by_entry: dict[int, list] = {}
                for i, j, doc in np.frombuffer(single, np.int64).reshape(-1, 3).tolist():
                    by_entry.setdefault(int(mine[i]), []).append(doc)
                if by_entry:
                    order = np.argsort(entry, kind="stable")
                    edges = np.searchsorted(entry[order], [*by_entry, *(e + 1 for e in by_entry)])
                    for windows, a, z in zip(by_entry.values(), edges, edges[len(by_entry):]):
                        for group in groups[order[a:z]].tolist():
                            doc, first = texts.doc[texts.owner[group]], int(texts.first[group])
                            for j, other in enumerate(windows):
                                if other < doc:
                                    change[first + j] += 1
                                    change[first + j + length] -= 1
            gone = groups[smallest[entry] < texts.doc[texts.owner[groups]]]
            np.add.at(change, texts.first[gone], 1)
            np.add.at(change, texts.last[gone] + length, -1)
        keep = np.cumsum(change[:-1]) == 0
        kept, removed, spans = [], [], []
        for start, end in zip(texts.starts[:-1].tolist(), texts.starts[1:].tolist()):
            mask = keep[start:end]
            kept.append(texts.bytes[start:end][mask].tobytes())
            removed.append(end - start - len(kept[-1]))
            spans.append(int((~mask[:1]).sum() + (mask[:-1] & ~mask[1:]).sum()))
        rows = table["row"].combine_chunks()
        left = pa.array([x.decode("utf-8", "ignore") for x in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
        values = [*rows.flatten(), left, pa.array(np.diff(texts.starts)),
                  pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
        return pa.table(values, schema=out_type)

    out = T.StructType([*docs.schema.fields, T.StructField(added[0], T.StringType() if as_text else T.BinaryType()),
                        *(T.StructField(name, T.LongType()) for name in added[1:])])
    from pyspark.sql.pandas.types import to_arrow_schema

    out_type = to_arrow_schema(out)
    hashes = by_block.applyInArrow(send_hashes, "block long, bucket long, payload binary, more binary")
    shared = hashes.groupBy("bucket").applyInArrow(find_shared, _REPLY)
    runs = by_block.cogroup(shared.groupBy("block")).applyInArrow(
        send_suffixes, "block long, bucket long, shared binary, tails binary, docs binary")
    answers = runs.groupBy("bucket").applyInArrow(merge, _REPLY)
    return by_block.cogroup(shared.union(answers).groupBy("block")).applyInArrow(remove, out)

"""Token ids of whole texts from a public tokenizer file, through a cache of words."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_BPE = "word_bpe_49k.json"

_TOGETHER = 1 << 22  # bytes of text that are split into words at once
_WORDS_TOGETHER = 4096  # words that are encoded at once; each takes far more memory until its ids are packed
_WORDS_JOINED = 512  # words of letters that are encoded as one text
_LETTERS = {bytes([letter]) for letter in b"abcdefghijklmnopqrstuvwxyz"}
_ACCENTED = {letter.encode() for letter in map(chr, range(0xC0, 0x250)) if letter.lower().isalpha()}
_MARKS = (b",", b".")


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE)


class WordTokenizer:
    """Encodes texts, with a shortcut for tokenizers that lower-case and never join words across white space.

    Such a tokenizer gives a text the ids of its words, one after another, so
    each word is encoded once per worker and looked up afterwards.  Texts that
    may hold the tokenizer's own added tokens are encoded whole, and so is every
    text if the tokenizer is of another kind.  The cache is
    emptied when it reaches ``cache_words`` words or ``cache_bytes`` bytes of them;
    workers that wait for other work keep it, so it stays small.
    """

    def __init__(self, path: str, cache_words: int = 250_000, cache_bytes: int = 10_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a worker for each core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[bytes, bytes] = {}
        self._limits, self._bytes = (cache_words, cache_bytes), 0
        self._added_starts = {token.content[:2] for token in self._tokenizer.get_added_tokens_decoder().values()}
        self._last = self._word_ends()
        self._marks = {mark: self._whole(mark.decode()) for mark in _MARKS}
        words = ["it", "was", "one", ",", "two", ".", "été", "3"]
        self._by_word = self._whole(" It  WAS\none, Two. Été 3 ") == b"".join(map(self._whole, words))

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def _whole(self, text: str) -> bytes:
        return self._packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _word_ends(self) -> np.ndarray | None:
        """For each id whether it ends a word; none if the tokenizer doesn't mark the ends of words."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            return None
        vocabulary = self._tokenizer.get_vocab()
        last = np.zeros(max(vocabulary.values()) + 1, bool)
        last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        return last

    def _each(self, words: list[str]) -> Iterator[bytes]:
        found = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return (self._packed(encoding.ids) for encoding in found)

    def _new(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Words with their ids.

        A word of letters is one word to the tokenizer too, so many of them are
        encoded as one text, which is much faster, and told apart by the ids that end words.
        """
        texts = [word.decode() for word in words]
        letters = [text for text in texts if text.isalpha()] if self._last is not None else []
        parts = [letters[at:at + _WORDS_JOINED] for at in range(0, len(letters), _WORDS_JOINED)]
        found = self._tokenizer.encode_batch_fast([" ".join(part) for part in parts], add_special_tokens=False)
        known = {}
        for part, encoding in zip(parts, found):
            ids = np.array(encoding.ids, "<u4")
            ends = (4 * (np.flatnonzero(self._last[ids]) + 1)).tolist()
            if len(ends) == len(part) and ends[-1] == ids.nbytes:
                packed = ids.tobytes()
                known.update(zip(part, [packed[begin:end] for begin, end in zip([0, *ends], ends)]))
        others = [text for text in texts if text not in known]
        known.update(zip(others, self._each(others)))
        return zip(words, map(known.__getitem__, texts))

    def _ids(self, words: list[bytes]) -> list[bytes]:
        """Ids of distinct words; a comma or full stop after a letter is a token of its own."""
        if len(self._known) >= self._limits[0] or self._bytes >= self._limits[1]:
            self._known.clear()
            self._bytes = 0
        known = self._known
        new = [word for word in words if word not in known]
        if new:
            ended = [word for word in new if word[-1:] in _MARKS and (word[-2:-1] in _LETTERS or word[-3:-1] in _ACCENTED)]
            stems = list(set(new).difference(ended).union([word[:-1] for word in ended]).difference(known))
            for at in range(0, len(stems), _WORDS_TOGETHER):
                known.update(self._new(stems[at:at + _WORDS_TOGETHER]))
            known.update([(word, known[word[:-1]] + self._marks[word[-1:]]) for word in ended])
            self._bytes += sum(map(len, new)) + sum(map(len, stems))
        return list(map(known.__getitem__, words))

    def _encode(self, texts: pa.Array) -> Iterator[bytes]:
        if not len(texts):
            return
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = split.flatten().dictionary_encode()
        distinct = pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary)
        ids = self._ids(pc.binary_join(distinct, pa.scalar(" ", pa.large_string()))[0].as_py().encode().split(b" "))
        flat = np.frombuffer(b"".join(ids), "<u4")
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts, word = np.cumsum(sizes) - sizes, words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[word])])
        result = flat[np.repeat(starts[word] - ends[:-1], sizes[word]) + np.arange(ends[-1])]
        bounds = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])]
        for begin, end in zip(bounds, bounds[1:]):
            yield result[begin:end].tobytes()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """For each text its ids as little-endian unsigned 32-bit integers; none for null."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = np.full(len(texts), not self._by_word)
        for start in self._added_starts:
            whole |= pc.match_substring(texts, start).to_numpy(zero_copy_only=False)
        block = np.cumsum(pc.binary_length(texts).to_numpy()) // _TOGETHER
        edges = np.flatnonzero(np.diff(block, prepend=-1, append=-1)) if len(texts) else []
        for begin, end in zip(edges, edges[1:]):
            part, special = texts.slice(begin, end - begin), whole[begin:end]
            short = self._encode(part.filter(pa.array(~special)))
            for i in range(len(part)):
                yield self._whole(part[i].as_py()) if special[i] else next(short)


@lru_cache(maxsize=1)
def shared_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer; its words stay known from task to task."""
    return WordTokenizer(path)

"""Byte-level BPE encoding and decoding with a public vocabulary of ranks.

A text is split by a pattern and each piece is encoded on its own.  A piece's
encoding is the one sequence of tokens in which no two neighbours would have
been merged differently when joined.  It is found from left to right: take the
longest token that gets along with the one before, and step back where none
does.  Every position is tried once, so time grows linearly with a piece.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Callable, Iterable
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How the vocabularies this is written for split a text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space with what follows it up to the next.  No piece goes beyond that,
# so each such word can be split on its own.  Four control characters count as
# white space here but not in the pattern above.
_WORDS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")

# Words, pieces and pairs of tokens whose result a worker remembers; when there are
# more, it forgets them all and works them out again.
_REMEMBERED = 1 << 19
# Longer words and pieces are rare and not worth remembering.
_SHORT = 64


class _Remembered(dict):
    """Results of a function of one argument, worked out when first asked for."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        result = self.function(key)
        if len(key) <= _SHORT:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[key] = result
        return result


class BytePairs:
    """Encoder and decoder for the lines of a ``.tiktoken`` rank file: a token
    in base 64 and its rank, which is also its id.  Every byte must be a token."""

    def __init__(self, rank_lines: bytes):
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        self.tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
        # The automaton takes text: each byte becomes the character of its value.
        self.ranks = {token.decode("latin-1"): rank for rank, token in self.tokens.items()}
        missing = [byte for byte in range(256) if chr(byte) not in self.ranks]
        if missing:
            raise ValueError(f"the vocabulary has no token for the bytes {missing}")
        self.longest = max(map(len, self.ranks))
        self.trie = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.trie.add_word(token, rank)
        self.split = regex.compile(SPLIT_PATTERN)
        self.compatible = _Remembered(self._compatible)
        self.pieces = _Remembered(self.encode_piece)
        self.words = _Remembered(self._encode_word)

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether merging the bytes of both tokens, lowest rank first, gives
        both again."""
        left, right = (self.tokens[rank].decode("latin-1") for rank in pair)
        never = len(self.tokens)
        parts = list(left + right)
        ranks = [self.ranks.get(a + b, never) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = self.ranks.get(parts[at - 1] + parts[at], never)
            if at < len(ranks):
                ranks[at] = self.ranks.get(parts[at] + parts[at + 1], never)
        return parts == [left, right]

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Ids of one piece of a text."""
        data = piece.encode().decode("latin-1")
        if data in self.ranks:
            return (self.ranks[data],)
        ranks, compatible, longest_prefix = self.ranks, self.compatible, self.trie.longest_prefix
        found: list[int] = []
        ends = [0]
        dead = set()
        at, limit = 0, self.longest
        while at < len(data):
            end = at + longest_prefix(data[at : at + limit])
            while end > at:
                rank = ranks.get(data[at:end])
                if rank is not None and end not in dead and (not found or compatible[found[-1], rank]):
                    break
                end -= 1
            if end > at:
                found.append(rank)
                ends.append(end)
                at, limit = end, self.longest
            else:
                # Nothing can follow here: shorten the token before.
                dead.add(at)
                found.pop()
                ends.pop()
                at, limit = ends[-1], at - ends[-1] - 1
        return tuple(found)

    def _encode_word(self, word: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable(map(self.pieces.__getitem__, self.split.findall(word))))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; none for a null."""
        words = (match[0] for match in _WORDS.finditer(text or ""))
        return np.fromiter(chain.from_iterable(map(self.words.__getitem__, words)), np.int32)

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(2)
def _loaded(rank_lines: bytes) -> BytePairs:
    """The encoder of a worker; it is built once and keeps what it remembers."""
    return BytePairs(rank_lines)


def read_ranks(path: str) -> bytes:
    """The content of a rank file that the session's process can read; it
    travels to the executors with the functions below."""
    with open(path, "rb") as file:
        return file.read()


def encode(ranks: bytes, text: Column) -> Column:
    """Token ids of a text (array of int), without special tokens.  A null or
    empty text has none."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        pairs = _loaded(ranks)
        ids = [pairs.encode(text.as_py()) for text in texts]
        offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *ids]))

    return encoded(text)


def decode(ranks: bytes, ids: Column) -> Column:
    """The bytes (binary) that token ids stand for; null for null.  An id that
    the vocabulary lacks is an error."""

    @F.arrow_udf("binary")
    def decoded(lists: pa.Array) -> pa.Array:
        pairs = _loaded(ranks)
        return pa.array([None if not ids.is_valid else pairs.decode(ids.values.to_numpy()) for ids in lists], pa.binary())

    return decoded(ids)

"""Pieces shared by the corpus operators: label folds, and words of whole Arrow text columns as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Text handled at once inside a task; a longer text is handled alone.
SLICE_BYTES = 4 << 20

SEPARATOR, WORD, OTHER = 0, 1, 2


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id as text leaves ``fold`` modulo ``folds``.

    False for a null id.
    """
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def byte_kinds(words: bytes, others: bytes = b"") -> np.ndarray:
    """Kind of each byte value: WORD, OTHER, or SEPARATOR for the rest."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(words)] = WORD
    kinds[list(others)] = OTHER
    return kinds


_ASCII = bytes(range(128))
_HIGH = bytes(range(128, 256))
_ALNUM = bytes(c for c in _ASCII if chr(c).isalnum())
_SPACE = b" \t\n\x0b\x0c\r"

# Letters, digits and everything beyond ASCII; the rest separates words.
ALPHANUMERIC_WORDS = byte_kinds(_ALNUM + _HIGH)
# Everything but ASCII white space.
SPACED_WORDS = byte_kinds(bytes(c for c in _ASCII + _HIGH if c not in _SPACE))
# Alphanumeric words, and runs of punctuation as tokens of their own.
WORDS_AND_MARKS = byte_kinds(
    _ALNUM + _HIGH, bytes(c for c in _ASCII if c not in _ALNUM and c not in _SPACE)
)

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Tokens(NamedTuple):
    """Tokens of several texts.  ``offsets[i]:offsets[i + 1]`` are text i's."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of whole texts, of about ``max_bytes`` each."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def tokenize(texts: pa.Array, kinds: np.ndarray, lower: bool = False) -> Tokens:
    """Maximal runs of bytes of one kind; a null text has none."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = np.zeros(0, np.uint8)
    if data_buffer is not None:
        data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    kind = kinds[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    edges = np.flatnonzero(change)
    run_kinds = kind[edges[:-1]]
    own = np.flatnonzero(run_kinds)
    starts = edges[own]
    return Tokens(
        data, offsets, starts, edges[own + 1] - starts, run_kinds[own], np.searchsorted(starts, offsets)
    )


_KEEP_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all 64 bits."""
    values = values * _MULTIPLIER
    values = (values ^ (values >> np.uint64(31))) * _MULTIPLIER
    return values ^ (values >> np.uint64(29))


def token_hashes(tokens: Tokens) -> np.ndarray:
    """64-bit hash of each token's bytes."""
    padded = np.concatenate([tokens.data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(tokens.data) + 1,), "<u8", padded, 0, (1,))
    starts, lengths = tokens.starts, tokens.lengths
    hashes = mix(lengths.astype(np.uint64) ^ (eight[starts] & _KEEP_BYTES[np.minimum(lengths, 8)]) * _MULTIPLIER)
    done, longer = 8, np.flatnonzero(lengths > 8)
    while len(longer):
        rest = eight[starts[longer] + done] & _KEEP_BYTES[np.minimum(lengths[longer] - done, 8)]
        hashes[longer] = mix(hashes[longer] ^ rest)
        done += 8
        longer = longer[lengths[longer] > done]
    return hashes


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values[offsets[i]:offsets[i + 1]]`` for each i; 0 if empty."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]

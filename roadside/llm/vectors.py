"""Random-indexing word vectors and document vectors pooled from them.

Words are hashed to a fixed number of buckets, so that the vector table has a
fixed size however many words the corpus has.  Every bucket has a random
sparse index vector; a word's vector is the sum of the index vectors of the
words next to it, over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadside.llm.text import (
    WORDS_AND_MARKS,
    Tokens,
    mix,
    sums_between,
    text_slices,
    token_hashes,
    tokenize,
)

BUCKETS = 1 << 14
DIMENSIONS = 32
# Entries of +1 or -1 in an index vector; the rest is 0.
NONZERO = 2

# Buckets whose vectors travel together when partial tables are added up.
_BLOCK = 256
# Tokens whose vectors are gathered at once.
_POOLED_AT_ONCE = 1 << 17


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """(dimension, sign) of each bucket's nonzero entries."""
    draws = mix(np.arange(1, BUCKETS * NONZERO + 1, dtype=np.uint64)).reshape(BUCKETS, NONZERO)
    dims = (draws >> np.uint64(8)) % np.uint64(DIMENSIONS)
    return dims.astype(np.int64), np.where(draws & np.uint64(1), 1.0, -1.0)


def index_table() -> np.ndarray:
    """The index vectors themselves, as a table of word vectors."""
    dims, signs = _index_vectors()
    table = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    np.add.at(table, (np.arange(BUCKETS)[:, None], dims), signs)
    return table


def _buckets(tokens: Tokens) -> np.ndarray:
    return (token_hashes(tokens) >> np.uint64(40)).astype(np.int64) % BUCKETS


def _context_sums(texts: pa.Array, table: np.ndarray) -> None:
    """Add the index vectors of each word's neighbours to its row."""
    dims, signs = _index_vectors()
    for part in text_slices(texts):
        tokens = tokenize(part, WORDS_AND_MARKS)
        if len(tokens.starts) < 2:
            continue
        words = _buckets(tokens)
        adjacent = np.ones(len(words) - 1, bool)
        inner = tokens.offsets[(tokens.offsets > 0) & (tokens.offsets < len(words))]
        adjacent[inner - 1] = False
        left, right = words[:-1][adjacent], words[1:][adjacent]
        for word, context in ((left, right), (right, left)):
            for k in range(NONZERO):
                table += np.bincount(
                    word * DIMENSIONS + dims[context, k], signs[context, k], BUCKETS * DIMENSIONS
                )


def word_vectors(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Unit word vectors learned from every text, one row per bucket.

    Each task adds up its own table; the partial tables are dealt out by
    block of buckets and added there, one batch at a time.  What reaches the
    driver is one table of fixed size (BUCKETS x DIMENSIONS).
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(BUCKETS * DIMENSIONS)
        for batch in batches:
            _context_sums(batch.column(0), table)
        blocks = table.astype(np.float32).reshape(-1, _BLOCK * DIMENSIONS)
        yield pa.RecordBatch.from_pydict(
            {"block": pa.array(range(len(blocks)), pa.int32()), "sums": [b.tobytes() for b in blocks]}
        )

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = np.frombuffer(part.as_buffer(), np.float32)
                sums[block] = sums[block] + values if block in sums else values.astype(np.float64)
        yield pa.RecordBatch.from_pydict(
            {
                "block": pa.array(list(sums), pa.int32()),
                "sums": pa.array([s.astype(np.float32).tobytes() for s in sums.values()], pa.binary()),
            }
        )

    schema = "block int, sums binary"
    blocks = (
        docs.select(text_column).mapInArrow(partial, schema).repartition("block").mapInArrow(total, schema)
    )
    table = np.zeros((BUCKETS // _BLOCK, _BLOCK * DIMENSIONS), np.float32)
    for row in blocks.collect():
        table[row["block"]] = np.frombuffer(row["sums"], np.float32)
    table = table.reshape(BUCKETS, DIMENSIONS)
    norms = np.linalg.norm(table, axis=1, keepdims=True)
    return table / np.maximum(norms, 1.0)


def pooled_vectors(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """One row per text: the mean of its words' vectors, then the length of
    that mean, the logarithm of the number of words, and the shares of words
    that repeat the last and the last but one.  All 0 for a text without words."""
    parts = [np.zeros((0, DIMENSIONS + 4), np.float32)]
    for part in text_slices(texts):
        tokens = tokenize(part, WORDS_AND_MARKS)
        words, offsets = _buckets(tokens), tokens.offsets
        counts = np.diff(offsets)
        row = np.repeat(np.arange(len(counts)), counts)
        sums = np.zeros((len(counts), DIMENSIONS))
        for at in range(0, len(words), _POOLED_AT_ONCE):
            rows = row[at : at + _POOLED_AT_ONCE]
            first = np.flatnonzero(np.diff(rows, prepend=-1))
            sums[rows[first]] += np.add.reduceat(table[words[at : at + _POOLED_AT_ONCE]], first, axis=0)
        size = np.maximum(counts, 1)
        mean = sums / size[:, None]
        extra = [np.linalg.norm(mean, axis=1), np.log1p(counts)]
        for lag in (1, 2):
            same = np.zeros(len(words), np.int64)
            same[lag:] = (words[lag:] == words[:-lag]) & (row[lag:] == row[:-lag])
            extra.append(sums_between(same, offsets) / size)
        parts.append(np.column_stack([mean, *extra]).astype(np.float32))
    return np.concatenate(parts)

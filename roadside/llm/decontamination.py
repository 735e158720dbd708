"""Benchmark passages in training texts, found with suffix arrays.

Training texts are cut into shards; each shard gets a suffix array over its
words, in which every suffix of every benchmark item is looked up by binary
search.  Texts that hold a passage can then be removed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadside.llm.text import ALPHANUMERIC_WORDS, text_slices, token_hashes, tokenize

# Words in a row that make a match; a shorter item must occur whole.
WINDOW = 10

# Benchmark text that is looked up at once, and so sent to every task.  A
# larger benchmark is looked up in several passes.
BLOCK_BYTES = 16 << 20

# Matching places that are looked at together.
_PLACES_AT_ONCE = 1 << 20

_MATCHES = "array<struct<item_id: string, item_start: int, doc_start: int, length: int>>"


class Items(NamedTuple):
    """Benchmark items as numbered words: 0 is a word of no item.

    ``words`` holds all items with WINDOW zeros after each; a window of
    ``lengths[i]`` words starts at ``starts[i]`` and belongs to ``owners[i]``.
    """

    vocabulary: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    item_starts: np.ndarray
    names: list[list[str]]


def _numbered(texts: pa.Array, vocabulary: np.ndarray | None, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vocabulary, numbers of all words with ``gap`` zeros after each text,
    where each text starts, with the end added)."""
    tokens = tokenize(texts, ALPHANUMERIC_WORDS, lower=True)
    hashes = token_hashes(tokens)
    if vocabulary is None:
        vocabulary = np.unique(hashes)
    numbers = np.zeros(len(hashes), np.int64)
    if len(vocabulary):
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        numbers = np.where(vocabulary[at] == hashes, at + 1, 0)
    counts = np.diff(tokens.offsets)
    starts = tokens.offsets + gap * np.arange(len(counts) + 1)
    words = np.zeros(starts[-1], np.int64)
    words[np.arange(len(numbers)) + gap * np.repeat(np.arange(len(counts)), counts)] = numbers
    return vocabulary, words, starts


def prepare_items(items: list[tuple[str, str]], window: int = WINDOW) -> Items:
    """Number the items' words and list their windows.  Items of equal text
    are looked up once."""
    names: dict[str, list[str]] = {}
    for item_id, text in items:
        names.setdefault(text, []).append(item_id)
    vocabulary, words, item_starts = _numbered(pa.array(list(names), pa.string()), None, window)
    counts = np.diff(item_starts) - window
    windows = np.where(counts == 0, 0, np.maximum(counts - window + 1, 1))
    owners = np.repeat(np.arange(len(counts)), windows)
    first = np.concatenate([[0], np.cumsum(windows)])[:-1]
    starts = item_starts[owners] + np.arange(len(owners)) - first[owners]
    lengths = np.minimum(counts, window)[owners]
    return Items(vocabulary, words, starts, lengths, owners, item_starts, list(names.values()))


def suffix_array(words: np.ndarray, vocabulary_size: int, depth: int) -> np.ndarray:
    """Starts of the suffixes that begin with a known word, in order of their
    first ``depth`` words.  An unknown word (0) ends the comparison, as no
    item goes on there.

    Several word numbers are packed into one sort key; only suffixes that are
    still equal and may go on are sorted by the next key.
    """
    bits = max(1, int(vocabulary_size).bit_length())
    width = 62 // bits
    padded = np.concatenate([words, np.zeros(depth + 2 * width, np.int64)])

    def keys(at: np.ndarray) -> np.ndarray:
        key, open_ = np.zeros(len(at), np.int64), np.ones(len(at), bool)
        for k in range(width):
            word = np.where(open_, padded[at + k], 0)
            open_ = word != 0
            key = key << bits | word
        return key

    order = np.flatnonzero(words)
    key = keys(order)
    rank = np.argsort(key, kind="stable")
    order, key = order[rank], key[rank]
    tied, group = np.arange(len(order)), key
    for done in range(width, depth, width):
        same = group[1:] == group[:-1]
        going_on = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        going_on &= key & ((1 << bits) - 1) != 0
        tied, group = tied[going_on], group[going_on]
        if not len(tied):
            break
        group = np.concatenate([[0], np.cumsum(group[1:] != group[:-1])])
        key = keys(order[tied] + done)
        rank = np.lexsort((key, group))
        order[tied] = order[tied][rank]
        key = key[rank]
        group = np.concatenate([[0], np.cumsum((group[1:] != group[:-1]) | (key[1:] != key[:-1]))])
    return order


def _bounds(order: np.ndarray, words: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the range of the suffix array that begins with it, by
    binary search for all windows at once."""
    depth = int(items.lengths.max(initial=0))
    padded = np.concatenate([words, np.zeros(depth, np.int64)])

    def side(after_equal: bool) -> np.ndarray:
        low = np.zeros(len(items.starts), np.int64)
        high = np.full(len(items.starts), len(order), np.int64)
        while (open_ := low < high).any():
            middle = (low + high) // 2
            at = order[np.minimum(middle, len(order) - 1)]
            sign = np.zeros(len(low), np.int64)
            for k in range(depth):
                ask = (sign == 0) & (k < items.lengths)
                if not ask.any():
                    break
                sign[ask] = np.sign(padded[at[ask] + k] - items.words[items.starts[ask] + k])
            right = open_ & ((sign < 0) | ((sign == 0) & after_equal))
            low = np.where(right, middle + 1, low)
            high = np.where(open_ & ~right, middle, high)
        return low

    return side(False), side(True)


def _match_ends(
    order: np.ndarray, n_words: int, low: np.ndarray, high: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where matches begin and end, each as rows of (window, place in the text).

    Windows that follow each other in an item and in the text are one match.
    Whether a neighbour matches too shows in its range of the suffix array, so
    the places are gone through in parts and only the ends are kept.  One word
    repeated throughout an item and a text has millions of places.
    """
    rank = np.full(n_words + 2, -1)
    rank[order + 1] = np.arange(len(order))

    def alone(window: np.ndarray, at: np.ndarray, step: int) -> np.ndarray:
        next_ = np.clip(window + step, 0, len(owners) - 1)
        place = rank[at + 1 + step]
        matches = (low[next_] <= place) & (place < high[next_]) & (owners[next_] == owners[window])
        return ~matches | (next_ == window)

    matching = np.flatnonzero(high > low)
    counts = (high - low)[matching]
    total = np.cumsum(counts)
    begins, ends = [np.zeros((0, 2), np.int64)], [np.zeros((0, 2), np.int64)]
    first = 0
    while first < len(matching):
        done = total[first] - counts[first]
        last = max(first + 1, int(np.searchsorted(total, done + _PLACES_AT_ONCE, side="right")))
        part = slice(first, last)
        window = np.repeat(matching[part], counts[part])
        within = np.arange(len(window)) - np.repeat(total[part] - counts[part] - done, counts[part])
        at = order[low[window] + within]
        pairs = np.stack([window, at], axis=1)
        begins.append(pairs[alone(window, at, -1)])
        ends.append(pairs[alone(window, at, 1)])
        first = last
    return np.concatenate(begins), np.concatenate(ends)


def longest_matches(texts: pa.Array, items: Items) -> list[list[dict]]:
    """For each text, the longest verbatim matches with the items, each at
    least a window long, with their places in the item and in the text."""
    _, words, starts = _numbered(texts, items.vocabulary, 1)
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    depth = int(items.lengths.max(initial=0))
    order = suffix_array(words, len(items.vocabulary), depth)
    if not len(order) or not depth:
        return found
    low, high = _bounds(order, words, items)
    begins, ends = _match_ends(order, len(words), low, high, items.owners)
    if not len(begins):
        return found
    # On one diagonal, matches follow each other: the first begin belongs to the
    # first end.
    begins, ends = (
        pairs[np.lexsort((items.starts[pairs[:, 0]], pairs[:, 1] - items.starts[pairs[:, 0]]))]
        for pairs in (begins, ends)
    )
    window, at = begins.T
    text = np.searchsorted(starts, at, side="right") - 1
    owner = items.owners[window]
    length = items.lengths[window] + ends[:, 1] - at
    places = zip(
        text.tolist(), owner.tolist(), (items.starts[window] - items.item_starts[owner]).tolist(),
        (at - starts[text]).tolist(), length.tolist(),
    )
    for i, j, item_start, doc_start, n in places:
        for name in items.names[j]:
            found[i].append({"item_id": name, "item_start": item_start, "doc_start": doc_start, "length": n})
    return found


def _lookup(items: Items, text: Column) -> Column:
    @F.arrow_udf(_MATCHES)
    def matches(texts: pa.Array) -> pa.Array:
        found = [row for part in text_slices(texts) for row in longest_matches(part, items)]
        kind = pa.struct(
            [("item_id", pa.string()), ("item_start", pa.int32()), ("doc_start", pa.int32()), ("length", pa.int32())]
        )
        return pa.array(found, pa.list_(kind))

    return matches(text)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``docs`` with a column ``matches``: the verbatim matches of its ``text``
    with ``benchmark`` (``item_id``, ``text``) of at least ``window`` words, or
    of a whole item that is shorter.

    Each match names the item, where it starts in the item and in the text (in
    words from 0) and its length in words.  Words are letters and digits, and
    everything beyond ASCII, without ASCII case.  Null and empty texts match
    nothing, nor do items without words; an item without an id counts as ''.
    A column that is already named ``matches`` is replaced.
    """
    known = benchmark.where("text IS NOT NULL").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text"
    ).distinct()
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    columns = []
    for block in range(blocks):
        part = known.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        items = prepare_items([(row["item_id"], row["text"]) for row in part.collect()], window)
        columns.append(_lookup(items, F.col("text")))
    return docs.withColumn("matches", F.concat(*columns))


def matched_words(matches: Column) -> Column:
    """Words of the text that lie in any match."""
    spans = F.array_sort(
        F.transform(matches, lambda m: F.struct(m["doc_start"].alias("a"), (m["doc_start"] + m["length"]).alias("b")))
    )
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(
        spans,
        start,
        lambda seen, span: F.struct(
            (seen["n"] + F.greatest(span["b"] - F.greatest(span["a"], seen["reach"]), F.lit(0))).alias("n"),
            F.greatest(seen["reach"], span["b"]).alias("reach"),
        ),
        lambda seen: seen["n"],
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a passage of ``benchmark``."""
    columns = [F.col(f"doc.`{name}`") for name in docs.columns]
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.col("text"))
    return benchmark_matches(whole, benchmark, window).where(F.size("matches") == 0).select(*columns)

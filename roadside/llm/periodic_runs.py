"""Stretches in which a text repeats itself word by word.

A run is a longest possible stretch of words that repeats its first ``period``
words at least ``REPEATS`` times.  Texts are read once.  For each word, the
lags at which the same word stood earlier are compared with the lags that have
matched so far: those go on, or end and give a run if they lasted long enough.

A lag is only taken up at words whose number it divides.  A run crosses at
least three such words, so none is missed, and a text of n words looks back
about n log n times however often a word is repeated.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

REPEATS = 4
MIN_WORDS = 6

# Word numbers whose divisors are held at once.
_STRETCH = 1 << 15


class Run(NamedTuple):
    """``length`` words from word ``start`` on, ``period`` words apart equal."""

    start: int
    period: int
    length: int


def _divisors(begin: int, largest: int) -> list[list[int]]:
    """Divisors up to ``largest`` of ``begin`` and the numbers after it."""
    found: list[list[int]] = [[] for _ in range(_STRETCH)]
    for lag in range(1, largest + 1):
        for at in range(-begin % lag, _STRETCH, lag):
            found[at].append(lag)
    return found


_first_divisors = functools.cache(functools.partial(_divisors, 0, _STRETCH))


def _lags(n_words: int) -> Iterator[list[int]]:
    """For each word number, the lags that are taken up there."""
    yield from _first_divisors()
    for begin in range(_STRETCH, n_words, _STRETCH):
        yield from _divisors(begin, n_words // REPEATS)


def find_runs(words: list) -> list[Run]:
    """All runs of ``words``, by start and period."""
    often = {word for word, count in Counter(words).items() if count >= REPEATS}
    if not often:
        return []
    runs: list[Run] = []
    # Lags that match at the moment, and the first word that matched.
    active: dict[int, int] = {}

    def finish(end: int, lags: list[int]) -> None:
        """Emit the runs of lags that stop matching at ``end``.  A multiple of a
        run's period ends with it and has the same start."""
        periods: dict[int, int] = {}
        for lag in sorted(lags):
            start = active.pop(lag) - lag
            if end - start >= max(MIN_WORDS, REPEATS * lag):
                periods.setdefault(start, lag)
        runs.extend(Run(start, period, end - start) for start, period in periods.items())

    for at, (word, lags) in enumerate(zip(words, _lags(len(words)))):
        if active:
            ended = [lag for lag in active if words[at - lag] != word]
            if ended:
                finish(at, ended)
        if at == 0 or word not in often:
            continue
        for lag in lags:
            if words[at - lag] != word or lag in active:
                continue
            # Within a run, multiples of its period match too but are no periods.
            if any(lag % short == 0 and at - first + short >= lag for short, first in active.items()):
                continue
            first = at
            while first > lag and words[first - 1] == words[first - 1 - lag]:
                first -= 1
            active[lag] = first
    finish(len(words), list(active))
    return sorted(runs)


def collapse(words: list, runs: list[Run]) -> list:
    """``words`` without those that lie in a run after its first period."""
    keep = bytearray(b"\1") * len(words)
    for run in runs:
        keep[run.start + run.period : run.start + run.length] = bytes(run.length - run.period)
    return list(compress(words, keep))


def periodic_runs(text: Column) -> Column:
    """Runs of a text and the text without its repetitions.

    A struct of ``n_words``, ``runs`` (array of ``start``, ``period`` and
    ``length``, counted in words from 0 and sorted) and ``collapsed`` (the words
    kept, joined by a space).  Words are separated by ASCII white space.  A null
    or empty text has no words, no runs and an empty ``collapsed``.
    """
    run = pa.struct([("start", pa.int64()), ("period", pa.int64()), ("length", pa.int64())])
    kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())])

    @F.arrow_udf("n_words long, runs array<struct<start: long, period: long, length: long>>, collapsed string")
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = (text.as_py() or "").encode().split()
            runs = find_runs(words)
            kept = b" ".join(collapse(words, runs) if runs else words).decode()
            rows.append({"n_words": len(words), "runs": [r._asdict() for r in runs], "collapsed": kept})
        return pa.array(rows, kind)

    return found(text)

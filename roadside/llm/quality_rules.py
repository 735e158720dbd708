"""Quality rules with cutoffs that provably spare good documents.

Each rule rejects documents in which one measure is too large.  Cutoffs are
allowed only if labelled good documents of the same stratum show, by an exact
binomial test, that all rules together reject no more than a given share of
them; the tests of all cutoffs and strata are corrected together.
"""

from __future__ import annotations

from bisect import bisect_right
from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadside.llm.text import SPACED_WORDS, mix, sums_between, text_slices, token_hashes, tokenize

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Largest share of a stratum's good documents that the rules may reject, and the
# probability that this promise is broken anywhere.
MAX_FALSE_REJECTION = 0.01
FAILURE_PROBABILITY = 0.05

# Each measure and the cutoffs tried for it; a rule rejects what lies above.
CUTOFFS = {
    "symbols_per_word": [0.02, 0.05, 0.1, 0.2, 0.4, 0.8],
    "duplicate_line_share": [0.1, 0.2, 0.3, 0.5, 0.7],
    "repeated_word_share": [0.02, 0.05, 0.1, 0.15, 0.2, 0.25],
    "letters_per_word": [6.0, 6.5, 7.0, 8.0, 10.0, 14.0],
}

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def _repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a window of words found twice in it."""
    n = len(hashes) - REPEAT_WINDOW + 1
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    if n <= 0:
        return np.zeros(len(offsets) - 1, np.int64)
    windows = mix(row[:n].astype(np.uint64))
    for k in range(REPEAT_WINDOW):
        windows = mix(windows ^ hashes[k : n + k])
    inside = np.flatnonzero(row[:n] == row[REPEAT_WINDOW - 1 :])
    order = inside[np.argsort(windows[inside])]
    equal = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    repeated = np.unique(np.concatenate([order[equal], order[equal + 1]]))
    depth = np.zeros(len(hashes) + 1, np.int64)
    depth[repeated] += 1
    depth[repeated + REPEAT_WINDOW] -= 1
    return sums_between(np.cumsum(depth[:-1]) > 0, offsets)


def _duplicate_lines(text: bytes) -> tuple[int, int]:
    """(lines with a word, those equal to an earlier line)."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def measure(text: Column) -> Column:
    """Counts over a whole text: ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols``, ``n_lines`` (with a word), ``n_dup_lines`` (equal to
    an earlier one) and ``n_repeat_words`` (in windows of eight words found
    twice or more).  Words are separated by ASCII white space.  All 0 for a
    null or empty text."""

    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

    @F.arrow_udf(", ".join(f"{name} bigint" for name in names))
    def measures(texts: pa.Array) -> pa.Array:
        parts = [np.zeros((0, len(names)), np.int64)]
        for part in text_slices(texts):
            tokens = tokenize(part, SPACED_WORDS)
            data = tokens.data
            in_word = (SPACED_WORDS[data] != 0) & _STARTS_CHARACTER[data]
            raw = data.tobytes()
            bounds = tokens.text_offsets.tolist()
            lines = np.array([_duplicate_lines(raw[a:b]) for a, b in zip(bounds, bounds[1:])])
            parts.append(
                np.column_stack(
                    [
                        np.diff(tokens.offsets),
                        sums_between(in_word, tokens.text_offsets),
                        sums_between(_IS_SYMBOL[data], tokens.text_offsets),
                        lines,
                        _repeated_words(token_hashes(tokens), tokens.offsets),
                    ]
                )
            )
        columns = np.concatenate(parts).T
        return pa.StructArray.from_arrays([pa.array(c.copy(), pa.int64()) for c in columns], names=names)

    return measures(text)


def ratios() -> dict[str, Column]:
    """The rules' measures over the columns that :func:`measure` returns."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / words,
        "letters_per_word": F.col("word_chars") / words,
    }


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def binomial_tail(rejected: int, n: int, share: float) -> float:
    """Probability that at most ``rejected`` of ``n`` good documents are
    rejected if their true share is ``share``."""
    terms = (
        lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(share) + (n - k) * log1p(-share)
        for k in range(min(rejected, n) + 1)
    )
    return min(1.0, sum(exp(term) for term in terms))


def choose_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    failure_probability: float = FAILURE_PROBABILITY,
) -> dict[str | None, dict[str, float]]:
    """Cutoffs of the rules, by stratum.

    ``measured`` has ``doc_id``, ``stratum`` and the columns of
    :func:`measure`; ``labels`` has ``doc_id`` and ``label`` (1 for good).
    A setting gives each rule a cutoff or none.  It is proven for a stratum if
    so few of its good documents that pass the base rules are rejected by any
    rule that a share of ``max_false_rejection`` is implausible, at a level
    divided by the number of settings and strata.  Of the proven settings, the
    one that rejects most bad documents is chosen, then fewest good ones, then
    the strictest.  A stratum with too few labels to prove anything is absent
    and has nothing rejected.  A null stratum is one of its own.
    """
    steps = [
        sum((ratios()[rule] > cutoff).cast("int") for cutoff in cutoffs).alias(rule)
        for rule, cutoffs in CUTOFFS.items()
    ]
    shape = [len(cutoffs) + 1 for cutoffs in CUTOFFS.values()]
    settings = int(np.prod(shape))
    # Fewer good documents than this prove nothing even if none is rejected.
    least = log(failure_probability / settings) / log1p(-max_false_rejection)
    good = F.sum(F.col("label") * F.col("count")).over(Window.partitionBy("stratum"))
    cells = (
        measured.where(~base_failed())
        .join(labels, "doc_id")
        .groupBy("stratum", "label", *steps)
        .count()
        .withColumn("good", good)
        .where(F.col("good") >= least)
    )
    tables: dict[str | None, np.ndarray] = {}
    for row in cells.collect():
        table = tables.setdefault(row["stratum"], np.zeros([2, *shape], np.int64))
        table[row["label"]][tuple(row[rule] for rule in CUTOFFS)] = row["count"]
    chosen = {}
    for stratum, table in tables.items():
        kept = table
        for axis in range(1, table.ndim):
            kept = kept.cumsum(axis)
        rejected_bad, rejected = kept[(slice(None), *[-1] * len(shape))].reshape(2, *[1] * len(shape)) - kept
        level = failure_probability / (settings * len(tables))
        n = int(table[1].sum())
        allowed = bisect_right(range(n), level, key=lambda k: binomial_tail(k, n, max_false_rejection))
        proven = [tuple(at) for at in np.argwhere(rejected < allowed)]
        if proven:
            best = min(proven, key=lambda at: (-rejected_bad[at], rejected[at], sum(at)))
            own = zip(CUTOFFS.items(), best)
            chosen[stratum] = {rule: cutoffs[at] for (rule, cutoffs), at in own if at < len(cutoffs)}
    return chosen


def rejected_by(cutoffs: dict[str | None, dict[str, float]], stratum: Column) -> Column:
    """Names of the rules that reject a measured document, in order; none in a
    stratum without cutoffs."""
    measures = ratios()
    verdict = F.array().cast("array<string>")
    for name, own in cutoffs.items():
        if own:
            failed = [F.when(measures[rule] > cutoff, F.lit(rule)) for rule, cutoff in own.items()]
            verdict = F.when(stratum.eqNullSafe(F.lit(name)), F.array_compact(F.array(*failed))).otherwise(verdict)
    return verdict

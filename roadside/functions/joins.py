"""Join helpers: broadcast a side only behind a checked row bound."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is sent whole to every executor.  A million
# narrow dimension rows is a few tens of MB; beyond that the planner's own
# choice (sort-merge join, or AQE's runtime conversion) applies.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_row_counts(frames: list[DataFrame], max_rows: int) -> list[int]:
    """Row counts of ``frames``, each capped at ``max_rows + 1``.

    One Spark job for all frames; each frame is read at most up to the cap,
    so the check stays cheap even when a frame turns out to be large.
    """
    if not frames:
        return []
    tagged = [
        df.limit(max_rows + 1).select(F.lit(i).alias("i")) for i, df in enumerate(frames)
    ]
    counts = dict(
        (row["i"], row["n"])
        for row in reduce(DataFrame.unionAll, tagged)
        .groupBy("i")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    return [int(counts.get(i, 0)) for i in range(len(frames))]


# Verdicts already measured in this process, keyed by the frame's input files
# and the semantic hash of its plan.  Spark's writers give every data file a
# new name, so rewritten data never reuses a key.
_measured: dict[tuple, int] = {}


def _key(df: DataFrame, max_rows: int) -> tuple | None:
    try:
        files = tuple(sorted(df.inputFiles()))
    except Exception:
        return None
    if not files:
        return None
    return files, df.semanticHash(), max_rows


def broadcast_small(*frames: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> list[DataFrame]:
    """Mark each frame for broadcast when its row count is within ``max_rows``.

    Frames over the bound are returned unchanged and joined by shuffle.  The
    count runs once per plan and set of input files.
    """
    keys = [_key(df, max_rows) for df in frames]
    todo = [i for i, k in enumerate(keys) if k is None or k not in _measured]
    fresh = bounded_row_counts([frames[i] for i in todo], max_rows)
    counts = {i: n for i, n in zip(todo, fresh)}
    for i, n in counts.items():
        if keys[i] is not None:
            _measured[keys[i]] = n
    result = []
    for i, df in enumerate(frames):
        n = counts[i] if i in counts else _measured[keys[i]]
        result.append(F.broadcast(df) if n <= max_rows else df)
    return result

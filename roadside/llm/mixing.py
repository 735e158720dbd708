"""Mixing sources, languages and topics to target shares.

Iterative proportional fitting rakes the tokens of every combination of
source, language and topic until each of the three has its target shares;
documents are then sampled with the resulting probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadside.llm.vectors import DIMENSIONS, index_table, pooled_vectors
from roadside.session import written_once

TOPICS = 8
# Documents that the first centres are picked from; all documents move them.
_STARTS = 1_000
# Fixed-point unit of the sums behind the centres, so that they do not depend on
# the order of the documents.
_UNIT = 1 << 20

# Combinations of source, language and topic up to which they are raked in
# memory; more are raked as a table, with the same result.
CELLS_IN_MEMORY = 1 << 18
NONE = "(none)"

# Targets are the corpus's own shares to this power: below 1, small sources,
# languages and topics gain weight.
FLATTENING = 0.7
# Share of the corpus's tokens that the mix should have.
KEPT_TOKENS = 0.5

DIMENSION_COLUMNS = ("source", "lang", "topic")


def learn_topics(docs: DataFrame, topics: int = TOPICS, seed: int = 11, rounds: int = 20) -> np.ndarray:
    """Centres of ``topics`` groups of documents with similar words: k-means
    over the ``vector`` of every document; ``draw`` decides where it starts.

    Each task adds up its own documents, so what reaches the driver in a round
    is one sum per centre and dimension.
    """
    rows = docs.select("draw", "vector").orderBy("draw", "vector").limit(_STARTS).toPandas()
    if rows.empty:
        return np.zeros((1, DIMENSIONS))
    x = np.unique(_directions(np.stack(rows["vector"]).astype(np.float64)), axis=0)
    centers = x[np.random.default_rng(seed).choice(len(x), min(topics, len(x)), replace=False)]
    before = None
    for _ in range(rounds):
        sums = _sums_by_center(docs, centers)
        if before is not None and np.array_equal(sums, before):
            break
        centers, before = np.where(np.any(sums, axis=1, keepdims=True), _directions(sums), centers), sums
    return centers


def _sums_by_center(docs: DataFrame, centers: np.ndarray) -> np.ndarray:
    """Sum of the directions of the documents nearest to each centre."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centers.shape, np.int64)
        for batch in batches:
            x = _directions(_matrix(batch.column(0)))
            nearest = (x @ centers.T).argmax(1)
            units = np.rint(x * _UNIT).astype(np.int64)
            for k in range(len(centers)):
                sums[k] += units[nearest == k].sum(0)
        yield pa.RecordBatch.from_pydict({"place": np.arange(sums.size), "part": sums.ravel()})

    parts = docs.select("vector").mapInArrow(partial, "place bigint, part bigint")
    sums = np.zeros(centers.size)
    for row in parts.groupBy("place").agg(F.sum("part").alias("part")).collect():
        sums[row["place"]] = row["part"]
    return sums.reshape(centers.shape)


def _directions(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, DIMENSIONS).astype(np.float64)


def vector_and_tokens(text: Column) -> Column:
    """Struct of a text's ``vector``, pooled from the random index vectors of
    its words, and its number of ``tokens`` (words and runs of punctuation).
    A text without words has a vector of zeros and no tokens."""

    table = index_table()

    @F.arrow_udf("vector array<float>, tokens bigint")
    def describe(texts: pa.Array) -> pa.Array:
        pooled = pooled_vectors(texts, table)
        vectors = pa.array(list(pooled[:, :DIMENSIONS]), pa.list_(pa.float32()))
        tokens = np.rint(np.expm1(pooled[:, DIMENSIONS + 1].astype(np.float64)))
        return pa.StructArray.from_arrays([vectors, pa.array(tokens, pa.int64())], names=["vector", "tokens"])

    return describe(text)


def nearest_topic(centers: np.ndarray, vector: Column) -> Column:
    """Number of the centre that a document's vector is nearest to."""

    @F.arrow_udf("int")
    def nearest(vectors: pa.Array) -> pa.Array:
        return pa.array((_matrix(vectors) @ centers.T).argmax(1), pa.int32())

    return nearest(vector)


def rake(tokens: np.ndarray, targets: list[np.ndarray], rounds: int = 200) -> np.ndarray:
    """Scale ``tokens`` so that its sums along each dimension have the shares
    in ``targets``, keeping the total (iterative proportional fitting)."""
    total, fitted = tokens.sum(), tokens.astype(np.float64)
    for _ in range(rounds):
        before = fitted
        for axis, target in enumerate(targets):
            others = tuple(i for i in range(tokens.ndim) if i != axis)
            sums = fitted.sum(others, keepdims=True)
            wanted = total * target.reshape(sums.shape)
            fitted = fitted * np.divide(wanted, sums, out=np.zeros_like(sums), where=sums > 0)
        if np.abs(fitted - before).max(initial=0) <= 1e-9 * total:
            break
    return fitted


def _probabilities(tokens: np.ndarray, fitted: np.ndarray, kept: float) -> np.ndarray:
    """Inclusion probabilities in proportion to the raked weights, none above
    1, that keep the share ``kept`` of all tokens."""
    weight = np.divide(fitted, tokens, out=np.zeros_like(fitted), where=tokens > 0)
    low, high = 0.0, 1 / max(weight[weight > 0].min(initial=1.0), 1e-12)
    for _ in range(60):
        scale = (low + high) / 2
        enough = (np.minimum(1, scale * weight) * tokens).sum() >= kept * tokens.sum()
        low, high = (low, scale) if enough else (scale, high)
    return np.minimum(1, high * weight)


def _mix_in_memory(
    tokens: DataFrame, targets: dict[str, dict[str, float]], kept: float, flattening: float
) -> DataFrame:
    rows = tokens.collect()
    values = [sorted({row[c] for row in rows}) for c in DIMENSION_COLUMNS]
    places = [{value: i for i, value in enumerate(known)} for known in values]
    at = [tuple(place[row[c]] for place, c in zip(places, DIMENSION_COLUMNS)) for row in rows]
    table = np.zeros([len(known) for known in values])
    for place, row in zip(at, rows):
        table[place] = row["tokens"]
    shares = []
    for axis, column in enumerate(DIMENSION_COLUMNS):
        if own := targets.get(column):
            share = np.array([own.get(value, 0.0) for value in values[axis]])
        else:
            share = table.sum(tuple(i for i in range(table.ndim) if i != axis)) ** flattening
        shares.append(share / max(share.sum(), 1e-12))
    chosen = _probabilities(table, rake(table, shares), kept)
    return tokens.sparkSession.createDataFrame(
        [(*(row[c] for c in DIMENSION_COLUMNS), float(chosen[place])) for place, row in zip(at, rows)],
        ", ".join(f"{c} string" for c in DIMENSION_COLUMNS) + ", probability double",
    )


def _mix_in_tables(
    tokens: DataFrame, targets: dict[str, dict[str, float]], kept: float, flattening: float, rounds: int = 200
) -> DataFrame:
    """:func:`_mix_in_memory` for any number of values: each step of a round
    is a grouped sum, and only totals reach the driver."""
    total = float(tokens.agg(F.sum("tokens")).first()[0])
    wanted = {}
    for column in DIMENSION_COLUMNS:
        share = tokens.groupBy(column).agg(F.pow(F.sum("tokens").cast("double"), F.lit(flattening)).alias("share"))
        if own := targets.get(column):
            given = [(value, float(part)) for value, part in own.items()]
            given = tokens.sparkSession.createDataFrame(given, f"{column} string, share double")
            share = share.select(column).join(given, column)
        share = written_once(share, "shares")
        unit = total / max(share.agg(F.sum("share")).first()[0] or 0.0, 1e-12)
        wanted[column] = share.select(column, (F.col("share") * unit).alias("wanted"))
    cells = tokens.select(*DIMENSION_COLUMNS, "tokens", F.col("tokens").cast("double").alias("fitted"))
    for _ in range(rounds):
        scaled = cells.withColumn("before", F.col("fitted"))
        for column in DIMENSION_COLUMNS:
            sums = scaled.groupBy(column).agg(F.sum("fitted").alias("sum")).where("sum > 0")
            factors = written_once(
                sums.join(wanted[column], column).select(column, (F.col("wanted") / F.col("sum")).alias("factor")),
                "factors",
            )
            scaled = scaled.join(factors, column, "left").select(
                *DIMENSION_COLUMNS,
                "tokens",
                "before",
                (F.col("fitted") * F.coalesce("factor", F.lit(0.0))).alias("fitted"),
            )
        scaled = written_once(scaled, "raked")
        cells = scaled.drop("before")
        if scaled.agg(F.sum(F.abs(F.col("fitted") - F.col("before")))).first()[0] <= 1e-6 * total:
            break
    # Probabilities are the weights times a scale, none above 1.  The scale
    # rises until they keep enough tokens, or all that have a weight.
    weight = F.col("fitted") / F.col("tokens")
    scale = 0.0
    while True:
        full = weight * scale >= 1
        certain, open_ = cells.agg(
            F.sum(F.when(full, F.col("tokens")).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("fitted")))
        ).first()
        higher = (kept * total - certain) / open_ if open_ > 0 else scale
        if higher <= scale * (1 + 1e-9):
            break
        scale = higher
    return cells.select(*DIMENSION_COLUMNS, F.least(F.lit(1.0), weight * scale).alias("probability"))


def fit_mix(
    tokens: DataFrame,
    targets: dict[str, dict[str, float]] | None = None,
    kept_tokens: float = KEPT_TOKENS,
    flattening: float = FLATTENING,
    cells_in_memory: int = CELLS_IN_MEMORY,
) -> DataFrame:
    """Probability of keeping a document of each ``source``, ``lang`` and
    ``topic``, from the ``tokens`` of each combination of them.

    ``targets`` gives the shares of a dimension's values; without it they come
    from the corpus.  Every value has a share of its own, however many there
    are.  Where they have more than ``cells_in_memory`` combinations, these
    stay in tables and do not reach the driver.
    """
    values = tokens.agg(*(F.count_distinct(c) for c in DIMENSION_COLUMNS)).first()
    fit = _mix_in_memory if prod(values) <= cells_in_memory else _mix_in_tables
    return fit(tokens, targets or {}, kept_tokens, flattening)


def sample_mix(
    docs: DataFrame,
    targets: dict[str, dict[str, float]] | None = None,
    kept_tokens: float = KEPT_TOKENS,
    flattening: float = FLATTENING,
    seed: int = 5,
    columns: list[str] | None = None,
) -> DataFrame:
    """The documents of the mix, each with its ``topic``, ``tokens`` and
    ``probability`` beside the struct ``doc`` of its own columns, or of
    ``columns`` only.

    ``docs`` has ``doc_id``, ``text``, ``source`` and ``lang``; a null source
    or language is a value of its own.  Whether a document is kept depends on
    its id and text only, so that a repeated run or task decides alike, and
    repeated rows stay or go together.  Documents without words are never
    kept.
    """
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) / F.lit(float(1 << 53))
    # Texts are read for their words once; all uses below take the written table.
    described = written_once(
        docs.select(
            F.struct(*(columns or docs.columns)).alias("doc"),
            *(F.coalesce(F.col(c).cast("string"), F.lit(NONE)).alias(c) for c in ("source", "lang")),
            draw.alias("draw"),
            vector_and_tokens(F.col("text")).alias("about"),
        ).select("doc", "source", "lang", "about.vector", "about.tokens", "draw"),
        "described",
    ).where("tokens > 0")
    topic = nearest_topic(learn_topics(described), F.col("vector")).cast("string")
    described = described.withColumn("topic", topic).drop("vector")
    tokens = written_once(described.groupBy(*DIMENSION_COLUMNS).agg(F.sum("tokens").alias("tokens")), "tokens")
    fitted = written_once(fit_mix(tokens, targets, kept_tokens, flattening), "mix")
    return (
        described.join(fitted, list(DIMENSION_COLUMNS))
        .where("draw < probability")
        .select("doc", F.col("topic").cast("int").alias("topic"), "tokens", "probability")
    )

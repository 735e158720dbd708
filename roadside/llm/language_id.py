"""Language identification by compression.

Each language has a zstandard dictionary of raw sample text.  A text is
compressed with every dictionary; the language whose dictionary leaves the
fewest bytes wins, and a narrow win is marked as not accepted.
"""

from __future__ import annotations

import re
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"

# Sample text per language, in bytes, and the documents it is cut from at most.
DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCUMENTS = 64

# A text is compressed in pieces of this size, so that a long one is judged by
# the dictionaries throughout and not by what it has said before.
PIECE_BYTES = 2 << 10

# Least advantage over the next language, as a share of its size.
MIN_MARGIN = 0.02

# Bytes of advantage that make the best language e times as likely.
_BYTES_PER_NAT = 4.0

_WORDS = re.compile(r"[^\W\d_]+")


def _plain(text: str | None) -> bytes:
    """The words of a text in lower case, a word said again at once only once:
    case, digits, signs and echoes do not tell languages apart."""
    words = groupby(_WORDS.findall((text or "").lower()))
    return " ".join(word for word, _ in words).encode("utf-8", "replace")


class LanguageModel(NamedTuple):
    """Sample text of each language, in order of their names."""

    samples: dict[str, bytes]

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for sample in self.samples.values():
            dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=3)
            made.append(
                zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False)
            )
        return made


def learn_languages(
    docs: DataFrame, dictionary_bytes: int = DICTIONARY_BYTES, sample_documents: int = SAMPLE_DOCUMENTS
) -> LanguageModel:
    """Cut each language's sample from ``docs`` (``text``, ``lang``).

    Different texts are counted per language and drawn by their hash, so that
    copies are drawn together, used once and do not lower the others' chance.  At most
    ``sample_documents`` per language share its ``dictionary_bytes``.  Rows
    without text or language teach nothing.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL AND length(text) > 0").select(
        "lang", "text", F.xxhash64("text").alias("draw")
    )
    share = dictionary_bytes // sample_documents
    # One row per language, each of which has a whole dictionary in the model.
    counts = known.groupBy("lang").agg(F.approx_count_distinct("draw", 0.02).alias("n"))
    # Twice the wanted texts are let through on average, then the first kept.
    let_through = F.pmod("draw", F.lit(1 << 30)) < F.lit(2.0 * sample_documents * (1 << 30)) / F.col("n")
    start = F.greatest(F.lit(1), F.floor((F.length("text") - share) / 2).cast("int"))
    drawn = (
        known.join(F.broadcast(counts), "lang")
        .where(let_through)
        .select("lang", "draw", F.substring("text", start, share).alias("piece"))
        .groupBy("lang", "draw")
        .agg(F.first("piece").alias("piece"))
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("draw", "piece"))).alias("pieces"))
        .select("lang", F.array_join(F.slice("pieces", 1, sample_documents)["piece"], "\n").alias("sample"))
    )
    samples = {row["lang"]: _plain(row["sample"])[:dictionary_bytes] for row in drawn.collect()}
    return LanguageModel(dict(sorted(samples.items())))


def _sizes(data: bytes, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    pieces = [data[at : at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
    return np.array([sum(len(c.compress(piece)) for piece in pieces) for c in compressors])


def identify(model: LanguageModel, text: Column) -> Column:
    """Language of a text: a struct of ``lang``, ``score`` (0 to 1) and
    ``accepted``.

    ``accepted`` is false where the best dictionary wins by less than
    MIN_MARGIN.  A null text, or one without a letter, is ``und`` with score 0
    and not accepted; so is every text if no language is known.  Equal sizes
    go to the first language by name.
    """
    names = list(model.samples)

    @F.arrow_udf("lang string, score double, accepted boolean")
    def languages(texts: pa.Array) -> pa.Array:
        compressors = model.compressors()
        langs, scores, accepted = [], [], []
        for value in texts:
            text = value.as_py() or ""
            data = _plain(text)
            if not names or not any(map(str.isalpha, text)):
                langs.append(UNDETERMINED), scores.append(0.0), accepted.append(False)
                continue
            sizes = _sizes(data, compressors)
            best = int(sizes.argmin())
            behind = np.delete(sizes, best) - sizes[best]
            langs.append(names[best])
            scores.append(float(1 / (1 + np.exp(-behind / _BYTES_PER_NAT).sum())))
            accepted.append(bool(len(behind) == 0 or behind.min() >= MIN_MARGIN * sizes[best]))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
            names=["lang", "score", "accepted"],
        )

    return languages(text)

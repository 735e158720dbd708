"""Toxicity by a weighted lexicon.

Texts are folded first, so that look-alike letters and digits written for
letters do not hide a word.  An Aho-Corasick automaton finds lexicon entries,
whole words or beginnings of words; longer exception phrases win over the
entries they begin with.
The summed weight is normalised by the text's length and turned into a
probability.
"""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadside.llm.quality_classifier import labelled_sample

# Labelled documents that entries and the probability are learned from at most.
TRAINING_DOCUMENTS = 8_000
# Lengths of the word beginnings that are tried as entries beside whole words,
# and the different toxic words that must share one.
BEGINNINGS = (4, 5, 6, 7, 8)
WORDS_PER_BEGINNING = 3

# Insults that count before anything is learned, and words that are insults only
# beside others; both also with these endings.
BASE_ENTRIES = [
    "idiot", "imbecile", "moron", "scum", "retard", "bastard", "bitch", "asshole", "fuck", "shit", "whore", "slut",
]
MILD_ENTRIES = ["stupid", "loser", "pathetic", "worthless", "disgusting", "trash", "clown"]
ENDINGS = ["", "s", "es", "y", "ty", "ic", "ed", "er", "ers", "ing"]
BASE_WEIGHT = 3.0
MILD_WEIGHT = 0.8

# Phrases that begin with an entry but insult nobody.
EXCEPTIONS = [
    "trash can", "trash bin", "trash bag", "trash collection", "clown fish", "disgusting smell",
]

# Letters of other scripts that look like Latin ones, and what they look like.
HOMOGLYPHS = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l",
    "м": "m", "о": "o", "р": "p", "ԛ": "q", "ѕ": "s", "т": "t", "ц": "u", "ѵ": "v", "ԝ": "w", "х": "x",
    "у": "y", "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g", "ɩ": "i",
}
# Digits that are written for letters.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g"}


class _Folding(dict):
    """Character table for str.translate, filled as characters turn up:
    letters stay, look-alikes and digits become letters, full-width letters
    become plain ones, invisible characters go, the rest becomes a space."""

    def __missing__(self, code: int) -> str:
        letter = chr(code)
        if 0xFF21 <= code <= 0xFF5A:
            letter = chr(code - 0xFEE0).lower()
        letter = HOMOGLYPHS.get(letter) or DIGITS.get(letter) or letter
        hidden = unicodedata.category(letter[0]) in ("Mn", "Cf")
        self[code] = letter if letter.isalpha() else "" if hidden else " "
        return self[code]


_folding = _Folding()


def fold(text: str | None) -> str:
    """Lower-case words of folded letters, each with a space on both sides."""
    words = unicodedata.normalize("NFC", (text or "").lower()).translate(_folding).split()
    return "".join(f" {word} " for word in words)


def without_accents(folded: str) -> str:
    """The words of a folded text that have accents, with the plain letters."""
    plain = "".join(c for c in unicodedata.normalize("NFD", folded) if not unicodedata.combining(c))
    return "".join(f" {word} " for word, own in zip(plain.split(), folded.split()) if word != own)


def entry(phrase: str) -> str:
    """A lexicon entry that matches the words of ``phrase`` and no longer ones."""
    return fold(phrase)[1:]


class Lexicon(NamedTuple):
    """Weights of entries (0 for exceptions), and the probability's slope and
    intercept over the normalised weight.  An entry that does not end in a
    space matches all words that begin with it."""

    weights: dict[str, float]
    slope: float = 4.0
    intercept: float = -2.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(" " + entry, weight)
        found.make_automaton()
        return found

    def probability(self, weight: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * weight + self.intercept, -40, 40)))


BASE_LEXICON = Lexicon(
    {entry(word + ending): BASE_WEIGHT for word in BASE_ENTRIES for ending in ENDINGS}
    | {entry(word + ending): MILD_WEIGHT for word in MILD_ENTRIES for ending in ENDINGS}
    | {entry(phrase): 0.0 for phrase in EXCEPTIONS}
)


def normalised_weights(texts: pa.Array, automaton: ahocorasick.Automaton) -> np.ndarray:
    """Summed weight of the entries in each text over the logarithm of its
    number of words: a few insults count in a long text too, but less.

    Accents tell words of many languages apart, so only the insults known from
    the start are also found under accents they do not have."""
    weights = np.zeros(len(texts))
    known = BASE_LEXICON.automaton()
    for i, text in enumerate(texts):
        folded = fold(text.as_py())
        found = sum(weight for _, weight in automaton.iter_long(folded))
        if not folded.isascii():
            found += sum(weight for _, weight in known.iter_long(without_accents(folded)))
        if found:
            weights[i] = found / np.log(folded.count(" ") / 2 + np.e)
    return weights


def _learned_entries(sample: DataFrame, documents: tuple[int, int]) -> dict[str, float]:
    """Entries that toxic texts use and others do not, with log-odds weights.

    A use counts once for each different word that follows, so that copies of
    one text do not make its words look toxic.
    """

    @F.arrow_udf("string")
    def folded(texts: pa.Array) -> pa.Array:
        return pa.array([fold(t.as_py()) for t in texts], pa.string())

    words = F.split(F.trim(folded("text")), "  ")
    uses = (
        sample.select("label", words.alias("words"))
        .select("label", F.inline(F.arrays_zip(F.col("words").alias("word"), F.expr("slice(words, 2, size(words))").alias("next"))))
        .where("length(word) >= 3")
        .groupBy("word", "next")
        .agg(F.max("label").alias("toxic"), F.min("label").alias("always"), F.count("*").alias("n"))
    )
    entries = F.array(F.concat("word", F.lit(" ")), *(F.expr(f"if(length(word) > {n}, left(word, {n}), null)") for n in BEGINNINGS))
    clean, toxic = documents
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    learned = (
        uses.select(F.explode(entries).alias("entry"), "word", "toxic", "always")
        .where("entry IS NOT NULL")
        .groupBy("entry")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum(1 - F.col("always")).alias("clean"),
            F.count_distinct(F.when(F.col("toxic") == 1, F.col("word"))).alias("words"),
        )
        .where("toxic >= 6 AND clean * 20 <= toxic")
        .where((F.col("words") >= WORDS_PER_BEGINNING) | F.col("entry").endswith(" "))
        .select("entry", odds.alias("weight"))
    )
    return {row["entry"]: row["weight"] for row in learned.collect() if row["weight"] > 1}


def _fit(weights: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic regression."""
    x = np.column_stack([weights, np.ones(len(weights))])
    balance = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    coefficients = np.array([4.0, -2.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ coefficients, -40, 40)))
        slope = x.T @ (balance * (p - labels)) + 1e-3 * coefficients
        curve = (x * (balance * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        coefficients = coefficients - np.linalg.solve(curve, slope)
    return float(coefficients[0]), float(coefficients[1])


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = BASE_LEXICON,
    training_documents: int = TRAINING_DOCUMENTS,
) -> Lexicon:
    """Extend ``base`` by entries learned from ``labels`` (``doc_id``,
    ``label``: 1 for toxic; one row per id), from at most
    ``training_documents`` of them.  Without documents of both labels,
    ``base`` is returned unchanged."""
    sample = labelled_sample(docs, labels, training_documents)
    counts = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(counts) < 2:
        return base
    lexicon = base._replace(weights=_learned_entries(sample, (counts[0], counts[1])) | base.weights)

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        return pa.array(normalised_weights(texts, lexicon.automaton()), pa.float64())

    rows = sample.select(weigh("text").alias("weight"), "label").toPandas()
    slope, intercept = _fit(rows["weight"].to_numpy(), rows["label"].to_numpy(np.float64))
    return lexicon._replace(slope=slope, intercept=intercept) if slope > 0 else lexicon


def toxicity_score(lexicon: Lexicon, text: Column) -> Column:
    """Probability that a text is toxic.  Null and empty texts have no entry
    and get the lowest score."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(lexicon.probability(normalised_weights(texts, lexicon.automaton())), pa.float64())

    return score(text)

"""Periodic runs against a search of every lag."""

import random

from pyspark.sql import functions as F

from roadside.llm import periodic_runs


def _every_lag(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            first = at
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            length = at - first + period
            if at > first and length >= max(6, 4 * period):
                found.setdefault((first - period, length), period)
            at += 1
    return sorted((start, period, length) for (start, length), period in found.items())


def test_runs_of_small_alphabets():
    rng = random.Random(3)
    for _ in range(4000):
        words = rng.choices(range(rng.choice([1, 2, 2, 3, 4])), k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            start, period = rng.randrange(60), rng.randint(1, 9)
            for i in range(start + period, min(len(words), start + rng.randint(4, 40))):
                words[i] = words[i - period]
        assert periodic_runs.find_runs(words) == _every_lag(words), words


def test_runs_beyond_the_first_stretch_of_word_numbers():
    words = [*range(40_000), *list(range(9_000)) * 4, *range(50_000, 60_000)]
    assert periodic_runs.find_runs(words) == [(40_000, 9_000, 36_000)]
    assert periodic_runs.find_runs(["a"] * 70_000) == [(0, 1, 70_000)]


def test_texts(spark):
    texts = {
        "no no no no no no yes": ([(0, 1, 6)], "no yes"),
        "a b  a\tb a\nb a b c": ([(0, 2, 8)], "a b c"),
        "no no no no no": ([], "no no no no no"),
        "é x y": ([], "é x y"),
        "": ([], ""),
        None: ([], ""),
    }
    rows = spark.createDataFrame([(t, 1) for t in [*texts, None]], "text string, runs int")
    got = rows.select("text", periodic_runs.periodic_runs(F.col("text")).alias("found")).select("text", "found.*")
    assert got.count() == len(texts) + 1
    for row in got.collect():
        assert ([tuple(r) for r in row["runs"]], row["collapsed"]) == texts[row["text"]]
        assert row["n_words"] == len((row["text"] or "").encode().split())
    assert got.limit(0).count() == 0

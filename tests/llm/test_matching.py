"""Licence scan, near duplicates and decontamination against brute force."""

import random
import tracemalloc
import re

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from roadside.llm import decontamination, licenses, near_duplicates
from roadside.llm.components import connected_components

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def docs(spark, texts, extra=False):
    rows = [(i, t, "en", "s") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return df.withColumns({"score": F.lit(1), "matches": F.lit("x"), "words": F.lit(2)}) if extra else df


ODD_TEXTS = [None, "", " \n\t", "É", "one two", "word " * 30_000, "\u0000 a b", "same text here", "same text here"]


def test_license_phrases_match_brute_force(spark):
    texts = ODD_TEXTS + [
        "Licensed under CC BY-NC 4.0. CC BY cc, by",
        "the MIT License MIT license Apache license",
        "GNU General Public License gnu general public GNU General Public License",
        "mit", "license mit licenses", "Åpache license",
    ]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(docs(spark, texts, extra=True)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        own = words(text)
        want = sorted(
            (at, label)
            for label, phrase in licenses.PHRASES
            for at in range(len(own))
            if own[at : at + len(phrase.split())] == phrase.split()
        )
        assert found[i]["n_words"] == len(own)
        assert sorted((m["first_word"], m["label"]) for m in found[i]["found"] if m["exact"]) == want


def test_license_notice_survives_a_left_out_word(spark):
    text = (
        "Intro words. Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided the following conditions are met. The rest."
    )
    (row,) = licenses.scan_licenses(docs(spark, [text])).collect()
    (mention,) = row["found"]
    assert (mention["label"], mention["exact"], mention["first_word"]) == ("bsd", False, 2)
    assert mention["coverage"] > 0.8


def test_licences_that_differ_in_a_word(spark):
    gnu = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
        "License as published by the Free Software Foundation, either version 3 of the License, or any later version."
    )
    creative = "This work is licensed under a Creative Commons {} License."
    texts = {
        gnu.format("General Public"): "gpl",
        gnu.format("Affero General Public"): "agpl",
        gnu.format("Lesser General Public"): "lgpl",
        creative.format("Attribution 4.0 International"): "cc-by",
        creative.format("Attribution-ShareAlike 4.0 International"): "cc-by-sa",
        creative.format("Attribution-NonCommercial-NoDerivatives 4.0 International"): "cc-by-nc-nd",
        creative.format("Attribution-NoDerivatives 3.0 Unported"): "cc-by-nd",
    }
    found = licenses.scan_licenses(docs(spark, list(texts))).sort("doc_id").collect()
    assert [{m["label"] for m in row["found"]} for row in found] == [{label} for label in texts.values()]


def test_license_scan_of_an_empty_table(spark):
    assert licenses.scan_licenses(docs(spark, ["x"]).limit(0)).count() == 0


def plain_simhash(text, shingle=3):
    own = (text or "").encode().lower().split()
    if not own:
        return 0
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(own[i : i + shingle]), 42) for i in range(max(1, len(own) - shingle + 1))
    ]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_matches_its_definition(spark):
    texts = [t for t in ODD_TEXTS if t is None or len(t) < 1000] + ["A b\x0bC d e f g", "Ä ä B b " * 40]
    got = docs(spark, texts).select("doc_id", near_duplicates.fingerprint(F.col("text")).alias("f")).collect()
    assert [r["f"] % 2**64 for r in sorted(got)] == [plain_simhash(t) for t in texts]


@pytest.mark.parametrize("pairwise_group", [1, 512])
def test_near_links_give_the_components_of_all_close_pairs(spark, pairwise_group):
    """Also where every group counts as too large to compare in pairs."""
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for value in list(prints)[:20]:
        for _ in range(6):
            value ^= 1 << rng.randrange(64)
            value ^= 1 << rng.randrange(64)
            prints.add(value)
    prints = sorted(prints)
    parent = {p: p for p in prints}

    def find(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[i + 1 :]:
            if (a ^ b).bit_count() <= 2:
                parent[find(a)] = find(b)
    signed = [near_duplicates._signed(p) for p in prints]
    table = spark.createDataFrame([(s,) for s in signed], "fingerprint long")
    roots = {r["node"]: r["root"] for r in connected_components(
        near_duplicates.near_links(table, 2, pairwise_group)).collect()}
    got, want = {}, {}
    for s, p in zip(signed, prints):
        got.setdefault(roots.get(s, s), set()).add(s)
        want.setdefault(find(p), set()).add(s)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_components_of_a_long_chain_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, 5), (7, 3), (3, 7), (3, 9)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {7: 3, 9: 3}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_near_duplicate_group_stays(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = docs(spark, [base, base, base.upper() + "\n", "something else entirely here", None, ""], extra=True)
    rows = rows.unionAll(rows.where("doc_id = 3"))  # a repeated row
    kept = near_duplicates.drop_near_duplicates(rows)
    assert kept.columns == rows.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4]
    unnamed = rows.withColumn("doc_id", F.lit(None).cast("long"))
    assert near_duplicates.drop_near_duplicates(unnamed).count() in (3, 4)
    assert near_duplicates.drop_near_duplicates(rows.limit(0)).count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    clean, copied = "one clean text about the sea and its fish", "another text that has a copy under a higher id"
    rows = spark.createDataFrame([(1, clean), (1, copied), (2, copied), (0, "first"), (3, "first")], "doc_id long, text string")
    kept = near_duplicates.drop_near_duplicates(rows).collect()
    assert sorted(tuple(r) for r in kept) == [(0, "first"), (1, copied), (1, clean)]


def test_one_repeated_word_takes_little_memory():
    """Made up for the test: 40 million places where a window matches."""
    items = decontamination.prepare_items([("i", "spam " * 2000)])
    tracemalloc.start()
    (found,) = decontamination.longest_matches(pa.array(["spam " * 20_000]), items)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300 << 20
    assert len(found) == 20_000 + 2000 - 2 * 10 + 1 and max(m["length"] for m in found) == 2000


@pytest.mark.parametrize("places_at_once", [7, 1 << 20])
def test_suffix_array_matches_equal_brute_force(monkeypatch, places_at_once):
    monkeypatch.setattr(decontamination, "_PLACES_AT_ONCE", places_at_once)
    rng = random.Random(3)
    for _ in range(150):
        texts = [" ".join(rng.choice("abcd") for _ in range(rng.randint(0, 50))) for _ in range(6)] + [None]
        items = [(str(i), " ".join(rng.choice("abcde") for _ in range(rng.randint(0, 9)))) for i in range(5)]
        window = rng.choice([2, 3, 5])
        found = decontamination.longest_matches(
            pa.array(texts, pa.string()), decontamination.prepare_items(items, window)
        )
        for text, matches in zip(texts, found):
            own = words(text)
            want_words, want_items = set(), set()
            for item_id, item in items:
                wanted = item.split()
                for at in range(max(1, len(wanted) - window + 1) if wanted else 0):
                    part = wanted[at : at + window]
                    for i in range(len(own) - len(part) + 1):
                        if own[i : i + len(part)] == part:
                            want_words.update(range(i, i + len(part)))
                            want_items.add(item_id)
            got = set()
            for m in matches:
                got.update(range(m["doc_start"], m["doc_start"] + m["length"]))
                item = dict(items)[m["item_id"]].split()
                assert own[m["doc_start"] :][: m["length"]] == item[m["item_start"] :][: m["length"]]
            assert (got, {m["item_id"] for m in matches}) == (want_words, want_items)


def test_contaminated_documents_are_removed(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    table = docs(spark, ODD_TEXTS + [f"intro {passage.upper()} end", " ".join(passage.split()[:9]), "so rare, isn't it"], extra=True)
    benchmark = spark.createDataFrame(
        [(1, passage), (2, passage), (2, passage), (3, None), (None, "..."), (4, "Rare isn")], "item_id long, text string"
    )
    kept = decontamination.drop_contaminated(table, benchmark)
    assert kept.columns == table.columns
    n = len(ODD_TEXTS)
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(n), n + 1]
    assert decontamination.drop_contaminated(table, benchmark.limit(0)).count() == table.count()
    # A benchmark in several blocks gives the same matches.
    found = decontamination.benchmark_matches(table, benchmark, block_bytes=100).where(f"doc_id = {n}")
    (row,) = found.select(
        decontamination.matched_words(F.col("matches")).alias("n"), F.col("matches")["item_id"].alias("items")
    ).collect()
    assert (row["n"], sorted(row["items"])) == (30, ["1", "2"])

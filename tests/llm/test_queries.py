"""Whole corpus queries over small tables, compared with brute force."""

import hashlib
import random
import re

import pytest
import xxhash

from roadside.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PHRASES = {
    "gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit",
}


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made up for the test: random texts with notices, benchmark passages,
    copies that differ in a word, and odd ones."""
    rng = random.Random(5)
    made = [" ".join(f"w{rng.randint(0, 400)}" for _ in range(rng.randint(230, 300))) for _ in range(60)]
    passage = " ".join(f"Q{i}" for i in range(14))
    made += [
        made[0] + " x", made[1], made[1].upper(), made[2] + "\n" + made[2], f"so {passage}, yes {passage}",
        " ".join(passage.split()[3:13]), " ".join(passage.split()[:9]), "Under the MIT License, or the Apache\nLicense; CC BY",
        "gnu general public license " * 3, "Tiny item", "a tiny item!", None, "", " \n\t", "ı İ é ß ", "spam " * 3000,
        "line one\n\nline one\n \nline one\nother", "#*$ %&| <> []",
    ]
    return {i * 7: text for i, text in enumerate(made)}


@pytest.fixture(scope="module")
def items():
    passage = " ".join(f"q{i}" for i in range(14))
    return {"b1": passage, "b2": "tiny, ITEM", "b3": None, "b4": "...", "b5": passage, "b6": "spam " * 12}


@pytest.fixture(scope="module")
def root(spark, texts, items, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, "s", "en", len(t or ""), t) for i, t in texts.items()]
    tables = {
        "documents": (docs, "doc_id long, source string, lang string, n_chars long, text string"),
        "benchmark": (list(items.items()), "item_id string, text string"),
        "labels": ([(i, 1, 0) for i in texts], "doc_id long, quality int, toxic int"),
        "pages": ([(i, f"http://a/{i}", t) for i, t in texts.items()], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_license_places(spark, root, texts):
    found = _rows(queries.license_scan(spark, root))
    assert set(found) == set(texts)
    for i, text in texts.items():
        words = WORD.findall(_lower(text))
        places = [
            (at, label) for phrase, label in PHRASES.items() for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        starts = [at for at, _ in places]
        row = found[i]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1


def test_near_duplicate_groups(spark, root, texts):
    prints = {}
    for i, text in texts.items():
        words = SPACED.findall(_lower(text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for i in texts:
            for j in texts:
                if (prints[i] ^ prints[j]).bit_count() <= 2 and group[j] < group[i]:
                    group[i], changed = group[j], True
    found = _rows(queries.near_duplicate_groups(spark, root))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {
        i: (f"{prints[i]:016x}", group[i]) for i in texts
    }


def test_quality_measures(spark, root, texts):
    found = _rows(queries.quality_rule_verdicts(spark, root))
    assert set(found) == set(texts)
    for i, text in texts.items():
        words = SPACED.findall(text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen, repeated = {}, set()
        for k, window in enumerate(windows):
            seen.setdefault(window, []).append(k)
        for at in seen.values():
            if len(at) > 1:
                repeated.update(k + n for k in at for n in range(8))
        lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        row = found[i]
        assert (
            row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"], row["base_failed"]
        ) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), failed,
        )
        assert not (failed and row["kept"])


def test_benchmark_words(spark, root, texts, items):
    found = _rows(queries.benchmark_overlap(spark, root))
    assert set(found) == set(texts)
    for i, text in texts.items():
        words, hit, names = WORD.findall(_lower(text)), set(), set()
        for name, item in items.items():
            wanted = WORD.findall(_lower(item))
            size = min(10, len(wanted))
            windows = {tuple(wanted[k : k + size]) for k in range(len(wanted) - size + 1)} if wanted else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    names.add(name)
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        row = found[i]
        assert (row["n_words"], row["n_hit"], row["n_items"], row["items_sha256"], row["contaminated"]) == (
            len(words), len(hit), len(names), digest, bool(hit)
        )


def test_archived_pages(spark, root, texts):
    last = {text: i for i, text in texts.items()}
    found = _rows(queries.archive_records(spark, root), "page_id")
    assert set(found) == set(texts)
    for i, text in texts.items():
        data = (text or "").encode()
        revisit = len(data) >= 1000 and last[text] != i
        row = found[i]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", last[text]) if revisit else ("response", None))
    assert any(r["record_type"] == "revisit" for r in found.values())


def test_mix_returns_documents_of_the_table(spark, root, texts):
    mix = queries.source_mix(spark, root)
    assert {r[0] for r in mix.select("doc_id").collect()} <= set(texts)


def test_page_texts_have_every_page(spark, root, texts):
    found = _rows(queries.page_texts(spark, root), "page_id")
    assert set(found) == set(texts)
    for row in found.values():
        assert row["n_chars"] == len(row["text"])
        assert row["text"] == "\n".join(" ".join(line.split()) for line in row["text"].split("\n"))

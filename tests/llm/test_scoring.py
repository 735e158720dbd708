"""Learned scores, quality rules and the source mix."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadside.llm import language_id, mixing, quality_classifier, quality_rules, queries, toxicity
from roadside.llm.text import in_fold

ODD = [None, "", "\n", "é", "x" * 200_000, "1 2 3", "² ½ ①"]


def table(spark, rows, schema="doc_id long, text string, lang string, source string"):
    return spark.createDataFrame(rows, schema)


def test_fold_of_a_null_id_is_never_held_out(spark):
    df = table(spark, [(None, "", "", ""), (1, "", "", "")])
    assert {r[0] for r in df.select(in_fold(F.col("doc_id"), 1, 0)).collect()} == {False, True}


@pytest.mark.parametrize(
    ("query", "label", "least"), [("quality_scores", "quality", 0.95), ("toxicity_scores", "toxic", 0.93)]
)
def test_held_out_accuracy_of_scores(spark, data_root, query, label, least):
    root = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = getattr(queries, query)(spark, root)
    rows = scored.join(labels, "doc_id").where("held_out").select("predicted", label, "score").collect()
    assert len(rows) > 200 and all(0 <= r["score"] <= 1 for r in rows)
    assert np.mean([r["predicted"] == r[label] for r in rows]) >= least


def test_held_out_accuracy_of_languages(spark, data_root):
    root = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, root).join(truth, "doc_id").where("held_out").collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in rows]) >= 0.93


def test_scores_without_usable_labels(spark):
    docs = table(spark, [(i, t, "en", "s") for i, t in enumerate([*ODD, "fine words", "you idiot"])])
    none = table(spark, [], "doc_id long, label int")
    model = quality_classifier.train_quality_model(docs, none)
    assert {r[0] for r in docs.select(quality_classifier.quality_score(model, F.col("text"))).collect()} == {0.5}
    lexicon = toxicity.learn_lexicon(docs, none)
    scores = [r["s"] for r in docs.select("doc_id", toxicity.toxicity_score(lexicon, F.col("text")).alias("s")).sort("doc_id").collect()]
    assert scores[-1] > 0.5 and max(scores[:-1]) < 0.5


def test_labels_of_repeated_and_empty_rows(spark):
    rows = [(1, 1), (1, 0), (1, 0), (2, None), (None, 1), (3, 1), (3, 0)]
    known = quality_classifier.known_labels(table(spark, rows, "doc_id long, quality int"), "quality")
    assert sorted(tuple(r) for r in known.collect()) == [(1, 0), (3, 1)]


def test_folding_and_exceptions():
    # The first word mixes Cyrillic letters and digits; made up for the test.
    assert toxicity.fold("Іd1ОТ, ｓtu\u200bpid!") == " idiot  stupid "
    import pyarrow as pa

    found = toxicity.BASE_LEXICON.automaton()
    weights = toxicity.normalised_weights(pa.array(["1D10T", "a trash can", "trash talk", "", None]), found)
    assert (weights > 0).tolist() == [True, False, True, False, False]


def test_ordinary_sentences_are_not_toxic(spark, data_root):
    """Also after learning from insults that begin like ordinary words."""
    root = f"{data_root}/sf0.1"
    labels = quality_classifier.known_labels(spark.read.parquet(f"{root}/labels.parquet"), "toxic")
    lexicon = toxicity.learn_lexicon(spark.read.parquet(f"{root}/documents.parquet"), labels)
    clean = [
        "The museum is worth a visit, and the garden too.",
        "A narrow path leads through the forest to the lake.",
        "We spent two weeks in Morocco last spring.",
        "The sofa is covered in a flame retardant fabric.",
        "The clown made the children laugh.",
        "Take out the trash before you leave.",
    ]
    # Made up for the test: an accent and an invisible character in an insult.
    toxic = ["You are an ídiot.", "You are an id\u200biot.", "What a stupid, pathetic, worthless moron."]
    rows = table(spark, [(i, t, "en", "s") for i, t in enumerate(clean + toxic)])
    scores = [r[0] for r in rows.sort("doc_id").select(toxicity.toxicity_score(lexicon, F.col("text"))).collect()]
    assert max(scores[: len(clean)]) < 0.5 < min(scores[len(clean) :])


def test_undetermined_languages_and_ties(spark):
    docs = table(spark, [(i, t, None, "s") for i, t in enumerate(ODD)])
    model = language_id.LanguageModel({"aa": b"the and of", "bb": b"the and of"})
    rows = docs.select("doc_id", language_id.identify(model, F.col("text")).alias("l")).sort("doc_id").collect()
    assert [r["l"]["lang"] for r in rows] == ["und", "und", "und", "aa", "aa", "und", "und"]
    assert not any(r["l"]["accepted"] for r in rows)
    assert language_id.learn_languages(docs).samples == {}


def test_copies_do_not_thin_out_a_language(spark):
    word = F.translate(F.md5(F.col("id").cast("string")), "0123456789", "ghijklmnop")
    docs = spark.range(100_000).select(
        F.when(F.col("id") < 500, word).otherwise("copy").alias("text"), F.lit("en").alias("lang")
    )
    sample = language_id.learn_languages(docs).samples["en"]
    assert len(set(sample.split())) == language_id.SAMPLE_DOCUMENTS


def brute_measures(text):
    import re

    own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = {}
    for i in range(len(own) - 7):
        windows.setdefault(tuple(own[i : i + 8]), []).append(i)
    covered = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(own), sum(map(len, own)), symbols, len(lines), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [*ODD, "a\n\na\n a\na", "a b c d e f g h " * 5, "é# 漢字 | x", "a\r\nb\r\na\r\n"]
    texts += ["".join(rng.choice(["a ", "b ", "\n", "c "]) for _ in range(200)) for _ in range(20)]
    docs = table(spark, [(i, t, "en", "s") for i, t in enumerate(texts)])
    rows = docs.select("doc_id", quality_rules.measure(F.col("text")).alias("m")).sort("doc_id").collect()
    assert [tuple(r["m"]) for r in rows] == [brute_measures(t) for t in texts]


def test_binomial_tail_is_exact():
    from math import comb

    for k, n, p in [(0, 10, 0.1), (3, 50, 0.02), (50, 50, 0.3)]:
        want = sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert quality_rules.binomial_tail(k, n, p) == pytest.approx(want)


def test_cutoffs_need_proof(spark):
    """Too few labels prove nothing; with enough, only harmless cutoffs hold."""
    def measured(n, stratum="en", letters=5):
        symbols = F.when(F.col("id") % 20 == 0, 10).otherwise(0)
        return spark.range(n).select(
            F.col("id").alias("doc_id"), F.lit(stratum).alias("stratum"), F.lit(100).alias("n_words"),
            F.lit(100 * letters).alias("word_chars"), symbols.alias("n_symbols"), F.lit(5).alias("n_lines"),
            F.lit(0).alias("n_dup_lines"), F.lit(0).alias("n_repeat_words"),
        )

    labels = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit(1).alias("label"))
    assert quality_rules.choose_cutoffs(measured(100), labels) == {}
    assert quality_rules.choose_cutoffs(measured(0), labels) == {}
    cutoffs = quality_rules.choose_cutoffs(measured(5000), labels)["en"]
    # 5% of the good documents have 0.1 symbols per word: a lower cutoff would reject them.
    assert cutoffs["symbols_per_word"] == 0.1 and cutoffs["letters_per_word"] == 6.0
    # A small stratum of long words has no proof of its own and loses nothing.
    both = measured(5000).unionAll(measured(150, "fi", 9)).unionAll(measured(1500, None, 9))
    chosen = quality_rules.choose_cutoffs(both, labels)
    rejected = both.where(F.size(quality_rules.rejected_by(chosen, F.col("stratum"))) > 0)
    assert set(chosen) == {"en", None} and rejected.count() == 0


def test_all_rules_together_stay_within_the_limit(spark):
    """Each of four rules would reject another 0.6% of the good documents."""
    group = F.col("id") % 500
    measured = spark.range(50_000).select(
        F.col("id").alias("doc_id"), F.lit("en").alias("stratum"), F.lit(100).alias("n_words"),
        F.when(group < 3, 1500).otherwise(500).alias("word_chars"),
        F.when(group.between(3, 5), 90).otherwise(0).alias("n_symbols"), F.lit(10).alias("n_lines"),
        F.when(group.between(6, 8), 8).otherwise(0).alias("n_dup_lines"),
        F.when(group.between(9, 11), 28).otherwise(0).alias("n_repeat_words"),
    )
    labels = spark.range(50_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("label"))
    # Made-up bad documents that every rule would catch.
    bad = measured.where("doc_id < 50").select(
        (F.col("doc_id") + 50_000).alias("doc_id"), "stratum", "n_words", F.lit(1500).alias("word_chars"),
        F.lit(90).alias("n_symbols"), "n_lines", F.lit(8).alias("n_dup_lines"), F.lit(28).alias("n_repeat_words"),
    )
    labels = labels.unionAll(bad.select("doc_id", F.lit(0)))
    both = measured.unionAll(bad)
    cutoffs = quality_rules.choose_cutoffs(both, labels)
    rejected = both.where(F.size(quality_rules.rejected_by(cutoffs, F.col("stratum"))) > 0)
    assert rejected.where("doc_id >= 50000").count() == 50
    assert rejected.where("doc_id < 50000").count() <= 500


def test_raking_reaches_the_target_shares():
    tokens = np.random.default_rng(1).uniform(1, 100, (4, 3, 5))
    targets = [np.full(4, 0.25), np.array([0.5, 0.3, 0.2]), np.full(5, 0.2)]
    fitted = mixing.rake(tokens, targets)
    for axis, target in enumerate(targets):
        others = tuple(i for i in range(3) if i != axis)
        assert fitted.sum(others) / fitted.sum() == pytest.approx(target, abs=1e-6)


def test_mix_meets_its_targets(spark):
    rows = [(i, f"text number {i} " + "some words " * 20, "en", "big" if i % 10 else "small") for i in range(4000)]
    rows += [(None, None, None, None), (9001, "", "en", "big"), (9002, "no source", None, None)]
    docs = table(spark, rows).withColumn("topic", F.lit("own column"))
    mix = mixing.sample_mix(docs, targets={"source": {"big": 0.6, "small": 0.4}}, kept_tokens=0.2)
    shares = {r["source"]: r["n"] for r in mix.groupBy("doc.source").agg(F.sum("tokens").alias("n")).collect()}
    total = sum(shares.values())
    assert shares["small"] / total == pytest.approx(0.4, abs=0.06)
    assert total / (4000 * 43) == pytest.approx(0.2, abs=0.03)
    assert mix.select("doc.*").columns == docs.columns
    assert mixing.sample_mix(docs.limit(0)).count() == 0


@pytest.mark.parametrize("cells_in_memory", [mixing.CELLS_IN_MEMORY, 0])
def test_every_source_has_its_own_share(spark, cells_in_memory):
    """Also the smallest of many sources, with and without given targets."""
    rows = [(f"s{i}", lang, "0", 1000 // (i + 1) + 1) for i in range(150) for lang in ("de", "en")]
    tokens = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")

    def kept(**options):
        fitted = mixing.fit_mix(tokens, cells_in_memory=cells_in_memory, **options).collect()
        chances = {(r["source"], r["lang"]): r["probability"] for r in fitted}
        assert len(chances) == len(rows)
        return {s: sum(n * chances[s, lang] for source, lang, _, n in rows if source == s) for s, *_ in rows}

    even = kept(targets={"source": {f"s{i}": 1 for i in range(150)}}, kept_tokens=0.01)
    assert list(even.values()) == pytest.approx([sum(r[3] for r in rows) * 0.01 / 150] * 150, rel=1e-3)
    last = kept(targets={"source": {"s149": 1.0}}, kept_tokens=0.5)
    assert last["s149"] == pytest.approx(14) and sum(last.values()) == pytest.approx(14)
    own = kept(kept_tokens=0.1)
    assert own["s149"] / own["s0"] == pytest.approx((14 / 2002) ** 0.7, rel=1e-3)
    assert sum(kept(kept_tokens=0.9).values()) == pytest.approx(0.9 * sum(r[3] for r in rows), rel=1e-6)


def test_topics_are_learned_from_all_documents(spark):
    """The centres are means of all documents, in any order of theirs."""
    rng = np.random.default_rng(3)
    x = np.repeat(np.eye(mixing.DIMENSIONS)[:2], 3000, axis=0) + rng.normal(0, 0.05, (6000, mixing.DIMENSIONS))
    rows = [(float(i / 6000), row.tolist()) for i, row in zip(rng.permutation(6000), x)]
    docs = spark.createDataFrame(rows, "draw double, vector array<float>")
    centers = mixing.learn_topics(docs, topics=2)
    means = [mixing._directions(mixing._directions(part).sum(0, keepdims=True))[0] for part in (x[:3000], x[3000:])]
    assert sorted(centers.tolist(), reverse=True) == [pytest.approx(m, abs=1e-5) for m in means]
    assert np.array_equal(mixing.learn_topics(docs.repartition(5), topics=2), centers)

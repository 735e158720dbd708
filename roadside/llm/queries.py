"""The corpus operators over a folder of Parquet tables, one query each.

``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels``
(``doc_id``, ``quality``, ``toxic``), ``benchmark`` (``item_id``, ``text``) and
``pages`` (``page_id``, ``url``, ``html``) are read whole.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadside.llm import (
    byte_pairs,
    decontamination,
    html_extraction,
    language_id,
    licenses,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    toxicity,
    warc,
)
from roadside.llm.text import in_fold
from roadside.session import checkpoint_root, written_once


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licenses.scan_licenses(_read(spark, root, "documents"))
    exact = F.filter("found", lambda mention: mention["exact"])

    def joined(mentions: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(mentions["label"])), ",")

    return found.withColumn("exact", exact).select(
        "doc_id",
        "n_words",
        F.size("exact").cast("bigint").alias("n_base"),
        F.array_min(F.col("exact")["first_word"]).cast("bigint").alias("first_word"),
        F.array_max(F.col("exact")["first_word"]).cast("bigint").alias("last_word"),
        joined(F.col("exact")).alias("base_labels"),
        joined(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.col("found")["coverage"]), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from two of three label folds."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    labels = quality_classifier.known_labels(_read(spark, root, "labels"), "quality").where(~held_out)
    model = quality_classifier.train_quality_model(docs, labels)
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        quality_classifier.quality_score(model, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four of five label folds."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    labels = quality_classifier.known_labels(_read(spark, root, "labels"), "toxic").where(~held_out)
    lexicon = toxicity.learn_lexicon(docs, labels)
    return docs.select(
        "doc_id", held_out.alias("held_out"), toxicity.toxicity_score(lexicon, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Documents sampled so that sources, languages and topics have their
    target shares of the tokens."""
    docs = _read(spark, root, "documents").select("doc_id", "text", "source", "lang")
    return mixing.sample_mix(docs, columns=["doc_id", "source", "lang"]).select(
        "doc.doc_id", "doc.source", "doc.lang", "topic", "tokens", "probability"
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(_read(spark, root, "documents"))
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts over every document and whether the quality rules keep it."""
    measured = written_once(
        _read(spark, root, "documents")
        .select("doc_id", F.col("lang").alias("stratum"), quality_rules.measure(F.col("text")).alias("measures"))
        .select("doc_id", "stratum", "measures.*"),
        "measures",
    )
    labels = quality_classifier.known_labels(_read(spark, root, "labels"), "quality")
    cutoffs = quality_rules.choose_cutoffs(measured, labels)
    rejected = quality_rules.rejected_by(cutoffs, F.col("stratum"))
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality_rules.base_failed().alias("base_failed"),
        (~quality_rules.base_failed() & (F.size(rejected) == 0)).alias("kept"),
        rejected.alias("failed_rules"),
    )


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat a benchmark passage."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    found = decontamination.benchmark_matches(docs, _read(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("matches")["item_id"]))
    return (
        found.select(
            "doc_id",
            F.size(licenses.words(F.col("text"))).cast("bigint").alias("n_words"),
            decontamination.matched_words(F.col("matches")).alias("n_hit"),
            items.alias("items"),
        )
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("bigint").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
        )
    )


def archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Pages written to WARC archives, as read back from them."""
    pages = _read(spark, root, "pages")
    path = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(pages, path)
    id_type = pages.schema["page_id"].dataType
    return warc.read_archives(spark, path).select(
        F.col("page_id").cast(id_type).alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to_page").cast(id_type).alias("refers_to"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = _read(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = language_id.learn_languages(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), language_id.identify(model, F.col("text")).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = _read(spark, root, "pages")
    return pages.select("page_id", "url", html_extraction.extract(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def token_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as token ids and back.  ``tokenizers`` is the folder with
    the vocabulary, by default the one that ``TOKENIZER_DIR`` names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    ranks = byte_pairs.read_ranks(f"{folder}/byte_bpe_multi_50k.tiktoken")
    encoded = _read(spark, root, "documents").select("doc_id", byte_pairs.encode(ranks, F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(ranks, F.col("ids")), 256).alias("decoded_sha256"),
    )

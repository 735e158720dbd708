"""From raw documents to a training mix, stage by stage.

Each stage takes the documents that the stage before it kept, as written to
Parquet and read back, and returns those that it keeps.  ``run`` applies all
stages to a folder's ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadside.llm import decontamination, mixing, near_duplicates, quality_classifier, toxicity
from roadside.session import written_once


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = quality_classifier.known_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"), "quality")
    model = quality_classifier.train_quality_model(docs, labels)
    return docs.where(quality_classifier.quality_score(model, F.col("text")) >= 0.5)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    labels = quality_classifier.known_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"), "toxic")
    lexicon = toxicity.learn_lexicon(docs, labels)
    return docs.where(toxicity.toxicity_score(lexicon, F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with balanced sources, languages and topics."""
    return mixing.sample_mix(docs).select("doc.*")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = written_once(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the document schema. ``sf_dir`` is the directory containing the source tables.
"""

from pyspark.sql import DataFrame, SparkSession

from starkiln.llm import host_rules, jaccard_join, language_id, mixing, packing
from starkiln.llm.tables import DOCUMENTS
from starkiln.llm.tokenizing import Vocabulary
from starkiln.sources.scratch import (
    releasing_shuffles,
    scratch_scope,
    create_scratch_dir,
)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a dominant known language, using a model trained on the labelled source documents."""
    model = language_id.train(
        DOCUMENTS.read(spark, sf_dir).filter(~language_id.held_out())
    )
    return language_id.filter_by_language_score(docs, model)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return host_rules.filter_by_quality_rules(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the mix."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences of 2,048 token IDs, each with a list of its segments."""
    return packing.pack(docs, Vocabulary.load("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to Parquet for the next stage to read."""
    docs = DOCUMENTS.read(spark, sf_dir)
    scratch_dir = create_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope(), releasing_shuffles(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs

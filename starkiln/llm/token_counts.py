"""Token counting with a content-digest cache, so the same tokenizer never encodes the same content twice."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.llm.tables import DOCUMENTS
from starkiln.llm.tasks import add_text_columns
from starkiln.llm.tokenizing import TOKENIZER_BATCH_BYTES, Vocabulary
from starkiln.operators.joins import lookup_join
from starkiln.sources.files import SharedPath
from starkiln.sources.scratch import (
    materialize,
    releasing_shuffles,
    scratch_scope,
    create_small_df,
    create_scratch_dir,
)

CONTEXT_TOKENS = 512

_CACHE_ENTRY_SCHEMA = "content_digest binary, n_tokens bigint"


class TokenCountCache:
    """Token counts for one tokenizer version, stored in an append-only Parquet table partitioned by version."""

    def __init__(self, spark: SparkSession, folder: str, vocabulary: Vocabulary):
        self._spark = spark
        self._vocabulary = vocabulary
        self._partition = f"{folder}/tokenizer_version={vocabulary.version()}"

    def entries(self) -> DataFrame:
        """Return the cached counts, which may include duplicates written by concurrent jobs."""
        if not SharedPath(self._spark, self._partition).exists():
            return create_small_df(self._spark, [], _CACHE_ENTRY_SCHEMA)
        return self._spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(self._partition)

    def count_tokens(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``cached`` (true on a cache hit) for each row.

        Null text has zero bytes and zero tokens. Texts are never truncated. Rows with null or duplicate ids are
        counted normally, other columns are ignored, and empty input returns an empty DataFrame.
        """
        text = F.coalesce("text", F.lit(""))
        normalized_text = self._normalised(text)
        hashed_docs = docs.select(
            "doc_id",
            F.octet_length(text).cast("bigint").alias("n_bytes"),
            F.unhex(F.sha2(normalized_text, 256)).alias("content_digest"),
            normalized_text.alias("text"),
        )
        doc_digests = materialize(hashed_docs.drop("text"))
        cached_counts = self.entries()
        with scratch_scope() as keep, releasing_shuffles(self._spark):
            cache_misses = materialize(
                doc_digests.select("content_digest")
                .distinct()
                .join(cached_counts, "content_digest", "left_anti")
            )
            counts = cached_counts.withColumn("cached", F.lit(True))
            if not cache_misses.isEmpty():
                new_counts = keep(self._encode(hashed_docs, cache_misses))
                new_counts.write.mode("append").parquet(self._partition)
                counts = counts.union(new_counts.withColumn("cached", F.lit(False)))
        doc_counts = lookup_join(
            doc_digests,
            counts.dropDuplicates(["content_digest"]),
            ["content_digest"],
            small=False,
        )
        return doc_counts.drop("content_digest")

    def _normalised(self, text: Column) -> Column:
        """Collapse whitespace only if it cannot affect the tokens. A byte-level tokenizer depends on every byte."""
        return (
            F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")
            if self._vocabulary.ignores_spacing()
            else text
        )

    def _encode(self, hashed_docs: DataFrame, cache_misses: DataFrame) -> DataFrame:
        # Partial aggregation deduplicates before the shuffle. With few misses, Spark also pushes their filter to the scan.
        distinct_texts = hashed_docs.groupBy("content_digest").agg(
            F.first("text").alias("text")
        )
        vocabulary = self._vocabulary
        return add_text_columns(
            distinct_texts.join(cache_misses, "content_digest", "left_semi"),
            lambda texts: [np.diff(vocabulary.encode(texts)[1])],
            "n_tokens bigint",
            keep=["content_digest"],
            batch_bytes=TOKENIZER_BATCH_BYTES,
        )


def document_token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, flagging those over the 512-token context. Defaults to a new cache."""
    cache = TokenCountCache(
        spark,
        cache_dir or create_scratch_dir(spark, "token-counts"),
        Vocabulary.load("byte_bpe_50k.json"),
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return cache.count_tokens(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_tokens", over_limit
    )

"""Mix sources to target weights, using full epochs plus a weighted sample for the remaining fraction.

Each document gets an exponentially distributed key, divided by its quality weight. Selecting documents in key order is
weighted sampling without replacement (Efraimidis and Spirakis, 2006), and a running total determines the budget cutoff.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.llm.arrays import TextBatch, sums
from starkiln.llm.tables import DOCUMENTS, row_key, uniform
from starkiln.llm.tasks import Columns, add_text_columns
from starkiln.operators.joins import lookup_join
from starkiln.operators.numbering import add_row_numbers, add_running_total
from starkiln.sources.scratch import materialize, create_small_df


@dataclass(frozen=True)
class Recipe:
    """Source weights and sampling budget for a data mix.

    ``weights`` maps sources to weights; omitted sources get weight 0. If it is a sequence, weights are assigned
    round-robin to the sources sorted by name, nulls last. ``budget`` is a multiple of the corpus size, and no document
    is sampled more than ``max_epochs`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in (*weights, self.budget, self.max_epochs)
        ):
            raise ValueError(
                "Give at least one weight. Weights, budget and epochs must be finite and not negative."
            )


DEFAULT_MIX_CONFIG = Recipe()


def plan_mix(metrics: DataFrame, config: Recipe = DEFAULT_MIX_CONFIG) -> DataFrame:
    """Compute how many times to sample each row of ``doc_id``, ``row_key``, ``source``, ``size`` and ``quality``.

    Sizes may be in words or tokens. The result adds ``source_size``, the source's ``target``, the row's ``copies`` and
    its sampled size ``taken``. Documents are never split, so a source can miss its target by up to half a document.

    A null source forms its own group and a null size counts as 0. Rows with null or non-positive quality are sampled
    last. Duplicate rows are counted separately, other columns are dropped, and empty input produces empty output. The
    result is deterministic for a given seed.
    """
    size = F.coalesce("size", F.lit(0)).cast("bigint")
    exponential = -F.log1p(-uniform(F.lit(config.seed), "row_key"))
    sort_key = F.when(
        F.nanvl("quality", F.lit(0.0)) > 0, exponential / F.col("quality")
    ).otherwise(math.inf)
    keyed_docs = materialize(
        metrics.select(
            "doc_id", "row_key", "source", size.alias("size"), sort_key.alias("key")
        )
    )
    ranked = add_running_total(
        keyed_docs, ["key", "row_key"], "size", "size_before", by=["source"]
    )
    with_budgets = lookup_join(
        ranked,
        allocate_source_budgets(keyed_docs, config),
        ["source"],
        null_safe=True,
        keys_from=keyed_docs,
    )

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    is_sampled = F.col("size_before") + F.col("size") / 2 < F.col(
        "target"
    ) - epochs * F.col("source_size")
    copies = epochs + is_sampled.cast("int")
    return with_budgets.withColumns(
        {"copies": copies, "taken": copies * F.col("size")}
    ).drop("key", "size_before")


def allocate_source_budgets(metrics: DataFrame, config: Recipe) -> DataFrame:
    """Allocate the budget by weight, capping each source at ``max_epochs`` and redistributing the excess by weight."""
    sources = _add_source_weights(
        metrics.groupBy("source").agg(F.sum("size").alias("source_size")),
        config.weights,
    )
    cap = F.col("source_size") * float(config.max_epochs)
    weight = F.col("weight")
    # The budget per unit of weight never decreases, and has converged once no additional source exceeds its cap.
    unit_budget, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * unit_budget > cap
        total_size, capped_size, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(cap, weight * unit_budget).alias("target"),
            )
        unit_budget = max(
            unit_budget,
            (config.budget * total_size - (capped_size or 0.0)) / uncapped_weight,
        )
        prev_n_capped = n_capped


def _add_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_small_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return materialize(
            lookup_join(sources, weights_df, ["source"], null_safe=True).fillna(
                0.0, "weight"
            )
        )
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    ranked = add_row_numbers(sources, [F.asc_nulls_last("source")], "rank", start=0)
    return ranked.withColumn(
        "weight", weight_array[(F.col("rank") % len(weights)).cast("int")]
    )


def compute_mix_metrics(docs: DataFrame) -> DataFrame:
    """Compute the inputs to :func:`plan_mix`: word count and a quality score that penalizes symbols and uppercase.

    Quality is the squared fraction of word bytes that are lowercase letters or part of non-ASCII characters.
    """
    keyed_docs = docs.select(
        "doc_id", row_key("source", "text").alias("row_key"), "source", "text"
    )
    return add_text_columns(
        keyed_docs,
        _size_and_quality,
        "size bigint, quality double",
        keep=["doc_id", "row_key", "source"],
    )


def _size_and_quality(batch: pa.Array) -> Columns:
    texts = TextBatch.of(batch)
    words = texts.words()
    n_lower_or_non_ascii = sums(
        texts.between("a", "z") | (texts.data >= 0x80), texts.offsets
    )
    return (
        np.diff(words.offsets),
        (
            n_lower_or_non_ascii
            / np.maximum(sums(words.stops - words.starts, words.offsets), 1)
        )
        ** 2,
    )


def mix(docs: DataFrame, config: Recipe = DEFAULT_MIX_CONFIG) -> DataFrame:
    """Return the mixed corpus, repeating each document according to the plan, with its columns unchanged.

    Rows with the same ID, source and text are distributed across tasks to avoid skew, however many there are.
    """
    plan = materialize(
        plan_mix(compute_mix_metrics(docs), config).select("row_key", "copies")
    )
    extra_copies = (F.sum("copies") - F.min("copies") * F.count("*")).alias("extra")
    copy_counts = materialize(
        plan.groupBy("row_key").agg(F.min("copies").alias("copies"), extra_copies)
    )
    keyed_docs = docs.select(
        row_key("source", "text").alias("row_key"), F.struct("*").alias("doc")
    )
    planned_docs = lookup_join(
        keyed_docs, copy_counts, ["row_key"], "inner", small=False, keys_from=plan
    )
    mixed_docs = planned_docs.selectExpr(
        "doc", "explode(array_repeat(0, int(copies)))"
    ).select("doc.*")

    # If a source's budget cutoff falls within a group of duplicate rows, only some of them get an extra copy.
    cutoff_keys = copy_counts.filter("extra > 0")
    if cutoff_keys.isEmpty():
        return mixed_docs
    duplicates = lookup_join(
        keyed_docs, cutoff_keys, ["row_key"], "inner", keys_from=plan
    )
    duplicates = materialize(
        duplicates.withColumn("place", F.monotonically_increasing_id())
    )
    ranked_duplicates = add_running_total(
        duplicates, ["place"], F.lit(1), "turn", by=["row_key"]
    )
    return mixed_docs.union(ranked_duplicates.filter("turn < extra").select("doc.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, with a budget of 150% of the corpus and at most two epochs."""
    plan = plan_mix(compute_mix_metrics(DOCUMENTS.read(spark, data_dir)))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )

"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Identical sets are deduplicated before the join. Similar pairs of distinct sets are found by
:mod:`starkiln.llm.metric_join`, which recursively partitions regions around pivots. Distances alone cannot partition a
whole corpus: unrelated texts are at distance 1 from every pivot, so they would be replicated to every cell. The initial
regions therefore come from prefix filtering. Each shingle is assigned a pivot from the sets that contain it, and each
set is assigned to the regions of its rarest shingles' pivots. Two similar sets always share at least one region.

Shingles are compared as 64-bit hashes. The collision probability for two 20,000-word texts is 1 in 10^10.
"""

import hashlib
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkiln.llm.arrays import (
    TextBatch,
    sizes_to_offsets,
    concat_ranges,
    to_list_array,
)
from starkiln.llm.components import connected_components
from starkiln.llm.metric_join import join_regions
from starkiln.llm.shingles import shingle_sets, hash_words
from starkiln.llm.tables import DOCUMENTS, row_key
from starkiln.llm.tasks import Columns, add_text_columns
from starkiln.llm.voronoi import LinkRule
from starkiln.operators.cleaning import keep_first
from starkiln.operators.joins import lookup_join
from starkiln.sources.scratch import (
    release_materialized,
    materialize,
    releasing_shuffles,
    scratch_scope,
)

# Extra percentage of a set stored in its sketch, on top of the percentage that a matching set may be missing.
_SKETCH_MARGIN = 8


@dataclass(frozen=True)
class JoinSettings:
    """Texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``min_percent``.

    The other settings only affect performance. Without ``by_rare_shingles``, all sets start in a single region, which
    only suits highly similar texts. ``task_sets`` limits the number of resident (non-replicated) sets per task.
    """

    width: int = 5
    min_percent: int = 80
    by_rare_shingles: bool = True
    task_sets: int = 256

    def __post_init__(self) -> None:
        if self.width < 1 or not 1 <= self.min_percent <= 100:
            raise ValueError(
                "The width must be positive, and min_percent from 1 to 100."
            )

    @property
    def sketch_percent(self) -> int:
        return min(100, 100 - self.min_percent + _SKETCH_MARGIN)


DEFAULT_SETTINGS = JoinSettings()


class SimilarPairs(NamedTuple):
    """``members`` maps ``doc_id`` to ``representative``; ``links`` pairs representatives, smaller ID in ``left``."""

    members: DataFrame
    links: DataFrame


class _JoinResult(NamedTuple):
    rows: DataFrame
    sets: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = DEFAULT_SETTINGS
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets, representing each set by its smallest ``doc_id``.

    Text normalization and edge cases follow :func:`near_duplicate_groups`.
    """
    with releasing_shuffles(docs.sparkSession):
        rows, sets, links = _similarity_join(docs, settings, spanning=False)
    representatives = sets.selectExpr("digest", "set_id", "doc_id AS representative")
    members = lookup_join(rows, representatives, ["digest"], small=False)
    for side in ("left", "right"):
        links = lookup_join(
            links,
            sets.selectExpr(f"set_id AS `{side}`", f"doc_id AS {side}_doc"),
            [side],
            small=False,
        )
    return SimilarPairs(
        members.selectExpr(
            "doc_id", "n_shingles", "coalesce(representative, doc_id) AS representative"
        ),
        links.selectExpr(
            "least(left_doc, right_doc) AS `left`",
            "greatest(left_doc, right_doc) AS `right`",
        ),
    )


def near_duplicate_groups(
    docs: DataFrame, settings: JoinSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest ID), ``row_key`` and ``is_first``,
    which marks the group's representative row.

    Matching ignores ASCII case. A text with fewer words than the shingle width produces one shingle; a null or blank
    text produces none and forms its own group. Long texts are not truncated. Rows are matched on text alone, even if
    IDs are null or duplicated, and a group with only null IDs has a null ``component_id``. Other columns are ignored,
    and empty input produces empty output.
    """
    with releasing_shuffles(docs.sparkSession):
        rows, sets, links = _similarity_join(docs, settings, spanning=True)
        components = materialize(
            sets.join(
                connected_components(links).withColumnRenamed("node", "set_id"),
                "set_id",
            )
        )
        representatives = keep_first(
            components, ["root"], [F.asc_nulls_last("doc_id"), "row_key"]
        )
        representatives = representatives.select(
            "root", F.struct("doc_id", "row_key").alias("first")
        )
        group_lookup = lookup_join(
            components, representatives, ["root"], small=False
        ).select("digest", "first")
        groups = sets.join(group_lookup, "digest", "left").select(
            "digest", F.coalesce("first", F.struct("doc_id", "row_key"))
        )
        return lookup_join(
            rows, groups.toDF("digest", "first"), ["digest"], small=False
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(first.doc_id, doc_id) AS component_id",
            "row_key",
            "coalesce(first.row_key = row_key, true) AS is_first",
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep the document with the smallest ID per group, with its columns unchanged. Duplicate rows are kept once."""
    representative_keys = (
        near_duplicate_groups(docs, settings)
        .filter("is_first")
        .select("row_key")
        .distinct()
    )
    keyed_docs = docs.select(
        row_key("text").alias("row_key"), F.struct("*").alias("doc")
    )
    return (
        keep_first(keyed_docs, ["row_key"], ["row_key"])
        .join(representative_keys, "row_key", "left_semi")
        .select("doc.*")
    )


def _similarity_join(
    docs: DataFrame, settings: JoinSettings, spanning: bool
) -> _JoinResult:
    """Return all rows with their set digests, the distinct sets with their first rows, and the matching set pairs."""
    keyed_docs = docs.select("doc_id", row_key("text").alias("row_key"), "text")
    with scratch_scope() as retain:
        doc_sketches = materialize(
            _add_shingles(
                keyed_docs,
                ["doc_id", "row_key"],
                settings.width,
                settings.sketch_percent,
            )
        )
        rows = retain(doc_sketches.drop("shingles"))
        distinct = keep_first(
            doc_sketches.filter("n_shingles > 0"),
            ["digest"],
            [F.asc_nulls_last("doc_id"), "row_key"],
        )
        set_sketches = materialize(
            distinct.withColumn("set_id", F.monotonically_increasing_id())
        )
        sets = retain(set_sketches.drop("shingles", "n_shingles"))
        release_materialized(doc_sketches)

        if settings.by_rare_shingles:
            candidates = materialize(_filter_candidate_sets(set_sketches, settings))
            release_materialized(set_sketches)
            full_sets = materialize(
                _recompute_shingle_sets(keyed_docs, candidates, settings.width)
            )
            members = _assign_initial_regions(full_sets, settings.min_percent)
        else:
            full_sets = materialize(
                _recompute_shingle_sets(
                    keyed_docs,
                    sets.withColumn("priority", F.xxhash64("digest")),
                    settings.width,
                )
            )
            members = full_sets.withColumn("region", F.lit(0).cast("bigint"))
        links = join_regions(
            full_sets,
            members,
            LinkRule(settings.min_percent, spanning),
            settings.task_sets,
        )
        links = links.select(
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        )
        return _JoinResult(rows, sets, retain(links.distinct()))


def _add_shingles(
    texts: DataFrame, keep_cols: list[str], width: int, percent: int
) -> DataFrame:
    """Add the digest and size of each text's shingle set, plus the smallest ``percent`` percent of its hashes."""
    schema = "digest binary, n_shingles bigint, shingles array<bigint>"
    return add_text_columns(
        texts, partial(_shingle_batch, width=width, percent=percent), schema, keep_cols
    )


def _shingle_batch(batch: pa.Array, width: int, percent: int) -> Columns:
    texts = TextBatch.of(batch).ascii_lower()
    words = texts.words()
    shingles, offsets = shingle_sets(hash_words(texts, words), words.offsets, width)
    digests = [
        hashlib.blake2b(shingles[a:b], digest_size=16).digest()
        for a, b in pairwise(offsets.tolist())
    ]
    sizes = np.diff(offsets)
    sketch_sizes = (sizes * percent + 99) // 100
    return (
        digests,
        sizes,
        to_list_array(
            shingles[concat_ranges(offsets[:-1], sketch_sizes)],
            sizes_to_offsets(sketch_sizes),
        ),
    )


def _filter_candidate_sets(sketches: DataFrame, settings: JoinSettings) -> DataFrame:
    """Prune sets that provably have no match. In a typical corpus, this removes most sets.

    At threshold ``t``, matching sets with overlap ``o`` each have at most ``o / t`` shingles, so a sketch of fraction
    ``f`` omits at most the last ``(1 - f) o / t`` shared shingles. The sketches therefore overlap by at least
    ``t + f - 1`` times either set's size.

    Sets with the fewest unshared shingles are closest to their cluster's centre, so they are preferred as pivots.
    """
    by_shingle = sketches.select(
        "set_id", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unshared = by_shingle.agg(
        F.count("*").alias("holders"), F.min("set_id").alias("set_id")
    ).filter("holders = 1")
    set_stats = (
        sketches.drop("shingles")
        .join(unshared.groupBy("set_id").count(), "set_id", "left")
        .fillna(0, "count")
    )
    shared_count_sql = f"(n_shingles * {settings.sketch_percent} + 99) div 100 - count"
    min_overlap_percent = settings.min_percent + settings.sketch_percent - 100
    priority = F.shiftleft(F.least("count", F.lit(255)), 55) + F.shiftrightunsigned(
        F.xxhash64("digest"), 9
    )
    return set_stats.filter(
        f"100 * ({shared_count_sql}) >= {min_overlap_percent} * n_shingles"
    ).withColumn("priority", priority)


def _recompute_shingle_sets(
    keyed_docs: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Recompute the candidates' full shingle sets, which is cheaper than storing all shingles for every text."""
    texts = keep_first(keyed_docs.drop("doc_id"), ["row_key"], ["row_key"])
    texts = texts.join(candidates.select("row_key", "set_id", "priority"), "row_key")
    return _add_shingles(texts, ["set_id", "priority"], width, 100).drop("digest")


def _assign_initial_regions(sets: DataFrame, min_percent: int) -> DataFrame:
    """Assign each set to the regions of its rarest shingles' pivots. A region's ID is its pivot's priority.

    This is prefix filtering: in any global shingle order, two matching sets each have at least ``min_percent`` of
    their shingles at or after the first one they share. Ordering frequent shingles last prevents widely quoted
    passages from putting many texts in the same region.
    """
    postings = sets.select(
        "set_id", "n_shingles", "priority", F.explode("shingles").alias("shingle")
    )
    pivots = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("priority").alias("region")
    )
    shared = lookup_join(
        postings.drop("priority"),
        materialize(pivots.filter("holders > 1")),
        ["shingle"],
        "inner",
        small=False,
    )
    shingle_counts = shared.groupBy("set_id", "n_shingles", "holders", "region").count()
    suffix_size = F.sum("count").over(
        Window.partitionBy("set_id").orderBy(F.desc("holders"), F.desc("region"))
    )
    prefixes = shingle_counts.withColumn("rest", suffix_size).filter(
        f"100 * rest >= {min_percent} * n_shingles"
    )
    return prefixes.select("region", "set_id", "n_shingles").distinct()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicate_groups(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )

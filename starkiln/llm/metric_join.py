"""Exact set similarity join in the Jaccard metric space, using recursive Voronoi partitioning.

Regions too large for one task are partitioned around pivots in successive Spark jobs. Once a region fits, a single task
finishes the recursion locally. Only IDs are carried between iterations; sets are joined in to compute distances.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.llm.arrays import from_list_array, sizes_to_offsets, to_list_array
from starkiln.llm.tasks import Columns, map_groups
from starkiln.llm.voronoi import (
    NO_CELL,
    N_PIVOTS,
    LinkRule,
    RaggedSets,
    assign_cells,
    join_region,
)
from starkiln.operators.cleaning import keep_first
from starkiln.operators.joins import lookup_join
from starkiln.sources.scratch import materialize

# Stop splitting a cell that retains more than this fraction of its parent's residents: pivots cannot separate them.
_MIN_PROGRESS_RATIO = 0.75


def join_regions(
    sets: DataFrame,
    members: DataFrame,
    rule: LinkRule,
    sets_per_task: int = 256,
    shingles_per_task: int = 1 << 20,
) -> DataFrame:
    """Return the ``left``, ``right`` pairs of matching sets that share a region. Pairs may be duplicated.

    ``sets`` has ``set_id``, ``shingles`` and ``priority`` (lowest values become pivots first). ``members`` has
    ``region``, ``set_id`` and ``n_shingles``. A task holds about ``sets_per_task`` resident sets or
    ``shingles_per_task`` of their shingles, whichever limit is reached first, plus as many visitors (replicated sets).
    """
    load = F.least(
        F.greatest(F.col("n_shingles") / shingles_per_task, F.lit(1 / sets_per_task)),
        F.lit(1.0),
    )
    members = members.select("region", "set_id", load.alias("load"))
    members = members.withColumns(
        {"resident": F.lit(True), "parent_load": F.lit(float("inf"))}
    )
    sets = sets.select("set_id", "priority", "shingles")
    links, final_regions = [], []
    while True:
        regions = materialize(_with_region_loads(materialize(members)))
        should_split = F.expr(
            f"resident_load > 1 AND resident_load <= {_MIN_PROGRESS_RATIO} * parent_load"
        )
        final_regions.append(regions.filter(~should_split))
        if regions.filter(should_split).isEmpty():
            break
        assignments = materialize(_place(regions.filter(should_split), sets, rule))
        links.append(assignments.select("set_id", F.explode("linked")))
        members = _cells(assignments)
    return reduce(
        DataFrame.union,
        links,
        _join_final_regions(reduce(DataFrame.union, final_regions), sets, rule),
    )


def _with_region_loads(members: DataFrame) -> DataFrame:
    """Add each region's resident and visitor load, measured in tasks, and drop regions with no candidate pairs."""
    loads = members.groupBy("region").agg(
        F.expr("sum(if(resident, load, 0)) AS resident_load"),
        F.expr("sum(if(resident, 0, load)) AS visitor_load"),
        F.count("*").alias("n_members"),
    )
    return lookup_join(
        members,
        loads.filter("resident_load > 0 AND n_members > 1"),
        ["region"],
        "inner",
        small=False,
    )


def _place(regions: DataFrame, sets: DataFrame, rule: LinkRule) -> DataFrame:
    """Assign members to cells by pivot distance. Each region is hashed into slices, with pivots replicated to each."""
    sliced = regions.withColumn("slices", F.expr("ceil(resident_load + visitor_load)"))
    pivot_candidates = sliced.filter("resident").join(
        sets.select("set_id", "priority"), "set_id"
    )
    pivot_candidates = pivot_candidates.withColumn(
        "lot", F.pmod(F.xxhash64("set_id", "region"), F.lit(N_PIVOTS))
    )
    pivots = keep_first(pivot_candidates, ["region", "lot"], ["priority", "set_id"])
    common_cols = [
        "region",
        "set_id",
        "load",
        "resident",
        "resident_load",
        "visitor_load",
    ]
    rows = sliced.selectExpr(
        *common_cols, "false AS is_pivot", "pmod(xxhash64(set_id), slices) AS slice"
    ).union(pivots.selectExpr(*common_cols, "true", "explode(sequence(0, slices - 1))"))
    schema = "region bigint, set_id bigint, load double, parent_load double, home int, cells array<int>"
    assign_fn = partial(_assign_slice_to_cells, rule=rule)
    return map_groups(
        _with_sets(rows, sets),
        ["region", "slice"],
        assign_fn,
        f"{schema}, linked array<bigint>",
    )


def _assign_slice_to_cells(group: pa.Table, rule: LinkRule) -> Columns:
    group = group.sort_by([("priority", "ascending"), ("set_id", "ascending")])
    ids = group["set_id"].to_numpy()
    is_pivot = group["is_pivot"].to_numpy()
    pivots = np.flatnonzero(is_pivot)
    members = np.flatnonzero(~is_pivot)
    is_resident = group["resident"].to_numpy()[members]
    has_visitors = group["visitor_load"][0].as_py() > 0
    matches, home_cell, cells = assign_cells(
        RaggedSets.of(*from_list_array(group["shingles"])),
        members,
        is_resident,
        pivots,
        rule,
        has_visitors,
    )
    # Each pivot is also a member of one slice. It has been compared with the whole region, so it needs no cell.
    is_self = ids[members, None] == ids[pivots]
    matches[is_self], home_cell[is_self.any(axis=1)], cells[is_self.any(axis=1)] = (
        False,
        NO_CELL,
        False,
    )
    return (
        *(
            group[name].to_numpy()[members]
            for name in ("region", "set_id", "load", "resident_load")
        ),
        home_cell,
        to_list_array(np.nonzero(cells)[1], sizes_to_offsets(cells.sum(axis=1))),
        to_list_array(
            ids[pivots][np.nonzero(matches)[1]], sizes_to_offsets(matches.sum(axis=1))
        ),
    )


def _cells(assignments: DataFrame) -> DataFrame:
    """Build the next iteration's regions. Residents that fit in one task stay together to avoid replicating visitors."""
    region_flags = (
        assignments.filter(F.col("home") != NO_CELL)
        .groupBy("region")
        .agg((F.sum("load") <= 1).alias("together"))
    )
    active_members = lookup_join(
        assignments, region_flags, ["region"], "inner", small=False
    ).filter("size(cells) > 0")
    return active_members.selectExpr(
        "*", "explode(if(together, array(0), cells)) AS cell"
    ).selectExpr(
        "xxhash64(region, cell) AS region",
        "set_id",
        "load",
        f"if(together, home <> {NO_CELL}, home = cell) AS resident",
        "parent_load",
    )


def _join_final_regions(
    regions: DataFrame, sets: DataFrame, rule: LinkRule
) -> DataFrame:
    """Join within each final region. Oversized regions are tiled, pairing each resident block with every later block."""
    blocks = regions.selectExpr(
        "region",
        "set_id",
        "ceil(resident_load) AS hosts",
        "hosts + ceil(visitor_load) AS blocks",
        "if(resident, pmod(xxhash64(set_id), hosts), hosts + pmod(xxhash64(set_id), blocks - hosts)) AS block",
    )
    partner_expr = (
        "explode(sequence(0, if(block < hosts, blocks, hosts) - 1)) AS partner"
    )
    # Each tile also covers the pairs within its ``host`` block, so only the last block needs a self-join tile.
    tiles = blocks.selectExpr("*", partner_expr).filter(
        "partner <> block OR block = blocks - 1"
    )
    tile_exprs = (
        "least(block, partner) AS host",
        "greatest(block, partner) AS guest",
        "block = host AS resident",
    )
    tiles = tiles.selectExpr("region", "set_id", *tile_exprs)
    join_fn = partial(_join_tile, rule=rule)
    return map_groups(
        _with_sets(tiles, sets),
        ["region", "host", "guest"],
        join_fn,
        "left bigint, right bigint",
    )


def _join_tile(group: pa.Table, rule: LinkRule) -> Columns:
    group = group.sort_by([("priority", "ascending"), ("set_id", "ascending")])
    links = join_region(
        RaggedSets.of(*from_list_array(group["shingles"])),
        group["resident"].to_numpy(),
        rule,
    )
    return list(group["set_id"].to_numpy()[links])


def _with_sets(df: DataFrame, sets: DataFrame) -> DataFrame:
    # Force a sort-merge join: near-duplicates compress so well that Spark could broadcast a large table by mistake.
    return df.join(sets.hint("merge"), "set_id")

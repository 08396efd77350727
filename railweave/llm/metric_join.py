"""Exact Jaccard similarity self-join using recursive Voronoi partitioning (Jacox and Samet, 2008).

A region that fits in one task is joined locally. Larger regions are split in Spark by the same
method: a few sets are sampled as pivots, and each set is assigned to the region of its nearest
pivot and replicated to any region whose window contains it. See :mod:`railweave.llm.voronoi`.

Pivots cannot split a single dense cluster, but they connect most of it. Such a region is split into
blocks, and only blocks of still unconnected sets are compared with the rest. Connecting a large
group of near-duplicates thus takes linear work; only :func:`find_similar_pairs` lists every pair.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    min_by,
    size,
    struct,
    xxhash64,
)

from railweave.graph.components import connected_labels
from railweave.graph.structure import Graph
from railweave.llm import arrays
from railweave.llm.tasks import Batches, Columns, group_batches, map_batches
from railweave.llm.voronoi import JaccardSpace, merge_labels
from railweave.operators.skew import salted_join
from railweave.sources.workspace import store, store_and_release, store_and_count

# Stop splitting a region that retains more than this fraction of its parent's load.
_STALL_RATIO = 0.75
# Duplicate clusters form star graphs rather than long paths.
_CONTRACTION_RADIUS = 3
_SET_COLUMNS = ["id", "label", "shingles"]
_PAIR_SCHEMA = "src long, dst long, similarity double"
_REGION_ASSIGNMENT_SCHEMA = "region long, id long, label long, shingles array<long>, parent_load double, linked array<long>"


@dataclass(frozen=True)
class RegionLimits:
    """Per-task size limits and the number of pivots per split. These do not affect results."""

    max_sets: int = 256
    max_shingles: int = 2**21
    n_pivots: int = 16

    def load(self) -> Column:
        """Return the fraction of task capacity a set uses, capped so that any two sets fit."""
        fraction = greatest(
            lit(1 / self.max_sets), size("shingles") / self.max_shingles
        )
        return least(fraction, lit(0.5))


def as_fraction(threshold: float) -> Fraction:
    """Validate a decimal similarity threshold and convert it to an exact fraction."""
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def find_spanning_edges(
    sets: DataFrame, threshold: Fraction, limits: RegionLimits = RegionLimits()
) -> DataFrame:
    """Return edges (``src``, ``dst``) with the same connectivity as each region's similar pairs.

    ``sets`` is a materialised table of ``region``, ``id``, ``label`` and non-empty ``shingles``.
    The label is the set's own id, or the id of a set already known to be in the same component.
    """
    regions, edge_dfs = _partition_regions(sets, threshold, limits, merges_labels=True)
    edge_dfs.append(
        map_batches(regions, partial(_connect_regions, threshold), "src long, dst long")
    )
    return store_and_release(
        reduce(DataFrame.union, edge_dfs).filter("src <> dst").distinct()
    )


def find_similar_pairs(
    sets: DataFrame, threshold: Fraction, limits: RegionLimits = RegionLimits()
) -> DataFrame:
    """Return each region's distinct similar pairs (``src`` < ``dst``) with their ``similarity``.

    ``sets`` is a materialised table of ``region``, a unique ``id`` and non-empty ``shingles``.
    """
    labelled_sets = sets.withColumn("label", col("id"))
    regions, _ = _partition_regions(
        labelled_sets, threshold, limits, merges_labels=False
    )
    pairs = map_batches(regions, partial(_list_pairs, threshold), _PAIR_SCHEMA)
    return store_and_release(pairs.distinct())


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return each vertex ``id`` in ``edges`` with the ``label`` of its connected component."""
    return connected_labels(Graph.of_edges(edges), _CONTRACTION_RADIUS)


def _partition_regions(
    sets: DataFrame, threshold: Fraction, limits: RegionLimits, merges_labels: bool
) -> tuple[DataFrame, list[DataFrame]]:
    """Split regions until each fits in one task, then repartition and sort by region.

    With ``merges_labels``, sets inherit the labels of the pivots they match, so they need not be
    compared with each other. The edges from those matches are also returned.
    """
    assign_fn = partial(_assign_regions, threshold, merges_labels)
    sets = sets.select("region", *_SET_COLUMNS, lit(float("inf")).alias("parent_load"))
    edge_dfs, leaf_dfs = [], []
    for depth in count():
        region_stats = sets.groupBy("region").agg(
            F.sum(limits.load()).alias("load"),
            (F.sum(limits.load()) > _STALL_RATIO * F.max("parent_load")).alias(
                "has_stalled"
            ),
            expr("min(label) <> max(label) AS is_open"),
        )
        large_regions, n_large = store_and_count(region_stats.filter("load > 1"))
        if not n_large:
            leaf_dfs.append(sets.select("region", *_SET_COLUMNS))
            break
        with_stats = salted_join(sets, large_regions, "region", "left")
        leaf_dfs.append(
            with_stats.filter("load IS NULL").select("region", *_SET_COLUMNS)
        )
        if not large_regions.filter("is_open AND has_stalled").isEmpty():
            leaf_dfs.append(
                _pair_blocks(
                    store(with_stats.filter("is_open AND has_stalled")), limits
                )
            )
        if large_regions.filter("is_open AND NOT has_stalled").isEmpty():
            break
        sets = _split_large_regions(
            store(with_stats.filter("is_open AND NOT has_stalled")),
            assign_fn,
            limits,
            depth,
        )
        edge_dfs.append(sets.selectExpr("id AS src", "explode(linked) AS dst"))

    partitioned = (
        reduce(DataFrame.union, leaf_dfs)
        .repartition("region")
        .sortWithinPartitions("region")
    )
    return partitioned, edge_dfs


def _split_large_regions(
    sets: DataFrame, assign_fn: Callable, limits: RegionLimits, depth: int
) -> DataFrame:
    """Split large regions in parallel, replicating each region's pivots to all of its tasks."""
    hash_expr = f"xxhash64(id, {depth})"
    buckets = sets.groupBy(
        "region", "load", expr(f"pmod({hash_expr}, {limits.n_pivots})")
    )
    pivots = buckets.agg(
        min_by(struct(*_SET_COLUMNS), expr(hash_expr)).alias("pivot")
    ).selectExpr(
        "region", "load", "pivot.*", "true", "explode(sequence(0, ceil(load) - 1))"
    )
    members = sets.selectExpr(
        "region",
        "load",
        *_SET_COLUMNS,
        "false AS is_pivot",
        f"pmod({hash_expr}, ceil(load)) AS task",
    )
    task_rows = members.union(pivots).withColumn("task", xxhash64("region", "task"))
    task_rows = task_rows.repartition("task").sortWithinPartitions("task", "id")
    return store_and_release(
        map_batches(task_rows, assign_fn, _REGION_ASSIGNMENT_SCHEMA)
    )


def _assign_regions(
    threshold: Fraction, merges_labels: bool, batches: Batches
) -> Iterator[Columns]:
    for rows in group_batches(batches, "task"):
        is_pivot = rows["is_pivot"].to_numpy(zero_copy_only=False)
        pivots, members = np.flatnonzero(is_pivot), np.flatnonzero(~is_pivot)
        space, labels = (
            JaccardSpace(rows["shingles"], threshold),
            rows["label"].to_numpy().copy(),
        )
        # This step is deterministic, so all tasks for a region agree on labels and subregions.
        pivot_matches, pivot_distances = space.compare(pivots, pivots)
        pivot_labels = labels[pivots]
        merge_labels(pivot_labels, np.arange(len(pivots)), pivot_matches)

        is_match, distances = space.compare(pivots, members)
        matched_labels = [
            np.unique(pivot_labels[mask]) for mask in is_match.T & merges_labels
        ]
        labels[members] = [
            min(matches, default=label)
            for matches, label in zip(matched_labels, labels[members])
        ]
        region_idx, member_idx = np.nonzero(space.regions(pivot_distances, distances))
        assigned_rows = rows.take(members[member_idx])
        parent_hashes = arrays.mix(assigned_rows["region"].to_numpy().view(np.uint64))
        yield [
            arrays.mix(parent_hashes + region_idx.astype(np.uint64) + 1).view(np.int64),
            assigned_rows["id"],
            labels[members[member_idx]],
            assigned_rows["shingles"],
            assigned_rows["load"],
            [matched_labels[i] for i in member_idx],
        ]


def _pair_blocks(sets: DataFrame, limits: RegionLimits) -> DataFrame:
    """Create a region per pair of blocks, skipping pairs where both have the dominant label."""
    label_loads = sets.groupBy("region", "label").agg(
        F.sum(limits.load()).alias("load")
    )
    block_counts = label_loads.groupBy("region").agg(
        expr("max_by(label, struct(load, label)) AS core"),
        expr("ceil(2 * max(load)) AS n_core_blocks"),
        expr("greatest(ceil(2 * (sum(load) - max(load))), 1) AS n_loose_blocks"),
    )
    core_block_expr = "n_loose_blocks + pmod(xxhash64(id), n_core_blocks)"
    n_partners_expr = "n_loose_blocks + if(label = core, 0, n_core_blocks)"
    block_pairs = salted_join(sets, store(block_counts), "region").selectExpr(
        "*",
        f"if(label = core, {core_block_expr}, pmod(xxhash64(id), n_loose_blocks)) AS block",
        f"explode(sequence(0, {n_partners_expr} - 1)) AS partner",
    )
    region_expr = (
        "xxhash64(region, least(block, partner), greatest(block, partner)) AS region"
    )
    return block_pairs.selectExpr(region_expr, *_SET_COLUMNS)


def _connect_regions(threshold: Fraction, batches: Batches) -> Iterator[Columns]:
    for rows in group_batches(batches, "region"):
        space = JaccardSpace(rows["shingles"], threshold)
        yield [rows["id"], space.connect(rows["label"].to_numpy())]


def _list_pairs(threshold: Fraction, batches: Batches) -> Iterator[Columns]:
    for rows in group_batches(batches, "region"):
        space = JaccardSpace(rows["shingles"], threshold)
        ids = rows["id"].to_numpy()
        left, right, similarity = map(np.concatenate, zip(*space.pairs()))
        yield [
            np.minimum(ids[left], ids[right]),
            np.maximum(ids[left], ids[right]),
            similarity,
        ]

"""Run all phases of :mod:`railweave.graph.cuts` on subgraphs (patches), partitioning only once.

Here a root is its own ``parent``. Each vertex represents the tree edge to its parent, and is a
branch if no cycle contains both that edge and the parent's own tree edge.
"""

from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from railweave.graph.blocks import MessageAggregator, State
from railweave.graph.components import local_connected_components
from railweave.graph.patches import (
    UNSET,
    Messages,
    Patch,
    SubgraphRunner,
    loop_over_patches,
)
from railweave.graph.structure import Graph
from railweave.sources.workspace import cleans_up, store

# Maximum BFS hops within a patch before keys are synchronized across patches.
_LINKS_PER_STEP = 32
# Key layout, from high to low bits: source rank, hashed source id, distance from the source.
_ID_BITS = 40
_DEPTH_BITS = 16
_SCRAMBLER = 0x9E3779B97F
_COLUMNS = ("parent", "size", "component_size", "block", "is_bridge")


@cleans_up
def find_branches(graph: Graph) -> DataFrame | None:
    """Return each branch in the BFS forest of a graph with numeric ids: its ``id``, ``parent``,
    subtree ``size``, ``component_size``, biconnected ``block``, and ``is_bridge`` (1 or 0).

    Returns ``None`` if paths are too long to traverse across patches.
    """
    with loop_over_patches(graph, "n_links") as runner:
        if not runner.flood(_init_root_candidates, _next_frontier):
            return None
        runner.post(_send_parent_candidates)
        runner.then(_choose_parents)
        _number_in_preorder(
            runner, _aggregate_subtrees(runner, size=MessageAggregator(np.add))
        )

        runner.copy(firsts="first", sizes="size")
        runner.post(_send_low_high)
        _aggregate_subtrees(
            runner,
            low=MessageAggregator(np.minimum, nothing=UNSET),
            high=MessageAggregator(np.maximum),
        )
        runner.look_up("parent", start="first", length="size")
        runner.then(_mark_separating_parents)

        runner.copy(severed="severed")
        if not runner.flood(_init_biconnected_labels, _merge_biconnected_labels):
            return None
        runner.then(_finalize_biconnected_labels)
        runner.look_up("parent", block_above="block")
        runner.then(_select_branches)
        return store(runner.rows(*_COLUMNS))


def _keys(ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Build unique keys, lowest for high-weight vertices; hashing ids avoids long update chains."""
    ranks = _ID_BITS - np.frexp(weights)[1].astype(np.int64)
    return (ranks << _ID_BITS | ids * _SCRAMBLER % 2**_ID_BITS) << _DEPTH_BITS


def _init_root_candidates(patch: Patch, state: State) -> np.ndarray:
    """Start every vertex as a root; higher-degree roots take over until each component has one."""
    keys = np.full(len(patch.ids), UNSET)
    keys[patch.own] = _keys(patch.own_ids, state["n_links"])
    return keys


def _next_frontier(
    patch: Patch, _: State, keys: np.ndarray, has_fallen: np.ndarray
) -> np.ndarray:
    endpoints = patch.ends.astype(np.int64)
    for _ in range(_LINKS_PER_STEP):
        if not has_fallen.any():
            break
        prev_keys = keys.copy()
        for src, dst in (endpoints, endpoints[::-1]):
            active_edges = np.flatnonzero(has_fallen.take(src))
            np.minimum.at(keys, dst[active_edges], prev_keys[src[active_edges]] + 1)
        has_fallen = keys < prev_keys
    return np.flatnonzero(has_fallen)


def _send_parent_candidates(patch: Patch, state: State) -> Messages:
    """Find each vertex's lowest-id neighbour in this patch that is one hop closer to the root."""
    depths = state.pop("key") % 2**_DEPTH_BITS
    parents = np.full(len(patch.ids), UNSET)
    for src, dst in (patch.ends, patch.ends[::-1]):
        is_candidate = depths[dst] < depths[src]
        np.minimum.at(
            parents, src[is_candidate], patch.ids[dst[is_candidate]].astype(np.int64)
        )
    state["depth"] = depths[patch.own]
    return patch.keep_own(state, parent=parents)


def _choose_parents(patch: Patch, state: State) -> None:
    parents = np.where(state["depth"], state["parent"], patch.own_ids)
    for ids, candidates in state["inbox"].values():
        indices = patch.own_ids.searchsorted(ids)
        parents[indices] = np.minimum(parents[indices], candidates)
    state |= {"parent": parents, "size": np.ones(len(parents), np.int64), "inbox": {}}


def _aggregate_subtrees(runner: SubgraphRunner, **flows: MessageAggregator) -> int:
    """Aggregate columns, including any pending messages for them, over each vertex's subtree.

    Returns the maximum number of patch boundaries crossed by any value.
    """
    return next(
        n
        for n in count()
        if not runner.post(partial(_propagate_to_parents, flows, n == 0))
    )


def _propagate_to_parents(
    flows: dict[str, MessageAggregator], is_first: bool, patch: Patch, state: State
) -> Messages:
    """Propagate deltas bottom-up within the patch and return messages for remote parents."""
    parents, depths = state["parent"], state["depth"]
    parent_idx = patch.own_ids.searchsorted(parents)
    has_local_parent = patch.owns(parents)
    children = np.flatnonzero(has_local_parent & (depths > 0))
    children = children[np.argsort(depths[children].astype(np.uint16), kind="stable")][
        ::-1
    ]
    levels = np.split(children, np.flatnonzero(np.diff(depths[children])) + 1)
    deltas = {}
    has_changed = np.full(len(parents), is_first)
    for column, (name, agg) in enumerate(flows.items(), 1):
        identity = np.full(len(parents), agg.nothing)
        previous, deltas[name] = (
            (identity, state[name]) if is_first else (state[name], identity)
        )
        for message in state["inbox"].values():
            indices = patch.own_ids.searchsorted(message[0])
            deltas[name][indices] = agg.merge(deltas[name][indices], message[column])
        for level in levels:
            agg.merge.at(deltas[name], parent_idx[level], deltas[name][level])
        state[name] = agg.merge(previous, deltas[name])
        has_changed |= state[name] != previous
    outgoing = np.flatnonzero(has_changed & ~has_local_parent)
    outgoing = outgoing[np.argsort(parents[outgoing])]
    ids, starts = np.unique(parents[outgoing], return_index=True)
    merged = (
        agg.merge.reduceat(deltas[name][outgoing], starts)
        for name, agg in flows.items()
    )
    return patch.to_owners(ids, *merged)


def _number_in_preorder(runner: SubgraphRunner, n_crossings: int) -> None:
    """Compute the preorder index ``first`` and ``component_size`` by pointer jumping."""
    runner.post(_request_preorder_ranges)
    runner.post(_allocate_preorder_ranges)
    runner.then(_assign_local_preorder)
    for _ in range(n_crossings.bit_length()):
        runner.look_up(
            "anchor", anchor="anchor", offset="first", component_size="component_size"
        )
        runner.then(
            lambda _, state: state.update(first=state["first"] + state.pop("offset"))
        )


def _request_preorder_ranges(patch: Patch, state: State) -> Messages:
    """Order local siblings and request a preorder range for their subtrees from the parent."""
    ids, state["family"] = np.unique(state["parent"], return_inverse=True)
    order = np.argsort(state["family"], kind="stable")
    groups = state["family"][order]
    sizes = np.where(state["depth"], state["size"], 0)[order]
    group_starts = groups.searchsorted(np.arange(len(ids)))
    offsets = sizes.cumsum() - sizes
    state["first"] = np.empty_like(offsets)
    state["first"][order] = offsets - offsets[group_starts][groups]
    return patch.to_owners(ids, np.add.reduceat(sizes, group_starts))


def _allocate_preorder_ranges(patch: Patch, state: State) -> Messages:
    next_offsets = np.ones(len(patch.own_ids), np.int64)
    replies = {}
    for peer, (ids, sizes) in state["inbox"].items():
        indices = patch.own_ids.searchsorted(ids)
        replies[peer] = [next_offsets[indices]]
        next_offsets[indices] += sizes
    return replies


def _assign_local_preorder(patch: Patch, state: State) -> None:
    """Compute ``first`` relative to an ``anchor``: the nearest remote ancestor, or the root."""
    (range_starts,) = np.hstack([*state["inbox"].values()])
    preorder = np.where(
        state["depth"], state["first"] + range_starts[state.pop("family")], 0
    )
    anchors = state["parent"].copy()
    component_sizes = state["size"].copy()
    active = np.flatnonzero(patch.owns(anchors))
    while len(active):
        anchor_idx = patch.own_ids.searchsorted(anchors[active])
        preorder[active] += preorder[anchor_idx]
        anchors[active], component_sizes[active] = (
            anchors[anchor_idx],
            component_sizes[anchor_idx],
        )
        active = active[patch.owns(anchors[active]) & (state["depth"][anchor_idx] > 0)]
    state |= {"first": preorder, "anchor": anchors, "component_size": component_sizes}


def _send_low_high(patch: Patch, state: State) -> Messages:
    """Compute ``low`` from the neighbours' subtree ends and ``high`` from their subtree starts.

    Tree edges then need no special handling, because a parent's subtree contains its child's.
    """
    subtree_starts = state.pop("firsts").astype(np.int64)
    subtree_ends = subtree_starts + state.pop("sizes").astype(np.int64) - 1
    low = subtree_starts.copy()
    high = subtree_starts.copy()
    for src, dst in (patch.ends, patch.ends[::-1]):
        np.minimum.at(low, src, subtree_ends[dst])
        np.maximum.at(high, src, subtree_starts[dst])
    return patch.keep_own(state, low=low, high=high)


def _mark_separating_parents(patch: Patch, state: State) -> None:
    """Flag bridges, and set ``severed`` to the parent if no edge from the subtree bypasses it."""
    first, low, high, start, length = map(
        state.pop, ("first", "low", "high", "start", "length")
    )
    is_bridge = (
        (state.pop("depth") > 0) & (low >= first) & (high < first + state["size"])
    )
    bypasses_parent = (low < start) | (high >= start + length)
    state["is_bridge"] = is_bridge.astype(np.int64)
    state["severed"] = np.where(bypasses_parent, patch.own_ids, state["parent"])


def _init_biconnected_labels(patch: Patch, state: State) -> np.ndarray:
    """Assign one key per local connected component (``group``), excluding ``severed`` edges."""
    is_excluded = state.pop("severed")[patch.ends] == patch.ids[patch.ends[::-1]]
    groups = local_connected_components(
        len(patch.ids), patch.ends[:, ~is_excluded.any(axis=0)]
    )
    state["group"] = groups
    return _keys(patch.ids[groups], np.bincount(groups)[groups]).astype(np.int64)


def _merge_biconnected_labels(
    _: Patch, state: State, keys: np.ndarray, has_fallen: np.ndarray
) -> list:
    np.minimum.at(keys, state["group"][has_fallen], keys[has_fallen])
    keys[:] = keys[state["group"]]
    return []


def _finalize_biconnected_labels(patch: Patch, state: State) -> None:
    state["block"] = state.pop("key")[patch.own] >> _DEPTH_BITS
    del state["group"]


def _select_branches(patch: Patch, state: State) -> None:
    is_branch = state["block"] != state.pop("block_above")
    state |= {
        "id": patch.own_ids[is_branch],
        **{x: state[x][is_branch] for x in _COLUMNS},
    }

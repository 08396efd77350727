"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

Texts are split into segments by :mod:`railweave.llm.anchors`. A segment whose anchor occurs nowhere
else cannot contain a duplicate. The remaining segments are deduplicated, counted and sorted by
anchor into fixed-size shards. Each shard builds a suffix array and finds duplicates from the common
prefixes of adjacent suffixes. If an anchor's segments span multiple shards, their windows are
looked up in the earlier shards by binary search.

An anchor inside a very frequent phrase is a hot key, with too many segments for one task. Those
segments are treated as texts and split again with longer anchors, up to the full window length.
Identical windows are split the same number of times, so one search covers the segments of all
depths. Joins on the anchor shuffle both sides so that AQE can split skewed partitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct

from railweave.llm import arrays, suffix_array
from railweave.llm.anchors import SEGMENT_SCHEMA, cut_pieces
from railweave.llm.tasks import Batches, Columns, map_batches
from railweave.llm.texts import (
    Texts,
    iter_chunks,
    extract_spans,
    map_texts,
    remove_spans,
    select_texts,
)
from railweave.sources.workspace import cleans_up, store, store_and_release

MIN_LENGTH = 400
_PIECE = ["anchor", "digest"]
_SLACK_DIVISOR = 8


@dataclass(frozen=True)
class ShardingConfig:
    """Shard size in bytes and the maximum number of distinct segments per anchor in one task.

    Neither setting affects the result.
    """

    shard_bytes: int = 200_000
    max_pieces_per_anchor: int = 256


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every substring of at least ``min_length`` UTF-8 bytes that occurs more than once.

    Returns ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes of every row; a span
    may split a multi-byte character. Matches may overlap or occur within one text, but never cross
    text boundaries. All occurrences are removed, including those in duplicate rows, so no tie-break
    is needed. Null, empty and short texts are unchanged, and long texts are searched in full.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    texts = select_texts(docs)
    spans = _repeated_spans(texts.toDF("id", "text"), min_length, sharding)
    return remove_spans(texts, spans.withColumnRenamed("id", "doc_id"))


@cleans_up
def _repeated_spans(
    texts: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Return ``id``, ``start`` and ``end`` of each maximal span covered by duplicate windows."""
    segments_by_depth, candidates_by_depth = zip(
        *_segment_recursively(texts, window, sharding.max_pieces_per_anchor)
    )
    candidates = reduce(DataFrame.union, candidates_by_depth)
    partitioned = (
        candidates.filter("NOT is_crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    search = partial(_search_shards, window, sharding.shard_bytes)
    shard_matches = map_batches(
        partitioned, search, "anchor long, digest long, first int, last int"
    )
    hot_duplicates = candidates.filter("is_crowded AND n_copies > 1").selectExpr(
        *_PIECE, "0", "length(text)"
    )
    matches = store_and_release(shard_matches.union(hot_duplicates))

    spans = _map_spans_to_texts(segments_by_depth[-1], matches)
    for segments in reversed(segments_by_depth[:-1]):
        spans = _map_spans_to_texts(
            segments, matches.union(spans.select("id.*", "start", "end"))
        )
    return spans


def _segment_recursively(
    texts: DataFrame, window: int, max_segments: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """For each depth, yield all segments and the duplicate candidates with their bytes.

    Anchors are ``slack`` bytes shorter than a window. Segments with hot anchors feed the next depth.
    """
    slack = 3 * window // 4
    while True:
        schema = f"id {texts.schema['id'].dataType.simpleString()}, {SEGMENT_SCHEMA}"
        segments = store(
            map_texts(texts, partial(cut_pieces, window, window - slack), schema)
        )
        is_hot_anchor = col("n_pieces") > max_segments if slack else lit(False)
        candidate_spans = (
            _with_shared_anchors(segments)
            .withColumn("is_crowded", is_hot_anchor)
            .drop("n_pieces")
        )
        candidates = store_and_release(extract_spans(texts, candidate_spans, "id"))
        yield segments, candidates
        texts = candidates.filter("is_crowded").select(
            struct(*_PIECE).alias("id"), "text"
        )
        if texts.isEmpty():
            return
        slack //= _SLACK_DIVISOR


def _with_shared_anchors(segments: DataFrame) -> DataFrame:
    """Return one location per candidate segment, with ``n_copies`` and its anchor's ``n_pieces``."""
    deduplicated = segments.groupBy(*_PIECE).agg(
        count("*").alias("n_copies"),
        F.min(struct("id", "start", "end", "recurs")).alias("place"),
    )
    deduplicated = deduplicated.select(*_PIECE, "n_copies", "place.*")
    anchor_stats = deduplicated.groupBy("anchor").agg(
        count("*").alias("n_pieces"),
        expr("sum(n_copies) > 1 OR bool_or(recurs) AS is_shared"),
    )
    shared_anchors = anchor_stats.filter("is_shared").selectExpr(
        "anchor AS shared_anchor", "n_pieces"
    )
    # With plain equality the join would run in the aggregation's tasks, which AQE cannot split.
    joined = deduplicated.join(shared_anchors, expr("anchor <=> shared_anchor"))
    return joined.drop("recurs", "shared_anchor")


def _map_spans_to_texts(segments: DataFrame, matches: DataFrame) -> DataFrame:
    """Convert segment-relative ``matches`` to spans in every text that contains those segments."""
    joined = segments.join(matches, _PIECE)
    return _merge_spans(
        joined.selectExpr("id", "start + first AS start", "start + last AS end")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans for each ``id``."""
    window_spec = Window.partitionBy("id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gaps = spans.withColumn("follows_gap", col("start") > previous_max_end)
    span_groups = with_gaps.withColumn(
        "run", count_if("follows_gap").over(window_spec)
    ).groupBy("id", "run")
    return span_groups.agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    ).drop("run")


def _search_shards(
    window: int, shard_bytes: int, batches: Batches
) -> Iterator[Columns]:
    """Find duplicate spans in batches of segments sorted by anchor."""
    pending_shards: list[_Shard] = []
    for segments in iter_chunks(batches, shard_bytes):
        shard = _Shard(segments, window)
        while pending_shards and pending_shards[0].anchors[-1] != shard.anchors[0]:
            yield pending_shards.pop(0).repeats()
        for previous in pending_shards:
            shard.merge(previous)
        pending_shards.append(shard)
    for shard in pending_shards:
        yield shard.repeats()


class _Shard:
    """Lexicographically sorted windows of a chunk of segments, with a mask of known duplicates."""

    def __init__(self, segments: Texts, window: int):
        self._pieces, self._window = segments, window
        self._strings = suffix_array.windows(segments.data, window)
        self.anchors = segments.rows["anchor"].to_numpy()

        # Windows that extend past the end of their segment do not count as occurrences.
        n_windows = np.diff(segments.offsets) - window + 1
        n_copies = np.zeros(len(segments.data), np.int64)
        starts = arrays.ranges(segments.offsets[:-1], n_windows)
        n_copies[starts] = np.repeat(segments.rows["n_copies"].to_numpy(), n_windows)

        order = suffix_array.build_suffix_array(segments.data)
        group_ids = np.cumsum(
            suffix_array.build_lcp_array(segments.data, order) < window
        )
        valid_idx = np.flatnonzero(n_copies[order])
        self._order = order[valid_idx]
        group_ids = group_ids[valid_idx]
        self._repeats = np.zeros(len(segments.data), bool)
        self._repeats[self._order] = (
            np.bincount(group_ids, n_copies[self._order])[group_ids] > 1
        )

    def merge(self, previous: "_Shard") -> None:
        """Look up the first anchor's windows in ``previous`` and mark matches in both shards."""
        n_bytes = self._pieces.offsets[
            np.count_nonzero(self.anchors == self.anchors[0])
        ]
        starts = self._order[self._order < n_bytes]
        match_idx = suffix_array.binary_search(
            previous._strings, previous._order, self._strings[starts]
        )
        self._repeats[starts[match_idx >= 0]] = True
        previous._repeats[previous._order[match_idx[match_idx >= 0]]] = True

    def repeats(self) -> Columns:
        """Return the segment key and segment-relative byte span of each run of duplicate windows."""
        offsets = self._pieces.offsets
        boundaries = np.union1d(arrays.run_offsets(self._repeats), offsets)
        run_idx = np.flatnonzero(self._repeats[boundaries[:-1]])
        segment_idx = np.searchsorted(offsets, boundaries[run_idx], "right") - 1
        return [
            self.anchors[segment_idx],
            self._pieces.rows["digest"].take(segment_idx),
            boundaries[run_idx] - offsets[segment_idx],
            boundaries[run_idx + 1] - offsets[segment_idx] + self._window - 1,
        ]

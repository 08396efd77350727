"""Exact top-k BM25 search.

Each shard is scored with the corpus-wide document count, mean length and document frequencies, so
its scores are final and merging the per-shard top-k gives the global top-k. Queries run against the
stored index in blocks of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log1p, octet_length, posexplode

from railweave.llm import arrays
from railweave.llm.inverted_index import InvertedIndex, count_terms
from railweave.llm.tasks import Batches, Columns, map_batches
from railweave.llm.texts import select_texts
from railweave.llm.wand import IMPACT_SCALE, WEIGHT_SCALE, ShardSearcher, TopK
from railweave.operators.ordering import OrderedGroups
from railweave.sources.workspace import store

QUERY_BLOCK_BYTES = 16 * 2**20
_BYTES_PER_HIT = 32
_MERGE_FAN_IN = 64
_HITS_SCHEMA = "query_id long, doc_ids array<long>, scores array<double>"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation (``k1``) and length normalisation (``b``)."""

    k1: float = 1.2
    b: float = 0.75


def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the ``query_id``, ``rank``, ``doc_id`` and ``score`` of each query's top ``k`` hits.

    ``queries`` has ``query_id`` and ``text``. Each occurrence of a query term is weighted by the IDF
    ``ln(1 + (N - df + 0.5) / (df + 0.5))``. A hit must share a term with the query, so null and
    empty texts never match. Ties are broken by smallest ``doc_id``. Duplicate documents are counted
    and returned once per indexed copy; duplicate queries run once. Long texts are not truncated.
    Other columns are ignored. Empty input returns no rows.

    Queries are broadcast in blocks, each with at most ``block_bytes`` of text plus one query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    assigned_queries = _assign_query_blocks(queries, k, block_bytes)
    last_block = assigned_queries.agg(F.max("block")).first()[0] or 0
    blocks = (
        assigned_queries.filter(col("block") == block)
        for block in range(last_block + 1)
    )
    return reduce(
        DataFrame.union, [_search_block(index, block, k, bm25) for block in blocks]
    )


@dataclass(frozen=True)
class _QueryBlock:
    """Queries encoded as ragged arrays of ``codes`` (indices into ``terms``) and integer ``weights``.

    ``units`` holds the per-query scale factors that convert integer scores to BM25 scores.
    """

    ids: np.ndarray
    offsets: np.ndarray
    terms: pa.Array
    codes: np.ndarray
    weights: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, index: InvertedIndex, queries: DataFrame, bm25: Bm25) -> "_QueryBlock":
        term_counts = count_terms(queries["query_id", "text"]).join(
            index.doc_frequencies, "term"
        )
        idf = log1p((index.n_docs - col("n_docs") + 0.5) / (col("n_docs") + 0.5))
        term_weights = term_counts.select(
            "query_id", "term", (idf * col("frequency")).alias("weight")
        )
        table = term_weights.toArrow().sort_by(
            [("query_id", "ascending"), ("weight", "ascending")]
        )
        ids = table["query_id"].to_numpy()
        weights = table["weight"].to_numpy()
        offsets = arrays.run_offsets(ids)
        terms = table["term"].combine_chunks().dictionary_encode()
        query_idx = arrays.row_numbers(np.diff(offsets))
        total_weights = np.bincount(query_idx, weights)
        return cls(
            ids[offsets[:-1]],
            offsets,
            terms.dictionary,
            terms.indices.to_numpy(),
            np.ceil(WEIGHT_SCALE * weights / total_weights[query_idx]).astype(np.int64),
            (bm25.k1 + 1) * total_weights / WEIGHT_SCALE / IMPACT_SCALE,
        )

    def visit(self, shard: ShardSearcher, top_hits: list[TopK]) -> None:
        """Run all queries on a shard, reusing the score thresholds from earlier shards."""
        term_idx = (
            pc.index_in(self.terms, shard.terms).fill_null(-1).to_numpy()[self.codes]
        )
        matched_idx = np.flatnonzero(term_idx >= 0)
        offsets = np.searchsorted(matched_idx, self.offsets)
        shard.search_all(
            term_idx[matched_idx], self.weights[matched_idx], offsets, top_hits
        )


def _assign_query_blocks(queries: DataFrame, k: int, block_bytes: int) -> DataFrame:
    """Deduplicate queries, assign each a ``block`` by cumulative size and materialise the result."""
    size = octet_length("text").cast("long") + k * _BYTES_PER_HIT
    deduplicated = (
        select_texts(queries, "query_id")
        .groupBy("query_id")
        .agg(F.min("text").alias("text"))
    )
    with_sizes = store(deduplicated.withColumns({"size": size, "queue": lit(0)}))
    with_totals = (
        OrderedGroups.of(with_sizes, ["queue"], ["query_id"])
        .with_running_sum("size", "total")
        .rows
    )
    return store(
        with_totals.selectExpr(
            "query_id", "text", f"(total - size) DIV {block_bytes} block"
        )
    )


def _search_block(
    index: InvertedIndex, queries: DataFrame, k: int, bm25: Bm25
) -> DataFrame:
    """Compute and materialise the top ``k`` hits for each query in a block."""
    broadcast_block = queries.sparkSession.sparkContext.broadcast(
        _QueryBlock.of(index, queries, bm25)
    )
    mean_length = index.mean_length

    def search_shards(batches: Batches) -> Iterator[Columns]:
        block = broadcast_block.value
        top_hits = [TopK(k) for _ in block.ids]
        for batch in batches:
            for row_idx in range(len(batch)):
                block.visit(
                    ShardSearcher(
                        batch.slice(row_idx, 1), bm25.k1, bm25.b, mean_length
                    ),
                    top_hits,
                )
        scores = [hits.scores * scale for hits, scale in zip(top_hits, block.units)]
        yield [block.ids, [hits.doc_ids for hits in top_hits], scores]

    try:
        return store(
            _merge_top_k(map_batches(index.shards, search_shards, _HITS_SCHEMA), k)
        )
    finally:
        broadcast_block.destroy()


def _merge_top_k(partial_hits: DataFrame, k: int) -> DataFrame:
    """Merge per-task top-k lists with a salted two-stage aggregation to limit fan-in per group."""
    hits_expr = "zip_with(scores, doc_ids, (s, d) -> struct(-s AS minus_score, d AS doc_id)) AS hits"
    top_k_agg = expr(f"slice(sort_array(flatten(collect_list(hits))), 1, {k}) AS hits")
    salt_expr = f"pmod(hash(doc_ids), {_MERGE_FAN_IN}) AS lot"
    salted = partial_hits.filter("size(doc_ids) > 0").selectExpr(
        "query_id", hits_expr, salt_expr
    )
    merged = (
        salted.groupBy("query_id", "lot")
        .agg(top_k_agg)
        .groupBy("query_id")
        .agg(top_k_agg)
    )
    ranked = merged.select("query_id", posexplode("hits").alias("place", "hit"))
    return ranked.selectExpr(
        "query_id", "place + 1 rank", "hit.doc_id", "-hit.minus_score score"
    )

"""Window functions over groups that may be too large for a single task.

``Window.partitionBy(line)`` sends a whole line to one task. This module splits large groups into
blocks at sampled boundary rows and evaluates windows per block. To get correct results across
blocks, each boundary row is duplicated into the preceding block (flagged ``_lent``), and a one-row
summary of each block is propagated to the other blocks.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    get,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from railweave.operators.skew import Salting
from railweave.session import get_shuffle_partitions
from railweave.sources.workspace import store

MIN_BLOCK_ROWS = 2_000
MAX_BLOCKS = 50_000
_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BLOCK = 16
# monotonically_increasing_id() puts the row number in the low bits and the partition id above them.
_ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class OrderedGroups:
    """Rows ordered within groups. Each method adds columns; :attr:`rows` returns the result.

    ``salting`` can be reused to salt large groups in joins on the group key without resampling.
    """

    group: tuple[str, ...]
    order: tuple[str, ...]
    salting: Salting
    _blocks: DataFrame
    _long_groups: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        ties: Sequence[str] = (),
    ) -> "OrderedGroups":
        """Sort ``df`` within ``group_cols`` by ascending ``order_cols``, then ``ties``.

        All these columns must be non-null strings or numbers. ``ties``, or ``order_cols`` if
        ``ties`` is empty, must uniquely identify each row within its group.
        """
        unique_key_cols = [*group_cols, *(ties or order_cols)]
        group_cols = tuple(group_cols)
        order_cols = (*order_cols, *ties)
        bounds = _sample_block_boundaries(df, group_cols, order_cols, unique_key_cols)
        bound_counts = Counter(bound.group_hash for bound in bounds)
        largest = bound_counts.most_common(get_shuffle_partitions(df.sparkSession))
        salting = Salting(
            group_cols, {group_hash: count + 1 for group_hash, count in largest}
        )
        if not bounds:
            single_block = df.selectExpr("*", "0 AS _block", "false AS _lent")
            return cls(group_cols, order_cols, salting, single_block, None)

        is_large = lit(True)
        for name in group_cols:
            is_large &= col(name).isin({bound.key[name] for bound in bounds})
        get_block_id = _block_search(
            [bound.key for bound in bounds], df.select(*group_cols, *order_cols)
        )
        block_ids = array_distinct(transform(lit([True, False]), get_block_id))
        exploded_ids = posexplode(when(is_large, block_ids).otherwise(lit([0])))
        blocks = df.select("*", exploded_ids.alias("_lent", "_block"))
        blocks = blocks.withColumn("_lent", col("_lent") > 0)
        large_groups = df.filter(is_large).withColumn("_block", get_block_id(lit(True)))
        return cls(group_cols, order_cols, salting, blocks, large_groups)

    @property
    def rows(self) -> DataFrame:
        """The input rows with the columns added so far."""
        return self._blocks.filter("NOT _lent").drop("_block", "_lent")

    def with_next(self, *columns: str) -> "OrderedGroups":
        """Add ``next_<column>`` from the following row; null on a group's last row."""
        lead_cols = {
            f"next_{name}": lead(name).over(self._window()) for name in columns
        }
        return replace(self, _blocks=self._blocks.withColumns(lead_cols))

    def with_position(self, output_col: str) -> "OrderedGroups":
        """Add a 1-based row number within each group."""
        block_row_number = F.row_number().over(self._window()).cast("long")
        return self._carry(
            output_col, block_row_number, F.count("*"), F.sum, _add_offset
        )

    def with_running_sum(self, column: str, output_col: str) -> "OrderedGroups":
        """Add the running sum of an input column within each group, including the current row."""
        window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._carry(
            output_col, F.sum(column).over(window), F.sum(column), F.sum, _add_offset
        )

    def with_nearest(
        self, column: str, prev_col: str, next_col: str
    ) -> "OrderedGroups":
        """Add the previous and next non-null values of an input column within each group."""
        return self._nearest(column, prev_col, False)._nearest(column, next_col, True)

    def _nearest(
        self, column: str, output_col: str, descending: bool
    ) -> "OrderedGroups":
        preceding_rows = self._window(descending).rowsBetween(
            Window.unboundedPreceding, -1
        )
        sort_key = when(isnotnull(column), struct(*self.order))
        summary_agg = (min_by if descending else max_by)(column, sort_key)
        block_expr = _last_non_null(column).over(preceding_rows)
        return self._carry(
            output_col, block_expr, summary_agg, _last_non_null, coalesce, descending
        )

    def _window(self, descending: bool = False) -> WindowSpec:
        order_cols = [desc(name) for name in self.order] if descending else self.order
        return Window.partitionBy(*self.group, "_block").orderBy(*order_cols)

    def _carry(
        self,
        output_col: str,
        block_expr: Column,
        summary_agg: Column,
        merge_summaries: Callable[[str], Column],
        combine: Callable[[str, str], Column],
        descending: bool = False,
    ) -> "OrderedGroups":
        """Combine each block's window result with the summaries of the preceding blocks."""
        blocks = self._blocks.withColumn(output_col, block_expr)
        if self._long_groups is None:
            return replace(self, _blocks=blocks)
        keys = [*self.group, "_block"]
        preceding_blocks = (
            Window.partitionBy(*self.group)
            .orderBy(desc("_block") if descending else "_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        summaries = self._long_groups.groupBy(*keys).agg(summary_agg.alias("_summary"))
        prefix_aggs = summaries.withColumn(
            "_carried", merge_summaries("_summary").over(preceding_blocks)
        )
        joined = blocks.join(prefix_aggs, keys, "left").withColumn(
            output_col, combine(output_col, "_carried")
        )
        return replace(self, _blocks=joined.select(*blocks.columns))


def number_rows(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with a 0-based global row number, plus the row count.

    Rows are range-partitioned by ``order_cols`` and numbered within each partition; only the
    partition sizes are collected to the driver, to compute offsets.
    """
    sorted_df = store(
        df.orderBy(*order_cols).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = f"int(shiftright({output_col}, {_ROW_NUMBER_BITS}))"
    sizes = dict(sorted_df.groupBy(expr(partition_id)).count().collect())
    ordered_sizes = [sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)]
    offsets = ", ".join(f"{offset}L" for offset in accumulate(ordered_sizes, initial=0))
    row_number = (
        f"array({offsets})[{partition_id}] + {output_col} % {2**_ROW_NUMBER_BITS}"
    )
    return sorted_df.withColumn(output_col, expr(row_number)), sum(ordered_sizes)


def _add_offset(value: str, carried: str) -> Column:
    return expr(f"{value} + coalesce({carried}, 0)")


def _last_non_null(column: str) -> Column:
    return last(column, ignorenulls=True)


def _sample_block_boundaries(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    unique_key_cols: Sequence[str],
) -> list[Row]:
    """Return the sorted ``key`` and ``group_hash`` of up to roughly ``MAX_BLOCKS`` boundary rows
    that split large groups evenly.

    The input is scanned once. Hash-based sampling lets Spark filter at the scan, before parsing.
    """
    stride = min(_SAMPLES_PER_BLOCK, MIN_BLOCK_ROWS)
    row_hash = xxhash64(*unique_key_cols)
    modulus = MIN_BLOCK_ROWS // stride
    sample = (
        df.select(*group_cols, *order_cols).filter(row_hash % modulus == 0).persist()
    )
    try:
        n_sampled = sample.count()
        if n_sampled <= stride:
            return []
        n_blocks = min(
            MAX_BLOCKS, _BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        )
        subsample = sample.filter(
            row_hash % (modulus * ceil(n_sampled / stride / n_blocks)) == 0
        )
        row_index = (
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
            - 1
        )
        bounds = subsample.withColumn("_place", row_index).filter(
            f"_place > 0 AND _place % {stride} = 0"
        )
        key = struct(*group_cols, *order_cols)
        group_hash = xxhash64(*group_cols)
        return sorted(
            bounds.select(key.alias("key"), group_hash.alias("group_hash")).collect()
        )
    finally:
        sample.unpersist()


def _block_search(bounds: list[Row], keys: DataFrame) -> Callable[[Column], Column]:
    """Return a function that finds a row's block id by binary search over the block boundaries.

    The id is the number of boundaries before the row, including one at the row if ``inclusive``
    is true. The boundaries appear in the query plan once, regardless of the number of search steps.
    """
    bounds_json = json.dumps([{**bound.asDict(), "_at": True} for bound in bounds])
    sorted_bounds = from_json(
        lit(bounds_json), ArrayType(keys.withColumn("_at", lit(True)).schema)
    )
    steps = lit([2**bit for bit in reversed(range(len(bounds).bit_length()))])

    def get_block_id(inclusive: Column) -> Column:
        key = struct(*keys.columns, inclusive.alias("_at"))
        return aggregate(
            steps,
            lit(0),
            lambda acc, step: when(
                get(sorted_bounds, acc + step - 1) <= key, acc + step
            ).otherwise(acc),
        )

    return get_block_id

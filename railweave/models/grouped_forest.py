"""A random forest for very large inputs, fitted on aggregates per combination of feature levels.

No split can separate stations with identical levels, so a tree needs only the count, sum and sum of
squares of its sampled labels per combination. Each station is still sampled independently for each
tree, but the bootstrap counts are aggregated immediately and never stored. A tree's task gets one
row per observed combination. Graph features produce few of these, as only hubs reach high levels.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from math import ceil, exp, factorial, log2

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from railweave.functions.hashing import xxhash64
from railweave.session import (
    NARROW_ROW_BYTES,
    estimate_partitions,
    add_package_to_worker_path,
    get_shuffle_partitions,
)
from railweave.sources.filesystem import join_path
from railweave.sources.workspace import scratch_folder

_SUMS = ("n", "total", "squares")
# Labels are quantized to this many bits of their range, so that sums are exact in any order.
_LABEL_BITS = 22
_ROWS_PER_BATCH = 256
_DRAWS_PER_HASH = 4
# Inverse CDF table mapping 16 random bits to a Poisson(1) bootstrap count.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([exp(-1) / factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
_INTEGER_FIELDS = ("tree", "id", "feature", "left", "right")
_FLOAT_FIELDS = (*_SUMS, "gain", "threshold")
_MLLIB_NODE_SQL = """struct(
    int(id) AS id, coalesce(try_divide(total, n), 0) AS prediction,
    coalesce(try_divide(squares - total * try_divide(total, n), n), 0) AS impurity,
    array(n, total, squares) AS impurityStats, bigint(n) AS rawCount, gain,
    int(left) AS leftChild, int(right) AS rightChild,
    struct(
        int(feature) AS featureIndex,
        if(feature < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split
) AS nodeData"""


def fit_on_aggregates(
    regressor: RandomForestRegressor, df: DataFrame, levels: Sequence[str]
) -> RandomForestRegressionModel:
    """Fit a forest with ``regressor``'s parameters to one positive ``label`` per ``station_key``.

    ``levels`` names the integer feature columns, all of which are considered at every split.
    """
    spark = df.sparkSession
    add_package_to_worker_path(spark)
    n_rows, max_label = df.agg(count("*"), F.max("label")).first()
    label_step = 2.0 ** (ceil(log2(max_label)) - _LABEL_BITS)
    hashed = df.selectExpr(
        *[f"bigint({name})" for name in levels],
        f"xxhash64({regressor.getSeed()}L, 'bootstrap', station_key) AS ticket",
        f"ceil(label / {label_step!r}D) * {label_step!r}D AS label",
    )
    n_tasks = estimate_partitions(spark, n_rows * NARROW_ROW_BYTES)
    ordered = hashed.repartitionByRange(
        n_tasks, *levels, "ticket"
    ).sortWithinPartitions(*levels)
    aggregate = partial(_aggregate_bootstrap_samples, levels, regressor.getNumTrees())
    partial_sums = ordered.mapInArrow(aggregate, _schema(["tree", *levels], _SUMS))
    sums = partial_sums.groupBy("tree", *levels).agg(
        *[F.sum(name).alias(name) for name in _SUMS]
    )
    by_tree = sums.repartition(get_shuffle_partitions(spark), "tree").groupBy("tree")
    max_depth = regressor.getMaxDepth()
    nodes = by_tree.applyInArrow(
        lambda sample: _grow_tree(sample, levels, max_depth),
        _schema(_INTEGER_FIELDS, _FLOAT_FIELDS),
    )
    return _as_model(nodes, regressor, len(levels))


def _schema(longs: Sequence[str], doubles: Sequence[str]) -> str:
    return ", ".join(
        [*(f"{name} long" for name in longs), *(f"{name} double" for name in doubles)]
    )


def _bootstrap_counts(row_hashes: np.ndarray, n_trees: int) -> np.ndarray:
    """Return each row's count in each tree's bootstrap sample, determined only by the row hash."""
    hashes = xxhash64(row_hashes[:, None], np.arange(ceil(n_trees / _DRAWS_PER_HASH)))
    return _POISSON_LOOKUP.take(hashes.view(np.uint16))[:, :n_trees]


def _aggregate_bootstrap_samples(
    levels: Sequence[str], n_trees: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-tree partial aggregates for each run of consecutive rows with identical levels."""
    for batch in filter(len, batches):
        hashes = batch["ticket"].to_numpy()
        labels = batch["label"].to_numpy()
        features = np.stack([batch[name].to_numpy() for name in levels])
        starts = np.flatnonzero(np.r_[True, np.diff(features).any(axis=0)])
        powers = np.stack([np.ones_like(labels), labels, labels * labels])
        sums = np.zeros((len(_SUMS), len(starts), n_trees))
        for run, (start, end) in enumerate(pairwise([*starts, len(batch)])):
            for offset in range(start, end, _ROWS_PER_BATCH):
                chunk = slice(offset, min(offset + _ROWS_PER_BATCH, end))
                sums[:, run] += powers[:, chunk] @ _bootstrap_counts(
                    hashes[chunk], n_trees
                ).astype(float)
        runs, trees = np.nonzero(sums[0])
        columns = [trees, *features[:, starts[runs]], *sums[:, runs, trees]]
        yield pa.record_batch(columns, ["tree", *levels, *_SUMS])


def _grow_tree(sample: pa.Table, levels: Sequence[str], max_depth: int) -> pa.Table:
    """Grow a tree by greedily minimizing squared error, and return its nodes in preorder."""
    encoded = [
        np.unique(sample[name].to_numpy(), return_inverse=True) for name in levels
    ]
    sums = np.stack([sample[name].to_numpy() for name in _SUMS])
    nodes = []

    def build_node(indices: np.ndarray, depth: int) -> int:
        node_sums = sums[:, indices]
        node = {"tree": sample["tree"][0].as_py(), "id": len(nodes), "feature": -1}
        node |= {"left": -1, "right": -1, **dict(zip(_SUMS, node_sums.sum(axis=1)))}
        node |= {"gain": 0.0, "threshold": 0.0}
        nodes.append(node)
        for feature, (values, codes) in enumerate(encoded if depth < max_depth else []):
            n_left, sum_left = (
                np.bincount(codes[indices], x).cumsum() for x in node_sums[:2]
            )
            n_right = n_left[-1] - n_left
            sum_right = sum_left[-1] - sum_left
            mean_diffs = sum_left / np.maximum(n_left, 1) - sum_right / np.maximum(
                n_right, 1
            )
            gains = n_left * n_right * (mean_diffs / node["n"]) ** 2
            if gains[best_split := gains.argmax()] > node["gain"]:
                threshold = (values[best_split] + values[best_split + 1]) / 2
                node |= {
                    "feature": feature,
                    "gain": gains[best_split],
                    "threshold": threshold,
                }
        if node["feature"] >= 0:
            values, codes = encoded[node["feature"]]
            is_left = values[codes[indices]] <= node["threshold"]
            node["left"] = build_node(indices[is_left], depth + 1)
            node["right"] = build_node(indices[~is_left], depth + 1)
        return node["id"]

    build_node(np.arange(len(sample)), 0)
    return pa.Table.from_pylist(nodes)


def _as_model(
    nodes: DataFrame, regressor: RandomForestRegressor, n_features: int
) -> RandomForestRegressionModel:
    """Write the trees in MLlib's format and load the model. Empty trees become a leaf of 0."""
    spark = nodes.sparkSession
    n_trees = regressor.getNumTrees()

    def to_metadata(class_name: str, params: dict) -> str:
        identity = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": regressor.uid,
        }
        version = {"timestamp": 0, "sparkVersion": spark.version}
        shape = {"numFeatures": n_features, "numTrees": n_trees}
        return json.dumps(
            identity | version | shape | {"paramMap": params, "defaultParamMap": {}}
        )

    params = {param.name: value for param, value in regressor.extractParamMap().items()}
    forest = spark.range(1, numPartitions=1)
    forest = forest.select(lit(to_metadata("RandomForestRegressionModel", params)))
    trees = spark.range(n_trees, numPartitions=1).selectExpr("int(id) AS treeID")
    meta = {
        "metadata": lit(to_metadata("DecisionTreeRegressionModel", {})),
        "weights": lit(1.0),
    }
    roots = trees.selectExpr("bigint(treeID) AS tree", "0L AS id")
    nodes = (
        nodes.join(roots, ["tree", "id"], "full")
        .fillna(-1, _INTEGER_FIELDS)
        .fillna(0.0)
    )
    folder = scratch_folder(spark)
    try:
        forest.write.text(join_path(folder.location, "metadata"))
        trees.withColumns(meta).write.parquet(
            join_path(folder.location, "treesMetadata")
        )
        node_data = nodes.selectExpr("int(tree) AS treeID", _MLLIB_NODE_SQL)
        node_data.write.parquet(join_path(folder.location, "data"))
        return RandomForestRegressionModel.load(folder.location)
    finally:
        folder.remove()

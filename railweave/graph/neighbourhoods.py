"""Per-vertex neighbourhood metrics: exact triangle counts and approximate neighbourhood sizes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    when,
)

from railweave.graph.structure import (
    Graph,
    adjacency_of,
    gather,
    create_iteration_session,
)
from railweave.operators.skew import salted_join
from railweave.session import rebind_to_session, derive_session
from railweave.sources.workspace import store

# If one sketch per edge fits within this total size, all rounds run as one uncached job.
MAX_SHUFFLED_BYTES = 512 * 2**20
_BLOCKS_PER_TASK = 8
# Each round references the previous one three times, so truncate the lineage every few rounds.
_ROUNDS_PER_PLAN = 4
# Allows tables partitioned by block to be joined on block and id without a shuffle.
_JOIN_IN_PLACE = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
_PLACE = ["block", "id"]


def triangle_counts(graph: Graph) -> DataFrame:
    """Return ``n_triangles`` for each ``id`` in a triangle. Vertices must have ``n_links``.

    Each edge is oriented towards its higher-degree endpoint. This bounds every out-degree by the
    square root of twice the edge count, so a hub's neighbours are never paired with each other.
    """
    forward = (
        "struct(src_n_links, src) < struct(dst_n_links AS src_n_links, dst AS src)"
    )
    edges = graph.edges_with(graph.vertices.select("id", "n_links"))
    dag = store(
        edges.selectExpr(
            f"if({forward}, src, dst) low", f"if({forward}, dst, src) high"
        )
    )
    two_hop_paths = salted_join(
        dag.toDF("low", "middle"), dag.toDF("middle", "high"), "middle"
    )
    triangles = two_hop_paths.join(dag, ["low", "high"])
    triangle_vertices = triangles.selectExpr("explode(array(low, middle, high)) AS id")
    return triangle_vertices.groupBy("id").agg(count("*").alias("n_triangles"))


def estimate_neighbourhood_sizes(
    graph: Graph, radius: int, log2_registers: int = 10
) -> DataFrame:
    """Estimate the number of vertices within ``radius`` hops of each ``id``, including itself.

    Neighbours exchange HyperLogLog sketches (HyperANF; Boldi, Rosa and Vigna, 2011), which stay
    small however many vertices a hub reaches. With 2**10 registers the error is about 3%.
    """
    if radius < 1:
        raise ValueError("radius must be at least 1")
    if (graph.n_vertices + 2 * graph.n_edges) * 2**log2_registers > MAX_SHUFFLED_BYTES:
        return _estimate_sizes_by_block(graph, radius, log2_registers)
    with adjacency_of(graph.both_ways(), state_bytes=2**log2_registers) as adjacency:
        one_hop = adjacency.follow(graph.vertices.select("id"))
        sketches = gather(one_hop, f"hll_sketch_agg(id, {log2_registers}) AS ball")
        for _ in range(radius - 1):
            sketches = gather(adjacency.follow(sketches), "hll_union_agg(ball) AS ball")
        return store(sketches.selectExpr("id", "hll_sketch_estimate(ball) AS reach"))


def _estimate_sizes_by_block(
    graph: Graph, radius: int, log2_registers: int
) -> DataFrame:
    """Estimate sizes with sketches partitioned by id range, shuffling only cross-block sketches.

    A hub's edges are co-located with their destination vertices, and its sketch is broadcast.
    """
    undirected = graph.both_ways()
    n_tasks = undirected.n_tasks(state_bytes=2**log2_registers)
    is_hub = col("id").isin(undirected.hub_ids(n_tasks))
    block_size = graph.n_vertices // (n_tasks * _BLOCKS_PER_TASK) + 1
    id_block = expr(f"id DIV {block_size}")
    dst_block = expr(f"dst DIV {block_size}")
    union_agg = hll_union_agg("ball").alias("ball")

    def propagate(sketches: DataFrame, hub_sketches: DataFrame) -> DataFrame:
        """Compute each block's partial next-hop sketch for each local or remote ``id``."""
        messages = edges.join(sketches.hint("shuffle_hash"), _PLACE, "left")
        messages = messages.join(
            broadcast(hub_sketches.toDF("id", "hub_ball")), "id", "left"
        )
        messages = messages.selectExpr(
            "block", "dst AS id", "coalesce(hub_ball, ball) AS ball"
        )
        return messages.groupBy(*_PLACE).agg(union_agg)

    def merge_partials(partials: DataFrame) -> DataFrame:
        """Merge the partial sketches of each ``id`` in the block that owns it."""
        remote = (
            partials.filter(id_block != col("block"))
            .withColumn("block", id_block)
            .repartition("block")
        )
        received = (
            remote.groupBy(*_PLACE).agg(union_agg).withColumnRenamed("ball", "more")
        )
        joined = partials.filter(id_block == col("block")).join(
            received.hint("shuffle_hash"), _PLACE, "left"
        )
        return joined.selectExpr(
            *_PLACE, "coalesce(hll_union(ball, more), ball) AS ball"
        )

    session = derive_session(
        create_iteration_session(graph.edges.sparkSession, n_tasks), _JOIN_IN_PLACE
    )
    pairs = undirected.edges.selectExpr("src AS id", "dst").union(
        graph.vertices.select("id", "id")
    )
    pairs = rebind_to_session(session, pairs)
    edges = pairs.withColumn(
        "block", when(is_hub, dst_block).otherwise(id_block)
    ).repartition("block")
    one_hop = (
        pairs.withColumn("block", dst_block)
        .repartition("block")
        .groupBy("block", "dst")
    )
    partials = sketches = one_hop.agg(hll_sketch_agg("id", log2_registers)).toDF(
        *_PLACE, "ball"
    )
    edges.persist()
    try:
        for iteration in range(radius - 1):
            if iteration and iteration % _ROUNDS_PER_PLAN == 0:
                checkpoint = store(sketches)
                partials.unpersist()
                partials = sketches = rebind_to_session(
                    session, checkpoint
                ).repartition("block")
            previous_partials = partials
            partials = propagate(
                sketches, partials.filter(is_hub).groupBy("id").agg(union_agg)
            ).persist()
            partials.count()
            previous_partials.unpersist()
            sketches = merge_partials(partials)
        return store(sketches.selectExpr("id", "hll_sketch_estimate(ball) AS reach"))
    finally:
        partials.unpersist()
        edges.unpersist()

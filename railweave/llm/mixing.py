"""Mix data sources to target weights using only DataFrame functions.

Each source contributes as many full epochs as fit its target. The remainder is a weighted sample
without replacement (Efraimidis and Spirakis, 2006): each document gets an exponential random key
divided by its quality, and documents are selected in key order until their sizes fill the budget.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
)

from railweave.llm.texts import WORD_PATTERN
from railweave.operators.ordering import OrderedGroups, number_rows
from railweave.sources.workspace import store

DEFAULT_WEIGHT_CYCLE = (5, 2, 1)
TARGET_SIZE_RATIO = 1.5
MAX_EPOCHS = 2.0
_MIN_QUALITY = 1e-6
_RANGES_PER_LOG_UNIT = 1024
# Null-safe join key that sorts in code point order with the null source last.
_SOURCE_KEY = "coalesce(concat('0', source), '1') AS source_key"
# Uppercase letters and ASCII symbols, which are rare in prose.
_NOISE_PATTERN = r"[A-Z!#$%&*+<=>@^_`{|}~]+"


def measure_documents(docs: DataFrame, quality: Column | None = None) -> DataFrame:
    """Materialise each row's ``doc_id``, ``source``, ``size`` in words and ``quality``.

    ``quality`` can be any expression over ``docs``. The default starts at 1 and decreases with the
    number of uppercase or symbol runs per word. Null, empty and blank texts have size 0, and long
    texts are not truncated. Other columns are ignored, and empty input returns an empty result.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    quality_signal = (
        regexp_count(text, lit(_NOISE_PATTERN)) if quality is None else quality
    )
    doc_stats = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        regexp_count(text, lit(WORD_PATTERN)).cast("long").alias("size"),
        quality_signal.alias("mark"),
    )
    quality_expr = (
        "pow((size + 1) / (size + 1 + mark), 4)" if quality is None else "double(mark)"
    )
    return store(
        doc_stats.selectExpr("doc_id", "source", "size", f"{quality_expr} AS quality")
    )


def cyclic_weights(
    doc_stats: DataFrame, cycle: Sequence[float] = DEFAULT_WEIGHT_CYCLE
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = doc_stats.selectExpr("source", _SOURCE_KEY).distinct()
    numbered, _ = number_rows(sources, ["source_key"], "number")
    weight_idx = (col("number") % len(cycle)).cast("int")
    return numbered.select(
        "source", lit(list(map(float, cycle)))[weight_idx].alias("weight")
    )


def plan_mix(
    doc_stats: DataFrame,
    weights: DataFrame,
    total_share: float = TARGET_SIZE_RATIO,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 42,
) -> DataFrame:
    """Compute how many words to sample from each row of :func:`measure_documents`.

    The total budget is ``total_share`` times the corpus word count, allocated by ``weights``
    (``source``, ``weight``). Each target is capped at ``max_epochs`` times its source's size, and
    the excess is redistributed. Null is treated as a regular source. A source with no positive
    weight or no words has a target of 0.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``. For each
    source, ``taken`` sums to the rounded target because the last sampled document may be partial.
    Duplicate rows count separately. A null or non-positive quality is treated as 1e-6, and ties are
    broken by ``doc_id``. Random draws depend only on ``seed`` and ``doc_id``, so runs are
    reproducible.
    """
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64({seed}, doc_id), 12) + 0.5D) / {2**52}D"
    )
    keyed = doc_stats.selectExpr(
        "doc_id",
        "source",
        "size",
        _SOURCE_KEY,
        f"-ln({uniform_expr}) / greatest(nanvl(quality, 0D), {_MIN_QUALITY}D) AS key",
    )
    # Bucket keys into log-spaced ranges so that a large source is sorted and summed in parallel.
    keyed = keyed.withColumn(
        "key_range", expr(f"floor(ln(key) * {_RANGES_PER_LOG_UNIT})")
    )
    range_cols = ["source_key", "key_range"]
    key_ranges = keyed.groupBy(*range_cols).agg(F.sum("size").alias("range_size"))
    key_ranges = key_ranges.join(
        _compute_source_targets(doc_stats, weights, total_share, max_epochs),
        "source_key",
    )
    key_ranges = key_ranges.withColumn(
        "range_start",
        _exclusive_running_sum("range_size", ["source_key"], ["key_range"]),
    )
    with_offsets = keyed.join(key_ranges, range_cols).withColumn(
        "start",
        col("range_start")
        + _exclusive_running_sum("size", range_cols, ["key", "doc_id", "size"]),
    )
    budget_expr = "bigint(round(target))"
    epoch_size_expr = "greatest(source_size, 1)"
    sampled_expr = (
        f"least(greatest({budget_expr} % {epoch_size_expr} - start, 0), size)"
    )
    taken_expr = (
        f"({budget_expr} DIV {epoch_size_expr}) * size + {sampled_expr} AS taken"
    )
    return with_offsets.selectExpr(
        "doc_id", "size", "source_size", "target", taken_expr, "source"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document in ``docs`` as many times as ``plan`` samples it.

    Texts are never truncated: a partially sampled document is included if at least half of it was
    sampled. Documents with no words are dropped.
    """
    repeat_count = (
        F.sum(F.round(try_divide("taken", "size"))).cast("int").alias("times")
    )
    doc_counts = plan.groupBy("doc_id").agg(repeat_count).filter("times > 0")
    doc_structs = docs.select("doc_id", struct("*").alias("document"))
    sampled = doc_structs.join(doc_counts, "doc_id").dropDuplicates(["doc_id"])
    return sampled.select("document", expr("explode(sequence(1, times))")).select(
        "document.*"
    )


def _compute_source_targets(
    doc_stats: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute ``source_size`` and ``target`` for each ``source_key`` by water-filling.

    All uncapped sources get the same number of words per unit of weight, and sources reach their
    caps in order of cap / weight. Each source gives an estimate of that rate by assuming that only
    the sources before it are capped. A wrong assumption underestimates the rate, so the true rate
    is the maximum estimate.
    """
    sizes = doc_stats.groupBy(expr(_SOURCE_KEY)).agg(F.sum("size").alias("source_size"))
    sizes = sizes.withColumn("cap", max_epochs * col("source_size"))
    positive_weights = weights.filter("weight > 0").groupBy(expr(_SOURCE_KEY))
    weighted = sizes.join(
        positive_weights.agg(F.max("weight").alias("weight")), "source_key", "left"
    )
    sources = store(weighted.fillna({"weight": 0}))
    totals = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    n_words, total_weight = (float(total or 0) for total in totals)

    active_sources = sources.filter("weight > 0").selectExpr(
        "*", "0 AS mix", "cap / weight AS full_at"
    )
    ordered = OrderedGroups.of(
        active_sources, ["mix"], ["full_at"], ties=["source_key"]
    )
    running_sums = (
        ordered.with_running_sum("cap", "caps")
        .with_running_sum("weight", "weights")
        .rows
    )
    remaining_words = total_share * n_words - expr("caps - cap")
    remaining_weight = total_weight - expr("weights - weight")
    rate = (
        running_sums.agg(F.max(try_divide(remaining_words, remaining_weight))).first()[
            0
        ]
        or 0.0
    )
    target = least("cap", rate * col("weight")).cast("double").alias("target")
    return sources.select("source_key", "source_size", target)


def _exclusive_running_sum(
    column: str, partition_by: list[str], order_by: list[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(window), lit(0))

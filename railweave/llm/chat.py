"""Build chat training examples from each participant's perspective using only the DataFrame API."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from railweave.operators.ordering import OrderedGroups
from railweave.operators.skew import Salting
from railweave.sources.workspace import store

TURNS_PER_PART = 64
SYSTEM = "system"
UNKNOWN = "unknown"
_LAST_TURN = 2**63 - 1


@dataclass(frozen=True)
class Template:
    """Chat template delimiters for a turn. Defaults to the ChatML format."""

    opening: str = "<|im_start|>"
    before_name: str = " name="
    after_header: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"


def render_perspectives(
    conversations: DataFrame,
    speaker_col: str = "role",
    template: Template = Template(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation once per participant as assistant, with the others as named users.

    ``conversations`` has ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``.
    The result has ``conv_id``, ``perspective``, ``part``, ``n_turns``, ``text`` and ``loss_spans``:
    the zero-based ``start`` and ``end`` code point offsets of each assistant turn's text and
    closing marker. Each perspective is split into parts of up to ``turns_per_part`` turns,
    numbered from 0, which together cover the conversation.

    ``system`` is not a participant, so system-only conversations produce no rows. A null speaker
    becomes ``unknown`` and null text is treated as empty; text is never truncated. Null turn
    numbers sort last, ties are broken by speaker and text hash, and duplicate rows are kept as
    repeated turns. Other columns are ignored, and empty input produces empty output.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    turns = conversations.filter("conv_id IS NOT NULL").select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_LAST_TURN)).alias("turn"),
        coalesce(col(speaker_col).cast("string"), lit(UNKNOWN)).alias("speaker"),
        xxhash64(text).alias("tie"),
        text.alias("text"),
    )
    long_convs = store(
        turns.groupBy("conv_id").count().filter(col("count") > turns_per_part)
    )
    salting = Salting.measure(turns, ["conv_id"])
    parts = _group_short_conversations(
        salting.join(turns, long_convs, "anti")
    ).unionByName(
        _split_long_conversations(
            salting.join(turns, long_convs, "semi"), long_convs, turns_per_part
        )
    )
    return _render(parts.filter(col("perspective") != SYSTEM), template)


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list(struct("turn", "speaker", "tie", "text"))).alias(
        "turns"
    )


def _group_short_conversations(turns: DataFrame) -> DataFrame:
    """Group single-part conversations in one shuffle, taking speakers from the collected turns."""
    perspective = "explode(array_distinct(turns.speaker)) AS perspective"
    return (
        turns.groupBy("conv_id")
        .agg(_collect_sorted_turns())
        .selectExpr("*", "0L AS part", perspective)
    )


def _split_long_conversations(
    turns: DataFrame, turn_counts: DataFrame, turns_per_part: int
) -> DataFrame:
    """Number turns and split them into parts without loading a whole conversation in one task."""
    unique_turns = store(
        turns.groupBy(*turns.columns).agg(count("*").alias("n_copies"))
    )
    ordered = OrderedGroups.of(unique_turns, ["conv_id"], ["turn", "speaker", "tie"])
    numbered = ordered.with_running_sum("n_copies", "n_turns").rows
    numbered = numbered.selectExpr(
        "*", "explode(sequence(n_turns - n_copies, n_turns - 1)) AS place"
    )
    parts = numbered.groupBy("conv_id", expr(f"place DIV {turns_per_part} AS part"))
    speakers = unique_turns.selectExpr("conv_id", "speaker AS perspective").distinct()
    part_expr = f"explode(sequence(0, (count - 1) DIV {turns_per_part})) AS part"
    perspectives = speakers.join(turn_counts, "conv_id").selectExpr(
        "conv_id", "perspective", part_expr
    )
    return parts.agg(_collect_sorted_turns()).join(perspectives, ["conv_id", "part"])


def _render(parts: DataFrame, template: Template) -> DataFrame:
    def apply_template(turn: Column) -> Column:
        is_assistant = turn.speaker == col("perspective")
        name = regexp_replace(turn.speaker, r"(?U)\s", "_")
        role = (
            when(is_assistant, "assistant")
            .when(turn.speaker == SYSTEM, SYSTEM)
            .otherwise(concat(lit(f"user{template.before_name}"), name))
        )
        return struct(
            is_assistant.alias("is_own"),
            concat(lit(template.opening), role, lit(template.after_header)).alias(
                "header"
            ),
            concat(turn.text, lit(template.closing)).alias("body"),
        )

    def render_turn(turn: Column) -> Column:
        return concat(turn.header, turn.body, lit(template.separator))

    def add_loss_span(acc: Column, turn: Column) -> Column:
        start = acc.length + length(turn.header)
        end = start + length(turn.body)
        updated_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        return struct(
            (end + len(template.separator)).alias("length"),
            when(turn.is_own, updated_spans).otherwise(acc.spans).alias("spans"),
        )

    initial_acc = struct(lit(0), array()).cast(
        "struct<length: long, spans: array<struct<start: long, end: long>>>"
    )
    return parts.withColumn("turns", transform("turns", apply_template)).select(
        "conv_id",
        "perspective",
        "part",
        size("turns").alias("n_turns"),
        array_join(transform("turns", render_turn), "").alias("text"),
        aggregate("turns", initial_acc, add_loss_span, lambda acc: acc.spans).alias(
            "loss_spans"
        ),
    )

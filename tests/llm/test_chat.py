"""Tests for rendering synthetic conversations from each participant's perspective."""

import re

import pyarrow as pa

from railweave.llm.chat import Template, render_perspectives
from tests.llm.corpora import table

COMPACT_TEMPLATE = Template("<", " ", ":", ">", "")


def conversations(spark, rows):
    columns = dict(
        conv_id=pa.int64(), turn=pa.int64(), role=pa.string(), text=pa.string()
    )
    conflicting_columns = [
        f"0 AS {name}" for name in ("speaker", "perspective", "part", "turns", "count")
    ]
    return table(spark, rows, **columns).selectExpr("*", *conflicting_columns)


def collect_training_views(rendered):
    """Return the full text and loss span texts for each conversation and perspective."""
    views = {}
    for row in sorted(rendered.collect(), key=lambda row: row.part):
        text, loss_texts = views.get((row.conv_id, row.perspective), ("", []))
        part_loss_texts = [row.text[span.start : span.end] for span in row.loss_spans]
        views[row.conv_id, row.perspective] = (
            text + row.text,
            loss_texts + part_loss_texts,
        )
    return views


def test_renders_each_participant_as_assistant_once(spark, capsys):
    messages = [("system", "Be kind"), ("ann", "Hi \U0001f689"), ("bo b", "Yes")]
    messages += [("cy", "?"), ("ann", "No")]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)]
    rendered = render_perspectives(
        conversations(spark, rows[::-1]), template=COMPACT_TEMPLATE
    )
    assert collect_training_views(rendered) == {
        (1, "ann"): (
            "<system:Be kind><assistant:Hi \U0001f689><user bo_b:Yes><user cy:?><assistant:No>",
            ["Hi \U0001f689>", "No>"],
        ),
        (1, "bo b"): (
            "<system:Be kind><user ann:Hi \U0001f689><assistant:Yes><user cy:?><user ann:No>",
            ["Yes>"],
        ),
        (1, "cy"): (
            "<system:Be kind><user ann:Hi \U0001f689><user bo_b:Yes><assistant:?><user ann:No>",
            ["?>"],
        ),
    }
    rendered.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_handles_edge_case_rows(spark):
    long_text = "x" * 1_000_000
    rows = [
        (1, None, "a", "last"),
        (1, 5, None, None),
        (1, 5, "a", ""),
        (1, 5, "a", ""),
    ]
    rows += [(2, 0, "system", "alone"), (None, 0, "a", "lost"), (3, -1, "a", long_text)]
    assert collect_training_views(
        render_perspectives(conversations(spark, rows), template=COMPACT_TEMPLATE)
    ) == {
        (1, "a"): (
            "<assistant:><assistant:><user unknown:><assistant:last>",
            [">", ">", "last>"],
        ),
        (1, "unknown"): ("<user a:><user a:><assistant:><user a:last>", [">"]),
        (3, "a"): (f"<assistant:{long_text}>", [f"{long_text}>"]),
    }


def test_chunked_conversation_matches_unchunked_output(spark, small_thresholds):
    rows = [(1, n // 4, "abc"[n % 3], f"turn {n}") for n in range(150)]
    rows += [*[rows[7]] * 20, (1, 99, "late", "bye"), (2, 0, "a", "hi")]
    turns = conversations(spark, rows)
    chunked = render_perspectives(turns, turns_per_part=8)
    assert collect_training_views(chunked) == collect_training_views(
        render_perspectives(turns, turns_per_part=1_000)
    )
    late_speaker_parts = chunked.where("perspective = 'late'").select("part", "n_turns")
    assert dict(late_speaker_parts.collect()) == {**dict.fromkeys(range(21), 8), 21: 3}

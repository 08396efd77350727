"""Tests for source mixing against hand-computed targets and the expected sampling distribution."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from railweave.llm.mixing import apply_mix, cyclic_weights, measure_documents, plan_mix
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.brute_force import split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, junk, generate_prose, table


def make_weights_df(spark, **weights):
    return table(spark, list(weights.items()), source=pa.string(), weight=pa.float64())


def test_redistributes_excess_budget_from_capped_sources(spark, capsys):
    # In code point order the weights are Z 5, a 2, é 1 and null 5, for 3000 words. Capping Z at
    # 200 raises a from 462 to 700, above its cap of 600; é and null split the remaining 2200.
    sources = ["Z"] * 10 + ["a"] * 30 + ["é"] * 60 + [None] * 100
    docs = documents(
        spark, [(n, generate_prose(n, 10), source) for n, source in enumerate(sources)]
    )
    doc_stats = measure_documents(docs)
    plan = plan_mix(doc_stats, cyclic_weights(doc_stats))
    rows = plan.collect()
    targets = {"Z": 200, "a": 600, "é": 2200 / 6, None: 2200 * 5 / 6}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert Counter((row.source, row.taken) for row in rows) == {
        **{("Z", 20): 10, ("a", 20): 30},
        **{("é", 10): 36, ("é", 7): 1, ("é", 0): 23},
        **{(None, 20): 83, (None, 13): 1, (None, 10): 16},
    }
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == +Counter(
        {row.doc_id: round(row.taken / 10) for row in rows}
    )
    repartitioned_stats = measure_documents(docs.repartition(7))
    assert_same_rows(
        plan_mix(repartitioned_stats, cyclic_weights(repartitioned_stats)),
        to_tuples(plan),
    )
    plan.explain()
    assert not re.search("Python|Arrow|Pandas|SinglePartition", capsys.readouterr().out)


def test_sampling_is_weighted_by_quality(spark):
    docs = documents(spark, [(n, "word", "web") for n in range(6_000)])
    doc_stats = measure_documents(docs, expr("array(1D, 3D, NULL)[int(doc_id % 3)]"))
    plan = plan_mix(doc_stats, make_weights_df(spark, web=1), total_share=0.2)
    sample_rates = dict(plan.groupBy(col("doc_id") % 3).avg("taken").collect())
    # For a fixed sampling key cutoff, P(exclude | weight 3) = P(exclude | weight 1) ** 3.
    assert 1 - sample_rates[1] == pytest.approx((1 - sample_rates[0]) ** 3, abs=0.05)
    assert (sample_rates[0] + sample_rates[1], sample_rates[2]) == (
        pytest.approx(0.6),
        0,
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (n, text, "odd")
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, generate_prose(1, 100_000), junk(1)]
        )
    ]
    rows += [rows[5], (20, "", "wordless"), (21, "some words", "unweighted")]
    doc_stats = measure_documents(documents(spark, rows))
    plan = plan_mix(
        doc_stats,
        make_weights_df(spark, odd=1, wordless=9),
        total_share=9,
        max_epochs=3,
    )
    sizes = [(doc_id, len(split_words(text)), source) for doc_id, text, source in rows]
    expected = [
        (doc_id, size, 3 * size * (source == "odd")) for doc_id, size, source in sizes
    ]
    assert_same_rows(plan.select("doc_id", "size", "taken"), expected)
    quality = dict(doc_stats.select("doc_id", "quality").collect())
    assert quality[9] < quality[8] / 5

"""End-to-end tests for the LLM jobs and the corpus pipeline."""

from collections import Counter
from hashlib import sha256
from zlib import crc32

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from railweave.catalog import jobs_in
from railweave.llm import jobs
from railweave.sources.tables import read_table
from railweave.sources.workspace import store
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    to_tuples,
    get_reference_sql,
)
from tests.llm.brute_force import remove_repeated_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    junk,
    generate_prose,
    table,
)

JOBS = {**jobs_in(jobs), "pipeline": corpus_pipeline.run}


@pytest.fixture(scope="module")
def empty_tables(spark, sample_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "conversations"):
        read_table(spark, sample_tables, name).limit(0).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(spark, empty_tables, name):
    assert JOBS[name](spark, empty_tables).collect() == []


@pytest.mark.parametrize("job", [jobs.exact_copies, jobs.near_copies])
def test_jobs_match_reference_sql(spark, sample_tables, job):
    assert_matches_sql(job(spark, sample_tables), get_reference_sql(job), sample_tables)


def test_repeated_substrings_match_brute_force(spark, sample_tables):
    docs = to_tuples(
        read_table(spark, sample_tables, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(removed_spans),
            sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, removed_spans, retained in remove_repeated_substrings(
            docs, 400
        )
    ]
    assert_same_rows(jobs.repeated_substrings(spark, sample_tables), expected)


def test_predicts_held_out_labels_without_leakage(spark, larger_tables, tmp_path):
    scored = jobs.quality_scores(spark, larger_tables)
    labels = read_table(spark, larger_tables, "labels")
    rows = scored.join(labels, "doc_id").collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.predicted == row.quality for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)

    flipped = when(jobs.is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, larger_tables, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(jobs.quality_scores(spark, str(tmp_path)), to_tuples(scored))


def test_each_pipeline_stage_outputs_expected_documents(spark, tmp_path):
    clean = [(n, generate_prose(n, 100 + n), "ab"[n % 2]) for n in range(60)]
    duplicates = [
        clean[1],
        (100, clean[2][1], None),
        (101, replace_random_words(clean[3][1], 1, 1), "a"),
    ]
    docs = documents(
        spark, [*clean, *duplicates, *[(n, junk(n), "a") for n in range(200, 230)]]
    )
    labels = [(n, int(n < 100)) for n in [*range(60), *range(200, 224)]]
    labels = table(spark, labels, doc_id=pa.int64(), quality=pa.int32())
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = store(stage(spark, docs, str(tmp_path)))
        results.append(
            Counter(row.doc_id for row in docs.collect() if row.start in (0, "clash"))
        )
    filtered, exact_deduped, near_deduped, mixed, packed = results
    assert filtered == Counter([*range(60), 1, 100, 101])
    assert exact_deduped == Counter([*range(60), 101])
    assert near_deduped == Counter(range(60))
    assert {mixed[n] for n in range(0, 60, 2)} == {2} and mixed.total() == 90
    assert packed == mixed


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.filter_quality, [0, 1, 2, 3, 3, 4, 5, 6, 7]),
        (corpus_pipeline.dedup_exact, [0, 2, 3, 4, 5, 6, 7]),
        (corpus_pipeline.dedup_near, [0, 1, 2, 3, 5, 6, 7]),
        (corpus_pipeline.mix_sources, {3, 4, 5, 6, 7}),
        (corpus_pipeline.pack_sequences, [0, 1, 2, 3, 3, 4, 5, 6, 7]),
    ],
)
def test_stages_handle_edge_case_rows(spark, empty_tables, stage, expected):
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3])])
    output_ids = sorted(
        row.doc_id for row in stage(spark, docs, empty_tables).collect()
    )
    assert type(expected)(output_ids) == expected

"""Tests for passage deduplication against a brute-force comparison of all paragraphs."""

import random
import re
from itertools import groupby

import pytest

from railweave.llm import paragraph_dedup
from railweave.llm.metric_join import RegionLimits
from railweave.llm.paragraph_dedup import Banding, remove_repeated_passages
from railweave.llm.quotations import quoted_spans
from railweave.llm.texts import remove_spans, select_texts
from tests.comparison import assert_same_rows
from tests.llm.brute_force import (
    find_components,
    remove_masked_bytes,
    make_shingles,
    split_words,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_texts,
    documents,
    replace_random_words,
    generate_prose,
)


def remove_duplicate_passages(rows):
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    lines = {
        key: list(re.finditer(rb"\S[^\n]*\s*", data)) for key, data in texts.items()
    }
    sets = {
        (k, line.start()): make_shingles(line[0].decode(), 5)
        for k in lines
        for line in lines[k]
    }
    components = find_components(sets, 0.8)
    for doc_id, _ in rows:
        is_removed = [False] * len(texts[doc_id])
        positions = {line: (doc_id, line.start()) for line in lines[doc_id]}
        is_duplicate = {
            line: components[position] < position
            for line, position in positions.items()
        }
        for is_duplicate_run, run in groupby(lines[doc_id], is_duplicate.get):
            run = list(run)
            start, end = run[0].start(), run[-1].end()
            if (
                is_duplicate_run
                and len(split_words(texts[doc_id][start:end].decode())) >= 50
            ):
                is_removed[start:end] = [True] * (end - start)
        yield remove_masked_bytes(doc_id, texts[doc_id], is_removed)


def remove_repeated_ngrams(rows, n_words):
    first_doc_by_ngram = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        words = list(re.finditer(rb"\S+", data))
        is_removed = [False] * len(data)
        for first, last in zip(words, words[n_words - 1 :]):
            start, end = first.start(), last.end()
            if (
                first_doc_by_ngram.setdefault(
                    tuple(data[start:end].lower().split()), doc_id
                )
                < doc_id
            ):
                is_removed[start:end] = [True] * (end - start)
        yield remove_masked_bytes(doc_id, data, is_removed)


def test_tuned_banding_meets_target_recall_at_threshold():
    banding = Banding.tuned(0.8)
    assert (
        banding.recall(0.8)
        >= 0.995
        > Banding(banding.n_bands - 1, banding.n_rows).recall(0.8)
    )
    # Paired texts share 40 of their 45 shingles, giving a Jaccard similarity of exactly 0.8.
    texts = [
        " ".join(f"{n}w{i + shift}" for i in range(49))
        for n in range(2_000)
        for shift in (0, 5)
    ]
    bands = paragraph_dedup._compute_paragraph_signatures(5, banding, as_texts(texts))[
        -1
    ].to_pylist()
    n_matches = sum(
        bool({*left} & {*right}) for left, right in zip(bands[::2], bands[1::2])
    )
    assert n_matches >= 0.99 * 2_000
    with pytest.raises(ValueError, match="recall"):
        Banding.tuned(0.01)


def test_removes_later_duplicate_passages_and_keeps_short_phrases(spark):
    passage = generate_prose(1, 75, line_words=30)
    short_phrase = generate_prose(2, 12)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{short_phrase}\n{generate_prose(3)}\n{passage}",
        f"{short_phrase}\n{generate_prose(4)}\n\n  {passage.replace('k', 'K')}\r\n\n{generate_prose(5)}",
        f"{replace_random_words(generate_prose(3), 1, 1)}\n{replace_random_words(generate_prose(4), 12, 1)}",
        f"{generate_prose(6)}\n{generate_prose(7, 40_000)}\n{generate_prose(6)}",
    ]
    rows = [*enumerate(texts), (9, texts[9])]
    expected = list(remove_duplicate_passages(rows))
    assert [len(removed_spans) for _, _, removed_spans, _ in expected[8:]] == [
        0,
        1,
        1,
        1,
        1,
    ]
    actual = remove_repeated_passages(documents(spark, rows), inside_paragraphs=False)
    assert_same_rows(actual, expected)


def test_finds_all_duplicates_in_oversized_lsh_buckets(spark):
    rows = [
        (
            n,
            f"{generate_prose(100 + n, 20)}\n{replace_random_words(generate_prose(1), n % 5, n)}",
        )
        for n in range(90)
    ]
    options = dict(
        banding=Banding(12, 1), limits=RegionLimits(48), inside_paragraphs=False
    )
    actual = remove_repeated_passages(documents(spark, rows), **options)
    assert_same_rows(actual, remove_duplicate_passages(rows))


def test_removes_inline_passages_only_if_minimum_length_is_met(spark):
    quoted = generate_prose(1, 50)
    short_passage = generate_prose(2, 49)
    rows = [
        (
            n,
            f"{generate_prose(n)} {n} {quoted} {n}> {short_passage} {n}! {generate_prose(7 * n)}",
        )
        for n in range(10, 30)
    ]
    actual = remove_repeated_passages(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), *rows])
    ).collect()
    assert sorted(row.doc_id for row in actual if row.removed) == list(range(11, 30))
    for row in filter(lambda row: row.removed, actual):
        [(start, end)] = row.removed
        removed_text = dict(rows)[row.doc_id].encode()[start:end].decode()
        assert removed_text == quoted and short_passage.encode() in row.kept


@pytest.mark.parametrize("n_words", [1, 7, 50])
def test_quoted_spans_match_brute_force_ngrams(spark, n_words):
    rng = random.Random(n_words)
    source_words = generate_prose(1, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 300,
        "LA\n" * 50,
        generate_prose(2, 20_000),
        generate_prose(2, 20_000),
    ]
    for n in range(60):
        start = rng.randrange(300)
        quoted = rng.choice(" \n").join(
            source_words[start : start + rng.randint(40, 70)]
        )
        texts.append(
            f"{generate_prose(10 + n, n)} {quoted} {generate_prose(100 + n, n % 7)}"
        )
    rng.shuffle(texts)
    rows = [*enumerate(texts, -3), (0, texts[3])]
    docs = select_texts(documents(spark, rows))
    actual = remove_spans(docs, quoted_spans(docs, n_words))
    assert_same_rows(actual, remove_repeated_ngrams(rows, n_words))

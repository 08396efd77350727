"""Test token counts against brute-force segmentation."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from railweave.llm.jobs import PIECE_FILE, tokenizer_file
from railweave.llm.token_counts import (
    WORD_START,
    ScoredTrie,
    UnigramModel,
    count_tokens,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose

MODEL = UnigramModel(
    {WORD_START: -2, f"{WORD_START}ka": -3, "k": -4, "a": -4, "lo": -3, "aaa": -5}
)


def enumerate_segmentations(word, model):
    """Yield the token count and log-probability of every segmentation of a word."""
    if not word:
        yield 0, 0.0
    for end in range(1, len(word) + 1):
        if word[:end] in model.pieces:
            head = 1, model.pieces[word[:end]]
        elif end == 1:
            head = len(word[0].encode()), len(word[0].encode()) * model.byte_score
        else:
            continue
        yield from (
            (head[0] + n, head[1] + score)
            for n, score in enumerate_segmentations(word[end:], model)
        )


def find_best_segmentation(word, model):
    return max(
        enumerate_segmentations(WORD_START + word, model),
        key=lambda split: (split[1], -split[0]),
    )


@given(
    st.dictionaries(
        st.text(f"ab{WORD_START}", min_size=1, max_size=4), st.integers(-6, -1)
    ),
    st.lists(st.text("abé", min_size=1, max_size=7)),
    st.sampled_from([3, 1_000]),
)
def test_trie_finds_best_segmentation(pieces, words, max_nodes):
    model = UnigramModel(pieces)
    trie = ScoredTrie(model, max_nodes)
    assert [trie.insert(word) for word in words] == [
        find_best_segmentation(word, model) for word in words
    ]


def test_shared_prefix_is_scored_once():
    trie = ScoredTrie(MODEL)
    for word in ["kalo", "kala", "ka", "kalo"]:
        trie.insert(word)
    assert len(trie) == len(f"{WORD_START}kalo") + 1


def test_count_tokens_sums_counts_and_scores_per_document(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1), generate_prose(2, 8_000)]),
        (3, EDGE_CASE_TEXTS[3]),
    ]
    expected = [(99, 1, 100_001, -500_002.0)]
    for doc_id, text in rows:
        word_stats = [
            find_best_segmentation(word.decode(), MODEL)
            for word in (text or "").encode().split()
        ]
        expected.append(
            (
                doc_id,
                len(word_stats),
                sum(n for n, _ in word_stats),
                sum(s for _, s in word_stats),
            )
        )
    docs_df = documents(spark, [*rows, (99, "a" * 300_000)])
    assert_same_rows(count_tokens(docs_df, MODEL, max_nodes=500), expected)


def test_token_counts_approximate_sentencepiece_on_public_vocabulary():
    path = tokenizer_file(PIECE_FILE)
    trie = ScoredTrie(UnigramModel.from_sentencepiece(path))
    text = generate_prose(1, 3_000)
    n_tokens = sum(trie.insert(word)[0] for word in text.split())
    assert n_tokens == pytest.approx(
        len(SentencePieceProcessor(path).encode(text)), rel=0.1
    )

"""Tests for lossless sequence packing and cost balancing across sequences."""

from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from railweave.llm import byte_bpe
from railweave.llm.jobs import BPE_FILE, tokenizer_file
from railweave.llm.packing import PackingConfig, assign_pieces, pack_documents
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, as_texts, documents, junk, generate_prose

EDGE_CASE_CHARS = [
    *"aZ9 \n\t\r.,!'-\0\x1c\x85\xa0\xe9\u1680\u180e\u2003\u205f\u3000\U0001f689"
]
EDGE_CASE_CHARS += ["'s", "  "]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(BPE_FILE))


@pytest.fixture(scope="module")
def encoder():
    return byte_bpe.Encoder(Path(tokenizer_file(BPE_FILE)).read_text("utf-8"))


def encode_each(encoder, texts):
    ids, offsets = encoder.encode(as_texts(texts))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=30).map("".join), min_size=1
    )
)
@settings(max_examples=300)
def test_fragment_encoding_matches_reference_tokenizer(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_each(encoder, texts) == expected


def test_cache_eviction_preserves_ids_and_special_tokens_encode_as_text(
    encoder, monkeypatch
):
    texts = [generate_prose(1), "a<|endoftext|>b"]
    cached_ids = encode_each(encoder, texts)
    monkeypatch.setattr(byte_bpe, "MEMORY_BYTES", 0)
    assert encode_each(encoder, texts) == cached_ids
    assert len(cached_ids[1]) > 3


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        byte_bpe.Encoder(Path(tokenizer_file("word_bpe_49k.json")).read_text("utf-8"))


def test_assigns_piece_to_lowest_cost_sequence_with_capacity():
    config = PackingConfig(capacity=14, linear_cost=1, quadratic_cost=1)
    # Sequences [10] and [6, 5] cost 110 and 72, so 3 goes to the second despite its greater length.
    pieces = assign_pieces(np.array([3, 10, 5, 6, 2]), config)
    assert pieces[:, [0, 3]].tolist() == [[0, 10], [1, 6], [1, 5], [1, 3], [0, 2]]


def test_sequences_are_nearly_full_and_better_balanced_than_sequential_packing():
    sizes = np.random.default_rng(1).integers(10, 600, 3_000)
    config = PackingConfig()
    sequence_ids, _, _, lengths = assign_pieces(sizes, config).T
    assert sizes.sum() > 0.995 * config.capacity * (sequence_ids.max() + 1)
    boundaries = np.union1d(sizes.cumsum(), range(0, sizes.sum(), config.capacity))
    sequential_costs = np.bincount(
        boundaries[:-1] // config.capacity, config.cost(np.diff(boundaries))
    )
    balanced_costs = np.bincount(sequence_ids, config.cost(lengths))
    assert (
        balanced_costs.max() - balanced_costs.mean()
        < (sequential_costs.max() - sequential_costs.mean()) / 2
    )


@pytest.mark.parametrize("pool_bytes", [2**22, 8_000])
def test_packs_every_token_exactly_once(spark, tokenizer, pool_bytes):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 20_000), *map(junk, range(9))]
    texts += [generate_prose(n, 4 * n) for n in range(90)]
    rows = [*enumerate(texts), *[(50, texts[50])] * 60]
    docs = documents(spark, rows)
    packed = pack_documents(docs, tokenizer_file(BPE_FILE), pool_bytes=pool_bytes)
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in sorted(packed.collect(), key=lambda piece: piece.start):
        ids = by_document[piece.doc_id, piece.occurrence, piece.doc_tokens]
        assert (piece.start, 4 * piece.length) == (len(ids), len(piece.token_ids))
        ids += np.frombuffer(piece.token_ids, "<u4").tolist()
        by_sequence[piece.sequence_id].append(
            (piece.offset, piece.length, piece.sequence_tokens)
        )

    assert len(by_document) == len(rows)
    for (doc_id, _, doc_tokens), ids in by_document.items():
        assert ids == [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            0,
        ]
        assert doc_tokens == len(ids)
    for pieces in by_sequence.values():
        offsets, lengths, totals = zip(*sorted(pieces))
        assert [*offsets, *set(totals)] == list(accumulate(lengths, initial=0))
        assert totals[0] <= 1024
    repacked = pack_documents(
        docs.repartition(5), tokenizer_file(BPE_FILE), pool_bytes=pool_bytes
    )
    assert_same_rows(repacked, to_tuples(packed))

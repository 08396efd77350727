"""Brute-force reference implementations for validating the distributed text algorithms."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from fractions import Fraction
from itertools import combinations, groupby

from tests.brute_force import bfs_distances, build_adjacency


def split_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def make_shingles(text: str | None, width: int) -> set[tuple]:
    """Return the shingles of ``width`` words, or one shingle of all words if there are fewer."""
    words = split_words(text)
    n_shingles = max(len(words) - width + 1, bool(words))
    return {tuple(words[start : start + width]) for start in range(n_shingles)}


def find_similar_pairs(sets: Mapping, threshold: float) -> dict[tuple, Fraction]:
    """Map key pairs (smaller key first) to their Jaccard similarity, if at least ``threshold``."""
    similarities = {
        (left, right): Fraction(
            len(sets[left] & sets[right]), len(sets[left] | sets[right])
        )
        for left, right in combinations(sorted(key for key in sets if sets[key]), 2)
    }
    return {
        pair: score
        for pair, score in similarities.items()
        if score >= Fraction(str(threshold))
    }


def find_components(sets: Mapping, threshold: float) -> dict:
    """Map each key to the smallest key in its connected component of the similarity graph."""
    graph = build_adjacency(
        [*find_similar_pairs(sets, threshold), *[(key,) for key in sets]]
    )
    return {key: min(bfs_distances(graph, key)) for key in sets}


def remove_masked_bytes(doc_id: int, data: bytes, is_removed: list[bool]) -> tuple:
    """Drop masked bytes and return the ID, original size, removed spans and remaining bytes."""
    spans, start = [], 0
    for is_masked, run in groupby(is_removed):
        end = start + len(list(run))
        spans += [{"start": start, "end": end}] * is_masked
        start = end
    return (
        doc_id,
        len(data),
        spans,
        bytes(byte for byte, is_masked in zip(data, is_removed) if not is_masked),
    )


def remove_repeated_substrings(rows: Iterable[tuple], length: int) -> Iterator[tuple]:
    """Apply :func:`remove_masked_bytes` to each text, masking repeated ``length``-byte windows."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[i : i + length] for _, data in texts for i in range(len(data))
    )
    for doc_id, data in texts:
        is_removed = [False] * len(data)
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                is_removed[start : start + length] = [True] * length
        yield remove_masked_bytes(doc_id, data, is_removed)

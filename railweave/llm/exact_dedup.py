"""Exact deduplication using a Patricia trie, where identical texts share a terminal node.

Length and content hash only determine a text's partition and subtree. Texts are compared byte for
byte, so a hash collision cannot merge distinct texts.

A task can resolve a text only if it has seen all its duplicates. If the text was salted as a hot
key, or its subtree was spilled to stay within the memory limit, the task writes one partial
aggregate row to shared storage instead, and a later pass merges those rows.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, lit, pmod, when, xxhash64

from railweave.llm.patricia import PatriciaTrie
from railweave.llm.tasks import Batches, Columns, map_batches
from railweave.llm.texts import iter_chunks, join_annotations, select_texts
from railweave.operators.skew import Salting
from railweave.session import get_shuffle_partitions
from railweave.sources.workspace import cleans_up, store_and_release

TRIE_BYTES = 128 * 2**20
HOT_KEY_THRESHOLD = 1_000
_N_SUBTREES = 256
_SALTED = -1
_TERMINAL_SCHEMA = "owner long, n_rows long, members array<long>, unsettled binary"


@cleans_up
def find_copies(
    docs: DataFrame,
    keep_largest: bool = False,
    trie_bytes: int = TRIE_BYTES,
    hot_copies: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Map each ``doc_id`` to its duplicate group's canonical ``keep_id`` and ``group_size``.

    Texts of any length are compared byte for byte, with null treated as empty. The canonical id is
    the group's smallest, or its largest with ``keep_largest``. Duplicate rows count towards
    ``group_size`` but appear once. Other columns are ignored; empty input produces empty output.

    Each task uses about ``trie_bytes`` for its tries. Texts with about ``hot_copies`` duplicates or
    more are salted across several tasks. Neither setting changes the result.
    """
    # Tries keep the smallest id, so apply bitwise NOT to reverse the order and keep the largest.
    id_op = "~" if keep_largest else ""
    entries = select_texts(docs).selectExpr(
        f"{id_op}doc_id id", "1L n_rows", "binary(text) text"
    )
    canonical_ids = _find_canonical_ids(
        entries, get_shuffle_partitions(docs.sparkSession), trie_bytes, hot_copies
    )
    return canonical_ids.selectExpr(
        f"{id_op}id doc_id", f"{id_op}owner keep_id", "n_rows group_size"
    )


def drop_exact_duplicates(docs: DataFrame, keep_largest: bool = False) -> DataFrame:
    """Return one row of ``docs`` per distinct text, preserving all columns."""
    canonical_docs = find_copies(docs, keep_largest).filter("doc_id = keep_id")
    return join_annotations(docs, canonical_docs, "semi").dropDuplicates(["doc_id"])


def _find_canonical_ids(
    entries: DataFrame, n_tasks: int, trie_bytes: int, hot_copies: int, depth: int = 0
) -> DataFrame:
    """Return the canonical id (``owner``) and total ``n_rows`` for each entry's ``id``."""
    keyed = entries.selectExpr(
        "*", "length(text) AS length", f"xxhash64({depth}, text) AS hash"
    )
    salting = Salting.measure(keyed, ["length", "hash"], hot_copies * 2**depth)
    is_salted = xxhash64(*salting.keys).isin(list(salting.parts))
    subtree = when(is_salted, _SALTED).otherwise(pmod("hash", lit(_N_SUBTREES)))
    partitioned = salting.scatter(keyed).repartition(n_tasks, *salting.join_keys)
    partitioned = partitioned.select(subtree.alias("subtree"), "text", "id", "n_rows")
    terminals = store_and_release(
        map_batches(partitioned, partial(_insert, trie_bytes), _TERMINAL_SCHEMA)
    )

    def explode_members(condition: str) -> DataFrame:
        return terminals.filter(condition).selectExpr(
            "explode(members) AS id", "owner", "n_rows"
        )

    n_texts, n_bytes = terminals.agg(
        count("unsettled"), F.sum(length("unsettled"))
    ).first()
    if not n_texts:
        return explode_members("true")
    unresolved = terminals.selectExpr(
        "owner AS id", "n_rows", "unsettled AS text"
    ).dropna()
    n_tasks = max(n_tasks, min(n_texts, ceil(4 * n_bytes / trie_bytes)))
    merged = _find_canonical_ids(unresolved, n_tasks, trie_bytes, hot_copies, depth + 1)
    pending = explode_members("unsettled IS NOT NULL").selectExpr(
        "id", "owner AS deputy"
    )
    resolved = pending.join(merged.withColumnRenamed("id", "deputy"), "deputy").drop(
        "deputy"
    )
    return explode_members("unsettled IS NULL").unionByName(resolved.distinct())


def _insert(trie_bytes: int, batches: Batches) -> Iterator[Columns]:
    """Insert a partition's texts into tries, spilling subtrees when over the memory limit.

    Incomplete subtrees spill first. The last complete one is kept, so every pass makes progress.
    """
    subtrees: dict[int, PatriciaTrie] = defaultdict(PatriciaTrie)
    incomplete = {_SALTED}
    for chunk in iter_chunks(batches):
        for subtree_id, *entry in zip(
            *(column.to_pylist() for column in chunk.rows.columns)
        ):
            subtrees[subtree_id].insert(*entry)
        while sum(trie.n_bytes for trie in subtrees.values()) > trie_bytes:
            subtree_id = max(
                subtrees, key=lambda i: (i in incomplete, subtrees[i].n_bytes)
            )
            if len(subtrees) == 1 and subtree_id not in incomplete:
                break
            incomplete.add(subtree_id)
            yield _list_terminals(subtrees.pop(subtree_id), is_whole=False)
    for subtree_id, trie in subtrees.items():
        yield _list_terminals(trie, is_whole=subtree_id not in incomplete)


def _list_terminals(trie: PatriciaTrie, is_whole: bool) -> Columns:
    rows = [
        (
            terminal.owner,
            terminal.n_rows,
            list(terminal.members),
            None if is_whole else text,
        )
        for text, terminal in trie
    ]
    return list(zip(*rows))

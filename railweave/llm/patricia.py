"""A compressed radix trie of byte strings (Morrison, 1968)."""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

# Estimated Python memory overhead per node and per member, excluding edge labels.
_NODE_BYTES = 500
_MEMBER_BYTES = 100


@dataclass(slots=True)
class Terminal:
    """The rows whose key ends at a node. ``owner`` is the smallest row id among them."""

    owner: int
    n_rows: int = 0
    members: set[int] = field(default_factory=set)


@dataclass(slots=True)
class _Node:
    edge: bytes
    children: dict[int, "_Node"] = field(default_factory=dict)
    terminal: Terminal | None = None


class PatriciaTrie:
    """A trie of distinct byte strings that tracks its estimated memory usage in ``n_bytes``."""

    def __init__(self) -> None:
        self._root = _Node(b"")
        self.n_bytes = 0

    def insert(self, key: bytes, row_id: int, n_rows: int = 1) -> None:
        """Insert ``row_id`` under ``key``, counting it as ``n_rows`` rows."""
        node, offset = self._root, 0
        while offset < len(key):
            node = self._descend(node, key, offset)
            offset += len(node.edge)
        terminal = node.terminal = node.terminal or Terminal(row_id)
        terminal.owner = min(terminal.owner, row_id)
        terminal.n_rows += n_rows
        terminal.members.add(row_id)
        self.n_bytes += _MEMBER_BYTES

    def __iter__(self) -> Iterator[tuple[bytes, Terminal]]:
        stack = [(b"", self._root)]
        while stack:
            prefix, node = stack.pop()
            key = prefix + node.edge
            if node.terminal:
                yield key, node.terminal
            stack.extend((key, child) for child in node.children.values())

    def _descend(self, node: _Node, key: bytes, offset: int) -> _Node:
        """Return the child matching ``key`` at ``offset``, adding or splitting an edge if needed."""
        child = node.children.get(key[offset])
        if child and key.startswith(child.edge, offset):
            return child
        new_node = _Node(key[offset:])
        if child:
            prefix_length = _common_prefix_length(child.edge, new_node.edge)
            new_node.edge, child.edge = (
                child.edge[:prefix_length],
                child.edge[prefix_length:],
            )
            new_node.children[child.edge[0]] = child
        self.n_bytes += _NODE_BYTES + (0 if child else len(new_node.edge))
        node.children[key[offset]] = new_node
        return new_node


def _common_prefix_length(left: bytes, right: bytes) -> int:
    n_bytes = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, n_bytes) != np.frombuffer(
        right, np.uint8, n_bytes
    )
    return int(mismatches.argmax()) if mismatches.any() else n_bytes

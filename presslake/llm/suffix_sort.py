"""Deep-shallow suffix sorting (Manzini and Ferragina, Algorithmica 2004).

Multikey quicksort is fast when suffixes differ early but slow on long common prefixes. It therefore
stops at a shallow depth, and each group that is still tied is sorted with a blind trie, which
inspects only the bytes where suffixes branch.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

SHALLOW_DEPTH = 32
KEY_BYTES = 8


class _Branch(NamedTuple):
    """An internal node of a blind trie. A leaf is a list of the indices of equal suffixes."""

    depth: int
    children: dict[bytes, "_Branch | list[int]"]


def sort_suffixes(suffixes: Sequence[bytes]) -> tuple[list[int], list[int]]:
    """Return the sorted suffix indices and each suffix's common prefix length (LCP) with its predecessor."""
    order = list(_multikey_quicksort(suffixes))
    lcp = [
        common_prefix_length(suffixes[i], suffixes[j]) for i, j in zip(order, order[1:])
    ]
    return order, [0, *lcp][: len(order)]


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(left), len(right))
    if left == right:
        return size
    difference = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (difference.bit_length() + 7) // 8


def _multikey_quicksort(suffixes: Sequence[bytes]) -> Iterator[int]:
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            yield from group
        elif depth >= SHALLOW_DEPTH:
            yield from _blind_sort(suffixes, group)
        else:
            pivot = suffixes[group[len(group) // 2]][depth : depth + KEY_BYTES]
            smaller, equal, larger = [], [], []
            for index in group:
                key = suffixes[index][depth : depth + KEY_BYTES]
                (equal if key == pivot else smaller if key < pivot else larger).append(
                    index
                )
            stack += [(larger, depth), (equal, depth + KEY_BYTES), (smaller, depth)]


def _blind_sort(suffixes: Sequence[bytes], group: list[int]) -> Iterator[int]:
    trie = {b"": [group[0]]}
    for index in group[1:]:
        _insert_into_trie(trie, suffixes, index)
    stack = [trie[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, _Branch):
            stack += [
                node.children[byte] for byte in sorted(node.children, reverse=True)
            ]
        else:
            yield from node


def _insert_into_trie(trie: dict, suffixes: Sequence[bytes], index: int) -> None:
    """Insert a suffix: follow only the branching bytes to a leaf, then branch at the first mismatch."""
    suffix, node = suffixes[index], trie[b""]
    while isinstance(node, _Branch):
        byte = suffix[node.depth : node.depth + 1]
        node = node.children.get(byte) or next(iter(node.children.values()))
    leaf_suffix = suffixes[node[0]]
    if leaf_suffix == suffix:
        node.append(index)
        return

    depth = common_prefix_length(suffix, leaf_suffix)
    children, byte = trie, b""
    while isinstance(node := children[byte], _Branch) and node.depth < depth:
        children = node.children
        byte = suffix[node.depth : node.depth + 1]
    if not (isinstance(node, _Branch) and node.depth == depth):
        node = children[byte] = _Branch(depth, {leaf_suffix[depth : depth + 1]: node})
    node.children[suffix[depth : depth + 1]] = [index]

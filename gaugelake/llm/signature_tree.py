"""Set similarity join over a bounded number of sets, using dual traversal of signature trees.

Each leaf stores a bitmap of one set's tokens. Each internal node stores the bitwise OR of its
children's bitmaps and the range of their set sizes. A pair of nodes is pruned unless the upper
bound on their overlap would let their smallest sets reach the similarity threshold.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from gaugelake.llm.arrays import RaggedArray

_MAX_BITS = 2**15


class Link(NamedTuple):
    """A similar pair of sets: their input indices and their intersection and union sizes."""

    one: int
    other: int
    overlap: int
    union: int


class DisjointSets:
    """Union-find structure in which each group is represented by its smallest member."""

    def __init__(self) -> None:
        self.parents: dict = {}

    def find(self, member: Hashable) -> Hashable:
        """Return the root (smallest member) of the group containing ``member``."""
        root = member
        while root in self.parents:
            root = self.parents[root]
        while member != root:
            self.parents[member], member = root, self.parents[member]
        return root

    def unite(self, one: Hashable, other: Hashable) -> None:
        """Merge the groups containing ``one`` and ``other``."""
        min_root, max_root = sorted((self.find(one), self.find(other)))
        if min_root != max_root:
            self.parents[max_root] = min_root


@dataclass
class _SignatureNode:
    bitmap: int
    # Maximum per-set collision count: tokens mapped to a bit already used by the same set.
    folded: int
    # Maximum per-set count of tokens that also occur in another set.
    shared: int
    smallest: int
    largest: int
    first: int
    leaves: int = 1
    children: tuple[_SignatureNode, ...] = ()
    is_one_group: bool = True


class SignatureSearch:
    """Find pairs with Jaccard similarity >= ``threshold`` among non-empty sets of distinct tokens.

    If ``groups`` provides a label for each set, sets with the same label are treated as already
    connected, and only links that merge two groups are reported. A cluster of similar sets is then
    processed in linear time.
    """

    def __init__(
        self,
        sets: RaggedArray,
        threshold: Fraction,
        groups: Sequence[int] | None = None,
    ):
        self._sets = list(sets)
        self._above, self._below = threshold.as_integer_ratio()
        self._labels = groups
        self._groups = DisjointSets()
        self._leaves = list(_leaves(sets))
        self.node_pairs = 0

    def within(self, members: Sequence[int]) -> Iterator[Link]:
        """Find similar pairs among the sets indexed by ``members`` (a self-join)."""
        return self._within(self._tree(members))

    def between(
        self, left_members: Sequence[int], right_members: Sequence[int]
    ) -> Iterator[Link]:
        """Find similar pairs with one set in ``left_members`` and one in ``right_members``."""
        return self._between(self._tree(left_members), self._tree(right_members))

    def _tree(self, members: Sequence[int]) -> _SignatureNode:
        """Build a tree that clusters sets of similar size with the same first token."""

        def sort_key(leaf: _SignatureNode) -> tuple[int, ...]:
            return leaf.smallest.bit_length(), leaf.bitmap.bit_length(), leaf.shared

        level = sorted((self._leaves[member] for member in members), key=sort_key)
        while len(level) > 1:
            unpaired = level[-1:] * (len(level) % 2)
            level = [*map(_merge_nodes, level[::2], level[1::2]), *unpaired]
        return level[0]

    def _within(self, node: _SignatureNode) -> Iterator[Link]:
        if node.children:
            for child in node.children:
                yield from self._within(child)
            yield from self._between(*node.children)

    def _between(self, one: _SignatureNode, other: _SignatureNode) -> Iterator[Link]:
        stack = [(one, other)]
        while stack:
            one, other = stack.pop()
            self.node_pairs += 1
            if not self._may_link(one, other) or self._are_united(one, other):
                continue
            if one.leaves < other.leaves:
                one, other = other, one
            if one.children:
                stack += [(child, other) for child in one.children]
            elif link := self._verified(one.first, other.first):
                yield link

    def _may_link(self, one: _SignatureNode, other: _SignatureNode) -> bool:
        if self._below * min(one.largest, other.largest) < self._above * max(
            one.smallest, other.smallest
        ):
            return False
        bitmap_bound = (one.bitmap & other.bitmap).bit_count() + min(
            one.folded, other.folded
        )
        max_overlap = min(bitmap_bound, one.shared, other.shared)
        return self._below * max_overlap >= self._above * (
            one.smallest + other.smallest - max_overlap
        )

    def _are_united(self, one: _SignatureNode, other: _SignatureNode) -> bool:
        if self._labels is None or self._group_of(one) != self._group_of(other):
            return False
        for node in (one, other):
            node.is_one_group = node.is_one_group or self._are_united(*node.children)
            if not node.is_one_group:
                return False
        return True

    def _group_of(self, node: _SignatureNode) -> Hashable:
        return self._groups.find(self._labels[node.first])

    def _verified(self, one: int, other: int) -> Link | None:
        overlap = len(
            np.intersect1d(self._sets[one], self._sets[other], assume_unique=True)
        )
        union = len(self._sets[one]) + len(self._sets[other]) - overlap
        if self._below * overlap < self._above * union:
            return None
        if self._labels is not None:
            self._groups.unite(self._labels[one], self._labels[other])
        return Link(one, other, overlap, union)


def _leaves(sets: RaggedArray) -> Iterator[_SignatureNode]:
    """Yield one leaf per set. Only shared tokens get a bit, since unique tokens cannot overlap."""
    _, token_ids, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    num_bits = min(int(is_shared.sum()), _MAX_BITS)
    bit_positions = np.where(is_shared, (np.cumsum(is_shared) - 1) % _MAX_BITS, -1)
    for member, row in enumerate(RaggedArray(bit_positions[token_ids], sets.bounds)):
        shared_bits = row[row >= 0]
        flags = np.zeros(num_bits, bool)
        flags[shared_bits] = True
        bitmap = int.from_bytes(np.packbits(flags), "big")
        collisions = len(shared_bits) - bitmap.bit_count()
        yield _SignatureNode(
            bitmap, collisions, len(shared_bits), len(row), len(row), member
        )


def _merge_nodes(one: _SignatureNode, other: _SignatureNode) -> _SignatureNode:
    return _SignatureNode(
        bitmap=one.bitmap | other.bitmap,
        folded=max(one.folded, other.folded),
        shared=max(one.shared, other.shared),
        smallest=min(one.smallest, other.smallest),
        largest=max(one.largest, other.largest),
        first=one.first,
        leaves=one.leaves + other.leaves,
        children=(one, other),
        is_one_group=False,
    )

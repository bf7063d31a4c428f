"""Build the trie for a single shard using a vertical bitmap index.

Each path in the shard is assigned one bit. A posting is the bitset of paths that have a given turn
at a given position, and a node is the bitset of its members. Intersecting a node with the postings
for the next position yields its children, and a popcount gives their sizes. Based on the vertical
layout in Ayres et al., "Sequential Pattern Mining Using a Bitmap Representation" (2002).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("conv_id", "depth", "parent_conv_id", "turn_bytes"), pa.int64()
        ),
        **dict.fromkeys(
            ("n_convs", "n_children", "n_leaves", "saved_bytes"), pa.int64()
        ),
        "ends": pa.list_(pa.int64()),
        "member": pa.int64(),
        **dict.fromkeys(("is_trunk", "is_start"), pa.bool_()),
    }
)


@dataclass
class Node:
    """A shard-local view of a trie node; `member` is its minimum conversation ID in this shard.

    A trunk node has members in multiple shards, so its counts are partial aggregates. To avoid
    double counting, only the shard holding its minimum member counts it as a child or a leaf, or
    excludes one copy of its turn from `saved_bytes`.
    """

    conv_id: int
    depth: int
    parent: Node | None
    turn_bytes: int
    n_convs: int
    ends: list[int]
    member: int
    is_trunk: bool
    n_children: int = 0
    n_leaves: int = 0
    saved_bytes: int = 0

    @property
    def is_own(self) -> bool:
        return self.member == self.conv_id

    def add(self, n_children: int, n_leaves: int, saved_bytes: int) -> None:
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved_bytes += saved_bytes

    def as_row(self) -> dict:
        parent_conv_id = self.parent and self.parent.conv_id
        return vars(self) | {
            "parent_conv_id": parent_conv_id,
            "is_start": self.parent is None,
        }


def shard_nodes(paths: pa.Table) -> pa.Table:
    """Return every node on a shard's paths, with counts aggregated over its subtree."""
    nodes = list(_BitmapIndex(paths.sort_by("conv_id").to_pylist()).depth_first())
    for node in reversed(nodes):
        if node.parent:
            node.parent.add(node.is_own, node.n_leaves, node.saved_bytes)
    return pa.Table.from_pylist([node.as_row() for node in nodes], NODE_SCHEMA)


class _BitmapIndex:
    """Postings for paths sorted by `conv_id`, so a bitset's lowest bit is its minimum member."""

    def __init__(self, paths: list[dict]) -> None:
        self._paths = paths
        self._starting, self._postings, self._stopping = (
            defaultdict(int) for _ in range(3)
        )
        for path_index, path in enumerate(paths):
            bit = 1 << path_index
            self._starting[path["first_depth"], path["start"]] |= bit
            self._stopping[len(path["turns"])] |= bit
            for posting_key in enumerate(path["turns"]):
                self._postings[posting_key] |= bit

    def depth_first(self) -> Iterator[Node]:
        """Yield all nodes in pre-order, each before its descendants."""
        stack = [(members, 0, None) for members in self._starting.values()]
        while stack:
            members, position, parent = stack.pop()
            node = self._node(members, position, parent)
            yield node
            unassigned = members & ~self._stopping[position]
            while unassigned:
                turn = next(self._among(unassigned))["turns"][position]
                child_members = members & self._postings[position, turn]
                stack.append((child_members, position + 1, node))
                unassigned ^= child_members

    def _node(self, members: int, position: int, parent: Node | None) -> Node:
        min_path = next(self._among(members))
        ending_paths = list(self._among(members & self._stopping[position]))
        trunk_node = (
            min_path["trunk"][position] if position < len(min_path["trunk"]) else None
        )
        node = Node(
            conv_id=(trunk_node or min_path)["conv_id"],
            depth=min_path["first_depth"] + position,
            parent=parent,
            turn_bytes=min_path["sizes"][position - 1] if position else 0,
            n_convs=members.bit_count(),
            ends=[path["conv_id"] for path in ending_paths if not path["continues"]],
            member=min_path["conv_id"],
            is_trunk=trunk_node is not None,
        )
        is_leaf = (
            trunk_node["is_leaf"] if trunk_node else len(node.ends) == node.n_convs
        )
        node.add(
            0, is_leaf and node.is_own, (node.n_convs - node.is_own) * node.turn_bytes
        )
        for path in ending_paths:
            if descendant_counts := path.get("below"):
                node.add(**descendant_counts)
        return node

    def _among(self, members: int) -> Iterator[dict]:
        while members:
            lowest_bit = members & -members
            yield self._paths[lowest_bit.bit_length() - 1]
            members ^= lowest_bit

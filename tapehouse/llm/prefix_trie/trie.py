"""Build the trie per shard and aggregate the nodes that span multiple shards."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tapehouse.llm.frames import limit_arrow_batches
from tapehouse.llm.prefix_trie.bitmaps import NODE_SCHEMA, shard_nodes
from tapehouse.llm.prefix_trie.shards import PATH_KEY, build_sharded_paths
from tapehouse.sources.tables import keeping_only, materialized

NODE_KEY = ["conv_id", "depth"]

_NODE_ATTRIBUTES = (*NODE_KEY, "parent_conv_id", "turn_bytes")
_SUBTREE_COUNT_COLUMNS = ("n_children", "n_leaves", "saved_bytes")
_COUNT_COLUMNS = ("n_convs", *_SUBTREE_COUNT_COLUMNS)
# IDs are grouped into runs that differ only in this many low bits, which bounds the run length.
_RUN_BITS = 14
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct turn prefix, whose members are the matching conversations.

    `parts` has one row per node and shard holding its members; non-trunk nodes have a single row.
    """

    parts: DataFrame

    @property
    def nodes(self) -> DataFrame:
        """One row per node, keyed by `depth` and its minimum member `conv_id`, which has its turns.

        Includes `parent_conv_id`, `turn_bytes` (UTF-8 size of the last turn's text), `n_convs`
        (member count) and `n_children`. `n_leaves` and `saved_bytes` cover the subtree, including
        the node itself; `saved_bytes` is the text skipped by processing each node only once.
        """
        return (
            self.parts.where("NOT is_trunk")
            .select(*_NODE_ATTRIBUTES, *_COUNT_COLUMNS)
            .union(self._trunk)
        )

    @property
    def ends(self) -> DataFrame:
        """One row per conversation (`member`), with the key of the node where it ends."""
        return _explode_conversation_ends(self.parts)

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, a hash of the sorted, comma-joined IDs ending there.

        A non-trunk node has all of these IDs in a single row, so only trunk nodes are shuffled.
        """
        non_trunk = self.parts.where("NOT is_trunk").select(
            *_NODE_ATTRIBUTES,
            *_COUNT_COLUMNS,
            F.sha2(_format_sorted_ids(F.col("ends")), 256).alias("ends_sha256"),
        )
        trunk = self._trunk.join(
            _compute_end_digests(
                _explode_conversation_ends(self.parts.where("is_trunk"))
            ),
            NODE_KEY,
            "left",
        )
        return non_trunk.unionByName(
            trunk.fillna({"ends_sha256": hashlib.sha256().hexdigest()})
        )

    @property
    def _trunk(self) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        return self.parts.where("is_trunk").groupBy(*_NODE_ATTRIBUTES).agg(*sums)


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    path_turns: int = 1_024,
    shard_turns: int = 16_384,
) -> PrefixTrie:
    """Build a prefix trie from `turns` (`conv_id`, `turn`, `role`, `text`). The root has no text.

    If `conversations` is given, exactly its `conv_id`s are included, and those without turns end
    at the root. Turns are ordered by `turn`, nulls first, with ties broken by a digest of role and
    text. A duplicate row counts as an additional turn, and a null role or text is treated as empty.
    Rows with a null `conv_id` and all other columns are ignored. If there are no conversations,
    the trie has no nodes, not even a root.

    `path_turns` and `shard_turns` bound the data held by each task and do not affect the result.
    """
    with keeping_only(turns.sparkSession) as keep:
        paths, metrics = materialized(
            build_sharded_paths(turns, conversations, path_turns, shard_turns),
            continued=F.count_if("continues"),
        )
        parts = keep(
            _build_shard_nodes(
                _with_descendant_counts(paths) if metrics["continued"] else paths
            )
        )
    # Drop the start nodes of continuation paths; the paths that end there already emit them.
    return PrefixTrie(parts.where(~F.col("is_start") | (F.col("depth") == 0)))


def _build_shard_nodes(paths: DataFrame) -> DataFrame:
    return paths.groupBy("shard").applyInArrow(
        shard_nodes, from_arrow_schema(NODE_SCHEMA)
    )


def _with_descendant_counts(paths: DataFrame) -> DataFrame:
    """Add `below`, the descendant counts that each path contributes to its last node.

    The continuation paths of long conversations are traversed first. The counts under a start node
    are attributed to one of its members, whose earlier paths cover exactly that node's ancestors.
    """
    start_nodes = _build_shard_nodes(paths.where(F.col("first_depth") > 0)).where(
        "is_start"
    )
    start_counts = start_nodes.select("member", "depth", *_SUBTREE_COUNT_COLUMNS).toDF(
        *PATH_KEY, *_SUBTREE_COUNT_COLUMNS
    )
    depth_desc_window = Window.partitionBy("conv_id").orderBy(F.desc("first_depth"))
    deeper_paths_window = depth_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    counts = {
        "n_children": F.lag("n_children").over(depth_desc_window),
        "n_leaves": F.sum("n_leaves").over(deeper_paths_window),
        "saved_bytes": F.sum("saved_bytes").over(deeper_paths_window),
    }
    descendant_counts = F.struct(
        *[F.zeroifnull(count).alias(name) for name, count in counts.items()]
    )
    split_paths = paths.where(F.col("continues") | (F.col("first_depth") > 0)).select(
        PATH_KEY
    )
    path_counts = split_paths.join(start_counts, PATH_KEY, "left").select(
        *PATH_KEY, descendant_counts.alias("below")
    )
    return paths.join(materialized(path_counts)[0], PATH_KEY, "left")


def _explode_conversation_ends(parts: DataFrame) -> DataFrame:
    return parts.select(F.explode("ends").alias("member"), *NODE_KEY)


def _format_sorted_ids(ids: Column) -> Column:
    return F.array_join(F.sort_array(ids).cast("array<string>"), ",")


def _compute_end_digests(ends: DataFrame) -> DataFrame:
    """Compute the digest of each node where conversations end, for any number of conversations.

    SHA-256 is sequential, so each node's IDs are streamed through a single task, in runs that are
    sorted and formatted as strings upstream.
    """
    limit_arrow_batches(ends.sparkSession)
    return (
        ends.groupBy(*NODE_KEY, F.shiftright("member", _RUN_BITS).alias("run"))
        .agg(_format_sorted_ids(F.collect_list("member")).alias("ids"))
        .repartition(*NODE_KEY)
        .sortWithinPartitions(*NODE_KEY, "run")
        .mapInArrow(_digest_runs, "conv_id long, depth long, ends_sha256 string")
    )


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for node_key, runs in groupby(rows, itemgetter(*NODE_KEY)):
            digest = hashlib.sha256(next(runs)["ids"].encode())
            for run in runs:
                digest.update(f",{run['ids']}".encode())
            yield dict(zip(NODE_KEY, node_key), ends_sha256=digest.hexdigest())

    digest_rows = iter_digests()
    while chunk := list(islice(digest_rows, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)

"""The tree spread over a cluster: its root routes rows and queries, and tasks hold its subtrees.

The root's split points come from a bounded sample, while its ranges cover all rows, so a search is
exact. The rows nearest to one split point are a cell, and a crowded cell is dealt into several
shards. A task builds the tree of one shard and searches it for one bounded block of anchors,
each of which travels once with the windows of all its queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tapehouse.llm.frames import bounded_sample, limit_arrow_batches, lists_by_row
from tapehouse.llm.hard_negatives.gnat import (
    FANOUT,
    VectorBatch,
    Search,
    Sphere,
    SplitPoints,
    build_tree,
    choose_split_points,
)
from tapehouse.operators.ranking import top_n_per_key
from tapehouse.sources.tables import materialized

# The root's table of ranges has the square of this many entries, and goes to every task.
MAX_CELLS = 512
# A task holds about this many vector components of rows, and as many of anchors.
VALUES_PER_TASK = 2**21

# Up to this, floats hold every score and every sum of two exactly.
_MAX_SQUARED_NORM = 2.0**51
_CANDIDATES_PER_CELL = 3
_QUERIES_PER_BATCH = 4_096
_ROW_COLUMNS = ("id", "label", "vector")
_HITS_SCHEMA = "query long, id long, score long"


@dataclass(frozen=True)
class VectorIndex:
    """All `rows` (`id`, `label`, `vector`) with their `cell`, and the `shards` of each cell."""

    rows: DataFrame
    root: SplitPoints
    shards: list[int]
    task_rows: int

    @classmethod
    def build(
        cls, rows: DataFrame, task_values: int = VALUES_PER_TASK
    ) -> VectorIndex | None:
        """Index rows with integer vectors, of which shorter ones are padded. None without rows."""
        limit_arrow_batches(rows.sparkSession)
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda total, x: total + F.pow(x, 2)
        )
        rows, totals = materialized(
            rows, norm=F.max(squared_norm), width=F.max(F.size("vector"))
        )
        if not totals["rows"]:
            return None
        if totals["norm"] > _MAX_SQUARED_NORM:
            raise ValueError(
                "The vectors are too long for exact scores. Use a smaller scale."
            )
        sphere = Sphere(totals["norm"])
        width = max(totals["width"], 1)
        task_rows = max(task_values // width, 1)
        cells = min(max(math.ceil(totals["rows"] / task_rows), FANOUT), MAX_CELLS)
        sample = bounded_sample(
            rows, _CANDIDATES_PER_CELL * cells, *rows.columns
        ).toArrow()
        points = choose_split_points(
            sphere, sphere.lift(_to_matrix(sample["vector"], width)), cells
        )

        @F.arrow_udf("int")
        def cell_of(vectors: pa.Array) -> pa.Array:
            return pa.array(
                _distances_to_points(vectors, sphere, points).argmin(axis=1), pa.int32()
            )

        compact = rows.withColumn("vector", F.col("vector").cast("array<int>"))
        placed, _ = materialized(compact.withColumn("cell", cell_of("vector")))
        root, sizes = _compute_root_stats(placed, sphere, points)
        # Shards of an average cell's size keep a crowded cell from outlasting the others.
        shard_rows = min(task_rows, math.ceil(totals["rows"] / cells))
        return cls(
            placed, root, [math.ceil(size / shard_rows) for size in sizes], task_rows
        )

    def search(self, queries: DataFrame, count: int, same_label: bool) -> DataFrame:
        """The `id`, `score` and `rank` of the `count` best rows for each `query`, as in `Search`.

        Queries have a unique `query`, the columns of a row, and a window from `low` to `high`.
        Those with the same `anchor` number, which must be few, differ only in their windows.
        Each is first sent to its own cell. That narrows its window, and it then goes to just those
        other cells that the root cannot eliminate.
        """

        def best(hits: DataFrame) -> DataFrame:
            ranked = top_n_per_key(
                hits, ["query"], [F.desc("score"), "id"], count, "rank"
            )
            return materialized(ranked)[0]

        at_home = best(
            self._visit(self._routed(queries, at_home=True), count, same_label)
        )
        bars = at_home.filter(F.col("rank") == count).select("query", "score")
        narrowed = queries.join(bars, "query", "left").withColumn(
            "low", F.greatest("low", "score")
        )
        elsewhere = self._visit(
            self._routed(narrowed, at_home=False), count, same_label
        )
        return best(at_home.drop("rank").union(elsewhere))

    def _routed(self, queries: DataFrame, at_home: bool) -> DataFrame:
        """Each anchor with its queries as `windows`, and the `cells` that any of them visits."""
        root = self.root
        is_filled = np.array(self.shards) > 0

        @F.arrow_udf("array<int>")
        def cells(vectors: pa.Array, low: pa.Array, high: pa.Array) -> pa.Array:
            matrix = _to_matrix(vectors, root.points.shape[1] - 1)
            homes = root.sphere.distances(matrix, root.points).argmin(axis=1)
            visits = is_filled & (
                (homes[:, None] == np.arange(len(is_filled))) == at_home
            )
            if not at_home:
                least, greatest = root.score_bounds(matrix)
                visits &= least <= high.to_numpy()[:, None]
                visits &= greatest >= low.to_numpy()[:, None]
            asking, numbers = np.nonzero(visits)
            return lists_by_row(numbers.astype(np.int32), asking, len(matrix))

        windows = queries.withColumns(
            {end: F.col(end).cast("double") for end in ("low", "high")}
        )
        routed = windows.withColumn("cells", cells("vector", "low", "high"))
        bundled = routed.groupBy("anchor", *_ROW_COLUMNS).agg(
            F.collect_list(F.struct("query", "low", "high")).alias("windows"),
            F.array_distinct(F.flatten(F.collect_list("cells"))).alias("cells"),
        )
        return materialized(bundled)[0]

    def _visit(self, routed: DataFrame, count: int, same_label: bool) -> DataFrame:
        """The best rows of every shard of every cell that a query visits."""
        visits = routed.withColumn("cell", F.explode("cells")).drop("cells")
        visitors = dict(visits.groupBy("cell").count().collect())
        blocks = [
            math.ceil(visitors.get(n, 0) / self.task_rows)
            for n in range(len(self.shards))
        ]
        shards, blocks = (F.get(F.lit(each), "cell") for each in (self.shards, blocks))
        rows = _group_by_tile(
            self.rows.filter(blocks > 0), "id", ("shard", shards), ("block", blocks)
        )
        anchors = _group_by_tile(visits, "anchor", ("block", blocks), ("shard", shards))
        root = self.root
        return rows.cogroup(anchors).applyInArrow(
            lambda own, asking: _search_tile(root, count, same_label, own, asking),
            _HITS_SCHEMA,
        )


def _group_by_tile(
    rows: DataFrame, key: str, dealt: tuple[str, Column], copied: tuple[str, Column]
) -> GroupedData:
    """Deal rows by their key over one side of a cell's tiles, and copy them along the other."""
    one = F.pmod(F.xxhash64(key, "vector"), dealt[1]).cast("int")
    each = F.explode(F.sequence(F.lit(0), copied[1] - 1))
    return rows.withColumns({dealt[0]: one, copied[0]: each}).groupBy(
        "cell", "shard", "block"
    )


def _search_tile(
    root: SplitPoints, count: int, same_label: bool, rows: pa.Table, anchors: pa.Table
) -> pa.Table:
    def unpacked(table: pa.Table) -> VectorBatch:
        vectors = _to_matrix(table["vector"], root.points.shape[1] - 1)
        return VectorBatch(table["id"].to_numpy(), table["label"].to_numpy(), vectors)

    windows = anchors["windows"].combine_chunks()
    queries, low, high = (field.to_numpy() for field in windows.flatten().flatten())
    owners = pc.list_parent_indices(windows).to_numpy()
    search = Search(unpacked(anchors), low, high, count, same_label, owners)
    if len(rows) and len(queries):
        tree = build_tree(unpacked(rows), root.sphere)
        for first in range(0, len(queries), _QUERIES_PER_BATCH):
            tree.search(
                search, np.arange(len(queries))[first : first + _QUERIES_PER_BATCH]
            )
    asking, places = np.nonzero(np.isfinite(search.scores))
    return pa.table(
        {
            "query": queries[asking],
            "id": search.ids[asking, places],
            "score": search.scores[asking, places].astype(np.int64),
        }
    )


def _compute_root_stats(
    rows: DataFrame, sphere: Sphere, points: np.ndarray
) -> tuple[SplitPoints, list[int]]:
    """The root with its ranges over all rows, and the number of rows in each cell."""
    cells = len(points)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = np.full((cells, cells), np.inf)
        farthest = np.zeros((cells, cells))
        sizes = np.zeros(cells, np.int64)
        for batch in batches:
            own = batch["cell"].to_numpy()
            distances = _distances_to_points(batch["vector"], sphere, points)
            np.minimum.at(nearest, own, distances)
            np.maximum.at(farthest, own, distances)
            sizes += np.bincount(own, minlength=cells)
        columns = [
            np.arange(cells**2),
            nearest.ravel(),
            farthest.ravel(),
            sizes.repeat(cells),
        ]
        yield pa.record_batch(columns, ["entry", "nearest", "farthest", "size"])

    table = (
        rows.select("cell", "vector")
        .mapInArrow(measure, "entry long, nearest double, farthest double, size long")
        .groupBy("entry")
        .agg(F.min("nearest"), F.max("farthest"), F.sum("size"))
        .toArrow()
        .sort_by("entry")
    )
    nearest, farthest, sizes = (
        each.to_numpy().reshape(cells, -1).T for each in table.columns[1:]
    )
    return SplitPoints(sphere, points, nearest, farthest), sizes[0].tolist()


def _distances_to_points(
    vectors: pa.Array, sphere: Sphere, points: np.ndarray
) -> np.ndarray:
    return sphere.distances(
        sphere.lift(_to_matrix(vectors, points.shape[1] - 1)), points
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    is_given = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[is_given] = pc.list_flatten(vectors).to_numpy()
    return matrix

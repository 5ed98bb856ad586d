"""Links between rows: connected components, and comparing the members of large groups in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import written


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; component is its smallest node.

    Each round points every node to the lowest-ranked node among itself and
    its neighbours, under a new random ranking per round, and replaces the
    links by links between those targets. The graph shrinks by a constant
    factor a round, long chains included. A hub only takes part in joins,
    whose large partitions Spark splits, and in sums that combine before the
    shuffle. Nodes without a link to another node are left out.
    """
    edges = written(_simple(links.select("a", "b")), "links")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        rank = F.xxhash64("b", F.lit(len(steps)))
        ends = edges.select("a", "b").union(edges.select("b", "a")).union(edges.select("a", F.col("a").alias("b")))
        ends = ends.union(edges.select("b", "b"))
        step = written(ends.groupBy(F.col("a").alias("node")).agg(F.min_by("b", rank).alias("target")), "targets")
        left = step.select(F.col("node").alias("a"), F.col("target").alias("_a"))
        right = step.select(F.col("node").alias("b"), F.col("target").alias("_b"))
        moved = edges.join(left, "a").join(right, "b").select(F.col("_a").alias("a"), F.col("_b").alias("b"))
        edges = written(_simple(moved), "links")
        steps.append(step)
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    ends = steps.pop()
    while steps:
        later = ends.select(F.col("node").alias("target"), F.col("target").alias("_end"))
        ends = (steps.pop().join(later, "target", "left")
                .select("node", F.coalesce("_end", "target").alias("target")))
    ends = written(ends, "components")
    smallest = ends.groupBy("target").agg(F.min("node").alias("component"))
    return ends.join(smallest, "target").select("node", "component")


def _simple(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def in_blocks(rows: DataFrame, keys: list[str], member: str, block_rows: int) -> DataFrame:
    """Deal the members of each key into groups of at most about two blocks.

    A key of n blocks gives one group for each pair of blocks, so any two of
    its members meet in a group, and no group grows with the key. Adds
    ``group_id``, ``block`` (the member's own) and ``block_pair`` (true where
    the group holds two blocks). Keys with one member are left out.

    The sizes are written first. Joined right after their count, they would
    tie all rows of a key to one task, which Spark can't split.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block_rows).cast("int")
    dealt = (rows.join(written(sizes.select(*keys, blocks.alias("_blocks")), "sizes"), keys)
             .withColumn("block", F.pmod(F.xxhash64(member), "_blocks").cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    pair = [F.least("block", "_other"), F.greatest("block", "_other")]
    return (dealt.withColumn("group_id", F.xxhash64(*keys, *pair))
            .withColumn("block_pair", F.col("block") != F.col("_other")).drop("_blocks", "_other"))


def for_each_group(rows: DataFrame, compare: Callable[[pa.Table], dict[str, np.ndarray] | None],
                   schema: str) -> DataFrame:
    """Run ``compare`` on the rows of each ``group_id`` and collect the columns it returns.

    Groups stream through each task in order of their id; a task holds one
    Arrow batch and one group at a time, however many groups it has.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            ids = held["group_id"].to_numpy()
            cuts = np.flatnonzero(ids[1:] != ids[:-1]) + 1
            if len(cuts):
                yield from _compared(held, [0, *cuts.tolist()], compare)
                held = held.slice(int(cuts[-1]))
        if held is not None and len(held):
            yield from _compared(held, [0, len(held)], compare)

    return (rows.repartition("group_id").sortWithinPartitions("group_id").mapInArrow(run, schema))


def _compared(table: pa.Table, cuts: list[int], compare: Callable) -> Iterator[pa.RecordBatch]:
    table = table.combine_chunks()
    found = [out for lo, hi in zip(cuts, cuts[1:]) if hi - lo > 1 and (out := compare(table.slice(lo, hi - lo)))]
    if found:
        yield pa.RecordBatch.from_pydict({k: np.concatenate([f[k] for f in found]) for k in found[0]})


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column whose lists are equally long as a matrix with one row per list."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy(zero_copy_only=False).reshape(len(array), -1)

"""Near-duplicate texts by bottom-k sketches.

A text's set is its distinct runs of ``words`` words, hashed by one function;
its sketch keeps the ``KEPT`` smallest hashes. Texts with equal sets form one
class and only classes are compared:

1. Inverted lists: each of the ``LISTED`` smallest hashes lists the classes
   that keep it. Two classes as similar as asked share most of their retained
   values, so one of the rarest few of them is common to both; a class enters
   only those lists. Text that many documents quote stays out of the lists.
2. Each listed class is compared with the most central class of its lists.
   What survives the estimate from the sketch of the union is confirmed on the
   full sets, and confirmed links are merged into components.
3. Lists with the same centre are joined. Where their members lie in different
   components, those are compared with one another, in blocks, and confirmed in
   the same way. Members that already hang together need no more comparisons,
   which spares groups of thousands of copies the work on all their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from .hashing import mix, shingle_set, word_hashes
from .links import connected_components, for_each_group, in_blocks, matrix
from .shared import written

KEPT = 128
LISTED = 64
#: Standard deviations below the asked similarity at which a sketch still counts as similar.
SLACK = 4.0
BLOCK_ROWS = 256


def least_shared(kept: int, similarity: float) -> int:
    """Shared values that ``kept`` retained ones have at least, for sets as similar as asked."""
    spread = math.sqrt(similarity * (1 - similarity) / kept)
    return math.ceil(kept * (similarity - SLACK * spread))


def near_duplicate_texts(documents: DataFrame, words: int = 5, percent: int = 85) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``documents (doc_id, text)``.

    Texts are linked if 100 * shared runs >= ``percent`` * all runs of both.
    ``component_id`` is the smallest doc_id reachable over links and ``kept``
    marks it. Null or wordless texts have an empty set and no link. Rows that
    repeat a doc_id count as one document. A row without a doc_id has no link,
    no component and is kept. Other columns are ignored.
    """
    sets = written(_sketches(documents.select("doc_id", "text"), words), "sketches")
    linked = sets.where("n_shingles > 0 and doc_id is not null")
    same = ["set_a", "set_b", "n_shingles"]
    classes = written(linked.groupBy(*same).agg(F.min_by(F.struct("doc_id", "sketch"), "doc_id").alias("c"))
                      .select(*same, F.col("c.doc_id").alias("class_id"), F.col("c.sketch").alias("sketch")), "classes")
    listed = written(_lists(classes, percent / 100), "lists")
    texts = documents.select("doc_id", "text")

    # Written before they are joined, so that Spark can split the rows of a frequent value or a large star.
    central = written(listed.groupBy("value").agg(F.max(F.struct("centrality", "class_id")).alias("c"))
                      .select("value", F.col("c.class_id").alias("centre")), "centres")
    around = written(listed.join(central, "value").select("class_id", "centre").distinct(), "around")
    best = Window.partitionBy("a").orderBy(F.desc("shared"), "b")
    stars = (_with_sketches(around.where("class_id <> centre").toDF("a", "b"), classes)
             .select("a", "b", F.size(F.array_intersect("sketch_a", "sketch_b")).alias("shared"),
                     F.least(F.size("sketch_a"), F.size("sketch_b")).alias("kept"))
             .where(F.col("shared") >= F.col("kept") * (least_shared(KEPT, percent / 100) / KEPT))
             .withColumn("_best", F.row_number().over(best)).where("_best = 1").select("a", "b"))
    parts = connected_components(_confirmed(stars, texts, words, percent))
    parts = parts.select(F.col("node").alias("class_id"), F.col("component").alias("part"))

    around = around.join(parts, "class_id", "left").withColumn("part", F.coalesce("part", "class_id"))
    loose = written(around.groupBy("centre").agg(F.min("part").alias("_low"), F.max("part").alias("_high"))
                    .where("_low < _high").select("centre"), "loose")
    open_stars = written(around.join(loose, "centre"), "open-stars")
    blocks = in_blocks(open_stars, ["centre"], "class_id", BLOCK_ROWS)
    blocks = (blocks.select("group_id", "class_id", "part")
              .join(classes.select("class_id", "n_shingles", "sketch"), "class_id"))
    near = for_each_group(blocks, _near_by_sketch(percent / 100), "group_id long, class_id long, part long")
    near = near.join(texts.withColumnRenamed("doc_id", "class_id"), "class_id")
    bridges = for_each_group(near, _linked_parts(words, percent), "a long, b long")

    wider = connected_components(bridges).select(F.col("node").alias("part"), "component")
    parts = classes.join(parts, "class_id", "left").withColumn("part", F.coalesce("part", "class_id"))
    classes = (parts.join(wider, "part", "left")
               .select(*same, F.coalesce("component", "part").alias("component_id")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (sets.drop("sketch").join(classes, same, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _sketches(documents: DataFrame, words: int) -> DataFrame:
    """Set size, two 64-bit fingerprints of the whole set, and the smallest hashes of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, kept = [], [], []
            for found in word_hashes(batch["text"].to_pylist()):
                values = shingle_set(found, words)
                sizes.append(len(values))
                prints.append((values.sum(dtype=np.uint64), mix(values ^ np.uint64(len(values))).sum(dtype=np.uint64)))
                kept.append(values[:KEPT].view(np.int64))
            a, b = np.array(prints, dtype=np.uint64).reshape(-1, 2).view(np.int64).T
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in kept])]).astype(np.int32)
            flat = np.concatenate(kept) if kept else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "set_a": np.ascontiguousarray(a),
                "set_b": np.ascontiguousarray(b), "sketch": pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))})

    return documents.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>")


def _lists(classes: DataFrame, similarity: float) -> DataFrame:
    """``(value, class_id, centrality)``: the lists that each class enters.

    With m retained values of which at least c are shared, one of the m - c + 1
    rarest is shared. Values that one class alone retains are the rarest and
    list nobody, so most classes enter no list at all.
    """
    low = least_shared(LISTED, similarity)
    values = classes.select("class_id", F.least("n_shingles", F.lit(LISTED)).alias("m"),
                            F.explode(F.slice("sketch", 1, LISTED)).alias("value"))
    common = written(values.groupBy("value").agg(F.count(F.lit(1)).alias("classes")).where("classes > 1"), "common-values")
    own = (values.join(common, "value").groupBy("class_id", "m")
           .agg(F.sort_array(F.collect_list(F.struct("classes", "value"))).alias("shared"),
                F.sum(F.log2("classes")).alias("centrality")))
    needed = F.when(F.col("m") <= int(LISTED * similarity), F.ceil(F.col("m") * similarity - 1e-9)).otherwise(F.lit(low))
    rarest = (F.size("shared") - needed + 1).cast("int")
    return (own.withColumn("rarest", rarest).where("rarest > 0")
            .select("class_id", "centrality", F.explode(F.slice("shared", F.lit(1), F.col("rarest"))).alias("v"))
            .select("v.value", "class_id", "centrality"))


def _with_sketches(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    a = classes.select(F.col("class_id").alias("a"), F.col("sketch").alias("sketch_a"))
    b = classes.select(F.col("class_id").alias("b"), F.col("sketch").alias("sketch_b"))
    return pairs.join(a, "a").join(b, "b")


def _near_by_sketch(similarity: float):
    """Members of a group that may be linked to one in another component, by their sketches."""
    def compare(group: pa.Table) -> dict[str, np.ndarray] | None:
        lists = group["sketch"].combine_chunks()
        shared = _shared(np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy())
        whole = group["n_shingles"].to_numpy()
        # The union of two sets as similar as asked, the part of it that both sketches cover, and its spread.
        union = (whole[:, None] + whole[None, :]) / (1 + similarity)
        seen = np.minimum(KEPT, union)
        spread = np.sqrt(similarity * (1 - similarity) / seen * (1 - seen / np.maximum(union, 2)))
        near = _across(group) & (shared >= np.floor(seen * (similarity - SLACK * spread)) - 1)
        found = np.flatnonzero(near.any(axis=0))
        return {k: group[k].to_numpy()[found] for k in ("group_id", "class_id", "part")} if len(found) else None

    return compare


def _linked_parts(words: int, percent: int):
    """One link for each two components of a group that hold similar texts, by their full sets."""
    def compare(group: pa.Table) -> dict[str, np.ndarray] | None:
        sets = [shingle_set(w, words) for w in word_hashes(group["text"].to_pylist())]
        sizes = np.array([len(s) for s in sets])
        shared = _shared(sizes, np.concatenate(sets))
        linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
        a, b = np.nonzero(np.triu(linked & (shared > 0) & _across(group), 1))
        if not len(a):
            return None
        part = group["part"].to_numpy()
        pairs = np.unique(np.sort(np.stack([part[a], part[b]]), axis=0), axis=1)
        return {"a": pairs[0], "b": pairs[1]}

    return compare


def _across(group: pa.Table) -> np.ndarray:
    part = group["part"].to_numpy()
    return part[:, None] != part[None, :]


def _shared(sizes: np.ndarray, values: np.ndarray, width: int = 8192) -> np.ndarray:
    """How many values each two of the sets share; the sets lie one after another in ``values``."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, value, times = np.unique(values, return_inverse=True, return_counts=True)
    often = times > 1
    column = np.cumsum(often) - 1
    mask = often[value]
    owner, column = owner[mask], column[value[mask]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sizes), len(sizes)), dtype=np.float32)
    for low in range(0, int(often.sum()), width):
        a, b = np.searchsorted(column, [low, low + width])
        held = np.zeros((len(sizes), width), dtype=np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        shared += held @ held.T
    return shared.astype(np.int64)


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs (a, b)`` that are similar enough on their full sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(word_hashes(batch["text_a"].to_pylist()), word_hashes(batch["text_b"].to_pylist())):
                a, b = shingle_set(a, words), shingle_set(b, words)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(both > 0 and 100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").mapInArrow(run, "a long, b long")

"""Near-duplicate embeddings by random-hyperplane signs.

Each of several tables hashes a vector to the signs of its products with a few
random hyperplanes. Vectors that agree in a table are compared exactly. With
16 signs and 24 tables a pair at cosine 0.98 goes unseen with a probability of
about 4 in 100,000, and a closer pair with less.

Equal vectors form one class and only classes are compared, so thousands of
copies cost as much as one. Large buckets are compared in blocks. A block
reports for each class how many vectors it is linked to and one link into its
local component, never its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .links import connected_components, for_each_group, in_blocks, matrix
from .shared import written
from .vectors import usable_vectors

TABLES = 24
SIGNS = 16
BLOCK_ROWS = 512


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors (vec_id, embedding, label)``.

    Vectors are linked if their labels are equal and not null and their cosine,
    in double precision, is at least ``min_cosine``. ``n_links`` counts the
    other rows linked directly, ``component_id`` is the smallest vec_id
    reachable and ``kept`` marks it. Vectors that are null, empty or zero, that
    hold a null or non-finite component, or whose length differs link with
    nothing. Rows without a vec_id have no link, no component and are kept.
    """
    signed = written(_signed(vectors.select("vec_id", "label", "embedding")), "signs")
    same = ["label", "print_a", "print_b"]
    one = F.struct("vec_id", "embedding", "signs")
    usable = signed.where("vec_id is not null and label is not null and signs is not null")
    classes = written(usable.groupBy(*same).agg(F.count(F.lit(1)).alias("copies"), F.min_by(one, "vec_id").alias("c"))
                      .select(*same, "copies", F.col("c.vec_id").alias("class_id"), "c.embedding", "c.signs"), "classes")

    buckets = classes.select("class_id", "label", F.size("embedding").alias("length"),
                             F.posexplode("signs").alias("table", "sign"))
    blocks = (in_blocks(buckets, ["table", "sign", "label", "length"], "class_id", BLOCK_ROWS)
              .select("group_id", "block", "block_pair", "table", "class_id")
              .join(classes.select("class_id", "copies", "embedding", "signs"), "class_id"))
    found = written(for_each_group(blocks, _linked(min_cosine), "class_id long, links long, nearest long"), "found")

    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("class_id").alias("a"), F.col("nearest").alias("b")))
    classes = (classes.select(*same, "class_id", "copies").join(links, "class_id", "left")
               .join(parts.withColumnRenamed("node", "class_id"), "class_id", "left")
               .select(*same, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "class_id").alias("component_id")))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return (signed.select("vec_id", *same).join(classes, same, "left")
            .select("vec_id", F.when(component.isNotNull(), F.col("n_links")).alias("n_links"),
                    component.alias("component_id"))
            .withColumn("n_links", F.coalesce("n_links", F.lit(0).cast("long")))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _signed(rows: DataFrame) -> DataFrame:
    """All rows; usable vectors with a 128-bit fingerprint and their hyperplane signs in each table."""
    bits = 1 << np.arange(SIGNS)
    schema = "vec_id long, label string, embedding array<double>, signs array<int>, print_a long, print_b long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = np.ones(len(batch), dtype=bool)
            for found, values in usable_vectors(batch["embedding"]):
                rest[found] = False
                planes = np.random.default_rng(values.shape[1]).standard_normal((values.shape[1], TABLES * SIGNS))
                signs = ((values @ planes > 0).reshape(-1, TABLES, SIGNS) @ bits).astype(np.int32)
                prints = b"".join(hashlib.blake2b(v.tobytes(), digest_size=16).digest() for v in values + 0.0)
                a, b = np.frombuffer(prints, dtype=np.int64).reshape(-1, 2).T
                yield _batch(batch.take(pa.array(found)), _lists(values), _lists(signs), pa.array(a), pa.array(b))
            left = batch.filter(pa.array(rest))
            none = [pa.nulls(len(left), t) for t in (pa.list_(pa.float64()), pa.list_(pa.int32()), pa.int64(), pa.int64())]
            yield _batch(left, *none)

    ids = rows.withColumn("vec_id", F.col("vec_id").cast("long")).withColumn("label", F.col("label").cast("string"))
    return ids.mapInArrow(run, schema)


def _batch(rows: pa.RecordBatch, embedding: pa.Array, signs: pa.Array, a: pa.Array, b: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"vec_id": rows["vec_id"], "label": rows["label"], "embedding": embedding,
                                       "signs": signs, "print_a": a, "print_b": b})


def _lists(values: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


def _linked(min_cosine: float):
    """Compare all members of one group, and count each link in the first table where its ends agree."""
    def compare(group: pa.Table) -> dict[str, np.ndarray] | None:
        ids, copies = group["class_id"].to_numpy(), group["copies"].to_numpy()
        values, signs = matrix(group["embedding"]), matrix(group["signs"])
        norms = np.sqrt(np.einsum("ij,ij->i", values, values))
        near = np.triu((values @ values.T) / (norms[:, None] * norms[None, :]) >= min_cosine - 1e-9, 1)
        if group["block_pair"][0].as_py():
            block = group["block"].to_numpy()
            near &= block[:, None] != block[None, :]
        a, b = np.nonzero(near)
        exact = np.einsum("ij,ij->i", values[a], values[b]) / (norms[a] * norms[b]) >= min_cosine
        a, b = a[exact], b[exact]
        if not len(a):
            return None
        lowest, before = ids.copy(), None
        while before is None or (lowest != before).any():
            before = lowest.copy()
            np.minimum.at(lowest, a, before[b])
            np.minimum.at(lowest, b, before[a])
        first = (signs[a] == signs[b]).argmax(axis=1) == group["table"][0].as_py()
        a, b = a[first], b[first]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        some = (links > 0) | (lowest != ids)
        return {"class_id": ids[some], "links": links[some].astype(np.int64), "nearest": lowest[some]}

    return compare

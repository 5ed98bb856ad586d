"""Nearest neighbours through learned partitions.

A bounded sample of the vectors is joined into a neighbour graph, the graph is
cut into equally large parts with few neighbours apart, and a softmax classifier
learns to tell a vector's part. Every row is then put into its most probable
part. A query goes to the most probable parts for it, as many as the sample
needs to find ``TARGET`` of its true neighbours, and is compared there with all
rows by the exact measure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .links import for_each_group, matrix
from .shared import written
from .vectors import usable_vectors

#: The classifier is fitted on at most this many vectors, taken in order of a hash of their id.
SAMPLE = 8_000
#: Vectors of the sample that are compared with all of it at once, which bounds the driver's memory.
FIT_ROWS = 500
#: Parts are 2 ** DEPTH.
DEPTH = 4
#: Share of the sample's true neighbours that routing has to reach.
TARGET = 0.95
#: Rows and queries of a part are dealt into blocks of about these sizes.
BLOCK_ROWS, BLOCK_QUERIES = 4_096, 1_024


@dataclass(frozen=True)
class Router:
    """Softmax weights over parts, and how many parts a query visits."""

    weights: np.ndarray
    visits: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, most probable first."""
        return np.argsort(-(_unit(vectors) @ self.weights), axis=1, kind="stable")


def fit_router(sample: np.ndarray, k: int) -> Router:
    """Learn the parts from a sample and measure how many a query must visit."""
    near = np.concatenate([_nearest_of(sample, first, k) for first in range(0, len(sample), FIT_ROWS)])
    parts = np.zeros(len(sample), dtype=np.int64)
    for _ in range(DEPTH):
        halves = np.zeros(len(sample), dtype=np.int64)
        for part in np.unique(parts):
            members = np.flatnonzero(parts == part)
            halves[members] = _halved(members, near)
        parts = 2 * parts + halves
    router = Router(_softmax(_unit(sample), parts, 1 << DEPTH), 1 << DEPTH)
    order = router.ranked(sample)
    place = np.argsort(order, axis=1)  # of each part in a query's ranking
    own = order[:, 0]
    needed = np.take_along_axis(place, own[near], axis=1)
    reached = np.cumsum(np.bincount(needed.ravel(), minlength=1 << DEPTH)) / needed.size
    return Router(router.weights, int(np.searchsorted(reached, TARGET) + 1))


def _nearest_of(sample: np.ndarray, first: int, k: int) -> np.ndarray:
    """The k nearest others of ``FIT_ROWS`` vectors from ``first`` on."""
    products = sample[first:first + FIT_ROWS] @ sample.T
    own = np.arange(len(products))
    products[own, first + own] = -np.inf
    return np.argpartition(products, -k, axis=1)[:, -k:].copy()  # not a view that keeps the whole array


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _halved(members: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Cut the graph among ``members`` into equal halves: smooth random values over the graph, split at the median."""
    place = np.full(len(near), -1)
    place[members] = np.arange(len(members))
    links = place[near[members]]
    inside = links >= 0
    degree = np.maximum(inside.sum(axis=1), 1)
    value = np.random.default_rng(len(members)).standard_normal(len(members))
    for _ in range(60):
        pulled = np.where(inside, value[links], 0).sum(axis=1) / degree
        pushed = np.bincount(links[inside], np.repeat(value, inside.sum(axis=1)), len(members))
        value = value + pulled + pushed / np.maximum(np.bincount(links[inside], minlength=len(members)), 1)
        value -= value.mean()
        value /= np.abs(value).max() or 1
    halves = np.zeros(len(members), dtype=np.int64)
    halves[np.argsort(value, kind="stable")[len(members) // 2:]] = 1
    return halves


def _softmax(vectors: np.ndarray, parts: np.ndarray, n: int, steps: int = 300) -> np.ndarray:
    """Weights of a linear softmax classifier, by gradient descent with momentum."""
    weights, speed = np.zeros((vectors.shape[1], n)), np.zeros((vectors.shape[1], n))
    truth = np.eye(n)[parts]
    for _ in range(steps):
        scores = vectors @ weights
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + vectors.T @ (truth - chance) / len(vectors)
        weights += 5.0 * speed
    return weights


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k rows with the largest inner product found for each query.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``. A query's own
    vec_id is no candidate; ties go to the smaller vec_id. Rows without a
    vec_id and vectors that are null, empty or zero, or hold a null or
    non-finite component take no part. Vectors of other lengths than the most
    common one of the sample are compared in a part of their own.
    """
    rows, asked = (df.where("vec_id is not null").select("vec_id", "embedding") for df in (vectors, queries))
    sample = rows.where("embedding is not null").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE)
    found = list(usable_vectors(sample.select("embedding").toArrow()["embedding"].combine_chunks()))
    fit = max((v for _, v in found), key=len, default=np.zeros((0, 0)))
    router = fit_router(fit, k) if len(fit) > 50 * k else Router(np.zeros((fit.shape[1], 1)), 1)

    base = written(_routed(rows, router, 1), "parts")
    wanted = written(_routed(asked, router, router.visits), "queries")
    blocks = (base.groupBy("length", "part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("row_blocks"))
              .join(wanted.groupBy("length", "part")
                    .agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).cast("int").alias("query_blocks")), ["length", "part"]))
    base, wanted = base.join(F.broadcast(blocks), ["length", "part"]), wanted.join(F.broadcast(blocks), ["length", "part"])
    mine, other = F.pmod(F.xxhash64("vec_id"), "row_blocks"), F.sequence(F.lit(0), F.col("query_blocks") - 1)
    base = base.select("*", mine.cast("int").alias("row"), F.explode(other).alias("query"), F.lit(False).alias("asks"))
    mine, other = F.pmod(F.xxhash64("vec_id"), "query_blocks"), F.sequence(F.lit(0), F.col("row_blocks") - 1)
    wanted = wanted.select("*", mine.cast("int").alias("query"), F.explode(other).alias("row"), F.lit(True).alias("asks"))
    met = (base.unionByName(wanted)
           .select(F.xxhash64("length", "part", "row", "query").alias("group_id"), "asks", "vec_id", "embedding"))
    best = for_each_group(met, _best(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _routed(rows: DataFrame, router: Router, visits: int) -> DataFrame:
    """Each usable vector with its ``visits`` most probable parts, one row for each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, values in usable_vectors(batch["embedding"]):
                known = values.shape[1] == len(router.weights)
                parts = router.ranked(values)[:, :visits] if known else np.zeros((len(values), 1), dtype=np.int64)
                taken = np.repeat(np.arange(len(values)), parts.shape[1])
                offsets = np.arange(len(taken) + 1, dtype=np.int32) * values.shape[1]
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch["vec_id"].take(pa.array(found[taken])),
                    "embedding": pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[taken].ravel())),
                    "length": np.full(len(taken), values.shape[1], dtype=np.int32),
                    "part": parts.ravel().astype(np.int32)})

    return (rows.withColumn("vec_id", F.col("vec_id").cast("long"))
            .mapInArrow(run, "vec_id long, embedding array<double>, length int, part int"))


def _best(k: int):
    """The k best rows of a group for each of its queries."""
    def compare(group: pa.Table) -> dict[str, np.ndarray] | None:
        asks, ids, values = group["asks"].to_numpy(), group["vec_id"].to_numpy(), matrix(group["embedding"])
        queries, rows = np.flatnonzero(asks), np.flatnonzero(~asks)
        if not len(queries) or not len(rows):
            return None
        products = values[queries] @ values[rows].T
        products[ids[queries][:, None] == ids[rows][None, :]] = -np.inf
        out = []
        for query, product in zip(queries, products):
            last = np.partition(product, -k)[-k] if len(product) > k else -np.inf
            # Matrix products may differ in the last digits between equal vectors; the kept scores are computed alike.
            close = rows[(product >= last - 1e-9 * max(1.0, abs(last) if np.isfinite(last) else 1.0)) & (product > -np.inf)]
            score = (values[close] * values[query]).sum(axis=1)
            best = np.lexsort((ids[close], -score))[:k]
            out.append((np.full(len(best), ids[query]), ids[close][best], score[best]))
        return dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out))))

    return compare

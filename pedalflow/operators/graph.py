"""Station importance in the trip-flow graph by a damped random walk (PageRank).

Edges are trip counts between stations, aggregated from the trips once,
hash-partitioned by source station and checkpointed. Stations without
out-edges jump uniformly, which is the same as the teleport; in that case
the scores are the normalised solution x / sum(x) of

    x = (1 - d) / n + d * P' x

where P' drops the rows of stations without out-edges, so no iteration needs
a global sum. Each step joins the edges to the current values (one row per
station; stations without in-edges stand at (1 - d) / n) and sums per
target. The edges stay in place, partitioned by source; only the station
values and the partially summed contributions move. A chunk of steps runs
as one job; values are checkpointed after each chunk, and iteration stops
when the largest relative change over a chunk is below the tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_context_checkpoint


EDGES_PER_PARTITION = 500_000


def flow_edges(trips: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: trips from each station to each station, round trips included."""
    return (trips.groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def station_flow_rank(trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-7,
                      max_iterations: int = 1000, check_every: int = 10) -> DataFrame:
    """``(station_id, score)`` with scores summing to 1."""
    spark = trips.sparkSession
    ensure_context_checkpoint(spark)
    edges = flow_edges(trips)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    edges = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    edges = edges.checkpoint()
    # Size the loop's partitions by the edge count (about half a million edges each).
    partitions = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")),
                            -(-edges.count() // EDGES_PER_PARTITION)))
    edges = edges.repartition(partitions, "src").checkpoint()
    nodes = (edges.select(F.col("src").alias("station_id")).union(edges.select(F.col("dst").alias("station_id")))
             .distinct().checkpoint())
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "station_id string, score double")
    base = (1.0 - damping) / n

    def step(x: DataFrame) -> DataFrame:
        side = x.select(F.col("station_id").alias("src"), F.col("x").alias("_x")).hint("shuffle_hash")
        joined = edges.join(side, "src", "left")
        return (joined.groupBy(F.col("dst").alias("station_id"))
                .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("p") * F.coalesce("_x", F.lit(base))))
                     .alias("x")))

    x = edges.select(F.col("dst").alias("station_id")).distinct().select("station_id", F.lit(base).alias("x"))
    # Each chunk is a fixed chain of small steps; re-planning it at every stage boundary costs
    # more than it saves, so adaptive execution is paused for the loop and the shuffle width
    # follows the edge partitions; both settings are restored after.
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        done = 0
        while done < max_iterations:
            previous = x
            for _ in range(check_every):
                x = step(x)
            x = x.checkpoint()
            done += check_every
            change = (x.join(previous.withColumnRenamed("x", "_old"), "station_id")
                      .agg(F.max(F.abs(F.col("x") - F.col("_old")) / F.col("x")).alias("d")).first()["d"])
            if change is not None and change < tolerance:
                break
        else:
            raise RuntimeError(f"flow rank did not settle within {max_iterations} steps")
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    values = nodes.join(x, "station_id", "left").select("station_id", F.coalesce("x", F.lit(base)).alias("x"))
    total = values.agg(F.sum("x")).first()[0]
    return values.select("station_id", (F.col("x") / F.lit(total)).alias("score"))

"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked. They start in random shards. In each
round every group that is spread over several shards picks one of them, likely
one that holds much of it, and gathers there. A shard takes in as many rows as it
has room for and sends away itself, so groups can swap places between full
shards. Rounds end when they bring no more documents together; then all other
documents fill the shards up to exactly equal counts. Only built-in Spark
functions are used. What the driver sees is one row for each pair of shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import numbered, written

#: Linked documents fill at most this share of a shard while they move, unless they are more than that.
FILL = 0.97
#: Groups up to this share of a shard move as a whole; documents of larger ones move one by one.
WHOLE = 0.02
#: Rounds in a row without gain after which no move is left; each draws its moves anew.
IDLE_ROUNDS = 3


def even_shards(documents: DataFrame, shards: int = 24) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``documents (doc_id, text)``.

    Shards differ by one row at most, and slots count from 0 without a gap in
    each. ``size`` is the UTF-8 length of the text plus 8. A null text counts as
    empty, and rows may repeat. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    items = written(documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                                     F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("link")), "items")
    rows = items.count()
    columns = ["doc_id", "size", "text_crc32", "link"]
    groups = items.groupBy("link").agg(F.count(F.lit(1)).alias("group_rows")).where("group_rows > 1")
    single = items.join(groups, "link", "left_anti").select(*columns)
    each = F.xxhash64("doc_id", "link")
    unit = F.when(F.col("group_rows") <= rows / shards * WHOLE, F.col("link")).otherwise(each)
    linked = _gathered(items.join(groups, "link").withColumn("unit", unit), rows / shards, shards)

    # Linked documents keep their places up to the shard's exact count; the rest fills what is left.
    wanted = [rows // shards + (shard < rows % shards) for shard in range(shards)]
    # Units are numbered as a whole, so that those beyond the count stay together too.
    placed = written(numbered(linked, ["shard"], F.lit(0), F.col("unit"), rows, "slot"), "placed")
    stays = F.col("slot") < _of(wanted, F.col("shard"))
    rest = written(single.withColumn("unit", each).unionByName(placed.where(~stays).select(*columns, "unit")), "rest")
    held = {row["shard"]: row["count"] for row in placed.where(stays).groupBy("shard").count().collect()}
    held_rows = [held.get(shard, 0) for shard in range(shards)]
    starts = [sum(wanted[:shard]) - sum(held_rows[:shard]) for shard in range(shards)]
    rest = written(numbered(rest, [], F.lit(0), F.col("unit"), rows, "_place"), "places")
    shard = sum(((F.col("_place") >= start).cast("int") for start in starts[1:]), F.lit(0))
    rest = (rest.withColumn("shard", shard)
            .withColumn("slot", F.col("_place") - _of(starts, F.col("shard")) + _of(held_rows, F.col("shard"))))
    out = ["doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")]
    return placed.where(stays).select(*out).unionByName(rest.select(*out))


def _of(values: list, shard: Column) -> Column:
    """The value for a shard."""
    return F.element_at(F.array(*map(F.lit, values)), shard + 1)


def _chance(*columns: Column) -> Column:
    """A number from 0 to 1 that depends on the columns alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 20)) / float(1 << 20)


def _shares(asked: dict[tuple[int, int], int], room: list[float]) -> list[float]:
    """The share of the rows ``asked`` to move from one shard to another that each shard takes in.

    No shard takes in more than its ``room`` and what it sends away.
    """
    shares = [1.0] * len(room)
    while True:
        free, into = list(room), [0.0] * len(room)
        for (source, target), rows in asked.items():
            free[source] += rows * shares[target]
            into[target] += rows * shares[target]
        new = [share * min(1.0, max(0.0, free[at]) / into[at]) if into[at] else share for at, share in enumerate(shares)]
        if max(old - share for old, share in zip(shares, new)) < 1e-4:
            return new
        shares = new


def _gathered(linked: DataFrame, share: float, shards: int) -> DataFrame:
    """Give linked documents a ``shard``, with as few groups as possible in several."""
    linked = written(linked.withColumn("shard", F.pmod(F.xxhash64("doc_id", "link"), F.lit(shards)).cast("int")), "linked")
    step = idle = together = 0
    while True:
        tally = written(linked.groupBy("link", "group_rows", "shard").agg(F.count(F.lit(1)).alias("here")), "tally")
        loads = {row["shard"]: row for row in tally.groupBy("shard").agg(
            F.sum("here").alias("rows"), F.sum(F.col("here") * F.col("here")).alias("together")).collect()}
        now = sum(row["together"] for row in loads.values())
        idle, together = (0, now) if now > together else (idle + 1, together)
        if idle == IDLE_ROUNDS:
            return linked
        held = [loads[shard]["rows"] if shard in loads else 0 for shard in range(shards)]
        quota = max(share * FILL, sum(held) / shards, 1)
        # Small groups move as a whole and may pick any of their shards; large ones pick the fullest that has room, if one has.
        small = F.col("group_rows") <= share * WHOLE
        weight = F.col("here") * F.when(small, _chance(F.col("link"), F.col("shard"), F.lit(step))).otherwise(1.0)
        order = F.struct(weight.alias("weight"), F.xxhash64("link", "shard").alias("tie"), "shard")
        roomy = [shard for shard in range(shards) if quota - held[shard] >= 1] or list(range(shards))
        best = (tally.where("here < group_rows").where(small | F.col("shard").isin(roomy))
                .groupBy("link").agg(F.max(order).alias("best")))
        moves = (tally.join(best, "link").where(order < F.col("best"))
                 .select("link", "shard", "here", F.col("best.shard").alias("target")))
        asked = {(row["shard"], row["target"]): row["rows"]
                 for row in moves.groupBy("shard", "target").agg(F.sum("here").alias("rows")).collect()}
        if not asked:
            return linked
        taken = _shares(asked, [quota - rows for rows in held])
        moved = F.when(_chance(F.col("unit"), F.lit(step)) < _of(taken, F.col("target")), F.col("target"))
        linked = written(linked.join(moves.drop("here"), ["link", "shard"], "left")
                         .withColumn("shard", F.coalesce(moved, "shard")).drop("target"), "linked")
        step += 1

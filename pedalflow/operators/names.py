"""Station names that differ only by a typing error.

Two names at most two edits apart share at least one of three parts: two
edits can't touch all three. So each name is cut into three parts, names are
joined on an equal part near its place, and only those pairs are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
PARTS = MAX_EDITS + 1


def name_uses(trips: DataFrame) -> DataFrame:
    """``(name, station_id, uses)``: how many trip ends bear each name under each id, NULL ids included."""
    ends = F.array(*(F.struct(F.col(f"{end}_station_name").alias("name"), F.col(f"{end}_station_id").alias("station_id"))
                     for end in ("start", "end")))
    return (trips.select(F.inline(ends)).where("name is not null and name <> ''")
            .groupBy("name", "station_id").agg(F.count(F.lit(1)).alias("uses")))


def _cut(length: Column, part: Column) -> Column:
    """Where a part of a name of some length begins, counted from 0."""
    return F.floor(length * part / PARTS).cast("int")


def close_names(names: DataFrame) -> DataFrame:
    """``(name_a, name_b, distance)`` for all pairs of different names 1 or 2 edits apart, ``name_a`` the smaller."""
    parts = F.sequence(F.lit(0), F.lit(PARTS - 1))
    shifts = F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))
    own = names.select(F.col("name").alias("_own"), F.length("name").alias("_length"), F.explode(parts).alias("_part"))
    begin, end = _cut(F.col("_length"), F.col("_part")), _cut(F.col("_length"), F.col("_part") + 1)
    own = own.select("_own", "_length", "_part", F.substring("_own", begin + 1, end - begin).alias("_text"))

    # The other name may be up to two characters longer or shorter, and the part may have moved as far.
    other = (names.select(F.col("name").alias("_other"), F.explode(shifts).alias("_longer"))
             .select("_other", (F.length("_other") + F.col("_longer")).alias("_length")).where("_length > 0")
             .select("*", F.explode(parts).alias("_part")).select("*", F.explode(shifts).alias("_moved")))
    begin, end = _cut(F.col("_length"), F.col("_part")), _cut(F.col("_length"), F.col("_part") + 1)
    place = begin + F.col("_moved")
    other = (other.where((place >= 0) & (place + end - begin <= F.length("_other")))
             .select("_other", "_length", "_part", F.substring("_other", place + 1, end - begin).alias("_text"))
             .distinct())
    pairs = (own.join(other, ["_length", "_part", "_text"]).where("_own <> _other")
             .select(F.least("_own", "_other").alias("name_a"), F.greatest("_own", "_other").alias("name_b")).distinct())
    distance = F.levenshtein("name_a", "name_b", MAX_EDITS)
    return pairs.withColumn("distance", distance).where("distance > 0")


def station_name_typos(uses: DataFrame) -> DataFrame:
    """Pairs of names 1 or 2 edits apart, with how often each is used and how many station ids bear both.

    ``uses`` comes from :func:`name_uses`. Case, spaces and accents count as characters.
    """
    totals = uses.groupBy("name").agg(F.sum("uses").alias("uses"))
    pairs = close_names(totals.select("name"))
    ids = uses.where("station_id is not null").select("name", "station_id")
    shared = (pairs.join(ids.withColumnRenamed("name", "name_a"), "name_a")
              .join(ids.withColumnRenamed("name", "name_b"), ["name_b", "station_id"])
              .groupBy("name_a", "name_b").agg(F.count(F.lit(1)).alias("shared_ids")))
    for side in ("a", "b"):
        pairs = pairs.join(totals.select(F.col("name").alias(f"name_{side}"), F.col("uses").alias(f"uses_{side}")),
                           f"name_{side}")
    return (pairs.join(shared, ["name_a", "name_b"], "left")
            .select("name_a", "name_b", "distance", "uses_a", "uses_b",
                    F.coalesce("shared_ids", F.lit(0).cast("bigint")).alias("shared_ids")))

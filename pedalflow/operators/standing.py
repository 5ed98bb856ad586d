"""How long bikes stand at a station until a rider takes them.

Each station and bike type has a queue: the end of a trip adds a bike, the
start of a trip takes the one that has stood longest. The k-th start that
finds a bike takes the k-th bike that arrived, so no queue has to be played
through: arrivals and starts are numbered, and equal numbers belong together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import calendar_date, micros_between

QUEUE = ["station_id", "bike_type"]


def bike_standing_times(trips: DataFrame) -> DataFrame:
    """One row per trip end: when its bike arrived, when one was taken for it, and the seconds between.

    Starts that find no bike change nothing: with ``balance`` as arrivals less
    starts so far, those are the starts at which the balance reaches a new low
    below zero. At the same moment ends come before starts. Running counts are
    taken within a day and then over days, so that a busy station's events
    spread over many tasks. Bikes that nobody takes have NULL in ``left_at``.
    Ends and starts without a time count as the first of their queue and are not listed.
    """
    end = F.struct(F.col("end_station_id").alias("station_id"), F.col("rideable_type").alias("bike_type"),
                   F.col("ended_at").alias("at"), F.lit(0).alias("start"))
    start = F.struct(F.col("start_station_id").alias("station_id"), F.col("rideable_type").alias("bike_type"),
                     F.col("started_at").alias("at"), F.lit(1).alias("start"))
    # Both uses of the events need the same rows, without NULL in a key, for Spark to shuffle them only once.
    first_day = F.lit("0001-01-01").cast("date")
    events = (trips.select(F.inline(F.array(end, start))).where("station_id is not null and bike_type is not null")
              .withColumn("day", F.coalesce(calendar_date("at"), first_day)))

    inside = Window.partitionBy(*QUEUE, "day").orderBy("at", "start")
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    none = F.lit(0).cast("bigint")
    events = (events.withColumns({"starts": F.sum("start").over(so_far), "ends": F.sum(1 - F.col("start")).over(so_far)})
              .withColumn("balance", F.col("ends") - F.col("starts")))

    days = events.groupBy(*QUEUE, "day").agg(F.max("starts").alias("day_starts"), F.max("ends").alias("day_ends"),
                                             F.min("balance").alias("day_low"))
    earlier = Window.partitionBy(*QUEUE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (days.withColumn("starts_before", F.coalesce(F.sum("day_starts").over(earlier), none))
            .withColumn("ends_before", F.coalesce(F.sum("day_ends").over(earlier), none))
            .withColumn("balance_before", F.col("ends_before") - F.col("starts_before"))
            .withColumn("low_before", F.least(none, F.min(F.col("balance_before") + F.col("day_low")).over(earlier)))
            .select(*QUEUE, "day", "starts_before", "ends_before", "balance_before", "low_before"))

    # A start that sets a new low found no bike; the depth of the low is the number of such starts.
    day_low = F.min("balance").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    balance = F.col("balance_before") + F.col("balance")
    previous_low = F.least("low_before", F.col("balance_before") + F.col("day_low"))
    arrival = F.col("ends_before") + F.col("ends")
    departure = F.col("starts_before") + F.col("starts") + previous_low
    numbered = (events.withColumn("day_low", day_low).join(days, [*QUEUE, "day"])
                .where(F.col("at").isNotNull() & ((F.col("start") == 0) | (balance >= previous_low)))
                .select(*QUEUE, "at", "start", F.when(F.col("start") == 0, arrival).otherwise(departure).alias("k")))
    # After an arrival comes the start with its number, if there is one.
    left_at = F.lead("at").over(Window.partitionBy(*QUEUE, "k").orderBy("start"))
    return (numbered.withColumn("left_at", left_at).where("start = 0")
            .select(*QUEUE, F.col("at").alias("arrived_at"), "left_at",
                    (micros_between("at", "left_at") / 1_000_000).alias("seconds")))

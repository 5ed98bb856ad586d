"""Stored daily summaries of trips that answer questions about any range of dates.

Each date has one row with two mergeable sketches, of its ride ids and of its
trips' durations. A sketch's size has a fixed bound however many trips it has
seen. A new date adds its own row; no earlier trip is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import calendar_date, micros_between

# 2^14 registers: distinct counts are off by less than 1 % in two cases of three.
ID_BITS = 14
# Ranks of percentiles are off by well under 1 % of the rows.
DURATION_ITEMS = 800
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_summaries(trips: DataFrame) -> DataFrame:
    """``(date, ids, durations)``: one row of sketches for each start date of the trips."""
    seconds = micros_between("started_at", "ended_at") / 1_000_000
    return (trips.groupBy(calendar_date("started_at").alias("date"))
            .agg(F.hll_sketch_agg("ride_id", ID_BITS).alias("ids"),
                 F.kll_sketch_agg_double(seconds, DURATION_ITEMS).alias("durations")))


def add_days(trips: DataFrame, path: str) -> None:
    """Store the summaries of whole dates at ``path``; dates that are there already are replaced."""
    (daily_summaries(trips).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))


def ranges_ending_daily(summaries: DataFrame, lengths: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """``(from_date, to_date)`` of each length, ending on every date that has a summary."""
    days = F.explode(F.array(*(F.lit(n) for n in lengths)))
    return (summaries.select(F.col("date").alias("to_date"), days.alias("_days"))
            .select(F.date_sub("to_date", F.col("_days") - 1).alias("from_date"), "to_date"))


def figures_by_range(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct rides and duration percentiles of each range of dates, both ends included.

    Ranges are spread to their dates and joined to the summaries by date. A range without trips has no row.
    """
    dates = ranges.distinct().withColumn("date", F.explode(F.sequence("from_date", "to_date")))
    merged = (dates.join(summaries, "date").groupBy("from_date", "to_date")
              .agg(F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("rides"),
                   F.kll_merge_agg_double("durations", DURATION_ITEMS).alias("_durations")))
    return merged.select("from_date", "to_date", "rides", *(
        F.kll_sketch_get_quantile_double("_durations", F.lit(p)).alias(name) for name, p in PERCENTILES.items()))

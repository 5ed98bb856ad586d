"""Table profiles: repeats, duplicate keys, NULL counts and approximate statistics.

All of them are aggregations with map-side partial aggregation, so a key
that holds a large share of the rows is combined inside each task before the
shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timefmt import seconds_between


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring in more than one row: ``rows`` and distinct full-row ``versions``.

    Only the rows of repeated keys are compared as a whole.
    """
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    versions = df.join(repeated.select(key), key, "left_semi").select(df.columns).distinct()
    return repeated.join(versions.groupBy(key).agg(F.count(F.lit(1)).alias("versions")), key)


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: NULLs, NaNs (floating columns), empty strings (text columns), distinct values.

    Each column is counted by value on its own, so only that column is read and shuffled.
    """
    def one(field: T.StructField) -> DataFrame:
        value, none = F.col("value"), F.lit(False)
        is_nan = F.isnan(value) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else none
        is_empty = value == "" if isinstance(field.dataType, T.StringType) else none
        counts = df.groupBy(F.col(f"`{field.name}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))

        def rows(condition) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

        return counts.agg(rows(value.isNull()).alias("nulls"), rows(is_nan).alias("nans"),
                          rows(is_empty).alias("empties"), F.count("value").alias("distinct_values")) \
            .select(F.lit(field.name).alias("column"), "nulls", "nans", "empties", "distinct_values")

    return reduce(DataFrame.unionByName, map(one, df.schema.fields))


def approx_distinct(raw: DataFrame, clean: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct values of ``column`` in the raw and the clean table (HyperLogLog++)."""
    raw_n = raw.agg(F.approx_count_distinct(column, rsd).alias("distinct_ids")).select(
        F.lit("raw").alias("scope"), "distinct_ids")
    clean_n = clean.agg(F.approx_count_distinct(column, rsd).alias("distinct_ids")).select(
        F.lit("clean").alias("scope"), "distinct_ids")
    return raw_n.unionByName(clean_n)


def duration_quantiles(trips: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate duration percentiles per bike type (Greenwald-Khanna sketches, merged per group)."""
    seconds = seconds_between("started_at", "ended_at").cast("double")
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    per_type = trips.groupBy(F.col("rideable_type").alias("bike_type")).agg(
        F.percentile_approx(seconds, probs, accuracy).alias("_q"))
    return per_type.select("bike_type", F.posexplode("_q").alias("_i", "seconds")).select(
        "bike_type", F.element_at(probs, F.col("_i") + 1).alias("p"), F.col("seconds").cast("double"))


def heavy_hitters(trips: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of the rows, with their counts.

    Counts are exact: a hash aggregate with partial combining handles a hot
    value without a skewed shuffle, and the total comes from the aggregated
    rows.
    """
    counts = trips.groupBy(F.col(column).alias("station_id")).agg(F.count(F.lit(1)).alias("rides"))
    total = F.sum("rides").over(Window.partitionBy())
    return (counts.withColumn("_total", total)
            .where(F.col("rides") >= F.lit(share) * F.col("_total")).drop("_total"))

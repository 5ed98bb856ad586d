"""Ridership reports over enriched (or clean) trips.

Each report is one scan with a partial (map-side) aggregate on a key of few
values, so the shuffle carries only per-task partial counts. Reports that need
a global total or bounds take it from the already-aggregated rows, whose count
is bounded by the key's domain, never from the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import calendar_date, hour_start, weekday_label, year_month


def _whole() -> Window:
    """A window over all rows; used only on aggregated rows of a bounded key domain."""
    return Window.partitionBy()


def ordered_small(df: DataFrame, *cols) -> DataFrame:
    """Sort a result whose size is bounded by a small key domain (days, hours, buckets).

    Such a result fits one task, so it is gathered into one partition and
    sorted there, which spares the sampling pass of a distributed range sort.
    """
    return df.coalesce(1).orderBy(*cols)


def rides_by_day(enriched: DataFrame) -> DataFrame:
    """Rows per day of the month of the start (months merge), ascending."""
    counts = enriched.groupBy(F.dayofmonth("started_at").alias("day")).agg(F.count("ride_id").alias("num_rides"))
    return ordered_small(counts, "day")


def rides_by_hour(enriched: DataFrame) -> DataFrame:
    counts = enriched.groupBy(F.hour("started_at").alias("hour")).agg(F.count("ride_id").alias("num_rides"))
    return ordered_small(counts, "hour")


def rides_by_weekday(enriched: DataFrame) -> DataFrame:
    """Rows per three-letter weekday label, sorted by the label as text."""
    counts = (enriched.groupBy(weekday_label("started_at").alias("day_of_week"))
              .agg(F.count("ride_id").alias("num_rides")))
    return ordered_small(counts, "day_of_week")


def rides_by_month(enriched: DataFrame) -> DataFrame:
    """Rows per calendar month (``yyyy-MM``); the number of months is the span of the data."""
    return (enriched.groupBy(year_month("started_at").alias("month"))
            .agg(F.count("ride_id").alias("num_rides")).orderBy("month"))


def weekday_hour_matrix(enriched: DataFrame) -> DataFrame:
    counts = (enriched.groupBy(weekday_label("started_at").alias("day_of_week"), F.hour("started_at").alias("hour"))
              .agg(F.count("ride_id").alias("num_rides")))
    return ordered_small(counts, "day_of_week", "hour")


def _share(df: DataFrame, column: str, label: str) -> DataFrame:
    counts = df.groupBy(F.col(column).alias(label)).agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(_whole())
    return counts.select(label, (F.col("_n") / total * 100).alias("percentage"))


def bike_type_share(enriched: DataFrame) -> DataFrame:
    """Percentage of rows per bike type: count / all rows * 100, unrounded."""
    return _share(enriched, "rideable_type", "bike_type")


def user_type_share(enriched: DataFrame) -> DataFrame:
    return _share(enriched, "member_casual", "user_type")


def temperature_bounds(enriched: DataFrame) -> DataFrame:
    """Lowest and highest ``avg_temp`` truncated toward zero."""
    t = F.col("avg_temp").cast("int")
    return enriched.agg(F.min(t).alias("min"), F.max(t).alias("max"))


def rides_by_temperature(enriched: DataFrame, buckets: int = 9) -> DataFrame:
    """Equal-width histogram of ``avg_temp`` between the truncated bounds.

    Bucket 0 holds values below the lower bound, ``buckets + 1`` values at or
    above the upper bound, and equal bounds give a NULL bucket. ``min_temp``
    and ``max_temp`` are the truncated values observed in each bucket.

    The trip rows are first counted per distinct ``avg_temp``; temperatures
    are rounded to two decimals inside a fixed range, so that table has a
    bounded number of rows and the bounds and buckets are computed on it.
    """
    per_value = enriched.groupBy("avg_temp").agg(F.count("ride_id").alias("_n"))
    v = F.col("avg_temp")
    lo = F.min(v.cast("int")).over(_whole())
    hi = F.max(v.cast("int")).over(_whole())
    with_bounds = per_value.select("avg_temp", "_n", lo.alias("_lo"), hi.alias("_hi"))
    lo, hi = F.col("_lo"), F.col("_hi")
    bucket = (F.when(lo == hi, F.lit(None).cast("bigint"))
              .when(v < lo, F.lit(0).cast("bigint"))
              .when(v >= hi, F.lit(buckets + 1).cast("bigint"))
              .otherwise((F.floor(F.lit(buckets) * (v - lo) / (hi - lo)) + 1).cast("bigint")))
    counts = (with_bounds.groupBy(bucket.alias("bucket"))
              .agg(F.min(v.cast("int")).alias("min_temp"), F.max(v.cast("int")).alias("max_temp"),
                   F.sum("_n").alias("num_rides")))
    return ordered_small(counts, "bucket")


def rides_by_temperature_and_user_type(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy(F.col("avg_temp").cast("int").alias("degree"),
                             F.col("member_casual").alias("user_type"))
            .agg(F.count(F.lit(1)).alias("num_rides")))


def trip_endpoints(enriched: DataFrame) -> DataFrame:
    """Two rows per trip row: its start and its end position."""
    points = F.array(
        F.struct(F.lit("start").alias("endpoint"), F.col("start_lng").alias("lng"), F.col("start_lat").alias("lat")),
        F.struct(F.lit("end").alias("endpoint"), F.col("end_lng").alias("lng"), F.col("end_lat").alias("lat")),
    )
    return enriched.select("ride_id", F.inline(points))


def endpoint_density(endpoints: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Points per endpoint kind and grid cell of ``cells_per_degree`` cells per degree."""
    k = F.lit(float(cells_per_degree))
    return (endpoints.groupBy("endpoint",
                              F.floor(F.col("lng") * k).cast("bigint").alias("cell_x"),
                              F.floor(F.col("lat") * k).cast("bigint").alias("cell_y"))
            .agg(F.count(F.lit(1)).alias("num_points")))


def member_share_by_hour(trips: DataFrame) -> DataFrame:
    return (trips.groupBy(F.hour("started_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.count_if(F.col("member_casual") == "member").alias("_m"))
            .select("hour", "rides", (F.col("_m") / F.col("rides")).alias("member_share"))
            .coalesce(1).orderBy("hour"))


def hourly_ride_weather(trips: DataFrame, hourly_weather: DataFrame, city: str = "nyc") -> DataFrame:
    """Rides per calendar hour with that hour's mean temperature for ``city`` (NULL if none).

    ``hourly_weather`` has one row per city and hour (see ``weather_one_per_hour``).
    Both sides are aggregated to one row per hour before the join.
    """
    rides = trips.groupBy(hour_start("started_at").alias("hour")).agg(F.count(F.lit(1)).alias("rides"))
    temps = hourly_weather.where(F.col("name") == city).select("hour", "temp")
    return rides.join(temps, "hour", "left").select("hour", "rides", "temp").orderBy("hour")


def daily_ride_weather(trips: DataFrame, hourly_weather: DataFrame, city: str = "nyc") -> DataFrame:
    rides = trips.groupBy(calendar_date("started_at").alias("ride_date")).agg(F.count(F.lit(1)).alias("rides"))
    temps = (hourly_weather.where(F.col("name") == city)
             .groupBy(calendar_date("hour").alias("ride_date"))
             .agg(F.avg("temp").alias("mean_temp"), F.min("temp").alias("min_temp"),
                  F.max("temp").alias("max_temp")))
    return (rides.join(temps, "ride_date", "left")
            .select("ride_date", "rides", "mean_temp", "min_temp", "max_temp").orderBy("ride_date"))


def report_rows(name: str, report: DataFrame, label_col: str, value_col: str) -> DataFrame:
    """A report as ``(report, label, value)`` rows for a combined long table."""
    return report.select(F.lit(name).alias("report"), F.col(label_col).cast("string").alias("label"),
                         F.col(value_col).cast("double").alias("value"))


def report_batch(enriched: DataFrame, buckets: int = 9) -> dict[str, DataFrame]:
    """The six ridership reports over one enriched input, in their run order."""
    return {
        "rides_by_temperature": rides_by_temperature(enriched, buckets),
        "rides_by_day": rides_by_day(enriched),
        "rides_by_hour": rides_by_hour(enriched),
        "rides_by_weekday": rides_by_weekday(enriched),
        "bike_type_share": bike_type_share(enriched),
        "user_type_share": user_type_share(enriched),
    }


REPORT_COLUMNS = {
    "rides_by_temperature": ("bucket", "num_rides"),
    "rides_by_day": ("day", "num_rides"),
    "rides_by_hour": ("hour", "num_rides"),
    "rides_by_weekday": ("day_of_week", "num_rides"),
    "bike_type_share": ("bike_type", "percentage"),
    "user_type_share": ("user_type", "percentage"),
}


def report_batch_long(enriched: DataFrame, buckets: int = 9) -> DataFrame:
    parts = [report_rows(name, df, *REPORT_COLUMNS[name]) for name, df in report_batch(enriched, buckets).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

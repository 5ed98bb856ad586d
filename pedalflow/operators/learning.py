"""Models over trips with Spark MLlib: station areas, rider type, trip length and demand.

Feature preparation is built-in expressions; fitting uses MLlib's
distributed estimators (k-means, logistic and linear regression), whose
per-iteration work is a tree aggregation over partitions. Results are
reported on rows held out from fitting.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import calendar_date, hour_start, micros_between


def station_centres(trips: DataFrame) -> DataFrame:
    """``(station_id, lat, lng)`` by the median over both ends of trips, which wrong positions don't distort."""
    ends = [trips.select(F.col(f"{end}_station_id").alias("station_id"), F.col(f"{end}_lat").alias("lat"),
                         F.col(f"{end}_lng").alias("lng")) for end in ("start", "end")]
    return (ends[0].unionByName(ends[1]).groupBy("station_id")
            .agg(F.percentile_approx("lat", 0.5).alias("lat"), F.percentile_approx("lng", 0.5).alias("lng")))


def station_location_clusters(centres: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Assign each station (one row per id with ``lat``, ``lng``) to one of ``k`` areas by k-means.

    Longitudes are scaled by latitude, so that distances are those on the ground.
    """
    flat = centres.withColumn("_east", F.col("lng") * F.cos(F.radians("lat")))
    features = VectorAssembler(inputCols=["lat", "_east"], outputCol="features").transform(flat)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    return model.transform(features).select(*centres.columns, "cluster")


def _categorical(columns: list[str]) -> list:
    """One indexer for all columns, so their values are counted in one pass."""
    indexed, encoded = [f"{c}_ix" for c in columns], [f"{c}_vec" for c in columns]
    return [StringIndexer(inputCols=columns, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep")]


def trip_features(trips: DataFrame) -> DataFrame:
    return trips.select(
        "*",
        F.hour("started_at").cast("string").alias("start_hour"),
        F.dayofweek("started_at").cast("string").alias("weekday"),
        (micros_between("started_at", "ended_at") / 6e7).alias("minutes"),
    )


def _metrics(rows: list[tuple[str, float]]) -> list[tuple[str, float]]:
    return [(name, float(value)) for name, value in rows]


def rider_type_classifier(trips: DataFrame, seed: int = 7) -> DataFrame:
    """Logistic regression of member vs casual; ``(metric, value)`` on held-out trips."""
    spark = trips.sparkSession
    data = trip_features(trips).withColumn(
        "label", (F.col("member_casual") == "member").cast("double")).withColumn(
        "log_minutes", F.log1p(F.greatest(F.col("minutes"), F.lit(0.0))))
    cats = ["start_hour", "weekday", "start_station_id", "end_station_id", "rideable_type"]
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + ["log_minutes"], outputCol="features")
    pipeline = Pipeline(stages=_categorical(cats) + [assembler, LogisticRegression(maxIter=50, regParam=0.01)])
    train, test = data.randomSplit([0.8, 0.2], seed=seed)
    model = pipeline.fit(train)
    scored = model.transform(test)
    stats = scored.agg(F.count(F.lit(1)).alias("n"),
                       F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                       F.avg("label").alias("member_share")).first()
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    majority = max(stats["member_share"] or 0.0, 1 - (stats["member_share"] or 0.0))
    rows = _metrics([("test_rows", stats["n"]), ("accuracy", stats["accuracy"] or 0.0),
                     ("majority_baseline", majority), ("area_under_roc", auc)])
    return spark.createDataFrame(rows, "metric string, value double")


def ride_duration_model(enriched: DataFrame, seed: int = 7) -> DataFrame:
    """Linear model of the logarithm of trip minutes from stations, hour, weekday, bike type and temperature.

    The logarithm keeps a few rides of many hours from ruling the fit. Errors
    are those of the logarithm too, next to those of always giving its mean.
    """
    spark = enriched.sparkSession
    data = trip_features(enriched).withColumn("label", F.log1p(F.greatest("minutes", F.lit(0.0))))
    cats = ["start_hour", "weekday", "start_station_id", "end_station_id", "rideable_type"]
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + ["avg_temp"], outputCol="features")
    pipeline = Pipeline(stages=_categorical(cats) + [assembler, LinearRegression(maxIter=50, regParam=0.01)])
    train, test = data.randomSplit([0.8, 0.2], seed=seed)
    scored = pipeline.fit(train).transform(test)
    mean = train.agg(F.avg("label")).first()[0] or 0.0
    error = F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2))
    stats = scored.agg(F.count(F.lit(1)).alias("n"), error.alias("rmse"),
                       F.sqrt(F.avg((F.col("label") - mean) ** 2)).alias("baseline")).first()
    r2 = 1 - (stats["rmse"] / stats["baseline"]) ** 2 if stats["baseline"] else 0.0
    rows = _metrics([("test_rows", stats["n"]), ("rmse_log_minutes", stats["rmse"] or 0.0), ("r2", r2),
                     ("baseline_rmse_log_minutes", stats["baseline"] or 0.0)])
    return spark.createDataFrame(rows, "metric string, value double")


def hourly_demand_forecast(trips: DataFrame, hourly_weather: DataFrame, holdout_days: int = 7,
                           city: str = "nyc") -> DataFrame:
    """Rides per start station and hour, fitted on earlier hours and forecast for the last days.

    Every hour from the first trip to the last counts for every station, hours
    without rides as zero. Hours without a reading get the mean temperature.
    Returns ``(station_id, hour, rides, forecast)`` for the held-out hours.
    """
    rides = (trips.groupBy(F.col("start_station_id").alias("station_id"), hour_start("started_at").alias("hour"))
             .agg(F.count(F.lit(1)).cast("double").alias("rides")))
    span = rides.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).first()
    if span["first"] is None:
        return trips.sparkSession.createDataFrame([], "station_id string, hour timestamp_ntz, rides double, forecast double")
    hours = F.sequence(*(F.lit(str(span[c])).cast("timestamp_ntz") for c in ("first", "last")), F.expr("INTERVAL 1 HOUR"))
    grid = rides.select("station_id").distinct().select("station_id", F.explode(hours).alias("hour"))
    temps = hourly_weather.where(F.col("name") == city).select("hour", "temp")
    mean = temps.agg(F.avg("temp")).first()[0] or 0.0
    data = (grid.join(rides, ["station_id", "hour"], "left").fillna(0.0, "rides").join(temps, "hour", "left")
            .fillna(mean, "temp")
            .withColumn("start_hour", F.hour("hour").cast("string"))
            .withColumn("weekday", F.dayofweek("hour").cast("string"))
            .withColumn("day", calendar_date("hour")))
    cut = F.date_sub(F.lit(span["last"].date()), holdout_days - 1)
    train, test = data.where(F.col("day") < cut), data.where(F.col("day") >= cut)
    cats = ["station_id", "start_hour", "weekday"]
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + ["temp"], outputCol="features")
    pipeline = Pipeline(stages=_categorical(cats) + [assembler, LinearRegression(
        labelCol="rides", predictionCol="forecast", maxIter=50, regParam=0.1)])
    model = pipeline.fit(train)
    return model.transform(test).select("station_id", "hour", "rides",
                                        F.greatest(F.col("forecast"), F.lit(0.0)).alias("forecast"))

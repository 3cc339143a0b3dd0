"""Regression, classification and clustering jobs over the feature and training tables."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.operators import bootstrap, features, forecast, regression
from airgrid.plans import stages
from airgrid.plans.training import training_rows
from airgrid.sources.sinks import materialize

MULTI_PREDICTORS = ["intensidad", "dia_semana", "tmed", "velmedia", "prec"]
CLASS_FEATURES = ["intensidad", "hora", "dia_semana", "distrito", "tmax", "tmed", "tmin", "velmedia", "prec"]


def calibration_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six NO2 calibration lines on the complete feature rows, each x truncated to an integer."""
    complete = features.complete_cases(stages.feature_rows(spark, data_dir))
    return regression.fit_pairs(complete, regression.CALIBRATION_PAIRS, truncate_x=True)


def pair_screen_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen single-predictor fits between NO2 and traffic, weather, weekday and the other pollutants."""
    return regression.fit_pairs(training_rows(spark, data_dir), regression.SCREEN_PAIRS)


def pair_screen_intervals(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """The fits of the pair screen with 95% confidence intervals of slope and correlation, drawn by district day."""
    return bootstrap.fit_intervals(training_rows(spark, data_dir), regression.SCREEN_PAIRS, ["distrito", "fecha"], seed=seed)


def _by_district(rows: DataFrame, by_distrito: int | None) -> DataFrame:
    return rows if by_distrito is None else rows.where(F.col("distrito") == by_distrito)


def ols_fit_pair(
    spark: SparkSession, data_dir: str, y: str = "max_no2", x: str = "intensidad", by_distrito: int | None = None
) -> DataFrame:
    """Least-squares line of any two numeric feature columns, optionally for one district."""
    return regression.fit_one(_by_district(stages.feature_rows(spark, data_dir), by_distrito), y, x)


def ols_fitted_values(
    spark: SparkSession, data_dir: str, y: str = "max_no2", x: str = "intensidad", by_distrito: int | None = None
) -> DataFrame:
    """Fitted value and residual beside every observation of the line of ``y`` on ``x``."""
    keys = ["fecha", "hora", "distrito"]
    # Under names of their own, so that a key, or one column twice, can be fitted as well.
    values = [F.col(y).alias("fit_y"), F.col(x).alias("fit_x")]
    rows = materialize(_by_district(stages.feature_rows(spark, data_dir), by_distrito).select(*keys, *values), "fit_rows")
    return regression.fitted_values(rows, regression.fit_one(rows, "fit_y", "fit_x"), "fit_y", "fit_x", keys)


def traffic_no2_fit_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.fit_by_group(stages.feature_rows(spark, data_dir), "distrito", "max_no2", "intensidad")


def lagged_traffic_no2_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district, NO2 of each feature hour on the district's mean traffic one clock hour earlier.

    The earlier hour is found by an equi-join on the shifted hour, so hour 1
    pairs with hour 0 of the same day and hour 0 with hour 23 of the day before.
    """
    traffic = materialize(stages.traffic_district_hours(spark, data_dir), "district_traffic")
    feature_rows = features.feature_table(traffic, stages.air_district_hours(spark, data_dir), stages.weather_district_days(spark, data_dir))
    earlier = traffic.select(
        "distrito",
        F.when(F.col("hora") == 23, F.date_add("fecha", 1)).otherwise(F.col("fecha")).alias("fecha"),
        ((F.col("hora") + 1) % 24).alias("hora"),
        F.col("intensidad_mean").alias("lag_intensidad"),
    )
    rows = feature_rows.select("fecha", "hora", "distrito", "avg_no2")
    paired = rows.join(earlier, ["fecha", "hora", "distrito"], "inner")
    return regression.fit_by_group(paired, "distrito", "avg_no2", "lag_intensidad")


def no2_multi_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of peak NO2 on traffic, weekday and weather together."""
    rows = materialize(training_rows(spark, data_dir).select("max_no2", *MULTI_PREDICTORS), "multi_regression_rows")
    return regression.multiple_regression(rows, "max_no2", MULTI_PREDICTORS)


def _forest(seed: int, num_trees: int) -> Pipeline:
    assembler = VectorAssembler(inputCols=[f"f_{c}" for c in CLASS_FEATURES], outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=num_trees, maxDepth=8, maxBins=64,
        featureSubsetStrategy="all", subsamplingRate=0.8, seed=seed,
    )
    return Pipeline(stages=[assembler, forest])


def _accuracy(predicted: DataFrame) -> float:
    row = predicted.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("a")).first()
    return row["a"] if row["a"] is not None else 0.0


def _majority(rows: DataFrame) -> float | None:
    """The most frequent label (smallest on ties); the label set is the 17 NO2 classes at most."""
    top = rows.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    return None if top is None else top["label"]


def no2_class_model(
    spark: SparkSession, data_dir: str, test_after: str = "2013-01-07", num_trees: int = 100, seed: int = 1
) -> DataFrame:
    """Train a classifier for the NO2 class on rows up to ``test_after`` and predict the later rows.

    The model is a random forest trained by Spark MLlib, which aggregates split
    statistics across partitions.  Its last training day is first held out:
    when a forest fitted on the earlier days does worse on that day than always
    answering the most frequent class, the job answers the most frequent
    training class instead, so it never does worse than that baseline on data
    like the validation day.  Output: ``fecha, hora, distrito, label, predicted``.
    """
    rows = training_rows(spark, data_dir).select(
        "fecha", "hora", "distrito", F.col("max_no2_cat").cast("double").alias("label"),
        *[F.col(c).cast("double").alias(f"f_{c}") for c in CLASS_FEATURES],
    ).where(F.col("label").isNotNull())
    rows = materialize(rows, "class_model_rows")
    cutoff = F.lit(test_after).cast("date")
    train = rows.where(F.col("fecha") <= cutoff)
    test = rows.where(F.col("fecha") > cutoff)
    use_forest = True
    last_day = train.agg(F.max("fecha")).first()[0]
    if last_day is None:
        return test.select(
            "fecha", "hora", "distrito", F.col("label").cast("int").alias("label"), F.lit(None).cast("int").alias("predicted")
        )
    earlier, held_out = train.where(F.col("fecha") < last_day), train.where(F.col("fecha") == last_day)
    baseline_label = _majority(earlier)
    if baseline_label is not None:
        forest_accuracy = _accuracy(_forest(seed, num_trees).fit(earlier).transform(held_out))
        baseline_accuracy = _accuracy(held_out.withColumn("prediction", F.lit(baseline_label)))
        use_forest = forest_accuracy >= baseline_accuracy
    if use_forest:
        predicted = _forest(seed, num_trees).fit(train).transform(test)
    else:
        predicted = test.withColumn("prediction", F.lit(_majority(train)))
    return predicted.select(
        "fecha", "hora", "distrito", F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("predicted"),
    )


def district_profile_clusters(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 11) -> DataFrame:
    """Group districts by the shape of their daily NO2 profile.

    Each district's profile is its mean peak NO2 per hour of day (hours 1 to
    23), divided by its overall mean so that only the shape counts; districts
    are clustered with k-means.  Output: ``distrito, cluster, peak_hour,
    mean_no2, hours`` plus the 23 profile values.
    """
    feats = stages.feature_rows(spark, data_dir).where(F.col("max_no2").isNotNull())
    hours = list(range(1, 24))
    profile = feats.groupBy("distrito").agg(
        F.avg("max_no2").alias("mean_no2"),
        F.count("*").alias("hours"),
        *[F.avg(F.when(F.col("hora") == h, F.col("max_no2"))).alias(f"h{h:02d}") for h in hours],
        F.max(F.struct("max_no2", (-F.col("hora")).alias("neg_hora"))).alias("peak"),
    )
    shape_cols = [f"h{h:02d}" for h in hours]
    shaped = profile.select(
        "distrito", "mean_no2", "hours", (-F.col("peak.neg_hora")).cast("int").alias("peak_hour"),
        *[
            F.coalesce(F.col(c) / F.when(F.col("mean_no2") > 0, F.col("mean_no2")), F.lit(1.0)).alias(c)
            for c in shape_cols
        ],
    )
    shaped = materialize(shaped, "district_profiles")
    n = shaped.count()
    if n == 0:
        return shaped.select("distrito", F.lit(None).cast("int").alias("cluster"), "peak_hour", "mean_no2", "hours", *shape_cols)
    if n == 1:  # k-means needs two rows
        return shaped.select("distrito", F.lit(0).alias("cluster"), "peak_hour", "mean_no2", "hours", *shape_cols)
    vec = VectorAssembler(inputCols=shape_cols, outputCol="features").transform(shaped)
    model = KMeans(k=max(2, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    return model.transform(vec).select(
        "distrito", F.col("cluster").cast("int").alias("cluster"), "peak_hour", "mean_no2", "hours", *shape_cols
    )


def no2_next_day_forecast(spark: SparkSession, data_dir: str, after: str = "2013-01-07") -> DataFrame:
    """Forecast each district's peak NO2 of the days after ``after``, each from the days before it."""
    peaks = materialize(forecast.daily_peaks(stages.feature_rows(spark, data_dir)), "daily_peaks")
    return forecast.next_day_peaks(peaks, after)

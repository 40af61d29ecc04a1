"""Model a video's view growth over its first four weeks."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidmetrics.functions import instant
from vidmetrics.models.training import (
    ModelResult,
    count_from_log,
    fit_median_regression,
    log_count,
    abs_log_error,
    score,
)
from vidmetrics.operators.series import get_daily_rows_with_age, value_at_age
from vidmetrics.operators.snapshots import REFRESH_DAYS
from vidmetrics.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

MIN_CURVE_POINTS = 5
SHAPE_AGES = (1, 3, 7, 14)
SHARE_COLUMNS = tuple(f"share_{age}" for age in SHAPE_AGES)

# Each feature is the log-log slope to day 7, measured from the first listed age that gives a valid slope.
SLOPE_FEATURES = {"late_slope": (5, 6, 4, 3, 2, 1), "early_slope": (3, 2, 4, 1, 5, 6)}
# Steeper slopes are outliers caused by hidden view counts or spikes, and do not predict later growth.
MAX_SLOPE = 1.5


def fit_power_curves(snapshots: DataFrame) -> DataFrame:
    """Fit `views = day1_views * age ** exponent` to each video by log-log least squares.

    An exponent near 0 means views plateau early, and one near 1 means linear growth. The fit is a plain aggregation.
    """
    daily_views = get_daily_rows_with_age(snapshots, "view_count")
    points = daily_views.filter(
        F.col("age_days").between(1, REFRESH_DAYS) & (F.col("view_count") > 0)
    )
    log_views = F.log("view_count")
    log_age = F.log("age_days")
    fits = points.groupBy("video_id").agg(
        F.count("*").cast("int").alias("points"),
        (F.min("view_count") < F.max("view_count")).alias("varies"),
        F.regr_slope(log_views, log_age).alias("growth_exponent"),
        F.regr_intercept(log_views, log_age).alias("intercept"),
        F.regr_r2(log_views, log_age).alias("r_squared"),
    )
    return fits.filter((F.col("points") >= MIN_CURVE_POINTS) & F.col("varies")).select(
        "video_id",
        "points",
        "growth_exponent",
        F.exp("intercept").alias("fitted_day1_views"),
        F.exp(F.col("intercept") + F.col("growth_exponent") * math.log(90)).alias(
            "projected_day90_views"
        ),
        "r_squared",
    )


def predict_from_first_week(
    snapshots: DataFrame, train_before: datetime
) -> ModelResult:
    """Predict day-28 views from the first seven days, for videos published at or after `train_before`.

    The model regresses later growth on first-week slopes and is trained on earlier videos. The baseline
    predicts no growth after day 7, and is also the fallback when there are no training examples.
    """
    ages = [*range(1, 8), REFRESH_DAYS]
    videos = (
        get_daily_rows_with_age(snapshots, "view_count")
        .groupBy(
            "video_id", (F.col("published_at") < instant(train_before)).alias("trains")
        )
        .agg(
            *(value_at_age("view_count", age).alias(f"day{age}_views") for age in ages)
        )
        .filter(F.col("day7_views").isNotNull())
        .select(
            "video_id",
            "trains",
            "day7_views",
            F.col(f"day{REFRESH_DAYS}_views").alias("actual_views"),
            *(
                _slope_to_day7(start_ages).alias(name)
                for name, start_ages in SLOPE_FEATURES.items()
            ),
        )
    )
    mean_exprs = {
        name: F.coalesce(F.avg(F.when(F.col("trains"), F.col(name))), F.lit(0.0))
        for name in SLOPE_FEATURES
    }
    videos, mean_slopes = materialize_with_metrics(videos, **mean_exprs)
    videos = videos.fillna(mean_slopes).withColumn(
        "growth", log_count("actual_views") - log_count("day7_views")
    )

    raw_growth = fit_median_regression(
        videos.filter(F.col("trains") & F.col("growth").isNotNull()),
        list(SLOPE_FEATURES),
        "growth",
    )
    growth = F.lit(0.0) if raw_growth is None else F.greatest(raw_growth, F.lit(0.0))
    predicted_views = count_from_log(log_count("day7_views") + growth).alias(
        "predicted_views"
    )
    predictions = videos.filter(~F.col("trains")).select(
        "video_id", "day7_views", "actual_views", predicted_views
    )
    return score(
        predictions,
        "Mean log error of day-28 views",
        abs_log_error("predicted_views", "actual_views"),
        abs_log_error("day7_views", "actual_views"),
    )


def _slope_to_day7(start_ages: Sequence[int]) -> Column:
    slopes = [
        (log_count("day7_views") - log_count(f"day{age}_views")) / math.log(7 / age)
        for age in start_ages
    ]
    return F.coalesce(*(F.when(slope.between(0, MAX_SLOPE), slope) for slope in slopes))


@dataclass(frozen=True)
class GrowthClusters:
    """Clustering result: each video's view shares and `cluster`, and each cluster's size and mean shares."""

    rows: DataFrame
    clusters: list[dict]


def cluster_growth_curves(
    snapshots: DataFrame, num_clusters: int = 4, seeds: Sequence[int] = (1, 2, 3)
) -> GrowthClusters:
    """Cluster videos with k-means on the share of their day-28 views reached by days 1, 3, 7 and 14.

    K-means can converge to a poor local optimum, so it runs once per seed and the lowest-cost model is kept.
    Clusters are numbered from slowest to fastest early growth.
    """
    final_views = value_at_age("view_count", REFRESH_DAYS)
    shares = [
        F.when(final_views > 0, value_at_age("view_count", age) / final_views).alias(
            name
        )
        for age, name in zip(SHAPE_AGES, SHARE_COLUMNS)
    ]
    curves, metrics = materialize_with_metrics(
        get_daily_rows_with_age(snapshots, "view_count")
        .groupBy("video_id")
        .agg(*shares)
        .dropna(),
        differ=F.min(F.struct(*SHARE_COLUMNS)) < F.max(F.struct(*SHARE_COLUMNS)),
    )
    clustered = (
        _run_k_means(curves, num_clusters, seeds)
        if metrics["differ"]
        else curves.withColumn("cluster", F.lit(0))
    )

    summary = clustered.groupBy("cluster").agg(
        F.count("*").alias("videos"),
        *(F.avg(name).alias(name) for name in SHARE_COLUMNS),
    )
    clusters = sorted(
        (row.asDict() for row in summary.collect()), key=lambda stats: stats["cluster"]
    )
    for metrics in clusters:
        log.info("Growth type: %s", metrics)
    return GrowthClusters(clustered, clusters)


def _run_k_means(
    curves: DataFrame, num_clusters: int, seeds: Sequence[int]
) -> DataFrame:
    assembled = VectorAssembler(
        inputCols=list(SHARE_COLUMNS), outputCol="features"
    ).transform(curves)
    # An extreme outlier can consume an entire initialization step, so use one step per cluster.
    models = (
        KMeans(
            k=num_clusters, initSteps=num_clusters, seed=seed, maxIter=50, tol=1e-3
        ).fit(assembled)
        for seed in seeds
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroid_sums = [float(centroid.sum()) for centroid in best_model.clusterCenters()]
    cluster_order = sorted(range(len(centroid_sums)), key=centroid_sums.__getitem__)
    cluster = (F.array_position(F.lit(cluster_order), F.col("prediction")) - 1).cast(
        "int"
    )
    return best_model.transform(assembled).select(
        *curves.columns, cluster.alias("cluster")
    )

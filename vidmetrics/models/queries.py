"""Named queries that run the models on a dataset directory and log their evaluation metrics.

The training cutoff is well before the run time, leaving a holdout period to evaluate the models on.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from vidmetrics.functions.times import start_of_day
from vidmetrics.models import forecast, growth, playlists
from vidmetrics.sources.dataset import DEFAULT_RUN_TIME, Dataset

# The holdout includes two and a half weeks of videos that have already reached day 28.
VIEWS_HOLDOUT = timedelta(days=46)
# Hold out the videos that are still being refreshed.
PLAYLISTS_HOLDOUT = timedelta(days=29)
FORECAST_HOLDOUT = timedelta(days=forecast.DAYS_PER_WEEK)


def fit_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power curve to each video's first four weeks of views and extrapolate it to day 90."""
    return growth.fit_power_curves(Dataset(spark, data_dir).snapshots)


def predict_day28_views(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the predicted day-28 views of each holdout video, with the actual views where available."""
    snapshots = Dataset(spark, data_dir).snapshots
    return growth.predict_from_first_week(
        snapshots, start_of_day(run_time) - VIEWS_HOLDOUT
    ).rows


def cluster_growth_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each video a growth cluster, from 0 (slowest early growth) to 3 (fastest)."""
    return growth.cluster_growth_curves(Dataset(spark, data_dir).snapshots).rows


def suggest_playlist(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return a title-based playlist suggestion for each holdout video, with its stored playlist."""
    snapshots = Dataset(spark, data_dir).snapshots
    return playlists.suggest_playlists_from_titles(
        snapshots, start_of_day(run_time) - PLAYLISTS_HOLDOUT
    ).rows


def forecast_channel_gains(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Backtest the last full week, returning each channel's forecast and actual daily view gains."""
    snapshots = Dataset(spark, data_dir).snapshots
    return forecast.forecast_week(
        snapshots, (start_of_day(run_time) - FORECAST_HOLDOUT).date()
    ).rows

"""Test that the models outperform their baselines on held-out data without data leakage."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    collect_multiset,
    make_df,
    rows,
    run_sql,
    snapshot,
    write_dataset,
)
from vidmetrics.definitions import expand_terms
from vidmetrics.functions import utc_date
from vidmetrics.models import queries
from vidmetrics.models.forecast import forecast_week
from vidmetrics.models.growth import (
    SHARE_COLUMNS,
    cluster_growth_curves,
    predict_from_first_week,
)
from vidmetrics.models.playlists import suggest_playlists_from_titles
from vidmetrics.models.training import fit_median_regression
from vidmetrics.schemas import SNAPSHOT_SCHEMA
from vidmetrics.sources.dataset import Dataset


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def history(spark, data_dir):
    return Dataset(spark, data_dir).snapshots


def mean_log_error(records, prediction_col, label_col):
    pairs = np.array(
        [
            (row[prediction_col], row[label_col])
            for row in records
            if row[label_col] is not None
        ]
    )
    assert np.isfinite(pairs).all() and (pairs >= 0).all()
    return np.abs(np.diff(np.log1p(pairs))).mean()


def perturb_view_counts(df, condition):
    return df.withColumn(
        "view_count",
        F.when(condition, F.col("view_count") * 50 + 7).otherwise(F.col("view_count")),
    )


def make_video_history(video_id, publish_date, views_by_age, **overrides):
    return [
        snapshot(
            video_id,
            str(at(publish_date).date() + timedelta(age)),
            view_count=views,
            published_at=at(publish_date),
            **overrides,
        )
        for age, views in views_by_age.items()
    ]


def test_prediction_falls_back_to_day7_views_without_training_data(spark):
    snapshots = make_video_history("a", "2024-01-01", {7: 500}) + make_video_history(
        "negative", "2024-01-01", {1: 3, 7: -4}
    )
    snapshots += make_video_history("no day 7", "2024-01-01", {6: 1})
    predictions = rows(
        predict_from_first_week(
            make_df(spark, snapshots, SNAPSHOT_SCHEMA), at("2023-12-15")
        ).rows
    )
    assert {
        row["video_id"]: row["predicted_views"] for row in predictions
    } == pytest.approx({"a": 500, "negative": 0})


def test_prediction_is_robust_to_viral_outliers(spark):
    training_rows = [
        row
        for n in range(40)
        for row in make_video_history(
            f"v{n}", "2023-11-01", {7: 9_999, 28: 10**9 if n < 3 else 19_999}
        )
    ]
    snapshots_df = make_df(
        spark,
        training_rows + make_video_history("new", "2024-01-01", {7: 999}),
        SNAPSHOT_SCHEMA,
    )
    (prediction,) = rows(predict_from_first_week(snapshots_df, at("2023-12-15")).rows)
    assert prediction["predicted_views"] == pytest.approx(1_999, rel=0.02)


def test_growth_clusters_are_compact_and_ordered_from_slow_to_fast(history):
    result = cluster_growth_curves(history)
    videos = rows(result.rows)
    points = np.array([[video[name] for name in SHARE_COLUMNS] for video in videos])
    labels = np.array([video["cluster"] for video in videos])
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )

    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert (np.diff(centroids.sum(axis=1)) > 0).all()
    assert [summary["videos"] for summary in result.clusters] == np.bincount(
        labels
    ).tolist()
    np.testing.assert_allclose(
        [[summary[name] for name in SHARE_COLUMNS] for summary in result.clusters],
        centroids,
    )


def test_clustering_requires_snapshots_at_all_five_ages(spark):
    views_by_age = {1: 10, 3: 30, 7: 70, 14: 140, 28: 100}
    snapshots = make_video_history(
        "whole", "2024-01-01", views_by_age
    ) + make_video_history("hidden", "2024-01-01", views_by_age | {28: 0})
    snapshots += make_video_history("gap", "2024-01-01", {28: 5})
    clustered_df = cluster_growth_curves(
        make_df(spark, snapshots * 2, SNAPSHOT_SCHEMA)
    ).rows
    assert list(
        collect_multiset(clustered_df, "video_id", *SHARE_COLUMNS, "cluster").elements()
    ) == [("whole", 0.1, 0.3, 0.7, 1.4, 0)]


def test_playlist_suggestions(history):
    split_time = at("2024-01-01")
    result = suggest_playlists_from_titles(history, split_time)
    labeled_rows = [row for row in rows(result.rows) if row["stored_playlist_id"]]

    assert result.model == pytest.approx(
        np.mean(
            [
                r["suggested_playlist_id"] == r["stored_playlist_id"]
                for r in labeled_rows
            ]
        )
    )
    assert result.model >= result.baseline + 0.15

    masked_df = history.withColumn(
        "playlist_id", F.when(F.col("published_at") < split_time, F.col("playlist_id"))
    )
    suggestion_cols = ("video_id", "suggested_playlist_id")
    assert collect_multiset(
        suggest_playlists_from_titles(masked_df, split_time).rows, *suggestion_cols
    ) == collect_multiset(result.rows, *suggestion_cols)


def test_suggestions_are_scoped_to_channel_and_fall_back_to_most_frequent_playlist(
    spark,
):
    training_examples = [
        ("cA", "news", "Evening news"),
        ("cA", "news", "Morning news"),
        ("cA", "food", "Soup"),
        ("cB", "b", "Cake"),
    ]
    snapshots = [
        snapshot(
            f"t{n}",
            channel_id=channel,
            playlist_id=playlist,
            video_title=title,
            published_at=at("2023-01-01"),
        )
        for n, (channel, playlist, title) in enumerate(training_examples)
    ]
    snapshots += [
        snapshot(title, video_title=title) for title in ("SOUP again", "Cake", "")
    ]
    snapshots += [snapshot("no history", channel_id="cC")]

    suggestions_df = suggest_playlists_from_titles(
        make_df(spark, snapshots, SNAPSHOT_SCHEMA), at("2024-01-01")
    ).rows

    assert set(
        collect_multiset(suggestions_df, "video_id", "suggested_playlist_id")
    ) == {("SOUP again", "food"), ("Cake", "news"), ("", "news")}


def test_gain_forecasts(history, data_dir):
    start_date = date(2024, 1, 23)
    result = forecast_week(history, start_date)
    forecasts = rows(result.rows.orderBy("channel_id", "forecast_date"))

    daily_gains_sql = """
        SELECT channel_id, data_capture_date - DATE '2024-01-23' AS day, greatest(sum(view_gain), 0)::BIGINT AS gain
        FROM ${daily_video_gains} WHERE view_gain IS NOT NULL GROUP BY ALL
    """
    gains = {
        (row["channel_id"], row["day"]): row["gain"]
        for row in run_sql(expand_terms(daily_gains_sql), data_dir).to_pylist()
    }
    expected = [
        (
            channel,
            start_date + timedelta(day),
            gains.get((channel, day), 0),
            sum(gains.get((channel, d), 0) for d in range(-7, 0)) / 7,
        )
        for channel in sorted({channel for channel, day in gains if -7 <= day < 0})
        for day in range(7)
    ]
    assert [tuple(row.values())[:4] for row in forecasts] == expected
    assert result.model == pytest.approx(
        mean_log_error(forecasts, "forecast_gain", "actual_gain")
    )
    assert result.model < 0.9 * result.baseline

    perturbed_df = perturb_view_counts(
        history, F.col("data_capture_date") >= start_date
    )
    perturbed_forecasts = rows(
        forecast_week(perturbed_df, start_date).rows.orderBy(
            "channel_id", "forecast_date"
        )
    )
    assert [row["forecast_gain"] for row in perturbed_forecasts] == pytest.approx(
        [row["forecast_gain"] for row in forecasts]
    )


def test_forecast_training_includes_oldest_weeks(history):
    start_date = date(2024, 1, 23)
    recent_df = history.filter(
        F.col("data_capture_date") >= start_date - timedelta(days=70)
    )
    assert forecast_week(recent_df, start_date).model != pytest.approx(
        forecast_week(history, start_date).model, rel=1e-3
    )


@pytest.mark.parametrize("examples", [1, 3])
def test_median_regression_fits_small_training_sets(spark, examples):
    training_df = spark.range(examples).selectExpr(
        "double(id) AS x", "1.0D AS constant", "5 + double(id) AS y"
    )
    predictions = training_df.select(
        fit_median_regression(training_df, ["x", "constant"], "y")
    ).collect()
    assert [row[0] for row in predictions] == pytest.approx(
        [5 + x for x in range(examples)], abs=0.5
    )


def test_baseline_fallback_is_logged(spark, caplog):
    assert (
        fit_median_regression(
            spark.range(0).selectExpr("id AS x", "id AS y"), ["x"], "y"
        )
        is None
    )
    assert "no examples" in caplog.text


def test_forecast_falls_back_to_previous_week_mean_with_short_history(spark):
    snapshots = make_video_history("a", "2024-01-20", {0: 0, 1: 70, 2: 60, 3: 65})
    snapshots += make_video_history("b", "2024-01-20", {0: 5}, channel_id="no gain")
    forecasts_df = forecast_week(
        make_df(spark, snapshots, SNAPSHOT_SCHEMA), date(2024, 1, 23)
    ).rows
    assert collect_multiset(
        forecasts_df, "channel_id", "actual_gain", "forecast_gain"
    ) == {("cA", 5, 10.0): 1, ("cA", 0, 10.0): 6}


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_day28_views,
        queries.cluster_growth_shapes,
        queries.suggest_playlist,
        queries.forecast_channel_gains,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert rows(query(spark, write_dataset(tmp_path, {}))) == []

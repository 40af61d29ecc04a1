"""Forecast each channel's daily view gains for a week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidmetrics.functions import utc_date
from vidmetrics.models.training import (
    ModelResult,
    count_from_log,
    fit_median_regression,
    log_count,
    abs_log_error,
    score,
)
from vidmetrics.operators.series import counter_gain
from vidmetrics.operators.snapshots import REFRESH_DAYS, dedupe_daily
from vidmetrics.schemas import CAPTURE_DATE
from vidmetrics.scratch import materialize

DAYS_PER_WEEK = 7
HISTORY_DAYS = 3 * DAYS_PER_WEEK
LEVEL_FEATURES = ("last_day", "last_week", "earlier_weeks", "still_tracked")


def forecast_week(snapshots: DataFrame, start_date: date) -> ModelResult:
    """Forecast the seven days from `start_date` for channels that had gains in the preceding week.

    A single regression is shared by all channels. Its training examples pose the same forecast at the start of
    every earlier week, so it learns weekday seasonality and decay using only rows before `start_date`.
    The baseline is the previous week's mean, which is also the fallback when there are no training examples.
    """
    examples = materialize(
        _build_forecast_examples(_aggregate_daily_channel_gains(snapshots, start_date))
    )
    horizon = F.col("ahead")
    features = {
        **{f"{level}_fading": F.col(level) * horizon for level in LEVEL_FEATURES},
        **{
            f"weekday_{day}": (horizon == day).cast("double")
            for day in range(1, DAYS_PER_WEEK)
        },
    }
    examples = examples.withColumns({**features, "label": log_count("actual_gain")})
    prediction = fit_median_regression(
        examples.filter(F.col("weeks_back") > 0), [*LEVEL_FEATURES, *features], "label"
    )
    forecast = (
        F.col("baseline_gain") if prediction is None else count_from_log(prediction)
    )
    forecasts = examples.filter(F.col("weeks_back") == 0).select(
        "channel_id",
        F.date_add(F.lit(start_date), horizon).alias("forecast_date"),
        "actual_gain",
        "baseline_gain",
        forecast.alias("forecast_gain"),
    )
    return score(
        forecasts,
        "Mean log error of daily gains",
        abs_log_error("forecast_gain", "actual_gain"),
        abs_log_error("baseline_gain", "actual_gain"),
    )


def _aggregate_daily_channel_gains(snapshots: DataFrame, start_date: date) -> DataFrame:
    """Sum view gains by channel and `day`, the offset in days from `start_date`.

    `lasting[n]` is the portion of the gain from videos that will still be refreshed n + 1 days later.
    """
    video_gains = dedupe_daily(
        snapshots, "channel_id", "view_count", "published_at"
    ).withColumn("gain", counter_gain("view_count"))
    days_left = REFRESH_DAYS - F.datediff(CAPTURE_DATE, utc_date("published_at"))
    tracked_gains = [
        F.sum(F.when(days_left > horizon, F.col("gain")).otherwise(0))
        for horizon in range(DAYS_PER_WEEK)
    ]
    return (
        video_gains.filter(F.col("gain").isNotNull())
        .groupBy("channel_id", F.datediff(CAPTURE_DATE, F.lit(start_date)).alias("day"))
        .agg(
            F.greatest(F.sum("gain"), F.lit(0)).alias("gain"),
            F.array(*tracked_gains).alias("lasting"),
        )
    )


def _build_forecast_examples(daily_gains: DataFrame) -> DataFrame:
    """Build one row per channel, forecast week and horizon (`ahead`), with lag features and the actual gain."""
    offset = F.col("offset")
    daily_gain = F.col("gain")
    in_last_week = offset.between(-DAYS_PER_WEEK, -1)
    # Each day supplies a label for its own week and lag features for the following weeks.
    label_week = -F.floor(F.col("day") / DAYS_PER_WEEK)
    weekly_features = (
        daily_gains.withColumn(
            "weeks_back",
            F.explode(
                F.sequence(label_week - HISTORY_DAYS // DAYS_PER_WEEK, label_week)
            ),
        )
        .filter(F.col("weeks_back") >= 0)
        .withColumn("offset", F.col("day") + DAYS_PER_WEEK * F.col("weeks_back"))
        .groupBy("channel_id", "weeks_back")
        .agg(
            F.bool_or(in_last_week).alias("active"),
            (_sum_where(in_last_week, daily_gain) / DAYS_PER_WEEK).alias(
                "baseline_gain"
            ),
            _sum_where(offset == -1, log_count(daily_gain)).alias("last_day"),
            (_sum_where(in_last_week, log_count(daily_gain)) / DAYS_PER_WEEK).alias(
                "last_week"
            ),
            (
                _sum_where(offset < -DAYS_PER_WEEK, log_count(daily_gain))
                / (HISTORY_DAYS - DAYS_PER_WEEK)
            ).alias("earlier_weeks"),
            F.array(
                *(
                    _sum_where(offset == -1, F.col("lasting")[horizon])
                    for horizon in range(DAYS_PER_WEEK)
                )
            ).alias("lasting"),
            F.array(
                *(
                    _sum_where(offset == horizon, daily_gain)
                    for horizon in range(DAYS_PER_WEEK)
                )
            ).alias("actual_gains"),
        )
    )
    examples = weekly_features.filter("active").select(
        "*", F.posexplode("actual_gains").alias("ahead", "actual_gain")
    )
    still_tracked = log_count(F.get("lasting", F.col("ahead")))
    return examples.withColumn("still_tracked", still_tracked).drop(
        "active", "lasting", "actual_gains"
    )


def _sum_where(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0))

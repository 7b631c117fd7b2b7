"""Forecast how often a title will be mentioned in the next hour.

The forecast is a weighted sum of baseline predictors, such as the count in the last hour or at this
time yesterday. The weights are shared by all terms and maximize the Poisson likelihood. Unlike a
log-linear model, an additive one stays stable after a spike far beyond any in the training data.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    log,
    sequence,
)

from hayari.functions.clock import MINUTES_PER_HOUR, to_epoch_hour, tick_to_timestamp
from hayari.learning.holdout import HELD_OUT_HOURS, split_holdout
from hayari.operators.terms import title_occurrences
from hayari.sources.tables import read_table
from hayari.workspace import materialize

HOURS_PER_DAY = 24
PREDICTORS = (
    "mean",
    "last_hour",
    "last_day",
    "yesterday",
    "by_feed_now",
    "by_feed_yesterday",
)

# Stop fitting when a step's expected log-likelihood gain per mention falls below this threshold.
TOLERANCE = 1e-5

# Lower bound on the weight of the long-run mean, so that no forecast is zero.
MIN_MEAN_WEIGHT = 0.01


def forecast_term_counts(
    spark: SparkSession, data_dir: str, held_out_hours: int = HELD_OUT_HOURS
) -> DataFrame:
    """Forecast each known title term's mentions in every held-out hour from the preceding hours.

    The result has both the `predicted` and the `actual` count.
    """
    posts = read_table(spark, data_dir, "analyzed_posts")
    split = split_holdout(posts, held_out_hours)
    counts = materialize(
        title_occurrences(posts)
        .groupBy("term", to_epoch_hour("received_at").alias("hour"))
        .agg(count("*").alias("actual"))
    )
    hours = range(split.training_hours.start, split.held_out_hours.stop)
    is_training = col("hour") < split.held_out_hours.start
    known_terms = counts.filter(is_training).select("term").distinct()
    all_hours = explode(sequence(lit(hours[0]), lit(hours[-1])))
    series = known_terms.withColumn("hour", all_hours).join(
        counts, ["term", "hour"], "left"
    )
    history = materialize(add_predictors(series.fillna(0)))
    forecast = weighted_sum(fit_weights(history.filter(is_training)))
    return history.filter(~is_training).select(
        "term",
        tick_to_timestamp(col("hour") * MINUTES_PER_HOUR).alias("hour_start"),
        "actual",
        forecast.alias("predicted"),
    )


def add_predictors(series: DataFrame) -> DataFrame:
    """Add `PREDICTORS`, which use earlier hours only, to the hours after a term's first mention.

    `series` must have the `actual` count of each `term` in every `hour`, including zero counts.
    """
    feed_totals = series.groupBy("hour").agg(
        lit("").alias("term"), expr("sum(actual) actual")
    )
    feed_levels = _add_history_features(feed_totals).selectExpr(
        "hour",
        "(last_hour + 1) / (mean + 1) as level_now",
        "(yesterday + 1) / (mean + 1) as level_yesterday",
    )
    scaled_means = {
        f"by_feed_{period}": expr(f"mean * level_{period}")
        for period in ("now", "yesterday")
    }
    features = (
        _add_history_features(series)
        .filter("mean > 0")
        .join(feed_levels, "hour")
        .withColumns(scaled_means)
    )
    return features.select(*series.columns, *PREDICTORS)


def _add_history_features(series: DataFrame) -> DataFrame:
    """Add per-term lags and trailing means. With one row per hour, hot terms cause no skew."""
    term_window = Window.partitionBy("term").orderBy("hour")
    mean = avg("actual").over(term_window.rowsBetween(Window.unboundedPreceding, -1))
    return series.withColumns(
        {
            "mean": mean,
            "last_hour": lag("actual").over(term_window),
            "last_day": avg("actual").over(term_window.rowsBetween(-HOURS_PER_DAY, -1)),
            "yesterday": coalesce(lag("actual", HOURS_PER_DAY).over(term_window), mean),
        }
    )


def fit_weights(history: DataFrame) -> dict[str, float]:
    """Fit the predictor weights with a bounded Newton's method, using one aggregation per step."""
    min_weights = np.array([MIN_MEAN_WEIGHT * (name == "mean") for name in PREDICTORS])
    weights = np.full(len(PREDICTORS), 1 / len(PREDICTORS))
    step = np.zeros(len(PREDICTORS))
    best_loss, expected_gain = np.inf, np.inf
    while expected_gain > TOLERANCE:
        loss, gradient, hessian = _loss_and_derivatives(history, weights + step)
        if loss > best_loss:
            step, expected_gain = step / 2, expected_gain / 2
            continue
        weights, best_loss = weights + step, loss
        step = _solve_newton_step(gradient, hessian, min_weights - weights)
        expected_gain = -gradient @ step
    return dict(zip(PREDICTORS, weights.tolist()))


def _loss_and_derivatives(history: DataFrame, weights: np.ndarray) -> list[np.ndarray]:
    """Return the Poisson loss per mention, its gradient and its Hessian."""
    rate = col("rate")
    ratio = col("actual") / col("rate")
    predictors = [col(name) for name in PREDICTORS]
    mention_count, *totals = (
        history.withColumn(
            "rate", weighted_sum(dict(zip(PREDICTORS, weights.tolist())))
        )
        .agg(
            F.sum("actual"),
            F.sum(rate - col("actual") * log(rate)),
            array(*(F.sum(predictor * (1 - ratio)) for predictor in predictors)),
            array(
                *(
                    array(*(F.sum(ratio / rate * a * b) for a in predictors))
                    for b in predictors
                )
            ),
        )
        .first()
    )
    return [
        np.nan_to_num(np.array(total, float)) / (mention_count or 1) for total in totals
    ]


def _solve_newton_step(
    gradient: np.ndarray, hessian: np.ndarray, min_step: np.ndarray
) -> np.ndarray:
    """Minimize the quadratic model by coordinate descent, subject to `step >= min_step`."""
    step, max_change = np.zeros(len(gradient)), np.inf
    hessian = hessian + np.diag(1e-4 * hessian.diagonal() + 1e-12)
    while max_change > 1e-7:
        previous_step = step.copy()
        for i in range(len(step)):
            step[i] = max(
                min_step[i], step[i] - (gradient[i] + hessian[i] @ step) / hessian[i, i]
            )
        max_change = np.abs(step - previous_step).max()
    return step


def weighted_sum(weights: dict[str, float]) -> Column:
    """Return the forecast as a weighted sum of the predictor columns."""
    return sum(col(name) * weight for name, weight in weights.items())

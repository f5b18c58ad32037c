"""Delay risk and waiting time models, trained on earlier events and used to score later ones.

Both exclude shipment status and delay reason, which are recorded after the fact and would cause target leakage.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.operators.learning import area_under_roc, fit_linear_model
from starkiln.operators.quantiles import column_quantiles
from starkiln.plans.logistics.schema import EVENT_KEY, METRICS
from starkiln.plans.logistics.silver import read_events
from starkiln.session import run_concurrently
from starkiln.sources.scratch import materialize

log = logging.getLogger(__name__)

SCORED_FROM = "2024-07-01"

_SEASONAL_FEATURES = ("season_sin", "season_cos")
_CATEGORIES = ("traffic_status", "hour")


@dataclass(frozen=True)
class DelayRiskQuality:
    area_under_roc: float | None
    mean_probability: float | None
    delayed_share: float | None


@dataclass(frozen=True)
class WaitingTimeQuality:
    """Mean absolute error, in minutes, of the model and of a baseline that always predicts the training median."""

    model_error: float | None
    median_error: float | None


def score_delay_risk(
    events: DataFrame, scored_from: str = SCORED_FROM
) -> tuple[DataFrame, DelayRiskQuality]:
    """Fit a logistic regression on events before ``scored_from`` and predict ``delay_probability`` from then on."""
    train_df, test_df = _split(events, scored_from)
    model = fit_linear_model(
        train_df,
        "logistics_delay",
        "binomial",
        METRICS + _SEASONAL_FEATURES,
        _CATEGORIES,
        "asset_id",
    )
    scored = model.predict(test_df, "delay_probability").select(
        "row_id", "logistics_delay", "delay_probability"
    )
    scored = materialize(scored)
    auc, means = run_concurrently(
        events.sparkSession,
        lambda: area_under_roc(scored, "logistics_delay", "delay_probability"),
        lambda: scored.selectExpr(
            "avg(delay_probability)", "avg(int(logistics_delay))"
        ).first(),
    )
    return scored, DelayRiskQuality(auc, *means)


def score_waiting_time(
    events: DataFrame, scored_from: str = SCORED_FROM
) -> tuple[DataFrame, WaitingTimeQuality]:
    """Fit a linear regression on events before ``scored_from`` and predict ``expected_waiting_time`` from then on.

    Waiting times are long-tailed. Fitting on a log scale targets the median and limits the influence of outliers.
    """
    train_df, test_df = _split(events, scored_from)
    train_df = train_df.dropna(subset="waiting_time").withColumn(
        "log_wait", F.expr("log1p(greatest(waiting_time, 0))")
    )
    numeric_features = [
        name for name in METRICS + _SEASONAL_FEATURES if name != "waiting_time"
    ]
    model, (median,) = run_concurrently(
        events.sparkSession,
        lambda: fit_linear_model(
            train_df, "log_wait", "gaussian", numeric_features, _CATEGORIES, "asset_id"
        ),
        lambda: column_quantiles(train_df, ["waiting_time"], [0.5])["waiting_time"],
    )
    scored = model.predict(test_df, "log_wait").selectExpr(
        "row_id",
        "waiting_time",
        "greatest(expm1(log_wait), 0D) AS expected_waiting_time",
    )
    actual = F.col("waiting_time")
    errors = scored.agg(
        F.avg(F.abs(actual - F.col("expected_waiting_time"))),
        F.avg(F.abs(actual - median)),
    ).first()
    return scored, WaitingTimeQuality(*errors)


def _split(events: DataFrame, scored_from: str) -> tuple[DataFrame, DataFrame]:
    """Add time features and split the events into training (before ``scored_from``) and test (on or after) sets."""
    materialized = materialize(
        events.select(
            "row_id", *EVENT_KEY, "traffic_status", "logistics_delay", *METRICS
        )
    )
    angle = F.dayofyear("event_time") * (2 * math.pi / 365.25)
    features = materialized.withColumns(
        {
            "hour": F.hour("event_time"),
            "season_sin": F.sin(angle),
            "season_cos": F.cos(angle),
        }
    )
    is_train = F.col("event_time") < F.lit(scored_from).cast("timestamp_ntz")
    return features.filter(is_train), features.filter(~is_train)


def delay_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict delay risk for the test set and log the evaluation metrics."""
    scored, quality = score_delay_risk(read_events(spark, data_dir))
    log.info("%s", quality)
    return scored


def waiting_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict waiting times for the test set and log the errors of the model and the median baseline."""
    scored, quality = score_waiting_time(read_events(spark, data_dir))
    log.info("%s", quality)
    return scored

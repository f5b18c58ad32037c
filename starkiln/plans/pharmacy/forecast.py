"""Top-down forecast of monthly units sold per branch.

A single branch's monthly volume is too low to estimate seasonality or trend. Both are estimated at chain level,
and the chain forecast is allocated to branches by their exponentially weighted share of past units sold.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.plans.pharmacy.sales import BRANCHES, read_sales
from starkiln.sources.scratch import materialize

log = logging.getLogger(__name__)

_MONTHS_PER_YEAR = 12
# Half-life, in months, of the exponential weights used to compute each branch's share.
_HALF_LIFE = 9


@dataclass(frozen=True)
class ForecastErrors:
    """Sums of squared errors for the forecast and the seasonal naive baseline (same month last year)."""

    forecast: float | None
    last_year: float | None


def forecast_units(
    sales: DataFrame, branches: DataFrame, year: int, month: int, horizon: int = 3
) -> tuple[DataFrame, ForecastErrors]:
    """Forecast ``horizon`` months per branch, starting at the given month and using only earlier sales."""
    start = year * _MONTHS_PER_YEAR + month - 1
    forecast_periods = range(start, start + horizon)
    monthly = sales.groupBy(
        "id_sucursal",
        (F.col("anio") * _MONTHS_PER_YEAR + F.col("mes") - 1).alias("period"),
    )
    monthly = materialize(
        monthly.agg(F.coalesce(F.sum("unidades"), F.lit(0)).alias("units"))
    )

    chain_history = dict(
        monthly.filter(F.col("period") < start).groupBy("period").sum("units").collect()
    )
    last_period = max(chain_history, default=start)
    chain_level = sum(
        units * 0.5 ** ((last_period - period) / _HALF_LIFE)
        for period, units in sorted(chain_history.items())
    )
    scale_factors = [
        units / chain_level if chain_level > 0 else 0.0
        for units in _chain_forecast(chain_history, forecast_periods)
    ]

    def sum_units_sql(period: int) -> str:
        return f"sum(if(period = {period}, units, 0))"

    branch_level_sql = f"greatest(sum(if(period < {start}, units * pow(0.5, ({last_period} - period) / {_HALF_LIFE}), 0)), 0)"
    month_structs_sql = ", ".join(
        f"struct({period // _MONTHS_PER_YEAR} AS anio, {period % _MONTHS_PER_YEAR + 1} AS mes, {sum_units_sql(period)} AS actual_units,"
        f" {branch_level_sql} * {factor!r}D AS forecast_units, {sum_units_sql(period - _MONTHS_PER_YEAR)} AS last_year)"
        for period, factor in zip(forecast_periods, scale_factors, strict=True)
    )
    with_all_branches = monthly.unionByName(
        branches.select("id_sucursal"), allowMissingColumns=True
    )
    by_branch = with_all_branches.groupBy("id_sucursal").agg(
        F.expr(f"array({month_structs_sql}) AS months")
    )
    forecasts = by_branch.select("id_sucursal", F.inline("months"))
    errors = forecasts.selectExpr(
        "sum(pow(actual_units - forecast_units, 2))",
        "sum(pow(actual_units - last_year, 2))",
    )
    return forecasts.drop("last_year"), ForecastErrors(*errors.first())


def _chain_forecast(
    history: Mapping[int, int], forecast_periods: Sequence[int]
) -> list[float]:
    """Forecast chain-wide units as the same month last year times recent year-over-year growth.

    If that month is missing, fall back to the mean of up to the last 12 observed months.
    """
    recent_periods = sorted(history)[-_MONTHS_PER_YEAR:]
    comparable_periods = [
        period for period in recent_periods if period - _MONTHS_PER_YEAR in history
    ]
    prior_year_units = sum(
        history[period - _MONTHS_PER_YEAR] for period in comparable_periods
    )
    growth = (
        sum(history[period] for period in comparable_periods) / prior_year_units
        if prior_year_units > 0
        else 1.0
    )
    recent_mean = (
        fmean(history[period] for period in recent_periods) if recent_periods else 0.0
    )
    return [
        max(
            0.0,
            (
                history[period - _MONTHS_PER_YEAR] * growth
                if period - _MONTHS_PER_YEAR in history
                else recent_mean
            ),
        )
        for period in forecast_periods
    ]


def pharmacy_units_forecast(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 10
) -> DataFrame:
    """Forecast each branch's next quarter, and log the errors of the forecast and the seasonal naive baseline."""
    forecasts, errors = forecast_units(
        read_sales(spark, data_dir), BRANCHES.read(spark, data_dir), year, month
    )
    log.info("%s", errors)
    return forecasts

"""Forecast daily rates with prediction intervals, replacing fixed alert thresholds.

Each series has a latent level with slow drift and occasional permanent jumps. Daily observations
add sampling noise and, sometimes, a transient incident. A Bayesian filter tracks the level, so a
single outlier barely moves the forecast while a lasting level shift is picked up within days.
Training selects the drift, shock size, and jump and incident probabilities that backtest best.
"""

import datetime as dt
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillwatch import rules
from tillwatch.sources.scratch import materialize

# Levels use the arcsin(sqrt(rate)) scale, where sampling noise depends only on the attempt count.
DRIFTS = (0.003, 0.006)
JUMP_ODDS = (0.005, 0.02)
INCIDENT_ODDS = (0.05, 0.15)
SHOCK_SIZES = (0.08, 0.16)

_GRID_POINTS = 2048
_NUM_SERIES = len(rules.FUNNELS) * len(rules.METRICS)
_FORECAST_COLUMNS = ("expected_rate", "lower_rate", "upper_rate")


def backtest_forecasts(rates: DataFrame, coverage: float) -> DataFrame:
    """Compute one-step-ahead forecasts and their ``log_score`` for each hyperparameter ``setting``.

    Each series has one row per day and runs through a grid-based Bayesian filter in a single task.
    """
    param_grid = np.array(list(product(DRIFTS, JUMP_ODDS, INCIDENT_ODDS, SHOCK_SIZES)))
    drift_std, jump_prob, incident_prob, shock_std = param_grid.T[:, :, None]
    angles = np.linspace(-np.pi / 4, 3 * np.pi / 4, _GRID_POINTS, endpoint=False)
    frequency = np.arange(_GRID_POINTS // 2 + 1)
    shock_spectrum = np.exp(-2 * (frequency * shock_std) ** 2)
    quantiles = (0.5, (1 - coverage) / 2, (1 + coverage) / 2)

    def convolve_noise(
        belief: np.ndarray, std: np.ndarray | float, shock_prob: np.ndarray
    ) -> np.ndarray:
        """Convolve via FFT with Gaussian noise of ``std`` and, with ``shock_prob``, a shock."""
        mixture_spectrum = 1 - shock_prob + shock_prob * shock_spectrum
        spectrum = (
            np.fft.rfft(belief) * np.exp(-2 * (frequency * std) ** 2) * mixture_spectrum
        )
        convolved = np.fft.irfft(spectrum).clip(min=1e-15)
        return convolved / convolved.sum(axis=1, keepdims=True)

    def forecast_series(series: pd.DataFrame) -> pd.DataFrame:
        days = series.sort_values("first_date", ignore_index=True)
        belief = np.tile(
            ((angles >= 0) & (angles <= np.pi / 2)) / _GRID_POINTS, (len(param_grid), 1)
        )
        forecasts = []
        for rate, attempts in zip(days["rate"], days["attempts"]):
            noise_std = 0.5 / np.sqrt(attempts)
            predictive_pmf = convolve_noise(belief, noise_std, incident_prob)
            cdf = predictive_pmf.cumsum(axis=1)
            quantile_angles = angles[
                [(cdf < quantile).sum(axis=1) for quantile in quantiles]
            ]
            observed_index = np.abs(
                angles - np.arcsin(np.sqrt(min(rate, 100) / 100))
            ).argmin()
            quantile_rates = 100 * np.sin(quantile_angles.clip(0, np.pi / 2)) ** 2
            forecasts.append(
                np.column_stack(
                    [*quantile_rates, np.log(predictive_pmf[:, observed_index])]
                )
            )

            belief = belief * convolve_noise(
                np.arange(_GRID_POINTS) == observed_index, noise_std, incident_prob
            )
            belief = convolve_noise(
                belief / belief.sum(axis=1, keepdims=True), drift_std, jump_prob
            )
        result = days.loc[days.index.repeat(len(param_grid))].reset_index(drop=True)
        result[[*_FORECAST_COLUMNS, "log_score"]] = np.vstack(forecasts)
        return result.assign(setting=np.tile(np.arange(len(param_grid)), len(days)))

    observations = rates.where(col("attempts") > 0).select(
        "first_date", "funnel", "metric", "rate", "attempts"
    )
    forecast_ddl = (
        "".join(f", {name} double" for name in (*_FORECAST_COLUMNS, "log_score"))
        + ", setting bigint"
    )
    # The data is small but compute-heavy, so keep AQE from coalescing it into a single task.
    grouped = observations.repartition(_NUM_SERIES, "funnel", "metric").groupBy(
        "funnel", "metric"
    )
    return grouped.applyInPandas(
        forecast_series, observations.schema.toDDL() + forecast_ddl
    )


def funnel_rate_forecast(
    rates: DataFrame, split: dt.date, coverage: float = 0.9
) -> DataFrame:
    """Tune on ``daily_rates`` before ``split``, then forecast the rest with prediction intervals."""
    backtests = materialize(backtest_forecasts(rates, coverage))
    is_training = col("first_date") < split
    score = F.round(F.sum("log_score"), 6).alias("score")
    scores = backtests.where(is_training).groupBy("setting").agg(score)
    best = scores.orderBy(desc("score"), "setting").first()
    forecasts = backtests.where(
        ~is_training & (col("setting") == (best.setting if best else 0))
    )
    return forecasts.select(
        "first_date", "funnel", "metric", "rate", *_FORECAST_COLUMNS
    )

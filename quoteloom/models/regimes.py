"""Detect calm and turbulent regimes with a two-state hidden Markov model of each series' returns.

Both states emit zero-mean returns and differ in variance. Series are independent, so they are
distributed across tasks and fitted in vectorized batches by expectation-maximization (Baum-Welch).
Labels use smoothed probabilities, so they have look-ahead: they also depend on later returns.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quoteloom.operators.returns import with_log_returns
from quoteloom.schemas import DOUBLE, SERIES, record

# EM has converged when an iteration improves the log posterior by less than this.
TOLERANCE = 1e-9

# Limits the number of bars that a task fits in one vectorized batch.
_BARS_PER_FIT = 500_000
_MIN_VARIANCE = 1e-12

# Prior pseudo-observations that keep short series from switching regimes on noise. They assume
# regimes last about 20 bars and have half and twice the series' overall variance.
_PRIOR_TRANSITIONS = np.array([[19.0, 1.0], [1.0, 19.0]])
_PRIOR_VARIANCE_FACTORS = np.array([0.5, 2.0])
_PRIOR_BARS = 5.0


def label_regimes(bars: DataFrame) -> DataFrame:
    """Return each bar's ``regime``, probability ``p_turbulent`` and daily regime volatility."""
    series_df = (
        with_log_returns(bars)
        .groupBy(*SERIES)
        .agg(F.sort_array(F.collect_list(F.struct("time", "log_return"))).alias("bars"))
        .select(*SERIES, "bars.time", "bars.log_return")
    )
    schema = record(
        series_df.schema, p_turbulent=ArrayType(DOUBLE), calm=DOUBLE, turbulent=DOUBLE
    )
    exploded_bars = F.inline(F.arrays_zip("time", "log_return", "p_turbulent"))
    is_turbulent = F.col("p_turbulent") > 0.5
    volatility = F.when(is_turbulent, F.col("turbulent")).otherwise(F.col("calm"))
    return (
        series_df.mapInArrow(_fit_batches, schema)
        .select(*SERIES, "calm", "turbulent", exploded_bars)
        .withColumn("regime", F.when(is_turbulent, "turbulent").otherwise("calm"))
        .withColumn("regime_volatility", volatility)
        .drop("calm", "turbulent")
    )


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_size = (
            _BARS_PER_FIT // int(batch["log_return"].value_lengths().to_numpy().max())
            + 1
        )
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            lengths = chunk["log_return"].value_lengths().to_numpy()
            has_bar = np.arange(lengths.max()) < lengths[:, None]
            returns = np.full(has_bar.shape, np.nan)
            returns[has_bar] = (
                chunk["log_return"].flatten().to_numpy(zero_copy_only=False)
            )
            probs, variances = fit_regimes(returns.T)
            offsets = np.append(0, lengths.cumsum())
            series_probs = pa.ListArray.from_arrays(offsets, probs.T[has_bar])
            yield (
                chunk.append_column("p_turbulent", series_probs)
                .append_column("calm", pa.array(np.sqrt(variances[0])))
                .append_column("turbulent", pa.array(np.sqrt(variances[1])))
            )


def fit_regimes(
    returns: np.ndarray, tolerance: float = TOLERANCE
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM to convergence on each column of ``returns`` (time by series, NaN where missing).

    Returns the turbulent-state probabilities (time by series) and the variances (state by series).
    """
    observed = ~np.isnan(returns)[:, None, :]
    squared_returns = np.ascontiguousarray(np.nan_to_num(returns) ** 2)[:, None, :]
    series_variance = squared_returns.sum(axis=0) / np.maximum(observed.sum(axis=0), 1)
    prior_variances = _PRIOR_VARIANCE_FACTORS[:, None] * series_variance
    variances = prior_variances.copy()
    transition_counts = np.zeros((2, 2, returns.shape[1]))
    probs = np.zeros(returns.shape)
    log_posterior = np.full(returns.shape[1], -np.inf)
    active = np.arange(returns.shape[1])
    while len(active):
        inputs = (
            array.take(active, -1)
            for array in (
                squared_returns,
                observed,
                prior_variances,
                variances,
                transition_counts,
            )
        )
        new_log_posterior, *estimates = _em_step(*inputs)
        probs[:, active], variances[:, active], transition_counts[:, :, active] = (
            estimates
        )
        improvement, log_posterior[active] = (
            new_log_posterior - log_posterior[active],
            new_log_posterior,
        )
        active = active[improvement >= tolerance]
    probs = np.where(variances[1] >= variances[0], probs, 1 - probs).clip(0, 1)
    # A constant series has zero probability of turbulence.
    return probs * (series_variance > _MIN_VARIANCE), np.sort(variances, axis=0)


def _em_step(
    squared_returns: np.ndarray,
    observed: np.ndarray,
    prior_variances: np.ndarray,
    variances: np.ndarray,
    transition_counts: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the current log posterior and state 1 probabilities, and the updated parameters."""
    transition_probs = transition_counts + _PRIOR_TRANSITIONS[:, :, None]
    transition_probs /= transition_probs.sum(axis=1, keepdims=True)
    floored_variances = np.maximum(variances, _MIN_VARIANCE)
    log_density = (
        -0.5
        * (squared_returns / floored_variances + np.log(floored_variances))
        * observed
    )
    max_log_density = log_density.max(axis=1, keepdims=True)
    emissions = np.exp(log_density - max_log_density)
    state_probs, transition_counts, log_likelihood = _forward_backward(
        emissions, transition_probs, observed
    )
    log_prior = (_PRIOR_TRANSITIONS[:, :, None] * np.log(transition_probs)).sum(
        axis=(0, 1)
    )
    log_prior -= (
        0.5
        * _PRIOR_BARS
        * (prior_variances / floored_variances + np.log(floored_variances)).sum(axis=0)
    )
    weights = state_probs * observed
    sum_squares = (weights * squared_returns).sum(
        axis=0
    ) + _PRIOR_BARS * prior_variances
    variances = sum_squares / (weights.sum(axis=0) + _PRIOR_BARS)
    return (
        log_likelihood + max_log_density.sum(axis=(0, 1)) + log_prior,
        state_probs[:, 1],
        variances,
        transition_counts,
    )


def _forward_backward(
    emissions: np.ndarray, transition_probs: np.ndarray, observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return posteriors (time, state, series), expected transition counts and log-likelihoods."""
    forward = emissions.copy()
    backward = emissions.copy()
    scales = np.ones_like(emissions[:, 0])
    for t in range(1, len(emissions)):
        forward[t] *= (forward[t - 1][:, None] * transition_probs).sum(axis=0)
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
        backward[-1 - t] *= (backward[-t] * transition_probs).sum(axis=1)
        backward[-1 - t] /= backward[-1 - t].sum(axis=0)
    pair_probs = forward[:-1, :, None] * transition_probs * backward[1:, None]
    pair_probs /= pair_probs.sum(axis=(1, 2), keepdims=True)
    initial_probs = backward[:1] / backward[:1].sum(axis=1, keepdims=True)
    state_probs = np.concatenate([initial_probs, pair_probs.sum(axis=1)])
    return (
        state_probs,
        (pair_probs * observed[1:, None]).sum(axis=0),
        np.log(scales).sum(axis=0),
    )

"""Next-bar forecasts for each series.

Features use no future data, which avoids look-ahead bias. Models are trained on bars whose next bar
is at or before a cutoff, and evaluated on the bars after the cutoff.
"""

import logging
from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.indicators import SLOW_SPAN
from quoteloom.functions.numbers import clamp, is_finite
from quoteloom.functions.times import time_literal
from quoteloom.models.training import (
    Forecast,
    fit_and_save,
    predict_probability,
    with_feature_vector,
)
from quoteloom.operators import indicators
from quoteloom.operators.bars import deduplicate_bars
from quoteloom.operators.indicators import time_ordered_window, trailing_window
from quoteloom.operators.returns import with_log_returns
from quoteloom.schemas import SERIES
from quoteloom.scratch import materialize

log = logging.getLogger(__name__)

_LOOKBACK = 20
_MAX_DEVIATIONS = 4.0

# Added to the range before the log transform, since a flat bar has a range of 0.
_RANGE_FLOOR_PCT = 0.5


def forecast_direction(bars: DataFrame, cutoff: datetime, model_path: str) -> Forecast:
    """Predict the probability ``p_up`` of a higher next close, alongside the label ``went_up``."""
    window_spec = time_ordered_window()
    log_return = F.col("log_return")
    history = indicators.with_bar_numbers(with_log_returns(bars)).withColumns(
        {
            "next_time": F.lead("time").over(window_spec),
            "went_up": F.lead("close").over(window_spec) > F.col("close"),
            "last_return": F.lag(log_return).over(window_spec),
            "volatility": F.sqrt(
                F.avg(log_return * log_return).over(trailing_window(_LOOKBACK))
            ),
            "share_flat": F.avg((log_return == 0).cast("double")).over(
                trailing_window(_LOOKBACK)
            ),
        }
    )
    history = indicators.with_moving_averages(history, [20])
    history = indicators.with_macd(indicators.with_rsi(history))

    def scale_by_volatility(change: Column) -> Column:
        scaled = F.coalesce(F.try_divide(change, "volatility"), F.lit(0.0))
        return clamp(scaled, -_MAX_DEVIATIONS, _MAX_DEVIATIONS)

    features = F.array(
        scale_by_volatility(log_return),
        scale_by_volatility(F.col("last_return")),
        scale_by_volatility(F.expr("ln(close / sma20)")),
        scale_by_volatility(F.expr("macd_hist / close")),
        F.col("rsi14") / 100,
        F.col("share_flat"),
    )
    examples = history.filter(F.col("bar_no") >= SLOW_SPAN).withColumn(
        "features", features
    )
    train_df, test_df = _split_train_test(examples, ["went_up"], cutoff)
    return predict_probability(train_df, test_df, "went_up", "p_up", model_path)


def forecast_range(bars: DataFrame, cutoff: datetime, model_path: str) -> Forecast:
    """Predict the next bar's trading range as a percentage of its close.

    Returns ``predicted_pct`` alongside the actual value. The regression uses the logs of the latest
    range and of its short and long moving averages. Fitting in log space targets the median, which
    minimizes absolute error.
    """
    window_spec = time_ordered_window()
    is_valid = is_finite("high") & F.expr("0 < low AND low <= close AND close <= high")
    rolling_means = [
        F.avg("range_pct").over(trailing_window(span)) for span in (1, 5, _LOOKBACK)
    ]
    examples = (
        deduplicate_bars(bars, is_valid, ["high", "low", "close"])
        .withColumn("range_pct", F.expr("(high - low) / close * 100"))
        .withColumns(
            {
                "bar_no": F.row_number().over(window_spec),
                "next_time": F.lead("time").over(window_spec),
                "next_range_pct": F.lead("range_pct").over(window_spec),
                "features": F.array(
                    *(F.log(mean + _RANGE_FLOOR_PCT) for mean in rolling_means)
                ),
            }
        )
        .filter(F.col("bar_no") >= _LOOKBACK)
    )
    train_df, test_df = _split_train_test(
        examples, ["range_pct", "next_range_pct"], cutoff
    )

    labelled = train_df.withColumn(
        "label", F.log(F.col("next_range_pct") + _RANGE_FLOOR_PCT)
    )
    if model := fit_and_save(LinearRegression(), labelled, model_path):
        predicted_pct = F.greatest(F.exp("prediction") - _RANGE_FLOOR_PCT, F.lit(0.0))
        scored = model.transform(with_feature_vector(test_df))
        scored = scored.withColumn("predicted_pct", predicted_pct)
    else:
        scored = test_df.withColumn("predicted_pct", F.col("range_pct"))
    predictions = materialize(scored.drop("features", "prediction"), "scores")
    metrics = predictions.agg(
        F.count("next_range_pct").alias("rows"),
        F.expr("avg(abs(predicted_pct - next_range_pct))").alias("error"),
        F.expr("avg(abs(range_pct - next_range_pct))").alias("baseline_error"),
    ).first()
    log.info("held-out quality of predicted_pct: %s", metrics.asDict())
    return Forecast(predictions, metrics.asDict())


def _split_train_test(
    examples: DataFrame, output_cols: list[str], cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (label known by the cutoff) and a test set (bars after it)."""
    projected = examples.select(*SERIES, "time", *output_cols, "next_time", "features")
    materialized = materialize(projected, "examples")
    train_df = materialized.filter(F.col("next_time") <= time_literal(cutoff))
    return train_df, materialized.filter(F.col("time") > time_literal(cutoff)).drop(
        "next_time"
    )

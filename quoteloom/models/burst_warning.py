"""Early-warning model that predicts which calm windows are followed by a volatility burst."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    seconds_interval,
    time_literal,
)
from quoteloom.models.training import Forecast, predict_probability
from quoteloom.operators.bursts import arrival_windows, is_burst
from quoteloom.scratch import materialize
from quoteloom.settings import BurstSettings


def forecast_bursts(
    ticks: DataFrame,
    cutoff: datetime,
    model_path: str,
    settings: BurstSettings = BurstSettings(),
) -> Forecast:
    """Predict next-window burst probability ``p_burst`` for each calm window from ``cutoff`` on.

    The features are price dispersion, tick count, and tick count in the window's last slide
    interval. Bursts are rare and concentrated in a few symbols, so features that identify a symbol,
    such as price level, are excluded to avoid overfitting. The model is trained on windows whose
    next window had ended by the cutoff.
    """
    in_last_slide = F.col("received_at") >= F.col("window.end") - seconds_interval(
        settings.slide_size_s
    )
    windows = arrival_windows(
        ticks, settings, F.count_if(in_last_slide).alias("closing_count")
    )

    window_spec = Window.partitionBy("symbol").orderBy("start_micros")
    window_micros = settings.window_size_s * MICROS_PER_SECOND
    features = F.array(
        F.sqrt("std_dev"), F.log("price_count"), F.log1p("closing_count")
    )
    calm_windows = materialize(
        windows.filter(F.col("price_count") >= settings.min_ticks)
        .withColumns(
            {"burst": is_burst(settings), "start_micros": epoch_micros("window_start")}
        )
        .withColumn(
            "burst_next",
            F.count_if("burst").over(
                window_spec.rangeBetween(window_micros, window_micros)
            )
            > 0,
        )
        .filter("NOT burst")
        .select(
            "symbol",
            "window_start",
            "price_count",
            "burst_next",
            features.alias("features"),
        ),
        "calm-windows",
    )
    window_start = F.col("window_start")
    train_df = calm_windows.filter(
        window_start
        <= time_literal(cutoff) - seconds_interval(2 * settings.window_size_s)
    )
    test_df = calm_windows.filter(window_start >= time_literal(cutoff))
    return predict_probability(train_df, test_df, "burst_next", "p_burst", model_path)

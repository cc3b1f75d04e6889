"""Maintain the latest technical indicators for every series.

:func:`run_technical` is the nightly job. It advances a checkpoint of recent bars and only reads
past its high-water mark, so late bars are missed until the next full recompute.
:func:`update_indicator_state` tracks write time instead, so it includes late and restated bars just
as a full recompute would.
"""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quoteloom.functions.indicators import LONGEST_SPAN
from quoteloom.functions.times import (
    day_partition_values,
    day_partition_columns,
    time_literal,
    utc_now,
)
from quoteloom.operators import summaries
from quoteloom.operators.bars import priced_bars
from quoteloom.operators.joins import Lookup, join_null_safe
from quoteloom.schemas import OHLCV, SERIES
from quoteloom.scratch import cached
from quoteloom.sources.bars import BarStore
from quoteloom.sources.tables import AtomicTable
from quoteloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_technical(
    bars: BarStore,
    warehouse: Warehouse,
    day: date | None = None,
    full_recompute: bool = False,
) -> None:
    """Write each series' latest indicators to the ``day`` partition, then replace the checkpoint.

    ``day`` (default today) only selects the output partition. The checkpoint is written last, so an
    interrupted run can be retried from the previous checkpoint.
    """
    day = day or utc_now().date()
    watermark = None if full_recompute else _high_water_mark(warehouse.checkpoint)
    history = _load_history(bars, warehouse.checkpoint, watermark)
    is_new = (
        F.lit(True) if watermark is None else F.col("time") > time_literal(watermark)
    )
    recent_bar = F.when(F.col("age") < LONGEST_SPAN, F.struct("time", *OHLCV))
    summary = summaries.summarize(
        summaries.with_age(history),
        F.collect_list(recent_bar).alias("recent_bars"),
        F.count_if(is_new).alias("new_bars"),
    )
    with cached(summary):
        indicators = summaries.with_latest_indicators(summary)
        dated_indicators = indicators.withColumns(day_partition_columns(F.lit(day)))
        warehouse.indicators.replace_folders(
            dated_indicators, scope=[day_partition_values(day)]
        )
        metrics = Observation()
        observed_summary = summary.observe(metrics, F.sum("new_bars").alias("new_bars"))
        warehouse.checkpoint.replace(
            observed_summary.select(*SERIES, F.inline("recent_bars"))
        )
    if watermark is not None:
        log.info(
            "%d bars are newer than the checkpoint of %s",
            metrics.get["new_bars"],
            watermark,
        )
    log.info("stored the indicators of %s and a new checkpoint", day)


def working_set(bars: BarStore, checkpoint: AtomicTable) -> DataFrame:
    """Return the checkpointed bars plus those after the checkpoint's high-water mark.

    Falls back to the full history if the checkpoint is missing or empty.
    """
    return _load_history(bars, checkpoint, _high_water_mark(checkpoint))


def next_checkpoint(bars: BarStore, checkpoint: AtomicTable) -> DataFrame:
    """Return the checkpoint that an incremental run over ``bars`` would write."""
    return _recent(summaries.with_age(working_set(bars, checkpoint)))


def find_missed_bars(bars: BarStore, checkpoint: AtomicTable) -> DataFrame:
    """Summarize, per series, the recent late or restated bars that incremental runs will miss.

    While a series has missed bars, its nightly indicators differ from a full recompute.
    """
    checkpointed = checkpoint.read()
    watermark = checkpointed.agg(F.max("time")).scalar()
    expected = priced_bars(bars.read().filter(F.col("time") <= watermark), ["close"])
    missed = join_null_safe(
        _recent(summaries.with_age(expected)),
        checkpointed,
        expected.columns,
        "left_anti",
    )
    return missed.groupBy(*SERIES).agg(
        F.count("*").alias("overlooked_bars"),
        F.min("time").alias("oldest_time"),
        F.max("time").alias("newest_time"),
    )


def update_indicator_state(
    bars: BarStore, warehouse: Warehouse, as_of: datetime | None = None
) -> None:
    """Merge bars written since the last run and up to ``as_of`` into the indicator state.

    ``mode`` records how each series was updated: ``new``, ``unchanged``, ``appended`` to its stored
    summary, or ``repaired`` from its history because a bar arrived out of order. The full history
    is read only for repaired series.
    """
    as_of = as_of or utc_now()
    state = warehouse.indicator_state.read()
    last_run = state.agg(F.max("as_of")).first()[0]
    if last_run is not None and last_run >= as_of:
        log.info("the indicator state already covers %s", as_of)
        return
    history = new_bars = bars.as_of(as_of).read()
    if last_run is not None:
        new_bars = history.filter(F.col("written_at") > time_literal(last_run))

    mode = (
        F.when(F.col("older").isNull(), "new")
        .when(F.col("newer").isNull(), "unchanged")
        .when(F.col("newer.first_time") > F.col("older.time"), "appended")
        .otherwise("repaired")
    )
    pairs = summaries.pair_summaries(state, _summarize(new_bars)).withColumn(
        "mode", mode
    )
    with cached(pairs):
        updated = summaries.merge_summaries(pairs.filter("mode != 'repaired'"))
        series_to_repair = Lookup(
            pairs.filter("mode = 'repaired'").select(*SERIES), SERIES
        )
        if not series_to_repair.is_empty():
            repaired = _summarize(
                series_to_repair.attach(history, ["time"], "left_semi")
            )
            updated = updated.unionByName(
                repaired.withColumn("mode", F.lit("repaired"))
            )
        warehouse.indicator_state.replace(
            summaries.with_latest_indicators(updated).withColumn(
                "as_of", time_literal(as_of)
            )
        )


def _high_water_mark(checkpoint: AtomicTable) -> datetime | None:
    watermark = checkpoint.read().agg(F.max("time")).first()[0]
    if watermark is None:
        log.info("no checkpoint at %s; reading all bars", checkpoint.path)
    return watermark


def _load_history(
    bars: BarStore, checkpoint: AtomicTable, watermark: datetime | None
) -> DataFrame:
    if watermark is None:
        # Ingests and merges leave no duplicates within a day partition.
        return priced_bars(bars.read(), few_copies=bool(bars.table.folders))
    return checkpoint.read().unionByName(priced_bars(bars.after(watermark)))


def _recent(bars_with_age: DataFrame) -> DataFrame:
    """Keep only the latest bars per series needed for the longest moving average."""
    return bars_with_age.filter(F.col("age") < LONGEST_SPAN)


def _summarize(bars: DataFrame) -> DataFrame:
    return summaries.summarize(summaries.with_age(priced_bars(bars)))

"""Indicators computed incrementally from a stream of daily bars."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quoteloom.functions.numbers import is_finite
from quoteloom.operators import summaries
from quoteloom.schemas import INDICATOR_STATE, SERIES
from quoteloom.streaming.job import StreamJob
from quoteloom.streaming.sinks import KeyedTable, foreach_batch_with_state


class IndicatorJob(StreamJob):
    """Maintains one row of current indicators per series, skipping out-of-order bars.

    The stored row is also the series' state: its time is the high-water mark, and its summary is
    used to update the averages incrementally. Each micro-batch upserts only series with new bars.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = KeyedTable(spark, f"{folder}/indicators", INDICATOR_STATE, SERIES)

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return foreach_batch_with_state(source, self._table, self._advance)

    def read(self) -> DataFrame:
        return self._table.read()

    def _advance(self, bars: DataFrame, batch_id: int) -> None:
        state = self._table.read()
        window = Window.partitionBy(*SERIES).orderBy(
            F.asc_nulls_first("written_at"), "time"
        )
        high_water_mark = F.max("time").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        # Stored high-water marks have a null written_at, so they sort before the series' new bars.
        accepted = (
            bars.filter(is_finite("close"))
            .distinct()
            .unionByName(state.select(*SERIES, "time"), allowMissingColumns=True)
            .withColumn("mark", high_water_mark)
            .filter("written_at IS NOT NULL AND (mark IS NULL OR time > mark)")
        )
        pairs = summaries.pair_summaries(
            state, summaries.summarize(summaries.with_age(accepted))
        )
        updated = summaries.merge_summaries(pairs.filter("newer IS NOT NULL"))
        self._table.upsert(summaries.with_latest_indicators(updated), batch_id)

import logging
import math
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from quoteloom.functions.times import day_partition_values, to_instant, utc_now
from quoteloom.plans import ingest, maintenance
from quoteloom.schemas import OHLCV, RAW_SNAPSHOT, SNAPSHOT, STORED_BAR
from quoteloom.settings import IngestSettings
from quoteloom.sources.snapshots import SnapshotFolders, SnapshotTable
from quoteloom.sources.tables import Table, local_frame
from tests.helpers import (
    DAY,
    START,
    timestamp_at,
    make_bar,
    collect_sorted_rows,
    make_snapshot,
)


class LandingZone(SnapshotTable):
    def land(self, *rows):
        self.table.append(local_frame(self.table.spark, rows, SNAPSHOT).coalesce(1))


@pytest.fixture
def source(spark, tmp_path):
    return LandingZone(Table(spark, str(tmp_path / "snapshots"), SNAPSHOT))


def test_ingest_breaks_timestamp_ties_and_drops_invalid_snapshots(
    source, warehouse, caplog
):
    source.land(
        *(make_snapshot(10, price) for price in (12.0, 11.0)),
        *(make_snapshot(90, price) for price in (13.0, 14.0)),
        make_snapshot(50, 0.0, volume=math.nan),
        make_snapshot(0, 99.0, time=None),
        make_snapshot(99, math.nan),
        make_snapshot(1, 5.0, symbol="NEGATIVE", volume=-1.0),
        make_snapshot(1, 5.0, symbol="UNTRADED", volume=None),
        make_snapshot(1, 7.0, day=1),
    )
    for _ in range(2):
        ingest.ingest_day(source, warehouse, DAY)
        assert collect_sorted_rows(warehouse.bars.read(), "time", *OHLCV) == [
            (START, 11, 14, 0, 14, 4)
        ]
    assert "dropped 2 snapshots and 2 bars" in caplog.text
    assert Path(
        warehouse.bars.table.path, "asset_class=stock/year=2026/month=03/day=02"
    ).is_dir()
    assert collect_sorted_rows(ingest.latest_markers(warehouse), "folder_date") == [
        (DAY,)
    ]


def test_ingest_writes_nothing_for_day_without_snapshots(source, warehouse, caplog):
    source.land(make_snapshot(1, 7.0, day=1))
    assert ingest.ingest_day(source, warehouse, DAY) == []
    assert not warehouse.bars.table.exists() and not warehouse.ledger.exists()
    assert caplog.records[-1].levelno == logging.WARNING


def test_ingest_uses_lookback_when_date_is_omitted(source, warehouse):
    today = utc_now().date()
    source.land(
        *(
            make_snapshot(1, 7.0, folder_date=today - timedelta(days=days_ago))
            for days_ago in (0, 2)
        )
    )
    (report,) = ingest.ingest_day(
        source, warehouse, settings=IngestSettings(lookback_days=2)
    )
    assert report.folder_date == today - timedelta(days=2)


def test_ingest_writes_no_marker_when_bar_write_fails(source, warehouse):
    source.land(make_snapshot(1, 7.0))
    with patch.object(Table, "replace_folders", side_effect=OSError), pytest.raises(
        OSError
    ):
        ingest.ingest_day(source, warehouse, DAY)
    assert not warehouse.ledger.exists()


def test_catch_up_resumes_after_failure_and_produces_same_ledger(source, warehouse):
    source.land(make_snapshot(1, 5.0))
    ingest.ingest_day(source, warehouse, DAY)
    first_day_files = warehouse.bars.on_day(DAY).inputFiles()
    source.land(make_snapshot(1, 6.0, day=1), make_snapshot(1, 7.0, day=2))

    original_append, marker_writes = Table.append, []

    def fail_on_second_marker(table, df):
        if marker_writes:
            raise OSError
        marker_writes.append(original_append(table, df))

    with patch.object(Table, "append", fail_on_second_marker), pytest.raises(OSError):
        ingest.catch_up(source, warehouse, "night", days_per_step=1)
    ledger = ingest.catch_up(source, warehouse, "night")

    assert collect_sorted_rows(ledger, "folder_date", "action", "bars_written") == [
        (DAY, "skipped", None),
        (timestamp_at(days=1).date(), "first_run", 1),
        (timestamp_at(days=2).date(), "first_run", 1),
    ]
    assert collect_sorted_rows(warehouse.bars.read(), "close") == [(5,), (6,), (7,)]
    assert warehouse.bars.on_day(DAY).inputFiles() == first_day_files


def test_late_snapshots_add_restate_and_remove_bars(source, warehouse):
    crypto_fields = {"symbol": "GONE", "asset_class": "crypto", "exchange": None}
    source.land(
        make_snapshot(1, 5.0),
        make_snapshot(1, 5.0, symbol="SAME"),
        make_snapshot(1, 5.0, **crypto_fields),
    )
    ingest.ingest_day(source, warehouse, DAY)
    late_fields = {"stored_at": utc_now() + timedelta(hours=1)}
    source.land(
        make_snapshot(2, 6.0, **late_fields),
        make_snapshot(2, 8.0, symbol="NEW", **late_fields),
        make_snapshot(2, 6.0, volume=-9.0, **crypto_fields, **late_fields),
    )
    changes = ingest.rerun_late_days(source, warehouse)
    assert collect_sorted_rows(changes, "symbol", "change", "old_close", "close") == [
        ("AAA", "restated", 5, 6),
        ("GONE", "removed", 5, None),
        ("NEW", "added", None, 8),
    ]
    assert collect_sorted_rows(warehouse.bars.read(), "symbol") == [
        ("AAA",),
        ("NEW",),
        ("SAME",),
    ]
    assert ingest.rerun_late_days(source, warehouse).isEmpty()


@pytest.mark.parametrize(
    "file_format, zoned", [("parquet", False), ("json", False), ("orc", True)]
)
def test_snapshot_folders_prune_by_day_and_read_symbols_from_rows(
    spark, tmp_path, file_format, zoned
):
    def get_partition_path(day):
        date_path = "year={year}/month={month}/day={day}".format(
            **day_partition_values(timestamp_at(days=day))
        )
        return tmp_path / "asset_class=crypto/symbol=BTC-USDT:霧 " / date_path

    quotes = local_frame(
        spark, [make_snapshot(5, 7.0, symbol="BTC/USDT:霧 ")], RAW_SNAPSHOT
    )
    quotes = quotes.withColumn("time", to_instant("time")) if zoned else quotes
    quotes.write.save(str(get_partition_path(0)), file_format)
    source = SnapshotFolders(spark, str(tmp_path), file_format, zoned)
    assert collect_sorted_rows(source.read(), "folder_date", "price") == [(DAY, 7)]

    # Write a deliberately corrupt file so that scanning the next day's partition would fail.
    get_partition_path(1).mkdir()
    (get_partition_path(1) / "part-0").write_text("not a data file")
    assert collect_sorted_rows(
        source.read([DAY]), "symbol", "asset_class", "folder_date", "time"
    ) == [("BTC/USDT:霧 ", "crypto", DAY, timestamp_at(5))]
    assert source.read([timestamp_at(days=2).date()]).isEmpty()


def test_merge_bars_updates_only_the_matching_key(spark, warehouse):
    for batch in (
        [make_bar(0, 1.0), make_bar(0, 2.0, exchange=None)],
        [
            make_bar(0, 3.0, exchange=None),
            make_bar(0, 4.0, exchange=None, written_at=timestamp_at(days=5)),
        ],
    ):
        maintenance.merge_bars(local_frame(spark, batch, STORED_BAR), warehouse)
    assert collect_sorted_rows(warehouse.bars.read(), "close") == [(1,), (4,)]


def test_snapshot_compaction_is_idempotent(source, warehouse):
    source.land(
        make_snapshot(1, math.nan),
        make_snapshot(1, math.nan, stored_at=timestamp_at(days=1)),
    )
    for _ in range(2):
        maintenance.compact_snapshots(source.read(), warehouse)
    assert collect_sorted_rows(
        warehouse.compacted_snapshots.read(), "stored_at", "copies"
    ) == [(timestamp_at(2), 2)]


def test_every_distinct_bar_is_either_valid_or_quarantined(spark, warehouse):
    valid_bars = [
        make_bar(0, 5.0),
        make_bar(0, 5.0),
        make_bar(1, 0.0, volume=0.0),
        make_bar(2, 5.0, open=None),
    ]
    assert (
        maintenance.quarantine_bars(
            local_frame(spark, valid_bars, STORED_BAR), warehouse
        )
        == 0
    )

    defects = [{"high": 4.0}, {"open": 6.0}, {"open": 4.0}, {"volume": -1.0}]
    invalid_bars = [
        make_bar(day, 5.0, **defect) for day, defect in enumerate(defects, start=3)
    ]
    assert (
        maintenance.quarantine_bars(
            local_frame(spark, valid_bars + invalid_bars, STORED_BAR), warehouse
        )
        == 4
    )
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            warehouse.quarantined_bars.read(), "time", "reason"
        )
    ]
    assert reasons == ["range", "high", "low", "volume"]
    assert warehouse.valid_bars.read().count() == 3

import json
from pathlib import Path

import pytest

from quoteloom.cli import main
from quoteloom.functions.times import utc_now
from quoteloom.queries.catalog import all_queries
from quoteloom.schemas import STORED_BAR
from quoteloom.sources.tables import local_frame
from quoteloom.streaming.indicators import IndicatorJob
from tests.helpers import (
    DAY,
    make_bar,
    make_message,
    collect_sorted_rows,
    make_ratio_sheet,
    make_snapshot,
    make_tick,
    write_tables,
)

CONFIG_DIR = Path(__file__).parents[1] / "config"

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def data(tmp_path):
    ratios = [("P/E", ["10"]), ("ROE (%)", ["15"]), ("Debt/Equity", ["1"])]
    return write_tables(
        tmp_path,
        price_snapshots=[
            make_snapshot(price, price, day) for day in (0, 1) for price in (10.0, 11.0)
        ],
        bar_history=[make_bar(-1, 9.0, volume=-1.0)],
        ratio_sheets=make_ratio_sheet("SOUND", *ratios)
        + make_ratio_sheet("UNKNOWN", *ratios[:1]),
        tick_messages=[make_tick(1, 0, 0), make_message(2, 1, "")],
    )


def run(command, tmp_path):
    main([*command.split(), "--warehouse", str(tmp_path / "warehouse")])


def test_batch_jobs_process_two_consecutive_days(data, tmp_path, warehouse):
    source_args = f"--snapshots {data}/price_snapshots.parquet"
    for command in (
        f"end-of-day {source_args} --date {DAY}",
        f"catch-up {source_args} --run-id second",
        f"ingest {source_args} --date {DAY}",
        "technical --date 2026-03-03",
        "indicator-state",
        "digest --date 2026-03-03",
        f"screener --sheets {data}/ratio_sheets.parquet --date {DAY}"
        f" --settings {CONFIG_DIR}/screener.json",
    ):
        run(command, tmp_path)
    assert warehouse.bars.read().count() == warehouse.checkpoint.read().count() == 2
    assert warehouse.ledger.read().filter("run_id = 'second'").count() == 1
    assert collect_sorted_rows(warehouse.indicators.read(), "day") == [("02",), ("03",)]
    assert collect_sorted_rows(warehouse.indicator_state.read(), "bar_count") == [(2,)]
    assert warehouse.digest.read().count() == 4
    assert collect_sorted_rows(warehouse.screener.read(), "symbol") == [("SOUND",)]


def test_maintenance_commands(spark, data, tmp_path, warehouse, capsys):
    source_args = f"--snapshots {warehouse.compacted_snapshots.path}"
    run(f"compact --snapshots {data}/price_snapshots.parquet", tmp_path)
    run(f"backfill {source_args}", tmp_path)
    late_snapshot = make_snapshot(99, 12.0, stored_at=utc_now(), copies=1)
    compacted_table = warehouse.compacted_snapshots
    compacted_table.append(local_frame(spark, [late_snapshot], compacted_table.schema))
    run(f"rerun-late {source_args}", tmp_path)
    assert capsys.readouterr().out == f"{DAY}: 1 restated\n"

    run(f"merge-bars {data}/bar_history.parquet", tmp_path)
    run("quarantine", tmp_path)
    assert warehouse.valid_bars.read().count() == 2
    assert collect_sorted_rows(warehouse.quarantined_bars.read(), "reason") == [
        ("volume",)
    ]


def test_stream_prints_alerts_and_writes_dead_letters(
    spark, data, tmp_path, capsys, monkeypatch
):
    monkeypatch.delenv("ALERT_CHAT_URL", raising=False)
    source_args = f"--replay {data}/tick_messages.parquet"
    run(
        f"stream price-alerts --rules {CONFIG_DIR}/rules.json --echo {source_args}",
        tmp_path,
    )
    assert "Quoted at zero" in capsys.readouterr().out
    dead_letters_df = spark.read.parquet(
        f"{tmp_path}/warehouse/streams/dead-letters/messages"
    )
    assert collect_sorted_rows(dead_letters_df, "reason") == [("empty",)]


def test_follow_bars_reads_each_file_once(spark, tmp_path):
    for day in range(2):
        local_frame(spark, [make_bar(day, 5.0)], STORED_BAR).write.parquet(
            f"{tmp_path}/bars", "append"
        )
        run(f"follow-bars {tmp_path}/bars --once", tmp_path)
    indicators_df = IndicatorJob(
        spark, f"{tmp_path}/warehouse/streams/indicators"
    ).read()
    assert collect_sorted_rows(indicators_df, "bar_count") == [(2,)]


def test_price_alerts_require_rules_option(tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("stream price-alerts --follow anywhere", tmp_path)
    assert "need --rules" in capsys.readouterr().err


def test_screener_requires_settings_option(tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("screener --sheets anywhere", tmp_path)
    assert "needs --settings" in capsys.readouterr().err


def test_check_rules_reports_shared_cooldown_and_unknown_operator(tmp_path, capsys):
    rule = {"symbol": "*", "field": "price", "operator": ">", "threshold": 5}
    path = tmp_path / "rules.json"
    path.write_text(
        json.dumps([rule, rule | {"symbol": "AAA"}, rule | {"operator": "=>"}])
    )
    main(["check-rules", str(path)])
    assert capsys.readouterr().out.splitlines() == [
        f"{path}, rule 2: shares a cooldown with rule 1",
        f"{path}, rule 3: unknown_operator",
    ]


def test_queries_can_be_listed_and_run(spark, data, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    main(["query", "intraday_bars", "--data", data, "--output", f"{tmp_path}/bars"])
    assert spark.read.parquet(f"{tmp_path}/bars").count() == 2

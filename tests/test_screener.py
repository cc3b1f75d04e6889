import logging
from datetime import date, timedelta

from quoteloom.operators.fundamentals import latest_ratios
from quoteloom.plans import screener
from quoteloom.schemas import RATIO_SHEET, SCREENER_ROW
from quoteloom.settings import ScreenerSettings
from quoteloom.sources.rules import screen_from_settings
from quoteloom.sources.tables import local_frame
from tests.helpers import DAY, collect_sorted_rows, make_ratio_sheet

YEAR_ROW_LABEL = "Ratio Year Id"


def make_screen(**thresholds):
    return screen_from_settings(ScreenerSettings(thresholds))


def test_latest_ratios_selects_latest_year_in_irregular_sheets(spark):
    pe_row = ("P/E", ["1", "2", "3"])
    rows = [
        *make_ratio_sheet(
            "a newest first", (YEAR_ROW_LABEL, ["2025.0", "2024", "2023"]), pe_row
        ),
        *make_ratio_sheet(
            "b year twice", (YEAR_ROW_LABEL, ["2024", "2025", "2025.7"]), pe_row
        ),
        *make_ratio_sheet("c no year row", pe_row),
        *make_ratio_sheet(
            "d no years",
            (YEAR_ROW_LABEL, ["TTM", None, "0"]),
            pe_row,
            ("Remark", [""] * 4),
        ),
        *make_ratio_sheet(
            "e rows twice",
            (YEAR_ROW_LABEL, ["2025"]),
            (YEAR_ROW_LABEL, ["1", "2026"]),
            ("P/E", ["9"]),
            pe_row,
        ),
        *make_ratio_sheet("f not a number", pe_row, ("P/E", ["1", "2", "NaN"])),
        *make_ratio_sheet(
            "g failed download", pe_row, fetched_on=DAY - timedelta(days=7)
        ),
        *make_ratio_sheet("g failed download", ("P/E", [])),
    ]
    ratios = latest_ratios(local_frame(spark, rows, RATIO_SHEET))
    assert collect_sorted_rows(
        ratios, "symbol", "fiscal_year", "cell_no", "pe_ratio"
    ) == [
        ("a newest first", 2025, 1, 1),
        ("b year twice", 2025, 2, 2),
        ("c no year row", None, 3, 3),
        ("d no years", None, 4, None),
        ("e rows twice", 2025, 1, 1),
        ("f not a number", None, 3, None),
        ("g failed download", None, 3, 3),
    ]


def test_screener_logs_each_step_and_overwrites_week_partition(
    spark, warehouse, caplog
):
    caplog.set_level(logging.INFO, "quoteloom")
    pe_by_symbol = {"cheap": ["20"], "dear": ["20.1"], "unknown": ["-"], "empty": []}
    rows = [
        row
        for symbol, values in pe_by_symbol.items()
        for row in make_ratio_sheet(symbol, ("P/E", values))
    ]
    sheets = local_frame(spark, rows, RATIO_SHEET)
    sunday = DAY + timedelta(days=6)

    screen = make_screen(pe_ratio={"value": 20}, eps={"value": 0}, roe={"op": ">"})
    screener.run_screener(sheets, screen, warehouse, sunday)
    assert warehouse.screener.read().schema == SCREENER_ROW
    assert collect_sorted_rows(warehouse.screener.read(), "symbol", "week") == [
        ("cheap", "10")
    ]
    for message in (
        "unknown_field",
        "no_value",
        "skipped 1 sheets",
        "1 of 3 companies",
    ):
        assert message in caplog.text

    screener.run_screener(sheets, screen, warehouse, DAY, symbols=["empty"])
    assert "no usable sheet" in caplog.text
    assert warehouse.screener.read().count() == 1

    screener.run_screener(
        sheets, make_screen(pe_ratio={"op": "<", "value": 20}), warehouse, DAY
    )
    assert warehouse.screener.read().isEmpty()


def test_week_spanning_year_boundary_is_written_to_separate_partitions(
    spark, warehouse
):
    fetch_dates = {"OLD": date(2026, 12, 29), "NEW": date(2027, 1, 1)}
    low_pe_row = ("P/E", ["5"])
    rows = [
        row
        for symbol, day in fetch_dates.items()
        for row in make_ratio_sheet(symbol, low_pe_row, fetched_on=day)
    ]
    sheets = local_frame(spark, rows, RATIO_SHEET)
    screen = make_screen(pe_ratio={"value": 20})
    for day in fetch_dates.values():
        screener.run_screener(sheets, screen, warehouse, day)
    stored_rows = collect_sorted_rows(
        warehouse.screener.read(), "year", "week", "symbol"
    )
    assert stored_rows == [("2026", "53", "OLD"), ("2027", "53", "NEW")]


def test_backfill_clears_week_when_later_download_has_no_matches(spark, warehouse):
    screens = [make_screen(pe_ratio={"value": 20})]
    rows = []
    for day_offset, pe_ratio, expected_weeks in (
        (-7, "5", 1),
        (0, "5", 2),
        (3, "50", 1),
    ):
        rows += make_ratio_sheet(
            "A", ("P/E", [pe_ratio]), fetched_on=DAY + timedelta(days=day_offset)
        )
        screener.backfill_screens(
            local_frame(spark, rows, RATIO_SHEET), screens, warehouse
        )
        assert warehouse.named_screens.read().count() == expected_weeks

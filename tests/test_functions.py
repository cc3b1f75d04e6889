import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from quoteloom.functions import numbers, times
from quoteloom.functions.alert_text import (
    format_burst_alert,
    format_fixed_point,
    format_price_alert,
)
from quoteloom.functions.comparisons import compare
from quoteloom.schemas import DATE, DOUBLE, LONG, TEXT, TIME, record
from quoteloom.session import session_settings
from quoteloom.sources.tables import local_frame


def evaluate(spark, expression, data_type, values):
    """Evaluate ``expression`` over a column ``x`` containing ``values`` and return the results."""
    df = local_frame(spark, [{"x": value} for value in values], record(x=data_type))
    return [row[0] for row in df.select(expression).collect()]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {"1": 1, " -2.5 ": -2.5, "+.5": 0.5, "3.": 3, "1.5e+01": 15, "0": 0}
    invalid_inputs = [
        None,
        "",
        ".",
        "n/a",
        "NaN",
        "inf",
        "1,204.5",
        "1d",
        "0x1p3",
        "1e999",
        "1\n",
        "٣",
    ]
    parsed = evaluate(
        spark, numbers.parse_number("x"), TEXT, [*valid_cases, *invalid_inputs]
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_pct_change_requires_finite_nonzero_base(spark):
    bases = [100.0, 220.0, 0.0, None, math.nan, math.inf]
    changes = evaluate(spark, numbers.pct_change("x", F.lit(110.0)), DOUBLE, bases)
    assert changes == [10.0, -50.0, None, None, None, None]


def test_floor_divide_is_exact_and_rounds_down(spark):
    values = [-1001, -1, 0, 999, 2**62 + 1]
    expected = [value // 1000 for value in values]
    assert evaluate(spark, numbers.floor_divide("x", 1000), LONG, values) == expected


@pytest.mark.parametrize(
    ("sign", "below_equal_above"),
    [
        ("<", [True, False, False]),
        ("<=", [True, True, False]),
        ("==", [False, True, False]),
        (">=", [False, True, True]),
        (">", [False, False, True]),
        ("!=", [None, None, None]),
    ],
)
def test_comparison_operators_at_boundary(spark, sign, below_equal_above):
    predicate = compare(F.col("x"), F.lit(sign), F.lit(5.0))
    assert evaluate(spark, predicate, DOUBLE, [4.9, 5.0, 5.1]) == below_equal_above


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_iso_timestamps_parse_as_utc_in_any_session_time_zone(spark, zone):
    expected = {
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-03-08T02:30:00.25Z": datetime(2026, 3, 8, 2, 30, 0, 250_000),
        "2026-03-08T02:30:00+07:00": datetime(2026, 3, 7, 19, 30),
        "1969-12-31T23:59:59.999999-0130": datetime(1970, 1, 1, 1, 29, 59, 999_999),
        "2026-03-08 02:30:00": None,
        "2026-02-30T00:00:00": None,
        "2026-03-08": None,
        "now": None,
    }
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(spark, times.parse_iso_time("x"), TEXT, expected) == list(
            expected.values()
        )
        timestamps = [
            datetime(2026, 3, 8, 2, 30),
            datetime(2026, 11, 1, 5, 30),
            datetime(1901, 1, 1),
        ]
        assert (
            evaluate(spark, times.from_instant(times.to_instant("x")), TIME, timestamps)
            == timestamps
        )


def test_week_partitions_use_calendar_year_and_iso_week(spark):
    days = [date(2026, 12, 31), date(2027, 1, 1), date(2027, 1, 4)]
    expected = [("2026", "53"), ("2027", "53"), ("2027", "01")]
    assert [
        tuple(times.week_partition_values(day).values()) for day in days
    ] == expected
    partition_struct = F.struct(*times.week_partition_columns("x").values())
    assert evaluate(spark, partition_struct, DATE, days) == expected


def test_format_fixed_point_rounds_exact_binary_value(spark):
    expected = {
        2.675: "+2.67",
        0.125: "+0.12",
        0.375: "+0.38",
        -0.0: "+0.00",
        -0.001: "-0.00",
    }
    expected |= {
        None: "+0.00",
        1234567.5: "+1234567.50",
        1e23: "+99999999999999991611392.00",
    }
    assert evaluate(spark, format_fixed_point("x", "+.2f"), DOUBLE, expected) == list(
        expected.values()
    )


def test_formats_price_and_burst_alerts(spark):
    alert_df = spark.sql(
        "SELECT 'A_B' symbol, '2026-03-02T09:15:00.5+07:00' timestamp, 'up 3%' message,"
        " 85000D price, CAST(NULL AS DOUBLE) pct_change, 0.5D std_dev, 7L price_count,"
        " 12.34565D mean_price"
    )
    assert alert_df.select(format_price_alert(), format_burst_alert()).first() == (
        "🚨 *Price Alert*\n*Symbol:* `A_B` | *Time:* `2026-03-02T09:15:00`\n"
        "*Signal:* up 3%\n*Price:* `85000.00` | *Change:* `+0.00%`",
        "⚡ *Volatility Burst*\n*Symbol:* `A_B`\n*Std Dev:* `0.5000` | *Ticks:* `7`\n"
        f"*Mean Price:* `{12.34565:.4f}`",
    )

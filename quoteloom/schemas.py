"""Explicit schemas for the input tables and the tables maintained by the batch jobs.

Every timestamp is a timezone-naive UTC value, so no result depends on the session time zone.
A *series* is identified by symbol, exchange and asset class; a null exchange is treated as a
distinct key value.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()

SERIES = ("symbol", "exchange", "asset_class")
OHLCV = ("open", "high", "low", "close", "volume")
MOVING_AVERAGES = ("sma20", "sma50", "sma200")
BANDS = ("bb_mid", "bb_upper", "bb_lower")
MACD = ("macd", "macd_signal", "macd_hist")
INDICATORS = (*MOVING_AVERAGES, *BANDS, "rsi14", *MACD)
RATIOS = ("pe_ratio", "pb_ratio", "roe", "de_ratio", "current_ratio")
DAY_FOLDERS = ("year", "month", "day")
WEEK_FOLDERS = ("year", "week")
ARRIVAL_ORDER = ("received_at", "message_id")


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def uniform(names: tuple[str, ...], dtype: DataType) -> StructType:
    """Build a schema whose fields all have the same data type."""
    return record(**dict.fromkeys(names, dtype))


SERIES_KEY = uniform(SERIES, TEXT)

RAW_SNAPSHOT = record(
    symbol=TEXT, exchange=TEXT, time=TIME, price=DOUBLE, volume=DOUBLE
)
ZONED_RAW_SNAPSHOT = record(
    symbol=TEXT, exchange=TEXT, time=TimestampType(), price=DOUBLE, volume=DOUBLE
)
SNAPSHOT = record(
    SERIES_KEY, time=TIME, price=DOUBLE, volume=DOUBLE, folder_date=DATE, stored_at=TIME
)
BAR = record(SERIES_KEY, record(time=TIME), uniform(OHLCV, DOUBLE))
STORED_BAR = record(BAR, written_at=TIME)
MESSAGE = record(message_id=LONG, topic=TEXT, received_at=TIME, value=TEXT)
RATIO_SHEET = record(
    symbol=TEXT,
    fetched_on=DATE,
    row_idx=INT,
    item=TEXT,
    item_en=TEXT,
    item_id=TEXT,
    cells=ArrayType(TEXT),
)
RULE_ENTRY = record(
    source=TEXT, symbol=TEXT, field=TEXT, operator=TEXT, threshold=DOUBLE, message=TEXT
)
RULE = record(record(rule_id=LONG), RULE_ENTRY)
THRESHOLD = record(threshold_id=LONG, screen=TEXT, field=TEXT, op=TEXT, value=DOUBLE)
MARKER = record(folder_date=DATE, marked_at=TIME)

DAY = uniform(DAY_FOLDERS, TEXT)
WEEK = uniform(WEEK_FOLDERS, TEXT)
INGEST_COUNTS = record(
    snapshots=LONG,
    usable=LONG,
    bars_written=LONG,
    bars_dropped=LONG,
    total_volume=DOUBLE,
)
LEDGER_ENTRY = record(MARKER, record(run_id=TEXT, action=TEXT), INGEST_COUNTS)
INDICATOR_ROW = record(BAR, uniform(INDICATORS, DOUBLE), DAY)
DIGEST_ROW = record(
    record(category=TEXT, rank=INT),
    SERIES_KEY,
    uniform(("open", "close", "volume", "pct_change"), DOUBLE),
    DAY,
)
SCREENER_ROW = record(record(symbol=TEXT), uniform(RATIOS, DOUBLE), WEEK)
NAMED_SCREEN_ROW = record(
    WEEK, record(screen=TEXT, symbol=TEXT, fetched_on=DATE), uniform(RATIOS, DOUBLE)
)
# State needed to update a series' indicators incrementally without rereading its history.
SERIES_SUMMARY = record(
    BAR,
    bar_count=LONG,
    first_time=TIME,
    first_close=DOUBLE,
    recent_closes=ArrayType(DOUBLE),
    lead12=DOUBLE,
    lead26=DOUBLE,
    lead9=DOUBLE,
)
INDICATOR_STATE = record(SERIES_SUMMARY, uniform(INDICATORS, DOUBLE))

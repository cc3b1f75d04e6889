"""Helpers for building test data and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from quoteloom import schemas
from quoteloom.queries import sql

TABLE_SCHEMAS = {
    "price_snapshots": schemas.SNAPSHOT,
    "bar_history": schemas.STORED_BAR,
    "tick_messages": schemas.MESSAGE,
    "ratio_sheets": schemas.RATIO_SHEET,
    "alert_rules": schemas.RULE,
    "watch_rules": schemas.RULE,
    "screen_thresholds": schemas.THRESHOLD,
    "ingest_markers": schemas.MARKER,
}

# A Monday.
DAY = date(2026, 3, 2)
START = datetime(2026, 3, 2)

Record = dict[str, Any]


def timestamp_at(seconds: float = 0, days: int = 0) -> datetime:
    return START + timedelta(days=days, seconds=seconds)


def make_snapshot(
    offset_seconds: float, price: float | None, day: int = 0, **overrides: Any
) -> Record:
    return {
        "symbol": "AAA",
        "exchange": "X",
        "asset_class": "stock",
        "time": timestamp_at(offset_seconds, day),
        "price": price,
        "volume": 1.0,
        "folder_date": timestamp_at(days=day).date(),
        "stored_at": timestamp_at(offset_seconds + 1, day),
    } | overrides


def make_bar(day: int, close: float | None, **overrides: Any) -> Record:
    return {
        "symbol": "AAA",
        "exchange": "X",
        "asset_class": "stock",
        "time": timestamp_at(days=day),
        **dict.fromkeys(("open", "high", "low", "close"), close),
        "volume": 1.0,
        "written_at": timestamp_at(600, day + 1),
    } | overrides


def make_message(message_id: int, offset_seconds: float, value: str | None) -> Record:
    received_at = timestamp_at(offset_seconds)
    return dict(
        message_id=message_id,
        topic="quotes.stock",
        received_at=received_at,
        value=value,
    )


def make_tick(
    message_id: int,
    offset_seconds: float,
    price: Any,
    symbol: str = "AAA",
    **overrides: Any,
) -> Record:
    body = {
        "event_type": "price.snapshot",
        "symbol": symbol,
        "source": "vnstock",
        "timestamp": timestamp_at(offset_seconds).isoformat(),
        "payload": {"price": price},
    }
    return make_message(message_id, offset_seconds, json.dumps(body | overrides))


def rule(
    rule_id: int, operator: str | None, threshold: float | None, **overrides: Any
) -> Record:
    defaults = {
        "source": "*",
        "symbol": "*",
        "field": "price",
        "message": f"rule {rule_id}",
    }
    return (
        defaults
        | {"rule_id": rule_id, "operator": operator, "threshold": threshold}
        | overrides
    )


def make_ratio_sheet(
    symbol: str, *rows: tuple[str | None, list], fetched_on: date = DAY
) -> list[Record]:
    return [
        dict(
            symbol=symbol,
            fetched_on=fetched_on,
            row_idx=index,
            item_en=label,
            cells=cells,
        )
        for index, (label, cells) in enumerate(rows)
    ]


def write_tables(folder: Path, **tables: Sequence[Mapping[str, Any]]) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(df: DataFrame, metric_name: str) -> int:
    """Execute the DataFrame and sum a Spark SQL metric over all nodes of its physical plan."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            metric, children = node.metrics().get(metric_name), node.children()
            total += metric.get().value() if metric.isDefined() else 0
            nodes.extend(children.apply(index) for index in range(children.size()))
    return total


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the schema and rows match the query's reference SQL run on ``data_dir``."""
    expected = _run_sql(sql.load_statement(query_name), data_dir)
    actual_types = [
        (field.name, field.type) for field in to_arrow_schema(result_df.schema)
    ]
    expected_types = [(field.name, field.type) for field in expected.schema]
    assert actual_types == expected_types, f"{actual_types} != {expected_types}"
    assert_same_rows(
        result_df.collect(), (row.values() for row in expected.to_pylist())
    )


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB statement against the input tables in ``data_dir`` and return its rows."""
    return list(zip(*(column.to_pylist() for column in _run_sql(statement, data_dir))))


def _run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(statement).to_arrow_table()


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding error cannot reorder rows with distinct keys."""
    exact_values = [
        (type(v).__name__, v) for v in row if v is not None and not isinstance(v, float)
    ]
    float_values = [
        (1, 0) if math.isnan(v) else (0, v) for v in row if isinstance(v, float)
    ]
    return exact_values, [value is None for value in row], float_values

"""Helpers for working with column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression in a generator so the optimizer cannot inline it into filters."""
    return F.explode(F.array(value))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]

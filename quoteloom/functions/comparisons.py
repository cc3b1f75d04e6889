"""Comparison operators supported in alert rules and screens."""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    "==": operator.eq,
    ">=": operator.ge,
    ">": operator.gt,
}


def compare(value: Column, op: Column, threshold: Column) -> Column:
    """Evaluate ``value op threshold`` with a per-row operator; null if the operator is unknown."""
    return F.coalesce(
        *(
            F.when(op == op_name, op_fn(value, threshold))
            for op_name, op_fn in COMPARISONS.items()
        )
    )

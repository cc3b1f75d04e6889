"""Load alert rules and screens from configuration files and tables."""

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quoteloom.operators.screening import Screen, Threshold
from quoteloom.schemas import RULE_ENTRY, TEXT
from quoteloom.settings import ScreenerSettings

DEFAULT_SCREEN = "default"
MAX_THRESHOLDS = 10_000


def read_rule_file(spark: SparkSession, path: str) -> DataFrame:
    """Read rules from a JSON array file, using each rule's 1-based position as ``rule_id``.

    Parsing fails if the file is not a JSON array. A malformed entry only yields nulls, so that
    validation can reject that rule individually.
    """
    entries = F.from_json("value", ArrayType(TEXT), {"mode": "FAILFAST"})
    return (
        spark.read.text(path, wholetext=True)
        .select(F.posexplode(entries).alias("position", "entry"))
        .select(
            (F.col("position") + 1).cast("long").alias("rule_id"),
            F.from_json("entry", RULE_ENTRY).alias("rule"),
        )
        .select("rule_id", "rule.*")
    )


def screen_from_settings(settings: ScreenerSettings) -> Screen:
    """Build the default screen from the thresholds in ``settings``."""
    thresholds = (
        Threshold(position, field, condition.get("op"), condition.get("value"))
        for position, (field, condition) in enumerate(
            settings.thresholds.items(), start=1
        )
    )
    return Screen(DEFAULT_SCREEN, tuple(thresholds))


def load_screens(thresholds: DataFrame) -> list[Screen]:
    """Load all screens from a threshold config table, which must be small enough to collect."""
    rows = thresholds.orderBy("screen", "threshold_id").take(MAX_THRESHOLDS + 1)
    if len(rows) > MAX_THRESHOLDS:
        raise ValueError(f"a threshold table may have at most {MAX_THRESHOLDS} rows")
    return [
        Screen(
            name,
            tuple(Threshold(r.threshold_id, r.field, r.op, r.value) for r in group),
        )
        for name, group in groupby(rows, key=lambda row: row.screen)
    ]


def load_screen(thresholds: DataFrame, name: str = DEFAULT_SCREEN) -> Screen:
    """Load one screen from a threshold table; a screen with no thresholds matches all rows."""
    screens = load_screens(thresholds.filter(F.col("screen") == name))
    return screens[0] if screens else Screen(name, ())

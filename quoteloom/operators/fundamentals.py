"""Extract company financial ratios from downloaded sheets.

A sheet has one labelled row per ratio and one unnamed cell per year. A separate row maps each cell
position to its fiscal year.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.numbers import parse_number
from quoteloom.operators.ordering import first_per_key

# The data provider's English row labels. Return on equity is in percent.
YEAR_LABEL = "Ratio Year Id"
RATIO_LABELS = {
    "pe_ratio": "P/E",
    "pb_ratio": "P/B",
    "roe": "ROE (%)",
    "de_ratio": "Debt/Equity",
    "current_ratio": "Current Ratio",
}


def sheet_ratios(sheet_rows: DataFrame) -> DataFrame:
    """Extract each sheet's latest-year ratios; ``usable`` is false for a sheet without cells.

    If the latest year appears more than once, its first position is used. A sheet with no year
    falls back to its last position and has a null ``fiscal_year``.
    """
    sheets = _aggregate_sheets(sheet_rows).withColumn(
        "fiscal_year", F.array_max("years")
    )
    position = F.coalesce(
        F.array_position("years", F.col("fiscal_year")).cast("int"), "width"
    )
    return sheets.withColumn("cell_no", position).select(
        "symbol",
        "fetched_on",
        "fiscal_year",
        "cell_no",
        *(_cell(name, F.col("cell_no")).alias(name) for name in RATIO_LABELS),
        (F.col("width") > 0).alias("usable"),
    )


def usable_ratios(sheet_rows: DataFrame) -> DataFrame:
    """Return :func:`sheet_ratios` filtered to the sheets that have cells."""
    return sheet_ratios(sheet_rows).filter("usable").drop("usable")


def latest_ratios(sheet_rows: DataFrame) -> DataFrame:
    """Return each company's latest-year ratios from its most recently fetched usable sheet."""
    return first_per_key(usable_ratios(sheet_rows), ["symbol"], [F.desc("fetched_on")])


def ratios_by_year(sheet_rows: DataFrame) -> DataFrame:
    """Explode each company's latest usable sheet into one row per year, with ``roe_change``."""
    usable_sheets = _aggregate_sheets(sheet_rows).filter("width > 0")
    latest_sheets = first_per_key(usable_sheets, ["symbol"], [F.desc("fetched_on")])
    year = F.col("fiscal_year")
    year_pos = F.array_position("years", year)
    prev_year_pos = F.array_position("years", year - 1)
    years = F.explode(F.array_distinct(F.array_compact("years")))
    return latest_sheets.withColumn("fiscal_year", years).select(
        "symbol",
        "fiscal_year",
        *(_cell(name, year_pos).alias(name) for name in RATIO_LABELS),
        (_cell("roe", year_pos) - _cell("roe", prev_year_pos)).alias("roe_change"),
    )


def _aggregate_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Aggregate to one row per sheet with its ``width``, positive ``years`` and each ratio's cells.

    If labels are duplicated, the first year row and the last row of each ratio are used.
    """

    def row_index_for(label: str) -> Column:
        return F.when(F.col("item_en") == label, F.col("row_idx"))

    def parse_year(cell: Column) -> Column:
        year = F.floor(parse_number(cell))
        return F.when(year > 0, year)

    return sheet_rows.groupBy("symbol", "fetched_on").agg(
        F.max(F.size("cells")).alias("width"),
        F.transform(F.min_by("cells", row_index_for(YEAR_LABEL)), parse_year).alias(
            "years"
        ),
        *(
            F.max_by("cells", row_index_for(label)).alias(name)
            for name, label in RATIO_LABELS.items()
        ),
    )


def _cell(ratio: str, position: Column) -> Column:
    """Parse the number at a 1-based position in a ratio's row, or return null if there is none."""
    return parse_number(F.get(ratio, position.cast("int") - 1))

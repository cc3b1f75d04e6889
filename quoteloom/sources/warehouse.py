"""Output tables of the batch jobs, stored under a single root directory."""

from pyspark.sql import SparkSession

from quoteloom import schemas
from quoteloom.schemas import DAY_FOLDERS, LONG, TEXT, TIME, WEEK_FOLDERS, record
from quoteloom.scratch import scratch_path
from quoteloom.sources.bars import BarStore
from quoteloom.sources.tables import AtomicTable, Table


class Warehouse:
    """Registry of output tables, so that all jobs use the same paths, schemas and partitioning."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.bars = BarStore(
            Table(
                spark,
                f"{root}/ohlcv.bar",
                record(schemas.STORED_BAR, schemas.DAY),
                ("asset_class", *DAY_FOLDERS),
            )
        )
        self.ledger = Table(spark, f"{root}/ohlcv.ledger", schemas.LEDGER_ENTRY)
        self.valid_bars = Table(spark, f"{root}/ohlcv.valid", schemas.BAR)
        self.quarantined_bars = Table(
            spark, f"{root}/ohlcv.quarantine", record(schemas.BAR, reason=TEXT)
        )
        self.compacted_snapshots = Table(
            spark,
            f"{root}/snapshot.compacted",
            record(schemas.SNAPSHOT, copies=LONG),
            ("asset_class", "folder_date"),
        )
        self.quarantined_snapshots = Table(
            spark, f"{root}/snapshot.quarantine", schemas.SNAPSHOT
        )
        self.indicators = Table(
            spark, f"{root}/technical.indicators", schemas.INDICATOR_ROW, DAY_FOLDERS
        )
        self.checkpoint = AtomicTable(
            spark, f"{root}/technical.checkpoint", schemas.BAR
        )
        self.indicator_state = AtomicTable(
            spark,
            f"{root}/technical.state",
            record(schemas.INDICATOR_STATE, mode=TEXT, as_of=TIME),
        )
        self.digest = Table(
            spark, f"{root}/digest", schemas.DIGEST_ROW, DAY_FOLDERS, small_folders=True
        )
        self.screener = Table(
            spark, f"{root}/screener", schemas.SCREENER_ROW, WEEK_FOLDERS
        )
        self.named_screens = Table(
            spark, f"{root}/screener.named", schemas.NAMED_SCREEN_ROW, WEEK_FOLDERS
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory, for trial runs."""
        return cls(spark, scratch_path(spark, "warehouse"))

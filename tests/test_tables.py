import shutil
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quoteloom.schemas import LONG, TEXT, record
from quoteloom.scratch import materialize, scratch_path
from quoteloom.sources.tables import AtomicTable, Table, local_frame
from tests.helpers import collect_sorted_rows

SCHEMA = record(kind=TEXT, day=TEXT, key=LONG, value=LONG)


@pytest.fixture
def frame(spark):
    return lambda *rows: local_frame(
        spark, [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, ("kind", "day"))


def list_parquet_files(table, partition_dir=""):
    return sorted(Path(table.path, partition_dir).rglob("*.parquet"))


def test_missing_table_reads_as_empty_unless_required(table):
    assert table.read().schema == SCHEMA
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.read_folders([{"day": "01"}]))
        == []
    )
    with pytest.raises(FileNotFoundError):
        table.required()


def test_scoped_overwrite_clears_matching_partitions_and_preserves_others(table, frame):
    table.replace_folders(
        frame(("a", "01", 1, 1), ("b", "01", 2, 1), ("b", "02", 3, 1))
    )
    untouched_files = list_parquet_files(table, "kind=b/day=02")
    table.replace_folders(frame(("a", "01", 4, 2)), scope=[{"day": "01"}])
    assert collect_sorted_rows(table.read()) == [("a", "01", 4, 2), ("b", "02", 3, 1)]
    table.replace_folders(frame(), scope=[{"day": "01"}])
    assert collect_sorted_rows(table.read()) == [("b", "02", 3, 1)]
    assert list_parquet_files(table, "kind=b/day=02") == untouched_files


def test_read_folders_scans_only_requested_partitions(table, frame):
    table.replace_folders(
        frame(("a", "01", 1, 1), ("b", "01", 2, 1), ("b", "02", 3, 1))
    )
    day_df = table.read_folders([{"day": "01"}])
    assert collect_sorted_rows(day_df, "key") == [(1,), (2,)]
    assert all("day=01" in path for path in day_df.inputFiles())


def test_upsert_rewrites_only_changed_partitions(table, frame):
    table.upsert(
        frame(("a/b *", "01", 1, 1), ("a/b *", "01", None, 1), ("c", "01", 3, 1)),
        ["key"],
    )
    untouched_files = list_parquet_files(table, "kind=c")
    updates = frame(("a/b *", "01", None, 2), ("a/b *", "02", 4, 2), ("c", "01", 3, 1))
    table.upsert(updates, ["key"])
    assert set(collect_sorted_rows(table.read(), "key", "value")) == {
        (1, 1),
        (None, 2),
        (3, 1),
        (4, 2),
    }
    assert list_parquet_files(table, "kind=c") == untouched_files

    files_after_upsert = list_parquet_files(table)
    table.upsert(updates, ["key"])
    assert list_parquet_files(table) == files_after_upsert


def test_upsert_recovers_partition_lost_during_swap(table, frame):
    table.upsert(frame(("a", "01", 1, 1)), ["key"])
    with patch.object(Table, "_swap_in", side_effect=OSError), pytest.raises(OSError):
        table.upsert(frame(("a", "01", 2, 2)), ["key"])
    shutil.rmtree(Path(table.path, "kind=a/day=01"))

    table.upsert(frame(("a", "01", 2, 2)), ["key"])
    assert collect_sorted_rows(table.read(), "key") == [(1,), (2,)]


@pytest.mark.parametrize(
    ("write", "left"),
    [("replace_folders", []), ("overwrite", []), ("append", [("01", 1, 2)])],
)
def test_interrupted_upsert_does_not_overwrite_later_writes(table, frame, write, left):
    table.upsert(frame(("a", "01", 1, 1)), ["key"])
    with patch.object(Table, "_swap_in", side_effect=OSError), pytest.raises(OSError):
        table.upsert(frame(("a", "01", 1, 2)), ["key"])
    getattr(table, write)(frame(("a", "01", 1, 7), ("a", "01", 2, 8)))

    table.upsert(frame(("a", "02", 3, 3)), ["key"])
    expected = [*left, ("01", 1, 7), ("01", 2, 8), ("02", 3, 3)]
    assert collect_sorted_rows(table.read(), "day", "key", "value") == expected


def test_atomic_table_can_be_replaced_by_rows_derived_from_itself(
    spark, tmp_path, frame
):
    table = AtomicTable(spark, str(tmp_path), SCHEMA)
    assert (table.version(), collect_sorted_rows(table.read())) == (-1, [])
    table.replace(frame(("a", "01", 1, 0)))
    for _ in range(3):
        table.replace(table.read().withColumn("value", F.col("value") + 1))
    assert (table.version(), collect_sorted_rows(table.read(), "value")) == (3, [(3,)])
    assert len(list(tmp_path.iterdir())) == 2


def test_uncommitted_version_is_never_read(spark, tmp_path, frame):
    table = AtomicTable(spark, str(tmp_path), SCHEMA)
    table.replace(frame(("a", "01", 1, 0)))
    table.replace(frame(("a", "01", 1, 1)))
    table.stage(frame(("a", "01", 1, 2)))
    assert collect_sorted_rows(table.read(), "value") == [(1,)]
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", F.raise_error("kind").cast("long"))
        )
    assert collect_sorted_rows(table.read(), "value") == [(1,)]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = materialize(spark.range(3), "example")
    assert materialized_df.count() == 3
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "example")

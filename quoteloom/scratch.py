"""Scratch storage for intermediate results that must survive executor loss.

Results are written under ``spark.checkpoint.dir``, in a randomly named directory that this
process creates and then deletes on exit.
"""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import Self
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from quoteloom import filesystem

# By default, Parquet buffers 100 rows before checking the page size, however large the rows are.
_WRITER_OPTIONS = {"compression": "zstd", "parquet.page.size.row.check.min": "1"}

_owned_folders: dict[str, str] = {}
_transient_tables: ContextVar["ScratchTables | None"] = ContextVar(
    "transient", default=None
)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path that all executors can access and that is deleted on process exit."""
    root = _shared_root(spark)
    if root not in _owned_folders:
        scratch_dir = f"{root.rstrip('/')}/quoteloom-{uuid4().hex}"
        fs, hadoop_path = filesystem.resolve_hadoop_path(spark, scratch_dir)
        fs.mkdirs(hadoop_path)
        atexit.register(_remove_owned_folder, fs, hadoop_path)
        _owned_folders[root] = scratch_dir
    return f"{_owned_folders[root]}/{name}-{uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Create a scratch directory and delete it when the context exits."""
    path = scratch_path(spark, name)
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        _remove_owned_folder(fs, hadoop_path)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating the lineage.

    The table is deleted when the enclosing :func:`transient_scratch` context exits, or on process
    exit if there is none.
    """
    if tables := _transient_tables.get():
        return tables.store(rows, name)
    return _stored(rows, scratch_path(rows.sparkSession, name))


class ScratchTables:
    """Context manager for scratch tables that are deleted on release or when the context exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._paths)

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        """Materialize ``rows`` as a new scratch table and return it."""
        path = scratch_path(self._spark, name)
        table = _stored(rows, path)
        self._paths[table] = path
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``; they must no longer be in use."""
        for table in tables:
            _remove_owned_folder(
                *filesystem.resolve_hadoop_path(self._spark, self._paths.pop(table))
            )


@contextmanager
def transient_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all tables created by :func:`materialize` within this context."""
    with ScratchTables(spark) as tables:
        token = _transient_tables.set(tables)
        try:
            yield
        finally:
            _transient_tables.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits; lost partitions are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**_WRITER_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _remove_owned_folder(system: JavaObject, location: JavaObject) -> None:
    # The JVM may shut down before the Python interpreter does.
    with suppress(Py4JError, ConnectionError):
        system.delete(location, True)

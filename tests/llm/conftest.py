"""Run tests concurrently, since Spark job startup dominates the runtime on small corpora.

This applies to every Spark test in this package that uses no fixture from its own module.
"""

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from quoteloom.session import SHUFFLE_PARTITIONS

OUTCOME = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    """Return a directory of realistic ``documents``, ``labels`` and ``pages`` tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(sample_corpus: str) -> pa.Table:
    return pq.read_table(f"{sample_corpus}/documents.parquet")


@pytest.fixture(scope="package", autouse=True)
def side_by_side(
    request, spark, sample_corpus, sample_documents, tmp_path_factory
) -> Iterator:
    def create_isolated_session() -> SparkSession:
        session = spark.newSession()
        session.conf.set(SHUFFLE_PARTITIONS, "3")
        return session

    fixture_factories = {
        "spark": create_isolated_session,
        "tmp_path": lambda: tmp_path_factory.mktemp("corpus"),
        "sample_corpus": lambda: sample_corpus,
        "sample_documents": lambda: sample_documents,
    }
    pool = ThreadPoolExecutor(max_workers=6)
    for item in request.session.items:
        if item.path.parent != Path(__file__).parent:
            continue
        params = item.callspec.params if hasattr(item, "callspec") else {}
        required_fixtures = (
            inspect.signature(item.obj).parameters.keys() - params.keys()
        )
        if (
            "spark" in required_fixtures
            and required_fixtures <= fixture_factories.keys()
        ):
            kwargs = params | {
                name: fixture_factories[name]() for name in required_fixtures
            }
            item.stash[OUTCOME] = pool.submit(item.obj, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Wait for a test already submitted to the thread pool instead of calling it again."""
    if OUTCOME not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME].result()
    return True

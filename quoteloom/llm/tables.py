"""Table readers and tokenizer paths for the corpus queries."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quoteloom import filesystem

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"

# A table with less than this per core may have too few row groups to keep all cores busy.
_SMALL_BYTES_PER_CORE = 16 * 1024 * 1024


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if it is small and has few files."""
    path = f"{data_dir}/documents.parquet"
    documents = spark.read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    has_few_files = len(documents.inputFiles()) < cores
    if (
        has_few_files
        and filesystem.size_in_bytes(spark, path) < cores * _SMALL_BYTES_PER_CORE
    ):
        return documents.repartition(cores, "doc_id")
    return documents


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))

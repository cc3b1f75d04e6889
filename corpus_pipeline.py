"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Intermediate results are written to Parquet, so losing an executor never triggers recomputation of
an earlier stage. All stages but the last preserve the input schema, including any extra columns,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.llm.exact_dedup import drop_exact_duplicates
from quoteloom.llm.jaccard_join import drop_near_duplicates
from quoteloom.llm.mixing import assign_round_robin_weights, mix_sources
from quoteloom.llm.quality import drop_low_quality
from quoteloom.llm.queries import SOURCE_WEIGHT_CYCLE
from quoteloom.llm.sentence_pieces import encode_pieces
from quoteloom.llm.tables import PIECE_MODEL, read_documents, get_tokenizer_path
from quoteloom.scratch import ScratchTables, materialize, transient_scratch


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or atypical for its language."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id per cluster and all documents with no words."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document that has words up to twice to match the target source weights.

    Upsampled rows keep their ``doc_id``, and a null source is treated as a separate source.
    """
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHT_CYCLE))


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, with parity and round-trip checks; null text yields no token ids."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    *upstream_stages, (last_name, last_stage) = STAGES
    docs = source_df = read_documents(spark, sf_dir)
    with ScratchTables(spark) as tables:
        for name, stage in upstream_stages:
            with transient_scratch(spark):
                previous_df, docs = docs, tables.store(stage(spark, docs, sf_dir), name)
            if previous_df is not source_df:
                tables.release(previous_df)
        return materialize(last_stage(spark, docs, sf_dir), last_name)

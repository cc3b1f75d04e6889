"""Corpus operators configured with production settings, as functions of ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm.exact_dedup import find_exact_duplicates
from quoteloom.llm.jaccard_join import find_near_duplicates
from quoteloom.llm.language_model import score_documents, train_language_model
from quoteloom.llm.line_chunks import remove_repeated_chunks
from quoteloom.llm.mixing import assign_round_robin_weights, plan_mix
from quoteloom.llm.quality import assess_quality
from quoteloom.llm.secret_scan import GENERIC_RULES, scan_secrets
from quoteloom.llm.sentence_pieces import encode_pieces
from quoteloom.llm.tables import (
    BYTE_PAIR_TOKENIZER,
    PIECE_MODEL,
    read_documents,
    read_pages,
    get_tokenizer_path,
)
from quoteloom.llm.token_store import TokenStore
from quoteloom.llm.url_filter import UrlRule, filter_urls
from quoteloom.scratch import scratch_path

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
URL_RULES = (
    UrlRule("net", "/", blocks=True),
    UrlRule("example.net", "/en/", blocks=False),
    UrlRule("example.com", "/de/", blocks=True),
    UrlRule("org", "/fr/", blocks=False),
)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with library parity and round-trip checks."""
    return encode_pieces(
        read_documents(spark, data_dir), get_tokenizer_path(PIECE_MODEL)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on the corpus with a 10% holdout, then score every document.

    Documents with a null id are never held out.
    """
    documents = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 10).eqNullSafe(0)
    model = train_language_model(documents.filter(~held_out))
    return score_documents(documents, model).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a tree model trained on the rules."""
    return filter_urls(read_pages(spark, data_dir), URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 150% of the corpus size."""
    documents = read_documents(spark, data_dir)
    return plan_mix(
        documents, assign_round_robin_weights(documents, SOURCE_WEIGHT_CYCLE)
    ).drop("text_hash")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store and return each document's token offset and checksum."""
    store = TokenStore(spark, scratch_path(spark, "token-store"))
    store.write(
        read_documents(spark, data_dir), get_tokenizer_path(BYTE_PAIR_TOKENIZER)
    )
    stored = store.read(packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line chunks across the corpus, keeping the first occurrence of each."""
    return remove_repeated_chunks(read_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the generic rule matches."""
    kinds = [rule.kind for rule in GENERIC_RULES]
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(*kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("text_hash")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return find_near_duplicates(read_documents(spark, data_dir)).drop("text_hash")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return assess_quality(read_documents(spark, data_dir)).drop("text_hash")


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")

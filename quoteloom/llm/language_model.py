"""Score text with an n-gram language model backed by log-frequency Bloom filters.

Text is tokenized into words with A-Z lowercased, followed by one end token, which also serves as
the context of the first word. Words are identified by 64-bit hashes and counted exactly. All
higher-order n-grams are stored in the filters without pruning. The model is a table with one shard
per hash range, so it scales with the corpus at a constant error rate and per-task workload.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quoteloom.llm.batches import (
    MEGABYTE,
    Batches,
    split_batches_by_size,
    first_id_of_task,
)
from quoteloom.llm.hashing import (
    TEXT_BYTES_PER_RANGE,
    HashRangePartitioner,
    pack_hashes,
    find_runs,
    unpack_hashes,
    hash_windows,
    hash_words,
)
from quoteloom.llm.log_frequency_filter import LogFrequencyFilter, dequantize_levels
from quoteloom.llm.text import count_text_bytes, text_or_empty
from quoteloom.scratch import materialize

MAX_BROADCAST_BYTES = 192 * MEGABYTE

_END_TOKEN_HASH = np.uint64(0)
_PSEUDOCOUNT = 0.1
_BLOCK_BYTES = 4 * MEGABYTE

_MESSAGE_SCHEMA = pa.schema(
    {"shard": pa.int64(), "words": pa.binary(), "ngrams": pa.binary()}
)
_BLOCK_MESSAGE_SCHEMA = _MESSAGE_SCHEMA.append(pa.field("block", pa.int64()))
_SHARD_SCHEMA = (
    "shard long, words binary, ngrams binary, n_tokens long, n_distinct long"
)
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class SmoothingSettings:
    """Settings for interpolating an n-gram's relative frequency with the lower-order estimate.

    The n-gram's weight grows with its context count c, as ``max_weight * c / (c + half_count)``.
    """

    max_weight: float = 0.5
    half_count: float = 50.0


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model. Save it by writing ``shards`` to a table, and load it with ``of``."""

    shards: DataFrame
    order: int
    ranges: HashRangePartitioner
    n_tokens: int
    n_distinct: int
    size_in_bytes: int

    @classmethod
    def of(cls, shards: DataFrame) -> Self:
        """Load a model from a DataFrame of shards."""
        order, n_shards, *totals = shards.selectExpr(
            *("max(ngram_order)", "max(n_shards)", "sum(n_tokens)", "sum(n_distinct)"),
            "sum(16 * n_distinct + length(ngrams))",
        ).first()
        return cls(
            shards,
            order or 1,
            HashRangePartitioner(n_shards or 1),
            *(value or 0 for value in totals),
        )


def train_language_model(
    documents: DataFrame,
    order: int = 2,
    bits_per_entry: int = 12,
    text_bytes_per_shard: int = TEXT_BYTES_PER_RANGE,
) -> LanguageModel:
    """Train a model by counting all n-grams up to ``order`` in the documents.

    The default of 12 bits per entry gives a 1% false-positive rate. Counts are pre-aggregated per
    block of texts before the shuffle, so frequent n-grams do not cause skew. A null or empty text
    contributes one end token, and duplicate rows are counted separately.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    ranges = HashRangePartitioner.for_text(
        count_text_bytes(documents), text_bytes_per_shard
    )

    def count_ngrams(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, _BLOCK_BYTES):
            block = _NgramBlock(batch["text"], order, ranges)
            key_counts = (
                _count_sorted_keys(np.sort(keys))
                for keys in (block.tokens, block.ngrams)
            )
            yield pa.RecordBatch.from_pylist(
                list(_build_shard_messages(ranges, *key_counts)), _MESSAGE_SCHEMA
            )

    def build_shard(messages: pa.Table) -> pa.Table:
        words, word_counts = _merge_packed_counts(messages["words"])
        bloom_filter = LogFrequencyFilter.of(
            *_merge_packed_counts(messages["ngrams"]), bits_per_entry
        )
        shard = {
            "shard": messages["shard"][0].as_py(),
            "words": pack_hashes(words, word_counts),
            "ngrams": bloom_filter.words.tobytes(),
            "n_tokens": int(word_counts.sum()),
            "n_distinct": len(words),
        }
        return pa.Table.from_pylist([shard])

    shards = (
        documents.select(text_or_empty().alias("text"))
        .mapInArrow(count_ngrams, from_arrow_schema(_MESSAGE_SCHEMA))
        .groupBy("shard")
        .applyInArrow(build_shard, _SHARD_SCHEMA)
        .withColumns({"ngram_order": F.lit(order), "n_shards": F.lit(ranges.count)})
    )
    return LanguageModel.of(materialize(shards, "language-model"))


def score_documents(
    documents: DataFrame,
    model: LanguageModel,
    smoothing: SmoothingSettings = SmoothingSettings(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Compute the log probability and perplexity of each document.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
    ``score`` is the log10 probability of the text. ``base_score`` is the log10 probability under
    the exact unigram counts with additive smoothing of 0.1, and ``n_known`` counts the tokens seen
    in training. A null or empty text is scored as a single end token, and duplicate rows are scored
    separately. A model trained on no data gives scores of 0.

    The model is broadcast if its measured size is within ``max_broadcast_bytes``. A larger model
    stays distributed and is queried through a shuffle, with identical results.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    smoothed_total = model.n_tokens + _PSEUDOCOUNT * (model.n_distinct + 1)
    scorer = _Scorer(model.order, model.ranges, smoothed_total, smoothing)
    can_broadcast = model.size_in_bytes <= max_broadcast_bytes
    scores = (_score_by_broadcast if can_broadcast else _score_by_shuffle)(
        texts, model.shards, scorer
    )
    return scores.withColumn(
        "perplexity", F.pow(F.lit(10), -F.col("score") / F.col("n_tokens"))
    )


class _NgramBlock:
    """Hashed tokens and n-grams (n >= 2) for a block of texts, with n-grams grouped by order."""

    def __init__(
        self, texts: pa.Array, order: int, ranges: HashRangePartitioner
    ) -> None:
        words, offsets = hash_words(texts)
        self.tokens = np.insert(words, offsets[1:], _END_TOKEN_HASH)
        self.starts = offsets[:-1] + np.arange(len(texts))
        self.lengths = np.diff(offsets) + 1
        position_in_text = np.arange(len(self.tokens)) - np.repeat(
            self.starts, self.lengths
        )
        # An n-gram may start at the end token preceding its text, but no earlier.
        self.ends = [
            np.flatnonzero(position_in_text >= n - 2) for n in range(2, order + 1)
        ]
        padded = np.insert(self.tokens, 0, _END_TOKEN_HASH)
        hashes = [
            hash_windows(padded, n)[ends + 2 - n] for n, ends in enumerate(self.ends, 2)
        ]
        self.ngrams = ranges.shorten(np.concatenate([words[:0], *hashes]))


# Maps sorted, distinct word and n-gram hashes to word counts and quantized n-gram levels.
_Lookup = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class _Scorer:
    order: int
    ranges: HashRangePartitioner
    mass: float
    smoothing: SmoothingSettings

    def score(self, texts: pa.RecordBatch, look_up: _Lookup) -> pa.RecordBatch:
        block = _NgramBlock(texts["text"], self.order, self.ranges)
        words, word_indices = np.unique(block.tokens, return_inverse=True)
        ngrams, ngram_indices = np.unique(block.ngrams, return_inverse=True)
        word_counts, levels = look_up(words, ngrams)
        counts = word_counts[word_indices].astype(np.float64)
        unigram_probs = (counts + _PSEUDOCOUNT) / self.mass
        smoothed_probs = self._interpolate(
            block, unigram_probs, counts, dequantize_levels(levels)[ngram_indices]
        )
        return pa.record_batch(
            {
                "doc_id": texts["doc_id"],
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(counts > 0, block.starts, dtype=np.int64),
                "base_score": np.add.reduceat(np.log10(unigram_probs), block.starts),
                "score": np.add.reduceat(np.log10(smoothed_probs), block.starts),
            }
        )

    def _interpolate(
        self,
        block: _NgramBlock,
        unigram_probs: np.ndarray,
        lower_order_counts: np.ndarray,
        estimates: np.ndarray,
    ) -> np.ndarray:
        """Interpolate token probabilities across n-gram orders.

        An n-gram cannot be more frequent than its prefix or suffix, so capping its estimated count
        at theirs corrects many of the Bloom filter's overestimates.
        """
        probs = unigram_probs.copy()
        for ends in block.ends:
            order_estimates, estimates = np.split(estimates, [len(ends)])
            context_counts = lower_order_counts[ends - 1]
            counts = np.minimum(
                order_estimates, np.minimum(context_counts, lower_order_counts[ends])
            )
            weight_per_count = self.smoothing.max_weight / (
                context_counts + self.smoothing.half_count
            )
            probs[ends] = (
                weight_per_count * counts
                + (1 - weight_per_count * context_counts) * probs[ends]
            )
            lower_order_counts = np.zeros_like(lower_order_counts)
            lower_order_counts[ends] = counts
        return probs


def _score_by_broadcast(
    texts: DataFrame, shards: DataFrame, scorer: _Scorer
) -> DataFrame:
    rows = shards.select(*_MESSAGE_SCHEMA.names).toLocalIterator(
        prefetchPartitions=True
    )
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        {row.shard: (unpack_hashes([row.words], 1), bytes(row.ngrams)) for row in rows}
    )

    def look_up(words: np.ndarray, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros(len(words), np.uint64)
        levels = np.zeros(len(ngrams), np.uint8)
        for shard, key_slice in scorer.ranges.cut(words):
            if shard in broadcast_model.value:
                counts[key_slice] = _lookup_word_counts(
                    broadcast_model.value[shard][0], words[key_slice]
                )
        for shard, key_slice in scorer.ranges.cut(ngrams):
            if shard in broadcast_model.value:
                levels[key_slice] = _lookup_ngram_levels(
                    broadcast_model.value[shard][1], ngrams[key_slice]
                )
        return counts, levels

    def score_batches(batches: Batches) -> Batches:
        return map(
            partial(scorer.score, look_up=look_up),
            split_batches_by_size(batches, _BLOCK_BYTES),
        )

    return texts.mapInArrow(score_batches, _SCORE_SCHEMA)


def _score_by_shuffle(
    texts: DataFrame, shards: DataFrame, scorer: _Scorer
) -> DataFrame:
    """Score each block of texts by shuffling its distinct keys to the model shards for lookup."""

    def assign_block_ids(batches: Batches) -> Batches:
        for block_id, batch in enumerate(
            split_batches_by_size(batches, _BLOCK_BYTES), first_id_of_task()
        ):
            yield batch.append_column("block", pa.repeat(block_id, len(batch)))

    def build_requests(rows: pa.Table) -> pa.Table:
        block = _NgramBlock(rows["text"].combine_chunks(), scorer.order, scorer.ranges)
        messages = _build_shard_messages(
            scorer.ranges, [np.unique(block.tokens)], [np.unique(block.ngrams)]
        )
        block_key = {"block": rows["block"][0].as_py()}
        return pa.Table.from_pylist(
            [message | block_key for message in messages], _BLOCK_MESSAGE_SCHEMA
        )

    def query_shard(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
        vocabulary = unpack_hashes(shard["words"].to_pylist(), 1)
        filter_bytes = shard["ngrams"][0].as_py() if len(shard) else bytes(8)
        messages = shard_requests.select(_BLOCK_MESSAGE_SCHEMA.names).to_pylist()
        for message in messages:
            words, ngrams = (
                unpack_hashes([message[field]], 0)[0] for field in ("words", "ngrams")
            )
            message["words"] = pack_hashes(
                words, _lookup_word_counts(vocabulary, words)
            )
            message["ngrams"] = pack_hashes(
                ngrams, _lookup_ngram_levels(filter_bytes, ngrams)
            )
        return pa.Table.from_pylist(messages, _BLOCK_MESSAGE_SCHEMA)

    def score_block(rows: pa.Table, block_responses: pa.Table) -> pa.Table:
        sorted_responses = block_responses.sort_by("shard")
        lookup_results = tuple(
            unpack_hashes(sorted_responses[field].to_pylist(), 1)[1]
            for field in ("words", "ngrams")
        )
        return pa.table(
            scorer.score(
                rows.combine_chunks().to_batches()[0], lambda *_: lookup_results
            )
        )

    def group_by_block():
        return blocks.toDF(*blocks.columns).groupBy("block")

    blocks = materialize(
        texts.mapInArrow(assign_block_ids, "doc_id long, text string, block long"),
        "blocks",
    )
    # For inputs larger than the training corpus, salt requests and replicate shards proportionally.
    n_replicas = (
        HashRangePartitioner.for_text(count_text_bytes(blocks)).count
        // scorer.ranges.count
        + 1
    )
    message_schema = from_arrow_schema(_BLOCK_MESSAGE_SCHEMA)
    requests = group_by_block().applyInArrow(build_requests, message_schema)
    salted_requests = requests.withColumn(
        "copy", F.pmod(F.hash("block"), F.lit(n_replicas))
    )
    replicated_shards = shards.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    cogrouped = salted_requests.groupBy("shard", "copy").cogroup(
        replicated_shards.groupBy("shard", "copy")
    )
    responses = cogrouped.applyInArrow(query_shard, message_schema)
    return (
        group_by_block()
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, _SCORE_SCHEMA)
    )


def _build_shard_messages(
    ranges: HashRangePartitioner, words: list[np.ndarray], ngrams: list[np.ndarray]
) -> Iterator[dict]:
    """Partition the word and n-gram columns by hash range, yielding one message per shard.

    The first column of each input must contain sorted hashes.
    """
    word_slices = dict(ranges.cut(words[0]))
    ngram_slices = dict(ranges.cut(ngrams[0]))
    for shard in word_slices | ngram_slices:
        yield {
            "shard": shard,
            "words": pack_hashes(
                *(column[word_slices.get(shard, slice(0))] for column in words)
            ),
            "ngrams": pack_hashes(
                *(column[ngram_slices.get(shard, slice(0))] for column in ngrams)
            ),
        }


def _count_sorted_keys(sorted_keys: np.ndarray) -> list[np.ndarray]:
    starts, counts = find_runs(sorted_keys)
    return [sorted_keys[starts], counts]


def _merge_packed_counts(blobs: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = unpack_hashes(blobs.to_pylist(), 1)
    sort_indices = np.argsort(keys)
    starts, _ = find_runs(keys[sort_indices])
    return keys[sort_indices[starts]], np.add.reduceat(counts[sort_indices], starts)


def _lookup_word_counts(vocabulary: np.ndarray, words: np.ndarray) -> np.ndarray:
    known_words, counts = vocabulary
    if not len(known_words):
        return np.zeros(len(words), np.uint64)
    indices = np.searchsorted(known_words, words).clip(max=len(known_words) - 1)
    return counts[indices] * (known_words[indices] == words)


def _lookup_ngram_levels(filter_bytes: bytes, ngrams: np.ndarray) -> np.ndarray:
    return LogFrequencyFilter(np.frombuffer(filter_bytes, np.uint64)).levels(ngrams)

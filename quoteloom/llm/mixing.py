"""Mix sources to target weights with Pareto order sampling, using only DataFrame operations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.rows import ROW_KEY, apply_copy_counts, attach, row_key
from quoteloom.llm.running_sums import with_running_sums
from quoteloom.llm.text import text_or_empty, split_words
from quoteloom.operators.joins import join_null_safe
from quoteloom.scratch import materialize

_RANDOM_BITS = 52


@dataclass(frozen=True)
class MixSettings:
    """Sampling settings for a data mix.

    ``volume`` is the target size as a multiple of the corpus word count, and ``max_copies`` limits
    how many times a document can appear.
    """

    volume: float = 1.5
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_copies < 1:
            raise ValueError(
                "volume must not be negative, and max_copies must be at least 1"
            )


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = documents.select(_source()).distinct().withColumn("place", F.lit(1))
    indexed_sources = with_running_sums(
        sources, [], [F.col("source").asc_nulls_last()], ["place"]
    )
    weight_index = ((F.col("place_so_far") - 1) % len(weights)).cast("int")
    return indexed_sources.select(
        "source", F.lit([float(w) for w in weights])[weight_index].alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    priority: Column | None = None,
) -> DataFrame:
    """Compute the integer number of ``copies`` of each document to include in the mix.

    The word budget is allocated to sources by ``weights`` (``source``, ``weight``); any shortfall
    in one source is redistributed to the others. Within a source, a document's ``expected_copies``
    scales with its ``priority``, which defaults to the logarithm of its size. The integer part of
    that number is guaranteed. For the fractional part, documents are ranked by random odds divided
    by their inclusion odds, and the sample is cut off at the rank closest to the ``target``. Each
    source is therefore within half a document of its target, and the same seed gives the same mix.

    The result also includes ``size``, ``source_size`` and ``taken``, all in words. A null source is
    treated as a separate source. Sources without a positive weight and documents without words get
    no copies. A priority that is not positive and finite defaults to 1. Duplicate rows are counted
    separately, and rank ties are broken by the smaller ``doc_id``.
    """
    word_count = F.size(split_words(text_or_empty())).cast("long")
    priority = F.log1p(word_count) if priority is None else priority
    doc_sizes = documents.select(
        *row_key(), _source(), word_count.alias("size"), priority.alias("priority")
    )
    doc_sizes = materialize(doc_sizes, "sizes").withColumn(
        "priority", _positive_or_default(F.col("priority"), 1.0)
    )

    sources = _with_copy_rates(
        _compute_source_targets(doc_sizes, weights, settings), doc_sizes, settings
    )
    expected_copies = F.least(
        F.col("rate") * F.col("priority"), F.lit(float(settings.max_copies))
    )
    expected_copies = F.when(F.col("size") > 0, expected_copies).otherwise(0.0)
    plan = _sample_copies(
        attach(doc_sizes, sources, ["source"]).withColumn(
            "expected_copies", expected_copies
        ),
        settings.seed,
    )
    sampled_word_count = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        *("doc_id", "size", "source_size", "target", sampled_word_count),
        *("copies", "expected_copies", "source", "text_hash"),
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    priority: Column | None = None,
) -> DataFrame:
    """Return each document, unchanged, once for every copy assigned by ``plan_mix``."""
    plan = materialize(plan_mix(documents, weights, settings, priority), "mix")
    return apply_copy_counts(documents, plan, "copies", also_by=["source"])


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    sources = join_null_safe(
        source_sizes, source_weights, ["source"], "left"
    ).withColumns(
        {
            "weight": _positive_or_default(F.col("weight"), 0.0),
            "cap": F.col("source_size") * settings.max_copies,
        }
    )
    sources = materialize(sources, "sources")
    total_capacity = F.sum(F.when(F.col("weight") > 0, F.col("cap")))
    spare_capacity = (
        sources.agg(total_capacity - F.sum("source_size") * settings.volume).first()[0]
        or 0.0
    )
    level = (
        _compute_water_fill_levels(
            sources.withColumn("spare", F.lit(spare_capacity)), []
        )
        .first()
        .level
    )
    target = F.least(F.col("cap").cast("double"), F.col("weight") * level)
    return sources.select("source", "source_size", target.alias("target"))


def _with_copy_rates(
    sources: DataFrame, doc_sizes: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add ``rate``, the expected copies per unit of priority needed to meet the source's target."""
    sizes_by_priority = doc_sizes.groupBy("source", "priority").agg(
        F.sum("size").alias("size")
    )
    buckets = attach(sizes_by_priority, sources, ["source"]).select(
        "source",
        (F.col("size") * F.col("priority")).alias("weight"),
        (F.col("size") * settings.max_copies).alias("cap"),
        (F.col("source_size") * settings.max_copies - F.col("target")).alias("spare"),
    )
    rates = _compute_water_fill_levels(buckets, ["source"]).withColumnRenamed(
        "level", "rate"
    )
    return join_null_safe(sources, rates, ["source"], "left")


def _compute_water_fill_levels(
    buckets: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Solve ``sum(min(cap, level * weight)) = sum(cap) - spare`` for ``level`` in each group.

    The unsaturated buckets are those with the highest cap-to-weight ratio, so they form a prefix in
    that order. Any other prefix underestimates the level, so the solution is the maximum over all
    prefixes.
    """
    sort_order = [(F.col("cap") / F.col("weight")).desc(), F.col("weight")]
    running_sums = with_running_sums(
        buckets.filter("weight > 0"), group_keys, sort_order, ["cap", "weight"]
    )
    level = F.max((F.col("cap_so_far") - F.col("spare")) / F.col("weight_so_far"))
    return running_sums.groupBy(*group_keys).agg(
        F.greatest(level, F.lit(0.0)).alias("level")
    )


def _sample_copies(documents: DataFrame, seed: int) -> DataFrame:
    """Add ``copies``: ``floor(expected_copies)``, plus one for documents in the Pareto sample."""
    base_copies = F.floor("expected_copies")
    inclusion_prob = F.col("expected_copies") - base_copies
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *ROW_KEY), 64 - _RANDOM_BITS
    )
    uniform = (random_bits + 0.5) / float(2**_RANDOM_BITS)
    ranked = documents.withColumns(
        {
            "rank": F.try_divide(_odds(uniform), _odds(inclusion_prob)),
            "open": inclusion_prob * F.col("size"),
        }
    )
    sort_order = [F.col(name).asc_nulls_last() for name in ("rank", *ROW_KEY)]
    running_sums = with_running_sums(ranked, ["source"], sort_order, ["size", "open"])
    is_sampled = (inclusion_prob > 0) & (
        F.col("size_so_far") - F.col("size") / 2 <= F.round("open_total", 3)
    )
    return running_sums.withColumn("copies", base_copies + is_sampled.cast("long"))


def _source() -> Column:
    return F.col("source").cast("string")


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)


def _positive_or_default(value: Column, default: float) -> Column:
    number = value.cast("double")
    return F.when((number > 0) & (number < float("inf")), number).otherwise(default)

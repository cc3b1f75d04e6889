"""Allow or block pages by URL using explicit rules, with gradient-boosted trees as a fallback."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.columns import prevent_inlining, alias_columns
from quoteloom.llm.rows import attach
from quoteloom.llm.url_features import lexical_features, extract_url_parts
from quoteloom.scratch import materialize

# Lengths, in DNS labels, of the host suffixes used for features.
_SUFFIX_LABELS = (1, 2)
# Pseudo-count for smoothing each suffix's block rate toward a prior of 0.5.
_PRIOR_EXAMPLES = 20


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    blocks: bool

    @property
    def name(self) -> str:
        """The host followed by the path."""
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """GBT settings. Training uses at most ``max_training_urls`` labelled URLs, sampled by hash."""

    trees: int = 15
    depth: int = 4
    learning_rate: float = 0.3
    max_training_urls: int = 100_000


@dataclass(frozen=True)
class UrlClassifier:
    """A GBT model (None if there were no labels) and the suffix statistics it uses as features."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame


def train_url_classifier(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> UrlClassifier:
    """Train a classifier on ``url`` and the boolean label ``blocked`` (null if unlabelled).

    Suffix statistics (frequency and block rate) are computed over all rows.
    """
    parsed = urls.select(*alias_columns(extract_url_parts(F.col("url"))), "blocked")
    suffix_stats = materialize(_compute_suffix_statistics(parsed), "suffixes")
    labelled_count = (
        suffix_stats.filter("labels = 1").agg(F.sum("n_labelled")).first()[0]
    )
    if not labelled_count:
        return UrlClassifier(None, suffix_stats)

    url_hash = F.xxhash64("url")
    num_buckets = labelled_count // (2 * settings.max_training_urls) + 1
    sample = parsed.filter(
        F.col("blocked").isNotNull() & (F.pmod(url_hash, F.lit(num_buckets)) == 0)
    )
    examples = (
        _with_features(sample.distinct(), suffix_stats)
        .orderBy(url_hash, "blocked")
        .limit(settings.max_training_urls)
        .select("features", F.col("blocked").cast("double").alias("label"))
    )
    examples = materialize(examples, "url-examples")
    if examples.isEmpty():
        return UrlClassifier(None, suffix_stats)
    estimator = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        minInfoGain=1e-6,
        seed=0,
    )
    return UrlClassifier(estimator.fit(examples), suffix_stats)


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], classifier: UrlClassifier | None = None
) -> DataFrame:
    """Return an allow or block verdict for each page.

    Output columns: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``block_probability``.

    The matching rule with the longest name takes precedence, with ties going to the first listed.
    Unmatched URLs are blocked if the predicted probability exceeds 0.5. If no classifier is given,
    one is trained on these pages, using the rule matches as labels.

    A URL that is null or lacks ``://`` has an empty host and path and falls back to the classifier.
    If there were no labels, the probability is null and unmatched URLs are allowed. Duplicate rows
    and null ids get no special handling.
    """
    rule_results = _with_matching_rule(
        pages.select("page_id", *alias_columns(extract_url_parts(F.col("url")))), rules
    )
    classifier = classifier or train_url_classifier(rule_results)
    if classifier.trees is None:
        scored = rule_results.withColumn(
            "block_probability", F.lit(None).cast("double")
        )
    else:
        scored = classifier.trees.transform(
            _with_features(rule_results, classifier.suffixes)
        )
        scored = scored.withColumn(
            "block_probability", vector_to_array(F.col("probability"))[1]
        )
    is_blocked = F.coalesce("blocked", F.col("block_probability") > 0.5)
    verdict = F.when(is_blocked, "block").otherwise("allow").alias("verdict")
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "block_probability"
    )


def _with_matching_rule(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the longest matching ``rule`` and its ``blocked`` flag; both are null if none matches."""
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.blocks).alias("blocked")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, blocked: boolean>")
    )
    return urls.withColumn("outcome", prevent_inlining(best_match)).select(
        *urls.columns, "outcome.*"
    )


def _compute_suffix_statistics(urls: DataFrame) -> DataFrame:
    labelled_count = F.count("blocked")
    block_rate = (F.count_if("blocked") + _PRIOR_EXAMPLES / 2) / (
        labelled_count + _PRIOR_EXAMPLES
    )
    return (
        urls.withColumn("labels", F.explode(F.lit(list(_SUFFIX_LABELS))))
        .groupBy(
            "labels", F.expr("substring_index(host, '.', -labels)").alias("suffix")
        )
        .agg(
            F.count("*").alias("n_urls"),
            labelled_count.alias("n_labelled"),
            block_rate.alias("block_rate"),
        )
    )


def _with_features(urls: DataFrame, suffix_stats: DataFrame) -> DataFrame:
    features = list(
        lexical_features(F.col("url"), F.col("host"), F.col("path")).values()
    )
    enriched = urls
    for depth in _SUFFIX_LABELS:
        stats_col = f"suffix_{depth}"
        stats_at_depth = suffix_stats.filter(F.col("labels") == depth)
        enriched = attach(
            enriched.withColumn("suffix", F.substring_index("host", ".", -depth)),
            stats_at_depth.select(
                "suffix", F.struct("n_urls", "block_rate").alias(stats_col)
            ),
            ["suffix"],
            "left",
        )
        features.append(F.log1p(F.coalesce(f"{stats_col}.n_urls", F.lit(0))))
        features.append(F.coalesce(f"{stats_col}.block_rate", F.lit(0.5)))
    vector = array_to_vector(F.array(*features).cast("array<double>"))
    return enriched.select(*urls.columns, vector.alias("features"))

"""Find series with similar returns using locality-sensitive hashing (LSH) to avoid a cross join.

Each return vector is hashed with random hyperplanes (Charikar, 2002): two vectors at angle ``a``
agree on a bit with probability ``1 - a / pi``. Series that collide in at least one band become
candidate pairs, are filtered by the Hamming distance of a longer bit sketch, and are then verified
by exact cosine similarity. The result has no false positives and few false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.operators.components import connected_components
from quoteloom.operators.joins import Lookup
from quoteloom.operators.returns import return_vectors, flatten_sparse_vectors
from quoteloom.schemas import DOUBLE, SERIES
from quoteloom.scratch import materialize

MIN_SIMILARITY = 0.8

# Larger buckets are salted, so that no task compares more than this many members to the rest.
HOT_BUCKET_SIZE = 256

# False negative rates of the banding and sketch stages for a pair exactly at the threshold.
_BAND_MISS, _SKETCH_MISS = 0.005, 0.001
_BAND_BITS = range(8, 48)
# Cost of shuffling one series in one band, expressed in sketch comparisons.
_COLLISIONS_PER_ROW = 6
# Maximum number of series sampled to estimate background similarity; it affects only the cost.
_BACKGROUND_SERIES = 512
_SKETCH_WORDS = 8
_SKETCH_BITS = 64 * _SKETCH_WORDS
_SKETCH = [f"word{index}" for index in range(_SKETCH_WORDS)]
_DAYS_PER_BLOCK = 256
_ROWS_PER_MATRIX = 2048


@dataclass(frozen=True)
class HashPlan:
    """LSH parameters for a market of ``series`` vectors; larger markets get more buckets.

    ``background`` holds cosine similarity quantiles of random pairs. Series share a market factor,
    so they collide far more often than independent vectors would, and need more bits.
    """

    series: int
    min_similarity: float
    background: tuple[float, ...] = (0.0,)

    @property
    def agreement(self) -> float:
        """The probability that a pair at the threshold lies on the same side of a hyperplane."""
        return 1 - math.acos(self.min_similarity) / math.pi

    @property
    def band_bits(self) -> int:
        """The number of bits per band that minimizes total hashing and comparison cost."""
        return min(_BAND_BITS, key=self._cost)

    @property
    def bands(self) -> int:
        """The number of bands needed to reach the target recall for pairs at the threshold."""
        return self._bands_for(self.band_bits)

    def meetings(self, bits: int) -> float:
        """Return the expected number of collisions per series in a band of ``bits`` bits."""
        agreement_probs = 1 - np.arccos(self.background) / np.pi
        return self.series * float(np.mean(agreement_probs**bits))

    def _bands_for(self, bits: int) -> int:
        return math.ceil(-math.log(_BAND_MISS) / self.agreement**bits)

    def _cost(self, bits: int) -> float:
        return self._bands_for(bits) * (_COLLISIONS_PER_ROW + self.meetings(bits))

    def sketches_agree(self) -> Column:
        """Check whether a pair's Hamming distance is small enough for an exact comparison."""
        expected = _SKETCH_BITS * (1 - self.agreement)
        margin = NormalDist().inv_cdf(1 - _SKETCH_MISS) * math.sqrt(
            expected * self.agreement
        )
        distance = F.expr(
            " + ".join(f"bit_count({word}_a ^ {word}_b)" for word in _SKETCH)
        )
        return distance <= expected + margin

    def hash_vectors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Hash each vector into a ``sketch`` and one bucket code per band."""
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_MATRIX):
                vectors = batch.slice(start, _ROWS_PER_MATRIX)
                bits = _hyperplane_sides(
                    vectors, _SKETCH_BITS + self.bands * self.band_bits
                )
                sketches = np.packbits(bits[:, :_SKETCH_BITS], axis=1).view(np.int64)
                bands = bits[:, _SKETCH_BITS:].reshape(
                    len(bits), self.bands, self.band_bits
                )
                codes = bands @ (1 << np.arange(self.band_bits))
                hashed = vectors.select(["id", "asset_class"])
                hashed = hashed.append_column("sketch", pa.array(list(sketches)))
                yield hashed.append_column("codes", pa.array(list(codes)))


class SimilarityIndex:
    """LSH index over the return vectors of a bar history."""

    def __init__(
        self,
        bars: DataFrame,
        min_similarity: float = MIN_SIMILARITY,
        crowded_bucket: int = HOT_BUCKET_SIZE,
    ) -> None:
        self._vectors = return_vectors(bars)
        self._plan = _estimate_hash_plan(self._vectors, min_similarity)
        self._crowded_bucket = crowded_bucket
        hashed = self._vectors.select(
            "id", "asset_class", "days", "weights"
        ).mapInArrow(
            self._plan.hash_vectors,
            "id long, asset_class string, sketch array<long>, codes array<long>",
        )
        self._members = (
            materialize(hashed, "hashes")
            .select("*", F.posexplode("codes").alias("band", "code"))
            .select(
                F.xxhash64("asset_class", "band", "code").alias("bucket"),
                "id",
                *(
                    F.col("sketch")[index].alias(word)
                    for index, word in enumerate(_SKETCH)
                ),
                F.lit(False).alias("settled"),
            )
        )
        self._crowds = self._crowds_among(self._members)

    def pairs(self) -> DataFrame:
        """Return similar pairs within each asset class; the series that sorts first is side a."""
        a = F.least("name_a", "name_b")
        b = F.greatest("name_a", "name_b")
        return self._confirm(self._candidates(self._members, self._crowds)).select(
            "asset_class",
            a["symbol"].alias("symbol_a"),
            a["exchange"].alias("exchange_a"),
            b["symbol"].alias("symbol_b"),
            b["exchange"].alias("exchange_b"),
            "similarity",
        )

    def comparisons(self) -> int:
        """Return the number of sketch comparisons in :meth:`pairs`, one per pair and band."""
        bucket_sizes = self._members.groupBy("bucket").count()
        return (
            bucket_sizes.agg(F.expr("sum(count * (count - 1) DIV 2)")).first()[0] or 0
        )

    def groups(self) -> DataFrame:
        """Label each series with the smallest member and the size of its connected component."""
        labelled = self._vectors.join(
            connected_components(self._spanning_links()), "id", "left"
        )
        labelled = labelled.select(
            *SERIES, F.coalesce("component", "id").alias("component")
        )
        representative = F.min(F.struct("symbol", "exchange"))
        groups = labelled.groupBy("component").agg(
            representative["symbol"].alias("group_symbol"),
            representative["exchange"].alias("group_exchange"),
            F.count("*").alias("group_size"),
        )
        return (
            Lookup(groups, ["component"]).attach(labelled, ["symbol"]).drop("component")
        )

    def _spanning_links(self) -> DataFrame:
        """Return edges with the same connectivity as :meth:`pairs`, without listing every pair.

        Members of a hot bucket are first compared with its hub. Those in the bucket's largest
        component are marked ``settled``: they are already connected and need no pairwise checks.
        """
        if self._crowds.is_empty():
            return self._confirm(self._candidates(self._members, self._crowds))
        hot_members = self._crowds.attach(self._members, ["id"])
        hub_edges = (
            hot_members.filter("id != hub")
            .selectExpr("hub AS id_a", "id AS id_b")
            .distinct()
        )
        hub_edges = materialize(
            self._confirm(hub_edges).select("id_a", "id_b"), "spokes"
        )
        members = self._members.join(connected_components(hub_edges), "id", "left")
        largest_components = (
            self._crowds.attach(
                members.filter("component IS NOT NULL"), ["id"], "left_semi"
            )
            .groupBy("bucket", "component")
            .count()
            .groupBy("bucket")
            .agg(F.max_by("component", "count").alias("core"))
        )
        members = (
            Lookup(largest_components, ["bucket"])
            .attach(members, ["id"], "left")
            .withColumn("settled", F.expr("coalesce(component = core, false)"))
            .select(self._members.columns)
        )
        remaining_edges = self._confirm(
            self._candidates(members, self._crowds_among(members))
        )
        return hub_edges.unionByName(remaining_edges.select("id_a", "id_b"))

    def _crowds_among(self, members: DataFrame) -> Lookup:
        """Find hot buckets among non-``settled`` members, with their salt count and ``hub``."""
        buckets = members.filter("NOT settled").groupBy("bucket")
        bucket_stats = buckets.agg(
            F.ceil(F.count("*") / self._crowded_bucket).alias("parts"),
            F.min_by("id", F.xxhash64("id", "bucket")).alias("hub"),
        )
        return Lookup(bucket_stats.filter("parts > 1"), ["bucket"])

    def _candidates(self, members: DataFrame, hot_buckets: Lookup) -> DataFrame:
        """Return id pairs that share a bucket, have similar sketches and are not both ``settled``.

        This is a salted self-join: each non-``settled`` member gets one salt on the build side, and
        every member probes all salts. Nearly all buckets have one salt and are shuffled only once.
        """

        def suffix_columns(suffix: str, *extra_cols: str) -> list[Column]:
            return [
                F.col(name).alias(f"{name}_{suffix}")
                for name in ("id", *extra_cols, *_SKETCH)
            ]

        is_build_row = ~F.col("settled") & (
            F.col("part") == F.pmod(F.xxhash64("id"), F.col("parts"))
        )
        build_rows = F.collect_list(
            F.when(is_build_row, F.struct(*suffix_columns("a")))
        )
        return (
            hot_buckets.attach(members, ["id"], "left")
            .fillna(1, ["parts"])
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn(
                "residents", build_rows.over(Window.partitionBy("bucket", "part"))
            )
            .select(F.inline("residents"), *suffix_columns("b", "settled"))
            .filter(F.expr("id_a < id_b OR settled_b") & self._plan.sketches_agree())
            .select("id_a", "id_b")
            .distinct()
        )

    def _confirm(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates whose exact cosine similarity meets the threshold."""

        def select_vectors(suffix: str) -> DataFrame:
            vector_exprs = (
                f"{name} AS {name}_{suffix}" for name in ("id", "days", "weights")
            )
            name = f"struct(symbol, exchange) AS name_{suffix}"
            return self._vectors.selectExpr("asset_class", name, *vector_exprs)

        cosine_udf = F.arrow_udf(_cosine_similarities, DOUBLE).asNondeterministic()
        return (
            candidates.join(select_vectors("a"), "id_a")
            .join(select_vectors("b"), ["id_b", "asset_class"])
            .withColumn(
                "similarity", cosine_udf("days_a", "weights_a", "days_b", "weights_b")
            )
            .filter(F.col("similarity") >= self._plan.min_similarity)
        )


def _estimate_hash_plan(vectors: DataFrame, min_similarity: float) -> HashPlan:
    """Build a plan from sampled cosine quantiles of below-threshold pairs in each asset class."""
    num_series = vectors.count()
    series_hash = F.xxhash64(*SERIES)
    sampled_df = vectors.filter(
        F.pmod(series_hash, F.lit(num_series // _BACKGROUND_SERIES + 1)) == 0
    )
    sample = sampled_df.orderBy(series_hash).limit(_BACKGROUND_SERIES).toArrow()
    classes = sample["asset_class"].to_numpy()
    rows, days, weights = flatten_sparse_vectors(
        *(sample[c].combine_chunks() for c in ("days", "weights"))
    )
    unique_days, columns = np.unique(days, return_inverse=True)
    matrix = np.zeros((len(sample), len(unique_days)))
    matrix[rows, columns] = weights
    cosines = (matrix @ matrix.T)[np.triu(classes[:, None] == classes, 1)]
    cosines = np.append(cosines[cosines < min_similarity].clip(-1), 0.0)
    background = np.quantile(cosines, np.arange(0.5, 1000) / 1000)
    return HashPlan(num_series, min_similarity, tuple(background.tolist()))


def _hyperplane_sides(vectors: pa.RecordBatch, num_planes: int) -> np.ndarray:
    """Return one sign bit per vector and random hyperplane.

    Hyperplanes are seeded per block of days, so all tasks get the same ones without a broadcast.
    """
    rows, days, weights = flatten_sparse_vectors(vectors["days"], vectors["weights"])
    blocks, offsets = np.divmod(days, _DAYS_PER_BLOCK)
    projections = np.zeros((vectors.num_rows, num_planes), np.float32)
    for block in np.unique(blocks):
        in_block = blocks == block
        matrix = np.zeros((vectors.num_rows, _DAYS_PER_BLOCK), np.float32)
        matrix[rows[in_block], offsets[in_block]] = weights[in_block]
        rng = np.random.default_rng(int(block) % 2**32)
        projections += matrix @ rng.standard_normal(
            (_DAYS_PER_BLOCK, num_planes), np.float32
        )
    return projections > 0


def _cosine_similarities(
    days_a: pa.Array, weights_a: pa.Array, days_b: pa.Array, weights_b: pa.Array
) -> pa.Array:
    """Compute the row-wise dot products of two columns of sparse unit vectors."""
    rows_a, day_a, weight_a = flatten_sparse_vectors(days_a, weights_a)
    rows_b, day_b, weight_b = flatten_sparse_vectors(days_b, weights_b)
    _, idx_a, idx_b = np.intersect1d(
        (rows_a << 32) + day_a,
        (rows_b << 32) + day_b,
        assume_unique=True,
        return_indices=True,
    )
    dot_products = np.bincount(
        rows_a[idx_a], weight_a[idx_a] * weight_b[idx_b], len(days_a)
    )
    return pa.array(np.minimum(dot_products, 1.0))

"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated into one node, and nodes are partitioned into candidate
groups. Each group is an initial region of the metric space. A region too large for one task is
recursively split into Voronoi cells around pivots, replicating the nodes in each cell's window to
that cell; the same recursion continues within each task. Dense clusters that pivots cannot separate
fall back to a block nested-loop join. Tasks emit counts and groups, never individual pairs.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.batches import MEGABYTE, Batches, split_batches_by_size
from quoteloom.llm.islands import (
    CandidateGroups,
    find_candidate_groups,
    find_connected_components,
)
from quoteloom.llm.rows import (
    ROW_KEY,
    apply_copy_counts,
    attach,
    doc_id_sort_key,
    row_key,
)
from quoteloom.llm.shingles import compute_shingle_sets
from quoteloom.llm.text import text_or_empty
from quoteloom.llm.voronoi import (
    MAX_PIVOTS,
    OUTER_CELL,
    MAX_SPLIT_RATIO,
    JaccardSpace,
    jaccard_distances,
)
from quoteloom.operators.components import find_component_roots
from quoteloom.operators.ordering import repartition_by_keys, top_ranked
from quoteloom.scratch import ScratchTables, materialize

# A node's load is its shingle count plus this overhead, which also caps the nodes a task compares.
_BASE_NODE_LOAD = 2000

# ``home`` marks a node's primary region; it may be replicated to others. All ``core`` nodes in a
# region match each other. ``parent_load`` is the load of the region this one was split from.
_MEMBER_SCHEMA = (
    "region long, node long, copies long, load long, parent_load long,"
    " home boolean, core boolean, shingles binary"
)
_JOIN_RESULT_SCHEMA = "node long, group long, links long"


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings. ``task_load`` limits work per task and never affects results."""

    shingle_words: int = 5
    similarity: float = 0.75
    task_load: int = 2_000_000

    def __post_init__(self) -> None:
        if not (
            self.shingle_words >= 1 and 0 < self.similarity <= 1 and self.task_load >= 1
        ):
            raise ValueError(
                "similarity must be in (0, 1], and the other settings positive"
            )

    @property
    def space(self) -> JaccardSpace:
        """The metric space, with the decimal similarity threshold as an exact fraction."""
        return JaccardSpace(Fraction(self.similarity).limit_denominator(1_000_000))


def find_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``kept`` per document.

    Words are ASCII-lowercased, and shingles are compared by 64-bit hash. ``n_links`` counts the
    other rows that meet the similarity threshold. ``component_id`` is the smallest ``doc_id`` in
    the connected component, and only that row is ``kept``. A text shorter than the shingle width
    forms a single shingle. Null, empty and blank texts match nothing and are kept. Duplicate rows
    match each other; different texts with the same ID are treated as separate documents.
    """
    texts = documents.select(*row_key(), text_or_empty().alias("text"))
    corpus = find_candidate_groups(
        texts, settings.shingle_words, settings.space.threshold
    )
    with ScratchTables(documents.sparkSession) as tables:
        regions = _split_oversized_regions(
            _build_initial_regions(texts, corpus, settings), settings, tables
        )
        join_results = _join_blocks(regions, settings).unionByName(_join_cores(regions))
        join_results = materialize(join_results, "findings")
    return _build_dedup_results(corpus, join_results)


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the documents retained by ``find_near_duplicates``, preserving all columns."""
    return apply_copy_counts(
        documents, find_near_duplicates(documents, settings), "kept"
    )


def _build_initial_regions(
    texts: DataFrame, corpus: CandidateGroups, settings: JoinSettings
) -> DataFrame:
    """Build one region per candidate group, recomputing shingles for the few candidate texts."""

    def compute_shingles(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, MEGABYTE):
            sets = compute_shingle_sets(batch["text"], settings.shingle_words)
            yield batch.drop_columns("text").append_column(
                "shingles", [s.tobytes() for s in sets]
            )

    candidates = corpus.nodes.join(corpus.islands, "node").select(
        *ROW_KEY, "island", "node", "copies"
    )
    candidate_texts = attach(texts, candidates, ROW_KEY).dropDuplicates(["node"])
    return (
        candidate_texts.select("island", "node", "copies", "text")
        .mapInArrow(
            compute_shingles, "region long, node long, copies long, shingles binary"
        )
        .withColumns(
            {
                "load": (F.length("shingles") / 8 + _BASE_NODE_LOAD).cast("long"),
                "parent_load": F.lit(None).cast("long"),
                "home": F.lit(True),
                "core": F.lit(False),
            }
        )
    )


def _split_oversized_regions(
    members: DataFrame, settings: JoinSettings, tables: ScratchTables
) -> DataFrame:
    """Split regions until they fit in one task or splitting no longer shrinks them enough."""
    levels = []
    while True:
        members = tables.store(members, "regions")
        load = F.sum("load")
        has_shrunk = F.coalesce(
            load <= MAX_SPLIT_RATIO * F.max("parent_load"), F.lit(True)
        )
        # Handling a core separately is only worthwhile if it exceeds one task's load.
        has_large_core = _sum_load_where("core") > settings.task_load
        sizes = members.groupBy("region").agg(
            load.alias("region_load"),
            _sum_load_where("home").alias("home_load"),
            F.when(has_large_core, _sum_load_where("core"))
            .otherwise(0)
            .alias("core_load"),
            F.when(has_large_core, _sum_load_where("core AND home"))
            .otherwise(0)
            .alias("core_home_load"),
            ((load > settings.task_load) & has_shrunk).alias("splits"),
        )
        sizes = tables.store(sizes.filter("home_load > 0"), "region-sizes")
        with_sizes = attach(members, sizes, ["region"])
        with_sizes = with_sizes.withColumn("core", F.expr("core AND core_load > 0"))
        levels.append(with_sizes.filter("NOT splits"))
        if sizes.filter("splits").isEmpty():
            return reduce(DataFrame.unionByName, levels)
        members = _split_into_cells(with_sizes.filter("splits"), settings)


def _split_into_cells(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign members to Voronoi cells, processing each region in slices with the same pivots."""
    space = settings.space

    def assign_cells(chunk: pa.Table, sample: pa.Table) -> pa.Table:
        chunk = chunk.drop_columns("slice").rename_columns(
            {"region_load": "parent_load"}
        )
        if not len(chunk):
            return pa.table({})
        distances = jaccard_distances(
            _unpack_shingle_sets(chunk),
            space.choose_pivots(_unpack_shingle_sets(sample.sort_by("rank"))),
        )
        cells = [
            chunk.drop_columns("home")
            .append_column("cell", [np.full(len(chunk), cell)])
            .append_column("home", [chunk["home"].to_numpy() & in_cell])
            .append_column(
                "core", [space.in_core(distances[:, cell]) & (cell != OUTER_CELL)]
            )
            .filter(in_window)
            for cell, in_cell, in_window in space.cells(distances)
        ]
        return pa.concat_tables(cells)

    num_slices = F.ceil(F.col("region_load") / settings.task_load)
    sliced_members = members.select(
        *("region", "node", "copies", "load", "region_load", "home", "shingles"),
        F.pmod(F.xxhash64("node"), num_slices).alias("slice"),
    )
    pivot_candidates = top_ranked(
        members.filter("home"),
        ["region"],
        [F.xxhash64("node", "region")],
        2 * MAX_PIVOTS,
    )
    # Both sides derive from ``members``; fresh column IDs avoid an ambiguous self-join.
    samples = pivot_candidates.select(
        "region", "rank", "shingles", F.explode(_index_range(num_slices))
    )
    samples = samples.toDF("region", "rank", "shingles", "slice")
    return (
        sliced_members.groupBy("region", "slice")
        .cogroup(samples.groupBy("region", "slice"))
        .applyInArrow(assign_cells, f"{_MEMBER_SCHEMA}, cell long")
        .withColumn("region", F.xxhash64("region", "cell"))
        .drop("cell")
    )


def _join_blocks(regions: DataFrame, settings: JoinSettings) -> DataFrame:
    """Join each ``home`` block with each ``partner`` block in a region, unless both are core.

    Nearly all regions fit in a single block.
    """
    space = settings.space

    def join_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        is_home = tile["home"].to_numpy()
        is_partner = tile["partner"].to_numpy()
        rows, columns = np.nonzero(
            space.links(_unpack_shingle_sets(tile), is_home, is_partner)
        )
        src = np.flatnonzero(is_home)[rows]
        dst = np.flatnonzero(is_partner)[columns]
        src, dst = src[src != dst], dst[src != dst]
        link_counts = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
        groups = nodes[find_component_roots(src, dst, len(tile))]
        is_linked = link_counts + np.bincount(dst, minlength=len(tile)) > 0
        return pa.table({"node": nodes, "group": groups, "links": link_counts}).filter(
            is_linked
        )

    home_block, home_blocks = _assign_blocks("home_load", "core_home_load", settings)
    partner_block, partner_blocks = _assign_blocks("region_load", "core_load", settings)
    partner_tiles = F.transform(
        home_blocks, lambda block: F.shiftleft(block, 32) + partner_block
    )
    home_tiles = F.transform(
        partner_blocks, lambda block: F.shiftleft(home_block, 32) + block
    )
    tiles = F.when(F.col("home"), F.array_union(partner_tiles, home_tiles)).otherwise(
        partner_tiles
    )
    tiled = regions.withColumn("tile", F.explode(tiles)).select(
        *("region", "tile", "node", "copies", "shingles"),
        (F.col("home") & (F.shiftright("tile", 32) == home_block)).alias("home"),
        (F.col("tile") % 2**32 == partner_block).alias("partner"),
    )
    keys = ["region", "tile"]
    return (
        repartition_by_keys(tiled, keys)
        .groupBy(*keys)
        .applyInArrow(join_tile, _JOIN_RESULT_SCHEMA)
    )


def _assign_blocks(
    load_col: str, core_load_col: str, settings: JoinSettings
) -> tuple[Column, Column]:
    """Return, for one side of the join, a node's block ID and the blocks to compare it against.

    Core blocks are numbered after non-core blocks.
    """
    num_non_core = F.ceil((F.col(load_col) - F.col(core_load_col)) / settings.task_load)
    num_core = F.ceil(F.col(core_load_col) / settings.task_load)
    non_core_index, core_index = (
        F.pmod(F.xxhash64("node"), F.greatest(n, F.lit(1)))
        for n in (num_non_core, num_core)
    )
    block_id = F.when(F.col("core"), num_non_core + core_index).otherwise(
        non_core_index
    )
    return block_id, _index_range(
        F.when(F.col("core"), num_non_core).otherwise(num_non_core + num_core)
    )


def _join_cores(regions: DataFrame) -> DataFrame:
    """Count matches within each core; the triangle inequality makes comparisons unnecessary."""
    cores = regions.filter("core").select("region", "node", "copies", "home")
    totals = cores.groupBy("region").agg(
        F.min("node").alias("group"), F.sum("copies").alias("all")
    )
    link_count = F.when(F.col("home"), F.col("all") - F.col("copies")).otherwise(0)
    return attach(cores, totals, ["region"]).select(
        "node", "group", link_count.alias("links")
    )


def _build_dedup_results(corpus: CandidateGroups, join_results: DataFrame) -> DataFrame:
    link_counts = join_results.groupBy("node").agg(F.sum("links").alias("links"))
    components = find_connected_components(join_results).join(link_counts, "node")
    nodes = (
        corpus.nodes.join(components, "node", "left")
        .withColumns(
            {
                "component": F.coalesce("component", "node"),
                "n_links": F.coalesce("links", F.lit(0)) + F.col("copies") - 1,
            }
        )
        .filter("n_links > 0")
    )
    nodes = materialize(nodes, "linked-nodes")
    representatives = nodes.groupBy("component").agg(
        F.min(doc_id_sort_key("text_hash", "node")).alias("first")
    )
    node_results = attach(nodes, representatives, ["component"]).select(
        "fingerprint", "n_links", "first"
    )
    is_singleton = F.col("n_links").isNull()
    return attach(corpus.rows, node_results, ["fingerprint"], "left").select(
        *("doc_id", "n_shingles"),
        F.when(is_singleton, F.col("doc_id"))
        .otherwise(F.col("first.doc_id"))
        .alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (is_singleton | (F.col("row") == F.col("first.node"))).alias("kept"),
        "text_hash",
    )


def _sum_load_where(condition: str) -> Column:
    return F.sum(F.when(F.expr(condition), F.col("load")).otherwise(0))


def _index_range(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count - 1``, empty if ``count`` is 0."""
    return F.array_remove(F.sequence(F.lit(0), count), count)


def _unpack_shingle_sets(members: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(blob, np.uint64) for blob in members["shingles"].to_pylist()]

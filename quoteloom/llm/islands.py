"""Partition a corpus into candidate groups so that no Jaccard match spans two groups.

Unrelated texts share no shingles, so they are all at distance 1 from any pivot and pivots alone
cannot separate them. Prefix filtering separates them before the metric join. With shingles sorted
by ascending frequency, two sets can reach similarity t only if their prefixes of length
``n - ceil(t * n) + 1`` overlap. Sets connected by overlapping prefixes form a candidate group (the
``island`` column); a set with enough unique shingles belongs to no group.

Blocks of texts emit shingle postings partitioned by hash range, and each range returns the shared
shingles to their blocks. Both shuffles use packed payloads: as a corpus grows, more shingles are
shared and each text's shingles span more ranges, so individual rows would outgrow the input texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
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
    HashRangePartitioner,
    mix64,
    pack_hashes,
    find_runs,
    spans,
    unpack_hashes,
)
from quoteloom.llm.rows import ROW_KEY, attach, doc_id_sort_key
from quoteloom.llm.shingles import compute_shingle_sets
from quoteloom.llm.text import count_text_bytes
from quoteloom.operators.components import connected_components
from quoteloom.scratch import materialize

_BLOCK_BYTES = 4 * MEGABYTE

_INT64_LIST = pa.list_(pa.int64())
_ROW_FIELDS = dict.fromkeys(["row", *ROW_KEY, "n_shingles"], pa.int64()) | {
    "fingerprint": pa.binary()
}
_ANCHORED_ROW_SCHEMA = pa.schema(_ROW_FIELDS | {"anchors": _INT64_LIST})

# A holder ID identifies the row, or group of rows within a block, that contains a shingle. A block
# emits one posting per shingle, so even a shingle present in every document creates no hot key.
# A record contains either a ``packed`` payload shuffled between a block and a hash range, or the
# block's ``rows``, which pass through under a dedicated negative range ID.
_SHUFFLE_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["block", "hash_range"], pa.int64())
    | {
        "packed": pa.binary(),
        "rows": pa.list_(pa.struct(_ROW_FIELDS | {"holders": _INT64_LIST})),
    }
)


@dataclass(frozen=True)
class CandidateGroups:
    """Corpus metadata required by the similarity join.

    ``rows`` has each document's ``row`` ID, ``ROW_KEY``, ``n_shingles`` and the 128-bit
    ``fingerprint`` of its shingle set. ``nodes`` has one row per distinct non-empty set: its first
    document, with the row ID as ``node`` and the document count as ``copies``. ``islands`` maps
    ``node`` to its candidate group, ``island``, for groups with more than one node.
    """

    rows: DataFrame
    nodes: DataFrame
    islands: DataFrame


def find_candidate_groups(
    texts: DataFrame, width: int, threshold: Fraction
) -> CandidateGroups:
    """Count shingle frequencies in ``texts`` (``ROW_KEY``, ``text``) and build candidate groups."""
    ranges = HashRangePartitioner.for_text(count_text_bytes(texts))
    emit_postings = partial(_emit_postings, width=width, ranges=ranges)
    record_schema, row_schema = map(
        from_arrow_schema, (_SHUFFLE_RECORD_SCHEMA, _ANCHORED_ROW_SCHEMA)
    )
    # Sort so that a retried task produces the same blocks with the same IDs.
    anchored = (
        texts.sortWithinPartitions(*ROW_KEY)
        .mapInArrow(emit_postings, record_schema)
        .groupBy("hash_range")
        .applyInArrow(lambda records: _reduce_postings(records, ranges), record_schema)
        .groupBy("block")
        .applyInArrow(
            lambda records: _assign_prefix_anchors(records, threshold), row_schema
        )
    )
    rows = materialize(anchored, "rows")
    nodes = materialize(_build_nodes(rows), "nodes")
    anchors = rows.select(
        F.col("row").alias("node"), F.explode("anchors").alias("group")
    )
    groups = find_connected_components(anchors.join(nodes, "node", "left_semi")).toDF(
        "node", "island"
    )
    non_singletons = groups.groupBy("island").count().where("count > 1").drop("count")
    return CandidateGroups(
        rows.drop("anchors"), nodes, attach(groups, non_singletons, ["island"])
    )


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Return each ``node``'s ``component`` by merging every ``group`` with those it overlaps."""
    groups = F.sort_array(F.collect_set("group")).alias("groups")
    node_groups = materialize(memberships.groupBy("node").agg(groups), "groups")
    min_group = F.col("groups")[0]
    edges = node_groups.select(
        min_group.alias("id_a"), F.explode("groups").alias("id_b")
    )
    labels = connected_components(edges.where("id_a != id_b").distinct())
    labelled = attach(
        node_groups.select("node", min_group.alias("id")), labels, ["id"], "left"
    )
    return labelled.select("node", F.coalesce("component", "id").alias("component"))


def _build_nodes(rows: DataFrame) -> DataFrame:
    return (
        rows.where("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(
            F.min(doc_id_sort_key("text_hash", "row")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select(
            F.col("first.row").alias("node"),
            *("first.doc_id", "first.text_hash", "fingerprint", "n_shingles", "copies"),
        )
    )


def _emit_postings(
    batches: Batches, width: int, ranges: HashRangePartitioner
) -> Batches:
    """Yield each block's shuffle records, with row and holder IDs offset by the block ID."""
    block_id = first_id_of_task()
    for batch in split_batches_by_size(batches, _BLOCK_BYTES):
        shingle_sets = compute_shingle_sets(batch["text"], width)
        shingles, holders, row_counts, memberships = _build_shingle_postings(
            shingle_sets, ranges
        )
        rows = [
            key
            | {
                "row": block_id + row_index,
                "n_shingles": len(shingle_sets[row_index]),
                "fingerprint": xxhash.xxh3_128_digest(
                    shingle_sets[row_index].tobytes()
                ),
                "holders": [block_id + row_index],
            }
            for row_index, key in enumerate(batch.select(ROW_KEY).to_pylist())
        ]
        for row_index, holder in memberships:
            rows[row_index]["holders"].append(block_id + holder)
        records = [{"block": block_id, "hash_range": -1 - block_id, "rows": rows}]
        for range_id, span in ranges.cut(shingles):
            postings = pack_hashes(
                shingles[span], block_id + holders[span], row_counts[span]
            )
            records.append(
                {"block": block_id, "hash_range": range_id, "packed": postings}
            )
        yield pa.RecordBatch.from_pylist(records, _SHUFFLE_RECORD_SCHEMA)
        block_id += int(holders.max(initial=len(shingle_sets))) + 1


def _build_shingle_postings(
    shingle_sets: list[np.ndarray], ranges: HashRangePartitioner
) -> tuple[np.ndarray, np.ndarray, np.ndarray, Iterator[tuple[int, int]]]:
    """Return a block's sorted distinct shingles, their holder IDs, and each holder's row count.

    Multi-row holders get IDs after the row IDs; the last return value lists their (row, holder)
    pairs. Shingles whose truncated hashes collide count as shared, which can only enlarge
    candidate groups.
    """
    shingles = ranges.shorten(np.concatenate(shingle_sets))
    order = np.argsort(shingles)
    shingles = shingles[order]
    row_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(s) for s in shingle_sets]
    )[order]
    starts, counts = find_runs(shingles)
    shared = np.flatnonzero(counts > 1)
    signatures = _hash_member_groups(
        row_indices[spans(starts[shared], counts[shared])], counts[shared]
    )
    _, first_runs, group_ids = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    holders = row_indices[starts]
    holders[shared] = len(shingle_sets) + group_ids
    first_runs = shared[first_runs]
    members = row_indices[spans(starts[first_runs], counts[first_runs])]
    memberships = zip(
        members.tolist(), np.repeat(holders[first_runs], counts[first_runs]).tolist()
    )
    return shingles[starts], holders, counts, memberships


def _hash_member_groups(members: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute an order-independent hash for each group of ``counts`` consecutive members."""
    return np.add.reduceat(mix64(members.view(np.uint64)), np.cumsum(counts) - counts)


def _reduce_postings(records: pa.Table, ranges: HashRangePartitioner) -> pa.Table:
    """Return one record per block with shared shingles in this range; pass row records through."""
    if records["rows"][0].is_valid:
        return records
    shared = _count_shared_shingles(records["packed"].to_pylist(), ranges)
    block_ids = np.sort(records["block"].to_numpy())
    block_ids = block_ids[
        np.searchsorted(block_ids, shared["holder"].to_numpy(), "right") - 1
    ]
    order = np.lexsort((shared["anchor"].to_numpy(), block_ids))
    columns = [
        shared[name].to_numpy()
        for name in ("anchor", "holder", "frequency", "shingles")
    ]
    results = []
    for start, count in zip(*find_runs(block_ids[order])):
        indices = order[start : start + count]
        results.append(
            {
                "block": block_ids[indices[0]],
                "packed": pack_hashes(*(c[indices] for c in columns)),
            }
        )
    return pa.Table.from_pylist(results, _SHUFFLE_RECORD_SCHEMA)


def _count_shared_shingles(
    postings: list[bytes], ranges: HashRangePartitioner
) -> pa.Table:
    """Count the ``shingles`` with a document ``frequency`` above 1, per ``holder`` and ``anchor``.

    An anchor is a hash representing all shingles with the same holders, which are equivalent for
    prefix filtering. Anchors are truncated like shingle hashes, and collisions can likewise only
    enlarge candidate groups.
    """
    shingles, holders, row_counts = unpack_hashes(postings, 2)
    order = np.argsort(shingles)
    starts, counts = find_runs(shingles[order])
    is_shared = (counts > 1) | (row_counts > 1)[order[starts]]
    starts = starts[is_shared]
    counts = counts[is_shared]
    order = order[spans(starts, counts)]
    frequency = np.add.reduceat(row_counts[order], np.cumsum(counts) - counts)
    holders = holders[order]
    anchors = ranges.shorten(_hash_member_groups(holders, counts))
    columns = [
        holders.view(np.int64),
        np.repeat(frequency, counts),
        np.repeat(anchors, counts),
    ]
    shared = pa.table(columns, ["holder", "frequency", "anchor"])
    totals = shared.group_by(shared.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return totals.rename_columns({"count_all": "shingles"})


def _assign_prefix_anchors(records: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a block's rows, each with the ``anchors`` of the shared shingles in its prefix.

    Scanning from most to least frequent, the prefix starts where the cumulative shingle count
    reaches the minimum overlap required for a match.
    """
    rows = pa.Table.from_struct_array(pc.list_flatten(records["rows"]))
    shared = unpack_hashes(records["packed"].drop_null().to_pylist(), 3).view(np.int64)
    anchors, holders, frequency, shingle_counts = shared[:, np.argsort(shared[1])]

    row_holders = pc.list_flatten(rows["holders"]).to_numpy()
    left, right = (
        np.searchsorted(holders, row_holders, side) for side in ("left", "right")
    )
    row_indices = np.repeat(
        pc.list_parent_indices(rows["holders"]).to_numpy(), right - left
    )
    entries = spans(left, right - left)
    frequency_order = entries[
        np.lexsort((anchors[entries], -frequency[entries], row_indices))
    ]
    anchors = anchors[frequency_order]
    shingle_counts = shingle_counts[frequency_order]

    running_total, (starts, counts) = np.cumsum(shingle_counts), find_runs(row_indices)
    overlap = running_total - np.repeat(
        running_total[starts] - shingle_counts[starts], counts
    )
    numerator, denominator = threshold.as_integer_ratio()
    in_prefix = (
        denominator * overlap >= numerator * rows["n_shingles"].to_numpy()[row_indices]
    )
    pairs = pa.table({"owner": row_indices[in_prefix], "anchor": anchors[in_prefix]})
    distinct = (
        pairs.group_by(pairs.column_names, use_threads=False)
        .aggregate([])
        .sort_by("owner")
    )
    offsets = np.searchsorted(distinct["owner"].to_numpy(), np.arange(len(rows) + 1))
    anchors_by_row = pa.ListArray.from_arrays(offsets, distinct["anchor"].to_numpy())
    return rows.drop_columns("holders").append_column("anchors", anchors_by_row)

"""Cluster near-duplicate documents using an inverted index on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes are indexed by coordinate-value pair, and each posting list is counted. Two nodes that
   reach the match threshold share a list in their prefixes (their shortest posting lists).
3. Prefix lists are grouped by their most central member, the hub, so that a text is shuffled once
   per hub rather than once per list.
4. A hub's members are split into bounded blocks, each joined with itself and the hub. A block
   counts collisions, verifies them on the full shingle sets and emits merged components, not pairs.
5. If a hub has several blocks, members outside its largest component are also compared with the
   other blocks. Already connected duplicates thus take linear work, and no other link is missed.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsight.llm.batches import to_list_array, list_offsets, slices
from callsight.llm.collisions import (
    BlockJoin,
    BlockMember,
    NearDuplicateSettings,
    compute_sketches,
)
from callsight.llm.components import find_connected_components
from callsight.llm.corpus import (
    select_keyed_texts,
    row_key,
    settled,
    with_join_hint,
    get_unique_column_name,
    drop_rows_by_key,
)
from callsight.llm.hashing import Hashes
from callsight.operators.joins import join_lookup

DEFAULT_RULE = NearDuplicateSettings()
MAX_BLOCK_TEXTS = 64
_MAX_BLOCK_SHINGLES = 2**19
# Use larger blocks for cross-block comparisons, since each block is shuffled once per pairing.
_BLOCK_PAIR_FACTOR = 8
_SLICE_BYTES = 2**19


def find_near_duplicates(
    docs: DataFrame,
    settings: NearDuplicateSettings = DEFAULT_RULE,
    block_texts: int = MAX_BLOCK_TEXTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Texts are split on ASCII whitespace with A-Z lowercased, and shingles are compared by their
    64-bit hashes. A text shorter than the shingle width produces one shingle. Documents are linked
    at or above the similarity threshold. ``component_id`` is the smallest id in the connected
    component, and that document is marked ``kept``. ``block_texts`` limits the work per task and
    does not affect the results.

    Null, empty and blank texts have no shingles and never match. Long texts are not truncated.
    Duplicate rows get identical results. Null ids sort last, and ties between different texts with
    the same id are broken by text hash. Empty input gives an empty result.
    """
    return _find_duplicate_groups(docs, settings, block_texts).select(
        "key.doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("key") == F.col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = DEFAULT_RULE
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` group, preserving all columns.

    If several rows share the kept document's id and text, an arbitrary one is retained.
    """
    key_counts = (
        _find_duplicate_groups(docs, settings, MAX_BLOCK_TEXTS)
        .groupBy("key", "keeper")
        .count()
    )
    duplicate_keys = settled(key_counts.filter("key != keeper OR count > 1"))
    unique_docs = drop_rows_by_key(docs, duplicate_keys)
    repeated_representatives = duplicate_keys.filter("key = keeper")
    if repeated_representatives.count() == 0:
        return unique_docs
    key_col = get_unique_column_name(docs, "key")
    repeated_keys = with_join_hint(
        repeated_representatives.select(F.col("key").alias(key_col))
    )
    exact_duplicates = docs.withColumn(key_col, row_key()).join(
        repeated_keys, key_col, "left_semi"
    )
    return unique_docs.union(exact_duplicates.dropDuplicates([key_col]).drop(key_col))


def _find_duplicate_groups(
    docs: DataFrame, settings: NearDuplicateSettings, block_texts: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``keeper`` (its group representative's key)."""
    keyed_docs = select_keyed_texts(docs)
    sketches = settled(_sketch_rows(keyed_docs, settings))
    min_key = F.min_by("key", F.struct(F.col("key.doc_id").isNull(), "key"))
    sketches_by_digest = sketches.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles"
    )
    nodes = sketches_by_digest.agg(
        min_key.alias("key"), F.first("tokens").alias("tokens")
    )
    nodes = settled(nodes.withColumn("node", F.monotonically_increasing_id()))

    labeled_nodes = _with_component(
        nodes.drop("tokens"), _components(keyed_docs, nodes, settings, block_texts)
    )
    representatives = labeled_nodes.groupBy("component").agg(min_key.alias("keeper"))
    representative_by_digest = join_lookup(
        labeled_nodes, representatives, ["component"]
    ).select("digest", "keeper")
    joined = join_lookup(sketches, representative_by_digest, ["digest"])
    return joined.select(
        "key", "n_shingles", F.coalesce("keeper", "key").alias("keeper")
    )


def _sketch_rows(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            shingle_sets, signatures = compute_sketches(batch["text"], settings)
            offsets = np.arange(len(batch) + 1) * settings.coordinates
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "digest": [
                        hashlib.sha256(shingle_sets[i]).digest()[:16]
                        for i in range(len(batch))
                    ],
                    "n_shingles": shingle_sets.sizes,
                    "tokens": to_list_array(signatures.ravel(), offsets),
                }
            )

    key_type = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(
        sketch_partition,
        f"key {key_type}, digest binary, n_shingles long, tokens array<long>",
    )


def _components(
    docs: DataFrame, nodes: DataFrame, settings: NearDuplicateSettings, block_texts: int
) -> DataFrame:
    """Return ``node`` and its component ``root`` for each node connected to a smaller node id."""
    prefixes = settled(
        _compute_prefixes(nodes, settings).join(nodes.drop("digest", "tokens"), "node")
    )
    members = settled(_get_hub_members(prefixes, block_texts))
    candidate_nodes = prefixes.select("node", "key", "prefix").join(
        members, "node", "left_semi"
    )
    texts = settled(docs.join(candidate_nodes, "key").drop("key").distinct())

    roots = find_connected_components(
        _join_blocks(_assign_hub_blocks(members), texts, settings)
    )
    multi_block_members = members.filter("n_blocks > 1")
    if multi_block_members.count() == 0:
        return roots
    block_pairs = _build_block_pairs(
        _with_component(multi_block_members, roots), block_texts * _BLOCK_PAIR_FACTOR
    )
    return find_connected_components(
        roots.union(_join_blocks(block_pairs, texts, settings))
    )


def _compute_prefixes(nodes: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Compute ``prefix`` and ``centrality`` for nodes with enough shared posting lists to match."""
    postings = nodes.select("node", F.explode("tokens").alias("token"))
    token_counts = (
        postings.groupBy("token").agg(F.count("*").alias("length")).filter("length > 1")
    )
    postings_by_node = join_lookup(postings, token_counts, ["token"], "inner").groupBy(
        "node"
    )
    ranked_tokens = postings_by_node.agg(
        F.sort_array(F.collect_list(F.struct("length", "token")))["token"].alias(
            "tokens"
        ),
        F.sum(F.floor(16 * F.log2("length"))).alias("centrality"),
    )
    n_extra_tokens = F.size("tokens") - settings.min_collisions
    prefix = F.slice("tokens", 1, n_extra_tokens + 1).alias("prefix")
    return ranked_tokens.filter(n_extra_tokens >= 0).select(
        "node", "centrality", prefix
    )


def _get_hub_members(prefixes: DataFrame, block_texts: int) -> DataFrame:
    postings = prefixes.withColumn("token", F.explode("prefix"))
    hub = F.max_by("node", F.struct("centrality", "node")).alias("hub")
    hubs = (
        postings.groupBy("token")
        .agg(hub, F.count("*").alias("length"))
        .filter("length > 1")
    )
    hub_postings = join_lookup(postings, hubs, ["token"], "inner")
    members = hub_postings.select("hub", "node", "n_shingles").distinct()
    block_counts = members.groupBy("hub").agg(
        _count_blocks(F.lit(True), block_texts).alias("n_blocks")
    )
    return join_lookup(members, block_counts, ["hub"])


def _count_blocks(condition: Column, block_texts: int) -> Column:
    """Count the blocks needed for members matching ``condition``, given text and shingle limits."""
    total_shingles = F.sum(F.when(condition, F.col("n_shingles")))
    return F.ceil(
        F.greatest(
            F.count_if(condition) / block_texts, total_shingles / _MAX_BLOCK_SHINGLES
        )
    )


def _assign_hub_blocks(members: DataFrame) -> DataFrame:
    block = F.pmod(F.xxhash64("node"), "n_blocks")
    assignments = members.select(
        F.array("hub", block).alias("block"),
        F.explode(F.array("node", "hub")).alias("node"),
    )
    return assignments.distinct().withColumns(
        {"component": F.col("node"), "probes": F.lit(True)}
    )


def _build_block_pairs(members: DataFrame, block_texts: int) -> DataFrame:
    """Pair each block of members outside their hub's largest component with the hub's blocks."""
    members = settled(members)
    component_sizes = members.groupBy("hub", "component").count()
    largest_components = component_sizes.groupBy("hub").agg(
        F.max(F.struct("count", "component")).alias("largest")
    )
    is_unlinked = F.col("component") != F.col("largest.component")
    members_with_largest = settled(join_lookup(members, largest_components, ["hub"]))
    block_counts = members_with_largest.groupBy("hub").agg(
        _count_blocks(is_unlinked, block_texts).alias("n_loose"),
        _count_blocks(~is_unlinked, block_texts).alias("n_linked"),
    )
    n_unlinked = F.col("n_loose")
    n_linked = F.col("n_linked")
    node_hash = F.xxhash64("node")
    block_idx = F.when(is_unlinked, F.pmod(node_hash, n_unlinked)).otherwise(
        n_unlinked + F.pmod(node_hash, n_linked)
    )
    n_pairs = F.when(is_unlinked, n_unlinked + n_linked).otherwise(n_unlinked)
    paired_members = join_lookup(
        members_with_largest, block_counts.filter(n_unlinked > 0), ["hub"], "inner"
    ).withColumn("other", F.explode(F.sequence(F.lit(0), n_pairs - 1)))
    block = F.array(
        "hub", F.least(block_idx, "other"), F.greatest(block_idx, "other")
    ).alias("block")
    return paired_members.select(
        block, "node", "component", (block_idx <= F.col("other")).alias("probes")
    )


def _join_blocks(
    assignments: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Self-join each ``block`` and return the edges between components.

    Each task holds one block in memory at a time.
    """
    min_collisions = settings.min_collisions

    def iter_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list[int], BlockMember]]:
        for batch in slices(batches, _SLICE_BYTES):
            shingle_sets, signatures = compute_sketches(batch["text"], settings)
            prefixes = Hashes(
                batch["prefix"].flatten().to_numpy(), list_offsets(batch["prefix"])
            )
            columns = (
                batch.select(["block", "component", "probes"]).to_pydict().values()
            )
            for i, (block, component, is_probe) in enumerate(zip(*columns)):
                yield block, BlockMember(
                    component, is_probe, prefixes[i], signatures[i], shingle_sets[i]
                )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in groupby(iter_members(batches), itemgetter(0)):
            block_join = BlockJoin(
                [member for _, member in block], settings, min_collisions
            )
            if merges := list(block_join.merges()):
                yield pa.record_batch(list(np.array(merges).T), ["node", "root"])

    blocks = (
        assignments.join(texts, "node")
        .repartition("block")
        .sortWithinPartitions("block")
    )
    return blocks.mapInArrow(join_partition, "node long, root long")


def _with_component(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = nodes.join(roots, "node", "left")
    return joined.withColumn("component", F.coalesce("root", "node")).drop("root")

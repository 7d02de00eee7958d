"""Cluster documents with an exact Jaccard self-join on word shingles.

No stage enumerates all pairs in a bucket, so large clusters of near-duplicates stay cheap:

1. Count PartEnum signatures across the corpus and keep each document's rarest ones (see `part_enum`
   for why these suffice). Most documents share too few to have a match and are pruned here.
2. Bucket documents by the *hub* of each retained signature, which is the smallest node id with that
   signature. Every similar pair shares at least one bucket.
3. Compare bounded blocks of each bucket exactly and emit only spanning edges. A linear first pass
   finds nearly all connections. A second pass runs every comparison that could still merge two
   groups.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.graph.contraction import connected_groups, remap_groups
from odflow.llm.arrays import (
    HashLookup,
    group_start_mask,
    distinct_per_row,
    group_starts_and_sizes,
    mix64,
    parent_indices,
)
from odflow.llm.documents import (
    DOC_KEYS,
    select_keys_and_text,
    measure_corpus,
    exclude_documents,
)
from odflow.llm.part_enum import PartEnum
from odflow.llm.shards import (
    BUNDLE_SCHEMA,
    KeyedRecords,
    Records,
    Shards,
    find_hot_keys,
)
from odflow.llm.texts import Texts, to_list_array, map_chunks
from odflow.operators.skew import broadcast_if_small, join_summary
from odflow.workspace import checkpoint, checkpoint_and_release

# A 128-bit digest of a shingle set.
DIGEST_COLUMNS = ("digest", "digest_check")
# Enough bits to distinguish nearly all signatures in a shard. A collision only adds a candidate.
TAG_BITS = 40
# Number of shingles per matrix multiplication.
MATRIX_COLUMNS = 4096
# Minimum document weight in shingles, which bounds the number of documents per block.
MIN_SET_WEIGHT = 1024
EDGE_SCHEMA = "source long, target long"


def similarity_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    *,
    shingle_words: int = 5,
    count_links: bool = False,
    shard_bytes: int = 6 << 20,
    hot_documents: int = 20_000,
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_shingles`, `component_id` and `is_first` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. Each text is represented by its set of
    shingles, compared by 64-bit hash. A text shorter than one shingle uses its full word sequence.
    Two rows are linked if their Jaccard similarity is at least `threshold`, and groups are the
    connected components. `component_id` is the smallest id in a group, and `is_first` marks the
    single representative document with that id.

    Null texts and texts without words have no links. Rows that share an id are still compared by
    their own texts. A row with a null id can connect other rows, and has a null `component_id`
    unless it is connected to a row with an id. Empty input returns no rows.

    `count_links=True` adds `n_links`, the exact number of other rows directly linked to each row.
    Exact duplicates are counted without comparison, but all distinct sets in a group are compared.
    Tasks stay bounded and emit no pairs, but the work is quadratic in the largest group's size.

    `shard_bytes`, `hot_documents` and `block_shingles` tune task sizes and never affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    scheme = PartEnum(Fraction(threshold).limit_denominator(10**6))
    docs = select_keys_and_text(docs)
    corpus_size = measure_corpus(docs)
    node = F.col("doc_id") if corpus_size.has_unique_ids else F.xxhash64(*DOC_KEYS)
    docs = docs.withColumn("node", node)

    shards = Shards.for_size(corpus_size.n_bytes, shard_bytes)
    candidates = _candidate_buckets(docs, scheme, shingle_words, shards, hot_documents)
    digests = checkpoint(_compute_digests(docs, shingle_words))
    sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), *DOC_KEYS)
    representatives = checkpoint(
        digests.groupBy(*DIGEST_COLUMNS).agg(
            F.min("node").alias("node"),
            F.min(sort_key).alias("first"),
            F.count("*").alias("n_copies"),
        )
    )
    candidates = candidates.join(representatives, "node", "left_semi")
    shared_hubs = candidates.groupBy("hub").count().filter("count > 1")
    candidates = checkpoint(
        join_summary(candidates, shared_hubs, "hub", how="left_semi")
    )
    shingle_sets = checkpoint_and_release(
        _node_shingle_sets(docs, candidates.select("node").distinct(), shingle_words)
    )
    groups = _cluster_candidates(
        candidates, shingle_sets, scheme.threshold, block_shingles
    )

    grouped = representatives.join(groups, "node", "left")
    grouped = grouped.withColumn("group", F.coalesce("group", "node"))
    min_keys = grouped.groupBy("group").agg(F.min("first").alias("least"))
    components = join_summary(grouped, min_keys, "group")
    first_key = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(sort_key)
    output_columns = {
        "component_id": first_key["doc_id"],
        "is_first": first_key == sort_key,
    }
    if count_links:
        members = groups.join(representatives.select("node", "n_copies"), "node")
        match_counts = _count_similar_documents(
            members, shingle_sets, scheme.threshold, block_shingles
        )
        components = components.join(match_counts, "node", "left").fillna(
            0, "n_partners"
        )
        output_columns["n_links"] = F.expr(
            "if(n_shingles > 0, n_partners + n_copies - 1, 0)"
        )
    return (
        digests.join(components, list(DIGEST_COLUMNS))
        .withColumns(output_columns)
        .select(*DOC_KEYS, "n_shingles", *output_columns)
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, **options
) -> DataFrame:
    """Keep the first document of each group from `similarity_groups`, preserving all columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    groups = checkpoint(similarity_groups(docs, threshold, **options))
    deduped = exclude_documents(docs, groups.filter("not is_first"))
    has_duplicate_keys = (
        not groups.groupBy(*DOC_KEYS).count().filter("count > 1").isEmpty()
    )
    return deduped.dropDuplicates(["doc_id", "text"]) if has_duplicate_keys else deduped


def _shingle_sets(chunk: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    texts = Texts.of(pc.ascii_lower(chunk["text"]))
    return distinct_per_row(*texts.shingles(texts.spaced_words(), width))


def _compute_digests(docs: DataFrame, width: int) -> DataFrame:
    def digest_chunk(chunk: pa.RecordBatch) -> list:
        shingles, offsets = _shingle_sets(chunk, width)
        prefix_sums = (
            np.append(0, hashes.view(np.int64)).cumsum()
            for hashes in (shingles, mix64(shingles))
        )
        key_columns = chunk.select([*DOC_KEYS, "node"]).columns
        return [
            *key_columns,
            np.diff(offsets),
            *(np.diff(sums[offsets]) for sums in prefix_sums),
        ]

    column_names = [*DOC_KEYS, "node", "n_shingles", *DIGEST_COLUMNS]
    return map_chunks(
        docs, digest_chunk, ", ".join(f"{name} long" for name in column_names)
    )


def _candidate_buckets(
    docs: DataFrame, scheme: PartEnum, width: int, shards: Shards, hot_documents: int
) -> DataFrame:
    """Return the distinct (`hub`, `node`) pairs for the signatures in each node's prefix."""

    def compute_signatures(chunk: pa.RecordBatch) -> np.ndarray:
        return scheme.signatures(*_shingle_sets(chunk, width)).value

    hot_keys = HashLookup(find_hot_keys(docs, compute_signatures, hot_documents))

    def key_by_signature(chunk: pa.RecordBatch) -> KeyedRecords:
        row, role, group, keys = scheme.signatures(*_shingle_sets(chunk, width))
        node = chunk["node"].to_numpy()[row]
        tags = (keys >> 64 - TAG_BITS).view(np.int64)
        # Hot signatures need no counting. Salt their keys and encode their rank as a negative tag.
        hot_idx, rank = hot_keys.matches(keys)
        tags[hot_idx] = -1 - rank
        keys[hot_idx] ^= mix64(node[hot_idx] + hot_idx)
        return keys, Records([tags, node, role, group])

    def count_signatures(records: Records) -> list:
        order = np.argsort(records.fields[0])
        tags = records.fields[0][order]
        node = records.fields[1][order]
        starts, sizes = group_starts_and_sizes(group_start_mask(tags))
        is_hot = tags[starts] < 0
        frequency = np.where(is_hot, (1 << TAG_BITS) + tags[starts], sizes)
        hub = np.where(is_hot, tags[starts], np.minimum.reduceat(node, starts))
        tag_idx = np.empty(len(order), np.int64)
        tag_idx[order] = parent_indices(sizes)
        shared_idx = np.flatnonzero(frequency[tag_idx] > 1)
        node_fields = [field[shared_idx] for field in records.fields[1:]]
        signature_stats = [frequency[tag_idx[shared_idx]], hub[tag_idx[shared_idx]]]
        return shards.bundle(node_fields[0], Records(node_fields + signature_stats))

    def apply_prefix_filter(records: Records) -> list:
        node, role, group, frequency, hub = records.fields
        selected = scheme.prefixes(node, role, group, frequency)
        pairs = pa.table({"hub": hub[selected], "node": node[selected]})
        return pairs.group_by(["hub", "node"], use_threads=False).aggregate([]).columns

    signature_counts = shards.apply(
        shards.deal(docs, key_by_signature), count_signatures, BUNDLE_SCHEMA
    )
    return checkpoint_and_release(
        shards.apply(signature_counts, apply_prefix_filter, "hub long, node long")
    )


def _node_shingle_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Compute `shingles` and `weight` for each node in `nodes`."""

    def shingle_chunk(chunk: pa.RecordBatch) -> list:
        shingles, offsets = _shingle_sets(chunk, width)
        weights = np.maximum(np.diff(offsets), MIN_SET_WEIGHT)
        return [chunk["node"], weights, to_list_array(offsets, shingles.view(np.int64))]

    node_texts = docs.join(broadcast_if_small(nodes), "node", "left_semi").select(
        "node", "text"
    )
    return map_chunks(
        node_texts.distinct(),
        shingle_chunk,
        "node long, weight long, shingles array<long>",
    )


def _cluster_candidates(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Assign a `group` to each candidate `node`, assuming only nodes sharing a bucket can link."""
    weights = checkpoint(shingle_sets.select("node", "weight"))

    def merge_groups(groups: DataFrame, assignments: DataFrame) -> DataFrame:
        def find_edges(block: pa.Table) -> pa.Table:
            return _spanning_edges(block, threshold)

        blocks = assignments.join(shingle_sets, "node").groupBy(
            "place", "first", "second"
        )
        return checkpoint(
            remap_groups(
                groups,
                connected_groups(blocks.applyInArrow(find_edges, EDGE_SCHEMA)),
                (),
            )
        )

    singletons = weights.select("node", F.col("node").alias("group"))
    groups = merge_groups(
        singletons, _initial_blocks(candidates, weights, block_shingles)
    )
    return merge_groups(
        groups,
        _cross_group_blocks(candidates.join(groups, "node"), weights, block_shingles),
    )


def _block(n_blocks_col: str, *salt: Column) -> Column:
    return F.pmod(F.xxhash64("node", *salt), F.col(n_blocks_col))


def _initial_blocks(
    candidates: DataFrame, weights: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign each node to a block in the bucket of its smallest hub.

    Multi-block buckets are partitioned twice with different salts to connect their blocks.
    """
    members = (
        candidates.groupBy("node")
        .agg(F.min("hub").alias("place"))
        .join(weights, "node")
    )
    block_counts = members.groupBy("place").agg(
        F.ceil(F.sum("weight") / block_shingles).alias("n_blocks")
    )
    salts = F.explode(F.sequence(F.lit(1), F.least("n_blocks", F.lit(2))))
    salted = join_summary(members, block_counts, "place").withColumn("first", salts)
    block_id = _block("n_blocks", F.col("first")).alias("second")
    return salted.select(
        "node", F.col("node").alias("group"), "place", "first", block_id
    )


def _cross_group_blocks(
    candidates: DataFrame, weights: DataFrame, block_shingles: int
) -> DataFrame:
    """Build block pairs covering all nodes that share a bucket but are still in different groups.

    Buckets are pooled by their dominant group (`place`), the one with the most members in them.
    Its members need no comparison with each other, so only the blocks of nodes outside it are
    paired with all blocks in the pool.
    """
    group_counts = candidates.groupBy("hub", "group").count()
    mixed_buckets = (
        group_counts.groupBy("hub")
        .agg(
            F.max(F.struct("count", "group"))["group"].alias("place"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    pooled = (
        join_summary(candidates, mixed_buckets, "hub")
        .select("place", "node", "group")
        .distinct()
    )
    members = checkpoint(pooled.join(weights, "node"))
    is_outer = F.col("group") != F.col("place")
    block_counts = members.groupBy("place").agg(
        F.ceil(F.sum(F.when(is_outer, F.col("weight"))) / block_shingles).alias(
            "n_outer"
        ),
        F.ceil(F.sum(F.when(~is_outer, F.col("weight"))) / block_shingles).alias(
            "n_inner"
        ),
    )
    # Outer block ids count up from 0; inner (dominant group) block ids count down from -1.
    block_id = F.when(is_outer, _block("n_outer")).otherwise(-1 - _block("n_inner"))
    min_other_id = F.when(is_outer, -F.col("n_inner")).otherwise(0)
    assigned = join_summary(members, block_counts, "place").withColumn("own", block_id)
    paired = assigned.withColumn(
        "other", F.explode(F.sequence(min_other_id, F.col("n_outer") - 1))
    )
    return paired.filter("own != other").select(
        "node",
        "group",
        "place",
        F.least("own", "other").alias("first"),
        F.greatest("own", "other").alias("second"),
    )


def _count_similar_documents(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Count, as `n_partners`, the rows whose set is similar but not identical to each node's.

    Nodes in singleton groups are omitted.
    """

    def count_matches(block: pa.Table) -> pa.Table:
        # A node appears in one task per block of its group, and counts only that block's sets.
        pair_mask = block["other"].to_numpy()[:, None] == block["own"].to_numpy()
        np.fill_diagonal(pair_mask, False)
        counts = (_similarity_mask(block, threshold) & pair_mask) @ block[
            "n_copies"
        ].to_numpy()
        return pa.table({"node": block["node"], "n": counts})

    members = checkpoint(members.join(shingle_sets.select("node", "weight"), "node"))
    group_sizes = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / block_shingles).alias("n_blocks"),
        F.count("*").alias("n_sets"),
    )
    member_sets = join_summary(members, group_sizes.filter("n_sets > 1"), "group").join(
        shingle_sets, "node"
    )
    other_ids = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    block_id = _block("n_blocks").alias("own")
    paired = member_sets.select(
        "node", "group", "n_copies", "shingles", block_id, other_ids
    ).withColumns(
        {"first": F.least("own", "other"), "second": F.greatest("own", "other")}
    )
    partial_counts = paired.groupBy("group", "first", "second").applyInArrow(
        count_matches, "node long, n long"
    )
    return partial_counts.groupBy("node").agg(F.sum("n").alias("n_partners"))


def _similarity_mask(block: pa.Table, threshold: Fraction) -> np.ndarray:
    """Return a mask of the pairs of distinct sets in a block that meet the Jaccard threshold."""
    shingle_sets = block["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    intersection = _intersection_sizes(shingle_sets.flatten().to_numpy(), sizes)
    union = sizes[:, None] + sizes - intersection
    return threshold.denominator * intersection >= threshold.numerator * union


def _spanning_edges(block: pa.Table, threshold: Fraction) -> pa.Table:
    """Return edges from each group in a block to the smallest group in its connected component."""
    src, dst = np.nonzero(_similarity_mask(block, threshold))
    group_ids, group_idx = np.unique(block["group"].to_numpy(), return_inverse=True)
    labels = np.arange(len(group_ids))
    src = group_idx[src]
    dst = group_idx[dst]
    while np.any(labels[src] != labels[dst]):
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    is_merged = group_ids[labels] != group_ids
    return pa.table(
        {"source": group_ids[is_merged], "target": group_ids[labels][is_merged]}
    )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of distinct sets."""
    order = np.argsort(shingles)
    _, doc_freq = group_starts_and_sizes(group_start_mask(shingles[order]))
    row = parent_indices(sizes)[order][np.repeat(doc_freq > 1, doc_freq)]
    column = parent_indices(doc_freq[doc_freq > 1])
    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    for start, count in zip(
        *group_starts_and_sizes(group_start_mask(column // MATRIX_COLUMNS))
    ):
        batch_columns = column[start : start + count] % MATRIX_COLUMNS
        incidence = np.zeros((len(sizes), batch_columns[-1] + 1), np.float32)
        incidence[row[start : start + count], batch_columns] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection

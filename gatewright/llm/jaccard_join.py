"""Group near-duplicate documents by word shingles, using an exact Jaccard self-join on signature trees.

1. Deduplicate documents with identical shingle sets.
2. Generate blocking keys that similar sets must share (``shingles``). Prune sets with too few shared keys.
3. Assign the remaining sets to trees of bounded size, co-locating sets that share keys.
4. Traverse each pair of trees that share a key (``signature_tree``) to find the links between similar sets.

A large cluster of near duplicates spans many trees. The first pass compares each tree only with itself and one other,
which connects the cluster at linear cost. A second pass compares sets that share a key but are not yet connected, so
no link between two components is missed. Per-document link counts need a separate pass that skips no links.

Before shuffling leaves, tree pairs are pruned using root-level bounds on how many shingles their sets share with any
other set. At linear cost, this rules out pages that use the same template but have enough unique text.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewright.llm.arrays import (
    list_array,
    list_parts,
    mix64,
    run_offsets,
    run_starts,
    segment_sums,
    iter_complete_groups,
)
from gatewright.llm.frames import (
    run_and_materialize,
    select_id_and_text,
    bloom_semi_join,
)
from gatewright.llm.shingles import SCALE_MASK, Shingling
from gatewright.llm.signature_tree import label_connected_components, count_similar_sets
from gatewright.llm.texts import split_batches
from gatewright.plans.graph import connected_components
from gatewright.plans.joins import lookup
from gatewright.plans.sizes import get_shuffle_partitions
from gatewright.plans.staging import materialize

SUMMARIES = "doc_id long, text_hash long, n_shingles long, high long, low long, spare long, keys array<long>"
VERSION = ["doc_id", "text_hash"]
SET_DIGEST = ["n_shingles", "high", "low"]
# Minimum weight of a set when sizing trees, which also bounds the number of leaves per tree.
MIN_SET_WEIGHT = 256
GROVE_SHARE = 1 / 8
# Trees that share a key are paired block by block, with about this many trees on each side.
TREES_PER_BLOCK = 128
SHINGLES_PER_BIN = 1 << 20


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tree_shingles: int = 1 << 18,
    with_link_counts: bool = False,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles`` and ``component_id``, its connected component's smallest id.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its distinct
    n-grams of ``shingle_words`` words, or its whole word sequence if it is shorter. Two documents are linked when
    their Jaccard similarity is at least ``threshold``, using exact arithmetic on 64-bit shingle hashes.
    ``tree_shingles`` controls the size of each unit of work and does not affect the result.

    ``with_link_counts`` adds ``n_links``, the number of other documents linked directly. Exact duplicates are counted
    at no extra cost, but near duplicates are compared pairwise, in evenly sized units of work.

    Null texts and texts without words have an empty set and no links. Rows with a null id are dropped.
    Rows with the same id count as one document; if their texts differ, the one with the most shingles is used.
    Other columns are ignored.
    """
    shingling = Shingling(shingle_words, Fraction(threshold).limit_denominator(10**6))
    texts = select_id_and_text(documents, "doc_id").withColumn(
        "text_hash", F.xxhash64("text")
    )

    def compute_components() -> DataFrame:
        summaries = materialize(
            texts.mapInArrow(partial(_summarize_shingle_sets, shingling), SUMMARIES)
        )
        members = materialize(_with_representatives(summaries))
        representatives = members.filter(F.col("doc_id") == F.col("node"))
        candidates = materialize(
            _find_candidates(
                summaries.join(representatives, VERSION, "left_semi"), members
            )
        )
        candidate_ids = candidates.select(F.col("node").alias("doc_id"), "text_hash")
        sets = materialize(
            bloom_semi_join(texts, candidate_ids, "doc_id")
            .join(candidate_ids, VERSION, "left_semi")
            .dropDuplicates(VERSION)
            .mapInArrow(
                partial(_compute_shingle_sets, shingling),
                "node long, shingles array<long>",
            )
        )
        assigned = _assign_trees(
            materialize(_reassign_anchors(candidates, _has_multiple_values("node"))),
            ["anchor"],
            tree_shingles,
        )
        grouped = lookup(
            members,
            _find_components(assigned, sets, shingling.threshold, tree_shingles),
            "node",
            "doc_id",
        )
        columns = [
            "doc_id",
            "n_shingles",
            F.coalesce("component", "node").alias("component_id"),
        ]
        if not with_link_counts:
            return grouped.select(columns)
        weighted = materialize(
            assigned.join(representatives.select("node", "copies"), "node")
        )
        counted = lookup(
            grouped,
            _count_neighbors(weighted, sets, shingling.threshold),
            "node",
            "doc_id",
        )
        return counted.select(
            *columns,
            (F.coalesce("reached", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )

    return run_and_materialize(documents.sparkSession, compute_components)


def remove_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep rows whose id is null or the smallest in their ``jaccard_components`` group, preserving all columns."""
    components = jaccard_components(documents, shingle_words, threshold)
    duplicates = components.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _summarize_shingle_sets(
    shingling: Shingling, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles, offsets = shingling.sets(batch["text"])
        keys, key_offsets = shingling.keys(shingles, offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": np.diff(offsets),
                "high": segment_sums(shingles, offsets).view(np.int64),
                "low": segment_sums(mix64(shingles), offsets).view(np.int64),
                "spare": shingling.spare_keys(np.diff(offsets)),
                "keys": list_array(keys.view(np.int64), key_offsets),
            }
        )


def _compute_shingle_sets(
    shingling: Shingling, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles, offsets = shingling.sets(batch["text"])
        yield pa.record_batch(
            {
                "node": batch["doc_id"],
                "shingles": list_array(shingles.view(np.int64), offsets),
            }
        )


def _with_representatives(summaries: DataFrame) -> DataFrame:
    """Return one row per document, with the smallest id (``node``) and count (``copies``) of its identical sets.

    Empty sets are not treated as duplicates of each other.
    """
    largest_set = F.max(F.struct(*SET_DIGEST, "text_hash", "spare"))
    members = (
        summaries.groupBy("doc_id")
        .agg(largest_set.alias("set"))
        .select("doc_id", "set.*")
    )
    duplicate_sets = (
        members.filter(F.col("n_shingles") > 0)
        .groupBy(SET_DIGEST)
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    defaults = {
        "node": F.coalesce("node", "doc_id"),
        "copies": F.coalesce("copies", F.lit(1)),
    }
    return (
        lookup(members, duplicate_sets, SET_DIGEST, "doc_id")
        .withColumns(defaults)
        .drop("high", "low")
    )


def _find_candidates(summaries: DataFrame, members: DataFrame) -> DataFrame:
    """Return candidate sets with their blocking ``keys`` and ``anchor``, the smallest node with any of those keys.

    Linked sets share more than ``spare`` keys, so each set can safely drop that many of its most frequent keys.
    """
    postings = materialize(
        summaries.select(F.explode("keys").alias("key"), F.col("doc_id").alias("node"))
        .repartitionByRange("key", "node")
        .sortWithinPartitions("key")
        .mapInArrow(_drop_singleton_keys, "key long, node long")
    )
    shared_keys = (
        postings.groupBy("key")
        .agg(
            F.count("*").alias("holders"),
            F.min("node").alias("anchor"),
            _has_multiple_values("node").alias("shared"),
        )
        .filter("shared")
    )
    scale = F.col("key").bitwiseAND(SCALE_MASK)
    frequency_window = Window.partitionBy("node", scale).orderBy(
        F.desc("holders"), "key"
    )
    return (
        lookup(postings, shared_keys, "key", "node", "inner")
        .join(
            members.select(
                F.col("doc_id").alias("node"), "text_hash", "n_shingles", "spare"
            ),
            "node",
        )
        .withColumn("rank", F.dense_rank().over(frequency_window))
        .filter(F.col("rank") > F.col("spare"))
        .groupBy("node", "text_hash", "n_shingles")
        .agg(F.min("anchor").alias("anchor"), F.collect_set("key").alias("keys"))
    )


def _drop_singleton_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop keys that occur only once (nearly all keys) from a sorted stream, except at batch boundaries."""
    for batch in batches:
        is_run_start = run_starts(batch["key"].to_numpy())
        is_singleton = np.zeros(batch.num_rows, bool)
        is_singleton[1:-1] = is_run_start[1:-1] & is_run_start[2:]
        yield batch.filter(~is_singleton)


def _find_components(
    planted: DataFrame, sets: DataFrame, threshold: Fraction, tree_shingles: int
) -> DataFrame:
    """Return the ``component`` of every linked ``node``. The result may also include isolated nodes."""
    labelled = materialize(
        _compute_initial_labels(planted.join(sets, "node"), threshold)
    )

    unresolved = materialize(
        _reassign_anchors(
            labelled, _has_multiple_values("tree") & _has_multiple_values("label")
        )
    )
    reassigned = materialize(
        _assign_trees(unresolved, ["anchor", "grove"], tree_shingles)
    )
    min_node_edges = (
        labelled.filter(F.col("node") < F.col("label"))
        .groupBy("label")
        .agg(F.min("node"))
    )
    merged = connected_components(
        _find_label_edges(reassigned, sets, threshold).union(min_node_edges)
    )
    return lookup(labelled, merged.toDF("label", "component"), "label", "node").select(
        "node", F.coalesce("component", "label").alias("component")
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _reassign_anchors(candidates: DataFrame, key_condition: Column) -> DataFrame:
    """Keep the ``keys`` that meet the aggregate condition and give each set the smallest ``anchor`` across its keys.

    This merges many small trees that would need pairwise comparison into a few full ones.
    """
    postings = candidates.withColumn("key", F.explode("keys")).drop("keys")
    selected_keys = (
        postings.groupBy("key")
        .agg(key_condition.alias("wanted"), F.min("anchor").alias("anchor"))
        .filter("wanted")
    )
    return (
        lookup(postings.drop("anchor"), selected_keys, "key", "node", "inner")
        .groupBy(candidates.drop("anchor", "keys").columns)
        .agg(F.min("anchor").alias("anchor"), F.collect_list("key").alias("keys"))
    )


def _assign_trees(
    candidates: DataFrame, by: list[str], tree_shingles: int
) -> DataFrame:
    """Hash each group of sets (``plot``) into as many ``trees`` as its total weight needs, indexed by ``place``."""
    rows = candidates.withColumn("plot", F.xxhash64(*by))
    weight = F.greatest("n_shingles", F.lit(MIN_SET_WEIGHT))
    large_groups = (
        rows.groupBy("plot")
        .agg(F.ceil(F.sum(weight) / tree_shingles).alias("trees"))
        .filter(F.col("trees") > 1)
    )
    return (
        lookup(rows, large_groups, "plot", "node")
        .fillna({"trees": 1})
        .withColumn("place", F.pmod(F.xxhash64("node"), "trees"))
        .withColumn("tree", F.xxhash64("plot", "place"))
    )


def _repartition_and_sort(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.repartition(get_shuffle_partitions(rows), *keys).sortWithinPartitions(
        *keys, "node"
    )


def _compute_initial_labels(planted: DataFrame, threshold: Fraction) -> DataFrame:
    """Traverse each tree together with the first tree in its group. Sets with the same ``label`` are connected."""
    target_trees = F.when(
        F.col("place") == 0, F.sequence(F.lit(0), F.col("trees") - 1)
    ).otherwise(F.array("place"))
    schema = "node long, n_shingles long, anchor long, keys array<long>, tree long, label long, grove long"
    replicated = _repartition_and_sort(
        planted.withColumn("host", F.explode(target_trees)), ["plot", "host"]
    )
    return replicated.mapInArrow(partial(_label_components, threshold), schema)


def _label_components(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Label each set with the largest first-tree component it connects to, so labels are consistent across trees.

    A component covering at least ``GROVE_SHARE`` of the first tree spans many trees and is recorded in ``grove``.
    The second pass assigns it dedicated trees, which do not need to be compared with each other.
    """
    for batch, groups in iter_complete_groups(batches, ["plot", "host"]):
        tokens, offsets = list_parts(batch["shingles"])
        node, tree_index, target_index, n_trees = (
            batch[name].to_numpy() for name in ("node", "place", "host", "trees")
        )
        label = node.copy()
        in_large_component = np.zeros(len(node), bool)
        for rows in groups:
            group_tokens = tokens[offsets[rows.start] : offsets[rows.stop]]
            sizes = np.diff(offsets[rows.start : rows.stop + 1])
            root = label_connected_components(group_tokens, sizes, threshold)
            if (
                n_trees[rows.start] > 1
                and (in_first_tree := tree_index[rows] == 0).any()
            ):
                first_roots = np.flatnonzero(in_first_tree)[
                    label_connected_components(
                        group_tokens[np.repeat(in_first_tree, sizes)],
                        sizes[in_first_tree],
                        threshold,
                    )
                ]
                share = np.bincount(first_roots, minlength=len(sizes)) / len(
                    first_roots
                )
                share_order = np.lexsort((-share, root))
                root = share_order[np.searchsorted(root[share_order], root)]
                in_large_component[rows] = share[root] >= GROVE_SHARE
            label[rows] = node[rows][root]
        passthrough = {
            name: batch[name]
            for name in ("node", "n_shingles", "anchor", "keys", "tree")
        }
        yield pa.record_batch(
            passthrough
            | {"label": label, "grove": pa.array(label, mask=~in_large_component)}
        ).filter(tree_index == target_index)


def _find_label_edges(
    planted: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges between labels by comparing trees that share a key, skipping pairs with the same ``grove``."""
    pairs = _tree_pairs(planted, sets, "label", threshold)
    return pairs.mapInArrow(
        partial(_link_tree_pairs, threshold), "node long, neighbour long"
    )


def _count_neighbors(
    planted: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare all trees that share a key and count each linked ``node``'s neighboring documents as ``reached``."""
    pairs = _tree_pairs(
        planted.withColumn("grove", F.lit(None).cast("long")), sets, "copies", threshold
    )
    counts = pairs.mapInArrow(
        partial(_count_tree_pair_links, threshold), "node long, reached long"
    )
    return counts.groupBy("node").agg(F.sum("reached").alias("reached"))


def _tree_pairs(
    planted: DataFrame, sets: DataFrame, column: str, threshold: Fraction
) -> DataFrame:
    """Return the shingle sets, along with ``column``, for each candidate pair of ``left`` and ``right`` trees."""
    pairs = _find_candidate_tree_pairs(
        materialize(_compute_root_bounds(planted, sets)), threshold
    )
    pairs = pairs.withColumn(
        "tree", F.explode(F.array_distinct(F.array("left", "right")))
    )
    leaves = (
        planted.select("node", "tree", column).join(sets, "node").join(pairs, "tree")
    )
    return _repartition_and_sort(leaves, ["left", "right"])


def _compute_root_bounds(planted: DataFrame, sets: DataFrame) -> DataFrame:
    """Per ``key`` and ``tree``, return the sets' min unique (``alone``) and max ``shared`` shingle counts."""
    total_shingles = planted.agg(F.sum("n_shingles")).first()[0] or 0
    bins = max(get_shuffle_partitions(sets), total_shingles // SHINGLES_PER_BIN)
    singleton_counts = (
        sets.join(planted, "node", "left_semi")
        .mapInArrow(
            partial(_bin_shingles, bins),
            "bin long, shingles array<long>, nodes array<long>",
        )
        .repartition(get_shuffle_partitions(sets), "bin")
        .sortWithinPartitions("bin")
        .mapInArrow(_count_singleton_shingles, "node long, alone long")
        .groupBy("node")
        .agg(F.sum("alone").alias("alone"))
    )
    return (
        planted.join(singleton_counts, "node", "left")
        .fillna({"alone": 0})
        .withColumn("key", F.explode("keys"))
        .groupBy("key", "tree", "grove")
        .agg(
            F.min("alone").alias("alone"),
            F.max(F.col("n_shingles") - F.col("alone")).alias("shared"),
        )
    )


def _bin_shingles(
    bins: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group a batch's distinct shingles by hash ``bin``, each with its node, or null if several nodes contain it."""
    for batch in filter(len, batches):
        tokens, offsets = list_parts(batch["shingles"])
        shingles, first_index, counts = np.unique(
            tokens, return_index=True, return_counts=True
        )
        bin_order = np.argsort(shingles % bins)
        shingles = shingles[bin_order]
        row_index = np.searchsorted(offsets, first_index[bin_order], "right") - 1
        nodes = batch["node"].take(pa.array(row_index, mask=counts[bin_order] > 1))
        bin_offsets = run_offsets(shingles % bins)
        binned = {
            "shingles": list_array(shingles, bin_offsets),
            "nodes": list_array(nodes, bin_offsets),
        }
        yield pa.record_batch({"bin": shingles[bin_offsets[:-1]] % bins} | binned)


def _count_singleton_shingles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, _ in iter_complete_groups(batches, ["bin"]):
        _, first_index, counts = np.unique(
            list_parts(batch["shingles"])[0], return_index=True, return_counts=True
        )
        node, n_singletons = (
            batch["nodes"]
            .flatten()
            .take(first_index[counts == 1])
            .drop_null()
            .value_counts()
            .flatten()
        )
        yield pa.record_batch({"node": node, "alone": n_singletons})


def _find_candidate_tree_pairs(
    root_bounds: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``left`` and ``right`` trees that share a key but no ``grove``, and whose root bounds allow a link.

    For each key, all trees are paired with those outside its largest ``grove``. Both sides are hashed into blocks and
    each pair of blocks is joined separately, so a hot key does not increase the number of pairs per task.
    """

    def can_meet_threshold(overlap: Column, difference: Column) -> Column:
        return (
            overlap * threshold.denominator
            >= (overlap + difference) * threshold.numerator
        )

    def partition_into_blocks(
        trees: DataFrame, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        block_index = F.pmod(F.xxhash64("tree"), F.col(hash_axis)).alias(hash_axis)
        replica_index = F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1)).alias(
            replica_axis
        )
        blocks = trees.select(
            "key",
            block_index,
            replica_index,
            F.struct("tree", "grove", "alone", "shared").alias(f"{hash_axis}_tree"),
        )
        return blocks.repartition(get_shuffle_partitions(trees), *join_keys)

    join_keys = ["key", "row", "column"]
    component_trees = F.when(F.col("grove").isNotNull(), F.col("trees"))
    key_stats = (
        root_bounds.groupBy("key", "grove")
        .agg(F.count("*").alias("trees"), F.min("alone").alias("alone"))
        .groupBy("key")
        .agg(
            F.max(F.struct(component_trees, "grove"))["grove"].alias("largest"),
            F.min("alone").alias("least_alone"),
            F.ceil(F.sum("trees") / TREES_PER_BLOCK).alias("row"),
            F.ceil(
                (F.sum("trees") - F.coalesce(F.max(component_trees), F.lit(0)))
                / TREES_PER_BLOCK
            ).alias("column"),
        )
        .filter(F.col("column") > 0)
    )
    candidates = lookup(root_bounds, key_stats, "key", "tree", "inner")
    candidates = materialize(
        candidates.filter(
            can_meet_threshold(F.col("shared"), F.col("alone") + F.col("least_alone"))
        )
    )
    outside_largest = candidates.filter(
        F.coalesce(F.col("grove") != F.col("largest"), F.lit(True))
    )
    row_tree = F.col("row_tree")
    col_tree = F.col("column_tree")
    tree_ids = row_tree["tree"], col_tree["tree"]
    return (
        partition_into_blocks(candidates, "row", "column")
        .join(
            partition_into_blocks(outside_largest, "column", "row").hint("merge"),
            join_keys,
        )
        .filter(F.coalesce(row_tree["grove"] != col_tree["grove"], F.lit(True)))
        .filter(
            can_meet_threshold(
                F.least(row_tree["shared"], col_tree["shared"]),
                row_tree["alone"] + col_tree["alone"],
            )
        )
        .select(F.least(*tree_ids).alias("left"), F.greatest(*tree_ids).alias("right"))
        .distinct()
    )


def _link_tree_pairs(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, pairs in iter_complete_groups(batches, ["left", "right"]):
        tokens, offsets = list_parts(batch["shingles"])
        sizes = np.diff(offsets)
        label = batch["label"].to_numpy()
        on_right = batch["tree"].to_numpy() != batch["left"].to_numpy()
        root_label = label.copy()
        for rows in pairs:
            pair_tokens = tokens[offsets[rows.start] : offsets[rows.stop]]
            root_label[rows] = label[rows][
                label_connected_components(
                    pair_tokens, sizes[rows], threshold, on_right[rows]
                )
            ]
        yield pa.record_batch({"node": label, "neighbour": root_label}).filter(
            label != root_label
        )


def _count_tree_pair_links(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, pairs in iter_complete_groups(batches, ["left", "right"]):
        tokens, offsets = list_parts(batch["shingles"])
        sizes = np.diff(offsets)
        copies = batch["copies"].to_numpy()
        on_right = batch["tree"].to_numpy() != batch["left"].to_numpy()
        link_counts = np.zeros(len(sizes), np.int64)
        for rows in pairs:
            pair_tokens = tokens[offsets[rows.start] : offsets[rows.stop]]
            link_counts[rows] = count_similar_sets(
                pair_tokens, sizes[rows], copies[rows], threshold, on_right[rows]
            )
        yield pa.record_batch({"node": batch["node"], "reached": link_counts}).filter(
            link_counts > 0
        )

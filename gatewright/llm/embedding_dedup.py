"""Cluster near-duplicate embeddings by cosine similarity using locality-sensitive hashing (LSH).

1. Deduplicate identical vectors, keeping one representative and a count of its copies.
2. Compute a key per hash table and a 32-byte sketch for each vector (see ``sign_hashing``). The key length and number
   of tables are tuned to the similarity distribution of a bounded sample.
3. Shuffle only the sketches to the buckets. A full vector is joined in only where its sketch is close to another.
4. Verify candidate pairs by exact cosine similarity. A pair counts only in the first table in which it collides.
5. Merge the results with connected components. Tasks emit counts and a spanning forest rather than all pairs.

Skewed buckets are split into blocks, and each pair of blocks (a tile) is a separate unit of work.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.llm.arrays import (
    list_array,
    list_parts,
    merge_labels,
    expand_spans,
    iter_complete_groups,
)
from gatewright.llm.frames import (
    limit_arrow_batch_size,
    run_and_materialize,
    bloom_semi_join,
)
from gatewright.llm.sign_hashing import SKETCH_BYTES, SignHashing
from gatewright.llm.texts import Texts
from gatewright.plans.graph import connected_components
from gatewright.plans.joins import lookup
from gatewright.plans.sizes import get_shuffle_partitions
from gatewright.plans.staging import materialize

SAMPLE_ROWS = 1024
DIGEST_COLUMNS = ["high", "low"]
BUCKET_COLUMNS = ["length", "table", "key"]
TILE_COLUMNS = [*BUCKET_COLUMNS, "left", "right"]
SKETCH_SCHEMA = "node long, version long, length int, high long, low long, keys array<long>, sketch binary"
TILE_ASSIGNMENT_SCHEMA = (
    "node long, length int, table int, key long, left long, right long, block long"
)


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.9999,
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest id in the component) and ``kept``
    (true for that smallest id).

    A pair is never linked if the double-precision cosine similarity of its ``embedding`` values is below ``threshold``.
    Pairs exactly at the threshold are found with probability ``recall``, and more similar pairs with higher probability.
    ``block_rows`` sizes the unit of work and does not affect the result. The hash tables are tuned on a sample of at
    most 1,024 vectors, which affects cost but not recall.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, have no links. Vectors of different
    dimensions are never linked. Rows with a null id are dropped. Rows with the same id are treated as one vector, chosen
    deterministically if they differ. Other columns are ignored.
    """
    limit_arrow_batch_size(embeddings.sparkSession)
    vectors = embeddings.filter(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("node"),
        "embedding",
        F.xxhash64("embedding").alias("version"),
    )

    def compute_components() -> DataFrame:
        row_count = vectors.count()
        hashing = SignHashing.for_recall(
            row_count,
            threshold,
            recall,
            seed,
            _sample_pairwise_cosines(vectors, row_count),
        )
        sketches = materialize(
            vectors.mapInArrow(partial(_compute_sketches, hashing), SKETCH_SCHEMA)
        )
        members = materialize(_with_representatives(sketches))
        deduped = members.filter(
            (F.col("vec_id") == F.col("node")) & (F.col("length") > 0)
        ).drop("vec_id")

        tiles = _partition_by_tile(_assign_tiles(deduped, hashing, block_rows))
        candidates = materialize(
            tiles.mapInArrow(
                partial(_filter_candidates, hashing), TILE_ASSIGNMENT_SCHEMA
            )
        )
        full_vectors = (
            bloom_semi_join(vectors, candidates, "node")
            .join(deduped, ["node", "version"])
            .dropDuplicates(["node"])
        )
        tiles = _partition_by_tile(
            candidates.join(full_vectors.drop("keys", "length"), "node")
        )
        edges = materialize(
            tiles.mapInArrow(
                partial(_verify_candidates, hashing),
                "node long, neighbour long, n long",
            )
        )

        components = (
            edges.groupBy("node")
            .agg(F.sum("n").alias("n"))
            .join(connected_components(edges), "node")
        )
        component_id = F.coalesce("component", "node")
        return lookup(members, components, "node", "vec_id").select(
            "vec_id",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
        )

    return run_and_materialize(embeddings.sparkSession, compute_components)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two to avoid overflow and underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _iter_valid_vectors(
    column: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and rescaled values of the finite, non-zero vectors, grouped by dimension."""
    values, offsets = list_parts(column)
    lengths = np.diff(offsets)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        vectors = values[expand_spans(offsets[rows], lengths[rows])].reshape(-1, length)
        is_valid = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
        yield rows[is_valid], _rescale_vectors(vectors[is_valid])


def _pairwise_cosines(vectors: np.ndarray) -> np.ndarray:
    dot_products = vectors @ vectors.T
    norms = np.sqrt(dot_products.diagonal())
    return dot_products / np.outer(norms, norms)


def _sample_pairwise_cosines(vectors: DataFrame, rows: int) -> np.ndarray:
    """Return pairwise cosine similarities for a deterministic sample selected by id hash."""
    hash_fraction = F.pmod(F.xxhash64("node"), F.lit(1 << 40)) / (1 << 40)
    sample = (
        vectors.filter(hash_fraction * rows < 2 * SAMPLE_ROWS)
        .orderBy(hash_fraction, "version")
        .limit(SAMPLE_ROWS)
        .toArrow()
    )
    valid_groups = _iter_valid_vectors(sample["embedding"].combine_chunks())
    return np.concatenate(
        [
            [],
            *[
                _pairwise_cosines(group)[np.triu_indices(len(group), 1)]
                for _, group in valid_groups
            ],
        ]
    )


def _compute_sketches(
    hashing: SignHashing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each vector's 128-bit digest, LSH keys and sketch. Invalid vectors get a ``length`` of 0."""
    for batch in batches:
        count = batch.num_rows
        lengths = np.zeros(count, np.int32)
        digests = np.zeros((count, 2), np.int64)
        keys = np.zeros((count, hashing.tables), np.int64)
        sketches = np.zeros((count, SKETCH_BYTES), np.uint8)
        for rows, vectors in _iter_valid_vectors(batch["embedding"]):
            digests[rows] = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, vectors)), np.int64
            ).reshape(-1, 2)
            lengths[rows], keys[rows], sketches[rows] = vectors.shape[
                1
            ], *hashing.keys_and_sketches(vectors)
        yield pa.record_batch(
            {
                "node": batch["node"],
                "version": batch["version"],
                "length": lengths,
                "high": digests[:, 0],
                "low": digests[:, 1],
                "keys": list_array(keys.ravel(), np.arange(count + 1) * hashing.tables),
                "sketch": Texts(sketches.ravel(), np.arange(count + 1) * SKETCH_BYTES)
                .to_arrow()
                .cast(pa.binary()),
            }
        )


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Return one row per ``vec_id``, with the smallest id (``node``) and count (``copies``) of identical vectors."""
    canonical_vector = F.max(
        F.struct("length", *DIGEST_COLUMNS, "version", "keys", "sketch")
    ).alias("vector")
    members = (
        sketches.groupBy(F.col("node").alias("vec_id"))
        .agg(canonical_vector)
        .select("vec_id", "vector.*")
    )
    duplicate_groups = (
        members.filter(F.col("length") > 0)
        .groupBy(DIGEST_COLUMNS)
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    defaults = {
        "node": F.coalesce("node", "vec_id"),
        "copies": F.coalesce("copies", F.lit(1)),
    }
    return (
        lookup(members, duplicate_groups, DIGEST_COLUMNS, "vec_id")
        .withColumns(defaults)
        .drop(*DIGEST_COLUMNS)
    )


def _assign_tiles(
    sketches: DataFrame, hashing: SignHashing, block_rows: int
) -> DataFrame:
    """Replicate each sketch once per hash table and, in skewed buckets, once per tile that includes its block."""
    entries = sketches.select(
        "node", "sketch", "length", F.posexplode("keys").alias("table", "key")
    )
    skewed_buckets = materialize(
        entries.groupBy(BUCKET_COLUMNS)
        .agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    block_count = F.coalesce("blocks", F.lit(1))
    return (
        lookup(entries, skewed_buckets, BUCKET_COLUMNS, "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), block_count))
        .withColumn("other", F.explode(F.sequence(F.lit(0), block_count - 1)))
        .withColumns(
            {"left": F.least("block", "other"), "right": F.greatest("block", "other")}
        )
        .drop("blocks", "other")
    )


def _partition_by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition(
        get_shuffle_partitions(rows), *TILE_COLUMNS
    ).sortWithinPartitions(*TILE_COLUMNS, "node")


def _iter_candidate_pairs(
    hashing: SignHashing, batch: pa.RecordBatch, tiles: list[slice]
) -> Iterator[tuple]:
    """Yield the row slice and tile-relative pair indices for each tile that has candidate pairs.

    A candidate pair has similar sketches and may be colliding for the first time in this table.
    """
    sketches = Texts.of(batch["sketch"]).data.reshape(-1, SKETCH_BYTES)
    table, block, left, right = (
        batch[name].to_numpy() for name in ("table", "block", "left", "right")
    )
    for rows in tiles:
        in_right_block = block[rows] != left[rows]
        if len(in_right_block) > 1 and (
            left[rows.start] == right[rows.start] or in_right_block.any()
        ):
            src, dst = hashing.close_pairs(
                sketches[rows], in_right_block, table[rows.start]
            )
            if len(src):
                yield rows, src, dst


def _filter_candidates(
    hashing: SignHashing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, tiles in iter_complete_groups(batches, TILE_COLUMNS):
        is_candidate = np.zeros(batch.num_rows, bool)
        for rows, src, dst in _iter_candidate_pairs(hashing, batch, tiles):
            is_candidate[rows.start + src] = is_candidate[rows.start + dst] = True
        yield batch.select(["node", *TILE_COLUMNS, "block"]).filter(is_candidate)


def _verify_candidates(
    hashing: SignHashing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs by exact cosine similarity.

    For each linked vector in a tile, emit the smallest id in its local component and its link count, including copies.
    """
    for batch, tiles in iter_complete_groups(batches, TILE_COLUMNS):
        values, offsets = list_parts(batch["embedding"])
        node, copies, table = (
            batch[name].to_numpy() for name in ("node", "copies", "table")
        )
        roots = node.copy()
        link_counts = np.zeros(len(node), np.int64)
        for rows, src, dst in _iter_candidate_pairs(hashing, batch, tiles):
            vectors = _rescale_vectors(
                values[offsets[rows.start] : offsets[rows.stop]].reshape(
                    rows.stop - rows.start, -1
                )
            )
            is_match = _pairwise_cosines(vectors)[src, dst] >= hashing.threshold
            src, dst = hashing.first_meetings(
                vectors, src[is_match], dst[is_match], table[rows.start]
            )
            np.add.at(link_counts[rows], src, copies[rows][dst])
            np.add.at(link_counts[rows], dst, copies[rows][src])
            roots[rows] = node[rows][merge_labels(np.arange(len(vectors)), src, dst)]
        yield pa.record_batch(
            {"node": node, "neighbour": roots, "n": link_counts}
        ).filter(link_counts > 0)

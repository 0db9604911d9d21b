"""Find near-duplicate vectors with random-hyperplane LSH, verified by exact cosine similarity.

Identical vectors are deduplicated first. Only a fixed-size sketch (the leading sign bits) is shuffled
to every hash table; the full vector is joined only to tiles where it has a candidate pair. A pair is
counted only in the first table where it collides, so per-tile link counts can be summed without
materializing pairs. In an oversized bucket, vectors within half the threshold angle of a centre form
a ball. By the triangle inequality they are all linked to each other, so those links are counted
without a pairwise search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.functions.arrays import all_finite
from gradframe.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_to_stars,
    with_component,
)
from gradframe.llm.ragged import pack_lists
from gradframe.llm.stages import map_groups, checkpoint
from gradframe.llm.tiles import block_and_partners, block_layout
from gradframe.operators.joins import lookup
from gradframe.runtime import no_broadcast, task_count

EXPECTED_BUCKET_SIZE = 32
MIN_BITS = 8
SKETCH_BITS = 256
# A linked pair exceeds the resulting Hamming distance limit with probability below one in a million.
SCREEN_DEVIATIONS = 6
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class HyperplaneLSH:
    """LSH with ``tables`` hash tables, each keyed by the signs of ``bits`` random projections."""

    min_cosine: float
    tables: int
    bits: int
    seed: int

    @classmethod
    def sized_for(
        cls, n_vectors: int, min_cosine: float, recall: float, seed: int
    ) -> HyperplaneLSH:
        """Choose enough bits to separate unrelated vectors and enough tables to reach ``recall``."""
        bits = max(MIN_BITS, (n_vectors // EXPECTED_BUCKET_SIZE).bit_length() - 1)
        collision_prob = (1 - math.acos(min_cosine) / math.pi) ** bits
        return cls(
            min_cosine,
            math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)),
            bits,
            seed,
        )

    def _signs(self, vectors: np.ndarray, n_tables: int) -> np.ndarray:
        planes = _random_hyperplanes(
            self.seed, vectors.shape[1], self.tables * self.bits
        )
        return vectors @ planes[:, : n_tables * self.bits] > 0

    def _codes(self, signs: np.ndarray) -> np.ndarray:
        """Return the hash code for each table whose bits are all present in ``signs``."""
        n_tables = signs.shape[1] // self.bits
        table_signs = signs[:, : n_tables * self.bits].reshape(
            len(signs), n_tables, self.bits
        )
        return table_signs @ (1 << np.arange(self.bits))

    def sign(self, batch: pa.RecordBatch) -> list[arrow.Values]:
        """Compute each vector's packed sketch and its hash code for every table."""
        dims = arrow.value_lengths(batch["vector"])
        signs = np.zeros((len(batch), self.tables * self.bits), np.uint8)
        for dim in np.unique(dims):
            vectors = _rescale_vectors(batch["vector"].filter(dims == dim))
            signs[dims == dim] = self._signs(vectors, self.tables)
        sketches = np.packbits(signs[:, :SKETCH_BITS], axis=1)
        return [pack_lists(sketches, np.arange(len(batch) + 1)), self._codes(signs)]

    def is_inside(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Check whether each ``vector`` is within half the threshold angle of its ``centre``."""
        threshold = math.cos(math.acos(self.min_cosine) / 2) + ROUNDING_TOLERANCE
        dims = arrow.value_lengths(batch["vector"])
        inside = np.zeros(len(batch), bool)
        for dim in np.unique(dims):
            dim_batch = batch.filter(dims == dim)
            vectors = _rescale_vectors(dim_batch["vector"])
            centres = _rescale_vectors(dim_batch["centre"])
            norms = np.linalg.norm(vectors, axis=1) * np.linalg.norm(centres, axis=1)
            inside[dims == dim] = np.vecdot(vectors, centres) / norms >= threshold
        return [inside]

    def _candidates(
        self, batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each tile's row slice and the pairs that pass the sketch filter, if there are any."""
        n_bits = min(self.tables * self.bits, SKETCH_BITS)
        flip_prob = math.acos(self.min_cosine) / math.pi
        max_hamming = (
            n_bits * flip_prob
            + SCREEN_DEVIATIONS * math.sqrt(n_bits * flip_prob * (1 - flip_prob))
            + 2
        )
        signs = np.unpackbits(
            arrow.matrix(batch["signs"], np.uint8), axis=1, count=n_bits
        )
        table_ids = arrow.flatten_values(batch["table"])
        sides = arrow.flatten_values(batch["side"])
        ball_ids = batch["ball"].dictionary_encode().indices.fill_null(-1).to_numpy()
        for start, end in pairwise(offsets):
            tile = slice(start, end)
            centred = signs[tile] - np.float32(0.5)
            left, right = np.nonzero(
                centred @ centred.T >= n_bits / 4 - max_hamming / 2
            )
            if len(left) == end - start:
                continue
            is_candidate = (left < right) & (sides[tile][left] == -sides[tile][right])
            is_candidate &= (ball_ids[tile][left] != ball_ids[tile][right]) | (
                ball_ids[tile][left] < 0
            )
            earlier_codes = self._codes(signs[tile])[:, : table_ids[start]]
            left, right = _filter_non_colliding_pairs(
                left[is_candidate], right[is_candidate], earlier_codes
            )
            if len(left):
                yield tile, left, right

    def screen(self, batch: pa.RecordBatch, offsets: np.ndarray) -> list[pa.Array]:
        """Keep only the rows that belong to a candidate pair in their tile."""
        has_candidate = np.zeros(len(batch), bool)
        for tile, left, right in self._candidates(batch, offsets):
            has_candidate[tile][left] = has_candidate[tile][right] = True
        return batch.filter(has_candidate).columns

    def verify(self, batch: pa.RecordBatch, offsets: np.ndarray) -> list[np.ndarray]:
        """Return each linked row's id, and its smallest connected id and link count in the tile."""
        ids = arrow.flatten_values(batch["vec_id"])
        copies = arrow.flatten_values(batch["copies"])
        parents = ids.copy()
        n_links = np.zeros(len(batch), np.int64)
        table_ids = arrow.flatten_values(batch["table"])
        for tile, left, right in self._candidates(batch, offsets):
            vectors = _rescale_vectors(batch["vector"][tile])
            dot_products = vectors @ vectors.T
            sq_norms = dot_products.diagonal()
            is_similar = (
                dot_products[left, right] / np.sqrt(sq_norms[left] * sq_norms[right])
                >= self.min_cosine
            )
            # Recomputing codes beyond the sketch is cheaper than shuffling them to every table.
            earlier_codes = self._codes(self._signs(vectors, table_ids[tile.start]))
            left, right = _filter_non_colliding_pairs(
                left[is_similar], right[is_similar], earlier_codes
            )
            np.add.at(n_links[tile], left, copies[tile][right])
            np.add.at(n_links[tile], right, copies[tile][left])
            id_order = np.argsort(ids[tile])
            node, parent = contract_to_stars(*np.argsort(id_order)[[left, right]])
            parents[tile][id_order[node]] = ids[tile][id_order[parent]]
        return [ids[n_links > 0], parents[n_links > 0], n_links[n_links > 0]]


@lru_cache(maxsize=4)
def _random_hyperplanes(seed: int, size: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((size, count))


def _filter_non_colliding_pairs(
    left: np.ndarray, right: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that do not collide in any of the hash tables in ``codes``."""
    for table_codes in codes.T:
        if not len(left):
            break
        no_collision = table_codes[left] != table_codes[right]
        left = left[no_collision]
        right = right[no_collision]
    return left, right


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert to float64 and rescale by powers of two to avoid overflow or underflow when squaring."""
    matrix = arrow.matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _assign_buckets(signatures: DataFrame) -> DataFrame:
    members = signatures.select("*", F.posexplode("codes").alias("table", "code"))
    return members.withColumn("bucket", F.xxhash64("size", "table", "code")).drop(
        "codes"
    )


def _assign_balls(
    oversized_members: DataFrame, unique_vectors: DataFrame, lsh: HyperplaneLSH
) -> DataFrame:
    """Return vectors near the lowest-id member of their oversized buckets, with that id as ``ball``."""
    centres = unique_vectors.select(
        F.col("vec_id").alias("ball"), F.col("vector").alias("centre")
    )
    pairs = oversized_members.groupBy("vec_id").agg(F.min("anchor").alias("ball"))
    pairs = pairs.join(no_broadcast(unique_vectors), "vec_id").join(
        no_broadcast(centres), "ball"
    )
    flagged_pairs = arrow.add_columns(
        pairs, lsh.is_inside, "inside boolean", ["vector", "centre"]
    )
    return flagged_pairs.filter("inside").select("vec_id", "ball", "copies")


def _assign_tiles(members: DataFrame, layout: DataFrame) -> DataFrame:
    """Replicate each signature to its block's tiles (block pairs). A small bucket is one block."""
    members = lookup(members, layout, ["bucket"], ["vec_id"])
    members = members.fillna({"main_blocks": 0, "other_blocks": 1})
    (block, partner_blocks), other_block = block_and_partners("vec_id", "ball"), F.col(
        "other"
    )
    return members.withColumn("other", F.explode(partner_blocks)).select(
        F.xxhash64(
            "bucket", F.least(block, other_block), F.greatest(block, other_block)
        ).alias("tile"),
        F.signum(block - other_block).cast("tinyint").alias("side"),
        *("table", "vec_id", "ball", "signs"),
    )


def _build_similarity_edges(
    unique_vectors: DataFrame, lsh: HyperplaneLSH, block_size: int
) -> DataFrame:
    """Return ``(node, parent)`` edges, each with a partial count of the node's ``links``."""
    vectors = unique_vectors.select("vec_id", "vector", F.size("vector").alias("size"))
    ddl = "signs binary, codes array<bigint>"
    n_tasks = task_count(unique_vectors.sparkSession)
    signatures = checkpoint(arrow.add_columns(vectors, lsh.sign, ddl, drop=["vector"]))
    bucket_stats = (
        _assign_buckets(signatures).groupBy("bucket").agg(F.count("*"), F.min("vec_id"))
    )
    oversized_buckets = checkpoint(
        bucket_stats.toDF("bucket", "n", "anchor").filter(F.col("n") > block_size)
    )
    oversized_members = lookup(
        _assign_buckets(signatures), oversized_buckets, ["bucket"], ["vec_id"], "inner"
    )
    balls = checkpoint(_assign_balls(oversized_members, unique_vectors, lsh))
    layout = block_layout(
        oversized_members.join(no_broadcast(balls), "vec_id", "left"),
        "ball",
        F.lit(1),
        block_size,
    )

    tiles = _assign_tiles(
        _assign_buckets(signatures.join(no_broadcast(balls), "vec_id", "left")),
        checkpoint(layout),
    )
    ddl = (
        "tile bigint, side tinyint, table int, vec_id bigint, ball bigint, signs binary"
    )
    candidates = map_groups(tiles, ["tile"], lsh.screen, ddl, n_tasks).join(
        no_broadcast(unique_vectors), "vec_id"
    )
    verified_edges = map_groups(
        candidates, ["tile"], lsh.verify, f"{EDGE_SCHEMA}, links bigint", n_tasks
    )
    ball_sizes = checkpoint(balls.groupBy("ball").agg(F.sum("copies").alias("total")))
    ball_members = lookup(balls, ball_sizes, ["ball"], ["vec_id"])
    return verified_edges.union(
        ball_members.selectExpr("vec_id", "ball", "total - copies")
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``min_cosine`` into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the component's smallest id) and ``kept`` for
    every row; only ``vec_id`` and ``embedding`` are read. A pair at the threshold is found with
    probability ``recall``, which rises with similarity; pairs below the threshold are never linked.

    Null, empty and zero vectors, and vectors with null or non-finite elements, are never linked,
    nor are vectors of different dimensions. A row with a null id is kept, with no links and no
    component. Duplicate rows count as separate vectors. Empty input produces an empty result.
    ``block_size`` limits the number of vectors that one task compares.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall lie strictly between 0 and 1")
    is_nonzero = (F.array_max("embedding") > 0) | (F.array_min("embedding") < 0)
    is_valid = F.col("vec_id").isNotNull() & all_finite("embedding") & is_nonzero
    vectors = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.when(is_valid, F.col("embedding")).alias("vector"),
    )
    by_vector = vectors.filter("vector IS NOT NULL").groupBy("vector")
    unique_vectors = checkpoint(
        by_vector.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )

    lsh = HyperplaneLSH.sized_for(unique_vectors.count(), min_cosine, recall, seed)
    edges = checkpoint(_build_similarity_edges(unique_vectors, lsh, block_size))
    link_counts = edges.groupBy(F.col("node").alias("vec_id")).agg(
        F.sum("links").alias("links")
    )
    vector_components = with_component(
        unique_vectors.join(no_broadcast(link_counts), "vec_id", "left"),
        "vec_id",
        connected_components(edges),
    )
    component_id = F.coalesce("component_id", "vec_id")
    return vectors.join(
        no_broadcast(vector_components.drop("vec_id")), "vector", "left"
    ).select(
        "vec_id",
        F.zeroifnull(F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )

"""Find near-duplicate embeddings using Euclidean p-stable LSH, followed by exact cosine similarity checks.

Each hash is a Gaussian projection of the normalized vector, randomly shifted and quantized. Several hashes form a
bucket key, and the number of hash tables is chosen to meet the target recall. See Datar et al.,
"Locality-Sensitive Hashing Scheme Based on p-Stable Distributions" (2004).

Vectors within half the threshold angle of a common center are all linked to each other. Links in such a *clique* are
counted without pairwise comparison, so large groups of near-duplicates take linear time. Other bucket members are
prefiltered using int8-quantized *sketches*, and only the remaining candidates are shuffled at full precision.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.llm.arrays import (
    to_binary_array,
    mix64,
    lengths_to_offsets,
    get_text_buffers,
)
from martkeeper.llm.columns import with_struct_fields
from martkeeper.llm.tiles import (
    Tile,
    find_largest_clusters,
    find_component_leaders,
    map_tiles,
    tile_row_slice,
    assign_tiles,
)
from martkeeper.operators.components import connected_components
from martkeeper.operators.joins import lookup_join, prefilter_by_keys
from martkeeper.sources.workspace import checkpoint

_BUCKET = ("bucket", "label", "dimension")
_SUSPECT = "bucket bigint, tile bigint, side tinyint, id bigint"
# 16-byte join key that matches each input row to the result for its vector.
_FINGERPRINT = "array(xxhash64(0, label, vector), xxhash64(1, label, vector))"
_USABLE = """
    key IS NOT NULL AND label IS NOT NULL
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity')) AND exists(vector, x -> x <> 0)
"""
# Target number of unrelated vectors that collide with a given vector in one bucket.
_CHANCE_NEIGHBOURS = 0.5
_VECTORS_PER_STEP = 1024
# Clique detection only considers buckets with more than _CROWD vectors in the first _CLIQUE_TABLES hash tables.
_CLIQUE_TABLES, _CROWD = 8, 16


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.995,
    key: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    block_size: int = 1024,
) -> DataFrame:
    """Link vectors with the same label and dimension whose float64 cosine similarity is at least ``threshold``.

    Returns the integer ``key``, ``n_links`` (number of other rows linked directly), ``component_id`` (minimum key in
    the connected component) and ``kept`` (whether that is the row's own key). Pairs below the threshold are never
    linked. Pairs exactly at it are found with probability ``recall`` at any input size, and closer pairs almost always.

    A row has no links if its key, label or vector is null, or if the vector is empty, all zeros, or contains a null
    or non-finite value. Identical vectors, including duplicate rows, are hashed and compared once but counted
    individually. Different vectors that share a key are treated as separate rows, each with its own result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    input_df = vectors.select(F.col(key).cast("bigint"), label_col, vector_col).toDF(
        "key", "label", "vector"
    )
    by_vector = input_df.where(_USABLE).groupBy("label", "vector")
    distinct_df = by_vector.agg(F.expr("min(key) AS key"), F.expr("count(*) AS copies"))
    # Keys may repeat, so identify vectors by a surrogate id. The checkpoint keeps the ids stable.
    distinct_df = checkpoint(
        distinct_df.withColumn("id", F.monotonically_increasing_id())
    )
    (max_label_count,) = (
        distinct_df.groupBy("label")
        .count()
        .selectExpr("coalesce(max(count), 1)")
        .first()
    )
    hashed = checkpoint(
        _with_lsh_codes(
            distinct_df, PStableHash.tuned(threshold, recall, max_label_count)
        )
    )
    cliques = checkpoint(_find_cliques(hashed, threshold))
    links = checkpoint(_find_tile_links(hashed, cliques, threshold, block_size))

    clique_sizes = cliques.groupBy("clique").agg(F.expr("sum(copies) AS size"))
    links = links.union(
        lookup_join(cliques, clique_sizes, ["clique"]).selectExpr(
            "id", "size - copies", "clique"
        )
    )
    fingerprints = input_df.selectExpr(
        "key", f"IF({_USABLE}, {_FINGERPRINT}, NULL) AS fingerprint"
    )
    return (
        lookup_join(fingerprints, _results(distinct_df, links), ["fingerprint"])
        .selectExpr(
            "key",
            "coalesce(links, 0)",
            "coalesce(lowest, key)",
            "coalesce(lowest = key, true)",
        )
        .toDF(key, "n_links", "component_id", "kept")
    )


@dataclass(frozen=True)
class PStableHash:
    tables: int
    projections: int
    width: float = 2.0
    seed: int = 0

    @classmethod
    def tuned(cls, threshold: float, recall: float, num_vectors: int) -> "PStableHash":
        """Choose enough projections to separate ``num_vectors`` unrelated vectors, and enough tables for ``recall``."""
        p_unrelated = collision_probability(0, cls.width)
        projections = max(
            1, math.ceil(math.log(_CHANCE_NEIGHBOURS / num_vectors, p_unrelated))
        )
        p_miss = 1 - collision_probability(threshold, cls.width) ** projections
        return cls(math.ceil(math.log(1 - recall, p_miss)), projections)

    def codes(self, vectors: pa.ListArray) -> np.ndarray:
        """Return the bucket code of each vector in each hash table."""
        dimensions = vectors.value_lengths().to_numpy()
        codes = np.empty((len(vectors), self.tables), np.int32)
        for dimension in np.unique(dimensions):
            rng = np.random.default_rng([self.seed, dimension])
            directions = rng.standard_normal((self.projections, dimension, self.tables))
            shifts = rng.uniform(0, self.width, (self.projections, 1, self.tables))
            rows = np.flatnonzero(dimensions == dimension)
            for chunk in np.array_split(rows, -(-len(rows) // _VECTORS_PER_STEP)):
                unit_vectors = _l2_normalize(vectors.take(chunk)).reshape(
                    len(chunk), dimension
                )
                chunk_codes = np.zeros((len(chunk), self.tables), np.uint64)
                for bins in np.floor(
                    (unit_vectors @ directions + shifts) / self.width
                ).astype(np.int64):
                    chunk_codes = mix64(chunk_codes + bins.view(np.uint64))
                codes[chunk] = chunk_codes.astype(np.int32)
        return codes


def collision_probability(cosine: float, width: float) -> float:
    """Return the probability that two unit vectors with this cosine similarity collide in one quantized projection."""
    ratio = width / math.sqrt(2 - 2 * cosine)
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -(ratio**2) / 2
    )


def _with_lsh_codes(distinct_df: DataFrame, hasher: PStableHash) -> DataFrame:
    def hash_batch(vectors: pa.Array) -> pa.Array:
        codes = pa.FixedSizeListArray.from_arrays(
            hasher.codes(vectors).ravel(), hasher.tables
        )
        return codes.cast(pa.list_(pa.int32()))

    codes = F.arrow_udf(hash_batch, "array<int>")("vector")
    sketch = F.arrow_udf(sketches, "binary")("vector")
    return distinct_df.withColumns(
        {"dimension": F.size("vector"), "codes": codes, "sketch": sketch}
    )


def sketches(vectors: pa.Array) -> pa.Array:
    """Quantize each vector to int8, scaling its maximum absolute value to 127."""
    quantized = np.rint(127 * _scale_by_max_abs(vectors)).astype(np.int8)
    return to_binary_array(quantized, lengths_to_offsets(vectors.value_lengths())).cast(
        pa.binary()
    )


def decode_sketches(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened L2-normalized sketches, their offsets, and each one's maximum angular quantization error.

    Rounding error is at most 0.5 per component, so the L2 error is at most ``sqrt(dimension) / 2``.
    """
    data, offsets = get_text_buffers(encoded)
    values = data.view(np.int8).astype(np.float64)
    dimensions = np.diff(offsets)
    norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
    angle_errors = np.arcsin(np.minimum(np.sqrt(dimensions) / 2 / norms, 1))
    return values / np.repeat(norms, dimensions), offsets, angle_errors


def _explode_buckets(hashed: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode to one row per vector and hash table. The upper 32 bits of ``bucket`` hold the table index."""
    passthrough_cols = "label", "dimension", "id", *extra_cols
    bucket_expr = "shiftleft(bigint(pos), 32) + (col & 4294967295) AS bucket"
    return hashed.select(*passthrough_cols, F.posexplode("codes")).selectExpr(
        bucket_expr, *passthrough_cols
    )


def _find_cliques(hashed: DataFrame, threshold: float) -> DataFrame:
    """Return vectors close enough to the center of one of their large buckets, with the center's id as ``clique``."""

    def cos_sim(vectors: pa.Array, centers: pa.Array) -> pa.Array:
        starts = lengths_to_offsets(vectors.value_lengths())[:-1]
        return pa.array(
            np.add.reduceat(_l2_normalize(vectors) * _l2_normalize(centers), starts)
        )

    # Use the member with the lowest key hash as the center, so a group gets the same center across buckets.
    members = _explode_buckets(
        hashed.withColumn("codes", F.slice("codes", 1, _CLIQUE_TABLES)), "key"
    )
    buckets = members.groupBy(*_BUCKET).agg(
        F.expr("min(struct(hash(key), id)) AS centre"), F.expr("count(*) AS size")
    )
    candidates = lookup_join(
        members, buckets.where(f"size > {_CROWD}"), _BUCKET, "inner"
    )
    assigned = checkpoint(
        candidates.groupBy("id").agg(F.expr("min(centre).id AS clique"))
    )
    vectors = prefilter_by_keys(hashed.drop("key", "sketch"), assigned, ["id"])
    pairs = lookup_join(
        assigned.join(vectors, "id"),
        vectors.selectExpr("id AS clique", "vector AS centre"),
        ["clique"],
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-12
    scored = with_struct_fields(
        pairs,
        F.struct(F.arrow_udf(cos_sim, "double")("vector", "centre").alias("cosine")),
    )
    return scored.where(F.col("cosine") >= half_angle_cosine).drop(
        "vector", "centre", "cosine"
    )


def _find_tile_links(
    hashed: DataFrame, cliques: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return (id, links, leader) rows for each tile, excluding links within a clique.

    Full vectors are shuffled only for candidates that pass the sketch prefilter.
    """
    clique_members = _explode_buckets(cliques, "clique")
    clique_members = lookup_join(
        clique_members,
        find_largest_clusters(clique_members, _BUCKET, "clique"),
        _BUCKET,
    )
    unclustered = _explode_buckets(
        hashed.drop("vector").join(cliques, "id", "left_anti")
    ).withColumn("settled", F.lit(False))
    members = unclustered.union(
        clique_members.selectExpr(*_BUCKET, "id", "clique = largest")
    )

    def with_clique(vectors: DataFrame) -> DataFrame:
        return vectors.join(cliques.select("id", "clique"), "id", "left")

    tile_assignments = assign_tiles(
        members.withColumn("weight", F.lit(1)), _BUCKET, block_size
    )
    tile_sketches = tile_assignments.join(
        with_clique(hashed.select("id", "sketch")), "id"
    )
    candidates = checkpoint(
        map_tiles(
            tile_sketches, _BUCKET, partial(_screen_candidates, threshold), _SUSPECT
        )
    )
    vectors = candidates.join(
        with_clique(
            prefilter_by_keys(hashed.drop("key", "sketch"), candidates, ["id"])
        ),
        "id",
    )
    vectors = vectors.withColumn("codes", F.expr("slice(codes, 1, int(bucket >> 32))"))
    return map_tiles(
        vectors,
        _BUCKET,
        partial(_compare_candidates, threshold),
        "id bigint, links bigint, leader bigint",
    )


def _results(distinct_df: DataFrame, links: DataFrame) -> DataFrame:
    """Return the link count per copy (``links``) and the component's minimum key (``lowest``) by ``fingerprint``."""
    components = connected_components(
        links.selectExpr("id AS a", "leader AS b")
    ).withColumnRenamed("node", "id")
    nodes = (
        distinct_df.selectExpr("id", "key", "copies", f"{_FINGERPRINT} AS fingerprint")
        .join(links.groupBy("id").agg(F.expr("sum(links) AS links")), "id", "left")
        .join(components, "id", "left")
        .selectExpr(
            "fingerprint",
            "key",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(leader, id) AS leader",
        )
        .where("links > 0")
    )
    min_keys = nodes.groupBy("leader").agg(F.expr("min(key) AS lowest"))
    return lookup_join(nodes, min_keys, ["leader"]).select(
        "fingerprint", "links", "lowest"
    )


def _screen_candidates(
    threshold: float, batch: pa.RecordBatch, tiles: Iterable[Tile]
) -> Iterator[list]:
    """Yield the rows that may have a link within their tile, allowing for worst-case quantization error."""
    values, offsets, angle_errors = decode_sketches(batch["sketch"])
    get_vectors = partial(_slice_matrix, values, offsets)
    groups = _get_group_ids(batch)
    is_candidate = np.zeros(len(batch), bool)
    for left, right in tiles:
        max_angle = min(
            math.acos(threshold) + angle_errors[left].max() + angle_errors[right].max(),
            math.pi,
        )
        close = (get_vectors(left) @ get_vectors(right).T >= math.cos(max_angle)) & (
            groups[left, None] != groups[right]
        )
        if close.any():
            is_candidate[left] |= close.any(axis=1)
            is_candidate[right] |= close.any(axis=0)
    yield [
        batch[name].to_numpy()[is_candidate]
        for name in ("bucket", "tile", "side", "id")
    ]


def _compare_candidates(
    threshold: float, batch: pa.RecordBatch, tiles: Iterable[Tile]
) -> Iterator[tuple]:
    """Verify candidates by exact cosine similarity and yield (id, links, leader) arrays for each tile with links.

    A pair is counted only in the first hash table where it collides, so ``codes`` holds the earlier tables' buckets.
    """
    ids = batch["id"].to_numpy()
    copies = batch["copies"].to_numpy()
    groups = _get_group_ids(batch)
    get_vectors = partial(
        _slice_matrix,
        _l2_normalize(batch["vector"]),
        lengths_to_offsets(batch["vector"].value_lengths()),
    )
    get_codes = partial(
        _slice_matrix,
        batch["codes"].flatten().to_numpy(),
        lengths_to_offsets(batch["codes"].value_lengths()),
    )
    for left, right in tiles:
        linked = (get_vectors(left) @ get_vectors(right).T >= threshold) & (
            groups[left, None] != groups[right]
        )
        for left_codes, right_codes in zip(get_codes(left).T, get_codes(right).T):
            if not linked.any():
                break
            linked &= left_codes[:, None] != right_codes
        if linked.any():
            degrees = linked @ copies[right]
            if left != right:
                degrees = np.concatenate([degrees, copies[left] @ linked])
            member_ids = ids[tile_row_slice((left, right))]
            yield member_ids[degrees > 0], degrees[degrees > 0], find_component_leaders(
                member_ids, linked
            )[degrees > 0]


def _get_group_ids(batch: pa.RecordBatch) -> np.ndarray:
    """Return a group id per row. Equal ids mark pairs to skip: self-pairs and pairs in the same clique."""
    return pc.coalesce(batch["clique"], pc.bit_wise_not(batch["id"])).to_numpy()


def _slice_matrix(values: np.ndarray, offsets: np.ndarray, rows: slice) -> np.ndarray:
    return values[offsets[rows.start] : offsets[rows.stop]].reshape(
        rows.stop - rows.start, -1
    )


def _scale_by_max_abs(vectors: pa.ListArray) -> np.ndarray:
    """Return flattened vectors scaled to a maximum absolute value of 1, to avoid overflow or underflow in norms."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    lengths = vectors.value_lengths().to_numpy()
    return values / np.repeat(
        np.maximum.reduceat(np.abs(values), lengths_to_offsets(lengths)[:-1]), lengths
    )


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    """Return flattened vectors scaled to unit L2 norm."""
    values = _scale_by_max_abs(vectors)
    lengths = vectors.value_lengths().to_numpy()
    return values / np.repeat(
        np.sqrt(np.add.reduceat(values * values, lengths_to_offsets(lengths)[:-1])),
        lengths,
    )

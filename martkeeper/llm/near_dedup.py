"""Clusters near-duplicate texts using weighted MinHash, LSH banding and exact weighted Jaccard verification.

Documents with identical shingle multisets are deduplicated first. Each LSH bucket's members are then compared with
its lowest-ID member, which resolves a large group of near duplicates in linear time. If a bucket still spans several
clusters, all remaining pairs are compared in tiles, so no candidates are dropped because of bucket size. Hot buckets
caused by shared boilerplate are first split by their members' rarest shingles. Text is shuffled only for documents
whose full signature is close to another candidate's.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.llm.arrays import to_binary_array, mix64, get_text_buffers
from martkeeper.llm.bag_minhash import Bags
from martkeeper.llm.batches import with_text_results
from martkeeper.llm.columns import sanitize_text
from martkeeper.llm.tiles import (
    Tile,
    find_largest_clusters,
    find_component_leaders,
    map_tiles,
    tile_row_slice,
    assign_tiles,
)
from martkeeper.operators.components import connected_components
from martkeeper.operators.joins import KeySet, lookup_join, prefilter_by_keys, anti_join
from martkeeper.sources.workspace import checkpoint, scratch_table

_SIGNATURE_SCHEMA = (
    "fingerprint binary, weight bigint, buckets array<bigint>, sketch binary"
)
_SLOTS_SCHEMA = "buckets array<bigint>"
_CANDIDATE_SCHEMA = "bucket bigint, tile bigint, side tinyint, id bigint"
# Fixed per-document overhead added to the text size, which limits the number of short texts in a block.
_DOCUMENT_BYTES = 4096
# Skip exact verification when the estimated similarity is this many standard deviations below the threshold.
_SCREEN_DEVIATIONS = 4.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is below 1 in 10,000 at the threshold and below 1 in a million at 0.85.
    A lower threshold needs more ``bands`` or a smaller ``band_size``. ``block_bytes`` and ``crowd`` (the number of
    unresolved members at which a hot bucket is split) affect performance only, not the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    block_bytes: int = 1 << 20
    crowd: int = 4096

    @property
    def slots(self) -> int:
        return self.bands * self.band_size

    @property
    def max_differing(self) -> int:
        """Maximum number of differing signature slots for a pair to qualify for exact verification."""
        expected = (1 - self.threshold) * self.slots
        return int(expected + _SCREEN_DEVIATIONS * math.sqrt(expected * self.threshold))

    def sign(self, texts: pa.Array) -> list:
        """Compute each text's fingerprint, weight, LSH buckets and sketch (one byte per signature slot)."""
        bags = Bags.of(texts, self.shingle_words)
        signatures = bags.signatures(self.slots)
        buckets = np.arange(self.bands, dtype=np.uint64)
        for slots in np.split(signatures, self.band_size, axis=1):
            buckets = mix64(buckets + slots)
        return [
            bags.fingerprints(),
            pc.add(pc.binary_length(texts), _DOCUMENT_BYTES),
            pa.FixedSizeListArray.from_arrays(
                buckets.view(np.int64).ravel(), self.bands
            ),
            to_binary_array(
                signatures.astype(np.uint8).ravel(),
                np.arange(len(texts) + 1) * self.slots,
            ),
        ]

    def slot_buckets(self, texts: pa.Array) -> list:
        """Compute each text's LSH buckets with one slot per band."""
        buckets = Bags.of(texts, self.shingle_words).signatures(self.slots) + np.arange(
            self.slots, dtype=np.uint64
        )
        return [
            pa.FixedSizeListArray.from_arrays(
                buckets.view(np.int64).ravel(), self.slots
            )
        ]

    def screen(self, batch: pa.RecordBatch, tiles: Iterable[Tile]) -> Iterator[list]:
        """Yield the members of each tile whose sketch is close to that of a member of another cluster."""
        sketches = get_text_buffers(batch["sketch"])[0].reshape(len(batch), -1)
        cluster_ids = batch["class_id"].to_numpy()
        is_candidate = np.zeros(len(batch), bool)
        for left, right in tiles:
            is_close = (sketches[left, None] != sketches[right]).sum(
                axis=2, dtype=np.uint16
            ) <= self.max_differing
            is_close &= cluster_ids[left, None] != cluster_ids[right]
            is_candidate[left] |= is_close.any(axis=1)
            is_candidate[right] |= is_close.any(axis=0)
        yield [
            batch[name].to_numpy()[is_candidate]
            for name in ("bucket", "tile", "side", "id")
        ]

    def verify(self, batch: pa.RecordBatch, tiles: Iterable[Tile]) -> Iterator[tuple]:
        """For each tile, yield edges that connect all of its similar pairs, with at most one edge per member."""
        ids, texts = batch["id"].to_numpy(), batch["text"]
        for left, right in tiles:
            rows = tile_row_slice((left, right))
            similarities = Bags.of(texts[rows], self.shingle_words).similarities(
                len(ids[left]), len(ids[right])
            )
            leader_ids = find_component_leaders(
                ids[rows], similarities >= self.threshold
            )
            yield ids[rows][leader_ids != ids[rows]], leader_ids[
                leader_ids != ids[rows]
            ]


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer ``key``, ``class_id`` (its cluster's lowest key) and ``kept`` (whether the two match).

    Two texts are linked if the weighted Jaccard similarity of their word shingles meets the threshold. Texts are never
    truncated. Words are case-sensitive and split on ASCII whitespace; a text shorter than a shingle is one shingle.
    Rows with a null key, or with null or blank text, are never linked. Duplicate rows get the same result.
    """
    texts_df = docs.select(F.col(key).cast("bigint"), text).toDF("id", "text")
    with scratch_table(
        with_text_results(texts_df, "text", config.sign, _SIGNATURE_SCHEMA).drop("text")
    ) as signatures_df:
        valid_df = signatures_df.dropna(subset=["id", "fingerprint"])
        duplicates_df = checkpoint(
            _find_exact_duplicates(valid_df.select("id", "fingerprint"))
        )
        clusters_df = _find_clusters(
            KeySet.of(duplicates_df, ["id"], signatures_df.schema).outside(valid_df),
            texts_df,
            config,
        )
        nodes_df = lookup_join(
            signatures_df.select("id"), duplicates_df, ["id"]
        ).withColumn("node", F.coalesce("node", "id"))
        result_df = checkpoint(
            lookup_join(nodes_df, clusters_df, ["node"]).selectExpr(
                "id", "coalesce(leader, node) AS class_id"
            )
        )
    return result_df.withColumn("kept", F.expr("id <=> class_id")).withColumnRenamed(
        "id", key
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one copy of the row with the lowest key in each cluster from ``cluster_near_duplicates``."""
    key_counts_df = (
        cluster_near_duplicates(docs, config, key, text).groupBy(key, "kept").count()
    )
    affected_keys_df = checkpoint(key_counts_df.where("NOT kept OR count > 1"))
    unaffected_df = KeySet.of(affected_keys_df, [key], docs.schema).outside(docs)
    repeated_keys_df = affected_keys_df.where("kept")
    if repeated_keys_df.isEmpty():
        return unaffected_df
    return unaffected_df.union(
        prefilter_by_keys(docs, repeated_keys_df, [key]).dropDuplicates([key, text])
    )


def _find_exact_duplicates(fingerprints_df: DataFrame) -> DataFrame:
    """Map each duplicate ``id`` to its canonical ``node``, the lowest ID with the same shingle multiset."""
    canonical_df = fingerprints_df.groupBy("fingerprint").agg(
        F.expr("min(id) AS node"), F.expr("count(*) AS copies")
    )
    duplicates_df = lookup_join(
        fingerprints_df, canonical_df.where("copies > 1"), ["fingerprint"], "inner"
    ).where("id <> node")
    return duplicates_df.groupBy("id").agg(F.expr("min(node) AS node"))


def _find_clusters(
    signatures_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each ``node`` to its ``leader``, the lowest ID in its connected component. Leaders get no row."""

    def find_edges(members_df: DataFrame) -> DataFrame:
        sketches_df = checkpoint(
            members_df.join(signatures_df.select("id", "weight", "sketch"), "id")
        )
        tiles_df = assign_tiles(sketches_df, ["bucket"], config.block_bytes)
        candidates_df = checkpoint(
            map_tiles(tiles_df, ["bucket"], config.screen, _CANDIDATE_SCHEMA)
        )
        with_text_df = candidates_df.join(
            prefilter_by_keys(texts_df, candidates_df, ["id"]).withColumn(
                "text", sanitize_text("text")
            ),
            "id",
        )
        return map_tiles(with_text_df, ["bucket"], config.verify, "a bigint, b bigint")

    exploded_df = signatures_df.select("id", F.explode("buckets").alias("bucket"))
    collisions_df = (
        exploded_df.groupBy("bucket")
        .agg(F.expr("min(id) AS lowest"), F.expr("count(*) AS size"))
        .where("size > 1")
    )
    members_df = checkpoint(
        lookup_join(exploded_df, collisions_df, ["bucket"], "inner")
    )

    star_edges_df = members_df.selectExpr("lowest AS bucket", "id").distinct()
    initial_clusters_df = connected_components(
        find_edges(
            star_edges_df.selectExpr("*", "id AS class_id", "id <> bucket AS settled")
        )
    )

    remaining_df = members_df.where("size > 2 AND id <> lowest").selectExpr(
        "bucket", "id", "id AS node"
    )
    remaining_df = lookup_join(remaining_df, initial_clusters_df, ["node"]).selectExpr(
        "bucket", "id", "coalesce(leader, id) AS class_id"
    )
    unresolved_df = _split_hot_buckets(
        checkpoint(_filter_multi_cluster_buckets(remaining_df)), texts_df, config
    )
    return connected_components(find_edges(unresolved_df).union(initial_clusters_df))


def _split_hot_buckets(
    members_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Split hot buckets by prefix filtering: reassign each member to one bucket for each of its rarest slots.

    Two signatures that differ in at most ``n`` slots must share one of their ``n + 1`` rarest slots, so no close pair
    is lost. Slots from shared boilerplate are the most frequent, so they drop out and no longer cause skew.
    """
    hot_buckets_df = (
        members_df.where("NOT settled")
        .groupBy("bucket")
        .count()
        .where(f"count >= {config.crowd:d}")
    )
    if hot_buckets_df.isEmpty():
        return members_df
    hot_members_df = checkpoint(
        lookup_join(members_df, hot_buckets_df, ["bucket"], "left_semi")
        .select("id", "class_id")
        .distinct()
    )
    signatures_df = with_text_results(
        prefilter_by_keys(texts_df, hot_members_df, ["id"]),
        "text",
        config.slot_buckets,
        _SLOTS_SCHEMA,
    )
    slots_df = checkpoint(
        signatures_df.select("id", F.explode("buckets").alias("bucket")).distinct()
    )
    rarest_sql = f"slice(sort_array(collect_list(struct(count, bucket))), 1, {config.max_differing + 1}) AS rarest"
    ranked_df = (
        lookup_join(slots_df, slots_df.groupBy("bucket").count(), ["bucket"])
        .groupBy("id")
        .agg(F.expr(rarest_sql))
    )
    rebucketed_df = (
        ranked_df.join(hot_members_df, "id")
        .selectExpr("inline(rarest)", "id", "class_id")
        .where("count > 1")
        .drop("count")
    )
    return anti_join(members_df, hot_buckets_df, ["bucket"]).union(
        _filter_multi_cluster_buckets(checkpoint(rebucketed_df))
    )


def _filter_multi_cluster_buckets(members_df: DataFrame) -> DataFrame:
    """Keep members of multi-cluster buckets. The largest cluster is marked ``settled`` to skip comparisons within it."""
    multi_cluster_df = find_largest_clusters(members_df, ["bucket"], "class_id").where(
        "classes > 1"
    )
    joined_df = lookup_join(members_df, multi_cluster_df, ["bucket"], "inner")
    return joined_df.selectExpr(*members_df.columns, "class_id = largest AS settled")

"""Prune near-duplicate candidate buckets that are too large for one tile, without losing connectivity.

Every member of a hot bucket is compared with a pivot (``centre``) on their full shingle sets. This prunes in two ways:

* Members that match the pivot are already connected and do not need to be compared with each other.
* The pivot defines a shingle order: shingles it lacks come first, then its own. Two matching sets must share one of
  their first few shingles in any common order (the prefix filter of Xiao et al., "Efficient Similarity Joins for Near
  Duplicate Detection", 2008). These prefix features (``traits``) split the bucket into smaller ones, and a feature's
  position bounds the size of the sets it can match (``reach``).

Cost is therefore roughly linear for edited copies of one text and for texts that only share a template. A bucket that
is still hot gets its own pivot. Any remaining candidates are compared block by block.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.batches import slice_text_batches
from tallyhouse.llm.documents import broadcast_or_salted_join, map_texts
from tallyhouse.llm.minhash import SimilarityConfig, shingle_set
from tallyhouse.llm.tiles import (
    AMONG,
    ANY_BAND,
    LEFT,
    RIGHT,
    assign_tiles,
    repartition_by_tile,
    weight,
)
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialize

_MAX_PIVOTS = 3
# A bucket gets its own pivot if its active members would fill more than this fraction of a block.
_HOT_BUCKET_RATIO = 1 / 8
# Sentinel feature representing all of the pivot's shingles.
_PIVOT_FEATURE = 0
_COMPARISON_SCHEMA = pa.schema(
    {
        "centre": pa.int64(),
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "linked": pa.bool_(),
        "traits": pa.list_(pa.struct({"trait": pa.int64(), "reach": pa.int64()})),
    }
)


def prune_hot_buckets(
    hot_buckets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
    scratch_dir: Folder,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield verified edges ``(a, b)`` and tiles covering every other pair in a bucket that could add connectivity.

    ``hot_buckets`` has one row per ``bucket`` and ``doc_id``, with the member's ``weight`` and the bucket's ``load``.
    """
    for remaining_pivots in reversed(range(_MAX_PIVOTS)):
        if hot_buckets.isEmpty():
            return
        pivot_tiles = repartition_by_tile(
            _build_pivot_tiles(hot_buckets, block_size, scratch_dir).join(
                texts, "doc_id"
            )
        )
        comparisons = map_texts(
            pivot_tiles,
            partial(_compare_task, similarity),
            from_arrow_schema(_COMPARISON_SCHEMA),
        )
        comparisons = materialize(comparisons, scratch_dir)
        members = materialize(
            _build_feature_buckets(comparisons, scratch_dir), scratch_dir
        )

        needs_pivot = F.lit(remaining_pivots > 0) & (
            F.col("active_load") > _HOT_BUCKET_RATIO * block_size
        )
        yield comparisons.where("linked").select(
            "centre", "doc_id"
        ), _build_block_tiles(members.where(~needs_pivot), block_size)
        hot_buckets = members.where(needs_pivot)


def compute_prefix_features(
    shingles: set[bytes], pivot_shingles: set[bytes], percent: int
) -> list[tuple[int, int]]:
    """Return a set's prefix features, each with the maximum size of a match whose first shared feature it is."""
    size = len(shingles)
    features = [
        *sorted(
            xxhash.xxh3_64_intdigest(shingle) >> 1
            for shingle in shingles - pivot_shingles
        ),
        _PIVOT_FEATURE,
    ]
    prefix = features[: size * (100 - percent) // 100 + 1]
    # Positional filter: the overlap cannot exceed either set's suffix starting at the first shared shingle.
    return [
        (feature, (size - position) * (100 + percent) // percent - size)
        for position, feature in enumerate(prefix)
    ]


def _build_pivot_tiles(
    hot_buckets: DataFrame, block_size: int, scratch_dir: Folder
) -> DataFrame:
    """Build tiles that pair a pivot with each block of members from its buckets.

    The pivot is the member with the highest total load across its buckets, typically the original in a set of copies.
    """
    scored = hot_buckets.withColumn(
        "company", F.sum("load").over(Window.partitionBy("doc_id"))
    )
    pivots = scored.groupBy("bucket").agg(
        F.max(F.struct("company", "doc_id"))["doc_id"].alias("centre")
    )
    with_pivots = broadcast_or_salted_join(
        hot_buckets, materialize(pivots, scratch_dir), ["bucket"]
    ).where("doc_id != centre")
    members = with_pivots.select("centre", "doc_id", "weight").distinct()

    block_counts = materialize(
        members.groupBy("centre").agg(
            F.ceil(F.sum("weight") / block_size).alias("blocks")
        ),
        scratch_dir,
    )
    right = broadcast_or_salted_join(members, block_counts, ["centre"]).withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), "blocks")
    )
    left = block_counts.withColumn("doc_id", F.col("centre")).withColumn(
        "block", _explode_range(F.col("blocks"))
    )
    tile = F.xxhash64("centre", "block")
    band = F.lit(ANY_BAND)
    return assign_tiles(left, tile, F.lit(LEFT), band).union(
        assign_tiles(right, tile, F.lit(RIGHT), band)
    )


def _compare_task(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pivot_id, pivot_shingles = None, set()
    for batch in slice_text_batches(batches):
        comparisons = []
        for member in batch.to_pylist():
            shingles = shingle_set(member["text"], similarity.shingle_words)
            if member["side"] == LEFT:
                pivot_id = member["doc_id"]
                pivot_shingles = shingles
            else:
                features = compute_prefix_features(
                    shingles, pivot_shingles, similarity.percent
                )
                comparisons.append(
                    (
                        pivot_id,
                        member["doc_id"],
                        len(shingles),
                        similarity.links(shingles, pivot_shingles),
                        features,
                    )
                )
        if comparisons:
            yield pa.record_batch(list(zip(*comparisons)), schema=_COMPARISON_SCHEMA)


def _build_feature_buckets(comparisons: DataFrame, scratch_dir: Folder) -> DataFrame:
    """Bucket members by pivot and prefix feature, keeping only buckets with an active member.

    ``passive`` members do not need to be compared with each other. A member that can only match smaller sets is
    passive, since two such members cannot match. Members that match the pivot are also passive, unless they are small
    enough to match one of the former.
    """
    size = F.col("n_shingles")
    max_match_size = F.col("reach")
    features = comparisons.select(
        "centre", "doc_id", size, "linked", F.inline("traits")
    )
    members = features.withColumns(
        {"bucket": F.xxhash64("centre", "trait"), "weight": weight(size)}
    )

    max_passive_match_size = F.coalesce(
        F.max(F.when((max_match_size < size) & ~F.col("linked"), max_match_size)),
        F.lit(0),
    )
    bucket_stats = members.groupBy("bucket").agg(
        max_passive_match_size.alias("short_reach"), F.count("*").alias("members")
    )
    members = broadcast_or_salted_join(
        members, materialize(bucket_stats.where("members > 1"), scratch_dir), ["bucket"]
    )
    is_passive = (max_match_size < size) | (
        F.col("linked") & (size > F.col("short_reach"))
    )
    members = members.select("bucket", "doc_id", "weight", is_passive.alias("passive"))

    # Deduplicate buckets: a single changed word produces several features with identical members.
    bucket_loads = members.groupBy("bucket").agg(
        F.sum("weight").alias("load"),
        F.sum(F.when(~F.col("passive"), F.col("weight"))).alias("active_load"),
        F.bit_xor(F.xxhash64("doc_id", "passive")).alias("roster"),
    )
    by_membership = bucket_loads.where("active_load > 0").groupBy(
        "load", "active_load", "roster"
    )
    unique_buckets = by_membership.agg(F.min("bucket").alias("bucket")).drop("roster")
    return broadcast_or_salted_join(
        members, materialize(unique_buckets, scratch_dir), ["bucket"]
    )


def _build_block_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles covering all pairs in each bucket, except pairs of two passive members."""
    active_blocks = F.ceil(F.col("active_load") / block_size)
    passive_blocks = F.ceil((F.col("load") - F.col("active_load")) / block_size)

    # Active blocks are numbered first. Passive members are paired with active blocks only, active members with all.
    is_passive = F.col("passive")
    doc_hash = F.xxhash64("doc_id")
    own_block = F.col("own")
    other_block = F.col("other")
    block = F.when(
        is_passive, active_blocks + F.pmod(doc_hash, passive_blocks)
    ).otherwise(F.pmod(doc_hash, active_blocks))
    n_paired_blocks = F.when(is_passive, active_blocks).otherwise(
        active_blocks + passive_blocks
    )
    block_pairs = members.withColumn("own", block).withColumn(
        "other", _explode_range(n_paired_blocks)
    )
    side = (
        F.when(own_block == other_block, AMONG)
        .when(own_block < other_block, LEFT)
        .otherwise(RIGHT)
    )
    return assign_tiles(
        block_pairs,
        F.xxhash64(
            "bucket",
            F.least(own_block, other_block),
            F.greatest(own_block, other_block),
        ),
        side,
        F.lit(ANY_BAND),
    )


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))

"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

1. Deduplicate documents by the digest of their shingle set, so later steps process each distinct set once.
2. Bucket the sets by signature band. Sets that share a bucket are candidate pairs.
3. Process each bucket as one tile (``tiles.py``): prune candidates by signature and verify the rest on the full sets.
4. Prune buckets too large for one tile with exact bounds first (``crowds.py``); buckets are never truncated.
5. Compute connected components over the verified edges.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.crowds import prune_hot_buckets
from tallyhouse.llm.documents import (
    DOCUMENT_KEY,
    broadcast_if_small,
    broadcast_or_salted_join,
    select_keyed_texts,
    map_texts,
    semi_join_keys,
    select_texts,
)
from tallyhouse.llm.minhash import (
    ROWS_PER_BAND,
    SKETCH_SCHEMA,
    SimilarityConfig,
    sketch_task,
)
from tallyhouse.llm.tiles import AMONG, assign_tiles, find_verified_edges, weight
from tallyhouse.operators.components import connected_components
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialize, scratch_folder


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 400,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` (its cluster's smallest id) and ``kept``.

    A tile holds up to two blocks of about ``block_size`` short documents, or fewer long ones. This bounds memory per
    task and does not affect the result.

    Null or blank text has no shingles and matches nothing; text shorter than a shingle has exactly one. Long texts
    are not truncated, and the similarity threshold is inclusive. Rows that share an id are treated as one document,
    represented by the text with the smallest hash (``text_hash``) and counted in ``n_rows``. Rows with a null id
    cannot be identified and are excluded. Empty input returns an empty result.
    """
    with scratch_folder(docs.sparkSession) as scratch_dir:
        row_sketches = map_texts(
            select_keyed_texts(docs).dropna(subset="doc_id"),
            partial(sketch_task, similarity),
            SKETCH_SCHEMA,
        )
        doc_sketches = materialize(
            _first_row_per_key(row_sketches, "doc_id", "n_rows"), scratch_dir
        )
        unique_sketches = materialize(
            _first_row_per_key(
                doc_sketches.filter("n_shingles > 0").drop("n_rows"), "digest", "copies"
            ),
            scratch_dir,
        )

        components = connected_components(
            _find_duplicate_edges(
                docs, unique_sketches, similarity, block_size, scratch_dir
            ),
            scratch_dir,
        )
        min_ids = materialize(
            components.groupBy("component").agg(F.min("node").alias("smallest")),
            scratch_dir,
        )
        canonical_ids = broadcast_or_salted_join(
            components, min_ids, ["component"]
        ).select(F.col("node").alias("doc_id"), "smallest")
        duplicates = unique_sketches.join(canonical_ids, "doc_id", "left").filter(
            "copies > 1 OR smallest IS NOT NULL"
        )
        digest_clusters = materialize(
            duplicates.select(
                "digest", F.coalesce("smallest", "doc_id").alias("smallest")
            ),
            scratch_dir,
        )

        component_id = F.coalesce("smallest", "doc_id")
        cluster_cols = (
            component_id.alias("component_id"),
            (component_id == F.col("doc_id")).alias("kept"),
        )
        clustered_docs = broadcast_or_salted_join(
            doc_sketches.drop("signature"), digest_clusters, ["digest"], "left"
        )
        return materialize(
            clustered_docs.select(
                "doc_id", "n_shingles", *cluster_cols, "text_hash", "n_rows"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, preserving all columns. Rows with a null id are always kept.

    Rows that share an id are deduplicated to one row with the text that :func:`find_near_duplicates` compared.
    """
    clusters = find_near_duplicates(docs, similarity)
    excluded_ids = broadcast_if_small(
        clusters.filter("NOT kept OR n_rows > 1").select("doc_id")
    )
    unique_docs = docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
    duplicate_keys = clusters.filter("kept AND n_rows > 1")
    return (
        unique_docs
        if duplicate_keys.isEmpty()
        else unique_docs.union(
            semi_join_keys(docs, duplicate_keys).dropDuplicates(["doc_id"])
        )
    )


def _first_row_per_key(df: DataFrame, key_col: str, count_col: str) -> DataFrame:
    """Return the first row per key, ordered by the remaining columns, with the key's row count in ``count_col``."""
    first_row = F.min(F.struct(*(name for name in df.columns if name != key_col)))
    return (
        df.groupBy(key_col)
        .agg(first_row.alias("first"), F.count("*").alias(count_col))
        .select(key_col, "first.*", count_col)
    )


def _find_duplicate_edges(
    docs: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
    scratch_dir: Folder,
) -> DataFrame:
    members = materialize(
        _find_candidate_buckets(sketches, similarity, scratch_dir), scratch_dir
    )
    candidates = materialize(
        sketches.join(members.select("doc_id").distinct(), "doc_id", "left_semi"),
        scratch_dir,
    )
    candidate_texts = materialize(
        select_texts(semi_join_keys(docs, candidates.select(*DOCUMENT_KEY))).distinct(),
        scratch_dir,
    )

    fits_in_tile = F.col("load") <= block_size
    edge_dfs = []
    tiles = assign_tiles(
        members.filter(fits_in_tile), F.col("bucket"), F.lit(AMONG), F.col("band")
    )
    for star_edges, extra_tiles in prune_hot_buckets(
        members.filter(~fits_in_tile),
        candidate_texts,
        similarity,
        block_size,
        scratch_dir,
    ):
        edge_dfs.append(star_edges)
        tiles = tiles.union(extra_tiles)
    return reduce(
        DataFrame.union,
        edge_dfs,
        find_verified_edges(tiles, candidates, candidate_texts, similarity),
    )


def _find_candidate_buckets(
    sketches: DataFrame, similarity: SimilarityConfig, scratch_dir: Folder
) -> DataFrame:
    """Return the members of each non-singleton LSH ``bucket``, with their ``weight`` and the bucket's total ``load``."""
    bands = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    )
    bucket = F.xxhash64(
        "band",
        F.substring("signature", F.col("band") * ROWS_PER_BAND + 1, ROWS_PER_BAND),
    )
    members = bands.select(
        bucket.alias("bucket"),
        "band",
        "doc_id",
        weight(F.col("n_shingles")).alias("weight"),
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.sum("weight").alias("load"), F.count("*").alias("size")
    )
    return broadcast_or_salted_join(
        members,
        materialize(bucket_stats.filter("size > 1").drop("size"), scratch_dir),
        ["bucket"],
    )

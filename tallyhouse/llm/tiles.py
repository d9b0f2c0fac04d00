"""Compare near-duplicate candidates in tiles: groups of documents small enough for a single task.

Pairs are generated only within a task. The first pass applies the Bayesian test to signatures and keeps documents that
still have a candidate match. The second pass reads only those documents' texts, once per tile, and returns a spanning
forest of the verified matches.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    as_list,
    bounded_ranges,
    group_offsets,
    lengths_to_offsets,
    spread,
    slice_text_batches,
    align_batches_to_groups,
)
from tallyhouse.llm.documents import map_texts
from tallyhouse.llm.minhash import SimilarityConfig, shingle_set, prune_candidate_pairs
from tallyhouse.operators.sizes import get_shuffle_partitions

# Tile sides: AMONG documents are compared with each other, and LEFT documents with every RIGHT document.
AMONG, LEFT, RIGHT = 0, 1, 2
# Sentinel band for tiles whose pairs are compared regardless of their first shared band.
ANY_BAND = -1

_CANDIDATE_SCHEMA = "tile long, side int, doc_id long, partners array<long>"
_PAIRS_PER_BATCH = 20_000
_SHINGLES_PER_WEIGHT = 1000


def weight(n_shingles: Column) -> Column:
    """Return a document's weight for block sizing, so that blocks hold fewer long documents."""
    return F.ceil(n_shingles / _SHINGLES_PER_WEIGHT)


def assign_tiles(
    members: DataFrame, tile: Column, side: Column, band: Column
) -> DataFrame:
    """Assign a tile, side and band to each ``doc_id``."""
    return members.select(
        tile.alias("tile"), side.alias("side"), band.alias("band"), "doc_id"
    )


def find_verified_edges(
    tiles: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return edges ``(a, b)`` from the first document of each verified component in a tile to its other members.

    A pair appears in every band it shares but is compared only in the first.
    """
    with_signatures = tiles.join(
        sketches.select("doc_id", "n_shingles", "signature"), "doc_id"
    )
    candidates = repartition_by_tile(with_signatures).mapInArrow(
        partial(_prune_task, similarity, similarity.looks()), _CANDIDATE_SCHEMA
    )
    return map_texts(
        repartition_by_tile(candidates.join(texts, "doc_id")),
        partial(_verify_task, similarity),
        "a long, b long",
    )


def repartition_by_tile(df: DataFrame) -> DataFrame:
    """Repartition and sort by tile, left side first. Tiles are CPU-heavy for their size, so avoid AQE coalescing."""
    return df.repartition(get_shuffle_partitions(df), "tile").sortWithinPartitions(
        "tile", "side", "doc_id"
    )


def _prune_task(
    similarity: SimilarityConfig,
    looks: list[tuple[int, int]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, ["tile"]):
        signatures = np.frombuffer(
            b"".join(as_list(batch["signature"])), np.uint8
        ).reshape(len(batch), -1)
        bands = signatures.view(np.uint64)
        tile_bands = batch["band"].to_numpy()
        sizes = batch["n_shingles"].to_numpy()
        candidate_pairs = []
        for left, right in _iter_candidate_pairs(batch):
            min_sizes = np.minimum(sizes[left], sizes[right])
            max_sizes = np.maximum(sizes[left], sizes[right])
            should_compare = (tile_bands[left] == ANY_BAND) | (
                tile_bands[left] == (bands[left] == bands[right]).argmax(axis=1)
            )
            should_compare &= 100 * min_sizes >= similarity.percent * max_sizes
            candidate_pairs.append(
                prune_candidate_pairs(
                    signatures, left[should_compare], right[should_compare], looks
                )
            )

        left, right = map(np.concatenate, zip(*candidate_pairs))
        offsets = lengths_to_offsets(np.bincount(left, minlength=len(batch))).astype(
            np.int32
        )
        partners = pa.ListArray.from_arrays(offsets, batch["doc_id"].take(right))
        yield batch.select(["tile", "side", "doc_id"]).append_column(
            "partners", partners
        ).take(np.union1d(left, right))


def _iter_candidate_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of candidate pairs in bounded chunks. Rows must be sorted by tile and side."""
    tile_offsets = group_offsets(batch, ["tile"])
    sides = batch["side"].to_numpy()
    tile_ends = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
    right_counts = np.repeat(
        np.add.reduceat(sides == RIGHT, tile_offsets[:-1], dtype=np.int64),
        np.diff(tile_offsets),
    )
    pair_counts = np.select(
        [sides == AMONG, sides == LEFT],
        [tile_ends - np.arange(len(batch)) - 1, right_counts],
    )
    for start, stop in bounded_ranges(pair_counts, _PAIRS_PER_BATCH):
        chunk_counts = pair_counts[start:stop]
        yield np.repeat(np.arange(start, stop), chunk_counts), spread(
            tile_ends[start:stop] - chunk_counts, chunk_counts
        )


def _verify_task(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(slice_text_batches(batches), ["tile"]):
        tiles = groupby(batch.to_pylist(), itemgetter("tile"))
        edges = [
            edge
            for _, members in tiles
            for edge in _find_spanning_edges(list(members), similarity)
        ]
        if edges:
            yield pa.record_batch(
                [pa.array(endpoints, pa.int64()) for endpoints in zip(*edges)],
                names=["a", "b"],
            )


def _find_spanning_edges(
    members: list[dict], similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    """Verify candidate pairs on their full shingle sets, using union-find to skip pairs that are already connected."""
    doc_ids = [member["doc_id"] for member in members]
    index_by_doc_id = {doc_id: index for index, doc_id in enumerate(doc_ids)}
    shingle_sets = [
        shingle_set(member["text"], similarity.shingle_words) for member in members
    ]
    parents = list(range(len(members)))

    def find_root(index: int) -> int:
        while parents[index] != index:
            parents[index] = parents[parents[index]]
            index = parents[index]
        return index

    for index, member in enumerate(members):
        for partner_index in map(index_by_doc_id.get, member["partners"]):
            min_root, max_root = sorted((find_root(index), find_root(partner_index)))
            if min_root != max_root and similarity.links(
                shingle_sets[index], shingle_sets[partner_index]
            ):
                parents[max_root] = min_root
    return [
        (doc_ids[find_root(index)], doc_id)
        for index, doc_id in enumerate(doc_ids)
        if find_root(index) != index
    ]

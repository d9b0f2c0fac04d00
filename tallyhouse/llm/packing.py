"""Pack documents into training sequences with harmonic bin packing.

Based on Lee and Lee, "A simple on-line bin-packing algorithm" (1985). A piece longer than ``capacity / (k + 1)`` and
no longer than ``capacity / k`` belongs to size class k, and a class-k sequence is closed once it holds k pieces. The
algorithm is online and needs no sorting, so each partition is packed in a single streaming pass, with no shuffle and
one open sequence per size class.

Two kinds of split reduce padding. A piece that would underfill its slot is split to fill a slot of the next class,
and the remainder is reclassified. Sequences still open at the end of a partition are concatenated and split at capacity.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import lengths_to_offsets
from tallyhouse.llm.documents import map_texts, select_texts
from tallyhouse.llm.tokenizing import ID_TYPE, EncodedDocuments, Encoder

_ID_BYTES = ID_TYPE.itemsize
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = f"ids binary, pieces array<struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>>"
_SEQUENCES_PER_BATCH = 512


class Piece(NamedTuple):
    """A span of ``length`` token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, offset: int, length: int) -> "Piece":
        """Return the slice of ``length`` tokens starting at ``offset`` within this piece."""
        token_ids = self.ids[offset * _ID_BYTES : (offset + length) * _ID_BYTES]
        return Piece(
            self.doc_id, self.start + offset, length, self.doc_tokens, token_ids
        )


def pack_sequences(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048, max_padding: float = 0.05
) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per sequence with ``sequence_id`` (unique but not consecutive), ``ids`` (unpadded little-endian
    32-bit token ids), ``padding`` (tokens a data loader adds to reach capacity, or 0 if the length is a power of two)
    and ``pieces``. Each piece has ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens`` and ``offset`` in
    the sequence. The unused fraction of a sequence is at most ``max_padding``, except for the last in each partition.
    With ``max_padding=1``, documents that fit in a sequence are split only at the end of a partition. Which pieces
    share a sequence depends on the input partitioning.

    Null or empty text yields only the end token, and long texts span multiple sequences. Every row is packed,
    including duplicates and rows with a null id. Pieces of equal length are packed in input order. Empty input
    returns an empty result.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one id")
    sequences = map_texts(
        select_texts(docs),
        partial(_pack_task, encoder, capacity, max_padding),
        _SEQUENCE_SCHEMA,
    )
    n_tokens = (F.length("ids") / _ID_BYTES).cast("long")
    padding = F.when(F.bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens)
    return sequences.select(
        F.monotonically_increasing_id().alias("sequence_id"),
        "*",
        padding.alias("padding"),
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``ids`` sliced from the sequence and their checksum ``ids_crc32``."""
    token_ids = F.substring(
        "ids", F.col("offset") * _ID_BYTES + 1, F.col("length") * _ID_BYTES
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids", token_ids
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def split_to_slots(
    document: Piece, capacity: int, max_padding: float
) -> Iterator[Piece]:
    """Split a document into pieces that each leave at most a ``max_padding`` fraction of their slot unused."""
    offset = 0
    while offset < document.length:
        length = min(document.length - offset, capacity)
        while capacity % length > max_padding * capacity:
            length = capacity // (capacity // length + 1)
        yield document.part(offset, length)
        offset += length


def pack_harmonic_bins(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Bin pieces by size class, yielding each bin once its slots are full, then pack the remainder sequentially."""
    open_bins = defaultdict(list)
    for piece in pieces:
        n_slots = capacity // piece.length
        open_bins[n_slots].append(piece)
        if len(open_bins[n_slots]) == n_slots:
            yield open_bins.pop(n_slots)
    yield from _pack_sequentially(
        (piece for n_slots in sorted(open_bins) for piece in open_bins[n_slots]),
        capacity,
    )


def _pack_sequentially(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    current_bin, remaining = [], capacity
    for piece in pieces:
        if piece.length >= remaining:
            yield [*current_bin, piece.part(0, remaining)]
            piece = piece.part(remaining, piece.length - remaining)
            current_bin = []
            remaining = capacity
        if piece.length:
            current_bin.append(piece)
            remaining -= piece.length
    if current_bin:
        yield current_bin


def _pack_task(
    encoder: Encoder,
    capacity: int,
    max_padding: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    documents = (
        doc for encoded in encoder.encode(batches) for doc in _iter_documents(encoded)
    )
    bins = pack_harmonic_bins(
        (
            piece
            for doc in documents
            for piece in split_to_slots(doc, capacity, max_padding)
        ),
        capacity,
    )
    while batch_bins := list(islice(bins, _SEQUENCES_PER_BATCH)):
        yield _bins_to_batch(batch_bins)


def _iter_documents(encoded: EncodedDocuments) -> Iterator[Piece]:
    for doc_id, token_ids in zip(
        encoded.doc_ids.to_pylist(),
        np.split(encoded.ids, lengths_to_offsets(encoded.lengths)[1:-1]),
    ):
        yield Piece(doc_id, 0, len(token_ids), len(token_ids), token_ids.tobytes())


def _bins_to_batch(bins: list[list[Piece]]) -> pa.RecordBatch:
    doc_ids, starts, lengths, doc_tokens, _ = zip(
        *(piece for pieces in bins for piece in pieces)
    )
    piece_counts = np.array([len(pieces) for pieces in bins])
    bin_offsets = lengths_to_offsets(piece_counts)
    token_offsets = lengths_to_offsets(np.array(lengths))
    offsets_in_sequence = token_offsets[:-1] - np.repeat(
        token_offsets[bin_offsets[:-1]], piece_counts
    )

    fields = [
        pa.array(values, pa.int64())
        for values in (doc_ids, starts, lengths, doc_tokens, offsets_in_sequence)
    ]
    piece_metadata = pa.ListArray.from_arrays(
        bin_offsets.astype(np.int32), pa.StructArray.from_arrays(fields, _PIECE_FIELDS)
    )
    token_ids = pa.array(
        [b"".join(piece.ids for piece in pieces) for pieces in bins], pa.binary()
    )
    return pa.record_batch({"ids": token_ids, "pieces": piece_metadata})

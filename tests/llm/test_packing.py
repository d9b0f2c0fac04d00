import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.packing import (
    Piece,
    split_to_slots,
    pack_harmonic_bins,
    pack_sequences,
    explode_pieces,
)
from tallyhouse.llm.queries import packed_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_ids, generate_text


def make_whole_document_piece(doc_id, length):
    return Piece(doc_id, 0, length, length, np.arange(length, dtype="<u4").tobytes())


def test_bin_closes_when_all_slots_are_filled():
    bins = pack_harmonic_bins(
        [make_whole_document_piece(0, length) for length in (4, 7, 5, 4, 6, 3, 4, 5)],
        capacity=12,
    )
    assert [[piece.length for piece in pieces] for pieces in bins] == [
        [7],
        [5, 6],
        [4, 4, 4],
        [5, 3],
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 700)), st.integers(1, 256), st.sampled_from([0, 0.05, 1])
)
def test_tokens_are_packed_once_and_only_last_bin_may_exceed_max_padding(
    lengths, capacity, max_padding
):
    pieces = (
        piece
        for pair in enumerate(lengths)
        for piece in split_to_slots(
            make_whole_document_piece(*pair), capacity, max_padding
        )
    )
    bins = list(pack_harmonic_bins(pieces, capacity))
    token_counts = [sum(piece.length for piece in pieces) for pieces in bins]
    assert all(0 < count <= capacity for count in token_counts)
    assert all(
        capacity - count <= max_padding * capacity for count in token_counts[:-1]
    )
    packed = b"".join(
        piece.ids for piece in sorted(piece for pieces in bins for piece in pieces)
    )
    assert packed == b"".join(
        make_whole_document_piece(0, length).ids for length in lengths
    )


def test_sequences_preserve_token_ids_of_every_row(spark, encoder, library_ids):
    rows = with_ids(
        EDGE_CASE_TEXTS + [generate_text(seed, seed * 7) for seed in range(60)]
    ) + [(None, "no id")]
    sequences_df = pack_sequences(documents(spark, rows), encoder)
    for sequence in sequences_df.collect():
        end_offsets = np.cumsum([piece.length for piece in sequence.pieces]).tolist()
        assert [piece.offset for piece in sequence.pieces] == [0, *end_offsets[:-1]]
        assert len(sequence.ids) == 4 * end_offsets[-1]
        assert sequence.padding == (
            0 if end_offsets[-1].bit_count() == 1 else 2048 - end_offsets[-1]
        )

    restored = defaultdict(list)
    for piece in sorted(
        explode_pieces(sequences_df).collect(), key=lambda piece: piece.start
    ):
        assert (piece.start, piece.ids_crc32) == (
            len(restored[piece.doc_id]),
            zlib.crc32(piece.ids),
        )
        restored[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert restored == {doc_id: library_ids(text) for doc_id, text in rows}


def test_packing_keeps_duplicate_rows_and_handles_empty_input(spark, encoder):
    pieces = explode_pieces(
        pack_sequences(documents(spark, [(1, None)] * 3), encoder)
    ).collect()
    assert [(piece.doc_id, piece.length, piece.doc_tokens) for piece in pieces] == [
        (1, 1, 1)
    ] * 3
    assert pack_sequences(documents(spark, []), encoder).collect() == []


def test_corpus_padding_is_under_one_percent(spark, medium_dir):
    token_counts = Counter()
    for piece in packed_pieces(spark, medium_dir).collect():
        token_counts[piece.sequence_id] += piece.length
    assert max(
        token_counts.values()
    ) == 2048 and token_counts.total() > 0.99 * 2048 * len(token_counts)

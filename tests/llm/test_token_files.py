import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import simple8b
from tallyhouse.llm.queries import read_corpus_table, token_file_contents
from tallyhouse.llm.token_files import (
    serialize_frame,
    read_frames,
    read_token_files,
    write_token_files,
)
from tallyhouse.llm.tokenizing import EncodedDocuments
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_ids

RUNS = st.lists(
    st.tuples(st.integers(0, 32), st.integers(1, 700)), min_size=1, max_size=8
)


@settings(deadline=None, database=None)
@given(RUNS)
def test_ids_of_any_bit_width_round_trip_in_full_and_per_block(runs):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [rng.integers(2**bits, size=size) for bits, size in runs]
    ).astype(np.uint32)
    encoded = simple8b.encode(ids)
    assert np.array_equal(simple8b.decode(encoded), ids)
    for block, start in enumerate(range(0, len(ids), simple8b.BLOCK_IDS)):
        assert np.array_equal(
            simple8b.decode(encoded, block, block + 1),
            ids[start : start + simple8b.BLOCK_IDS],
        )


def test_escaped_id_does_not_increase_bit_width():
    encoded = simple8b.encode(np.array([2**32 - 1, 1] + [0] * 28, np.uint32))
    assert encoded.words.tolist() == [3 << 60 | int("01" * 28 + "10" + "00", 2)]
    assert encoded.escaped.tolist() == [2**32 - 1]


@pytest.mark.parametrize(
    "damage",
    [lambda data: data[:-1], lambda data: data[:40] + b"?" + data[41:], bytes.lower],
)
def test_corrupt_frame_is_rejected(damage):
    frame = serialize_frame(
        EncodedDocuments(
            pa.array([1]), np.arange(100, dtype=np.uint32), np.array([100])
        )
    )
    with pytest.raises(ValueError, match="frame"):
        list(read_frames(io.BytesIO(damage(frame))))


def test_token_files_contain_all_rows_in_doc_id_order(
    spark, encoder, library_ids, tmp_path, tiny_batches
):
    rows = with_ids(EDGE_CASE_TEXTS, -3) + [
        (20, "a"),
        (20, "a"),
        (20, "b"),
        (None, "no id"),
    ]
    output_dir = tmp_path / "token files"
    write_token_files(
        documents(spark, rows[::-1]), str(output_dir), encoder, file_bytes=1
    )

    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = [(doc_id, library_ids(text)) for doc_id, text in rows]
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]

    files = sorted(output_dir.glob("*.s8b"))
    frames = [
        frame for file in files for frame in read_frames(io.BytesIO(file.read_bytes()))
    ]
    assert len(files) > 4
    assert [token for frame in frames for token in frame.ids] == [
        token for _, ids in expected for token in ids
    ]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(output_dir), encoder)


def test_empty_input_round_trips(spark, encoder, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "none"), encoder)
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []


def test_token_files_survive_executor_loss(
    spark, small_dir, library_ids, lose_executors
):
    expected, start = [], 0
    for row in (
        read_corpus_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    ):
        ids = np.array(library_ids(row.text), "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, token_file_contents(spark, small_dir).collect())) == expected
    )

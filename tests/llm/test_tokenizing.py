import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.tokenizing import Encoder, vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS

EDGE_CASE_FRAGMENTS = [
    "'s",
    "'LL",
    "'",
    "<|endoftext|>",
    "<|",
    *" \n\u0301\u00a0Éßÿ×aZ7!",
]


def encode_texts(encoder, texts):
    batch = pa.record_batch(
        {"doc_id": list(range(len(texts))), "text": [text or "" for text in texts]}
    )
    encoded_batches = list(encoder.encode([batch]))
    return [
        ids.tolist()
        for encoded in encoded_batches
        for ids in np.split(encoded.ids, np.cumsum(encoded.lengths)[:-1])
    ]


def test_edge_case_texts_match_reference_tokenizer(encoder, library_ids):
    assert encode_texts(encoder, EDGE_CASE_TEXTS) == [
        library_ids(text) for text in EDGE_CASE_TEXTS
    ]


def test_all_latin1_character_pairs_match_reference_tokenizer(encoder, library_ids):
    texts = [
        " ".join(f"{chr(first)}{chr(second)}e" for second in range(256))
        for first in range(256)
    ]
    assert encode_texts(encoder, texts) == [library_ids(text) for text in texts]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=30,
    )
)
def test_arbitrary_texts_match_reference_tokenizer(encoder, library_ids, texts):
    assert encode_texts(encoder, texts) == [library_ids(text) for text in texts]


def test_encoding_preserves_batch_order(encoder, library_ids):
    texts = [f"Text {i}, 漢{i}" * (i % 3) for i in range(45)]
    encoded_batches = encoder.encode(
        pa.record_batch({"doc_id": [doc_id], "text": [text]})
        for doc_id, text in enumerate(texts)
    )
    actual = [
        (*encoded.doc_ids.to_pylist(), encoded.ids.tolist())
        for encoded in encoded_batches
    ]
    assert actual == list(enumerate(map(library_ids, texts)))
    assert encode_texts(encoder, [""]) == [library_ids("")]


def test_whitespace_preserving_tokenizer_receives_unsplit_text():
    path = vocabulary_path("byte_bpe_50k.json")
    text = "two  spaces\n\nand a line"
    assert encode_texts(Encoder.from_file(path, 50256), [text]) == [
        [*Tokenizer.from_file(path).encode(text).ids, 50256]
    ]


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        vocabulary_path("any.json")

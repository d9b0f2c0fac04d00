"""Encode texts as token ids using a ``tokenizers`` definition file."""

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tallyhouse.llm.batches import (
    as_list,
    lengths_to_offsets,
    release_memory,
    split_words,
    spread,
    slice_text_batches,
)

ID_TYPE = np.dtype("<u4")

# A tokenizer pipeline that lowercases and drops whitespace, so each word can be encoded independently.
_WORDWISE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# The equivalent of that pipeline for printable ASCII and Latin-1 letters.
_PLAIN_WORD_PATTERN = "^[!-~À-ÖØ-öø-ÿ]+$"
_PLAIN_PIECE_PATTERN = "'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+"
_END_OF_WORD_SUFFIX = "</w>"

# Number of text slices whose words are deduplicated and encoded together.
_SLICES_PER_BATCH = 7
_PIECES_PER_CALL = 256


class EncodedDocuments(NamedTuple):
    """Concatenated token ids for a batch of documents, with each document's token count."""

    doc_ids: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


@dataclass(frozen=True)
class Encoder:
    """A tokenizer definition that is serialized to executors, along with the end-of-document token id.

    If ``wordwise`` is set, words are tokenized independently and each distinct word is encoded only once.
    """

    definition: str
    end_id: int
    wordwise: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "Encoder":
        """Load the definition on the driver, so executors do not need a copy of the file."""
        definition = Path(path).read_text(encoding="utf-8")
        return cls(
            definition, end_id, _supports_wordwise_encoding(json.loads(definition))
        )

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedDocuments]:
        """Encode a task's ``doc_id`` and ``text`` rows in order, adding no special tokens except ``end_id``."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            _WordwiseEncoder(tokenizer).encode
            if self.wordwise
            else partial(_encode_full_texts, tokenizer)
        )
        for doc_ids, ids, lengths in encode(slice_text_batches(batches)):
            yield EncodedDocuments(
                doc_ids, np.insert(ids, np.cumsum(lengths), self.end_id), lengths + 1
            )


class _RaggedIds(NamedTuple):
    """Variable-length token id sequences stored in a flat array, with their start offsets and lengths."""

    ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def joined(
        self, codes: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated sequences at ``codes`` and token totals per group, given group sizes ``counts``."""
        lengths = self.lengths[codes]
        return self.ids[spread(self.starts[codes], lengths)], np.diff(
            lengths_to_offsets(lengths)[lengths_to_offsets(counts)]
        )


class _WordwiseEncoder:
    """Deduplicates words across texts and encodes each only once.

    The library spends most of its time tracking offsets during normalization and pre-tokenization, so the distinct
    pieces of plain words are passed directly to the model. All other words use the full pipeline.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._whole = tokenizer
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self._added = [
            token.content.lower()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        to_byte_level = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._as_bytes = [
            " " if code == ord(" ") else to_byte_level(chr(code))[0][0]
            for code in range(256)
        ]
        self._last_ids = [
            token_id
            for token, token_id in self._bare.get_vocab().items()
            if token.endswith(_END_OF_WORD_SUFFIX)
        ]

    def encode(self, slices: Iterator[pa.RecordBatch]) -> Iterator[EncodedDocuments]:
        """Yield the encoded documents for each slice, without end-of-document ids."""
        for first_slice in slices:
            yield from self._encode_together(
                chain([first_slice], islice(slices, _SLICES_PER_BATCH - 1))
            )

    def _encode_together(
        self, slices: Iterator[pa.RecordBatch]
    ) -> Iterator[EncodedDocuments]:
        split_batches, distinct_words = [], []
        for batch in slices:
            words = split_words(batch["text"])
            # Copy the doc ids, because a view would keep the texts in memory.
            split_batches.append(
                (
                    pa.concat_arrays([batch["doc_id"]]),
                    words.codes + sum(map(len, distinct_words)),
                    words.counts,
                )
            )
            distinct_words.append(words.distinct)
        distinct_words = pa.concat_arrays(distinct_words)
        release_memory()
        distinct_words = distinct_words.dictionary_encode()
        release_memory()
        encoded_words = self._encode_words(distinct_words.dictionary)
        shared_codes = distinct_words.indices.to_numpy()
        release_memory()
        for doc_ids, codes, counts in split_batches:
            yield EncodedDocuments(
                doc_ids, *encoded_words.joined(shared_codes[codes], counts)
            )

    def _encode_words(self, words: pa.Array) -> _RaggedIds:
        lowercased = pc.utf8_lower(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        for token in self._added:
            is_plain = pc.and_not(is_plain, pc.match_substring(lowercased, token))
        needs_split = pc.and_not(is_plain, pc.utf8_is_alpha(lowercased))
        space_delimited = pc.replace_substring_regex(
            lowercased.filter(needs_split), _PLAIN_PIECE_PATTERN, r"\0 "
        )
        pieces = split_words(
            pc.replace_with_mask(
                pc.if_else(is_plain, lowercased, ""), needs_split, space_delimited
            )
        )
        ids, lengths = self._encode_pieces(pieces.distinct).joined(
            pieces.codes, pieces.counts
        )

        fallback_indices = np.flatnonzero(~is_plain.to_numpy(zero_copy_only=False))
        starts = lengths_to_offsets(lengths)
        fallback_ids, lengths[fallback_indices] = _encode_to_ids(
            self._whole, words.take(fallback_indices)
        )
        starts[fallback_indices] = (
            len(ids) + lengths_to_offsets(lengths[fallback_indices])[:-1]
        )
        return _RaggedIds(np.concatenate([ids, fallback_ids]), starts, lengths)

    def _encode_pieces(self, pieces: pa.Array) -> _RaggedIds:
        id_buffer = array("I")
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            text = " ".join(as_list(pieces.slice(start, _PIECES_PER_CALL))).translate(
                self._as_bytes
            )
            id_buffer.fromlist(
                self._bare.encode_batch_fast([text], add_special_tokens=False)[0].ids
            )
        ids = np.array(id_buffer, ID_TYPE)
        lengths = np.zeros(len(pieces), np.int64)
        ends = np.flatnonzero(np.isin(ids, self._last_ids, kind="table")) + 1
        lengths[pc.binary_length(pieces).to_numpy() > 0] = np.diff(ends, prepend=0)
        return _RaggedIds(ids, lengths_to_offsets(lengths), lengths)


def _supports_wordwise_encoding(definition: dict) -> bool:
    steps = [
        *(definition["normalizer"] or {}).get("normalizers", ()),
        *(definition["pre_tokenizer"] or {}).get("pretokenizers", ()),
    ]
    if steps != _WORDWISE_STEPS:
        return False
    model = definition["model"]
    marks_word_ends = model.get(
        "end_of_word_suffix"
    ) == _END_OF_WORD_SUFFIX and not model.get("dropout")
    covers_all_bytes = all(
        byte + _END_OF_WORD_SUFFIX in model["vocab"]
        for byte in pre_tokenizers.ByteLevel.alphabet()
    )
    added_tokens_are_plain = all(
        re.fullmatch(_PLAIN_WORD_PATTERN, token["content"])
        for token in definition["added_tokens"]
    )
    return marks_word_ends and covers_all_bytes and added_tokens_are_plain


def _encode_full_texts(
    tokenizer: Tokenizer, slices: Iterator[pa.RecordBatch]
) -> Iterator[EncodedDocuments]:
    return (
        EncodedDocuments(batch["doc_id"], *_encode_to_ids(tokenizer, batch["text"]))
        for batch in slices
    )


def _encode_to_ids(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = array("I"), [0]
    for text in as_list(texts):
        ids.fromlist(tokenizer.encode(text, add_special_tokens=False).ids)
        offsets.append(len(ids))
    return np.array(ids, ID_TYPE), np.diff(offsets)

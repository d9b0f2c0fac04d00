"""Detect license notice phrases and SPDX identifier tags in a single Aho-Corasick pass.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased, so notices match across line breaks
and comment markers. The expression after a tag is parsed from the original text (see ``license_terms.py``).
Documents are scanned within their existing partitions, without a shuffle.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.batches import as_utf8, slice_text_batches
from tallyhouse.llm.documents import map_texts, select_texts
from tallyhouse.llm.license_terms import RESTRICTION_BY_LABEL, evaluate

SPDX_TAG = "spdx license identifier"

# Normalized notice phrases that identify each license family.
LICENSE_PHRASES = {
    "mit": (
        "mit license",
        "mit licence",
        "permission is hereby granted free of charge",
    ),
    "apache": ("apache license", "apache licence", "apache software license"),
    "gpl": (
        "general public license",
        "general public licence",
        "gnu gpl",
        "gplv2",
        "gplv3",
    ),
    "lgpl": (
        "lesser general public license",
        "library general public license",
        "gnu lgpl",
    ),
    "agpl": ("affero general public license", "gnu agpl"),
    "gfdl": ("gnu free documentation license",),
    "bsd": (
        "bsd license",
        "bsd 2 clause",
        "bsd 3 clause",
        "redistribution and use in source and binary forms",
    ),
    "isc": ("isc license",),
    "zlib": ("zlib license",),
    "boost": ("boost software license",),
    "mpl": ("mozilla public license",),
    "epl": ("eclipse public license",),
    "cc-by": ("cc by 2 0", "cc by 3 0", "cc by 4 0", "creative commons attribution"),
    "cc-by-sa": (
        "cc by sa",
        "creative commons attribution sharealike",
        "creative commons attribution share alike",
    ),
    "cc-by-nc": (
        "cc by nc",
        "creative commons attribution noncommercial",
        "creative commons attribution non commercial",
    ),
    "cc-by-nd": (
        "cc by nd",
        "creative commons attribution noderivatives",
        "creative commons attribution noderivs",
    ),
    "public-domain": (
        "cc0",
        "released into the public domain",
        "dedicated to the public domain",
    ),
    "reserved": ("all rights reserved",),
}

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_NOTICE_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "phrase": pa.string(),
        "labels": pa.list_(pa.string()),
        "restriction": pa.float64(),
    }
)
_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "notices": pa.list_(_NOTICE_TYPE),
        "score": pa.float64(),
    }
)


class Notice(NamedTuple):
    """A matched phrase or SPDX tag with its license terms. ``word`` is the zero-based index of its first word."""

    word: int
    phrase: str
    labels: list[str]
    restriction: float


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the license ``notices`` in text order and a ``score`` for each input row.

    The score is the highest restriction among the notices, from 0 (none) to 1 (no reuse). It ignores phrases
    contained in a longer match, and ignores "all rights reserved" when a license is also granted.

    Null and empty texts have no words or notices, and long texts are not truncated. Phrases with the same start are
    ordered longest first. Duplicate rows and null ids are scanned normally, and empty input produces empty output.
    """
    return map_texts(select_texts(docs), _scan_task, from_arrow_schema(_SCAN_SCHEMA))


def _scan_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = ahocorasick.Automaton()
    for label, phrases in {**LICENSE_PHRASES, None: (SPDX_TAG,)}.items():
        for phrase in phrases:
            automaton.add_word(f" {phrase} ", (phrase, label))
    automaton.make_automaton()

    for batch in slice_text_batches(batches):
        results = [_scan_text(automaton, text) for text in as_utf8(batch["text"])]
        n_words, notices = zip(*results)
        yield pa.record_batch(
            [batch["doc_id"], n_words, notices, list(map(_restriction_score, notices))],
            schema=_SCAN_SCHEMA,
        )


def _scan_text(
    automaton: ahocorasick.Automaton, text: bytes
) -> tuple[int, list[Notice]]:
    normalized = text.translate(_NORMALIZATION_TABLE)
    words = normalized.split()
    # Latin-1 maps every byte to one character, which is safe because the phrases are ASCII.
    search_text = f" {b' '.join(words).decode('latin-1')} "

    notices = []
    tag_indices = []
    position = 0
    words_seen = 0
    for end, (phrase, label) in automaton.iter(search_text):
        words_seen = words_seen + search_text.count(" ", position, end)
        position = end
        word_index = words_seen - _count_words(phrase)
        if label:
            notices.append(
                Notice(word_index, phrase, [label], RESTRICTION_BY_LABEL[label])
            )
        else:
            tag_indices.append(word_index)
    if tag_indices:
        notices.extend(_parse_spdx_tags(text, normalized, tag_indices))
    return len(words), sorted(
        notices, key=lambda notice: (notice.word, -len(notice.phrase))
    )


def _parse_spdx_tags(
    text: bytes, normalized: bytes, tag_indices: list[int]
) -> Iterator[Notice]:
    """Yield a notice for each SPDX tag followed by a colon, including the license expression in its phrase."""
    in_word = np.frombuffer(normalized + b" ", np.uint8) != _SPACE
    word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
    original = text.decode("latin-1")
    for word_index in tag_indices:
        tag_end = int(word_ends[word_index + _count_words(SPDX_TAG) - 1])
        if original.startswith(":", tag_end):
            terms, end = evaluate(original, tag_end + 1)
            phrase = " ".join(
                [SPDX_TAG, *normalized[tag_end:end].decode("latin-1").split()]
            )
            yield Notice(word_index, phrase, sorted(terms.labels), terms.restriction)


def _restriction_score(notices: list[Notice]) -> float:
    outermost, max_end = [], 0
    for notice in notices:
        if notice.word + _count_words(notice.phrase) > max_end:
            outermost.append(notice)
            max_end = notice.word + _count_words(notice.phrase)
    grants = [notice for notice in outermost if notice.labels != ["reserved"]]
    return max((notice.restriction for notice in grants or outermost), default=0.0)


def _count_words(phrase: str) -> int:
    return phrase.count(" ") + 1

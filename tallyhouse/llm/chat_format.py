"""Format conversations as training text and compute the spans used for loss masking.

A turn is formatted as ``[SYS]text[/SYS]`` (system), ``[INST]text[/INST]`` (user), ``[ANS]text</s>`` (assistant) or
``[ROLE]role[SAYS]text[/ROLE]`` (any other role). Control strings inside a text or role are escaped with a backslash
after their first character. Already escaped ones get an additional backslash, so escaping is always reversible.

Formatting avoids string concatenation. The segment lengths in a batch determine offsets into a single preallocated
Arrow buffer, and markers, roles and texts are scattered into it directly from their source buffers.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.batches import (
    group_offsets,
    lengths_to_offsets,
    spread,
    slice_text_batches,
    align_batches_to_groups,
)
from tallyhouse.llm.documents import broadcast_if_small, map_texts, sanitized_text
from tallyhouse.sources.scratch import materialize

_ROLES = ("system", "user", "assistant")
# Markers before the role, between role and text, and after the text. Indexed like _ROLES, with custom roles last.
_ROLE_START_TOKENS = ("[SYS]", "[INST]", "[ANS]", "[ROLE]")
_ROLE_SEPARATORS = ("", "", "", "[SAYS]")
_ROLE_END_TOKENS = ("[/SYS]", "[/INST]", "</s>", "[/ROLE]")

CONTROL_STRINGS = ("<s>", *_ROLE_START_TOKENS, _ROLE_SEPARATORS[-1], *_ROLE_END_TOKENS)

_CONTROL_SUFFIXES = "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS)
_ESCAPE_PATTERN = rf"([\[<])(\\*(?:{_CONTROL_SUFFIXES}))"
_UNESCAPE_PATTERN = re.compile(rf"([\[<])\\(\\*(?:{_CONTROL_SUFFIXES}))")
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")

_PART_KEY = ["conv_id", "section", "part"]
_PART_SCHEMA = "conv_id long, section long, part long, text string, loss_spans array<struct<start: long, end: long>>"
_LAST_SECTION = 2**63 - 1
_DIGESTS_PER_BATCH = 4096
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_conversations(turns: DataFrame, part_turns: int = 256) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text; other columns are ignored.

    Each output row holds the ``text`` of up to ``part_turns`` turns and the ``loss_spans`` of its assistant content,
    as zero-based, end-exclusive code point offsets. To rebuild a conversation, concatenate its rows in ``section``
    and ``part`` order. A conversation numbered from 0 to below ``part_turns`` fits in one row; longer ones are split
    across tasks.

    Null texts and roles are treated as empty, and long texts are not truncated. Turns are sorted by number (nulls
    last), then by role and text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation, and empty input produces empty output.
    """
    id_cols = (F.col(name).cast("long").alias(name) for name in ("conv_id", "turn"))
    text_cols = (sanitized_text(turns, name).alias(name) for name in ("role", "text"))
    sort_cols = (F.asc_nulls_last("turn"), "role", "text")
    row_index = (
        F.row_number().over(
            Window.partitionBy("conv_id", "section").orderBy(*sort_cols)
        )
        - 1
    )

    rows = turns.select(*id_cols, *text_cols).withColumn(
        "section", _section_index(part_turns)
    )
    parts = rows.withColumn("part", F.floor(row_index / part_turns))
    return map_texts(
        parts.sortWithinPartitions("conv_id", "section", *sort_cols),
        _format_task,
        _PART_SCHEMA,
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into an unescaped ``(role, text)`` pair for each turn."""
    segments = _CONTROL_PATTERN.split(formatted)
    turns, role = [], None
    for marker, content in zip(segments[1::2], map(unescape, segments[2::2])):
        if marker == _ROLE_START_TOKENS[-1]:
            role = content
        elif marker == _ROLE_SEPARATORS[-1]:
            turns.append((role, content))
        elif marker in _ROLE_START_TOKENS:
            turns.append((_ROLES[_ROLE_START_TOKENS.index(marker)], content))
    return turns


def unescape(text: str) -> str:
    """Restore the original text or role by unescaping its control strings."""
    return _UNESCAPE_PATTERN.sub(r"\1\2", text)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute digests for validating them against their source.

    Each row has ``conv_id``, ``n_turns``, ``turns_sha256`` (over each turn's role and text, both newline-terminated),
    ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss spans) and ``formatted_chars``. Partial
    SHA-256 hashes cannot be merged, so one task streams all parts of a conversation, holding only a few at a time.
    """
    return _digest_sorted_parts(
        formatted.repartition("conv_id").sortWithinPartitions(*_PART_KEY)
    )


def round_trip_digests(turns: DataFrame, part_turns: int = 256) -> DataFrame:
    """Compute :func:`conversation_digests` for the output of :func:`format_conversations`, including irregular rows.

    A conversation that fits in the first section is digested by the task that formats it, so its text is shuffled
    once. Only the remaining conversations, identified by their turn numbers, need a second shuffle to colocate parts.
    """
    overflow_ids = (
        turns.where(_section_index(part_turns) != 0)
        .select(F.col("conv_id").cast("long").alias("conv_id"))
        .distinct()
    )
    materialized_ids = materialize(overflow_ids)
    if materialized_ids.isEmpty():
        return _digest_sorted_parts(format_conversations(turns, part_turns))

    multi_task_ids = broadcast_if_small(materialized_ids)
    join_condition = turns["conv_id"].cast("long").eqNullSafe(multi_task_ids["conv_id"])
    single_task_parts = format_conversations(
        turns.join(multi_task_ids, join_condition, "left_anti"), part_turns
    )
    multi_task_parts = format_conversations(
        turns.join(multi_task_ids, join_condition, "left_semi"), part_turns
    )
    return _digest_sorted_parts(single_task_parts).union(
        conversation_digests(multi_task_parts)
    )


def _section_index(part_turns: int) -> Column:
    return F.coalesce(
        F.call_function("div", F.col("turn").cast("long"), F.lit(part_turns)),
        F.lit(_LAST_SECTION),
    )


def _digest_sorted_parts(sorted_parts: DataFrame) -> DataFrame:
    return map_texts(sorted_parts, _digest_task, from_arrow_schema(_DIGEST_SCHEMA))


def _format_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for turns in align_batches_to_groups(slice_text_batches(batches), _PART_KEY):
        role_indices = (
            pc.index_in(turns["role"], pa.array(_ROLES))
            .fill_null(len(_ROLES))
            .to_numpy()
        )
        start_tokens, separators, end_tokens = (
            pa.array(markers).take(role_indices)
            for markers in (_ROLE_START_TOKENS, _ROLE_SEPARATORS, _ROLE_END_TOKENS)
        )
        custom_roles = _escape_control_strings(
            pc.if_else(role_indices == len(_ROLES), turns["role"], "")
        )
        header = [start_tokens, custom_roles, separators]
        content = _escape_control_strings(turns["text"])

        part_offsets = group_offsets(turns, _PART_KEY)
        text = _concat_segments([*header, content, end_tokens], part_offsets)
        spans = _loss_spans(
            header,
            content,
            end_tokens,
            role_indices == _ROLES.index("assistant"),
            part_offsets,
        )
        yield turns.select(_PART_KEY).take(part_offsets[:-1]).append_column(
            "text", text
        ).append_column("loss_spans", spans)


def _escape_control_strings(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, _ESCAPE_PATTERN, r"\1\\\2")


def _concat_segments(segments: list[pa.Array], part_offsets: np.ndarray) -> pa.Array:
    """Concatenate string columns row by row, returning one string per row range in ``part_offsets``."""
    lengths = np.column_stack(
        [pc.binary_length(segment).to_numpy() for segment in segments]
    )
    offsets = lengths_to_offsets(lengths.ravel())
    buffer = pa.allocate_buffer(int(offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for column, segment in enumerate(segments):
        output[spread(offsets[column : -1 : len(segments)], lengths[:, column])] = (
            _get_string_bytes(segment)
        )
    buffers = [None, pa.py_buffer(offsets[part_offsets * len(segments)]), buffer]
    return pa.Array.from_buffers(
        pa.large_string(), len(part_offsets) - 1, buffers
    ).cast(pa.string())


def _get_string_bytes(strings: pa.Array) -> np.ndarray:
    large_strings = strings.cast(pa.large_string())
    _, offsets, data = large_strings.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [large_strings.offset, large_strings.offset + len(large_strings)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:stop]


def _loss_spans(
    header: list[pa.Array],
    content: pa.Array,
    end_tokens: pa.Array,
    is_assistant: np.ndarray,
    part_offsets: np.ndarray,
) -> pa.Array:
    *header_lengths, content_lengths, end_lengths = (
        pc.utf8_length(segment).to_numpy() for segment in (*header, content, end_tokens)
    )
    turn_starts = lengths_to_offsets(
        sum(header_lengths) + content_lengths + end_lengths
    )
    starts = (
        turn_starts[:-1]
        - np.repeat(turn_starts[part_offsets[:-1]], np.diff(part_offsets))
        + sum(header_lengths)
    )
    spans = pa.StructArray.from_arrays(
        [starts[is_assistant], (starts + content_lengths)[is_assistant]],
        ["start", "end"],
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_assistant)[part_offsets].astype(np.int32), spans
    )


def _digest_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        part for batch in slice_text_batches(batches) for part in batch.to_pylist()
    )
    digests = (
        _compute_digest(conv_id, conv_parts)
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=_DIGEST_SCHEMA)


def _compute_digest(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )

"""Helpers for processing a task's Arrow batches in slices of bounded size."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


class DictionaryEncodedWords(NamedTuple):
    """Flattened words stored as ``codes`` into the ``distinct`` dictionary, with the word count of each text."""

    codes: np.ndarray
    distinct: pa.Array
    counts: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert contiguous segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges ``[start, start + length)`` of all segments."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def as_list(strings: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def as_utf8(strings: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each string."""
    return as_list(strings.cast(pa.large_binary()))


def bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges with a total size of at most ``limit``. An oversized element gets its own range."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, stop
        start = stop


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text``. An oversized text gets its own slice."""
    for batch in batches:
        for start, stop in bounded_ranges(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, stop - start)


def release_memory() -> None:
    """Return freed memory to the OS. Arrow and NumPy use separate allocators, and both would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def releasing_memory(
    task: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run a task and then release unused memory, because Spark reuses the Python worker for other tasks."""
    yield from task(batches)
    release_memory()


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset. Nulls compare equal."""
    key_changed = np.zeros(len(batch) - 1, bool)
    for key in keys:
        key_changed |= (
            np.diff(
                batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            != 0
        )
    return np.concatenate(([0], np.flatnonzero(key_changed) + 1, [len(batch)]))


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no group spans batches. The caller must ensure that groups are small."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = int(group_offsets(combined, keys)[-2])
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words, so each distinct word is processed once."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty string.
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    offsets = word_lists.offsets.to_numpy()
    return DictionaryEncodedWords(
        np.delete(codes, empty_indices),
        encoded.dictionary,
        np.diff(offsets - np.searchsorted(empty_indices, offsets)),
    )

"""Simple-8b integer compression, which packs as many ids as possible into each 64-bit word.

Based on Anh and Moffat, "Index compression using 64-bit words" (2010). The top 4 bits of a word select how the other
60 are divided into slots, least significant slot first. Each slot stores id + 1. Zero is an escape code for large ids,
which are stored in a separate list so that they do not widen neighbouring slots.

Words never span blocks, so encoding is vectorized across blocks and each block can be decoded from its offsets.
"""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets

BLOCK_IDS = 1024

# Slot count and bits per slot, indexed by selector.
SLOTS_BY_SELECTOR = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS_BY_SELECTOR = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

# Ids at or above this value would need a slot wider than 15 bits.
MIN_ESCAPED_ID = (1 << 15) - 1

_PAYLOAD_BITS = np.uint64(60)
_UNPACKABLE_BIT_LENGTH = 255
_BIT_LENGTHS = np.frexp(np.arange(MIN_ESCAPED_ID + 1))[1].astype(np.uint8)


class EncodedBlocks(NamedTuple):
    """Packed ``words`` and ``escaped`` ids, each with per-block start offsets and a final end offset."""

    words: np.ndarray
    escaped: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray) -> EncodedBlocks:
    """Encode unsigned 32-bit ids in blocks of ``BLOCK_IDS``; the last block may be shorter."""
    n_blocks = -(-len(ids) // BLOCK_IDS)
    escape_indices = np.flatnonzero(ids >= MIN_ESCAPED_ID)
    values = (ids + 1).astype(np.uint16)
    values[escape_indices] = 0

    best_selectors = _densest_selectors(values, n_blocks)
    starts = _word_starts(best_selectors, len(ids))
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_starts = starts[word_indices]
        payloads = np.zeros(len(word_indices), np.uint64)
        for slot in range(SLOTS_BY_SELECTOR[selector]):
            payloads |= values[value_starts + slot].astype(np.uint64) << np.uint64(
                slot * BITS_BY_SELECTOR[selector]
            )
        words[word_indices] |= payloads

    block_offsets = np.arange(n_blocks + 1) * BLOCK_IDS
    return EncodedBlocks(
        words,
        ids[escape_indices],
        np.searchsorted(starts, block_offsets),
        np.searchsorted(escape_indices, block_offsets),
    )


def decode(
    encoded: EncodedBlocks, first_block: int = 0, end_block: int = -1
) -> np.ndarray:
    """Decode the ids from ``first_block`` (inclusive) to ``end_block`` (exclusive). Defaults to all blocks."""
    words = encoded.words[
        encoded.word_offsets[first_block] : encoded.word_offsets[end_block]
    ]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(SLOTS_BY_SELECTOR[selectors])
    values = np.empty(starts[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_starts = starts[word_indices]
        payloads = words[word_indices]
        mask = np.uint64((1 << int(BITS_BY_SELECTOR[selector])) - 1)
        for slot in range(SLOTS_BY_SELECTOR[selector]):
            values[value_starts + slot] = (
                payloads >> np.uint64(slot * BITS_BY_SELECTOR[selector])
            ) & mask

    ids = values - np.uint32(1)
    ids[values == 0] = encoded.escaped[
        encoded.escape_offsets[first_block] : encoded.escape_offsets[end_block]
    ]
    return ids


def _densest_selectors(values: np.ndarray, n_blocks: int) -> np.ndarray:
    """Return, for each start position, the selector with the most slots that the following values can fill."""
    widths = np.full(n_blocks * BLOCK_IDS, _UNPACKABLE_BIT_LENGTH, np.uint8)
    widths[: len(values)] = _BIT_LENGTHS[values]
    widths = np.pad(
        widths.reshape(n_blocks, BLOCK_IDS),
        ((0, 0), (0, SLOTS_BY_SELECTOR[0])),
        constant_values=_UNPACKABLE_BIT_LENGTH,
    )

    # Values that fit a selector also fit those with fewer slots, so counting the selectors that fit gives the densest.
    selectors = np.full((n_blocks, BLOCK_IDS), len(SLOTS_BY_SELECTOR), np.uint8)
    max_widths = np.zeros_like(selectors)
    checked_slots = 0
    for slots, bits in zip(
        SLOTS_BY_SELECTOR[::-1].tolist(), BITS_BY_SELECTOR[::-1].tolist()
    ):
        for offset in range(checked_slots, slots):
            np.maximum(
                max_widths, widths[:, offset : offset + BLOCK_IDS], out=max_widths
            )
        fits, checked_slots = max_widths <= bits, slots
        if not fits.any():
            break
        selectors -= fits
    return selectors.ravel()


def _word_starts(selectors: np.ndarray, n_ids: int) -> np.ndarray:
    """Return the index of each word's first id, advancing all blocks by one word per iteration."""
    is_start = np.zeros(n_ids, bool)
    positions = np.arange(0, n_ids, BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + SLOTS_BY_SELECTOR[selectors[positions]]
        positions = positions[(positions % BLOCK_IDS != 0) & (positions < n_ids)]
    return np.flatnonzero(is_start)

"""Segmentation lattice representing all ways to split words into pieces from a subword vocabulary.

Under a unigram model, a segmentation's probability is the product of its piece probabilities, and a word's is the sum
over its segmentations (Kudo, "Subword Regularization", 2018). The forward algorithm computes that sum in log space,
one byte position at a time, vectorized over all words in a batch.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece

from tallyhouse.llm.batches import as_utf8, lengths_to_offsets

# Id of the end-of-document piece, whose byte string is empty.
END_PIECE_ID = 0

_WORD_BOUNDARY_MARKER = "▁"
_NO_PIECE = -1


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces as UTF-8 bytes (``spellings``) with natural-log probabilities. A space marks a word's start."""

    spellings: list[bytes]
    log_probs: np.ndarray

    @classmethod
    def from_weights(cls, weights: dict[bytes, float]) -> "Vocabulary":
        """Normalize weights. The end piece and missing bytes default to the minimum, so any text can be segmented."""
        fallback_weights = dict.fromkeys(
            [b"", *(bytes([byte]) for byte in range(256))], min(weights.values())
        )
        all_weights = fallback_weights | weights
        values = np.array(list(all_weights.values()))
        return cls(list(all_weights), np.log(values / values.sum()))

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load pieces and scores from a SentencePiece model.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces, so they are converted
        to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(model.get_score(piece_ids))
        if np.array_equal(scores, np.rint(scores)):
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        else:
            weights = np.exp(scores)
        pieces = (
            piece.replace(_WORD_BOUNDARY_MARKER, " ").encode()
            for piece in model.id_to_piece(piece_ids)
        )
        return cls.from_weights(dict(zip(pieces, weights)))


class PieceTrie:
    """Array-backed trie of vocabulary pieces, for vectorized matching from many text positions at once."""

    def __init__(self, pieces: list[bytes]):
        transitions, terminal_states = {}, []
        for piece in pieces:
            state = 0
            for byte in piece:
                state = transitions.setdefault(state * 256 + byte, len(transitions) + 1)
            terminal_states.append(state)
        self._steps, self._targets = np.array(sorted(transitions.items())).T.copy()
        self._pieces = np.full(len(transitions) + 1, _NO_PIECE, np.int32)
        self._pieces[terminal_states] = np.arange(len(pieces))

    def matches(self, text: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and piece id of every match that ends at or before ``limits[start]``."""
        starts = np.arange(len(text))
        states = np.zeros(len(text), np.int64)
        length = 0
        results = []
        while len(starts):
            transition_keys = states * 256 + text[starts + length]
            indices = np.minimum(
                np.searchsorted(self._steps, transition_keys), len(self._steps) - 1
            )
            has_transition = self._steps[indices] == transition_keys
            starts = starts[has_transition]
            states = self._targets[indices[has_transition]]
            length = length + 1
            is_terminal = self._pieces[states] != _NO_PIECE
            results.append(
                (
                    starts[is_terminal],
                    starts[is_terminal] + length,
                    self._pieces[states[is_terminal]],
                )
            )
            in_bounds = starts + length < limits[starts]
            starts = starts[in_bounds]
            states = states[in_bounds]
        return tuple(map(np.concatenate, zip(*results)))


class Lattice:
    """Segmentation lattice for a batch of words, with a node per byte boundary and an edge per matching piece."""

    def __init__(self, words: pa.Array, trie: PieceTrie):
        prefixed_words = [b" " + word for word in as_utf8(words)]
        lengths = np.fromiter(map(len, prefixed_words), np.int64, len(prefixed_words))
        offsets = lengths_to_offsets(lengths)
        word_indices = np.repeat(np.arange(len(prefixed_words)), lengths)
        starts, ends, self._pieces = trie.matches(
            np.frombuffer(b"".join(prefixed_words), np.uint8), offsets[word_indices + 1]
        )

        # A word of n bytes has n + 1 nodes.
        self._words = word_indices[starts]
        self._sources, self._targets = starts + self._words, ends + self._words
        self._firsts = offsets[:-1] + np.arange(len(prefixed_words))
        self._lasts = self._firsts + lengths

    def log_marginals(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over all segmentations."""
        return self._sweep(log_probs, self._firsts, self._sources, self._targets)[
            self._lasts
        ]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighted by ``word_counts``."""
        forward = self._sweep(log_probs, self._firsts, self._sources, self._targets)
        backward = self._sweep(log_probs, self._lasts, self._targets, self._sources)
        edge_log_marginals = (
            forward[self._sources] + log_probs[self._pieces] + backward[self._targets]
        )
        posteriors = np.exp(edge_log_marginals - forward[self._lasts][self._words])
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words], len(log_probs)
        )

    def _sweep(
        self,
        log_probs: np.ndarray,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Compute the log total weight of all paths from a word's origin to each node, visiting nearest nodes first."""
        distances = np.abs(targets - origins[self._words])
        order = np.argsort(
            distances.astype(np.min_scalar_type(distances.max())), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        weights = log_probs[self._pieces[order]]
        node_log_probs = np.full(self._lasts[-1] + 1, -np.inf)
        node_log_probs[origins] = 0.0
        level_offsets = lengths_to_offsets(np.bincount(distances)).tolist()
        for start, stop in zip(level_offsets, level_offsets[1:]):
            np.logaddexp.at(
                node_log_probs,
                targets[start:stop],
                node_log_probs[sources[start:stop]] + weights[start:stop],
            )
        return node_log_probs

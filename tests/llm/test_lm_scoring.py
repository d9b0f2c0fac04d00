import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.lattice import END_PIECE_ID, Lattice, PieceTrie, Vocabulary
from tallyhouse.llm.lm_scoring import score_documents
from tallyhouse.llm.queries import language_model_scores, read_corpus_table
from tallyhouse.llm.tokenizing import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    ascii_words,
    documents,
    with_ids,
)

WEIGHTS = {
    b" ": 9,
    b"a": 8,
    b"b": 5,
    b" a": 7,
    b"ab": 6,
    b"bab": 3,
    "é".encode(): 2,
    b"c": 1,
}
VOCABULARY = Vocabulary.from_weights(WEIGHTS)
WORDS = ["a", "abab", "bébé", "babab", "😀"]


def enumerate_segmentations(word_bytes):
    if not word_bytes:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.spellings):
        if piece and word_bytes.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word_bytes[len(piece) :])
            )


def weighted_paths(word):
    return [
        (path, math.exp(VOCABULARY.log_probs[path].sum()))
        for path in enumerate_segmentations(f" {word}".encode())
    ]


def make_lattice(words):
    return Lattice(pa.array(words), PieceTrie(VOCABULARY.spellings))


def test_forward_algorithm_sums_over_all_segmentations():
    expected = [
        math.log(sum(weight for _, weight in weighted_paths(word))) for word in WORDS
    ]
    np.testing.assert_allclose(
        make_lattice(WORDS).log_marginals(VOCABULARY.log_probs), expected
    )


def test_expected_counts_weight_segmentations_by_posterior():
    counts = np.array([3, 1, 2, 5, 1])
    expected = np.zeros(len(VOCABULARY.spellings))
    for paths, count in zip(map(weighted_paths, WORDS), counts):
        for path, weight in paths:
            np.add.at(
                expected, path, count * weight / sum(weight for _, weight in paths)
            )
    np.testing.assert_allclose(
        make_lattice(WORDS).expected_counts(VOCABULARY.log_probs, counts), expected
    )


@pytest.mark.parametrize("frequent_words", [3, 100_000])
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, without_broadcasts, frequent_words
):
    rows = (
        with_ids(EDGE_CASE_TEXTS)
        + [(20, "AB ab")] * 3
        + [(20, "other text"), (None, "a"), (21, "ab unseen")]
    )
    scored_df = score_documents(
        documents(spark, rows), VOCABULARY, F.col("doc_id") % 2 == 1, 0, frequent_words
    )

    tokens_by_doc = {row: [*ascii_words(ascii_lower(row[1])), None] for row in rows}
    train_counts = Counter(
        token for row in rows if not (row[0] or 0) % 2 for token in tokens_by_doc[row]
    )
    words = list({token for tokens in tokens_by_doc.values() for token in tokens[:-1]})
    log_marginals = dict(
        zip(words, make_lattice(words).log_marginals(VOCABULARY.log_probs))
    )
    log_marginals[None] = VOCABULARY.log_probs[END_PIECE_ID]

    results = scored_df.collect()
    assert len(results) == len(tokens_by_doc)
    results_by_key = {
        (row.doc_id, row.n_tokens, round(row.score, 3)): row for row in results
    }
    for (doc_id, _), tokens in tokens_by_doc.items():
        row = results_by_key[
            doc_id,
            len(tokens),
            round(sum(map(log_marginals.get, tokens)) / math.log(10), 3),
        ]
        expected_base_score = sum(
            math.log10(
                (train_counts[token] + 1)
                / (train_counts.total() + len(train_counts) + 1)
            )
            for token in tokens
        )
        assert row.base_score == pytest.approx(expected_base_score)
        assert (row.held_out, row.train_tokens) == (
            bool((doc_id or 0) % 2),
            train_counts.total(),
        )
        assert row.n_known == sum(token in train_counts for token in tokens)


def test_training_improves_held_out_likelihood(spark, small_dir):
    fitted_rows = language_model_scores(spark, small_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        for row in fitted_rows
    )

    vocabulary = Vocabulary.from_file(vocabulary_path("piece_bpe_32k.model"))
    docs = read_corpus_table(spark, small_dir, "documents")
    unfitted_scores = dict(
        score_documents(docs, vocabulary, F.lit(True))
        .select("doc_id", "score")
        .collect()
    )
    held_out_rows = [row for row in fitted_rows if row.held_out]
    assert sum(row.score for row in held_out_rows) > 0.8 * sum(
        unfitted_scores[row.doc_id] for row in held_out_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, []), VOCABULARY, F.lit(False)).isEmpty()

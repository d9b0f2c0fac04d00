from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.catalog import load_expected_sql
from tallyhouse.llm.crowds import prune_hot_buckets, compute_prefix_features
from tallyhouse.llm.minhash import SimilarityConfig, sketch_task, prune_candidate_pairs
from tallyhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tallyhouse.llm.queries import near_duplicate_groups
from tallyhouse.sources.scratch import scratch_folder
from tests.comparison import assert_matches_sql, collect_rows
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    ascii_lower,
    ascii_words,
    documents,
    replace_random_words,
    with_ids,
    generate_text,
)


def shingles(text):
    words = ascii_words(ascii_lower(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_near_duplicates_brute_force(rows):
    shingles_by_doc = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles_by_doc}
    for (left_id, left), (right_id, right) in combinations(shingles_by_doc.items(), 2):
        shared = len(left & right)
        if shared and 100 * shared >= 85 * (len(left) + len(right) - shared):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return Counter(
        (doc_id, len(shingles_by_doc[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def make_text_with_shingles(prefix, n_shingles):
    return " ".join(f"{prefix}-{i}" for i in range(n_shingles + 4))


def compute_pair_signatures(shared, n_pairs=500):
    texts = [
        make_text_with_shingles(pair_id, n_shingles)
        for pair_id in range(n_pairs)
        for n_shingles in (100, shared)
    ]
    batch = pa.record_batch(
        {"doc_id": [0] * len(texts), "text_hash": [0] * len(texts), "text": texts}
    )
    signatures = pa.Table.from_batches(sketch_task(SimilarityConfig(), [batch]))[
        "signature"
    ].to_pylist()
    return np.frombuffer(b"".join(signatures), np.uint8).reshape(len(texts), -1)


def test_signature_matches_have_binomial_mean_and_variance():
    signatures = compute_pair_signatures(shared=85)
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.85, abs=0.005)
    assert match_rates.std() == pytest.approx((0.85 * 0.15 / 320) ** 0.5, rel=0.15)


@pytest.mark.parametrize(
    ("shared", "looks", "survivors"), [(85, 10, 500), (60, 10, 0), (10, 1, 0)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs_early(
    shared, looks, survivors
):
    left_indices = np.arange(0, 1000, 2)
    remaining_pairs, _ = prune_candidate_pairs(
        compute_pair_signatures(shared),
        left_indices,
        left_indices + 1,
        SimilarityConfig().looks()[:looks],
    )
    assert len(remaining_pairs) == survivors


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=3, max_size=3))
def test_similar_sets_share_prefix_feature_within_size_bounds_for_any_centre(sets):
    left, right, centre = (
        {bytes([value]) for value in {*values, 13}} for values in sets
    )
    jaccard_percent = 100 * len(left & right) // len(left | right)
    right_max_sizes = dict(compute_prefix_features(right, centre, jaccard_percent))
    left_features = compute_prefix_features(left, centre, jaccard_percent)
    assert any(
        max_size >= len(right) and right_max_sizes.get(feature, 0) >= len(left)
        for feature, max_size in left_features
    )


def test_hot_bucket_of_near_duplicates_only_needs_comparisons_with_centre(spark):
    rows = with_ids(
        [
            replace_random_words(generate_text(3, 150), seed, seed % 9)
            for seed in range(1800)
        ][::-1]
    )
    texts_df = documents(spark, rows).select("doc_id", "text")
    hot_bucket_df = texts_df.selectExpr(
        "0L AS bucket", "doc_id", "1L AS weight", "1800L AS load"
    )
    with scratch_folder(spark) as scratch_dir:
        ((edges, tiles),) = prune_hot_buckets(
            hot_bucket_df, texts_df, SimilarityConfig(), 400, scratch_dir
        )
        assert edges.count() >= 599 and tiles.count() == 0


@pytest.fixture(scope="module")
def families():
    texts = [
        replace_random_words(generate_text(seed % 2, 150), seed, seed // 2 % 6)
        for seed in range(90)
    ]
    texts += [text.rsplit(" ", i % 25)[0] for i, text in enumerate(texts[:40])]
    texts += [f"{text} {generate_text(9, i)}" for i, text in enumerate(texts[:40])]
    edit_chain = [generate_text(5, 100)]
    for seed in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 1))
    borderline_texts = [
        make_text_with_shingles("at", 100),
        make_text_with_shingles("at", 85),
        make_text_with_shingles("below", 100),
        make_text_with_shingles("below", 84),
    ]
    short_texts = ["One", "one\n", "two words", "é", "É"]
    return with_ids(
        texts[::-1]
        + edit_chain
        + borderline_texts
        + short_texts
        + EDGE_CASE_TEXTS * 2
        + [replace_random_words(EDGE_CASE_TEXTS[-1], 1, 50)],
        -5,
    )


def test_groups_match_brute_force(spark, families):
    assert collect_rows(
        find_near_duplicates(documents(spark, families)).drop("text_hash", "n_rows")
    ) == find_near_duplicates_brute_force(families)


@pytest.mark.parametrize(
    ("block_size", "setting"), [(4, "without_broadcasts"), (24, "tiny_batches")]
)
def test_groups_match_brute_force_with_hot_buckets(
    spark, families, request, block_size, setting
):
    request.getfixturevalue(setting)
    groups_df = find_near_duplicates(documents(spark, families), block_size=block_size)
    assert collect_rows(
        groups_df.drop("text_hash", "n_rows")
    ) == find_near_duplicates_brute_force(families)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    expected_rows = [
        (1, text),
        (4, generate_text(2, 50)),
        (5, None),
        (6, None),
        (7, ""),
        (None, text),
        (None, text),
    ]
    rows = expected_rows + [
        (1, text),
        (2, text),
        (2, text),
        (3, replace_random_words(text, 1, 1)),
        (5, None),
        (8, "this"),
        (8, "that"),
    ]
    actual = collect_rows(drop_near_duplicates(documents(spark, rows)))
    assert actual in [
        Counter((*row, *COLLIDING_COLUMNS) for row in [*expected_rows, (8, tied_text)])
        for tied_text in ("this", "that")
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_groups_match_reference_sql_after_executor_loss(
    spark, medium_dir, lose_executors
):
    assert_matches_sql(
        near_duplicate_groups(spark, medium_dir),
        load_expected_sql(near_duplicate_groups),
        medium_dir,
    )

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.quality_rules import (
    QualityRules,
    drop_low_quality,
    evaluate_quality,
)
from tallyhouse.llm.queries import quality_rule_verdicts, read_corpus_table
from tests.comparison import collect_rows
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    ascii_words,
    documents,
    with_ids,
    generate_text,
)

CLEAN_DOCS = with_ids([generate_text(seed, 300) for seed in range(40)])
# Deliberately corrupted for the test.
LOW_QUALITY_DOCS = with_ids(
    [generate_text(seed, 300).replace(" ", "&&& ") for seed in range(100, 110)], 100
)


def ids(spark, *doc_ids):
    return documents(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")


def compute_expected_metrics(text):
    words = ascii_words(text)
    lines = [line for line in (text or "").split("\n") if ascii_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_reference_and_determine_verdict_without_trusted_documents(spark):
    unique_words = [f"w{i}" for i in range(75)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words + unique_words[:25],
        unique_words + unique_words[:26],
        ["a"] * 4,
    ]
    rows = with_ids(EDGE_CASE_TEXTS + [" ".join(words) for words in boundary_cases])
    rows += LOW_QUALITY_DOCS + LOW_QUALITY_DOCS[:1] + [(None, "no id"), (3, "b")]
    quality_df = evaluate_quality(documents(spark, rows), ids(spark)).drop("text_hash")
    expected_metrics = (
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in set(rows)
    )
    assert collect_rows(quality_df) == Counter(
        (*row, not row[-1], 0.0) for row in expected_metrics
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    rows = with_ids(["a b a", "b c", "c c c d"])
    ngrams_by_doc = {
        doc_id: [*text.split(), *zip(text.split(), text.split()[1:])]
        for doc_id, text in rows
    }
    raw_counts = Counter(sum(ngrams_by_doc.values(), []))
    target_counts = Counter(ngrams_by_doc[0] + ngrams_by_doc[1])
    prior = QualityRules().prior_count
    target_fraction = target_counts.total() / raw_counts.total()
    weights = {
        ngram: math.log(
            (target_counts[ngram] + prior)
            / (raw_counts[ngram] * target_fraction + prior)
        )
        for ngram in raw_counts
    }

    quality_df = evaluate_quality(documents(spark, rows), ids(spark, 0, 1, 1, None, 99))
    expected = {
        doc_id: sum(map(weights.get, ngrams)) / len(ngrams)
        for doc_id, ngrams in ngrams_by_doc.items()
    }
    assert {row.doc_id: row.log_ratio for row in quality_df.collect()} == pytest.approx(
        expected, abs=1e-6
    )


def test_drops_low_quality_rows_and_leaves_others_unchanged(spark, without_broadcasts):
    clean_rows = (
        CLEAN_DOCS
        + CLEAN_DOCS[:1]
        + [(None, CLEAN_DOCS[1][1]), (100, CLEAN_DOCS[2][1])]
    )
    docs_df = documents(
        spark,
        clean_rows
        + LOW_QUALITY_DOCS
        + [(None, LOW_QUALITY_DOCS[0][1]), (200, None), (201, "")],
    )
    assert collect_rows(drop_low_quality(docs_df, ids(spark, *range(20)))) == Counter(
        (*row, *COLLIDING_COLUMNS) for row in clean_rows
    )


def test_score_threshold_is_inclusive(spark):
    assert (
        evaluate_quality(
            documents(spark, CLEAN_DOCS[:1]),
            ids(spark, 0),
            QualityRules(min_log_ratio=0.0),
        )
        .first()
        .kept
    )


def test_verdict_filter_is_not_pushed_down_to_scan(spark, capsys):
    evaluate_quality(documents(spark, CLEAN_DOCS[:1]), ids(spark)).filter(
        "kept AND n_repeat_words < 9"
    ).explain()
    assert not re.search("Filter .*regexp_extract_all", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, []), ids(spark, 1)).isEmpty()


def test_verdicts_agree_with_labels(spark, medium_dir):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    quality_df = quality_rule_verdicts(spark, medium_dir).join(
        labels_df, "doc_id", "left"
    )
    pass_rates = dict(
        quality_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[None] > 0.88 and pass_rates[0] < 0.25

"""Quality filtering with two heuristics and a likelihood ratio between trusted documents and the full corpus.

Word unigrams and bigrams are hashed into buckets to estimate one multinomial for the trusted documents and one for
the corpus. A document's score is the mean of ``log(p_trusted / p_corpus)`` over its n-grams. Based on Xie et al.,
"Data Selection for Language Models via Importance Resampling" (2023), with a fixed threshold instead of sampling.

Uses only built-in Spark functions. The texts are scanned twice, and one row per bucket or document is shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    broadcast_if_small,
    select_keyed_texts,
    select_texts,
    build_ngrams,
    anti_join_keys,
    extract_words,
)
from tallyhouse.sources.scratch import materialize

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_NGRAM_SIZE = 3
_POSITION_BITS = 31
# Weights are fixed-point integers (millionths), so scores and filter decisions do not depend on summation order.
_WEIGHT_SCALE = 1_000_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and model settings for quality filtering.

    :param min_words: minimum number of words a document needs to pass
    :param max_repeat_percent: maximum percentage of a document's words that may be covered by repeated trigrams
    :param min_log_ratio: minimum passing score, in nats per n-gram. The default is slightly below 0 because
        scores are spread around 0 when the corpus is of the same quality as its trusted subset.
    :param buckets: number of hash buckets in each multinomial, which also bounds the size of the broadcast table
    :param prior_count: pseudo-count added to each bucket's trusted and expected counts to reduce the influence of
        rare n-grams. Heavily duplicated text that is never trusted, such as boilerplate, still scores low.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.1
    buckets: int = 1 << 16
    prior_count: float = 16.0


def evaluate_quality(
    docs: DataFrame, trusted_ids: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and apply the rules, using documents whose ``doc_id`` is in ``trusted_ids`` as reference.

    Returns the document key, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (too short or too repetitive), ``kept`` and the score ``log_ratio``.

    Null or empty text has no words, scores 0 and fails. Long texts are not truncated, and the score threshold is
    inclusive. Rows with the same id and text all count towards the corpus statistics but produce one output row.
    Null ids are never trusted. With no trusted documents every score is 0. Empty input returns an empty result.
    """
    weights = materialize(compute_bucket_weights(docs, trusted_ids, rules))
    ngrams = _with_buckets(
        _compute_metrics(select_keyed_texts(docs)),
        [*DOCUMENT_KEY, *_COUNT_COLUMNS],
        rules.buckets,
    )
    for bucket_col in ("single", "pair"):
        ngrams = ngrams.join(
            F.broadcast(weights.toDF(bucket_col, f"{bucket_col}_weight")),
            bucket_col,
            "left",
        )

    total_weight = F.sum(
        F.coalesce("single_weight", F.lit(0)) + F.coalesce("pair_weight", F.lit(0))
    )
    mean_log_ratio = (
        total_weight
        / F.greatest(F.count("single") + F.count("pair"), F.lit(1))
        / _WEIGHT_SCALE
    )
    # Aggregate the counts instead of grouping by them. Otherwise a caller's filter could be pushed down into the
    # per-word loops above, which would re-split the text for every word.
    scored = ngrams.groupBy(*DOCUMENT_KEY).agg(
        *(F.max(name).alias(name) for name in _COUNT_COLUMNS),
        mean_log_ratio.alias("log_ratio"),
    )

    n_words = F.col("n_words")
    fails_heuristics = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    passes_filters = ~fails_heuristics & (F.col("log_ratio") >= rules.min_log_ratio)
    return scored.select(
        *DOCUMENT_KEY,
        *_COUNT_COLUMNS,
        fails_heuristics.alias("base_failed"),
        passes_filters.alias("kept"),
        "log_ratio",
    )


def drop_low_quality(
    docs: DataFrame, trusted_ids: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Keep rows that pass :func:`evaluate_quality`, with all columns. Duplicate rows are all kept or all dropped."""
    return anti_join_keys(
        docs,
        materialize(evaluate_quality(docs, trusted_ids, rules)).filter(~F.col("kept")),
    )


def compute_bucket_weights(
    docs: DataFrame, trusted_ids: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute the trusted-to-corpus log ratio for each observed ``bucket``, as a ``weight`` in millionths of a nat."""
    trusted_flags = (
        trusted_ids.select(F.col("doc_id").cast("long"))
        .distinct()
        .withColumn("trusted", F.lit(True))
    )
    flagged_docs = select_texts(docs).join(
        broadcast_if_small(trusted_flags), "doc_id", "left"
    )
    ngrams = _with_buckets(
        flagged_docs.withColumn("words", extract_words("text")),
        ["trusted"],
        rules.buckets,
    )
    buckets = ngrams.select(
        "trusted", F.explode(F.array("single", "pair")).alias("bucket")
    ).dropna(subset="bucket")
    counts = materialize(
        buckets.groupBy("bucket").agg(
            F.count("trusted").alias("target"), F.count("*").alias("raw")
        )
    )

    expected_count = F.col("raw") * counts.agg(F.sum("target") / F.sum("raw")).scalar()
    log_ratio = F.log(
        (F.col("target") + rules.prior_count) / (expected_count + rules.prior_count)
    )
    return counts.select(
        "bucket", F.round(log_ratio * _WEIGHT_SCALE).cast("long").alias("weight")
    )


def _with_buckets(
    df: DataFrame, passthrough_cols: list[str], n_buckets: int
) -> DataFrame:
    """Explode words into unigram (``single``) and bigram (``pair``) hash buckets; both are null for blank text."""
    next_words = F.slice("words", 2, F.size("words")).alias("following")
    bigrams = df.select(
        *passthrough_cols,
        F.inline_outer(F.arrays_zip(F.col("words").alias("word"), next_words)),
    )

    def hash_to_bucket(*word_cols: str) -> Column:
        return F.when(
            F.col(word_cols[-1]).isNotNull(),
            F.pmod(F.xxhash64(*word_cols), F.lit(n_buckets)),
        )

    return bigrams.select(
        *passthrough_cols,
        hash_to_bucket("word").alias("single"),
        hash_to_bucket("word", "following").alias("pair"),
    )


def _compute_metrics(df: DataFrame) -> DataFrame:
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    df = _with_repeated_ngrams(
        df.withColumns({"words": extract_words("text"), "lines": lines})
    )
    repeated_positions = F.flatten(
        F.transform(
            "repeated", lambda ngram: F.sequence(ngram.at, ngram.at + _NGRAM_SIZE - 1)
        )
    )
    counts = (
        F.size("words"),
        F.length(F.concat_ws("", "words")),
        F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        F.size("lines") - F.size(F.array_distinct("lines")),
        F.size(F.array_distinct(repeated_positions)),
    )
    return df.select(
        *DOCUMENT_KEY,
        "words",
        *(
            count.cast("long").alias(name)
            for name, count in zip(_COUNT_COLUMNS, counts)
        ),
    )


def _with_repeated_ngrams(df: DataFrame) -> DataFrame:
    """Add a ``repeated`` column of the word trigrams that occur more than once, each with its position (``at``).

    Sorting makes equal trigrams adjacent. A fast first pass sorts integers that pack a hash and a position. The few
    candidates that share a hash are then sorted by text to rule out collisions.
    """

    def pack_hash_and_position(ngram: Column, position: Column) -> Column:
        return F.shiftleft(F.xxhash64(ngram), _POSITION_BITS).bitwiseOR(position)

    def resolve_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        words = (F.get("words", position + offset) for offset in range(_NGRAM_SIZE))
        return F.struct(F.concat_ws(" ", *words).alias("words"), position.alias("at"))

    candidates = _filter_adjacent_duplicates(
        "hashed", lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    return (
        df.withColumn(
            "hashed",
            F.sort_array(
                F.transform(build_ngrams("words", _NGRAM_SIZE), pack_hash_and_position)
            ),
        )
        .withColumn("suspects", F.sort_array(F.transform(candidates, resolve_ngram)))
        .withColumn(
            "repeated",
            _filter_adjacent_duplicates("suspects", lambda candidate: candidate.words),
        )
    )


def _filter_adjacent_duplicates(
    array_col: str, key: Callable[[Column], Column]
) -> Column:
    def has_adjacent_duplicate(element: Column, index: Column) -> Column:
        return (key(element) == key(F.get(array_col, index - 1))) | (
            key(element) == key(F.get(array_col, index + 1))
        )

    return F.filter(array_col, has_adjacent_duplicate)

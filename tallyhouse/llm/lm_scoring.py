"""Score documents by their marginal probability under a unigram subword language model.

Subword pieces never cross word boundaries, so a document's lattice is the concatenation of its word lattices, and its
probability is the product of the word probabilities and the end-token probability. Each distinct word in the corpus
is therefore scored only once (``lattice.py``). Pieces come from an existing vocabulary. Their probabilities are
initialised from its scores and fitted to the training word counts with expectation-maximisation (EM).

The word table grows with the corpus, so it stays distributed. The most frequent words are broadcast, which removes
the hot keys and most of the rows from the shuffle join that handles the remaining words.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.lines import fold_case
from tallyhouse.llm.batches import slice_text_batches
from tallyhouse.llm.documents import DOCUMENT_KEY, select_keyed_texts, extract_words
from tallyhouse.llm.lattice import END_PIECE_ID, Lattice, PieceTrie, Vocabulary
from tallyhouse.sources.scratch import materialize, scratch_folder

# Words are never empty and contain no spaces, so these are safe as the end token and the prefix of dummy join keys.
_END_TOKEN, _NO_TOKEN = "", " "
_MAX_BROADCAST_BYTES = 64
# Total pseudo-count of the prior taken from the vocabulary's scores. It keeps every piece's probability above zero.
_PRIOR_PIECES = 1000.0
_LATTICE_BYTES = 128 << 10
_SCORED_SCHEMA = "text string, trained long, seen long, score double"


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    em_iterations: int = 2,
    max_broadcast_words: int = 100_000,
) -> DataFrame:
    """Fit the model on rows where ``held_out`` is not true, then score every document.

    Each text is tokenized into ASCII-lowercased words plus an end token. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under a
    word-level baseline with add-one smoothing) and ``score`` (log10 marginal probability over the lattice).

    Null or empty text yields only the end token. Long texts and words are not truncated. Rows with the same id and
    text all count in training but produce one output row, and null ids are treated like any other id. With no
    training rows the vocabulary's scores are used. Empty input returns an empty result.

    :param em_iterations: number of EM iterations; 0 uses the vocabulary's scores unchanged
    :param max_broadcast_words: maximum number of words (up to 64 bytes each) to broadcast; does not affect the result
    """
    words = extract_words(fold_case(F.col("text")))
    keyed_docs = select_keyed_texts(
        docs, F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    tokens = keyed_docs.select(
        *DOCUMENT_KEY,
        "held_out",
        F.explode(F.concat(words, F.array(F.lit(_END_TOKEN)))).alias("text"),
    )

    with scratch_folder(docs.sparkSession) as scratch_dir:
        train_count = F.count_if(~F.col("held_out")).alias("trained")
        token_counts = materialize(
            tokens.groupBy("text").agg(train_count, F.count("*").alias("seen")),
            scratch_dir,
        )
        train_stats = token_counts.agg(
            F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0)
        )
        train_tokens, train_vocab_size = train_stats.first()

        trie = PieceTrie(vocabulary.spellings)
        log_probs = fit_piece_log_probs(
            token_counts.filter("trained > 0").drop("seen"),
            vocabulary,
            trie,
            em_iterations,
        )
        scored_tokens = token_counts.mapInArrow(
            partial(_score_task, trie, log_probs), _SCORED_SCHEMA
        )
        base_score = F.log10(
            (F.col("trained") + 1) / (train_tokens + train_vocab_size + 1)
        )
        metrics = {
            "n_known": (F.col("trained") > 0).cast("long"),
            "base_score": base_score,
        }
        lexicon = materialize(
            scored_tokens.withColumns(metrics).drop("trained"), scratch_dir
        )

        doc_totals = _sum_per_document(tokens, lexicon, max_broadcast_words)
        train_tokens_col = F.lit(train_tokens).cast("long").alias("train_tokens")
        return materialize(
            doc_totals.select(
                "doc_id",
                "held_out",
                "n_tokens",
                "n_known",
                train_tokens_col,
                "base_score",
                "score",
            )
        )


def fit_piece_log_probs(
    token_counts: DataFrame, vocabulary: Vocabulary, trie: PieceTrie, em_iterations: int
) -> np.ndarray:
    """Fit piece log probabilities with EM, given tokens (``text``) and their training counts (``trained``).

    Each iteration collects at most one row per vocabulary piece.
    """
    log_probs = vocabulary.log_probs
    for _ in range(em_iterations):
        partial_counts = token_counts.mapInArrow(
            partial(_count_task, trie, log_probs), "piece long, uses double"
        )
        expected_counts = (
            partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        )
        smoothed_counts = _PRIOR_PIECES * np.exp(vocabulary.log_probs)
        smoothed_counts[expected_counts["piece"].to_numpy()] += expected_counts[
            "uses"
        ].to_numpy()
        log_probs = np.log(smoothed_counts / smoothed_counts.sum())
    return log_probs


def _sum_per_document(
    tokens: DataFrame, lexicon: DataFrame, max_broadcast_words: int
) -> DataFrame:
    metric_cols = ("n_known", "base_score", "score")
    group_cols = (*DOCUMENT_KEY, "held_out")
    frequent_words = _select_frequent_words(lexicon, max_broadcast_words).select(
        "text", *metric_cols
    )

    # Pre-aggregate each document to one row for all its frequent tokens, plus one row per distinct rare word.
    enriched_tokens = tokens.join(F.broadcast(frequent_words), "text", "left")
    partial_sums = enriched_tokens.groupBy(
        *group_cols, F.when(F.col("score").isNull(), F.col("text")).alias("rare")
    ).agg(
        F.count("*").alias("n_tokens"),
        F.count_if(F.col("text") == _END_TOKEN).alias("copies"),
        *(F.sum(name).alias(name) for name in metric_cols),
    )
    # Salt the join key of rows that need no lookup, because null keys would all land in one partition.
    join_key = F.coalesce(
        "rare", F.concat(F.lit(_NO_TOKEN), F.hash(*DOCUMENT_KEY).cast("string"))
    )
    joined = partial_sums.join(
        lexicon.select("text", F.struct(*metric_cols).alias("each")),
        join_key == F.col("text"),
        "left",
    )

    def average_over_copies(value: Column) -> Column:
        return F.sum(value) / F.sum("copies")

    agg_exprs = {
        name: average_over_copies(
            F.coalesce(name, F.col("n_tokens") * F.col(f"each.{name}"))
        )
        for name in metric_cols
    }
    agg_exprs |= {
        "n_tokens": average_over_copies(F.col("n_tokens")).cast("long"),
        "n_known": agg_exprs["n_known"].cast("long"),
    }
    return joined.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def _select_frequent_words(lexicon: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent short words, using a frequency histogram to avoid sorting them."""
    short_words = lexicon.filter(F.octet_length("text") <= _MAX_BROADCAST_BYTES)
    histogram = (
        short_words.groupBy("seen")
        .count()
        .orderBy(F.desc("seen"))
        .limit(limit)
        .collect()
    )
    cutoffs = [
        freq
        for (freq, _), n_words in zip(
            histogram, accumulate(count for _, count in histogram)
        )
        if n_words <= limit
    ]
    return (
        short_words.filter(F.col("seen") >= cutoffs[-1])
        if cutoffs
        else short_words.limit(0)
    )


def _build_lattices(
    trie: PieceTrie, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, Lattice, np.ndarray]]:
    """Yield each batch slice with its lattice and an end-token mask. Lattice values for end tokens must be ignored."""
    for batch in slice_text_batches(batches, _LATTICE_BYTES):
        yield batch, Lattice(batch["text"], trie), batch["text"].to_numpy(
            zero_copy_only=False
        ) == _END_TOKEN


def _count_task(
    trie: PieceTrie, log_probs: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    expected_counts = np.zeros(len(log_probs))
    for batch, lattice, is_end in _build_lattices(trie, batches):
        train_counts = batch["trained"].to_numpy()
        expected_counts += lattice.expected_counts(
            log_probs, np.where(is_end, 0, train_counts)
        )
        expected_counts[END_PIECE_ID] += train_counts[is_end].sum()
    piece_ids = np.flatnonzero(expected_counts)
    yield pa.record_batch({"piece": piece_ids, "uses": expected_counts[piece_ids]})


def _score_task(
    trie: PieceTrie, log_probs: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, lattice, is_end in _build_lattices(trie, batches):
        scores = np.where(
            is_end, log_probs[END_PIECE_ID], lattice.log_marginals(log_probs)
        ) / math.log(10)
        yield batch.append_column("score", pa.array(scores))

"""Benchmark decontamination: find short test items inside long documents.

Jaccard similarity between an item and a document decreases with document length, so this module uses containment:
the fraction of the item's word shingles found in the document. As in Zhu et al., "LSH Ensemble" (2016), the indexed
sets are partitioned by size, and each partition's search is tuned to its bounds.

1. Items are partitioned by size (up to 1, 2, 4, ... shingles). Each gets a bottom-k MinHash sketch, with k greater
   than the number of missing shingles allowed for the partition's largest item, so there are no false negatives.
2. A document's sketch holds all its hashes up to the largest sketch hash among the partitions whose items it is long
   enough to contain. The sketch grows with the document, since a fixed-size one would lose recall on long documents.
3. When two sketches share enough hashes, exact containment is computed on the shingles.

Only built-in Spark functions are used. Words are lowercased runs of letters and digits, so punctuation is ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import (
    DOCUMENT_KEY,
    broadcast_if_small,
    join_on_key,
    select_keyed_texts,
    semi_join_keys,
    sanitized_text,
    build_ngrams,
    anti_join_keys,
    extract_words,
)
from tallyhouse.sources.scratch import materialize, scratch_folder

_WORD_PATTERN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class ContainmentRule:
    """A document contains an item if it has at least ``percent`` of the item's distinct ``shingle_words``-grams.

    Candidates must share at least ``evidence`` hashes with the item's sketch, so one common phrase is not enough.
    """

    percent: int = 80
    shingle_words: int = 5
    evidence: int = 3

    def may_lack(self, size: Column) -> Column:
        """Return the maximum number of missing shingles allowed for an item of this size."""
        return F.floor(size * (100 - self.percent) / 100)


def find_contained_items(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return the document key, ``item_id`` and ``containment`` for each ``benchmark`` item found in a document.

    A text shorter than one shingle is treated as a single shingle, so such an item only matches a document with
    exactly the same words. Null and empty texts match nothing, and long texts are not truncated. The threshold is
    inclusive. Duplicate rows on either side produce one output row, null ids are preserved, and empty input on either
    side produces empty output.
    """
    tokenized = benchmark.select(
        "item_id", _words(sanitized_text(benchmark)).alias("words")
    ).distinct()
    items = tokenized.select(
        "item_id", F.xxhash64("words").alias("item"), _shingles(rule).alias("shingles")
    )
    with scratch_folder(docs.sparkSession) as scratch_dir:
        candidates = materialize(
            _find_candidates(
                docs,
                materialize(_build_item_sketches(tokenized, rule), scratch_dir),
                rule,
            )
        )

    item_list = F.collect_list(F.struct("item_id", "shingles")).alias("items")
    items_by_doc = candidates.join(items, "item").groupBy(*DOCUMENT_KEY).agg(item_list)
    candidate_docs = join_on_key(
        select_keyed_texts(semi_join_keys(docs, candidates)), items_by_doc
    ).withColumn("words", _words(F.col("text")))

    matched_shingles = F.array_intersect(_shingles(rule), F.flatten("items.shingles"))
    pairs = candidate_docs.select(
        *DOCUMENT_KEY, "items", matched_shingles.alias("present")
    ).select(*DOCUMENT_KEY, "present", F.inline("items"))
    overlap = F.size(F.array_intersect("present", "shingles")).cast("long")
    size = F.size("shingles").cast("long")
    matches = pairs.filter(100 * overlap >= rule.percent * size)
    return matches.select(
        *DOCUMENT_KEY, "item_id", (overlap / size).alias("containment")
    ).distinct()


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns. Duplicate rows are kept or dropped together."""
    return anti_join_keys(
        docs,
        materialize(
            find_contained_items(docs, benchmark, rule).select(*DOCUMENT_KEY).distinct()
        ),
    )


def _build_item_sketches(items: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return one row per sketch ``hash`` of each distinct ``item``, with its ``partition`` and matches ``needed``."""
    hashes = F.sort_array(
        F.array_distinct(
            F.transform(_word_ngrams(rule), lambda ngram: F.xxhash64(ngram))
        )
    )
    distinct_items = items.select("words").distinct().filter(F.size("words") > 0)
    hashed = distinct_items.select(
        F.xxhash64("words").alias("item"), hashes.alias("hashes")
    )

    size = F.size("hashes").cast("long")
    partition = F.ceil(F.log2(size))
    sketch_size = F.least(size, rule.may_lack(F.pow(2, partition)) + rule.evidence)
    return hashed.select(
        "item",
        partition.alias("partition"),
        (size - rule.may_lack(size)).alias("least_shared"),
        (sketch_size - rule.may_lack(size)).alias("needed"),
        F.explode(F.slice("hashes", 1, sketch_size.cast("int"))).alias("hash"),
    )


def _find_candidates(
    docs: DataFrame, sketches: DataFrame, rule: ContainmentRule
) -> DataFrame:
    # There is one partition per power of two, so at most 32 rows are collected to the driver.
    partition_bounds = (
        sketches.groupBy("partition")
        .agg(F.min("least_shared"), F.max("hash"))
        .collect()
    )
    hash_limits = [
        F.when(F.size("words") >= min_overlap, max_hash)
        for _, min_overlap, max_hash in partition_bounds
    ]

    tokenized = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, _words(F.col("text")).alias("words")
    )
    with_limits = tokenized.withColumn(
        "ceiling", F.array_max(F.array(*hash_limits).cast("array<long>"))
    )
    ngrams = with_limits.select(
        *DOCUMENT_KEY, "ceiling", F.explode_outer(_word_ngrams(rule)).alias("window")
    )
    hashed = ngrams.withColumn("hash", F.xxhash64("window"))
    # Without coalesce, the optimizer would push a null check on "ceiling" down to the scan and re-tokenize every text.
    doc_sketches = hashed.filter(
        F.coalesce(F.col("hash") <= F.col("ceiling"), F.lit(False))
    )

    matches = doc_sketches.join(
        broadcast_if_small(sketches.select("hash", "item", "needed")), "hash"
    )
    match_counts = matches.groupBy(*DOCUMENT_KEY, "item", "needed").agg(
        F.count_distinct("hash").alias("shared")
    )
    return match_counts.filter(F.col("shared") >= F.col("needed")).select(
        *DOCUMENT_KEY, "item"
    )


def _words(text: Column) -> Column:
    return extract_words(F.lower(text), _WORD_PATTERN)


def _word_ngrams(rule: ContainmentRule) -> Column:
    return build_ngrams("words", rule.shingle_words)


def _shingles(rule: ContainmentRule) -> Column:
    def ngram_to_string(ngram: Column) -> Column:
        return F.concat_ws(
            " ", *(ngram[str(index)] for index in range(rule.shingle_words))
        )

    return F.array_distinct(F.transform(_word_ngrams(rule), ngram_to_string))

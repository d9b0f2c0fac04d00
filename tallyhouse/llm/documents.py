"""Helpers for selecting document text and joining operator results back to the source rows.

Operators read only ``doc_id`` and ``text``, so other columns may have any name. Null text is treated as empty.
Results are keyed by ``doc_id`` and a hash of the text, so they join to the correct rows even when ids are null or
duplicated.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import releasing_memory
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sizes import broadcast_limit

DOCUMENT_KEY = ("doc_id", "text_hash")
# In Java regexes, whitespace is the space and the five characters from tab to carriage return.
WORD_PATTERN = r"\S+"

# Assumes a few fixed-width columns per row, giving a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the sanitized ``text`` and any ``extra_cols``."""
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        sanitized_text(docs).alias("text"),
        *extra_cols,
    )


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Apply :func:`select_texts` and add ``text_hash`` to complete the document key."""
    return select_texts(docs, *extra_cols).withColumn("text_hash", F.xxhash64("text"))


def sanitized_text(docs: DataFrame, column: str = "text") -> Column:
    """Return the text column, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(docs[column].cast("string"), F.lit("")))


def map_texts(df: DataFrame, task: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow`` with a batch size suited to rows that hold full texts.

    Spark's default batches are up to 64 MB, and both the JVM and Python keep several copies. This sets a lower limit
    unless the session already has one configured. The setting is not restored, because the result is evaluated lazily.
    """
    if df.sparkSession.conf.get(_BATCH_LIMIT, None) is None:
        df.sparkSession.conf.set(_BATCH_LIMIT, _BATCH_BYTES)
    return df.mapInArrow(partial(releasing_memory, task), schema)


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into an ordered array of words."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def build_ngrams(words_col: str, n: int) -> Column:
    """Build word n-grams as structs. Texts under ``n`` words produce one null-padded n-gram, or none if empty."""
    count = F.greatest(F.size(words_col) - n + 1, F.lit(1))
    return F.arrays_zip(*(F.slice(words_col, offset + 1, count) for offset in range(n)))


def join_on_key(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join two DataFrames on the document key using null-safe equality."""
    renamed = right.withColumnsRenamed({name: f"other_{name}" for name in DOCUMENT_KEY})
    joined = left.join(
        renamed,
        [F.col(name).eqNullSafe(F.col(f"other_{name}")) for name in DOCUMENT_KEY],
    )
    return joined.drop(*(f"other_{name}" for name in DOCUMENT_KEY))


def semi_join_keys(docs: DataFrame, materialized_keys: DataFrame) -> DataFrame:
    """Return the original rows whose document key is in ``materialized_keys``."""
    keys = broadcast_if_small(materialized_keys.select(*DOCUMENT_KEY))
    return docs.join(keys, _key_join_condition(docs, keys), "left_semi")


def anti_join_keys(docs: DataFrame, materialized_keys: DataFrame) -> DataFrame:
    """Return the original rows whose document key is not in ``materialized_keys``."""
    keys = broadcast_if_small(materialized_keys.select(*DOCUMENT_KEY))
    return docs.join(keys, _key_join_condition(docs, keys), "left_anti")


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to fixed-width rows if the row count is small enough, to avoid shuffling the texts."""
    return (
        F.broadcast(materialized_df)
        if _can_broadcast(materialized_df)
        else materialized_df
    )


def broadcast_or_salted_join(
    df: DataFrame,
    materialized_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a fixed-width lookup table with unique keys, broadcasting it if small and salting hot keys otherwise."""
    if _can_broadcast(materialized_df):
        return df.join(F.broadcast(materialized_df), list(join_keys), how)
    return lookup(df, materialized_df, join_keys, how)


def _key_join_condition(docs: DataFrame, keys: DataFrame) -> Column:
    same_id = docs["doc_id"].cast("long").eqNullSafe(keys["doc_id"])
    return same_id & (F.xxhash64(sanitized_text(docs)) == keys["text_hash"])


def _can_broadcast(materialized_df: DataFrame) -> bool:
    return (
        broadcast_limit(materialized_df) >= 0
        and materialized_df.count() <= MAX_BROADCAST_ROWS
    )

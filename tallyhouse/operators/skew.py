"""Detection of hot keys that cause data skew."""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.sizes import is_file_scan, get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 4
# The target size of a salt bucket (one share) is a quarter of a shuffle partition.
_SHARES_PER_PARTITION = 4
_PROBED_FILES = 32
_PROBED_ROWS_PER_SHARE = 16
_MIN_PROBED_ROWS = 8000


def estimate_salt_buckets(
    df: DataFrame, keys: Sequence[str], may_miss: bool = False
) -> Column | None:
    """Estimate the salt buckets each key needs to stay within the target bucket size, or None if no key is hot.

    The count is 1 for all but the hot keys. Each hot key exceeds one share of the rows, which bounds how many are
    collected to the driver. Hot keys are detected by sampling, so the estimate may affect partitioning but must never
    affect query results.

    A uniform sample requires a full scan. Set ``may_miss`` if missing a hot key is acceptable: when ``df`` is a plain
    file scan, only the first rows of a few files are then read.
    """
    num_shares = _SHARES_PER_PARTITION * get_shuffle_partitions(df)
    # Cast the keys because the hash depends on the data type, which may differ on the other side of a join.
    typed_keys = ", ".join(
        f"try_cast({key} AS {dtype})" for key, dtype in df.select(*keys).dtypes
    )
    hash_expr = f"xxhash64({typed_keys})"
    if may_miss and is_file_scan(df):
        sample = _sample_file_heads(
            df, max(_PROBED_ROWS_PER_SHARE * num_shares, _MIN_PROBED_ROWS)
        )
    else:
        sample = df.sample(_SAMPLE_FRACTION, seed=1)
    key_counts = sample.groupBy(F.expr(hash_expr).alias("fingerprint")).count()
    target_bucket_size = key_counts.agg(
        F.greatest(F.sum("count") / num_shares, F.lit(_MIN_SAMPLED_ROWS))
    ).scalar()
    skew_ratios = key_counts.select(
        "fingerprint", (F.col("count") / target_bucket_size).alias("shares")
    )
    hot_keys = dict(skew_ratios.filter(F.col("shares") > 1).collect())
    if not hot_keys:
        return None

    # Rounding up to a power of two keeps the expression to a few set lookups, however many keys are hot.
    hashes_by_bucket_count = defaultdict(list)
    for key_hash, skew_ratio in hot_keys.items():
        hashes_by_bucket_count[2 ** math.ceil(math.log2(skew_ratio))].append(key_hash)
    result = F.when(~_is_in(hash_expr, list(hot_keys)), 1)
    for num_buckets, hashes in hashes_by_bucket_count.items():
        result = result.when(_is_in(hash_expr, hashes), num_buckets)
    return result


def _sample_file_heads(df: DataFrame, sample_size: int) -> DataFrame:
    # Keep the file list in the JVM because it may be large.
    files = df._jdf.inputFiles()
    paths = [
        urlsplit(files[index]).path
        for index in range(0, len(files), len(files) // _PROBED_FILES + 1)
    ]
    samples = (
        df.filter(F.col("_metadata.file_path").endswith(path)).limit(
            sample_size // len(paths)
        )
        for path in paths
    )
    return reduce(lambda acc, sample: acc.union(sample), samples, df.limit(0))


def _is_in(hash_expr: str, values: Sequence[int]) -> Column:
    return F.expr(f"{hash_expr} IN ({', '.join(f'{value}L' for value in values)})")

"""Table partitioning helpers that let a small batch read and overwrite only the affected partitions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.sizes import estimate_size_bytes
from tallyhouse.sources.store import Store

_MIN_PARTS = 8
_MAX_PARTS = 2**14
_BYTES_PER_PART = 2**24


def customer_partition(store: Store, states: DataFrame | None = None) -> Column:
    """Return the hash partition for ``cust_id``. A new store's partition count is set from the size of ``states``."""
    metadata_folder = store.folder / "_customer_parts"
    if not metadata_folder.names():
        target_partitions = (
            math.ceil(estimate_size_bytes(states) / _BYTES_PER_PART)
            if states is not None
            else 0
        )
        (
            metadata_folder / str(min(max(target_partitions, _MIN_PARTS), _MAX_PARTS))
        ).create()
    (n_partitions,) = metadata_folder.names()
    return F.pmod(F.xxhash64("cust_id"), F.lit(int(n_partitions))).cast("int")


def in_partitions_of(df: DataFrame) -> Column:
    """Build a partition filter from the ``part`` values in ``df``. Collects at most one row per table partition."""
    partition_values = ", ".join(
        str(part) for (part,) in df.select("part").distinct().collect()
    )
    return F.expr(f"part IN ({partition_values})") if partition_values else F.lit(False)

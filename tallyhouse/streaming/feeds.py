"""Streaming file sources and replay of historical data through them."""

import logging
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.operators.redelivery import fingerprint
from tallyhouse.operators.sizes import estimate_size_bytes
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.files import Folder
from tallyhouse.sources.published import replacing
from tallyhouse.sources.split import write_partitioned
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

_MIN_DELIVERIES = 2
_BYTES_PER_DELIVERY = 2**37


def read_feed(
    spark: SparkSession, folder: str, table: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the schema of the named input table.

    ``batch_bytes`` splits a backlog into batches by file modification time, which may differ from arrival order.
    """
    return (
        _create_stream_reader(spark, batch_bytes).schema(SCHEMAS[table]).parquet(folder)
    )


def read_text_feed(
    spark: SparkSession, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Like :func:`read_feed`, but stream text files into a ``line`` column."""
    return _create_stream_reader(spark, batch_bytes).schema("line string").text(folder)


def _create_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    # By default Spark ignores files modified over a week before the newest one, which could skip files copied in late.
    reader = spark.readStream.option("recursiveFileLookup", True).option(
        "maxFileAge", "36500d"
    )
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def replay(
    store: Store,
    inputs: Inputs,
    *tables: str,
    count: int | None = None,
    as_text: bool = False,
) -> Iterator[list[DataFrame]]:
    """Replay stored tables into feed folders in ``received_at`` order, yielding their streams after each delivery.

    There are ``count`` deliveries, one per time bucket; the default depends on the size of the first table. Each
    table is partitioned in a single pass, so a delivery is just a rename. Buckets are kept in the store alongside
    the streaming checkpoints, so an interrupted replay resumes at the first unfinished bucket and a completed one
    is a no-op. Tables with different contents are treated as additional history and appended to the same feeds.
    """
    spark = inputs.spark
    root = store.folder / "_replay"
    replay_id = "_".join(fingerprint(inputs.table(table)) for table in tables)
    replay_dir = root / replay_id
    if replay_dir.exists():
        log.warning(
            "these tables were replayed into %s before; only unfinished spans are delivered",
            store.folder.path,
        )
    else:
        with replacing(root, replay_id) as staging_dir:
            _split_into_deliveries(inputs, tables, staging_dir, count, as_text)

    feeds = []
    for table in tables:
        feed_dir = root / "arrived" / table
        feed_dir.create()
        feeds.append(
            read_text_feed(spark, feed_dir.path)
            if as_text
            else read_feed(spark, feed_dir.path, table)
        )
    for bucket_id in sorted((replay_dir / "unfinished").names(), key=int):
        for table in tables:
            bucket_dir = replay_dir / table / f"span={bucket_id}"
            if bucket_dir.exists():
                bucket_dir.move_to(root / "arrived" / table / replay_id / bucket_id)
        yield feeds
        (replay_dir / "unfinished" / bucket_id).move_to(
            replay_dir / "finished" / bucket_id
        )


def _split_into_deliveries(
    inputs: Inputs,
    tables: Sequence[str],
    folder: Folder,
    count: int | None,
    as_text: bool,
) -> None:
    primary_df = inputs.table(tables[0])
    count = count or max(
        _MIN_DELIVERIES,
        math.ceil(estimate_size_bytes(primary_df) / _BYTES_PER_DELIVERY),
    )
    bucket = _assign_arrival_bucket(primary_df, count)
    for table in tables:
        df = inputs.table(table).select(
            "line" if as_text else "*", bucket.alias("span")
        )
        write_partitioned(
            df, "span", (folder / table).path, "text" if as_text else "parquet"
        )
    for bucket_id in range(count):
        (folder / "unfinished" / str(bucket_id)).create()


def _assign_arrival_bucket(df: DataFrame, count: int) -> Column:
    """Assign rows to ``count`` equal-width buckets over the arrival range of ``df``, clamping out-of-range values."""
    received_epoch = F.unix_seconds("received_at")
    min_epoch, max_epoch = df.agg(F.min(received_epoch), F.max(received_epoch)).first()
    if min_epoch is None:
        return F.lit(0)
    bucket = F.floor(
        (received_epoch - min_epoch) / ((max_epoch - min_epoch + 1) / count)
    )
    return F.least(F.greatest(bucket, F.lit(0)), F.lit(count - 1))

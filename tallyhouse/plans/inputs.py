"""Job inputs, read from a folder of Parquet tables."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.parsing import parse_customers, parse_sales, parse_updates
from tallyhouse.operators.states import customer_states
from tallyhouse.sources.scratch import cached, scratch_folder
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.text import write_lines


@dataclass(frozen=True)
class Inputs:
    """Lazy readers for the tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table without parsing it."""
        return read_table(self.spark, self.data_dir, name)

    def sales(self, time_zone: str = "UTC") -> DataFrame:
        """Return the valid sales, including duplicates."""
        return parse_sales(self.table("sales_text"), time_zone)

    def delivery(self) -> DataFrame:
        """Return the valid sales of the next incremental batch, including duplicates."""
        return parse_sales(self.table("sales_delta_text"))

    def customers(self) -> DataFrame:
        """Return the valid customer master records."""
        return parse_customers(self.table("customer_text"))

    def states(self) -> DataFrame:
        """Return each customer's state from the customer master."""
        return customer_states(self.customers())

    def cached_states(self) -> AbstractContextManager[DataFrame]:
        """Cache the customer states within a ``with`` block, so repeated joins parse and shuffle them only once."""
        return cached(self.states(), keep_partitions=True)

    def updates(self) -> DataFrame:
        """Return the valid customer updates that have a timestamp."""
        return parse_updates(self.table("customer_update_text"))

    @contextmanager
    def as_text_folders(self, *names: str) -> Iterator[list[str]]:
        """Write each table's lines to a temporary folder of plain text files and yield the folder paths."""
        with scratch_folder(self.spark) as work:
            for name in names:
                write_lines(self.table(name), (work / name).path)
            yield [(work / name).path for name in names]

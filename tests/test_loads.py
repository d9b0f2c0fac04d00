"""Test the side outputs of load jobs: quarantine tables, partitions and the file ledger."""

from pathlib import Path

from tallyhouse.catalog import load_expected_sql, with_input_relations
from tallyhouse.functions.report_lines import HEADER
from tallyhouse.plans.archive.history import QUARANTINED_LINES, archive_report_load
from tallyhouse.plans.customers.activity import (
    DORMANT_CUSTOMERS,
    customer_activation_by_state,
)
from tallyhouse.plans.loads.compaction import restore_file, sales_folder_compaction
from tallyhouse.plans.loads.enriched import ENRICHED_SALES, enriched_sales_table
from tallyhouse.plans.loads.file_ledger import (
    LEDGER,
    LOADED_SALES,
    REJECTED_LINES,
    load_files,
    sales_file_load_ledger,
)
from tallyhouse.plans.loads.ingest import (
    MALFORMED_CUSTOMERS,
    MALFORMED_SALES,
    ingest_customers,
    ingest_sales,
)
from tallyhouse.sources.tables import read_table
from tests.comparison import assert_matches_sql, exact, snapshot_mtimes
from tests.datasets import write_tables


def test_sales_are_partitioned_by_month_and_malformed_rows_quarantined_unchanged(
    spark, store, awkward_dir
):
    ingest_sales(spark, awkward_dir, store.folder.path)
    assert list(Path(store.folder.path).glob("sales/*/year=2024/month=2/*.parquet"))
    malformed_sql = "SELECT line_id, file_name, received_at, line FROM sales_lines WHERE NOT well_formed"
    assert_matches_sql(
        store.read(MALFORMED_SALES).drop("reason"),
        with_input_relations(malformed_sql),
        awkward_dir,
    )


def test_malformed_customer_rows_are_quarantined_unchanged(spark, store, awkward_dir):
    ingest_customers(spark, awkward_dir, store.folder.path)
    malformed_sql = (
        "SELECT * FROM customer_text ANTI JOIN valid_customers USING (line_id)"
    )
    assert_matches_sql(
        store.read(MALFORMED_CUSTOMERS).drop("reason"),
        with_input_relations(malformed_sql),
        awkward_dir,
    )


def test_archive_lines_other_than_headers_and_totals_are_quarantined(
    spark, store, awkward_dir
):
    archive_report_load(spark, awkward_dir, store.folder.path)
    quarantined_sql = f"""SELECT * FROM report_archive_text ANTI JOIN archived_totals USING (report_id, edition, line_no)
                 WHERE line IS DISTINCT FROM '{HEADER}'"""
    assert_matches_sql(
        store.read(QUARANTINED_LINES),
        with_input_relations(quarantined_sql),
        awkward_dir,
    )


def test_unmatched_sales_are_written_to_unknown_customer_partition(
    spark, store, awkward_dir
):
    enriched_sales_table(spark, awkward_dir, store.folder.path)
    assert list(
        Path(store.folder.path).glob(
            "enriched_sales/*/customer=known/year=2024/month=2/*.parquet"
        )
    )
    unmatched_sql = "SELECT line_id, cust_id, amount FROM valid_sales ANTI JOIN master_states USING (cust_id)"
    unmatched_df = (
        store.read(ENRICHED_SALES)
        .filter("customer = 'unknown'")
        .select("line_id", "cust_id", "amount")
    )
    assert_matches_sql(unmatched_df, with_input_relations(unmatched_sql), awkward_dir)


def test_customers_without_sales_are_stored_as_dormant(spark, store, awkward_dir):
    customer_activation_by_state(spark, awkward_dir, store.folder.path)
    dormant_sql = "SELECT * FROM master_states ANTI JOIN valid_sales USING (cust_id)"
    assert_matches_sql(
        store.read(DORMANT_CUSTOMERS), with_input_relations(dormant_sql), awkward_dir
    )


def test_interrupted_file_load_resumes_without_duplicates(
    spark, store, awkward_dir, stopped
):
    lines_df = read_table(spark, awkward_dir, "sales_text")
    bytes_per_commit = (
        Path(awkward_dir) / "sales_text.parquet"
    ).stat().st_size // 3 + 1
    with stopped(2):
        load_files(store, lines_df, bytes_per_commit=bytes_per_commit)
    assert (
        0
        < store.read(LEDGER).count()
        < len(exact("SELECT DISTINCT file_name FROM sales_text", awkward_dir))
    )
    mtimes_before_resume = snapshot_mtimes(store.folder.path)

    load_files(store, lines_df)
    mtimes_after_resume = snapshot_mtimes(store.folder.path)
    load_files(store, lines_df)
    assert (
        mtimes_before_resume.items()
        <= mtimes_after_resume.items()
        == snapshot_mtimes(store.folder.path).items()
    )

    assert_matches_sql(
        store.read(LEDGER), load_expected_sql(sales_file_load_ledger), awkward_dir
    )
    valid_file_predicate = "bool_and(well_formed) OVER (PARTITION BY file_name)"
    loaded_sql = f"SELECT DISTINCT line_id, file_name, cust_id, epoch, amount FROM sales_lines QUALIFY {valid_file_predicate}"
    assert_matches_sql(
        store.read(LOADED_SALES), with_input_relations(loaded_sql), awkward_dir
    )
    rejected_sql = f"SELECT DISTINCT line_id, file_name, received_at, line FROM sales_lines QUALIFY NOT {valid_file_predicate}"
    assert_matches_sql(
        store.read(REJECTED_LINES).drop("copies"),
        with_input_relations(rejected_sql),
        awkward_dir,
    )


def test_compacted_files_are_restored_line_for_line(spark, store, tmp_path, many_tasks):
    # Synthetic lines. Each starts with a byte-order mark (BOM), which readers strip at the start of a file.
    bom_rows = [
        (line_id, "a", 0, f"\ufeff{line_id}#a#1") for line_id in (3, 3, 4, 5, 5, 6)
    ]
    rows = [
        (2, "b", 0, None),
        (1, "b", 10**13, "0#b#1"),
        *bom_rows,
        (9, "c", 10**13, "junk"),
    ]
    sales_folder_compaction(
        spark, write_tables(tmp_path / "tables", sales_text=rows), store.folder.path
    )
    assert list(Path(store.folder.path).glob("packed/archives/archive=1970-04/*.gz"))
    for file_name, expected_lines in (
        ("a", [row[3] for row in bom_rows]),
        ("b", ["0#b#1", ""]),
    ):
        assert sorted(restore_file(store.folder, file_name).collect()) == list(
            enumerate(expected_lines, 1)
        )

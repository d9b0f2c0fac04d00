"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. Every stage except the last returns rows of ``docs`` and preserves the input columns, regardless of their names.
Texts are never truncated, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import pack_sequences, explode_pieces
from tallyhouse.llm.quality_rules import drop_low_quality
from tallyhouse.llm.queries import (
    read_corpus_table,
    read_trusted_ids,
    load_word_encoder,
)
from tallyhouse.llm.secret_scan import redact_secrets
from tallyhouse.sources.scratch import materialize, scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are short, repetitive or dissimilar to those labelled as good.

    Null and empty texts count as short. Duplicates are kept or dropped together; null-id rows are filtered by text.
    """
    return drop_low_quality(docs, read_trusted_ids(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Null and empty texts never count as duplicates. One row is kept per id, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that contain a benchmark item.

    Null and empty texts are kept. Duplicates are kept or dropped together; null-id rows are filtered by text.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that appear in few sources, leaving widely copied examples intact.

    All rows are kept, including duplicates. Null texts remain null, and null sources count as a single owner.
    """
    return redact_secrets(docs, repository="doc_id", owner="source")


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences; return each piece with its ids and document and sequence positions.

    All rows are packed, including duplicates and regardless of id. A null or empty text yields only the end token.
    """
    return explode_pieces(pack_sequences(docs, load_word_encoder()))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", redact_live_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each to the shared scratch folder. Only the last is retained."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_folder(spark) as scratch_dir:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(final_stage(spark, docs, sf_dir))

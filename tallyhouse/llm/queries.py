"""Report queries that run each operator with its default settings on a data directory, for validating its output.

The directory contains the ``documents``, ``labels`` and ``benchmark`` tables, each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import find_contained_items
from tallyhouse.llm.lattice import Vocabulary
from tallyhouse.llm.license_scan import scan_licenses
from tallyhouse.llm.lm_scoring import score_documents
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.packing import pack_sequences, explode_pieces
from tallyhouse.llm.quality_classifier import score_quality, train_classifier
from tallyhouse.llm.quality_rules import evaluate_quality
from tallyhouse.llm.secret_scan import DETECTORS, scan_secrets
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokenizing import Encoder, vocabulary_path
from tallyhouse.sources.scratch import new_scratch_path

END_ID = 1
QUALITY_SCORE_THRESHOLD = 0.3

# Licence notices with these phrases are also reported separately.
_BASE_PHRASES = ("mit license", "apache license", "general public license")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled as high quality."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )


def load_word_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the tokenizer used for sequence packing and token files."""
    return Encoder.from_file(
        vocabulary_path("word_bpe_49k.json", tokenizer_dir), END_ID
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using those labelled high quality as the trusted set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return evaluate_quality(docs, read_trusted_ids(spark, data_dir)).drop("text_hash")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secrets as ``kind:start:end`` spans, with counts by kind and verdict.

    The scan uses ``doc_id`` as the repository and ``source`` as the owner. ``base_sha256`` hashes the non-tentative
    findings, which do not depend on the owner; ``spans`` also includes tentative findings classified as live.
    """
    scanned = scan_secrets(
        read_corpus_table(spark, data_dir, "documents"),
        repository="doc_id",
        owner="source",
    )
    base_kinds = [detector.kind for detector in DETECTORS if not detector.tentative]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda finding: F.concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        *(
            F.size(filter_findings("verdict", verdict))
            .cast("long")
            .alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability, holding out one of seven folds from training."""
    vocabulary = Vocabulary.from_file(
        vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"),
        vocabulary,
        held_out=_in_fold(2, of=7),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, number of matched benchmark items and maximum containment."""
    docs = read_corpus_table(spark, data_dir, "documents")
    matches = find_contained_items(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    match_stats = matches.groupBy(F.col("doc_id").alias("found_id")).agg(
        F.count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    joined = docs.select("doc_id").join(
        match_stats, F.col("doc_id").eqNullSafe(F.col("found_id")), "left"
    )
    report = joined.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "containment",
    )
    return report.fillna(0, ["n_items", "containment"])


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 2048-token sequences and return each piece's position and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return explode_pieces(pack_sequences(docs, load_word_encoder(tokenizer_dir))).drop(
        "ids"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, restriction score and first and last MIT, Apache or GNU notice position."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))

    def format_labels(notices_col: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.flatten(f"{notices_col}.labels"))), ","
        )

    return scanned.withColumn(
        "base", F.filter("notices", lambda notice: notice.phrase.isin(*_BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("notices").alias("labels"),
        "score",
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files to ``output_dir`` or a scratch path, then read back and list their contents."""
    output_path = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_path,
        load_word_encoder(tokenizer_dir),
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's classifier score and prediction, holding out one of five folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    labels = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    scores = score_quality(docs, train_classifier(docs, labels.filter(~held_out)))
    predicted = (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the cluster's canonical document."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_hash", "n_rows"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by hashing ``doc_id``, so folds stay stable as the corpus grows. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )

"""Secret scanning that uses ownership counts to distinguish live credentials from examples.

Regex detectors find candidates, then distinct repositories and owners are counted per value hash across the corpus.
A value shared by many owners was likely copied from documentation, while a random-looking value with few owners is
probably live. These counts also make it possible to report opaque strings that a regex alone cannot classify.

Uses only built-in Spark functions. Texts are scanned once, and values are hashed before being shuffled or stored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.documents import (
    DOCUMENT_KEY,
    broadcast_or_salted_join,
    join_on_key,
    select_keyed_texts,
    semi_join_keys,
    anti_join_keys,
)
from tallyhouse.sources.scratch import materialize

REDACTED = "<SECRET>"

# Redaction splits each text into pages so that extracting a substring does not scan all the preceding text.
_PAGE_CHARS = 256


@dataclass(frozen=True)
class Detector:
    """A regex detector that keeps leftmost, non-overlapping matches whose capture ``group`` matches ``test``.

    Findings from a ``tentative`` detector are reported only when classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    test: str = ""
    tentative: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        test=".{8}",
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}"),
    Detector("hex", "[0-9a-f]{32,}"),
    Detector(
        "url", r"://[^\s:/@]{1,256}:([^\s/@]{6,256})(?=@)", group=1, tentative=True
    ),
    # Generated keys contain uppercase letters and alternate between digits and letters more often than identifiers do.
    Detector(
        "opaque",
        "[A-Za-z0-9+_-]{24,}",
        test=r"^(?!AKIA[A-Z0-9]+$)(?=.*[A-Z])(?>.*?[0-9][A-Za-z]){3}",
        tentative=True,
    ),
)


@dataclass(frozen=True)
class OwnershipThresholds:
    """Classification thresholds. A value that reaches both the owner and repository thresholds is an ``example``.

    Otherwise it is a ``placeholder`` if it has fewer than ``min_symbols`` distinct characters, and ``live`` if not.
    """

    example_owners: int = 5
    example_repositories: int = 10
    min_symbols: int = 5


def scan_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    thresholds: OwnershipThresholds = OwnershipThresholds(),
) -> DataFrame:
    """Return each document's key and ``findings``, sorted by start offset and then by detector order.

    A finding contains its ``kind``; the match's ``start`` and ``end`` and the trailing credential's ``value_start``,
    as zero-based, end-exclusive code point offsets; and the value's ``value_hash``, ``repositories``, ``owners`` and
    ``verdict``. ``repository`` and ``owner`` name the columns that identify a document's origin.

    Null or empty texts have no findings, and long texts are not truncated. Null owners count as one owner, and each
    owner's null repositories count as one repository. Rows with the same id and text are deduplicated and do not
    inflate the counts. Empty input returns no rows.
    """
    origin_cols = (
        docs[repository].cast("string").alias("repository"),
        docs[owner].cast("string").alias("owner"),
    )
    matches = materialize(_find_matches(select_keyed_texts(docs, *origin_cols)))
    candidates = matches.filter("passes")

    repos_per_owner = (
        candidates.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
    )
    ownership_counts = repos_per_owner.groupBy("value_hash").agg(
        F.sum("count").alias("repositories"), F.count("*").alias("owners")
    )
    is_example = (F.col("owners") >= thresholds.example_owners) & (
        F.col("repositories") >= thresholds.example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("symbols") < thresholds.min_symbols, "placeholder")
        .otherwise("live")
    )
    classified = broadcast_or_salted_join(
        candidates, materialize(ownership_counts), ["value_hash"]
    ).withColumn("verdict", verdict)

    fields = (
        "start",
        "rank",
        "kind",
        "value_start",
        "end",
        "value_hash",
        "repositories",
        "owners",
        "verdict",
    )
    reportable = classified.filter(~F.col("tentative") | (F.col("verdict") == "live"))
    findings = reportable.select(
        *DOCUMENT_KEY, F.struct(*fields).alias("finding")
    ).distinct()
    findings_with_all_keys = findings.unionByName(
        matches.select(*DOCUMENT_KEY), allowMissingColumns=True
    )
    return findings_with_all_keys.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list("finding")).alias("findings")
    )


def redact_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    thresholds: OwnershipThresholds = OwnershipThresholds(),
) -> DataFrame:
    """Replace each value classified as live with ``<SECRET>``, preserving all rows and columns.

    Overlapping values are merged into one marker, and ``n_chars`` is recomputed if present. Rows without live values,
    including null texts, are unchanged. Duplicate rows are preserved.
    """
    live_findings = F.filter("findings", lambda finding: finding.verdict == "live")
    spans = F.transform(
        live_findings,
        lambda finding: F.struct(
            finding.value_start.alias("start"), finding.end.alias("end")
        ),
    )
    secret_spans = scan_secrets(docs, repository, owner, thresholds).select(
        *DOCUMENT_KEY, F.inline(spans)
    )
    unredacted_ranges = materialize(_find_unredacted_ranges(secret_spans))

    affected_docs = join_on_key(
        select_keyed_texts(
            semi_join_keys(docs, unredacted_ranges), F.struct("*").alias("row")
        ),
        unredacted_ranges,
    )
    paged_docs = affected_docs.withColumn(
        "pages", F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0)
    )

    def slice_text(start: Column, end: Column) -> Column:
        page_indices = F.sequence(
            (start / _PAGE_CHARS).cast("int"), (end / _PAGE_CHARS).cast("int")
        )
        page_text = F.concat_ws(
            "", F.transform(page_indices, lambda index: F.get("pages", index))
        )
        return F.substring(page_text, start % _PAGE_CHARS + 1, end - start)

    segments = F.transform("kept", lambda span: slice_text(span.start, span.end))
    redacted_text = F.concat_ws(
        REDACTED, segments, slice_text(F.col("tail"), F.length("text"))
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast("long"))
    redacted_docs = (
        paged_docs.withColumn("text", redacted_text)
        .select(row.alias("row"))
        .select("row.*")
    )
    return anti_join_keys(docs, unredacted_ranges).union(redacted_docs)


def _find_matches(docs: DataFrame) -> DataFrame:
    """Return one row per match with a ``passes`` flag, and a row of nulls for each document without matches.

    Spark does not expose match offsets, so they are computed as a running sum of match and gap lengths.
    """
    docs = docs.withColumns(
        {
            detector.kind: F.regexp_extract_all("text", F.lit(detector.pattern), 0)
            for detector in DETECTORS
        }
    )
    match_structs = F.concat(
        *(
            _build_match_structs(detector, rank)
            for rank, detector in enumerate(DETECTORS)
        )
    )
    key_cols = (*DOCUMENT_KEY, "repository", "owner")
    matches = docs.select(*key_cols, F.inline_outer(match_structs)).distinct()

    running_window = (
        Window.partitionBy(*key_cols, "rank")
        .orderBy("ordinal")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_end_offsets = matches.withColumn(
        "end", F.sum(F.col("gap") + F.col("size")).over(running_window)
    )
    start_cols = {
        "start": F.col("end") - F.col("size"),
        "value_start": F.col("end") - F.col("value_size"),
    }
    return with_end_offsets.withColumns(start_cols).drop(
        "ordinal", "gap", "size", "value_size"
    )


def _build_match_structs(detector: Detector, rank: int) -> Column:
    def build_struct(entry: Column, ordinal: Column) -> Column:
        # Append the character after the match so that lookahead patterns still match.
        match_with_context = F.concat(entry.match, F.left(entry.after, F.lit(1)))
        value = F.regexp_extract(match_with_context, detector.pattern, detector.group)
        return F.struct(
            F.lit(rank).alias("rank"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.tentative).alias("tentative"),
            ordinal.alias("ordinal"),
            F.length(entry.before).alias("gap"),
            F.length(entry.match).alias("size"),
            F.length(value).alias("value_size"),
            value.rlike(detector.test).alias("passes"),
            F.sha2(value, 256).alias("value_hash"),
            F.size(F.array_distinct(F.split(value, ""))).alias("symbols"),
        )

    matches = F.col(detector.kind)
    gaps = F.split("text", detector.pattern)
    before, after = (F.slice(gaps, start, F.size(matches)) for start in (1, 2))
    entries = F.arrays_zip(
        before.alias("before"), matches.alias("match"), after.alias("after")
    )
    return F.when(F.size(matches) > 0, F.transform(entries, build_struct)).otherwise(
        F.array()
    )


def _find_unredacted_ranges(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans per document, returning the range before each (``kept``) and the ``tail`` offset."""
    preceding_window = (
        Window.partitionBy(*DOCUMENT_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous_end = spans.withColumn("reach", F.max("end").over(preceding_window))
    starts_merged_span = F.col("reach").isNull() | (F.col("start") >= F.col("reach"))
    gap = F.struct(
        F.coalesce("reach", F.lit(0)).alias("start"), F.col("start").alias("end")
    )
    unredacted_ranges = F.sort_array(F.collect_list(F.when(starts_merged_span, gap)))
    return with_previous_end.groupBy(*DOCUMENT_KEY).agg(
        unredacted_ranges.alias("kept"), F.max("end").alias("tail")
    )

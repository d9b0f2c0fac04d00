from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tallyhouse.llm.queries import read_corpus_table
from tallyhouse.sources.scratch import materialize
from tests.llm.corpus import documents, replace_random_words, with_ids, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_DOCS = with_ids(
    [generate_text(seed, 300) for seed in range(30)] + [generate_text(30, 20_000)]
) + [(None, generate_text(31, 300))]
BENCHMARK_ITEM = generate_text(77, 20)
# The low-quality documents and the credential are synthetic test data.
LOW_QUALITY_DOCS = with_ids(
    [
        None,
        "",
        "too short",
        *(generate_text(seed, 300).replace(" ", "$$$ ") for seed in range(40, 50)),
    ],
    100,
)
DOC_WITH_SECRET = (400, f"{generate_text(61, 300)} password=Madeup123456")
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (200, CLEAN_DOCS[1][1]),
    (201, replace_random_words(CLEAN_DOCS[2][1], 0, 2)),
]
CONTAMINATED_DOC = (300, f"{generate_text(60, 300)} {BENCHMARK_ITEM}")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            DOC_WITH_SECRET,
        ]
    ]
    labels = [(doc_id, 1) for doc_id in range(0, 31, 2)] + [(103, 0), (1, None)]
    documents(spark, rows, SCHEMA).write.parquet(str(corpus_dir / "documents.parquet"))
    documents(spark, labels, "doc_id long, quality int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    documents(spark, [(0, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_each_stage_drops_expected_documents(spark, data_dir):
    docs_df = input_df = read_corpus_table(spark, data_dir, "documents")
    extra_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        extra_counts.append(docs_df.count() - len(CLEAN_DOCS))
    assert extra_counts == [len(DUPLICATE_DOCS) + 2, 2, 1, 1]


def test_pipeline_packs_clean_documents_and_redacts_secrets(
    spark, data_dir, library_ids
):
    restored = defaultdict(list)
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        restored[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    expected = [
        *CLEAN_DOCS,
        (DOC_WITH_SECRET[0], DOC_WITH_SECRET[1].replace("Madeup123456", "<SECRET>")),
    ]
    assert restored == {doc_id: library_ids(text) for doc_id, text in expected}


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, data_dir, stage):
    assert stage(spark, documents(spark, [], SCHEMA), data_dir).collect() == []

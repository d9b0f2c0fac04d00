import re
from collections import Counter

from tallyhouse.catalog import load_expected_sql
from tallyhouse.llm.decontamination import find_contained_items, drop_contaminated
from tallyhouse.llm.queries import benchmark_overlaps
from tests.comparison import assert_matches_sql, collect_rows
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    documents,
    replace_random_words,
    with_ids,
    generate_text,
)

BENCHMARK_ITEMS = with_ids(
    [generate_text(500 + length, length) for length in (5, 9, 14, 20, 37, 68, 300)]
)


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[offset:] for offset in range(min(5, len(words))))))


def find_contamination_brute_force(docs, items):
    shingled_items = [
        (item_id, item_shingles)
        for item_id, text in set(items)
        if (item_shingles := shingles(text))
    ]
    shingled_docs = [(doc_id, shingles(text)) for doc_id, text in set(docs)]
    containment_scores = (
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in shingled_docs
        for item_id, item_shingles in shingled_items
    )
    return Counter(row for row in containment_scores if row[2] >= 0.8)


def benchmark(spark, items):
    return documents(spark, items, "item_id long, text string")


def test_containment_search_matches_brute_force(spark, without_broadcasts):
    passages = [
        replace_random_words(text, seed, seed % 4)
        for _, text in BENCHMARK_ITEMS
        for seed in range(24)
    ]
    passages += [
        text.rsplit(" ", n_dropped)[0]
        for _, text in BENCHMARK_ITEMS
        for n_dropped in (1, 2, 3, 59, 60)
    ]
    texts = [
        f"{generate_text(seed, 40)} {passage} {generate_text(-seed, 40)}"
        for seed, passage in enumerate(passages)
    ]
    texts += [
        None,
        "",
        "Two words!",
        "two words and more",
        BENCHMARK_ITEMS[3][1].upper().replace(" ", ",\n"),
    ]
    texts += [
        " ".join(
            [generate_text(7, 30_000), BENCHMARK_ITEMS[0][1], BENCHMARK_ITEMS[2][1]]
        )
    ]
    docs = with_ids(texts) + [
        (0, texts[0]),
        (0, BENCHMARK_ITEMS[4][1]),
        (None, BENCHMARK_ITEMS[1][1]),
    ]
    items = (
        BENCHMARK_ITEMS
        + BENCHMARK_ITEMS[:1]
        + [(None, BENCHMARK_ITEMS[2][1]), (50, None), (51, ""), (52, "two words")]
    )

    actual = collect_rows(
        find_contained_items(documents(spark, docs), benchmark(spark, items)).drop(
            "text_hash"
        )
    )
    assert actual == find_contamination_brute_force(docs, items)
    assert any(containment == 0.8 for _, _, containment in actual)


def test_drops_contaminated_rows_and_preserves_clean_rows(spark):
    clean_rows = [(1, generate_text(1, 80))] * 2 + [
        (2, None),
        (3, ""),
        (None, generate_text(2, 80)),
    ]
    contaminated_rows = [
        (1, BENCHMARK_ITEMS[3][1]),
        (None, BENCHMARK_ITEMS[4][1]),
        (4, f"so {BENCHMARK_ITEMS[2][1]}"),
        (4, f"so {BENCHMARK_ITEMS[2][1]}"),
    ]
    clean_df = drop_contaminated(
        documents(spark, clean_rows + contaminated_rows),
        benchmark(spark, BENCHMARK_ITEMS),
    )
    assert collect_rows(clean_df) == Counter(
        (*row, *COLLIDING_COLUMNS) for row in clean_rows
    )


def test_empty_corpus_or_benchmark_returns_no_rows(spark):
    assert find_contained_items(
        documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])
    ).isEmpty()
    assert find_contained_items(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()


def test_benchmark_overlaps_match_reference_sql(spark, medium_dir):
    assert_matches_sql(
        benchmark_overlaps(spark, medium_dir),
        load_expected_sql(benchmark_overlaps),
        medium_dir,
    )

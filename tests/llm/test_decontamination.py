import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import read_table_rows
from wardcast.llm import sieve
from wardcast.llm.decontamination import (
    OverlapRule,
    SeedIndex,
    benchmark_overlaps,
    drop_contaminated,
    find_overlaps,
)

SCHEMA = "item_id long, text string"


def overlaps(
    items: list[str], texts: list[str], rule: OverlapRule = OverlapRule()
) -> list[list[dict]]:
    return (
        SeedIndex(pa.array(range(len(items))), pa.array(items), rule)
        .overlaps(pa.array(texts))
        .to_pylist()
    )


def brute_force_covered_words(
    text: list[str], item: list[str], rule: OverlapRule
) -> set[int]:
    width = min(len(item), rule.window)
    max_substitutions = rule.substitutions * width // rule.window
    return {
        position
        for start in range(len(text) - width + 1 if width >= rule.min_item_words else 0)
        if any(
            sum(map(str.__ne__, text[start:], item[offset : offset + width]))
            <= max_substitutions
            for offset in range(len(item) - width + 1)
        )
        for position in range(start, start + width)
    }


@pytest.mark.parametrize("n_replaced", range(4))
def test_matches_at_most_two_substitutions_at_any_position(n_replaced):
    words = [f"w{i}" for i in range(13)]
    texts = [
        " ".join(
            "other" if position in replaced else word
            for position, word in enumerate(words)
        )
        for replaced in combinations(range(13), n_replaced)
    ]
    assert {len(matches) for matches in overlaps([" ".join(words)], texts)} == {
        n_replaced <= 2
    }


@pytest.mark.parametrize(
    "rule", [OverlapRule(), OverlapRule(9, 1, 7), OverlapRule(8, 0, 8)]
)
def test_overlaps_match_brute_force(rule):
    rng = random.Random(0)
    items, texts = (
        [rng.choices("ab", k=rng.randrange(size)) for _ in range(n)]
        for size, n in ((22, 12), (50, 40))
    )
    for text, matches in zip(
        texts,
        overlaps(list(map(" ".join, items)), list(map(" ".join, texts)), rule),
        strict=True,
    ):
        for item_id, item in enumerate(items):
            spans = [
                range(match["start"] // 2, match["end"] // 2 + 1)
                for match in matches
                if match["item_id"] == item_id
            ]
            assert {
                position for span in spans for position in span
            } == brute_force_covered_words(text, item, rule)


@pytest.mark.parametrize("max_index_bytes", [10**6, 200])
def test_edge_case_results_are_independent_of_index_partitioning(
    spark, max_index_bytes
):
    long_item = generate_text(1, 20, "fr")
    short_item = generate_text(2, 9)
    benchmark = table(
        spark,
        [(1, long_item), (1, long_item), (None, short_item), (3, None), (4, "a")],
        SCHEMA,
    )
    reformatted_item = long_item.upper().replace(" ", ",\n")
    texts = [
        *EDGE_CASE_TEXTS,
        f"😀é “{reformatted_item}” {short_item}.",
        generate_text(3, 100_000) + " " + short_item,
        long_item,
        long_item,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(EDGE_CASE_TEXTS) + [1, 2, 3, 3])
    )
    rows = find_overlaps(docs, benchmark, max_index_bytes=max_index_bytes).collect()
    assert sorted(row.doc_id or 0 for row in rows if row.contaminated) == [
        0,
        1,
        2,
        3,
        3,
    ]
    assert next(row for row in rows if row.text == "a").overlaps == [(4, 0, 1, 1)]
    multi_match_row = next(row for row in rows if row.doc_id == 1)
    assert [
        (match.item_id, multi_match_row.text[match.start : match.end], match.n_words)
        for match in multi_match_row.overlaps
    ] == [
        (None, short_item, 9),
        (1, reformatted_item, 20),
    ]
    clean_rows = drop_contaminated(
        docs, benchmark, max_index_bytes=max_index_bytes
    ).collect()
    assert [row.overlaps for row in clean_rows] == ["mine"] * (len(EDGE_CASE_TEXTS) - 1)


@pytest.mark.parametrize("size", range(1, 13))
def test_short_items_match_in_full_with_proportional_substitution_limit(size):
    words = [f"w{i}" for i in range(size)]
    for n_replaced in range(min(size, 2) + 1):
        texts = [
            " ".join(
                [
                    "so",
                    *(
                        "other" if position in replaced else word
                        for position, word in enumerate(words)
                    ),
                    "on",
                ]
            )
            for replaced in combinations(range(size), n_replaced)
        ]
        assert {len(matches) for matches in overlaps([" ".join(words)], texts)} == {
            n_replaced <= (size >= 7)
        }


def test_detects_short_items_in_large_benchmark(spark):
    benchmark = table(spark, [(1, "who wrote it"), (2, "a b c d e f g")], SCHEMA)
    docs = documents(spark, ["So, who wrote it?", "a b x d e f g", "who wrote that"])
    assert [
        row.doc_id
        for row in drop_contaminated(docs, benchmark, max_index_bytes=1).collect()
    ] == [2]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    inserted_hashes, other_hashes = np.random.default_rng(0).integers(
        0, 2**64, (2, 20_000), np.uint64
    )
    bloom_filter = sieve.BloomFilter(
        spark.createDataFrame(pa.table({"hash": inserted_hashes.view(np.int64)}))
    )
    assert (
        bloom_filter.passes(inserted_hashes).all()
        and bloom_filter.passes(other_hashes).mean() < 0.002
    )


@pytest.mark.parametrize("slot_bits", [1, sieve.MAX_SLOT_BITS])
def test_large_benchmark_needs_at_most_three_scans_even_with_saturated_bloom_filter(
    spark, monkeypatch, slot_bits
):
    monkeypatch.setattr(sieve, "MAX_SLOT_BITS", slot_bits)
    items = [generate_text(seed, 13) for seed in range(5)]
    texts = [
        f"{generate_text(-seed, seed)} {replace_random_words(items[seed % 5], seed, seed % 4)}"
        for seed in range(80)
    ]
    docs = documents(spark, texts).coalesce(1)
    benchmark = table(spark, list(enumerate(items)), SCHEMA).coalesce(1)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    actual = find_overlaps(
        docs.mapInArrow(count_rows, docs.schema), benchmark, max_index_bytes=1
    ).collect()
    assert rows_read.value <= 3 * len(texts)
    assert sum(row.contaminated for row in actual) == 60
    assert sorted(actual) == sorted(find_overlaps(docs, benchmark).collect())


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [generate_text(1, 30)]), table(spark, [], SCHEMA)
        ).count()
        == 1
    )
    assert (
        find_overlaps(
            documents(spark, []), table(spark, [(1, generate_text(1, 30))], SCHEMA)
        ).collect()
        == []
    )
    benchmark_without_seeds = table(spark, [(1, "too short"), (2, None)], SCHEMA)
    assert (
        find_overlaps(
            documents(spark, []), benchmark_without_seeds, max_index_bytes=1
        ).collect()
        == []
    )


def test_job_flags_documents_containing_benchmark_items(spark, small_dir):
    def normalize_text(row: dict) -> str:
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(map(normalize_text, read_table_rows(small_dir, "benchmark")))
    expected_ids = {
        doc["doc_id"]
        for doc in read_table_rows(small_dir, "documents")
        if any(map(normalize_text(doc).__contains__, items))
    }
    assert expected_ids and expected_ids == set(
        collect_by_doc_id(benchmark_overlaps(spark, small_dir).filter("contaminated"))
    )

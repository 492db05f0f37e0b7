import random
from fractions import Fraction
from itertools import combinations

import numpy as np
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
from wardcast.llm import near_duplicates
from wardcast.llm.components import connected_components
from wardcast.llm.count_tree import CountTree, count_vectors, is_similar
from wardcast.llm.near_duplicates import (
    _SimilarityJoin,
    drop_near_duplicates,
    duplicate_classes,
    jaccard_components,
    similar_pairs,
)
from wardcast.llm.shingle_sets import JaccardSimilarity
from wardcast.sources.scratch import ScratchDir


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_links(
    shingle_sets: list[frozenset], threshold_percent: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * (n := len(a & b)) >= threshold_percent * (len(a) + len(b) - n)
    ]


def min_component_labels(n_ids: int, edges: list[tuple[int, int]]) -> list[int]:
    labels = np.arange(n_ids)
    for edge in edges:
        labels[labels == labels[list(edge)].max()] = labels[list(edge)].min()
    return labels.tolist()


def assert_matches_brute_force(
    actual: dict, texts: list, width: int, threshold_percent: int
):
    shingle_sets = [shingles(text, width) for text in texts]
    expected = list(
        zip(
            map(len, shingle_sets),
            min_component_labels(
                len(shingle_sets), brute_force_links(shingle_sets, threshold_percent)
            ),
        )
    )
    assert [
        (actual[doc_id]["n_shingles"], actual[doc_id]["component_id"])
        for doc_id in range(len(actual))
    ] == expected


@pytest.fixture(scope="module")
def texts() -> list:
    """Return a large cluster with similarities near the threshold, a chain of edits, boilerplate and edge cases."""
    original = generate_text(1, 120)
    edit_chain = [generate_text(2, 150, "fr")]
    for step in range(15):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    variants = [
        replace_random_words(original, seed, 1 + seed % 4) for seed in range(70)
    ]
    boilerplate_texts = [
        f"{generate_text(3, 60)} {generate_text(seed, seed % 12)}"
        for seed in range(100, 130)
    ]
    long_text = generate_text(4, 30_000)
    all_texts = [
        *variants,
        *edit_chain,
        *boilerplate_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO",
        "É a",
        "é a",
        long_text,
        replace_random_words(long_text, 1, 50),
    ]
    random.Random(0).shuffle(all_texts)
    return all_texts


@pytest.mark.parametrize(
    "width, percent, options",
    [(4, 85, {}), (5, 80, {"block_weight": 12_000, "order_sample": 0})],
)
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, texts, width, percent, options
):
    clusters_df = duplicate_classes(
        documents(spark, texts), JaccardSimilarity(width, percent / 100), **options
    )
    assert_matches_brute_force(collect_by_doc_id(clusters_df), texts, width, percent)


def test_similar_pairs_returns_all_matches_between_distinct_shingle_sets(spark, texts):
    shingle_sets = [shingles(text, 5) for text in texts]
    expected = {
        pair
        for pair in brute_force_links(shingle_sets, 80)
        if all(shingle_sets.index(shingle_sets[doc_id]) == doc_id for doc_id in pair)
    }
    actual = similar_pairs(documents(spark, texts), block_weight=30_000).collect()
    assert sorted(row[:2] for row in actual) == sorted(expected)
    assert all(
        jaccard
        == len(shingle_sets[i] & shingle_sets[j])
        / len(shingle_sets[i] | shingle_sets[j])
        for i, j, jaccard in actual
    )


def test_link_counts_match_brute_force_and_include_exact_duplicates(spark, texts):
    texts = [*texts, *texts[:20]]
    degrees = np.bincount(
        np.ravel(brute_force_links([shingles(text, 5) for text in texts], 80)),
        minlength=len(texts),
    )
    docs = documents(
        spark, [*texts, texts[degrees.argmax()]], [*range(len(texts)), None]
    )
    clusters_df = duplicate_classes(docs, block_weight=30_000, count_links=True)
    assert dict(clusters_df.select("doc_id", "n_links").collect()) == dict(
        enumerate(degrees.tolist())
    ) | {None: 0}


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(14)]
    ten_shingles, eight_shingles, six_shingles = (
        " ".join(words[: size + 4]) for size in (10, 8, 6)
    )
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                ten_shingles,
                eight_shingles,
                six_shingles,
                six_shingles,
                ten_shingles,
                None,
                None,
            ],
            [5, 2, 7, 7, None, 8, 9],
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id or 0, row.id) for row in deduplicated_df.collect()) == [
        (doc_id, "mine") for doc_id in (0, 2, 7, 8, 9)
    ]


def test_shared_passage_missed_by_sampling_produces_no_candidates(spark):
    docs = documents(
        spark,
        [f"{generate_text(0, 40)} {generate_text(seed, 60)}" for seed in range(1, 200)],
    )
    with ScratchDir(spark, "test") as scratch:
        assert _SimilarityJoin(
            docs,
            JaccardSimilarity(),
            block_weight=40_000,
            order_sample=0,
            scratch=scratch,
        ).members.isEmpty()


def test_boilerplate_phrase_produces_no_candidate_cells(spark):
    def make_words(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}-{i}" for i in range(n_words))

    docs = documents(
        spark,
        [
            f"{make_words(f'stock{seed % 20}', 12)} {make_words(f'own{seed}', 200)}"
            for seed in range(100)
        ],
    )
    with ScratchDir(spark, "test") as scratch:
        assert (
            _SimilarityJoin(
                docs,
                JaccardSimilarity(),
                block_weight=400_000,
                order_sample=0,
                scratch=scratch,
            )
            ._cells()
            .isEmpty()
        )


def test_finds_pairs_at_exact_threshold_when_postings_are_partitioned(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "POSTINGS_PER_PART", 2_000)
    sizes = [(scale, size) for scale in range(1, 60) for size in (5 * scale, 4 * scale)]
    texts = [
        " ".join(f"w{scale}-{i}" for i in range(size + 4)) for scale, size in sizes
    ]
    assert_matches_brute_force(
        collect_by_doc_id(duplicate_classes(documents(spark, texts))), texts, 5, 80
    )


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    assert duplicate_classes(documents(spark, []), count_links=True).collect() == []


def test_count_tree_returns_exactly_the_pairs_passing_the_overlap_bound():
    rng = np.random.default_rng(0)
    originals = [
        rng.integers(0, 2**63, size, np.uint64) for size in rng.integers(5, 400, 30)
    ]
    hash_sets = [
        original[rng.random(len(original)) < 0.93]
        for original in originals
        for _ in range(5)
    ]
    sizes = np.array(list(map(len, hash_sets)))
    cells = rng.integers(0, 2, len(hash_sets))
    vectors = count_vectors(np.concatenate(hash_sets), sizes)
    threshold = Fraction(4, 5)
    candidate_batches = CountTree(vectors, cells, threshold).surviving_pairs(
        np.not_equal
    )
    actual = sorted(
        tuple(sorted(pair)) for batch in candidate_batches for pair in zip(*batch)
    )
    assert 0 < len(actual) < 400
    assert actual == [
        (i, j)
        for i, j in combinations(range(len(hash_sets)), 2)
        if cells[i] == cells[j]
        and is_similar(
            np.minimum(vectors[i], vectors[j]).sum(), sizes[i], sizes[j], threshold
        )
    ]


def test_connected_components_on_shuffled_chains(spark):
    ids = random.Random(1).sample(range(60), 60)
    edges = [
        (max(pair), min(pair)) for i, pair in enumerate(zip(ids, ids[1:])) if i != 40
    ]
    with ScratchDir(spark, "test") as scratch:
        actual = dict(
            connected_components(
                table(spark, edges, "id long, parent long"), scratch
            ).collect()
        )
    assert [
        actual.get(node_id, node_id) for node_id in range(60)
    ] == min_component_labels(60, edges)


def test_job_matches_brute_force(spark, small_dir):
    docs = sorted(
        read_table_rows(small_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    assert_matches_brute_force(
        collect_by_doc_id(jaccard_components(spark, small_dir)),
        [doc["text"] for doc in docs],
        4,
        85,
    )

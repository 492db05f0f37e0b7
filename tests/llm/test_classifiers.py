"""Tests for the toxicity and quality classifiers. All insults and low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import read_table_rows
from wardcast.llm import quality, toxicity
from wardcast.llm.quality import QualityModel, quality_grades
from wardcast.llm.toxicity import ToxicityModel, toxicity_scores
from wardcast.llm.training import Sample, labelled_sample

INSULTS = ("blockhead", "nincompoop", "scoundrel")
GRADES = np.array([1, 2, 4, 5])


def make_sample(texts: list[str], labels: list[int]) -> Sample:
    classes, class_indices = np.unique(labels, return_inverse=True)
    return Sample(
        pa.array(texts), class_indices, np.full(len(texts), 1 / len(texts)), classes
    )


def rude_sample() -> Sample:
    texts = [
        f"{generate_text(seed, 40)} {INSULTS[seed % 3] * (seed % 4 == 0)}"
        for seed in range(200)
    ]
    return make_sample(texts, [int(seed % 4 == 0) for seed in range(200)])


def graded_text(seed: int) -> str:
    """Generate a text of grade ``GRADES[seed % 4]``, where lower grades contain more noise."""
    return generate_text(seed, 20 + 20 * (seed % 4)) + " $$$" * (60 - 20 * (seed % 4))


def graded_sample() -> Sample:
    return make_sample(
        list(map(graded_text, range(200))), GRADES[np.arange(200) % 4].tolist()
    )


def test_subword_embeddings_generalize_to_unseen_misspellings():
    model = ToxicityModel.train(rude_sample())
    texts = [
        f"{generate_text(900, 30)} {word}"
        for word in ("blockheadd", "NINCOMPOOOP", "scoundrell", "kindly")
    ]
    assert (model.score_block(pa.array(texts)).to_numpy() >= 0.5).tolist() == [
        True,
        True,
        True,
        False,
    ]


def test_repeated_stem_in_short_texts_outweighs_incidental_use_in_long_texts():
    def generate_toxic_text(seed: int) -> str:
        return " ".join(
            [
                generate_text(seed, 60),
                *(f"grumbl{generate_text(10 * seed + i, 1)}" for i in range(6)),
            ]
        )

    clean_texts = [generate_text(seed, 60) for seed in range(150)] + [
        f"{generate_text(seed, 3_000)} grumbler" for seed in range(150, 190)
    ]
    insult_texts = [
        f"{generate_text(seed, 60)} {INSULTS[0]} {INSULTS[1]}"
        for seed in range(200, 230)
    ]
    toxic_texts = [*insult_texts, *map(generate_toxic_text, range(300, 305))]
    model = ToxicityModel.train(
        make_sample(
            clean_texts + toxic_texts, [0] * len(clean_texts) + [1] * len(toxic_texts)
        )
    )
    unseen_texts = [
        *map(generate_toxic_text, range(400, 420)),
        *(f"{generate_text(seed, 3_000)} grumbler" for seed in range(500, 505)),
    ]
    assert (model.score_block(pa.array(unseen_texts)).to_numpy() >= 0.5).tolist() == [
        True
    ] * 20 + [False] * 5


def test_score_is_softmax_of_mean_embedding():
    rng = np.random.default_rng(0)
    buckets = np.arange(1 << toxicity.BUCKET_BITS)
    counts = toxicity._SubwordBags(pa.array(["ab ab"])).counts(buckets)
    assert counts.values.tolist() == [2] * len(["<ab", "ab>", "<ab>"])
    model = ToxicityModel(
        counts.columns,
        rng.normal(size=(3, 4)),
        rng.normal(size=(4, 2)),
        rng.normal(size=2),
    )
    exp_logits = np.exp(
        model.embeddings.sum(axis=0)
        / len(["<ab", "ab>", "<ab>", "<c>"])
        @ model.weights
        + model.biases
    )
    assert model.score_block(pa.array(["Ab, c"])).to_pylist() == pytest.approx(
        [exp_logits[1] / exp_logits.sum()]
    )


def test_grades_and_tail_probabilities_are_monotonic_on_unseen_texts():
    model = QualityModel.train(graded_sample())
    texts = pa.array(list(map(graded_text, range(400, 440))))
    assert (np.diff(model.thresholds) > 0).all()
    assert model.grade_block(texts, 4).field("expected").to_numpy() == pytest.approx(
        np.tile(GRADES, 10), abs=0.4
    )
    tail_probs = np.array(
        [
            model.grade_block(texts, grade).field("tail").to_numpy()
            for grade in range(1, 7)
        ]
    )
    assert (
        (tail_probs[0] == 1).all()
        and (np.diff(tail_probs, axis=0) <= 0).all()
        and (tail_probs[-1] == 0).all()
    )
    assert (tail_probs[3] >= 0.5).tolist() == [False, False, True, True] * 10


@pytest.mark.parametrize(
    "module, model, sample",
    [(toxicity, ToxicityModel, rude_sample), (quality, QualityModel, graded_sample)],
)
def test_gradients_match_finite_differences(monkeypatch, module, model, sample):
    def check_gradient(objective, initial_params, max_steps):
        params, direction = np.random.default_rng(0).normal(
            0, 0.05, (2, len(initial_params))
        )
        loss_delta = (
            objective(params + 1e-4 * direction)[0]
            - objective(params - 1e-4 * direction)[0]
        )
        assert loss_delta / 2e-4 == pytest.approx(
            objective(params)[1] @ direction, rel=1e-4
        )
        return initial_params

    monkeypatch.setattr(module, "descend", check_gradient)
    model.train(sample())


def test_sample_is_size_limited_balanced_and_reweighted(spark):
    texts = (
        [generate_text(seed, 10) for seed in range(200)]
        + [generate_text(0, 10)] * 50
        + ["x" * 9_000]
    )
    labels = table(
        spark,
        [(doc_id, int(0 < doc_id <= 20)) for doc_id in range(251)]
        + [(None, 1), (7, None)],
        "doc_id long, label int",
    )
    sample = labelled_sample(
        documents(spark, texts), labels, max_examples=30, max_bytes=5_000
    )
    assert len(set(sample.texts.to_pylist())) == 30 and 8 <= sample.labels.sum() <= 20
    assert sample.weights @ sample.labels == pytest.approx(20 / 201)
    assert (
        0
        < len(
            "".join(
                labelled_sample(
                    documents(spark, texts), labels, 30, 500
                ).texts.to_pylist()
            )
        )
        <= 500
    )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(1, 0)],
        [(0, 0), (1, 1)],
        [(0, 0), (4, 1), (4, 1), (7, 0), (3, None), (None, 1)],
    ],
)
def test_edge_case_rows_and_sparse_labels_produce_valid_scores(spark, labels):
    docs = with_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_TEXTS, "a", generate_text(1, 100_000)],
            [*range(len(EDGE_CASE_TEXTS)), 4, None],
        )
    )
    toxicity_model = ToxicityModel.fit(
        docs, table(spark, labels, "doc_id long, toxic int")
    )
    quality_model = QualityModel.fit(
        docs, table(spark, labels, "doc_id long, grade int")
    )
    rows = quality_model.transform(
        toxicity_model.transform(docs), min_grade=1
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    for row in rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        assert 0 <= row.tail_probability <= 1 and row.keep == (
            row.tail_probability >= 0.5
        )
        assert 0 <= row.expected_grade <= 1
    assert [row.tail_probability for row in rows[:3]] == [0, 0, 0]
    assert (
        quality_model.transform(
            toxicity_model.transform(documents(spark, [])), 1
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "job, guess, label",
    [(toxicity_scores, "predicted", "toxic"), (quality_grades, "keep", "quality")],
)
def test_jobs_are_accurate_on_held_out_labels(spark, medium_dir, job, guess, label):
    predictions = collect_by_doc_id(job(spark, medium_dir))
    held_out = [
        row
        for row in read_table_rows(medium_dir, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert len(predictions) == len(read_table_rows(medium_dir, "documents"))
    assert (
        np.mean([predictions[row["doc_id"]][guess] == row[label] for row in held_out])
        > 0.95
    )

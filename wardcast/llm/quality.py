"""Document quality scoring using ordinal regression with a cumulative logit link (McCullagh, 1980).

A linear model maps a text's hashed features to a score, and ordered thresholds divide the scores into grades:
P(grade >= g) = sigmoid(weights . features - threshold of g). All grades share the weights, so the tail
probabilities never cross, and rare grades benefit from the training examples of other grades.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wardcast.llm.arrays import mix64, lengths_to_offsets, run_start_mask
from wardcast.llm.stored_models import StorableModel
from wardcast.llm.tables import held_out, read_corpus_table, read_documents
from wardcast.llm.texts import Words, map_texts, text_blocks
from wardcast.llm.training import Sample, SparseRows, descend, labelled_sample, sigmoid

JUNK, TOXIC, CLEAN = range(3)

WORD_BITS = 16
REPEAT_WIDTHS = (1, 2, 5)

_SHAPE_BITS = 12
_N_FEATURES = (1 << WORD_BITS) + (1 << _SHAPE_BITS) + len(REPEAT_WIDTHS) + 1

# Byte classes for word shapes: lowercase, uppercase, digit and non-ASCII bytes each map to a single value.
_LOOKS = np.minimum(np.arange(256, dtype=np.uint32), 128)
for _alike in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
    _LOOKS[list(_alike.encode())] = ord(_alike[0])


def text_features(texts: pa.Array) -> SparseRows:
    """Return relative frequencies of hashed words, word shapes and repeated n-grams, plus 1 / word count."""
    words = Words.between_spaces(texts)
    classes = _LOOKS.take(words.letters())
    offsets = lengths_to_offsets(words.lengths)
    shapes = (
        classes[offsets[:-1]] << 16
        | classes[offsets[1:] - 1] << 8
        | np.log2(words.lengths).astype(np.uint32)
    )
    shape_columns = (1 << WORD_BITS) + (
        mix64(shapes.astype(np.uint64)) >> 64 - _SHAPE_BITS
    ).view(np.int64)
    entries = [
        (words.owners, (words.hashes >> 64 - WORD_BITS).view(np.int64)),
        (words.owners, shape_columns),
    ]
    extra_features = [
        *(_find_repeated_ngrams(words, n) for n in REPEAT_WIDTHS),
        np.arange(len(texts)),
    ]
    for column, rows in enumerate(extra_features, _N_FEATURES - len(extra_features)):
        entries.append((rows, np.full(len(rows), column)))
    rows, columns = map(np.concatenate, zip(*entries))
    return SparseRows.counting(rows, columns, len(texts)).divided(
        np.maximum(words.counts, 1)
    )


def _find_repeated_ngrams(words: Words, width: int) -> np.ndarray:
    """Return the text index of each ``width``-word n-gram that already occurred in the same text."""
    hashes, starts = words.shingles(width)
    ngram_keys = np.sort(words.owners[starts] << 40 | (hashes >> 24).view(np.int64))
    return ngram_keys[~run_start_mask(ngram_keys)] >> 40


@dataclass(frozen=True)
class QualityModel(StorableModel):
    """Ordinal model with ascending ``grades``, ``thresholds`` between adjacent grades, and shared ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        max_examples: int = 6_000,
        max_bytes: int = 32 << 20,
        **settings,
    ) -> "QualityModel":
        """Fit the model on the ``text`` of documents whose ``doc_id`` has an integer ``grade`` in ``ratings``.

        Training uses a sample of at most ``max_examples`` untruncated texts and ``max_bytes``, balanced across
        grades and reweighted to the true grade distribution. ``settings`` are passed to ``train``.
        """
        labels = ratings.select("doc_id", col("grade").alias("label"))
        return cls.train(
            labelled_sample(docs, labels, max_examples, max_bytes), **settings
        )

    @classmethod
    def train(
        cls, sample: Sample, penalty: float = 0.003, max_steps: int = 80
    ) -> "QualityModel":
        """Maximise the L2-penalised likelihood. Thresholds are parameterised by log gaps to keep them ordered."""
        n_thresholds = max(0, len(sample.classes) - 1)
        if not n_thresholds:
            return cls(sample.classes, np.zeros(0), np.zeros(_N_FEATURES))
        features = SparseRows.stacked(
            [text_features(sample.texts[block]) for block in text_blocks(sample.texts)]
        )
        ridge = penalty / len(sample.labels)

        def build_model(params: np.ndarray) -> "QualityModel":
            first_threshold, log_gaps, weights = np.split(params, [1, n_thresholds])
            return cls(
                sample.classes,
                np.cumsum(np.append(first_threshold, np.exp(log_gaps))),
                weights,
            )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = build_model(params)
            row_indices = np.arange(len(sample.labels))
            tails = model._tails(features)
            p_at_least = tails[row_indices, sample.labels]
            p_above = tails[row_indices, sample.labels + 1]
            likelihood = np.maximum(p_at_least - p_above, np.finfo(float).tiny)
            lower_slope, upper_slope = (
                sample.weights * tail * (1 - tail) / likelihood
                for tail in (p_at_least, p_above)
            )
            threshold_grad = (
                np.bincount(sample.labels, lower_slope)[1:]
                - np.bincount(sample.labels, upper_slope)[:-1]
            )
            gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
                1, np.diff(model.thresholds)
            )
            weight_grad = features.transposed_times(
                sample.weights * (p_at_least + p_above - 1), _N_FEATURES
            )
            loss = ridge * model.weights @ model.weights / 2 - sample.weights @ np.log(
                likelihood
            )
            return loss, np.append(gap_grad, weight_grad + ridge * model.weights)

        return build_model(
            descend(objective, np.zeros(n_thresholds + _N_FEATURES), max_steps)
        )

    def transform(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Add or replace the ``expected_grade``, ``tail_probability`` and ``keep`` columns, using only ``text``.

        ``tail_probability`` is P(grade >= ``min_grade``), and ``keep`` is true if it is at least
        ``min_probability``. Null or blank texts get the lowest grade and a tail probability of 0. A model fitted
        without any ratings assigns all other texts ``min_grade`` with a tail probability of 1.
        """
        scores = map_texts(
            "text",
            partial(self.grade_block, min_grade=min_grade),
            "expected double, tail double",
        )
        return docs.withColumns(
            {
                "expected_grade": scores["expected"],
                "tail_probability": scores["tail"],
                "keep": scores["tail"] >= min_probability,
            }
        )

    def grade_block(self, texts: pa.Array, min_grade: int) -> pa.Array:
        features = text_features(texts)
        has_words = features.lengths > 1
        grades = self.grades if len(self.grades) else np.array([min_grade])
        tails = self._tails(features)
        tails[~has_words, 1:] = 0
        expected = -np.diff(tails) @ grades
        tail = tails[:, grades.searchsorted(min_grade)] * has_words
        return pa.StructArray.from_arrays([expected, tail], ["expected", "tail"])

    def _tails(self, features: SparseRows) -> np.ndarray:
        """Return P(grade >= g) for each text (row) and grade g (column), with a trailing column of zeros."""
        return sigmoid(
            features.times(self.weights)[:, None]
            - np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade documents on a scale of junk (0), readable but toxic (1) and clean (2), flagging non-junk as ``keep``."""
    docs = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    readable_grade = when(col("toxic") == 1, TOXIC).otherwise(CLEAN)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, readable_grade)
    model = QualityModel.fit(
        docs, labels.filter(~held_out()).select("doc_id", grade.alias("grade"))
    )
    graded = model.transform(docs, min_grade=TOXIC)
    return graded.select(
        "doc_id",
        held_out().alias("held_out"),
        "expected_grade",
        "tail_probability",
        "keep",
    )

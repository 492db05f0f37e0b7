"""fastText-style toxicity classifier: a linear softmax over averaged subword embeddings (Joulin et al., 2017).

Words are represented by their character n-grams, so an unseen misspelling still shares most of its
embeddings with the word it obfuscates. The embeddings and softmax layer are trained jointly.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wardcast.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_segment_ids,
    segment_sums,
    concat_ranges,
)
from wardcast.llm.stored_models import StorableModel
from wardcast.llm.tables import held_out, read_corpus_table, read_documents
from wardcast.llm.texts import Words, flat_bytes, map_texts, text_blocks
from wardcast.llm.training import Sample, SparseRows, descend, labelled_sample, sigmoid

SUBWORD_SIZES = range(3, 7)
BUCKET_BITS = 21

_SCORING_BLOCK_BYTES = 2 << 20

# A discriminative subword makes up about 1/1000 of its text. Training uses this unit to keep steps well scaled.
_EMBEDDING_UNIT = 1000.0


class _SubwordBags:
    """Hashed subwords for a block of texts, computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        self._words = Words.normalised(texts)
        vocabulary, self._places = self._words.distinct()
        delimited = pc.binary_join_element_wise(
            "<", vocabulary.cast(pa.string()), ">", ""
        )
        code_points = np.frombuffer(
            flat_bytes(delimited)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(delimited).to_numpy()
        remaining_chars = np.repeat(lengths, lengths) - concat_ranges(0, lengths)
        padded = np.append(code_points, np.zeros(SUBWORD_SIZES[-1], np.uint64))
        hashes = np.uint64(0)
        buckets = np.empty((len(code_points), len(SUBWORD_SIZES)), np.int32)
        for size in range(1, SUBWORD_SIZES.stop):
            hashes = mix64(
                hashes * GOLDEN_RATIO_64 + padded[size - 1 :][: len(code_points)]
            )
            if size in SUBWORD_SIZES:
                buckets[:, size - SUBWORD_SIZES.start] = hashes >> 64 - BUCKET_BITS
        self._buckets = buckets[remaining_chars[:, None] >= np.array(SUBWORD_SIZES)]
        self._per_word = sum(
            np.maximum(lengths - size + 1, 0) for size in SUBWORD_SIZES
        ).astype(np.int64)
        self.sizes = np.maximum(self._by_text(self._per_word), 1)

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average ``bucket_values`` over the subwords of each text."""
        return (
            self._by_text(
                segment_sums(
                    bucket_values.take(self._buckets), self._per_word, np.float64
                )
            )
            / self.sizes
        )

    def counts(self, bucket_to_column: np.ndarray) -> SparseRows:
        """Return a sparse matrix of subword counts per text, skipping buckets mapped to -1."""
        columns = bucket_to_column.take(self._buckets)
        features_per_word = segment_sums(columns >= 0, self._per_word, np.int64)
        lengths = features_per_word[self._places]
        indices = concat_ranges(
            (np.cumsum(features_per_word) - features_per_word)[self._places], lengths
        )
        return SparseRows.counting(
            np.repeat(self._words.owners, lengths),
            columns[columns >= 0][indices],
            len(self.sizes),
        )

    def _by_text(self, word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values.take(self._places), self._words.counts)


@dataclass(frozen=True)
class ToxicityModel(StorableModel):
    """Subword ``embeddings`` for selected hash ``buckets``, plus the softmax layer's ``weights`` and ``biases``.

    Subwords in any other bucket map to the zero vector.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 6_000,
        max_bytes: int = 32 << 20,
        **settings,
    ) -> "ToxicityModel":
        """Fit on the ``text`` of documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

        Training uses a sample of at most ``max_examples`` untruncated texts and ``max_bytes`` in total,
        class-balanced if there are enough toxic examples. ``settings`` are passed to ``train``.
        """
        valid_labels = labels.select(
            "doc_id", col("toxic").cast("int").alias("label")
        ).filter("label IN (0, 1)")
        return cls.train(
            labelled_sample(docs, valid_labels, max_examples, max_bytes), **settings
        )

    @classmethod
    def train(
        cls,
        sample: Sample,
        max_subwords: int = 2048,
        dimensions: int = 8,
        penalty: float = 0.1,
        max_steps: int = 150,
    ) -> "ToxicityModel":
        """Minimise cross-entropy jointly over the embeddings and the softmax layer.

        Only the ``max_subwords`` most discriminative subwords get embeddings, and those with weaker evidence
        are regularised more strongly. If a class is missing, the model predicts a constant smoothed prior.
        """
        if len(sample.classes) < 2:
            counts = np.bincount(sample.classes[sample.labels], minlength=2) + np.array(
                [1.0, 0.5]
            )
            return cls(
                np.zeros(0, np.int64),
                np.zeros((0, dimensions)),
                np.zeros((dimensions, 2)),
                np.log(counts),
            )
        buckets, scales = _select_discriminative_subwords(sample, max_subwords)
        bucket_to_column = np.full(1 << BUCKET_BITS, -1, np.int32)
        bucket_to_column[buckets] = np.arange(len(buckets))
        blocks = (
            _SubwordBags(sample.texts[block]) for block in text_blocks(sample.texts)
        )
        term_freqs = SparseRows.stacked(
            [bags.counts(bucket_to_column).divided(bags.sizes) for bags in blocks]
        )
        scales, l2 = _EMBEDDING_UNIT * scales[:, None], penalty / len(sample.labels)

        def unpack(params: np.ndarray) -> "ToxicityModel":
            raw_embeddings, weights, biases = np.split(
                params, [len(buckets) * dimensions, -2]
            )
            return cls(
                buckets,
                scales * raw_embeddings.reshape(-1, dimensions),
                weights.reshape(dimensions, 2),
                biases,
            )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = unpack(params)
            margins = (
                term_freqs.times(model._margins()) + model.biases[1] - model.biases[0]
            )
            loss = sample.weights @ (np.logaddexp(0, margins) - sample.labels * margins)
            errors = sample.weights * (sigmoid(margins) - sample.labels)
            subword_grad = np.outer(
                term_freqs.transposed_times(errors, len(buckets)), [-1, 1]
            )
            grad = np.append(
                scales * (subword_grad @ model.weights.T),
                model.embeddings.T @ subword_grad,
            )
            coefs = params[:-2]
            return loss + l2 * coefs @ coefs / 2, np.append(
                grad + l2 * coefs, errors.sum() * np.array([-1, 1])
            )

        initial_weights = np.random.default_rng(0).normal(
            0, dimensions**-0.5, 2 * dimensions
        )
        initial_params = np.concatenate(
            [np.zeros(len(buckets) * dimensions), initial_weights, np.zeros(2)]
        )
        return unpack(descend(objective, initial_params, max_steps))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Nulls and texts without words are scored on the biases alone."""
        return map_texts(text, self.score_block, "double", _SCORING_BLOCK_BYTES)

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` and ``predicted`` (1 if score >= 0.5) columns, using only ``text``."""
        return docs.withColumn("score", self.score()).withColumn(
            "predicted", (col("score") >= 0.5).cast("int")
        )

    def score_block(self, texts: pa.Array) -> pa.Array:
        bucket_margins = np.zeros(1 << BUCKET_BITS, np.float32)
        bucket_margins[self.buckets] = self._margins()
        return pa.array(
            sigmoid(
                _SubwordBags(texts).means(bucket_margins)
                + self.biases[1]
                - self.biases[0]
            )
        )

    def _margins(self) -> np.ndarray:
        """Return each embedding's contribution to the toxic log-odds. The linear layer commutes with averaging."""
        return self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])


def _select_discriminative_subwords(
    sample: Sample, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets whose usage differs most between the classes, each with a scale factor of at most 1.

    Buckets are ranked by the absolute log ratio of their per-text usage. The score is discounted when the
    log-likelihood ratio is below the maximum expected by chance across this many subwords.
    """
    usage = _subword_usage_by_class(sample)
    seen_buckets = np.flatnonzero(usage.any(axis=0))
    usage = usage[:, seen_buckets]
    class_sizes = np.bincount(sample.labels)[:, None]
    expected = usage.sum(axis=0) * class_sizes / class_sizes.sum()
    llr = (usage * np.log(np.where(usage > 0, usage / expected, 1))).sum(axis=0)
    rates = usage / class_sizes + 1 / class_sizes.sum()
    scores = (
        np.abs(np.log(rates[1] / rates[0]))
        * np.minimum(llr / np.log(len(seen_buckets) + 2), 1) ** 2
    )
    top_indices = np.argsort(-scores, kind="stable")[:limit]
    return seen_buckets[top_indices], scores[top_indices] / scores.max(
        initial=np.finfo(float).tiny
    )


def _subword_usage_by_class(sample: Sample) -> np.ndarray:
    """Sum sublinear term frequencies by class and subword bucket.

    A stem that recurs within a text is a stronger signal than a single occurrence, but counts are log-scaled so
    that no single text dominates. Long texts match many subwords by chance, so are scaled to the median length.
    """
    lengths = np.maximum(pc.binary_length(sample.texts).to_numpy(), 1)
    length_scales = np.minimum(np.median(lengths) / lengths, 1).astype(np.float32)
    all_buckets = np.arange(1 << BUCKET_BITS, dtype=np.int32)
    usage = np.zeros((2, len(all_buckets)), np.float32)
    for block in text_blocks(sample.texts):
        counts = _SubwordBags(sample.texts[block]).counts(all_buckets)
        text_indices = block.start + lengths_to_segment_ids(counts.lengths)
        flat_indices = sample.labels[text_indices] << BUCKET_BITS | counts.columns
        np.add.at(
            usage.reshape(-1),
            flat_indices,
            np.log2(1 + counts.values * length_scales[text_indices]),
        )
    return usage


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained on the labels that are not held out."""
    docs = read_documents(spark, data_dir)
    model = ToxicityModel.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    )
    return model.transform(docs).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )

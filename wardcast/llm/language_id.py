"""Language identification using unigram models marginalised over segmentations.

All languages share one fixed public vocabulary of byte-level subwords, each with its own subword
probabilities. A text's likelihood is summed over all segmentations with the forward algorithm, so no
language is scored on another's best segmentation. Subwords never cross word boundaries, which lets a
task score each distinct word once.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from wardcast.functions.draws import hash_uniform
from wardcast.llm.arrays import segment_sums, concat_ranges, struct_array
from wardcast.llm.segmentation import MAX_WORD_BYTES, Vocabulary
from wardcast.llm.stored_models import StorableModel
from wardcast.llm.tables import held_out, read_documents, resolve_tokenizer_path
from wardcast.llm.texts import (
    Words,
    binary_array,
    dictionary_encode,
    flat_bytes,
    map_texts,
    text_blocks,
    to_valid_utf8,
)
from wardcast.session import distribute_package
from wardcast.sources.scratch import ScratchDir

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"

_BLOCK_BYTES = 4 << 20

# Weight of the uniform distribution mixed into each language's model, so that no subword has zero probability.
_SMOOTHING = 1e-3


class LanguageIdentifier(StorableModel):
    """A language classifier holding subword probabilities (one column per language) and document-share priors."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        languages: Sequence[str],
        probabilities: np.ndarray,
        priors: np.ndarray,
    ):
        self.vocabulary = vocabulary
        self.languages = list(languages)
        self._weights = vocabulary.weights(probabilities)
        self._log_priors = np.log(priors)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary: Vocabulary,
        documents_per_language: int = 5_000,
        iterations: int = 3,
        max_languages: int = 256,
    ) -> "LanguageIdentifier":
        """Fit on ``text`` and ``lang`` by expectation maximisation, running one job over word counts per iteration.

        A language with more than ``documents_per_language`` documents is downsampled by hash to about
        that many. The sample is deduplicated, and rows with a null text or language are ignored. Raises
        ``ValueError`` if there are more than ``max_languages`` languages, which bounds the model size.
        """
        labelled_df = docs.filter(
            col("lang").isNotNull() & col("text").isNotNull()
        ).select("lang", "text")
        doc_counts = dict(
            sorted(
                labelled_df.groupBy("lang").count().limit(max_languages + 1).collect()
            )
        )
        if len(doc_counts) > max_languages:
            raise ValueError(
                f"there are more than {max_languages} languages; raise max_languages if that is right"
            )
        priors = np.array(list(doc_counts.values())) / max(1, sum(doc_counts.values()))
        uniform = np.full(
            (len(vocabulary.pieces), len(doc_counts)), 1 / len(vocabulary.pieces)
        )
        model = cls(vocabulary, doc_counts, uniform, priors)
        if not doc_counts:
            return model

        lang_idx = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast("int")
        sample_rates = lit(
            [documents_per_language / n_docs for n_docs in doc_counts.values()]
        )
        sample_df = labelled_df.filter(
            hash_uniform(["text"], "language sample", 0) < sample_rates[lang_idx]
        ).distinct()
        distribute_package(docs.sparkSession)
        with ScratchDir(docs.sparkSession, "language-words") as scratch:
            word_counts = scratch.store(
                sample_df.select(
                    lang_idx.alias("language"), to_valid_utf8("text").alias("text")
                )
                .mapInArrow(_count_words, "language int, word binary, n long")
                .groupBy("language", "word")
                .agg(F.sum("n").alias("n"))
            )
            for _ in range(iterations):
                counts = model._expected_counts(word_counts) + uniform
                model = cls(
                    vocabulary,
                    doc_counts,
                    (1 - _SMOOTHING) * counts / counts.sum(0) + _SMOOTHING * uniform,
                    priors,
                )
        return model

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of ``lang_pred`` and ``score``, the posterior probability of that language.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties are broken alphabetically.
        """
        return map_texts(
            text, self.predict_block, "lang_pred string, score double", _BLOCK_BYTES
        )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``lang_pred`` and ``score`` columns, based only on each row's ``text``."""
        prediction = self.predict()
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.65,
        target_languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Filter to rows predicted as one of ``target_languages`` (default: any) with at least ``min_score``.

        Rows are returned unchanged. A model with no languages cannot score texts, so it keeps all that have a letter.
        """
        if not self.languages:
            return docs.filter(col("text").rlike(r"\p{L}"))
        prediction = self.predict()
        accepted = [
            language
            for language in target_languages or self.languages
            if language != UNDETERMINED
        ]
        return docs.filter(
            prediction["lang_pred"].isin(accepted) & (prediction["score"] >= min_score)
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each text (row) under each language (column)."""
        words, word_indices, n_words = _split_words(texts)
        word_log_probs = self.vocabulary.log_likelihoods(words, self._weights)
        return np.stack(
            [
                segment_sums(column.take(word_indices), n_words)
                for column in word_log_probs.T
            ],
            axis=1,
        )

    def predict_block(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            return struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        log_joint = self.log_likelihoods(texts) + self._log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return struct_array(
            lang_pred=pc.if_else(
                has_letter,
                pa.array(self.languages).take(log_joint.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, posterior, 0.0),
        )

    def _to_arrays(self) -> dict[str, np.ndarray]:
        subword_bytes, offsets = flat_bytes(pa.array(self.vocabulary.pieces))
        return {
            "letters": subword_bytes,
            "piece_lengths": np.diff(offsets),
            "languages": np.array(self.languages, str),
            "probabilities": self.vocabulary.probabilities(self._weights),
            "priors": np.exp(self._log_priors),
        }

    @classmethod
    def _from_arrays(cls, **arrays: np.ndarray) -> "LanguageIdentifier":
        vocabulary = Vocabulary(
            binary_array(arrays["letters"], arrays["piece_lengths"]).to_pylist()
        )
        return cls(
            vocabulary,
            arrays["languages"].tolist(),
            arrays["probabilities"],
            arrays["priors"],
        )

    def _expected_counts(self, word_counts: DataFrame) -> np.ndarray:
        model_bc = word_counts.sparkSession.sparkContext.broadcast(
            (self.vocabulary, self._weights)
        )
        totals = (
            word_counts.mapInArrow(
                partial(_count_subwords, model=model_bc), "cell long, n double"
            )
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        model_bc.destroy()
        counts = np.zeros_like(self._weights[:-1])
        counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
        return counts


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words (runs of letters), each occurrence's index into them, and the word count per text.

    A word longer than ``MAX_WORD_BYTES`` is split into several rather than truncated.
    """
    words = Words.normalised(texts, digits=False)
    n_parts = -(-words.lengths // MAX_WORD_BYTES)
    lengths = np.minimum(
        np.repeat(words.lengths, n_parts) - MAX_WORD_BYTES * concat_ranges(0, n_parts),
        MAX_WORD_BYTES,
    )
    return *dictionary_encode(binary_array(words.letters(), lengths)), segment_sums(
        n_parts, words.counts
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _group_by_language(batches):
        for block in text_blocks(batch["text"], _BLOCK_BYTES):
            words, indices, _ = _split_words(batch["text"][block])
            languages = np.full(len(words), language, np.int32)
            yield pa.record_batch(
                {
                    "language": languages,
                    "word": words.cast(pa.binary()),
                    "n": np.bincount(indices),
                }
            )


def _count_subwords(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    vocabulary, weights = model.value
    counts = np.zeros_like(weights[:-1])
    for language, batch in _group_by_language(batches):
        language_weights = np.ascontiguousarray(weights[:, language])
        counts[:, language] += vocabulary.expected_counts(
            batch["word"], batch["n"].to_numpy(), language_weights
        )
    flat_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": flat_indices, "n": counts.flat[flat_indices]})


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            yield language, batch.filter(pc.equal(batch["language"], language))


def fit_on_training_folds(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> LanguageIdentifier:
    """Fit a language identifier with the multilingual vocabulary, excluding held-out documents."""
    vocabulary = Vocabulary.from_ranks(
        resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir)
    )
    return LanguageIdentifier.fit(docs.filter(~held_out()), vocabulary)


def language_predictions(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict every document's language with a model fitted on an 80% training split."""
    docs = read_documents(spark, data_dir)
    predictions_df = fit_on_training_folds(docs, tokenizer_dir).transform(docs)
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )

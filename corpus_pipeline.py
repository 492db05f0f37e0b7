"""Corpus pipeline from raw documents to token ids: language filtering, deduplication, decontamination,
PII redaction and tokenization.

Each stage takes the session, the previous stage's output and the data directory. All stages but the
last preserve the input columns, including any extra ones, and empty input produces empty output.

Stages that pass text to Python limit the Arrow batch size, unless the session already sets its own limit.
Because stages are evaluated lazily, they cannot restore that setting themselves; only ``run`` restores it.
"""

from pyspark.sql import DataFrame, SparkSession

from wardcast.llm import (
    bpe,
    decontamination,
    language_id,
    near_duplicates,
    personal_data,
)
from wardcast.llm.tables import (
    read_corpus_table,
    repartition_if_small,
    resolve_tokenizer_path,
)
from wardcast.llm.texts import get_batch_size_config
from wardcast.session import settings
from wardcast.sources import folders
from wardcast.sources.stored_table import StoredTable


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no language with probability >= 0.65.

    The language model is trained on the ``lang`` column.
    """
    _limit_arrow_batch_size(spark)
    docs = repartition_if_small(docs)
    return language_id.fit_on_training_folds(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id from each cluster.

    Clusters consist of duplicate rows and of documents connected by a Jaccard similarity of at least 0.8
    on five-word shingles. Rows with a null id or no words never match other rows.
    """
    _limit_arrow_batch_size(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that match a 13-word window of a benchmark item with at most two substitutions.

    Rows with null text are kept.
    """
    _limit_arrow_batch_size(spark)
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )


def hide_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Redact PII and the words that reveal it. No rows are dropped, and texts without PII are unchanged."""
    return personal_data.replace_texts(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens``, packed ``token_ids`` and ``decoded`` text.

    Null text produces no tokens.
    """
    _limit_arrow_batch_size(spark)
    encoded = bpe.encode(
        docs, resolve_tokenizer_path(bpe.TOKENIZER_FILE), with_decoded=True
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "decoded")


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_overlaps),
    ("personal_data", hide_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each stage's output as Parquet.

    Pass the ``output_dir`` of an interrupted run to resume after its last completed stage.
    """
    output_root = folders.resolve_output_dir(spark, "corpus", output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    with settings(spark, get_batch_size_config(spark)):
        for name, stage in STAGES:
            table = StoredTable(spark, f"{output_root}/{name}")
            if not table.exists():
                table.replace(stage(spark, docs, sf_dir))
            docs = table.read()
    return docs


def funnel(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Return the number of documents kept and dropped by each completed stage in ``output_dir``."""
    n_input = read_corpus_table(spark, data_dir, "documents").count()
    report = []
    for step, (name, _) in enumerate(STAGES, 1):
        table = StoredTable(spark, f"{output_dir}/{name}")
        if not table.exists():
            break
        n_output = table.read().count()
        report.append((step, name, n_output, n_input - n_output))
        n_input = n_output
    return spark.createDataFrame(
        report, "step int, stage string, n_kept long, n_dropped long"
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    for key, value in get_batch_size_config(spark).items():
        spark.conf.set(key, value)

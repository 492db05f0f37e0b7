"""Helpers for building small test corpora. All texts, names, addresses and numbers in these tests are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing ly wh sh ou".split(),
    "de": "sch ein ung keit ver ge zu ü ä ß pf tz lich ie".split(),
    "fr": "eau é è ou ment ier que elle aux oi ç ê tre".split(),
    "ru": "ст но ов ра ен ко про ть ли жи ще".split(),
}

# Inputs every operator must handle: null, blank, no letters, very short, non-BMP characters, one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "123 ... !!!",
    "a",
    "\x00",
    "😀 𝒳é́ İΣ",
    "x" * 5_000,
]

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "row score spans text_key id tile label count n overlaps matches kept data decoded keep col".split()


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return table(spark, rows, "doc_id long, text string")


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]}
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}

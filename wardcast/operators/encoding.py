"""Index categories by frequency, and assemble one-hot blocks and numeric columns into feature vectors."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, Self, get_args

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    get,
    lit,
    map_from_arrays,
    raise_error,
    row_number,
    try_element_at,
)

from wardcast.functions.recoding import collection_literal, concat_matching_names
from wardcast.functions.rows import quoted
from wardcast.functions.vectors import PACKING_METADATA_KEY, one_hot

# How to handle a null or unseen category: raise an error, return a null vector, or use an extra slot
# at the end of its one-hot block.
UnseenCategoryPolicy = Literal["error", "null", "keep"]

# Each category adds a slot to every vector. A higher cardinality means an ID column was treated as categorical.
MAX_CATEGORIES = 100_000


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per non-null value, with ``keep``, ``column_name`` and ``category`` as a string."""
    string_df = df.select(*keep, *[col(name).cast("string") for name in columns])
    unpivoted_df = string_df.unpivot(
        list(keep), list(columns), "column_name", "category"
    )
    return unpivoted_df.filter(col("category").isNotNull())


def rank_categories(counts_df: DataFrame) -> DataFrame:
    """Add a zero-based ``category_index`` per column by descending ``n_rows``, with ties in code point order."""
    frequency_window = Window.partitionBy("column_name").orderBy(
        desc("n_rows"), "category"
    )
    return counts_df.withColumn(
        "category_index", row_number().over(frequency_window) - 1
    )


def index_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count and rank the values of all the given columns in a single pass."""
    combination_counts = df.groupBy(*columns).agg(count("*").alias("n_rows"))
    grouped = unpivot_categories(combination_counts, columns, keep=["n_rows"]).groupBy(
        "column_name", "category"
    )
    return rank_categories(grouped.agg(F.sum("n_rows").alias("n_rows")))


def assemble_features(
    leading: Sequence[str], blocks: Sequence[Column], trailing: Sequence[str]
) -> Column:
    """Concatenate leading numeric columns, blocks and trailing numeric columns. Null if any block is null."""

    def to_double_array(columns: Sequence[str]) -> Column:
        # A lambda keeps this wide projection out of whole-stage code generation, which would turn it
        # into a method too long for the JIT compiler.
        return F.transform(array(*columns), lambda x: x.cast("double"))

    return concat(to_double_array(leading), *blocks, to_double_array(trailing))


@dataclass(frozen=True)
class Vocabulary:
    """The known categories of each column, in index order, with one entry per vector slot."""

    categories: dict[str, list[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_categories: int = MAX_CATEGORIES
    ) -> Self:
        """Index the values of ``columns`` by frequency. Raise if there are more than ``max_categories``."""
        return cls.from_table(index_categories(df, columns), max_categories)

    @classmethod
    def from_table(
        cls, indexed_df: DataFrame, max_categories: int = MAX_CATEGORIES
    ) -> Self:
        """Build a vocabulary from the output of ``index_categories``, or a stored copy of it."""
        entries = indexed_df.select("column_name", "category_index", "category").take(
            max_categories + 1
        )
        if len(entries) > max_categories:
            raise ValueError(
                f"more than {max_categories} categories are too many for one-hot vectors"
            )
        categories: dict[str, list[str]] = {}
        for column, _, category in sorted(entries):
            categories.setdefault(column, []).append(category)
        return cls(categories)

    def values(self, column: str) -> list[str]:
        return self.categories.get(column, [])

    def index(self, column: str) -> Column:
        """Return the category index of the column's value, or null if the value is null or unseen."""
        categories = self.values(column)
        index_map = map_from_arrays(
            collection_literal(categories, "array<string>"),
            collection_literal(list(range(len(categories))), "array<int>"),
        )
        return try_element_at(index_map, col(column).cast("string"))

    def category(self, column: str, index: Column) -> Column:
        """Map an index back to its category."""
        return get(
            collection_literal(self.values(column), "array<string>"), index.cast("int")
        )

    def one_hot(self, column: str, on_unseen: UnseenCategoryPolicy = "error") -> Column:
        """One-hot encode the column, with one slot per category and no category dropped."""
        return one_hot(*self.block(column, on_unseen))

    def block(
        self, column: str, on_unseen: UnseenCategoryPolicy = "error"
    ) -> tuple[Column, int]:
        """Return the active index and the width of the column's one-hot block."""
        if on_unseen not in get_args(UnseenCategoryPolicy):
            raise ValueError(
                f"on_unseen must be one of {get_args(UnseenCategoryPolicy)}"
            )
        index = self.index(column)
        width = len(self.values(column))
        if on_unseen == "keep":
            return coalesce(index, lit(width)), width + 1
        if on_unseen == "error":
            message = concat_ws(
                " ", lit(f"unseen category in {column}:"), col(column).cast("string")
            )
            index = coalesce(index, raise_error(message))
        return index, width


@dataclass(frozen=True)
class VectorLayout:
    """The input columns of a feature vector, in order: leading numeric, one-hot encoded, trailing numeric."""

    leading: tuple[str, ...]
    nominal: tuple[str, ...]
    trailing: tuple[str, ...]
    target: str

    def __post_init__(self) -> None:
        if self.target in self.inputs:
            raise ValueError(f"the target {self.target} can't also be a feature")

    @property
    def inputs(self) -> tuple[str, ...]:
        return (*self.leading, *self.nominal, *self.trailing)

    @property
    def numeric(self) -> tuple[str, ...]:
        return (*self.leading, *self.trailing)

    @property
    def indexed(self) -> tuple[str, ...]:
        """The columns that need a vocabulary."""
        return (*self.nominal, self.target)


@dataclass(frozen=True)
class FeatureEncoder:
    """A vector layout with a fitted vocabulary. Encoding is a pure projection, with no joins or Python UDFs."""

    layout: VectorLayout
    vocabulary: Vocabulary

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        layout: VectorLayout,
        max_categories: int = MAX_CATEGORIES,
    ) -> Self:
        """Index the categories and classes in the training data."""
        return cls(layout, Vocabulary.fit(train_df, layout.indexed, max_categories))

    @property
    def classes(self) -> list[str]:
        """The class names in label order."""
        return self.vocabulary.values(self.layout.target)

    def shape(self, on_unseen: UnseenCategoryPolicy = "error") -> dict[str, int]:
        """Return the number of ``classes`` and the vector ``width``, as parameters for a learner."""
        one_hot_width = sum(
            len(self.vocabulary.values(name)) + (on_unseen == "keep")
            for name in self.layout.nominal
        )
        return {
            "classes": len(self.classes),
            "width": len(self.layout.leading)
            + one_hot_width
            + len(self.layout.trailing),
        }

    def transform(
        self,
        df: DataFrame,
        on_unseen: UnseenCategoryPolicy = "error",
        packed: bool = False,
    ) -> DataFrame:
        """Add ``features`` and, if the target column is present, ``label``. An unseen class gets a null label.

        ``packed`` vectors store an index in place of each one-hot block. They are much cheaper to transfer, but
        are supported only by a model's ``transform`` and by the ``fit`` of a learner with ``takes_packed`` set.
        """
        block_specs = [
            self.vocabulary.block(name, on_unseen) for name in self.layout.nominal
        ]
        blocks = [one_hot(*spec) for spec in block_specs]
        metadata = {}
        if packed and block_specs:
            indices, widths = zip(*block_specs)
            blocks = [array(*indices).cast("array<double>")]
            metadata = {
                PACKING_METADATA_KEY: [
                    *[0] * len(self.layout.leading),
                    *widths,
                    *[0] * len(self.layout.trailing),
                ]
            }
        new_columns = {
            "features": assemble_features(
                self.layout.leading, blocks, self.layout.trailing
            )
        }
        if self.layout.target in df.columns:
            new_columns = {
                "label": self.vocabulary.index(self.layout.target).cast("double"),
                **new_columns,
            }
        encoded_df = df.withColumns(new_columns)
        return encoded_df.withMetadata("features", metadata) if metadata else encoded_df

    def class_name(self, label: Column) -> Column:
        """Map a label or prediction back to its class name."""
        return self.vocabulary.category(self.layout.target, label)

    def unseen_columns(self) -> Column:
        """Return, for each row, the names of the columns with out-of-vocabulary values."""
        return concat_matching_names(
            {name: self.vocabulary.index(name).isNull() for name in self.layout.indexed}
        )


def describe_slots(df: DataFrame, layout: VectorLayout) -> DataFrame:
    """Return the feature name, category and nonzero count for each slot of an encoder fitted on ``df``.

    A single aggregation provides both the ranks and the counts, so no vectors are materialized.
    """
    numeric_columns = layout.numeric
    combination_counts = df.groupBy(*layout.nominal).agg(
        count("*").alias("_n_rows"),
        *[count_if(col(name) != 0).alias(name) for name in numeric_columns],
    )
    count_exprs = [
        (
            f"{position}, NULL, {quoted(name)}"
            if name in numeric_columns
            else f"{position}, string({quoted(name)}), _n_rows"
        )
        for position, name in enumerate(layout.inputs)
    ]
    # Numeric slots exist even when the input is empty.
    zero_exprs = [f"{layout.inputs.index(name)}, NULL, 0" for name in numeric_columns]

    def stack_rows(source_df: DataFrame, row_exprs: list[str]) -> DataFrame:
        return source_df.selectExpr(
            f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (position, category, n)"
        )

    partial_counts = stack_rows(combination_counts, count_exprs)
    if zero_exprs:
        partial_counts = partial_counts.union(
            stack_rows(df.sparkSession.range(1), zero_exprs)
        )
    slot_counts = partial_counts.groupBy("position", "category").agg(
        F.sum("n").alias("n_nonzero")
    )
    slot_window = Window.orderBy("position", desc("n_nonzero"), "category")
    return slot_counts.select(
        (row_number().over(slot_window) - 1).alias("slot"),
        get(collection_literal(layout.inputs, "array<string>"), "position").alias(
            "feature_name"
        ),
        "category",
        "n_nonzero",
    )

"""Expressions over feature vectors, which this library keeps as ``array<double>``."""

import math

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    coalesce,
    get,
    lit,
    size,
    when,
)

from wardcast.functions.recoding import collection_literal

# Up to this width, all one-hot vectors are precomputed to avoid building one per row.
_MAX_LISTED_WIDTH = 64

# A packed vector stores only the active index of each one-hot block. The column metadata under this key
# lists the block width for each element, or 0 for a numeric feature.
PACKING_METADATA_KEY = "one_hot_widths"


def get_packing(df: DataFrame, column: str = "features") -> list[int]:
    """Return the one-hot block widths from the column metadata, or an empty list if the column is not packed."""
    return df.schema[column].metadata.get(PACKING_METADATA_KEY, [])


def is_valid_vector(vector: Column, width: int) -> Column:
    """Return true where the vector contains exactly ``width`` finite values. The result is never null."""
    # NaN sorts above infinity, and array_contains returns null when there is no match and the array contains a null.
    all_finite = (array_max(vector) < math.inf) & ~array_contains(vector, -math.inf)
    return coalesce((size(vector) == width) & all_finite, lit(False))


def vector_error_reason(vector: Column, width: int) -> Column:
    """Return the reason the vector fails validation, or null if it is valid."""
    return (
        when(vector.isNull(), "absent")
        .when(size(vector) != width, "wrong_width")
        .when(~is_valid_vector(vector, width), "not_finite")
    )


def one_hot(index: Column, width: int) -> Column:
    """One-hot encode ``index`` as an array of length ``width``. A null index returns null."""
    if width <= _MAX_LISTED_WIDTH:
        return get(
            collection_literal(np.eye(width).tolist(), "array<array<double>>"), index
        )
    return F.slice(
        collection_literal([0.0] * width + [1.0] + [0.0] * width, "array<double>"),
        width + 1 - index,
        width,
    )


def densify(vector: Column) -> Column:
    """Convert a sparse or dense MLlib vector to a dense vector."""
    return array_to_vector(vector_to_array(vector))

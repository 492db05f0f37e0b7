"""Persist fitted text models as tables, so a single fit can score all later batches of a corpus consistently."""

import io
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from wardcast.sources.stored_table import StoredTable


class StorableModel:
    """A model serialised as named arrays (its fields by default). Pickle is not used, so loading executes no code."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per array, atomically replacing any previously saved model."""
        rows = [
            {"model": type(self).__name__, "name": name, "npy": _to_npy_bytes(array)}
            for name, array in self._to_arrays().items()
        ]
        StoredTable(spark, path).replace(
            spark.createDataFrame(pa.Table.from_pylist(rows))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model saved at ``path``. Raise ``ValueError`` if it is of a different class."""
        rows = (
            StoredTable(spark, path)
            .read()
            .filter(col("model") == cls.__name__)
            .select("name", "npy")
            .collect()
        )
        if not rows:
            raise ValueError(f"{path} holds no {cls.__name__}")
        return cls._from_arrays(
            **{name: np.load(io.BytesIO(npy), allow_pickle=False) for name, npy in rows}
        )

    def _to_arrays(self) -> dict[str, np.ndarray]:
        return vars(self)

    @classmethod
    def _from_arrays(cls, **arrays: np.ndarray) -> Self:
        return cls(**arrays)


def _to_npy_bytes(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()

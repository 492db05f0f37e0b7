"""A small synthetic three-class classification dataset."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def make_toy_dataset(n_rows: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Generate five low-cardinality features on different scales, and noisy labels that depend on three of them."""
    rng = np.random.default_rng(3)
    features = rng.integers([-3, 0, 0, 0, 1], [4, 2, 6, 2, 9], (n_rows, 5)) * [
        1.0,
        1.0,
        0.5,
        1.0,
        100.0,
    ]
    latent_score = (
        features[:, 0]
        + 2 * features[:, 1]
        - features[:, 4] / 200
        + rng.normal(size=n_rows)
    )
    return features, np.digitize(latent_score, [-2.5, 0])


def to_examples_df(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray
) -> DataFrame:
    ids = np.arange(len(labels))
    columns = {
        "id": ids,
        "features": features.tolist(),
        "label": labels.astype(float),
        "fold": ids % 3,
    }
    return spark.createDataFrame(pa.table(columns))

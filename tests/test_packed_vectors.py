"""Check that packed vectors produce the same models and scores as fully expanded one-hot vectors."""

import numpy as np
import pytest

from wardcast.ml.boosting import BoostedTrees
from wardcast.ml.forest import RandomForest
from wardcast.ml.logistic import OneVsRestLogistic
from wardcast.operators.encoding import FeatureEncoder, VectorLayout


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(300).selectExpr(
        "id",
        "id % 5 - 2 AS size",
        "id % 7 AS colour",
        "id % 3 AS shape",
        "id / 9 AS weight",
        "id % 7 % 3 AS kind",
    )


@pytest.fixture(scope="module")
def encoder(rows):
    return FeatureEncoder.fit(
        rows.filter("colour < 6"),
        VectorLayout(("size",), ("colour", "shape"), ("weight",), "kind"),
    )


@pytest.mark.parametrize(
    "learner", [OneVsRestLogistic(penalty=0.1), BoostedTrees(rounds=1, max_depth=3)]
)
def test_packed_and_expanded_vectors_give_same_scores(rows, encoder, learner):
    expanded_df = encoder.transform(rows, "keep")
    packed_df = encoder.transform(rows, "keep", packed=True)
    assert (len(expanded_df.first().features), len(packed_df.first().features)) == (
        13,
        4,
    )
    expected, actual = (
        np.array(
            [
                row.rawPrediction.toArray()
                for row in learner.fit(df).transform(df).collect()
            ]
        )
        for df in (expanded_df, packed_df)
    )
    assert actual == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("learner", [RandomForest(), OneVsRestLogistic(width=4)])
def test_fit_rejects_packed_vectors_when_expanded_are_expected(rows, encoder, learner):
    with pytest.raises(ValueError, match="packed"):
        learner.fit(encoder.transform(rows, "keep", packed=True))

"""Tests for custom input files, targets and pipelines beyond the original study. All data here is synthetic."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import VectorAssembler

from tests.support import assert_same_rows
from tests.toy_examples import to_examples_df, make_toy_dataset
from wardcast.ml.boosting import BoostedTrees
from wardcast.ml.forest import RandomForest
from wardcast.ml.logistic import OneVsRestLogistic


@pytest.mark.parametrize(
    "kind, settings",
    [(OneVsRestLogistic, {}), (BoostedTrees, {"rounds": 2}), (RandomForest, {})],
)
def test_pipeline_with_custom_columns_supports_mllib_persistence_and_evaluation(
    spark, tmp_path, kind, settings
):
    feature_exprs = [f"features[{index}] AS x{index}" for index in range(5)]
    df = to_examples_df(spark, *make_toy_dataset()).selectExpr(
        "id", *feature_exprs, "double(label > 0) AS y"
    )
    assembler = VectorAssembler(inputCols=df.columns[1:-1], outputCol="x")
    learner = kind(featuresCol="x", labelCol="y", predictionCol="guess", **settings)
    Pipeline(stages=[assembler, learner]).save(f"{tmp_path}/plan")
    pipeline_model = Pipeline.load(f"{tmp_path}/plan").fit(df)
    pipeline_model.save(f"{tmp_path}/fitted")
    scored_df = PipelineModel.load(f"{tmp_path}/fitted").transform(df)

    assert_same_rows(scored_df, pipeline_model.transform(df))
    assert BinaryClassificationEvaluator(labelCol="y").evaluate(scored_df) > 0.9
    if kind is not OneVsRestLogistic:
        evaluator = MulticlassClassificationEvaluator(
            labelCol="y", predictionCol="guess", metricName="logLoss"
        )
        assert evaluator.evaluate(scored_df) < math.log(2)

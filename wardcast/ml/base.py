"""Base classes and shared utilities for estimators and fitted models."""

from abc import abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, spark_partition_id, when

from wardcast.functions.rows import quoted
from wardcast.functions.vectors import (
    PACKING_METADATA_KEY,
    is_valid_vector,
    get_packing,
)
from wardcast.ml.blocks import (
    feature_matrix,
    matrix_to_list_array,
    choose_partition_count,
    unpack_one_hot,
)
from wardcast.session import distribute_package
from wardcast.sources.stored_table import StoredTable

# Sentinel held-out fold for a model that is fitted on all rows.
NO_FOLD = -1

# Datasets with up to this many rows are always repartitioned, since the shuffle cost is negligible.
FEW_EXAMPLES = 500_000

Scorer = Callable[[np.ndarray], np.ndarray]


class Trial(NamedTuple):
    """The hyperparameters and held-out fold for one model to fit."""

    settings: Mapping[str, object]
    held_out: int = NO_FOLD


class DatasetShape(NamedTuple):
    """Row counts and dimensions of a training dataset."""

    fold_rows: Mapping[int, int]
    width: int
    classes: int
    fullest: int
    """Upper bound on the row count of any input partition."""

    @property
    def rows(self) -> int:
        return sum(self.fold_rows.values())


def declare_param(name: str, doc: str, converter: Callable) -> Param:
    """Declare an MLlib ``Param`` for an estimator."""
    return Param(Params._dummy(), name, doc, converter)


def feature_array(examples: DataFrame, column: str = "features") -> Column:
    """A column of vectors as ``array<double>``, also if they are MLlib vectors."""
    is_vector = isinstance(examples.schema[column].dataType, VectorUDT)
    return (
        vector_to_array(col(quoted(column)))
        if is_vector
        else col(quoted(column)).cast("array<double>")
    )


def softmax(margins: np.ndarray, axis: int = -1) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis, keepdims=True))
    return exp_margins / exp_margins.sum(axis, keepdims=True)


class HasColumns(
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasRawPredictionCol,
    HasProbabilityCol,
):
    """Mixin for MLlib's input and output column name params."""


class Classifier(Model, HasColumns, MLReadable, MLWritable):
    """A fitted model that can be saved standalone or as a ``PipelineModel`` stage.

    ``transform`` adds MLlib's ``rawPrediction``, ``prediction`` (argmax, first class on ties) and, for trees,
    ``probability``. ``output_column`` holds the link function's output as a plain array. All outputs are null
    if the feature vector does not contain exactly ``width`` finite values.
    """

    kind: ClassVar[str]
    output_column: ClassVar[str] = "probabilities"
    link: ClassVar[Callable[[np.ndarray], np.ndarray]] = staticmethod(np.asarray)

    def __init__(self, classes: int, width: int):
        super().__init__()
        self.classes = classes
        self.width = width

    @abstractmethod
    def scorer(self) -> Scorer:
        """Return a function, run on executors, that maps a feature matrix to a matrix of class scores."""

    @abstractmethod
    def to_table(self) -> pa.Table:
        """Serialise the model to an Arrow table."""

    def raw_factor(self) -> float:
        """Return the multiplier that converts the scorer's output to raw predictions."""
        return 1.0

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()

    def store(self, spark: SparkSession, path: str) -> None:
        """Save the model as a table that ``load_model`` can read."""
        metadata_cols = {
            "model": lit(self.kind),
            "classes": lit(self.classes),
            "width": lit(self.width),
        }
        StoredTable(spark, path).replace(
            spark.createDataFrame(self.to_table()).withColumns(metadata_cols)
        )

    def classify(self, features: Column, packing: Sequence[int] = ()) -> Column:
        """Score ``features`` with an Arrow UDF, returning a struct of ``raw``, ``output`` and ``prediction``."""
        distribute_package(SparkSession.active())
        vector_length = _vector_length(self.width, packing)
        scorer = self.scorer()
        link = self.link
        raw_factor = self.raw_factor()

        @arrow_udf("raw array<double>, output array<double>, prediction double")
        def score(vectors: pa.Array) -> pa.Array:
            return _classify_batch(
                vectors, vector_length, packing, scorer, link, raw_factor
            )

        return score(features)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col_name = self.getFeaturesCol()
        scored_df = dataset.withColumn(
            "_scored",
            self.classify(
                feature_array(dataset, col_name), get_packing(dataset, col_name)
            ),
        )
        raw = col("_scored.raw")
        output = col("_scored.output")
        output_cols = {
            self.output_column: output,
            self.getPredictionCol(): col("_scored.prediction"),
            self.getRawPredictionCol(): when(raw.isNotNull(), array_to_vector(raw)),
        }
        if self.output_column == "probabilities":
            output_cols[self.getProbabilityCol()] = when(
                output.isNotNull(), array_to_vector(output)
            )
        return scored_df.withColumns(output_cols).drop("_scored")


class _ModelWriter(MLWriter):
    def __init__(self, model: Classifier):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self._model, path, self.sparkSession)
        self._model.store(self.sparkSession, f"{path}/data")


class _ModelReader(MLReader):
    def load(self, path: str) -> Classifier:
        # Avoid a circular import: model_store imports every model class, and they all depend on this module.
        from wardcast.ml.model_store import load_model

        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = load_model(self.sparkSession, f"{path}/data")._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class Learner(Estimator, HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """An estimator that can fit multiple models at once, sharing computation between them."""

    classes = declare_param(
        "classes",
        "number of classes; by default the highest label plus one",
        TypeConverters.toInt,
    )
    width = declare_param(
        "width",
        "number of slots; by default that of the examples",
        TypeConverters.toInt,
    )

    defaults: ClassVar[Mapping[str, object]]

    # Whether all trials train in the same passes over the data, so that an extra trial needs no extra pass.
    shares_passes: ClassVar[bool] = True

    # Whether training makes enough passes to justify a full shuffle into evenly sized partitions.
    makes_many_passes: ClassVar[bool] = True

    # Whether the estimator accepts packed vectors, which ``Encoder.transform`` can produce.
    takes_packed: ClassVar[bool] = False

    def __init__(self, **settings: object):
        super().__init__()
        self._setDefault(classes=None, width=None, **self.defaults)
        self._set(**settings)

    def settings(self) -> dict[str, object]:
        """Return the value of every hyperparameter, keyed by name."""
        return {
            name: self.getOrDefault(name)
            for name in ("classes", "width", *self.defaults)
        }

    def standard_examples(self, examples: DataFrame) -> DataFrame:
        """Select the configured features and label columns as ``features`` and ``label``, along with ``fold``."""
        col_name = self.getFeaturesCol()
        if (packing := get_packing(examples, col_name)) and not self.takes_packed:
            raise ValueError(f"{type(self).__name__} can't read packed vectors")
        return examples.select(
            feature_array(examples, col_name).alias(
                "features",
                metadata={PACKING_METADATA_KEY: packing} if packing else None,
            ),
            col(quoted(self.getLabelCol())).alias("label"),
            col("fold").cast("int"),
        )

    def fit_trials(
        self, examples: DataFrame, trials: Sequence[Trial]
    ) -> list[Classifier]:
        """Fit one model per trial on examples with a ``fold`` column. Trial settings override the estimator's."""
        base_settings = self.settings()
        if (
            unknown_params := {name for trial in trials for name in trial.settings}
            - self.defaults.keys()
        ):
            raise ValueError(
                f"{type(self).__name__} can't vary: {', '.join(sorted(unknown_params))}"
            )
        df = self.standard_examples(examples)
        shape = _validate_and_measure(
            df, base_settings["width"], base_settings["classes"]
        )
        n_cores = examples.sparkSession.sparkContext.defaultParallelism
        df, n_partitions = df.withColumn(
            "label", col("label").cast("int")
        ), choose_partition_count(shape.rows, n_cores)
        is_large_and_balanced = (
            shape.rows > FEW_EXAMPLES and shape.fullest <= 3 * shape.rows / n_cores
        )
        df = (
            df.coalesce(n_partitions)
            if is_large_and_balanced and not self.makes_many_passes
            else df.repartition(n_partitions)
        )
        resolved_trials = [
            Trial(base_settings | dict(trial.settings), trial.held_out)
            for trial in trials
        ]
        return [
            self._copyValues(model)
            for model in self._fit_trials(df, shape, resolved_trials)
        ]

    def _fit(self, dataset: DataFrame) -> Classifier:
        return self.fit_trials(dataset.withColumn("fold", lit(0)), [Trial({})])[0]

    @abstractmethod
    def _fit_trials(
        self, examples: DataFrame, shape: DatasetShape, trials: Sequence[Trial]
    ) -> list[Classifier]:
        """Fit one model per trial on validated, evenly partitioned examples. Trial settings are fully resolved."""


def _validate_and_measure(
    examples: DataFrame, width: int | None, classes: int | None
) -> DatasetShape:
    """Compute the dataset's shape, raising ``ValueError`` if any row has invalid features, label or fold."""
    packing = get_packing(examples)
    width = width or _unpacked_width(packing)
    if not (width and classes):
        max_width, max_label = examples.agg(
            F.max(F.size("features")), F.max(col("label").try_cast("int"))
        ).first()
        width = width or max_width or 1
        classes = classes or (max_label or 0) + 1
    has_valid_features = is_valid_vector(
        col("features"), _vector_length(width, packing)
    )
    is_valid = (
        has_valid_features & col("label").isin(*range(classes)) & (col("fold") >= 0)
    )
    folds_df = examples.select(
        when(is_valid, col("fold")).alias("fold"), spark_partition_id().alias("part")
    )
    counts = (
        folds_df.groupBy("fold", "part")
        .count()
        .groupBy("fold")
        .agg(F.sum("count"), F.max("count"))
        .collect()
    )
    fold_rows = {fold: n_rows for fold, n_rows, _ in counts}
    if None in fold_rows:
        raise ValueError(
            f"{fold_rows[None]} examples lack {width} finite features, a label below {classes} or a fold"
        )
    return DatasetShape(
        fold_rows, width, classes, sum(max_count for *_, max_count in counts)
    )


def _unpacked_width(packing: Sequence[int]) -> int:
    return sum(max(1, size) for size in packing)


def _vector_length(width: int, packing: Sequence[int]) -> int:
    """Return the array length of a packed or unpacked vector with ``width`` features."""
    if packing and _unpacked_width(packing) != width:
        raise ValueError(f"the packed vectors do not have {width} slots")
    return len(packing) or width


def _classify_batch(
    vectors: pa.Array,
    vector_length: int,
    packing: Sequence[int],
    scorer: Scorer,
    link: Callable,
    raw_factor: float,
) -> pa.Array:
    is_valid = pc.list_value_length(vectors).fill_null(-1).to_numpy() == vector_length
    matrix = feature_matrix(vectors.filter(is_valid), vector_length)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid.copy()] = is_finite
    scores = scorer(unpack_one_hot(matrix[is_finite], packing))

    columns = [
        matrix_to_list_array(raw_factor * scores),
        matrix_to_list_array(link(scores)),
        scores.argmax(axis=1).astype(float),
    ]
    results = pa.StructArray.from_arrays(columns, names=["raw", "output", "prediction"])
    # Realign the results with the input rows, filling invalid rows with null.
    return results.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

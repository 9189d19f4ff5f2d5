"""Candidate income regressors and the train/test split used to fit and evaluate them."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Model
from pyspark.ml.regression import (
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

from samplekit import defaults
from samplekit.functions.sql import literal, named_columns
from samplekit.models.inputs import (
    CROSSED_INPUTS,
    CURVED_INPUTS,
    IS_TEST,
    IS_TRAIN,
    LINEAR_INPUTS,
    LOG_INCOME,
    repartition_deterministically,
    with_feature_vector,
)
from samplekit.models.ridge import rmse
from samplekit.operators.rows import collect_aggregates
from samplekit.plans.frame import join_by_person
from samplekit.sources.scratch import materialise_and_aggregate

_REGRESSOR_CLASSES = {
    "ridge": (LinearRegression, LinearRegressionModel),
    "forest": (RandomForestRegressor, RandomForestRegressionModel),
}


@dataclass(frozen=True)
class RegressorConfig:
    """An MLlib regressor type with its input features and hyperparameters."""

    name: str
    kind: str
    inputs: Mapping[str, str]
    parameters: Mapping[str, Any]

    def __str__(self) -> str:
        parameters = ", ".join(
            f"{name}={value}" for name, value in self.parameters.items()
        )
        return f"{self.name} ({len(self.inputs)} inputs, {parameters})"

    def fit(self, train_df: DataFrame) -> "IncomeModel":
        """Fit on training rows from a :class:`TrainTestSplit`. Requires at least one row."""
        examples_df = with_feature_vector(train_df, self.inputs.values())
        examples_df = examples_df.selectExpr(
            "features", "weight", f"{LOG_INCOME} AS label"
        )
        estimator_class, _ = _REGRESSOR_CLASSES[self.kind]
        label_range = collect_aggregates(
            examples_df, lowest="min(label)", highest="max(label)"
        )
        regressor = estimator_class(weightCol="weight", **self.parameters).fit(
            examples_df
        )
        return IncomeModel(self, regressor, **label_range)

    def load(self, path: str) -> Model:
        """Load a saved regressor of this type."""
        _, model_class = _REGRESSOR_CLASSES[self.kind]
        return model_class.load(path)


REGRESSOR_CONFIGS = {
    config.name: config
    for config in (
        RegressorConfig("linear_ridge", "ridge", LINEAR_INPUTS, {"regParam": 0.001}),
        RegressorConfig("curved_ridge", "ridge", CURVED_INPUTS, {"regParam": 0.002}),
        RegressorConfig(
            "stiff_curved_ridge", "ridge", CURVED_INPUTS, {"regParam": 0.02}
        ),
        RegressorConfig("crossed_ridge", "ridge", CROSSED_INPUTS, {"regParam": 0.005}),
        RegressorConfig(
            "shallow_forest", "forest", LINEAR_INPUTS, {"maxDepth": 4, "seed": 1}
        ),
        RegressorConfig(
            "deep_forest",
            "forest",
            LINEAR_INPUTS,
            {"maxDepth": 8, "minInstancesPerNode": 10, "seed": 1},
        ),
    )
}
DEFAULT_REGRESSOR_CONFIG = "curved_ridge"


@dataclass(frozen=True)
class IncomeModel:
    """A fitted regressor and the range of log incomes in its training data."""

    setting: RegressorConfig
    regressor: Model
    lowest: float
    highest: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``: log income, clipped to the training range even for machine lines."""
        scored_df = self.regressor.transform(
            with_feature_vector(df, self.setting.inputs.values())
        )
        clipped = f"least(greatest(prediction, {literal(self.lowest)}), {literal(self.highest)})"
        return scored_df.selectExpr(
            "* EXCEPT (features, prediction)", f"{clipped} AS prediction"
        )

    def evaluate(self, labelled_df: DataFrame, /, **extra_aggs: str) -> dict[str, Any]:
        """Return the row count, the RMSE and MAE of log income, and any ``extra_aggs``."""
        metrics = {
            "rmse": rmse("prediction"),
            "mae": f"avg(abs({LOG_INCOME} - prediction))",
        }
        return collect_aggregates(
            self.predict(labelled_df), n="count(*)", **metrics, **extra_aggs
        )


def predicted(
    model: IncomeModel | None, df: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Add the predicted log income as ``output_col``, or a null column if there is no model."""
    if model is None:
        return df.selectExpr("*", f"double(NULL) AS {output_col}")
    return model.predict(df).withColumnRenamed("prediction", output_col)


@dataclass(frozen=True)
class TrainTestSplit:
    """Materialised labelled lines, split by person into training and test sets."""

    train: DataFrame
    test: DataFrame
    n_train: int
    n_test: int

    @property
    def lines(self) -> DataFrame:
        """The union of the training and test sets."""
        return self.train.unionByName(self.test)

    def fit(self, config_name: str = DEFAULT_REGRESSOR_CONFIG) -> IncomeModel | None:
        """Fit the named config on the training set, or return None if the set is empty."""
        return REGRESSOR_CONFIGS[config_name].fit(self.train) if self.n_train else None


def split_train_test(labelled_df: DataFrame) -> TrainTestSplit:
    """Split labelled lines into training and test sets, and add a sample ``weight``.

    All lines under a dealer or placeholder id share one income label, regardless of who uses them.
    Their total training weight is capped at the maximum for one person so that they cannot
    dominate the fit.
    """
    labelled_df, counts = materialise_and_aggregate(
        labelled_df, n_train=f"count_if({IS_TRAIN})", n_test=f"count_if({IS_TEST})"
    )
    train_df = labelled_df.filter(IS_TRAIN)
    weights_df = train_df.groupBy("nik").agg(
        *named_columns(weight=f"{defaults.MAX_PERSONAL_LINES} / count(*)")
    )
    train_df = join_by_person(train_df, weights_df.filter("weight < 1")).fillna(
        {"weight": 1.0}
    )
    test_df = labelled_df.filter(IS_TEST).selectExpr("*", "1D AS weight")
    return TrainTestSplit(
        repartition_deterministically(train_df, counts["n_train"]), test_df, **counts
    )

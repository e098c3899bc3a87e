"""Shared utilities for supervised models: train/test split by vessel, reproducible training, saving and scoring."""

from __future__ import annotations

import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wakeline.functions import named, with_columns
from wakeline.sources.scratch import materialize, materialize_with_metric
from wakeline.sources.storage import StoragePath

logger = logging.getLogger(__name__)

# Hold out whole vessels to avoid leakage, since fixes from the same vessel are highly correlated.
FOLDS = 5
IS_HELD_OUT = f"(mmsi % {FOLDS} = 0)"

SEED = 7
_ROWS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 8


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort ``row_count`` rows by ``keys``, so seeded sampling doesn't depend on the input layout."""
    num_partitions = max(
        min(_MIN_PARTITIONS, 1 + row_count // 10_000),
        math.ceil(row_count / _ROWS_PER_PARTITION),
    )
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def with_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector, filling nulls with -1 and rounding away nondeterministic floating-point error."""
    values = ", ".join(
        f"coalesce(rint(double({name}) * 1e6) / 1e6, -1D)" for name in features
    )
    return df.withColumn("features", array_to_vector(F.expr(f"array({values})")))


def class_index_column(expression: str, num_classes: int) -> Column:
    """Build a classifier's ``target`` column, with the class count as metadata in case some classes have no example."""
    return F.expr(f"double({expression})").alias(
        "target", metadata={"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    )


@dataclass(frozen=True)
class ModelRun:
    """A model's predictions for all examples, and its evaluation metrics on the held-out set."""

    predictions: DataFrame
    quality: dict[str, Any]


class StoredModel(ABC):
    """A model saved under ``path``. Training requires a new directory, so an existing model is never overwritten."""

    keys: Sequence[str]
    """The columns that identify an example."""

    output: Sequence[str]
    """The columns of the predictions table."""

    labelled = "true"
    """SQL predicate that selects the labelled examples used for training and evaluation."""

    metrics: dict[str, str]
    """SQL aggregates that compute evaluation metrics over the rows where ``tested`` is true."""

    def __init__(self, path: str) -> None:
        self.path = path

    @abstractmethod
    def _fit(self, training: DataFrame, row_count: int) -> dict[str, Any]:
        """Fit on ``row_count`` examples (at least one), save large artifacts under ``path`` and return metadata."""

    @abstractmethod
    def _predict(
        self, examples: DataFrame, metadata: dict[str, Any] | None
    ) -> DataFrame:
        """Add prediction columns. ``metadata`` is the result of :meth:`_fit`, or None if the training set was empty."""

    def train(self, training: DataFrame, row_count: int | None = None) -> None:
        """Train on labelled examples and save the model."""
        metadata_path = StoragePath(training.sparkSession, f"{self.path}/model.json")
        if metadata_path.exists():
            raise FileExistsError(f"{self.path} already holds a model")
        row_count = training.count() if row_count is None else row_count
        metadata_path.write_json(self._fit(training, row_count) if row_count else None)

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the saved model's predictions to ``examples``. Labels are not required."""
        return self._predict(
            examples,
            StoragePath(examples.sparkSession, f"{self.path}/model.json").read_json(),
        )

    def train_and_score(self, examples: DataFrame) -> ModelRun:
        """Train on vessels that aren't ``held_out``, score all examples and save held-out metrics with the model."""
        train_filter = f"NOT held_out AND {self.labelled}"
        with_split = with_columns(examples, held_out=IS_HELD_OUT)
        examples, train_count = materialize_with_metric(
            with_split, "examples", f"count_if({train_filter})"
        )
        self.train(examples.filter(train_filter), train_count)

        observation = Observation()
        scored = with_columns(
            self.score(examples), tested=f"held_out AND {self.labelled}"
        )
        observed = scored.observe(
            observation, *named(tested_rows="count_if(tested)", **self.metrics)
        )
        predictions = materialize(observed.select(*self.output), "predictions")
        StoragePath(examples.sparkSession, f"{self.path}/quality.json").write_json(
            observation.get
        )
        logger.info("%s on held-out vessels: %s", type(self).__name__, observation.get)
        return ModelRun(predictions, observation.get)

    def _fit_forest(
        self, forest: Estimator, df: DataFrame, target: Column, row_count: int
    ) -> None:
        """Fit a random forest on the ``features`` column and save it to :attr:`_forest_path`."""
        training = repartition_deterministically(
            df.select(*self.keys, "features", target), self.keys, row_count
        ).persist()
        try:
            forest.setLabelCol("target").setSeed(SEED).fit(training).write().save(
                self._forest_path
            )
        finally:
            training.unpersist()

    @property
    def _forest_path(self) -> str:
        return f"{self.path}/forest"


def tested_mean(expression: str) -> str:
    """Return SQL for the mean of ``expression`` over the ``tested`` rows, treating booleans as 0 or 1."""
    return f"avg(IF(tested, double({expression}), NULL))"

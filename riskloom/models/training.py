"""Training data and learners for three MLlib models: logistic regression, boosted trees and a neural network."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, closing, nullcontext
from copy import copy
from dataclasses import asdict, dataclass
from functools import cached_property
from math import cbrt, ceil, inf, log
from threading import Lock
from typing import Any, ClassVar, NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    ProbabilisticClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, avg, col, lit

from riskloom.functions.columns import column
from riskloom.functions.scores import predicted_label, mean_losses, class_indicators
from riskloom.models.blocks import category_counts, pack_blocks, unpack_blocks
from riskloom.models.boosting import Booster, bin_edges
from riskloom.models.layout import (
    TREE_ROWS_FACTOR,
    LaidOut,
    binned_partitions,
    choose_boosting_partitions,
    choose_linear_partitions,
    merge_partitions,
)
from riskloom.models.network import SHARED_COPIES, epochs
from riskloom.models.tree_format import build_classifier
from riskloom.operators.preparation import PreparationEstimator
from riskloom.operators.splitting import SEED, class_sizes, add_holdout_flag
from riskloom.runtime import cached, checkpoint, run_concurrently, fingerprint
from riskloom.spec import TableSpec

# Fraction of each class held out as validation data for early stopping.
HOLDOUT_SHARE = 0.1
# Minimum row count for block-based training. At this size, the work per pass outweighs Python task startup overhead.
MANY_ROWS = 100_000
# On smaller data, blocks still pay off for boosting with a tree limit this high: no pilot run or per-level shuffle.
MANY_TREES = 100

# A pilot run with a large step size estimates the number of boosting iterations. More rows support more boosting, so
# the pilot's cumulative step size is REACH times the cube root of the row count. The estimate extends PILOT_MARGIN
# pilot iterations past the best one. These settings affect only the run time, never the model.
PILOT_STEP = 0.4
REACH = 0.16
PILOT_MARGIN = 2
# Estimates reaching this fraction of the limit are rounded up to it: a pilot or rerun would cost more than it saves.
NEAR_LIMIT = 0.8
# Every tree built since the last checkpoint is serialised with each task.
TREES_PER_CHECKPOINT = 4


class TrainingSet:
    """Training data, preprocessed once and shared by all learners.

    ``vectors`` is a checkpoint of ``features``, ``label``, the class-balancing ``weight`` and ``held_out``. Large
    datasets with a holdout are checkpointed as compact ``blocks`` instead. The other representation is built lazily.
    ``concurrent_fits`` tells learners how many fits share the cluster.

    With ``long_runs_on_blocks``, long boosting runs also use blocks on small datasets. They build the same trees as
    MLlib, except that ties between splits go to the first candidate, whereas MLlib's choice depends on rounding.
    """

    def __init__(
        self,
        train: DataFrame | LaidOut,
        spec: TableSpec,
        seed: int = SEED,
        with_holdout: bool = True,
        long_runs_on_blocks: bool = False,
    ) -> None:
        partitioned = LaidOut.of(train, spec, seed)
        self.spark = partitioned.rows.sparkSession
        self.seed = seed
        self.partitions = partitioned.partitions
        self._merged = None
        self._merging = Lock()
        self.concurrent_fits = 1
        self._edges, self._binning = {}, Lock()
        self._blocks = None
        self._packing = Lock()
        self.long_runs_on_blocks = long_runs_on_blocks
        self._rows = partitioned.rows.select(
            column(spec.id), "y_true", *map(column, spec.features_of(partitioned.rows))
        )
        with cached(self._rows) as df:
            self.class_sizes = class_sizes(df, "y_true")
            self.n_rows = sum(self.class_sizes)
            if self.n_rows < 2:
                raise ValueError("Fitting needs at least two training rows")

            def mark_holdout() -> DataFrame:
                if with_holdout:
                    return add_holdout_flag(
                        df, spec.id, self.class_sizes, HOLDOUT_SHARE, seed
                    )
                return df.withColumn("held_out", lit(False))

            self.preparation, marked_df = run_concurrently(
                df.sparkSession,
                lambda: PreparationEstimator(spec).fit(df),
                mark_holdout,
            )
            self.n_features = len(self.preparation.feature_names())
            if not self.n_features:
                raise ValueError("No feature has a value in the training rows")
            self._marked, self.in_blocks = (
                marked_df,
                with_holdout and self.n_rows >= MANY_ROWS,
            )
            if self.in_blocks:
                self._blocks = self._as_blocks(marked_df)
            else:
                self.vectors = checkpoint(self._as_vectors(marked_df))

    @cached_property
    def vectors(self) -> DataFrame:
        return checkpoint(self._as_vectors(self._marked))

    @property
    def blocks(self) -> RDD:
        with self._packing:
            if self._blocks is None:
                self._blocks = self._as_blocks(self._marked)
        return self._blocks

    def cached_for(self, learners: Iterable["Learner"]) -> AbstractContextManager:
        """Return a context manager that caches the vectors if any of the learners needs them."""
        blocks_only = self.in_blocks and all(
            learner.fits_blocks for learner in learners
        )
        return nullcontext() if blocks_only else cached(self.vectors)

    @property
    def class_weights(self) -> list[float]:
        n_classes = sum(size > 0 for size in self.class_sizes)
        return [
            self.n_rows / (n_classes * size) if size else 0.0
            for size in self.class_sizes
        ]

    def _as_blocks(self, rows: DataFrame) -> RDD:
        return unpack_blocks(checkpoint(pack_blocks(rows, self.preparation)))

    def _as_vectors(self, rows: DataFrame) -> DataFrame:
        weights = lit(self.class_weights)
        return self.preparation.vectorize(rows).select(
            "features",
            col("y_true").cast("double").alias("label"),
            weights[col("y_true").cast("int")].alias("weight"),
            "held_out",
        )

    @cached_property
    def identity(self) -> dict[str, Any]:
        """The data fingerprint and all dataset settings that affect a fit."""
        preprocessing = {
            "preparation": self.preparation.to_document(),
            "holdout_share": HOLDOUT_SHARE,
        }
        return {
            "rows": fingerprint(self._rows),
            "seed": self.seed,
            "partitions": self.partitions,
            **preprocessing,
        }

    def edges(self, max_bins: int) -> list[np.ndarray]:
        """Return the :func:`bin_edges` of the blocks, computed once per ``max_bins`` and shared across fits."""
        with self._binning:
            if max_bins not in self._edges:
                n_unpooled = 0 if self.in_blocks else self.n_rows
                self._edges[max_bins] = bin_edges(
                    self.blocks, self.class_weights, n_unpooled, max_bins
                )
        return self._edges[max_bins]

    def for_boosting(self) -> "TrainingSet":
        """Return the data merged into :func:`choose_boosting_partitions` partitions. Concurrent fits share one copy."""
        partitions = choose_boosting_partitions(
            self.vectors.sparkSession, self.n_rows, self.partitions
        )
        if partitions == self.partitions:
            return self
        with self._merging:
            if self._merged is None:
                merged = copy(self)
                merged.vectors, merged.partitions = (
                    merge_partitions(self.vectors, partitions),
                    partitions,
                )
                self._merged = merged
        return self._merged

    @property
    def fitted_rows(self) -> DataFrame:
        return self.vectors.where(~col("held_out"))

    @property
    def held_out_rows(self) -> DataFrame:
        return self.vectors.where(col("held_out"))


def describe_estimator(estimator: Estimator) -> dict[str, Any]:
    """Return an estimator's class name, its parameters, and whether it supports and uses sample weights."""
    parameters = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    return {
        "learner": type(estimator).__name__,
        "learner_parameters": dict(sorted(parameters.items())),
        "supports_sample_weight": estimator.hasParam("weightCol"),
        "used_sample_weight": bool(parameters.get("weightCol")),
    }


class FitResult(NamedTuple):
    """A fitted MLlib model with its :func:`describe_estimator` metadata, training curves and run statistics."""

    model: ProbabilisticClassificationModel
    estimator: Mapping[str, Any]
    curves: Mapping[str, list[float]]
    work: Mapping[str, Any]


class Learner(ABC):
    """One configuration of a model family. Subclasses are frozen dataclasses whose fields are the hyperparameters."""

    family: ClassVar[str]
    model_type: ClassVar[type[ProbabilisticClassificationModel]]
    stops_early: ClassVar[bool] = True
    # Iteration number of the first point on the training curves.
    first_iteration: ClassVar[int] = 0
    # Whether dense vectors give identical scores. With a dot product, the summation order would differ.
    scores_dense: ClassVar[bool] = True
    # Whether the learner trains on blocks when the training set has them.
    fits_blocks: ClassVar[bool] = False

    @abstractmethod
    def fit(self, data: TrainingSet) -> FitResult:
        """Train on ``data``, excluding the holdout rows if the model family uses early stopping."""

    def replaced(self) -> dict[str, str]:
        """Map each setting that MLlib does not support to a description of its substitute."""
        return {}

    def effective_settings(self) -> dict[str, Any]:
        """Return the settings that affect training. Learners with equal settings can differ only in when they stop."""
        return asdict(self)

    def ends_like(self, result: FitResult) -> bool:
        """Return whether this learner would stop at the same iteration as a fit with the same effective settings."""
        return True


# Linear baseline


@dataclass(frozen=True)
class Logistic(Learner):
    """Minimises the class-balanced summed log loss plus ``l2 / 2`` times the sum of squared coefficients, by L-BFGS."""

    l2: float = 1.0
    max_iterations: int = 2000
    tolerance: float = 1e-7

    family = "logistic_regression"
    model_type = LogisticRegressionModel
    stops_early = False
    scores_dense = False

    def __post_init__(self) -> None:
        if min(self.l2, self.tolerance) < 0 or self.max_iterations <= 0:
            raise ValueError(f"Settings must be positive: {self}")

    def fit(self, data: TrainingSet) -> FitResult:
        # Divide the penalty by the row count: MLlib minimises the mean loss, and the weights sum to the row count.
        estimator = LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=self.l2 / data.n_rows,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        train_df = data.vectors
        if data.n_rows >= MANY_ROWS:
            train_df = train_df.coalesce(
                choose_linear_partitions(data.spark, data.n_rows, data.partitions)
            )
        model = estimator.fit(train_df)
        return FitResult(
            model,
            describe_estimator(estimator),
            {},
            {"iterations": model.summary.totalIterations},
        )


# Gradient-boosted trees with early stopping


def _staged_scores(model: GBTClassificationModel, rows: DataFrame) -> list[float]:
    """Return the negative weighted mean log loss before boosting and after each tree. MLlib reports twice the loss."""
    return [-log(2), *(-loss / 2 for loss in model.evaluateEachIteration(rows))]


def _truncate_ensemble(
    spark: SparkSession, model: GBTClassificationModel, count: int
) -> GBTClassificationModel:
    """Return a model with only the first ``count`` trees, using a constructor that MLlib exposes only on the JVM."""
    sc = spark.sparkContext
    java_model = model._java_obj
    ml = sc._jvm.org.apache.spark.ml
    trees = sc._gateway.new_array(ml.regression.DecisionTreeRegressionModel, count)
    weights = sc._gateway.new_array(sc._gateway.jvm.double, count)
    trees[:], weights[:] = list(java_model.trees())[:count], model.treeWeights[:count]
    return GBTClassificationModel(
        ml.classification.GBTClassificationModel(model.uid, trees, weights)
    )


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Class-balanced gradient boosting that stops after ``patience`` iterations without a better holdout loss."""

    learning_rate: float = 0.05
    max_iterations: int = 300
    max_leaves: int = 31
    min_leaf_rows: int = 40
    l2: float = 0.0
    max_bins: int = 255
    patience: int = 10
    tolerance: float = 1e-7

    family = "hist_gradient_boosting"
    model_type = GBTClassificationModel
    fits_blocks = True

    def __post_init__(self) -> None:
        if min(self.max_leaves, self.max_bins) < 2:
            raise ValueError("max_leaves and max_bins must be at least 2")
        if (
            min(
                self.learning_rate,
                self.max_iterations,
                self.min_leaf_rows,
                self.patience,
            )
            <= 0
            or self.l2 < 0
        ):
            raise ValueError(f"Settings must be positive: {self}")

    @property
    def max_depth(self) -> int:
        return (self.max_leaves - 1).bit_length()

    def replaced(self) -> dict[str, str]:
        return {
            "max_leaves": f"a depth of {self.max_depth}, which allows {2**self.max_depth} leaves",
            "l2": "nothing: leaf values are mean gradients, without a penalty",
            "learning_rate": "a step size that applies from the second tree on; the first counts in full",
        }

    def effective_settings(self) -> dict[str, Any]:
        names = (
            "learning_rate",
            "max_depth",
            "min_leaf_rows",
            "max_bins",
            "patience",
            "tolerance",
        )
        return {name: getattr(self, name) for name in names}

    def ends_like(self, result: FitResult) -> bool:
        return (
            self._stop_in(result.curves["holdout_score"]) == result.work["trees_kept"]
        )

    def _estimator(self, seed: int, step: float, n_trees: int) -> GBTClassifier:
        return GBTClassifier(
            weightCol="weight",
            stepSize=step,
            maxIter=n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.max_bins,
            checkpointInterval=TREES_PER_CHECKPOINT,
            seed=seed,
        )

    def forecast_length(self, data: TrainingSet) -> tuple[int, int]:
        """Return the estimated number of trees needed and the number of trees trained in the pilot run.

        Holdout loss reaches its minimum at roughly the same cumulative step size for any learning rate, so a few large
        steps predict where many small ones will stop. The pilot is skipped if the initial estimate is close to
        ``max_iterations`` or the learning rate is already high.
        """

        def estimate_trees(cumulative_step: float) -> int:
            n_trees = self.patience + ceil(cumulative_step / self.learning_rate)
            return (
                n_trees
                if n_trees < NEAR_LIMIT * self.max_iterations
                else self.max_iterations
            )

        step_budget = REACH * cbrt(data.n_rows)
        if (
            estimate_trees(step_budget) == self.max_iterations
            or 2 * self.learning_rate > PILOT_STEP
        ):
            return estimate_trees(step_budget), 0
        pilot_trees = ceil(step_budget / PILOT_STEP) + 1
        scores = _staged_scores(
            self._estimator(data.seed, PILOT_STEP, pilot_trees).fit(data.fitted_rows),
            data.held_out_rows,
        )
        best_iter = scores.index(max(scores))
        return (
            estimate_trees((best_iter + PILOT_MARGIN) * PILOT_STEP)
            if best_iter < pilot_trees
            else self.max_iterations
        ), pilot_trees

    def fit(self, data: TrainingSet) -> FitResult:
        """Train boosted trees with early stopping.

        MLlib supports neither patience nor warm starts, so train the estimated number of trees and truncate the model
        where the stopping criterion is first met. If it is never met, retrain with ``max_iterations`` trees.
        """
        if data.in_blocks or (
            data.long_runs_on_blocks and self.max_iterations >= MANY_TREES
        ):
            return self._fit_blocks(data)
        data = data.for_boosting()
        planned_trees, pilot_trees = self.forecast_length(data)
        attempts = []
        for n_trees in (planned_trees, self.max_iterations):
            attempts.append(n_trees)
            estimator = self._estimator(data.seed, self.learning_rate, n_trees)
            model = estimator.fit(data.fitted_rows)
            holdout_scores = _staged_scores(model, data.held_out_rows)
            if stop := self._stop_in(holdout_scores):
                break
        truncated_model = _truncate_ensemble(data.vectors.sparkSession, model, stop)
        curves = {
            "train_score": _staged_scores(model, data.fitted_rows)[: stop + 1],
            "holdout_score": holdout_scores[: stop + 1],
        }
        tree_counts = {
            "pilot_trees": pilot_trees,
            "attempts": attempts,
            "trees_grown": pilot_trees + sum(attempts),
        }
        stats = {**tree_counts, "trees_kept": stop, "partitions": data.partitions}
        return FitResult(truncated_model, describe_estimator(estimator), curves, stats)

    def _fit_blocks(self, data: TrainingSet) -> FitResult:
        """Train on blocks. Each round reports training and holdout scores, so early stopping needs no pilot run."""
        booster = Booster(
            data.edges(self.max_bins),
            category_counts(data.preparation),
            data.class_weights,
            data.n_rows,
        )
        partitions = binned_partitions(
            data.spark, data.n_rows, data.concurrent_fits, TREE_ROWS_FACTOR
        )
        history = trees, weights, train_scores, holdout_scores = (
            [],
            [],
            [-log(2)],
            [-log(2)],
        )
        settings = (self.learning_rate, self.max_depth, self.min_leaf_rows)
        with closing(booster.rounds(data.blocks, partitions, *settings)) as rounds:
            while not self.should_stop(holdout_scores):
                for series, value in zip(history, next(rounds)):
                    series.append(value)
        estimator = self._estimator(data.seed, self.learning_rate, len(trees))
        model = build_classifier(data.spark, estimator, data.n_features, trees, weights)
        tree_counts = {
            "pilot_trees": 0,
            "attempts": [len(trees)],
            "trees_grown": len(trees),
            "trees_kept": len(trees),
        }
        stats = {
            **tree_counts,
            "partitions": partitions,
            "fitted_by": Booster.__module__,
        }
        return FitResult(
            model,
            describe_estimator(estimator),
            {"train_score": train_scores, "holdout_score": holdout_scores},
            stats,
        )

    def _stop_in(self, scores: Sequence[float]) -> int | None:
        return next(
            (
                n_trees
                for n_trees in range(len(scores))
                if self.should_stop(scores[: n_trees + 1])
            ),
            None,
        )

    def should_stop(self, holdout_scores: Sequence[float]) -> bool:
        """Return whether ``max_iterations`` is reached or none of the last ``patience`` scores beat the one before them."""
        iteration = len(holdout_scores) - 1
        if iteration >= self.patience:
            baseline, *recent = holdout_scores[-self.patience - 1 :]
            if max(recent) <= baseline + self.tolerance:
                return True
        return iteration >= self.max_iterations


# Feed-forward network with early stopping


def _evaluate_epoch(
    model: MultilayerPerceptronClassificationModel, data: TrainingSet
) -> tuple[float, float]:
    """Compute the mean training log loss and the holdout accuracy in a single pass."""
    scored_df = model.transform(data.vectors).select(
        "held_out",
        col("label").alias("y_true"),
        vector_to_array(col("probability"))[1].alias("y_prob"),
    )
    accuracy = avg((predicted_label() == col("y_true")).cast("int")).alias("accuracy")
    train_metrics, holdout_metrics = sorted(
        scored_df.groupBy("held_out")
        .agg(accuracy, *mean_losses(*class_indicators()))
        .collect()
    )
    return train_metrics.log_loss, holdout_metrics.accuracy


def _build_initial_model(
    spark: SparkSession, estimator: MultilayerPerceptronClassifier
) -> MultilayerPerceptronClassificationModel:
    """Build a model with the estimator's initial weights. MLlib requires a fit, so run zero iterations on a dummy row."""
    zeros = array_to_vector(array_repeat(lit(0.0), estimator.getLayers()[0]))
    dummy_df = spark.range(1, numPartitions=1).select(
        zeros.alias("features"), lit(0.0).alias("label")
    )
    return estimator.copy().setMaxIter(0).fit(dummy_df)


@dataclass(frozen=True)
class Network(Learner):
    """A multilayer perceptron without sample weights that keeps the earliest epoch with the best holdout accuracy.

    Each epoch runs ``steps_per_epoch`` full-batch L-BFGS steps, warm-started from the previous epoch. The first epoch
    is longer because accuracy peaks well before ranking quality is good, which could select an undertrained model.
    """

    hidden_layers: tuple[int, ...] = (64, 32)
    l2: float = 1e-4
    learning_rate: float = 1e-3
    batch_size: int = 256
    max_epochs: int = 200
    first_epoch_steps: int = 20
    steps_per_epoch: int = 3
    patience: int = 10
    tolerance: float = 1e-4

    family = "mlp_neural_network"
    model_type = MultilayerPerceptronClassificationModel
    first_iteration = 1
    fits_blocks = True

    def __post_init__(self) -> None:
        object.__setattr__(self, "hidden_layers", tuple(self.hidden_layers))
        counts = (
            self.batch_size,
            self.max_epochs,
            self.first_epoch_steps,
            self.steps_per_epoch,
            self.patience,
        )
        if min(self.learning_rate, *self.hidden_layers, *counts) <= 0 or self.l2 < 0:
            raise ValueError(f"Settings must be positive: {self}")

    def replaced(self) -> dict[str, str]:
        return {
            "activation": "sigmoid hidden layers instead of ReLU",
            "l2": "nothing: only early stopping limits the weights",
            "learning_rate": "the line search of L-BFGS",
            "batch_size": f"all rows, in epochs of {self.steps_per_epoch} steps ({self.first_epoch_steps} at first)",
        }

    def effective_settings(self) -> dict[str, Any]:
        names = (
            "hidden_layers",
            "first_epoch_steps",
            "steps_per_epoch",
            "patience",
            "tolerance",
        )
        return {name: getattr(self, name) for name in names}

    def ends_like(self, result: FitResult) -> bool:
        accuracies = result.curves["holdout_accuracy"]
        return self.should_stop(accuracies) and len(accuracies) <= self.max_epochs

    def fit(self, data: TrainingSet) -> FitResult:
        layers = [data.n_features, *self.hidden_layers, 2]
        estimator = MultilayerPerceptronClassifier(
            layers=layers, maxIter=self.first_epoch_steps, seed=data.seed
        )
        if data.in_blocks:
            return self._fit_blocks(data, estimator)
        description = describe_estimator(estimator)
        train_df = data.fitted_rows
        losses: list[float] = []
        accuracies: list[float] = []
        while not self.should_stop(accuracies):
            model = estimator.fit(train_df)
            loss, accuracy = _evaluate_epoch(model, data)
            if accuracy > max(accuracies, default=-inf):
                best_model = model
            losses.append(loss)
            accuracies.append(accuracy)
            estimator.setInitialWeights(model.weights).setMaxIter(self.steps_per_epoch)
        return FitResult(
            best_model,
            description,
            {"train_loss": losses, "holdout_accuracy": accuracies},
            {"epochs": len(losses)},
        )

    def _fit_blocks(
        self, data: TrainingSet, estimator: MultilayerPerceptronClassifier
    ) -> FitResult:
        description = describe_estimator(estimator)
        initial_weights = _build_initial_model(data.spark, estimator).weights.toArray()
        partitions = binned_partitions(data.spark, data.n_rows, data.concurrent_fits)
        replicas = SHARED_COPIES if data.concurrent_fits > 1 else 1
        layout_args = (
            partitions,
            replicas,
            estimator.getLayers(),
            category_counts(data.preparation),
        )
        losses: list[float] = []
        accuracies: list[float] = []
        with closing(
            epochs(
                data.blocks,
                *layout_args,
                initial_weights,
                self.first_epoch_steps,
                self.steps_per_epoch,
            )
        ) as epoch_results:
            while not self.should_stop(accuracies):
                weights, loss, accuracy = next(epoch_results)
                if accuracy > max(accuracies, default=-inf):
                    best_weights = weights
                losses.append(loss)
                accuracies.append(accuracy)
        model = _build_initial_model(
            data.spark, estimator.setInitialWeights(best_weights)
        )
        stats = {"epochs": len(losses), "fitted_by": epochs.__module__}
        return FitResult(
            model,
            description,
            {"train_loss": losses, "holdout_accuracy": accuracies},
            stats,
        )

    def should_stop(self, accuracies: Sequence[float]) -> bool:
        """Return whether ``max_epochs`` is reached or the best accuracy has not improved for over ``patience`` epochs."""
        best_accuracy, stalled_epochs = -inf, 0
        for accuracy in accuracies:
            stalled_epochs = (
                stalled_epochs + 1 if accuracy < best_accuracy + self.tolerance else 0
            )
            best_accuracy = max(best_accuracy, accuracy)
        return stalled_epochs > self.patience or len(accuracies) >= self.max_epochs

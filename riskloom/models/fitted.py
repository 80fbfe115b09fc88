"""Model fitting, scoring, metadata and persistence."""

import hashlib
import json
import time
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.columns import column
from riskloom.functions.scores import DEFAULT_THRESHOLD, predicted_label
from riskloom.models.catalog import create_learner
from riskloom.models.layout import LaidOut
from riskloom.models.training import HOLDOUT_SHARE, FitResult, Learner, TrainingSet
from riskloom.operators.preparation import Preparation
from riskloom.operators.splitting import SEED
from riskloom.runtime import CONCURRENT_JOBS, run_concurrently, create_local_table
from riskloom.sources.folders import Folder
from riskloom.spec import TableSpec

_PLAIN_FIELDS = (
    "seed",
    "partitions",
    "n_train",
    "fit_seconds",
    "concurrent_fits",
    "threshold",
    "reused",
)


@dataclass(frozen=True)
class FittedModel:
    """A trained classifier with its fitted preprocessing and decision threshold.

    ``fit_seconds`` excludes preprocessing and was measured while ``concurrent_fits`` fits shared the cluster.
    ``partitions`` is the partition count of the training data. A ``reused`` fit comes from an equivalent configuration
    or an earlier run, and retains its original fit time.
    """

    learner: Learner
    preparation: Preparation
    fit: FitResult
    seed: int
    partitions: int
    n_train: int
    fit_seconds: float
    concurrent_fits: int
    threshold: float = DEFAULT_THRESHOLD
    reused: bool = False

    def add_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability to a DataFrame with a ``features`` vector column."""
        model = (
            self.fit.model.copy()
            .setProbabilityCol(output_col)
            .setRawPredictionCol("")
            .setPredictionCol("")
        )
        return model.transform(df.drop(output_col)).withColumn(
            output_col, vector_to_array(col(output_col))[1]
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``y_prob`` and ``y_pred`` to a batch or streaming DataFrame of raw features."""
        scored_df = self.add_probability(_scoring_vectors(self, rows), "y_prob").drop(
            "features"
        )
        return scored_df.withColumn("y_pred", predicted_label(self.threshold))

    def describe(self) -> dict[str, Any]:
        """Return training metadata, including the requested settings and those the estimator actually used."""
        return {
            "model_name": self.learner.family,
            "settings": asdict(self.learner),
            "replaced_settings": self.learner.replaced(),
            "estimator": dict(self.fit.estimator),
            "work": dict(self.fit.work),
            "holdout_share": HOLDOUT_SHARE if self.learner.stops_early else 0.0,
            **{name: getattr(self, name) for name in _PLAIN_FIELDS},
        }

    def curves_document(self) -> dict[str, Any]:
        """Return the training curves and their lengths."""
        lengths = {series: len(values) for series, values in self.fit.curves.items()}
        return {
            "first_iteration": self.learner.first_iteration,
            "lengths": lengths,
            "curves": self.fit.curves,
        }

    def curve_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ``iteration`` and one column per training curve."""
        curves = self.fit.curves
        points = enumerate(zip(*curves.values()), start=self.learner.first_iteration)
        rows = (
            {"iteration": iteration, **dict(zip(curves, values))}
            for iteration, values in points
        )
        return create_local_table(
            spark,
            rows,
            ", ".join(["iteration int", *(f"{name} double" for name in curves)]),
        )

    def save(self, folder: Folder) -> None:
        """Save all artifacts needed for scoring: the classifier in MLlib format and the rest as JSON."""
        folder.write_document("model.json", self.describe())
        folder.write_document("preparation.json", self.preparation.to_document())
        folder.write_document("training_curves.json", self.curves_document())
        self.fit.model.save((folder / "classifier").path)

    @classmethod
    def load(cls, folder: Folder) -> "FittedModel":
        metadata = folder.read_document("model.json")
        learner = create_learner(metadata["model_name"], metadata["settings"])
        classifier = learner.model_type.load((folder / "classifier").path)
        curves = folder.read_document("training_curves.json")["curves"]
        return cls(
            learner,
            Preparation.from_document(folder.read_document("preparation.json")),
            FitResult(classifier, metadata["estimator"], curves, metadata["work"]),
            *(metadata[name] for name in _PLAIN_FIELDS),
        )


def _scoring_vectors(model: FittedModel, rows: DataFrame) -> DataFrame:
    """Add ``features`` in the model's preferred vector format. Sparse vectors cost a search at every tree node."""
    preparation = model.preparation
    use_dense = model.learner.scores_dense
    return (
        preparation.vectorize_densely(rows)
        if use_dense
        else preparation.vectorize(rows)
    )


def _timed_fit(
    learner: Learner, data: TrainingSet, concurrent_fits: int
) -> FittedModel:
    data.concurrent_fits = concurrent_fits
    start_time = time.perf_counter()
    fit_result = learner.fit(data)
    fit_seconds = time.perf_counter() - start_time
    metadata = (data.seed, data.partitions, data.n_rows, fit_seconds, concurrent_fits)
    return FittedModel(learner, data.preparation, fit_result, *metadata)


def fit_model(
    train: DataFrame | LaidOut, spec: TableSpec, learner: Learner, seed: int = SEED
) -> FittedModel:
    """Preprocess the training data (key, ``y_true`` and raw features) and fit a single learner."""
    data = TrainingSet(train, spec, seed, learner.stops_early)
    with data.cached_for([learner]):
        return _timed_fit(learner, data, 1)


def _digest(document: Any) -> str:
    return hashlib.sha256(json.dumps(document).encode()).hexdigest()[:24]


@dataclass(frozen=True)
class FitStore:
    """A cache of fitted models under ``folder``, keyed by training data and effective MLlib settings.

    Each model is saved as soon as it is fitted, so a resumed or extended search fits only the missing models. Without
    a folder nothing is persisted, but equivalent configurations still share one fit.
    """

    folder: Folder | None = None

    def fit(
        self,
        learners: Sequence[Learner],
        data: TrainingSet,
        at_once: int = CONCURRENT_JOBS,
        alongside: int = 0,
    ) -> list[FittedModel]:
        """Return a model per learner, reusing fits where possible and running up to ``at_once`` fits concurrently.

        ``alongside`` is the number of fits the caller is running concurrently on other data.
        """
        learners_by_key = defaultdict(list)
        for learner in dict.fromkeys(learners):
            learners_by_key[
                f"{learner.family}-{_digest(learner.effective_settings())}"
            ].append(learner)
        cache_dir = self.folder and self.folder / _digest(data.identity)
        concurrent_fits = min(at_once, len(learners_by_key)) + alongside

        def fit_group(cache_key: str) -> list[FittedModel]:
            cached = (
                [
                    FittedModel.load(path)
                    for path in (cache_dir / cache_key).finished_versions()
                ]
                if cache_dir
                else []
            )
            models = []
            for learner in learners_by_key[cache_key]:
                if cache_hit := next(
                    (model for model in cached if learner.ends_like(model.fit)), None
                ):
                    models.append(replace(cache_hit, learner=learner, reused=True))
                    continue
                models.append(_timed_fit(learner, data, concurrent_fits))
                cached.append(models[-1])
                if cache_dir:
                    with (cache_dir / cache_key).new_version() as version:
                        models[-1].save(version)
            return models

        with data.cached_for(learners):
            jobs = [partial(fit_group, cache_key) for cache_key in learners_by_key]
            groups = run_concurrently(data.spark, *jobs, at_once=at_once)
        models_by_learner = {
            model.learner: model for group in groups for model in group
        }
        return [models_by_learner[learner] for learner in learners]


@dataclass(frozen=True)
class Candidates:
    """Models fitted on the same preprocessed data, keyed by ``run_id``."""

    models: Mapping[int, FittedModel]

    @classmethod
    def fit(
        cls,
        train: DataFrame | LaidOut,
        spec: TableSpec,
        learners: Sequence[Learner],
        seed: int = SEED,
        at_once: int = CONCURRENT_JOBS,
        store: FitStore = FitStore(),
        long_runs_on_blocks: bool = False,
    ) -> "Candidates":
        """Preprocess the data once and fit the learners, up to ``at_once`` concurrently.

        Use ``at_once=1`` to measure fit times without contention.
        """
        if not learners:
            raise ValueError("There is no configuration to fit")
        data = TrainingSet(
            train,
            spec,
            seed,
            any(learner.stops_early for learner in learners),
            long_runs_on_blocks,
        )
        return cls(dict(enumerate(store.fit(learners, data, at_once), start=1)))

    def register(self, spark: SparkSession) -> DataFrame:
        """Return one row per model with its family, index within the family, settings and training metadata."""
        rows, family_counts = [], Counter()
        for run_id, model in self.models.items():
            metadata = model.describe()
            family_counts[model.learner.family] += 1
            rows.append(
                {
                    **metadata,
                    **model.fit.estimator,
                    "run_id": run_id,
                    "config_idx": family_counts[model.learner.family],
                    "params_json": json.dumps(metadata["settings"], sort_keys=True),
                    "learner_params_json": json.dumps(
                        model.fit.estimator["learner_parameters"]
                    ),
                    "replaced_json": json.dumps(metadata["replaced_settings"]),
                    "work_json": json.dumps(metadata["work"]),
                }
            )
        schema = """run_id bigint, model_name string, config_idx int, learner string, params_json string,
            learner_params_json string, replaced_json string, supports_sample_weight boolean,
            used_sample_weight boolean, holdout_share double, seed bigint, n_train bigint, fit_seconds double,
            concurrent_fits int, partitions int, work_json string, reused boolean"""
        return create_local_table(spark, rows, schema)

    def score(self, rows: DataFrame, key: str) -> DataFrame:
        """Return ``run_id``, key, ``split``, ``y_true`` and ``y_prob`` for every model and row in a single pass.

        Scores are computed once for configurations that share a fit. Dense and sparse vectors are each built at most
        once and shared by the models that use them.
        """
        id_cols = [column(key), "split", "y_true"]
        score_col_by_model = {}
        vector_cols = {}
        for model in self.models.values():
            if (use_dense := model.learner.scores_dense) not in vector_cols:
                vector_cols[use_dense] = f"_vectors_{len(vector_cols)}"
                rows = _scoring_vectors(model, rows).withColumnRenamed(
                    "features", vector_cols[use_dense]
                )
        scored_df = rows.select(*id_cols, *vector_cols.values())
        for run_id, model in self.models.items():
            score_col = str(run_id)
            if (
                source_col := score_col_by_model.setdefault(
                    id(model.fit.model), score_col
                )
            ) == score_col:
                features_df = scored_df.withColumn(
                    "features", col(vector_cols[model.learner.scores_dense])
                )
                scored_df = model.add_probability(features_df, score_col)
            else:
                scored_df = scored_df.withColumn(score_col, col(source_col))
        unpivoted_df = scored_df.drop("features", *vector_cols.values()).unpivot(
            id_cols, None, "run_id", "y_prob"
        )
        return unpivoted_df.select(col("run_id").cast("bigint"), *id_cols, "y_prob")

"""Training, comparison, tuning, testing and batch scoring of account default models."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    explode,
    lit,
    sequence,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from riskloom.cards import ACCOUNTS
from riskloom.functions.columns import column, rank_by, require_columns, shuffle_key
from riskloom.functions.scores import CONFUSION_CELLS, METRIC_NAMES, predicted_label
from riskloom.models.catalog import (
    BASELINE_LEARNERS,
    NETWORK_SEARCH,
    SEARCH_LEARNERS,
    DEFAULT_LOCK,
    TREE_SEARCH,
    Lock,
)
from riskloom.models.fitted import Candidates, FitStore, FittedModel, fit_model
from riskloom.models.layout import LaidOut
from riskloom.models.training import BoostedTrees, Learner, Logistic, Network
from riskloom.operators.running_totals import RANGES_PER_PARTITION, running_totals
from riskloom.operators.splitting import (
    FIT_SETS,
    SEED,
    TEST,
    TRAIN,
    VALIDATION,
    SplitShares,
    extend_split,
    validate_split_alignment,
)
from riskloom.queries.evaluation import (
    HEADLINE_METRICS,
    compute_additive_metrics,
    compare_default_and_tuned,
    sweep_all_metrics,
    build_leaderboard,
    measure_ranking,
    compute_classification_metrics,
    select_best_thresholds,
    precision_recall_curve,
    rank_within_family,
    roc_curve,
    pivot_metric_sets,
    compare_train_and_validation,
    rank_tuned_models,
)
from riskloom.queries.extracts import build_merged_table
from riskloom.runtime import (
    join_group_statistics,
    checkpoint,
    create_local_table,
    materialize_statistics,
    records,
    get_shuffle_partitions,
)
from riskloom.sources.folders import CSV_OPTIONS, Folder, Published
from riskloom.spec import TableSpec

LOCK_FILE = "lock.json"
# Fitted models are cached next to a job's output versions so that later runs can reuse them.
FITS_FOLDER = "fits"


# Training on the train split and evaluating on validation; test rows are never read


class Trial(NamedTuple):
    """Fitted candidate models, their persisted validation scores, and their run metadata with metrics.

    In ``results``, the ten validation metrics are unprefixed and the training metrics are prefixed with ``train_``.
    """

    candidates: Candidates
    validation: DataFrame
    results: DataFrame


def run_trial(
    table: DataFrame,
    splits: DataFrame,
    spec: TableSpec,
    folder: Folder,
    learners: Sequence[Learner],
    seed: int,
    fits: Folder,
    long_runs_on_blocks: bool = False,
) -> Trial:
    """Evaluate the learners and write their train and validation scores to ``folder``.

    Only models that are not already cached in ``fits`` are fitted.
    """
    dataset = LaidOut.joined(table, splits, spec, [TRAIN], [VALIDATION], seed)
    candidates = Candidates.fit(
        dataset.split(TRAIN),
        spec,
        learners,
        seed,
        store=FitStore(fits),
        long_runs_on_blocks=long_runs_on_blocks,
    )
    scored = candidates.score(dataset.rows, spec.id)
    scored.write.partitionBy("split").parquet(f"{folder.path}/scores")
    scores = folder.spark.read.schema(scored.schema).parquet(f"{folder.path}/scores")
    scores = scores.select(*map(column, scored.columns))
    column_renames = {"validation_n": "n_validation"} | {
        f"validation_{name}": name for name in METRIC_NAMES
    }
    metrics = (
        compare_train_and_validation(scores, ["run_id"])
        .drop("train_n")
        .withColumnsRenamed(column_renames)
    )
    results = materialize_statistics(
        candidates.register(folder.spark).join(metrics, "run_id")
    )
    if results.isEmpty():
        raise ValueError("Models cannot be compared without validation rows")
    return Trial(candidates, scores.where(col("split") == VALIDATION), results)


def search(
    table: DataFrame,
    splits: DataFrame,
    spec: TableSpec,
    out: Folder,
    learners: Sequence[Learner],
    seed: int = SEED,
) -> Published:
    """Publish and return each configuration's hyperparameters, metrics and rank, and save the best model per family."""
    with out.new_version() as folder:
        trial = run_trial(
            table, splits, spec, folder, learners, seed, out / FITS_FOLDER
        )
        ranked = materialize_statistics(rank_within_family(trial.results))
        ranked.write.csv(f"{folder.path}/search_results", **CSV_OPTIONS)
        for best_run in ranked.where(col("config_rank") == 1).collect():
            trial.candidates.models[best_run.run_id].save(
                folder / "models" / best_run.model_name
            )
    return Published(folder, ranked)


def fit_on_train(
    dataset: LaidOut, spec: TableSpec, out: Folder, learner: Learner, seed: int = SEED
) -> FittedModel:
    """Fit one learner on the train split, and publish the model with its hyperparameters and training curves."""
    model = fit_model(dataset.split(TRAIN), spec, learner, seed)
    with out.new_version() as folder:
        model.save(folder / "model")
    return model


def compare(
    table: DataFrame,
    splits: DataFrame,
    spec: TableSpec,
    out: Folder,
    learners: Sequence[Learner] = BASELINE_LEARNERS,
    seed: int = SEED,
    fits: Folder | None = None,
) -> Published:
    """Fit one learner per family and publish the models, predictions and curves. Returns the ranking."""
    if len({learner.family for learner in learners}) < len(learners):
        raise ValueError(
            "A comparison takes one configuration per family; tune to try several"
        )
    validate_split_alignment(table, splits, spec)
    with out.new_version() as folder:
        trial = run_trial(
            table, splits, spec, folder, learners, seed, fits or out / FITS_FOLDER
        )
        ranking = materialize_statistics(
            build_leaderboard(trial.results).orderBy("model_rank")
        )
        group_cols = ["model_name"]
        scored = join_group_statistics(
            trial.validation, ranking.select("run_id", *group_cols), ["run_id"]
        )
        folder.write_reports(
            summaries={
                "ranking": lambda: ranking,
                "metrics_long": lambda: ranking.unpivot(
                    group_cols, list(HEADLINE_METRICS), "metric", "score"
                ),
                "confusion": lambda: compute_additive_metrics(
                    scored, group_cols
                ).select(*group_cols, *CONFUSION_CELLS),
            },
            details={
                "roc_points": lambda: roc_curve(scored, group_cols),
                "precision_recall_points": lambda: precision_recall_curve(
                    scored, group_cols
                ),
                "validation_predictions": lambda: scored.withColumn(
                    "y_pred", predicted_label()
                ),
            },
        )
        ranked_rows = ranking.collect()
        models = {
            row.model_name: trial.candidates.models[row.run_id] for row in ranked_rows
        }
        for name, model in models.items():
            model.save(folder / "models" / name)
        summary = {
            "winner": ranked_rows[0].model_name,
            "ranked_by": "validation pr_auc",
            "n_train": ranked_rows[0].n_train,
            "n_validation": ranked_rows[0].n_validation,
            "models": {name: model.describe() for name, model in models.items()},
        }
        folder.write_document("summary.json", summary)
    return Published(folder, ranking)


# Tuning hyperparameters and thresholds per model family, and locking the best configuration


def tune(
    table: DataFrame,
    splits: DataFrame,
    spec: TableSpec,
    out: Folder,
    learners: Sequence[Learner] = SEARCH_LEARNERS,
    seed: int = SEED,
    fits: Folder | None = None,
    long_runs_on_blocks: bool = False,
) -> Published:
    """Publish the search results, each family's best model and the lock file. Returns one row per family.

    Fitted models are cached in ``fits`` (under ``out`` by default), so a resumed or expanded search reuses them.
    ``long_runs_on_blocks`` speeds up tuning tree models on small datasets; see :class:`TrainingSet` for its effects.
    """
    validate_split_alignment(table, splits, spec)
    with out.new_version() as folder:
        trial = run_trial(
            table,
            splits,
            spec,
            folder,
            learners,
            seed,
            fits or out / FITS_FOLDER,
            long_runs_on_blocks,
        )
        ranking = rank_tuned_models(trial.results, trial.validation).withColumn(
            "is_locked", col("model_rank") == 1
        )
        ranking = materialize_statistics(
            ranking.join(trial.results.select("run_id", "n_validation"), "run_id")
        )
        group_cols = ["model_name"]
        scored = join_group_statistics(
            trial.validation,
            ranking.select("run_id", *group_cols, "threshold"),
            ["run_id"],
        )
        sweep = materialize_statistics(sweep_all_metrics(scored, group_cols))
        prediction_cols = {
            "y_pred_default": predicted_label(),
            "y_pred_tuned": predicted_label(col("threshold")),
        }
        folder.write_reports(
            summaries={
                "search_results": lambda: rank_within_family(trial.results),
                "threshold_sweep": lambda: sweep,
                "default_vs_tuned": lambda: compare_default_and_tuned(
                    sweep, group_cols
                ),
                "default_vs_tuned_wide": lambda: pivot_metric_sets(
                    compare_default_and_tuned(sweep, group_cols), group_cols
                ),
                "ranking": lambda: ranking,
            },
            details={
                "validation_predictions": lambda: scored.withColumns(prediction_cols)
            },
        )
        _save_best_models_and_lock(
            folder, trial.candidates, ranking, select_best_thresholds(sweep, group_cols)
        )
    return Published(folder, ranking)


def _save_best_models_and_lock(
    folder: Folder, candidates: Candidates, ranking: DataFrame, thresholds: DataFrame
) -> None:
    """Save each family's best model with its tuned threshold, and write the lock file for the top-ranked model."""
    threshold_rows, locks = records(thresholds), []
    families: dict[str, Any] = {}
    for best_run in ranking.orderBy("model_rank").collect():
        model = replace(
            candidates.models[best_run.run_id], threshold=best_run.threshold
        )
        model.save(folder / "models" / best_run.model_name)
        locks.append(Lock(model.learner, model.threshold).to_document())
        by_criterion = {
            row["criterion"]: row
            for row in threshold_rows
            if row["model_name"] == best_run.model_name
        }
        families[best_run.model_name] = {
            **locks[-1],
            "config_idx": best_run.config_idx,
            "best_by": by_criterion,
        }
    selection_criteria = {
        "model_chosen_by": "validation pr_auc",
        "threshold_chosen_by": "validation f1",
    }
    folder.write_document(
        LOCK_FILE, {**locks[0], **selection_criteria, "families": families}
    )


def publish_lock(lock: Lock, out: Folder) -> Folder:
    """Publish a lock file for a configuration selected outside the tuning stage."""
    with out.new_version() as folder:
        folder.write_document(LOCK_FILE, lock.to_document())
    return folder


def read_lock(source: Folder) -> Lock:
    """Read the locked configuration from a JSON file or from the current version of a published folder."""
    lock_file = source if source.is_file() else source.current() / LOCK_FILE
    return Lock.from_document(lock_file.read_document())


def read_tuned_models(tuning_folder: Folder) -> dict[str, FittedModel]:
    """Load each family's best model, as fitted on the train split."""
    version = tuning_folder.current()
    return {
        name: FittedModel.load(version / "models" / name)
        for name in version.read_document(LOCK_FILE)["families"]
    }


# Refitting the locked configuration, evaluating it once on the test split, and batch scoring


def _refit(
    folder: Folder, dataset: LaidOut, spec: TableSpec, lock: Lock, seed: int
) -> FittedModel:
    """Refit the preprocessing, class weights and model on train and validation combined, and save them."""
    model = fit_model(dataset.split(*FIT_SETS["refit"]), spec, lock.learner, seed)
    model = replace(model, threshold=lock.threshold)
    model.save(folder / "model")
    return model


def refit_and_test(
    table: DataFrame,
    splits: DataFrame,
    spec: TableSpec,
    lock_source: Folder,
    out: Folder,
    seed: int = SEED,
) -> Published:
    """Publish the refitted model with its test metrics and curves. Returns the test predictions."""
    lock = read_lock(lock_source)
    validate_split_alignment(table, splits, spec)
    dataset = LaidOut.joined(table, splits, spec, FIT_SETS["refit"], [TEST], seed)
    with out.new_version() as folder:
        model = _refit(folder, dataset, spec, lock, seed)
        scored = model.score(dataset.split(TEST).rows).select(
            column(spec.id),
            lit(lock.learner.family).alias("model_name"),
            "y_true",
            "y_prob",
            lit(float(lock.threshold)).alias("locked_threshold"),
            "y_pred",
        )
        scored.write.parquet(f"{folder.path}/test_predictions")
        scored, group_cols = out.spark.read.parquet(
            f"{folder.path}/test_predictions"
        ), ["model_name"]
        metrics = materialize_statistics(
            compute_classification_metrics(scored, group_cols, lock.threshold)
        )
        folder.write_reports(
            summaries={
                "test_metrics": lambda: metrics,
                "confusion": lambda: metrics.select(*group_cols, *CONFUSION_CELLS),
            },
            details={
                "roc_points": lambda: roc_curve(scored, group_cols),
                "precision_recall_points": lambda: precision_recall_curve(
                    scored, group_cols
                ),
            },
        )
        summary = {
            **model.describe(),
            "fitted_on": FIT_SETS["refit"],
            "test": next(iter(records(metrics)), None),
        }
        folder.write_document("summary.json", summary)
    return Published(folder, scored)


def publish_model(
    table: DataFrame,
    splits: DataFrame,
    spec: TableSpec,
    lock: Lock,
    out: Folder,
    seed: int = SEED,
) -> Folder:
    """Publish the refitted model for scoring, without using the test split."""
    with out.new_version() as folder:
        _refit(
            folder,
            LaidOut.joined(table, splits, spec, FIT_SETS["refit"], seed=seed),
            spec,
            lock,
            seed,
        )
    return folder


def read_model(model_folder: Folder) -> FittedModel:
    """Load the model, including its preprocessing and threshold, from the current version of a folder."""
    return FittedModel.load(model_folder.current() / "model")


def score_records(
    records_to_score: DataFrame, keys: Sequence[str], model_folder: Folder, out: Folder
) -> Published:
    """Publish ``scores``: the keys, ``y_prob`` and ``y_pred`` of each record, with duplicates removed."""
    require_columns(records_to_score, keys, "The table to score")
    # Duplicates get the same score, so deduplicate after scoring, when there is far less data to shuffle.
    scored = (
        read_model(model_folder)
        .score(records_to_score)
        .select(*map(column, keys), "y_prob", "y_pred")
        .distinct()
    )
    with out.new_version() as folder:
        scored.write.parquet(f"{folder.path}/scores")
    return Published(folder, out.spark.read.parquet(f"{folder.path}/scores"))


def retrain(
    table: DataFrame,
    extract_lines: DataFrame,
    splits: DataFrame,
    spec: TableSpec,
    lock_source: Folder,
    out: Folder,
    fractions: SplitShares = SplitShares(),
    seed: int = SEED,
) -> Published:
    """Merge the extracts, assign splits to new rows only, and refit and test the locked configuration.

    Publishes ``accounts`` and ``splits``, which can be used as inputs to comparison and tuning, and the final stage's
    outputs under ``final``. Returns each merged row's label and split, plus the score and prediction for test rows.
    """
    with out.new_version() as folder:
        build_merged_table(table, extract_lines, spec).write.parquet(
            f"{folder.path}/accounts"
        )
        merged = out.spark.read.parquet(f"{folder.path}/accounts")
        extend_split(merged, splits, spec, fractions, seed).write.parquet(
            f"{folder.path}/splits"
        )
        extended_splits = out.spark.read.parquet(f"{folder.path}/splits")
        test_predictions = refit_and_test(
            merged, extended_splits, spec, lock_source, folder / "final", seed
        ).table
    return Published(
        folder,
        extended_splits.join(
            test_predictions.select(column(spec.id), "y_prob", "y_pred"),
            spec.id,
            "left",
        ),
    )


# Permutation feature importance


def _assign_random_positions(
    df: DataFrame, key: str, repeats: int, seed: int, struct_name: str
) -> DataFrame:
    """Pack each row into a struct and assign its position (``place``) in one random permutation per ``repeat``.

    Numbering is distributed, so no single task holds an entire permutation.
    """
    replicated = df.select(
        struct("*").alias(struct_name),
        explode(sequence(lit(1), lit(repeats))).alias("repeat"),
    )
    sort_key = xxhash64(shuffle_key(col(struct_name)[key], seed, struct_name), "repeat")
    n_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    boundaries = [2.0**64 * (i / n_ranges - 0.5) for i in range(1, n_ranges)]
    hashed = replicated.withColumns({"draw": sort_key, "one": lit(1)})
    numbered = running_totals(
        hashed, ["repeat"], "draw", ["one"], boundaries, keep=[struct_name]
    )
    return numbered.select("repeat", col("one_through").alias("place"), struct_name)


def pair_with_permuted_rows(
    df: DataFrame, key: str, repeats: int, seed: int = SEED
) -> DataFrame:
    """Randomly pair every ``row`` one-to-one with a ``donor`` row for each ``repeat``. Keys must be unique."""
    originals, donors = (
        _assign_random_positions(df, key, repeats, seed, name)
        for name in ("row", "donor")
    )
    return originals.join(donors, ["repeat", "place"]).drop("place")


def permutation_importance(
    df: DataFrame,
    spec: TableSpec,
    score_fn: Callable[[DataFrame], DataFrame],
    repeats: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Compute each feature's mean drop in average precision when permuted, with its standard deviation and rank.

    ``score_fn`` adds ``y_prob`` to a DataFrame of raw features. Within a repeat all features use the same permutation,
    so the rows are shuffled ``repeats`` times rather than once per feature.
    """
    df = checkpoint(df.select(column(spec.id), "y_true", *map(column, spec.features)))
    baseline = measure_ranking(
        checkpoint(score_fn(df).select("y_true", "y_prob")), []
    ).first()
    pairs = pair_with_permuted_rows(df, spec.id, repeats, seed)
    # Repartition explicitly: the explode multiplies the row count by the number of features, which AQE cannot predict.
    variants = pairs.repartition(
        get_shuffle_partitions(df.sparkSession), col("row")[spec.id]
    ).withColumn("feature", explode(lit(list(spec.features))))
    feature_cols = [
        when(col("feature") == name, col("donor")[name])
        .otherwise(col("row")[name])
        .alias(name)
        for name in spec.features
    ]
    group_cols = ["feature", "repeat"]
    scored = checkpoint(
        score_fn(variants.select(*group_cols, "row.y_true", *feature_cols)).select(
            *group_cols, "y_true", "y_prob"
        )
    )
    pr_auc_drop = baseline.pr_auc - col("pr_auc")
    summary = (
        measure_ranking(scored, group_cols)
        .groupBy("feature")
        .agg(
            F.max(col("n_positive") + col("n_negative")).alias("n_validation"),
            lit(baseline.pr_auc).cast("double").alias("base_pr_auc"),
            avg(pr_auc_drop).alias("importance"),
            stddev_samp(pr_auc_drop).alias("importance_std"),
        )
    )
    rank = rank_by(desc("importance"), "feature").alias("feature_rank")
    return materialize_statistics(summary.select("feature", rank, *summary.columns[1:]))


def publish_feature_importance(
    table: DataFrame,
    splits: DataFrame,
    spec: TableSpec,
    learner: Learner,
    out: Folder,
    seed: int = SEED,
) -> Published:
    """Fit on train and publish the model metadata and validation feature importances. Returns the importances."""
    validate_split_alignment(table, splits, spec)
    dataset = LaidOut.joined(table, splits, spec, [TRAIN], [VALIDATION], seed)
    model = fit_model(dataset.split(TRAIN), spec, learner, seed)
    importance = permutation_importance(
        dataset.split(VALIDATION).rows, spec, model.score, seed=seed
    )
    with out.new_version() as folder:
        folder.write_document("model.json", model.describe())
        importance.write.csv(f"{folder.path}/feature_importance", **CSV_OPTIONS)
    return Published(folder, importance)


# Job entry points that read the credit card tables from a data directory


def _fit_and_score_validation(
    spark: SparkSession, data_dir: str, out: str | None, learner: Learner
) -> DataFrame:
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    splits = spark.read.parquet(f"{data_dir}/saved_splits.parquet")
    dataset = LaidOut.joined(accounts, splits, ACCOUNTS, [TRAIN], [VALIDATION])
    model = fit_on_train(dataset, ACCOUNTS, Folder.at(spark, out), learner)
    scored = model.score(dataset.split(VALIDATION).rows)
    return scored.select(ACCOUNTS.id, "y_true", "y_prob", "y_pred")


def _run_hyperparameter_search(
    spark: SparkSession, data_dir: str, out: str | None, learners: Sequence[Learner]
) -> DataFrame:
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    splits = spark.read.parquet(f"{data_dir}/saved_splits.parquet")
    results = search(accounts, splits, ACCOUNTS, Folder.at(spark, out), learners).table
    validation_cols = [
        col(name).alias(f"validation_{name}") for name in ("pr_auc", "roc_auc", "f1")
    ]
    return results.select(
        "config_idx",
        "config_rank",
        "n_train",
        "n_validation",
        "train_pr_auc",
        *validation_cols,
    )


def logistic_coefficients(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the logistic regression baseline's coefficient for each preprocessed feature, and its intercept."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    splits = spark.read.parquet(f"{data_dir}/saved_splits.parquet")
    train = LaidOut.joined(accounts, splits, ACCOUNTS, [TRAIN])
    model = fit_on_train(train, ACCOUNTS, Folder.at(spark, out), Logistic())
    terms = [*model.preparation.feature_names(), "intercept"]
    values = [
        *model.fit.model.coefficients.toArray().tolist(),
        model.fit.model.intercept,
    ]
    rows = ({"term": term, "coefficient": value} for term, value in zip(terms, values))
    return create_local_table(spark, rows, "term string, coefficient double")


def fit_logistic_regression(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit and publish the class-balanced logistic regression baseline. Returns validation scores."""
    return _fit_and_score_validation(spark, data_dir, out, Logistic())


def fit_boosted_trees(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit class-balanced boosted trees and publish them with their hyperparameters. Returns validation scores."""
    return _fit_and_score_validation(spark, data_dir, out, BoostedTrees())


def fit_neural_network(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit an unweighted neural network and publish it with its hyperparameters. Returns validation scores."""
    return _fit_and_score_validation(spark, data_dir, out, Network())


def boosting_training_curve(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the negated training and holdout loss after each boosting iteration, up to early stopping."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    splits = spark.read.parquet(f"{data_dir}/saved_splits.parquet")
    train = LaidOut.joined(accounts, splits, ACCOUNTS, [TRAIN])
    return fit_on_train(
        train, ACCOUNTS, Folder.at(spark, out), BoostedTrees()
    ).curve_table(spark)


def network_training_curve(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the network's loss and holdout accuracy per epoch, flagging the best epoch, whose weights are kept."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    splits = spark.read.parquet(f"{data_dir}/saved_splits.parquet")
    train = LaidOut.joined(accounts, splits, ACCOUNTS, [TRAIN])
    model = fit_on_train(train, ACCOUNTS, Folder.at(spark, out), Network())
    curve = model.curve_table(spark).withColumnRenamed("iteration", "epoch")
    accuracies = model.fit.curves["holdout_accuracy"]
    return curve.withColumn(
        "is_kept", col("epoch") == accuracies.index(max(accuracies)) + 1
    )


def search_boosted_trees(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rank six boosted-tree configurations on validation, and publish the results and the best model."""
    return _run_hyperparameter_search(spark, data_dir, out, TREE_SEARCH)


def search_neural_networks(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rank six neural network configurations on validation, and publish the results and the best model."""
    return _run_hyperparameter_search(spark, data_dir, out, NETWORK_SEARCH)


def model_run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the families on train sequentially; return their learners, parameters, fit times and sample weight usage."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    splits = spark.read.parquet(f"{data_dir}/saved_splits.parquet")
    train = LaidOut.joined(accounts, splits, ACCOUNTS, [TRAIN])
    candidates = Candidates.fit(train, ACCOUNTS, BASELINE_LEARNERS, at_once=1)
    return candidates.register(spark).drop("run_id", "config_idx")


def compare_model_families(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the comparison stage: rank logistic regression, boosted trees and a neural network on validation."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    splits = spark.read.parquet(f"{data_dir}/saved_splits.parquet")
    ranking = compare(accounts, splits, ACCOUNTS, Folder.at(spark, out)).table
    return ranking.select(
        "model_name",
        "model_rank",
        "used_sample_weight",
        "n_train",
        "n_validation",
        "train_pr_auc",
        *METRIC_NAMES,
    )


def tune_and_lock(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the tuning stage and return each family's best configuration and threshold, flagging the locked family."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    splits = spark.read.parquet(f"{data_dir}/saved_splits.parquet")
    ranking = tune(accounts, splits, ACCOUNTS, Folder.at(spark, out)).table
    metric_cols = ["pr_auc", "roc_auc", "threshold", "default_f1", "tuned_f1"]
    return ranking.select(
        "model_name", "n_validation", "config_idx", *metric_cols, "is_locked"
    )


def refit_and_test_once(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the final stage with ``DEFAULT_LOCK`` and return the refitted model's predictions on the test accounts."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    splits = spark.read.parquet(f"{data_dir}/saved_splits.parquet")
    folder = Folder.at(spark, out)
    lock_folder = publish_lock(DEFAULT_LOCK, folder / "lock")
    return refit_and_test(accounts, splits, ACCOUNTS, lock_folder, folder).table


def score_with_saved_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit, save and reload the ``DEFAULT_LOCK`` model, then batch score the incoming records."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    splits = spark.read.parquet(f"{data_dir}/saved_splits.parquet")
    incoming = spark.read.parquet(f"{data_dir}/incoming_accounts.parquet")
    folder = Folder.at(spark, out)
    model_folder = publish_model(
        accounts, splits, ACCOUNTS, DEFAULT_LOCK, folder / "model"
    )
    return score_records(
        incoming, ["record_id", ACCOUNTS.id], model_folder, folder / "scored"
    ).table


def retrain_on_delivered_sheets(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Retrain the ``DEFAULT_LOCK`` model and return each merged account's split, with scores for the test accounts."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    splits = spark.read.parquet(f"{data_dir}/saved_splits.parquet")
    extract_lines = spark.read.parquet(f"{data_dir}/account_sheets.parquet")
    folder = Folder.at(spark, out)
    lock_folder = publish_lock(DEFAULT_LOCK, folder / "lock")
    return retrain(accounts, extract_lines, splits, ACCOUNTS, lock_folder, folder).table


def feature_importance(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the drop in the ``DEFAULT_LOCK`` model's validation average precision when each feature is permuted."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    splits = spark.read.parquet(f"{data_dir}/saved_splits.parquet")
    return publish_feature_importance(
        accounts, splits, ACCOUNTS, DEFAULT_LOCK.learner, Folder.at(spark, out)
    ).table

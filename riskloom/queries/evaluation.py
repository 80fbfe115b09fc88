"""Evaluation metrics for logged predictions, with model selection and threshold tuning.

Metrics are computed per ``by`` group, so one call covers many models or splits. Rows with a missing score or label
are excluded, duplicates are retained, and all rows have equal weight.

A run registry has one row per fitted model: ``run_id``, ``model_name`` (the model family), ``config_idx`` and
``params_json``. Model rankings sort only the registry, whose size is independent of the number of predictions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    min_by,
    rint,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    width_bucket,
)

from riskloom.functions.columns import (
    column,
    highest,
    ascending_sort_key,
    named,
    rank_by,
)
from riskloom.functions.scores import (
    CONFUSION_CELLS,
    DEFAULT_THRESHOLD,
    METRIC_NAMES,
    class_counts,
    clipped_probability,
    confusion_counts,
    predicted_label,
    decision_metrics,
    has_score,
    has_score_and_label,
    mean_losses,
    class_indicators,
    safe_divide,
)
from riskloom.operators.running_totals import balanced_edges, running_totals
from riskloom.operators.splitting import TEST, TRAIN, VALIDATION
from riskloom.runtime import (
    join_group_statistics,
    cached,
    materialize_statistics,
    records,
)
from riskloom.sources.folders import CSV_OPTIONS, Folder, Published

BY_RUN = ["run_id"]
BY_RUN_AND_SPLIT = ["run_id", "split"]

# Bins per unit of log-odds for approximate ranking metrics. A refinement pass adds FINER_CELLS more bins.
CELLS_PER_LOG_ODDS = 256
FINER_CELLS = 8192

# Candidate thresholds, in hundredths: 0.05, 0.06, ..., 0.95.
THRESHOLD_GRID = range(5, 96)

# The metric each threshold selection criterion maximises, followed by its tie-breakers in order.
CRITERIA = {
    "f1": ("f1", "balanced_accuracy", "precision"),
    "balanced_accuracy": ("balanced_accuracy", "f1", "recall"),
}

# Maps wide-format column prefixes to metric set labels for the default vs. tuned threshold comparison.
METRIC_SETS = {"default": "default_0.5", "tuned": "tuned_threshold_f1"}

# Key metrics shown in reports, with the primary ranking metric first.
HEADLINE_METRICS = (
    "pr_auc",
    "roc_auc",
    "balanced_accuracy",
    "f1",
    "recall",
    "precision",
)


# Additive metrics


def compute_additive_metrics(
    predictions: DataFrame,
    by: Sequence[str],
    threshold: float | Column = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the metrics that need no sort: confusion counts, the six decision metrics, log loss and Brier score.

    This is a single aggregation with constant-size state per group, so it also supports streaming DataFrames.
    """
    agg_exprs = [
        *confusion_counts(col("y_prob") >= threshold, *class_indicators()),
        *mean_losses(*class_indicators()),
    ]
    return (
        predictions.where(has_score_and_label())
        .groupBy(*by)
        .agg(*agg_exprs)
        .withColumns(decision_metrics())
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for each run and split at the default threshold."""
    predictions = spark.read.parquet(f"{data_dir}/predictions.parquet")
    metrics = compute_additive_metrics(predictions, BY_RUN_AND_SPLIT)
    return metrics.select(*BY_RUN_AND_SPLIT, *CONFUSION_CELLS)


def locked_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decision metrics for each run and split at the run's locked threshold."""
    predictions = spark.read.parquet(f"{data_dir}/predictions.parquet")
    runs = spark.read.parquet(f"{data_dir}/model_runs.parquet")
    with_thresholds = join_group_statistics(
        predictions, runs.select("run_id", "locked_threshold"), BY_RUN
    )
    metrics = compute_additive_metrics(
        with_thresholds,
        [*BY_RUN_AND_SPLIT, "locked_threshold"],
        col("locked_threshold"),
    )
    return metrics.drop(*CONFUSION_CELLS, "log_loss", "brier_score")


def probability_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log loss and Brier score of the predicted probabilities for each run and split."""
    predictions = spark.read.parquet(f"{data_dir}/predictions.parquet")
    metrics = compute_additive_metrics(predictions, BY_RUN_AND_SPLIT)
    return metrics.select(*BY_RUN_AND_SPLIT, "n", "log_loss", "brier_score")


# Exact AUC metrics and curves


def compute_cumulative_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute cumulative class counts per group and distinct score, the basis of all exact curves and AUCs.

    ``positives`` and ``negatives`` count rows with exactly that score; ``tp`` and ``fp`` count rows at or above it.
    The columns added by :func:`running_totals` are retained. The input is scanned twice, so persist predictions
    that are expensive to compute.
    """
    valid_predictions = predictions.where(has_score_and_label())
    score_counts = valid_predictions.groupBy(*by, "y_prob").agg(*class_counts())
    totals = running_totals(
        score_counts,
        by,
        "y_prob",
        ["positives", "negatives"],
        balanced_edges(valid_predictions, "y_prob"),
    )
    return totals.withColumns(
        {
            output_col: col(f"{count_col}_total")
            - col(f"{count_col}_through")
            + col(count_col)
            for output_col, count_col in (("tp", "positives"), ("fp", "negatives"))
        }
    )


def _build_auc_aggregates(precision: Column) -> list[Column]:
    """Build aggregates over cumulative counts: class sizes, ROC AUC (ties count as half) and average precision."""
    positives = col("positives")
    negatives = col("negatives")
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return [
        F.sum(positives).alias("n_positive"),
        F.sum(negatives).alias("n_negative"),
        try_divide(F.sum(negatives * (col("tp") - positives / 2)), pair_count).alias(
            "roc_auc"
        ),
        safe_divide(F.sum(positives * precision), F.sum(positives)).alias("pr_auc"),
    ]


def _precision_expr() -> Column:
    return col("tp") / (col("tp") + col("fp"))


def measure_ranking(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact ``roc_auc`` (null for single-class groups) and ``pr_auc`` (step-wise average precision)."""
    return (
        compute_cumulative_counts(predictions, by)
        .groupBy(*by)
        .agg(*_build_auc_aggregates(_precision_expr()))
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact ROC AUC and average precision for each run and split."""
    predictions = spark.read.parquet(f"{data_dir}/predictions.parquet")
    return measure_ranking(predictions, BY_RUN_AND_SPLIT)


def compute_classification_metrics(
    predictions: DataFrame, by: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute all ten metrics, plus the row count ``n``, class sizes and confusion counts."""
    count_cols = col("positives"), col("negatives")
    agg_exprs = [
        *confusion_counts(col("y_prob") >= threshold, *count_cols),
        *mean_losses(*count_cols),
    ]
    return (
        compute_cumulative_counts(predictions, by)
        .groupBy(*by)
        .agg(*_build_auc_aggregates(_precision_expr()), *agg_exprs)
        .withColumns(decision_metrics())
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten standard metrics for each run and split at the default threshold."""
    predictions = spark.read.parquet(f"{data_dir}/predictions.parquet")
    metrics = compute_classification_metrics(predictions, BY_RUN_AND_SPLIT)
    return metrics.select(*BY_RUN_AND_SPLIT, "n", *METRIC_NAMES)


def _build_curve_points(
    by: Sequence[str],
    steps: DataFrame,
    point: dict[str, Column],
    origin: dict[str, Column],
) -> DataFrame:
    """Emit one ``point`` per row of ``steps``, plus the curve's ``origin`` for each group's highest-scoring row."""
    origin_struct = struct(
        *named({**point, "threshold": lit(None).cast("double"), **origin})
    )
    is_max_score = col("tp") + col("fp") == col("positives") + col("negatives")
    point_struct = struct(*named(point))
    return steps.select(
        *by,
        inline(
            when(is_max_score, array(origin_struct, point_struct)).otherwise(
                array(point_struct)
            )
        ),
    )


def roc_curve(
    predictions: DataFrame, by: Sequence[str], drop_intermediate: bool = True
) -> DataFrame:
    """Compute the exact ROC curve, including the origin. By default, drop points between two identical steps."""
    steps = compute_cumulative_counts(predictions, by)
    tp, fp, positives, negatives = map(col, ("tp", "fp", "positives", "negatives"))
    if drop_intermediate:
        matches_previous = positives.eqNullSafe(
            col("positives_previous")
        ) & negatives.eqNullSafe(col("negatives_previous"))
        steps = steps.where(~matches_previous | (tp + fp == positives + negatives))

    def build_point(
        true_positives: Column, false_positives: Column
    ) -> dict[str, Column]:
        return {
            "tp": true_positives,
            "fp": false_positives,
            "tpr": try_divide(true_positives, "positives_total"),
            "fpr": try_divide(false_positives, "negatives_total"),
        }

    return _build_curve_points(
        by,
        steps,
        {"threshold": col("y_prob"), **build_point(tp, fp)},
        build_point(lit(0), lit(0)),
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC curve for each run and split, without redundant points."""
    predictions = spark.read.parquet(f"{data_dir}/predictions.parquet")
    return roc_curve(predictions, BY_RUN_AND_SPLIT)


def precision_recall_curve(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute one precision-recall point per distinct score, plus one for no positive predictions.

    ``baseline`` is the precision of a random classifier, equal to the positive class prevalence.
    """
    total_positives = col("positives_total")
    point = {
        "threshold": col("y_prob"),
        "n_flagged": col("tp") + col("fp"),
        "precision": _precision_expr(),
        "recall": try_divide("tp", total_positives),
        "baseline": total_positives / (total_positives + col("negatives_total")),
    }
    origin = {"n_flagged": lit(0), "precision": lit(1.0), "recall": lit(0.0)}
    return _build_curve_points(
        by, compute_cumulative_counts(predictions, by), point, origin
    )


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact precision-recall curve for each run and split, with the random-classifier baseline."""
    predictions = spark.read.parquet(f"{data_dir}/predictions.parquet")
    return precision_recall_curve(predictions, BY_RUN_AND_SPLIT)


# Approximate AUC metrics with bounded error, avoiding a full sort


def _aggregate_score_bins(
    predictions: DataFrame, bin_keys: Sequence[str | Column]
) -> DataFrame:
    return predictions.groupBy(*bin_keys).agg(
        *class_counts(), F.min("y_prob").alias("low"), F.max("y_prob").alias("high")
    )


def _estimate_bounded_auc(
    bins: DataFrame, by: Sequence[str], tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Return AUC estimates for groups whose error bound is below ``tolerance``, and the keys of the other groups.

    The row order within a bin is unknown, but the best-case and worst-case orderings bound each AUC. The estimate
    is the midpoint of those bounds.
    """
    positives, negatives, tp, fp = map(col, ("positives", "negatives", "tp", "fp"))
    score_desc_window = Window.partitionBy(*by).orderBy(desc("low"))
    bins = bins.withColumns(
        {
            "tp": F.sum(positives).over(score_desc_window),
            "fp": F.sum(negatives).over(score_desc_window),
        }
    )

    is_ambiguous = (col("low") < col("high")) & (positives > 0)
    max_precision = when(is_ambiguous, tp / (tp + fp - negatives)).otherwise(
        _precision_expr()
    )
    min_precision = when(
        is_ambiguous, (tp - positives + 1) / (tp - positives + 1 + fp)
    ).otherwise(_precision_expr())
    ambiguous_pairs = F.sum(when(is_ambiguous, positives.cast("double") * negatives))
    roc_bound_width = safe_divide(
        ambiguous_pairs, F.sum(positives).cast("double") * F.sum(negatives)
    )
    pr_bound_width = safe_divide(
        F.sum(positives * (max_precision - min_precision)), F.sum(positives)
    )

    is_within_tolerance = greatest(roc_bound_width, pr_bound_width) / 2 < tolerance
    estimates = materialize_statistics(
        bins.groupBy(*by).agg(
            *_build_auc_aggregates((max_precision + min_precision) / 2),
            is_within_tolerance.alias("is_close"),
        )
    )
    return estimates.where(col("is_close")).drop("is_close"), estimates.where(
        ~col("is_close")
    ).select(*by, "is_close")


def estimate_ranking_metrics(
    predictions: DataFrame, by: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """Approximate :func:`measure_ranking` within a guaranteed ``tolerance``.

    This usually takes one pass that shuffles only counts. Groups whose scores are concentrated in too few bins
    get a second pass that subdivides each bin in proportion to its row count. Only groups that still miss the
    tolerance fall back to the exact, sort-based computation.
    """
    log_odds = log(clipped_probability() / (1 - clipped_probability()))
    predictions = predictions.where(has_score_and_label()).withColumn(
        "cell", floor(log_odds * CELLS_PER_LOG_ODDS)
    )
    bin_keys = [*by, "cell"]
    with cached(_aggregate_score_bins(predictions, bin_keys)) as bins:
        estimates, unresolved_groups = _estimate_bounded_auc(bins, by, tolerance)
        if not unresolved_groups.isEmpty():
            bin_size = col("positives") + col("negatives")
            num_sub_bins = ceil(
                FINER_CELLS * bin_size / F.sum(bin_size).over(Window.partitionBy(*by))
            )
            bin_specs = join_group_statistics(bins, unresolved_groups, by).select(
                *bin_keys, "low", "high", num_sub_bins.alias("parts")
            )
            refined_bins = _aggregate_score_bins(
                join_group_statistics(predictions, bin_specs, bin_keys),
                [*bin_keys, width_bucket("y_prob", "low", "high", "parts")],
            )
            refined_estimates, unresolved_groups = _estimate_bounded_auc(
                refined_bins, by, tolerance
            )
            estimates = estimates.unionByName(refined_estimates)
    if unresolved_groups.isEmpty():
        return estimates
    return estimates.unionByName(
        measure_ranking(join_group_statistics(predictions, unresolved_groups, by), by)
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and average precision for each run and split to within 0.005, avoiding a full sort."""
    predictions = spark.read.parquet(f"{data_dir}/predictions.parquet")
    return estimate_ranking_metrics(predictions, BY_RUN_AND_SPLIT)


# Threshold sweeps and tuning


def count_by_threshold_bin(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each class by ``reached``, the highest threshold (in hundredths) a score meets. Supports streaming.

    Floating-point error means that flooring ``100 * y_prob`` would put a score of 0.57 below the threshold 0.57,
    so the score is compared with its nearest hundredth instead.
    """
    nearest_hundredth = rint(col("y_prob") * 100)
    threshold_bin = when(
        col("y_prob") >= nearest_hundredth / 100, nearest_hundredth
    ).otherwise(nearest_hundredth - 1)
    return (
        predictions.where(has_score_and_label())
        .groupBy(*by, threshold_bin.alias("reached"))
        .agg(*class_counts())
    )


def sweep_thresholds_from_counts(
    counts: DataFrame, by: Sequence[str], grid: range = THRESHOLD_GRID
) -> DataFrame:
    """Compute confusion counts and decision metrics per ``threshold`` from :func:`count_by_threshold_bin` output."""
    hundredths = explode(sequence(lit(grid[0]), lit(grid[-1]), lit(grid.step)))
    is_predicted_positive = col("reached") >= col("hundredths")
    return (
        counts.withColumn("hundredths", hundredths)
        .groupBy(*by, (col("hundredths") / 100).alias("threshold"))
        .agg(
            *confusion_counts(is_predicted_positive, col("positives"), col("negatives"))
        )
        .withColumns(decision_metrics())
    )


def sweep_decision_metrics(
    predictions: DataFrame, by: Sequence[str], grid: range = THRESHOLD_GRID
) -> DataFrame:
    """Compute confusion counts and decision metrics at each threshold in one pass over the predictions."""
    return sweep_thresholds_from_counts(
        count_by_threshold_bin(predictions, by), by, grid
    )


def sweep_all_metrics(
    predictions: DataFrame, by: Sequence[str], grid: range = THRESHOLD_GRID
) -> DataFrame:
    """Extend :func:`sweep_decision_metrics` with the four threshold-independent metrics, computed once per group."""
    invariant_metrics = compute_classification_metrics(predictions, by).select(
        *by, "roc_auc", "pr_auc", "log_loss", "brier_score"
    )
    return join_group_statistics(
        sweep_decision_metrics(predictions, by, grid), invariant_metrics, by
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's ten validation metrics at all 91 candidate thresholds."""
    predictions = spark.read.parquet(f"{data_dir}/predictions.parquet")
    validation = predictions.where(col("split") == VALIDATION)
    sweep = sweep_all_metrics(validation, BY_RUN)
    return sweep.select(*BY_RUN, "threshold", *METRIC_NAMES)


def _is_best_threshold(criterion: str, by: Sequence[str]) -> Column:
    return rank_by(*map(highest, CRITERIA[criterion]), "threshold", within=by) == 1


def _select_tagged_rows(
    sweep: DataFrame, tag_col: str, choices: dict[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition in ``choices``, with the condition's name in ``tag_col``."""
    tags = array(*[when(condition, tag) for tag, condition in choices.items()])
    return (
        sweep.withColumn(tag_col, tags)
        .withColumn(tag_col, explode(tag_col))
        .where(col(tag_col).isNotNull())
    )


def select_best_thresholds(
    sweep: DataFrame, by: Sequence[str], criteria: Sequence[str] = tuple(CRITERIA)
) -> DataFrame:
    """Select the best sweep row per group and ``criterion``, breaking remaining ties by lowest threshold."""
    return _select_tagged_rows(
        sweep,
        "criterion",
        {criterion: _is_best_threshold(criterion, by) for criterion in criteria},
    )


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best validation thresholds, one for F1 and one for balanced accuracy."""
    predictions = spark.read.parquet(f"{data_dir}/predictions.parquet")
    validation = predictions.where(col("split") == VALIDATION)
    sweep = sweep_decision_metrics(validation, BY_RUN)
    return select_best_thresholds(sweep, BY_RUN).select(
        *BY_RUN,
        "criterion",
        "threshold",
        "f1",
        "balanced_accuracy",
        "precision",
        "recall",
    )


def compare_default_and_tuned(sweep: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select each group's sweep rows at the default and best-F1 thresholds, tagged by ``metric_set``."""
    choices = {
        METRIC_SETS["default"]: col("threshold") == DEFAULT_THRESHOLD,
        METRIC_SETS["tuned"]: _is_best_threshold("f1", by),
    }
    return _select_tagged_rows(sweep, "metric_set", choices)


def pivot_metric_sets(
    comparison: DataFrame,
    by: Sequence[str],
    metrics: Sequence[str] = ("threshold", *METRIC_NAMES),
) -> DataFrame:
    """Pivot :func:`compare_default_and_tuned` output to one row per group, with ``default_`` and ``tuned_`` columns."""
    agg_exprs = [
        F.max(when(col("metric_set") == metric_set, col(metric))).alias(
            f"{prefix}_{metric}"
        )
        for metric in metrics
        for prefix, metric_set in METRIC_SETS.items()
    ]
    return comparison.groupBy(*by).agg(*agg_exprs)


def report_tuning_gain(predictions: DataFrame, out: Folder) -> Published:
    """Publish each run's validation metrics at 0.5 and at its best-F1 threshold.

    The report is written in both long and wide format; the returned table is in long format.
    """
    by = ["run_id"]
    sweep = sweep_all_metrics(predictions.where(col("split") == VALIDATION), by)
    comparison = materialize_statistics(compare_default_and_tuned(sweep, by))
    with out.new_version() as folder:
        folder.write_reports(
            {
                "long": lambda: comparison,
                "wide": lambda: pivot_metric_sets(comparison, by),
            }
        )
    return Published(folder, comparison)


def default_vs_tuned(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish each run's default vs. tuned threshold metrics in long and wide format, and return the long format."""
    predictions = spark.read.parquet(f"{data_dir}/predictions.parquet")
    comparison = report_tuning_gain(predictions, Folder.at(spark, out)).table
    return comparison.select(*BY_RUN, "metric_set", "threshold", *METRIC_NAMES)


def lock_thresholds_and_evaluate(predictions: DataFrame, out: Folder) -> Published:
    """Publish each run's best validation threshold as JSON, then return its test metrics at the saved threshold."""
    by, split = ["run_id"], col("split")
    tuned_thresholds = select_best_thresholds(
        sweep_decision_metrics(predictions.where(split == VALIDATION), by), by, ["f1"]
    )
    tuned_thresholds = tuned_thresholds.select(
        *by, "threshold", col("f1").alias("validation_f1")
    )
    with out.new_version() as folder:
        tuned_thresholds.write.json(f"{folder.path}/lock", ignoreNullFields=False)
    locked_thresholds = out.spark.read.json(
        f"{folder.path}/lock", tuned_thresholds.schema, mode="FAILFAST"
    )
    test_predictions = join_group_statistics(
        predictions.where(split == TEST), locked_thresholds, by
    )
    metrics = compute_additive_metrics(
        test_predictions, tuned_thresholds.columns, col("threshold")
    )
    output_cols = [
        *tuned_thresholds.columns,
        *CONFUSION_CELLS,
        "precision",
        "recall",
        "f1",
        "balanced_accuracy",
    ]
    return Published(folder, metrics.select(*output_cols))


def held_out_metrics_at_tuned_threshold(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each run's test metrics at a threshold tuned on the validation split and saved before evaluation."""
    predictions = spark.read.parquet(f"{data_dir}/predictions.parquet")
    return lock_thresholds_and_evaluate(predictions, Folder.at(spark, out)).table


# Model selection


def compare_train_and_validation(
    predictions: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return ``n`` and the ten metrics as ``train_`` and ``validation_`` columns for groups with both splits.

    A large ``pr_auc_gap`` (train minus validation) indicates overfitting.
    """
    split = col("split")
    metrics = compute_classification_metrics(
        predictions.where(split.isin(TRAIN, VALIDATION)), [*by, "split"]
    )
    agg_exprs = [
        F.max(when(split == split_name, col(metric))).alias(f"{split_name}_{metric}")
        for metric in ("n", *METRIC_NAMES)
        for split_name in (TRAIN, VALIDATION)
    ]
    wide_metrics = (
        metrics.groupBy(*by).agg(*agg_exprs).dropna(subset=["train_n", "validation_n"])
    )
    return wide_metrics.withColumn(
        "pr_auc_gap", col("train_pr_auc") - col("validation_pr_auc")
    )


def train_vs_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's train and validation metrics side by side to help detect overfitting."""
    predictions = spark.read.parquet(f"{data_dir}/predictions.parquet")
    metric_cols = [
        f"{split}_{metric}"
        for metric in ("n", "pr_auc", "roc_auc", "f1")
        for split in ("train", "validation")
    ]
    return compare_train_and_validation(predictions, BY_RUN).select(
        *BY_RUN, *metric_cols, "pr_auc_gap"
    )


def filter_validation_scores(predictions: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the validation predictions for the runs in ``registry``.

    A small registry is applied as an ``isin`` filter instead of a semi join, which lets the scan skip files.
    """
    validation = predictions.where(col("split") == VALIDATION)
    run_ids = materialize_statistics(registry.select("run_id"))
    if run_ids.isLocal():
        return validation.where(
            col("run_id").isin([run["run_id"] for run in records(run_ids)])
        )
    return join_group_statistics(validation, run_ids, ["run_id"], "left_semi").select(
        *map(column, predictions.columns)
    )


def compute_validation_results(
    predictions: DataFrame, registry: DataFrame
) -> DataFrame:
    """Join the registry to each run's validation metrics, dropping runs with no scored, labeled validation rows."""
    return registry.join(
        compute_classification_metrics(
            filter_validation_scores(predictions, registry), ["run_id"]
        ),
        "run_id",
    )


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six headline validation metrics for each registered run, in long format for plotting."""
    predictions = spark.read.parquet(f"{data_dir}/predictions.parquet")
    runs = spark.read.parquet(f"{data_dir}/model_runs.parquet")
    results = compute_validation_results(predictions, runs)
    return results.unpivot(
        ["run_id", "model_name"], list(HEADLINE_METRICS), "metric", "score"
    )


def build_leaderboard(results: DataFrame) -> DataFrame:
    """Add ``model_rank``, ordered by descending average precision. Rank 1 is the best model."""
    return results.withColumn(
        "model_rank", rank_by(highest("pr_auc"), "model_name", "run_id")
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the comparison-stage models by validation average precision."""
    predictions = spark.read.parquet(f"{data_dir}/predictions.parquet")
    runs = spark.read.parquet(f"{data_dir}/model_runs.parquet")
    comparison_results = compute_validation_results(
        predictions, runs.where(col("stage") == "comparison")
    )
    return build_leaderboard(comparison_results).select(
        "run_id",
        "model_name",
        "model_rank",
        *HEADLINE_METRICS,
        "accuracy",
        "log_loss",
        "brier_score",
    )


def rank_within_family(results: DataFrame) -> DataFrame:
    """Add ``config_rank``, ordered by descending average precision within each model family."""
    sort_keys = highest("pr_auc"), "config_idx", "run_id"
    return results.withColumn("config_rank", rank_by(*sort_keys, within=["model_name"]))


def rank_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the search-stage configurations within each model family by validation average precision."""
    predictions = spark.read.parquet(f"{data_dir}/predictions.parquet")
    runs = spark.read.parquet(f"{data_dir}/model_runs.parquet")
    search_results = compute_validation_results(
        predictions, runs.where(col("stage") == "search")
    )
    ranked = rank_within_family(search_results)
    return ranked.select(
        "run_id", "model_name", "config_idx", "n", "pr_auc", "config_rank"
    )


def select_best_configs(results: DataFrame) -> DataFrame:
    """Select each model family's best run by average precision, then ROC AUC, balanced accuracy and Brier score."""
    sort_keys = [
        *map(highest, ("pr_auc", "roc_auc", "balanced_accuracy")),
        ascending_sort_key("brier_score"),
    ]
    config_rank = rank_by(*sort_keys, "config_idx", "run_id", within=["model_name"])
    return (
        results.withColumn("place", config_rank).where(col("place") == 1).drop("place")
    )


def best_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model family's best search-stage configuration and the metrics used to select it."""
    predictions = spark.read.parquet(f"{data_dir}/predictions.parquet")
    runs = spark.read.parquet(f"{data_dir}/model_runs.parquet")
    search_results = compute_validation_results(
        predictions, runs.where(col("stage") == "search")
    )
    return select_best_configs(search_results).select(
        "model_name",
        "run_id",
        "config_idx",
        "params_json",
        "pr_auc",
        "roc_auc",
        "balanced_accuracy",
        "brier_score",
    )


def rank_tuned_models(results: DataFrame, predictions: DataFrame) -> DataFrame:
    """Rank model families by their best run, including its best-F1 ``threshold`` and default vs. tuned metrics."""
    best_runs = materialize_statistics(build_leaderboard(select_best_configs(results)))
    sweep = sweep_decision_metrics(
        filter_validation_scores(predictions, best_runs), ["run_id"]
    )
    tuning_metrics = pivot_metric_sets(
        compare_default_and_tuned(sweep, ["run_id"]),
        ["run_id"],
        ["threshold", "f1", "balanced_accuracy"],
    )
    return best_runs.join(tuning_metrics, "run_id").select(
        "model_name",
        "model_rank",
        "run_id",
        "config_idx",
        "params_json",
        "pr_auc",
        "roc_auc",
        col("tuned_threshold").alias("threshold"),
        "default_f1",
        "tuned_f1",
        "default_balanced_accuracy",
        "tuned_balanced_accuracy",
    )


def lock_best_run(
    predictions: DataFrame, registry: DataFrame, out: Folder
) -> Published:
    """Publish a nested JSON summary of each model family's best run and threshold, then read back its ranking."""
    ranking = rank_tuned_models(
        compute_validation_results(predictions, registry), predictions
    )
    family_struct = struct("model_rank", *ranking.drop("model_rank").columns)
    summary = ranking.agg(
        min_by(
            struct("model_name", "run_id", "params_json", "threshold"), "model_rank"
        ).alias("winner"),
        sort_array(collect_list(family_struct)).alias("families"),
    )
    with out.new_version() as folder:
        summary.write.json(f"{folder.path}/summary", ignoreNullFields=False)
    saved_summary = out.spark.read.json(
        f"{folder.path}/summary", summary.schema, mode="FAILFAST"
    )
    return Published(
        folder, saved_summary.select(inline("families")).select(*ranking.columns)
    )


def tuned_model_ranking(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rank each family's best search-stage run with its tuned threshold, and publish a summary naming the top model."""
    predictions = spark.read.parquet(f"{data_dir}/predictions.parquet")
    runs = spark.read.parquet(f"{data_dir}/model_runs.parquet")
    search_runs = runs.where(col("stage") == "search")
    return lock_best_run(predictions, search_runs, Folder.at(spark, out)).table


# Prediction export


def export_scores(predictions: DataFrame, runs: DataFrame, out: Folder) -> Published:
    """Publish deduplicated scores and predicted labels as CSV partitioned by run and split, then read them back."""
    export_rows = join_group_statistics(
        predictions.where(has_score()),
        runs.select("run_id", "locked_threshold"),
        BY_RUN,
    ).distinct()
    export_rows = export_rows.select(
        *predictions.columns,
        predicted_label().alias("y_pred_default"),
        "locked_threshold",
        predicted_label(col("locked_threshold")).alias("y_pred_locked"),
    )
    with out.new_version() as folder:
        export_rows.write.partitionBy("run_id", "split").csv(
            f"{folder.path}/predictions", **CSV_OPTIONS
        )
    saved_rows = out.spark.read.csv(
        f"{folder.path}/predictions", export_rows.schema, mode="FAILFAST", **CSV_OPTIONS
    )
    return Published(folder, saved_rows.select(*map(column, export_rows.columns)))


def export_predictions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export logged scores and predicted labels at the default and locked thresholds to CSV, then read them back."""
    predictions = spark.read.parquet(f"{data_dir}/predictions.parquet")
    runs = spark.read.parquet(f"{data_dir}/model_runs.parquet")
    return export_scores(predictions, runs, Folder.at(spark, out)).table

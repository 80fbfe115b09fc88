"""Test reports against values computed by hand or with pandas, covering ties, nulls and empty bins."""

import json
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from riskloom import Bands, KeyFeature, TableSpec
from riskloom.functions.columns import log_scale
from riskloom.queries import evaluation, exploration
from riskloom.queries.exploration import ValueCounts
from tests.support import assert_rows, create_df

AGE_BANDS = Bands("age", (0, 25, 35, 45), ("young", "middle", "older"))
SPEC = TableSpec(
    "id",
    "label",
    ("amount", "mirror", "age", "flat"),
    ("grade",),
    bands=(AGE_BANDS,),
    segments=("grade",),
)
COLUMNS = {
    "id": [1, 2, 3, 4, 5, 6, 7, 8],
    "label": [0, 0, 0, 0, 1, 1, 1, 1],
    "amount": [-1, 0, 0, 2, 3, 4, 100, None],
    "mirror": [1, 0, 0, -2, -3, -4, -100, None],
    "age": [25, 25, 0, 40, 20, None, 45, 99],
    "flat": [7] * 8,
    "grade": [1, 1, 1, None, 1, 2, 2, None],
}
# Run 1 scores for the ids above. At a threshold of 0.5, ids 1, 2 and 4 are false positives; 6 and 7 are false negatives.
SCORES = [0.9, 0.5, 0.1, 0.9, 0.7, 0.2, 0.2, None]
SCORE_SCHEMA = "run_id bigint, id bigint, split string, y_true bigint, y_prob double"


@pytest.fixture(scope="module")
def table(spark):
    return create_df(
        spark, ", ".join(f"{name} bigint" for name in COLUMNS), zip(*COLUMNS.values())
    )


@pytest.fixture(scope="module", params=["rows", "value-counts"])
def source(request, table):
    return (
        table
        if request.param == "rows"
        else ValueCounts.of(table, SPEC.features, "label")
    )


@pytest.fixture(scope="module")
def scored(spark):
    """Return predictions for two runs: run 1 uses SCORES; run 2 ranks perfectly but scores every row below 0.5."""
    rows = [
        (1, row_id, "validation", label, score)
        for row_id, label, score in zip(COLUMNS["id"], COLUMNS["label"], SCORES)
    ]
    rows += [
        (2, row_id, "validation", label, 0.1 + label / 5)
        for _, row_id, _, label, _ in rows
    ]
    return create_df(spark, SCORE_SCHEMA, [*rows, (2, 9, "test", None, 0.25)])


@pytest.fixture(scope="module")
def runs(spark):
    schema = "run_id bigint, model_name string, config_idx int, params_json string, locked_threshold double"
    return create_df(
        spark, schema, [(1, "a", 1, "{}", 0.5), (2, "b", 1, '{"depth": 2}', 0.25)]
    )


def test_majority_class_defaults_to_zero_when_balanced(table):
    assert_rows(
        exploration.summarise_imbalance(table, "label"),
        [(8, 4, 4, 0.5, 0, 0.5, 0.5, 0.5)],
    )
    majority_positive_df = table.where(col("id") > 3)
    assert_rows(
        exploration.summarise_imbalance(majority_positive_df, "label"),
        [(5, 1, 4, 0.8, 1, 0.8, 0.8, 0.5)],
    )


def test_label_rates_keep_null_codes_drop_null_statuses_and_include_empty_bands(source):
    expected_by_code = [
        ("grade", 1, 4, 0.25, 25.0),
        ("grade", 2, 2, 1.0, 100.0),
        ("grade", None, 2, 0.5, 50.0),
    ]
    assert_rows(exploration.rate_by_code(source, ["grade"], "label"), expected_by_code)
    expected_by_status = [("grade", 1, 4, 0.25, True), ("grade", 2, 2, 1.0, False)]
    assert_rows(
        exploration.rate_by_status(source, ["grade"], "label", min_support=4),
        expected_by_status,
    )
    expected_by_band = [
        ("missing", 0, 3, 2 / 3),
        ("young", 1, 3, 1 / 3),
        ("middle", 2, 0, None),
        ("older", 3, 2, 0.5),
    ]
    assert_rows(
        exploration.rate_by_band(source, [AGE_BANDS], "label").drop("feature"),
        expected_by_band,
    )
    assert_rows(
        exploration.find_undocumented_codes(source, {"grade": (1,)}), [("grade", 2, 2)]
    )


def test_summary_statistics_match_pandas_and_ties_rank_by_name(source):
    stats_df = exploration.describe(source, SPEC.numeric)
    pandas_df = pd.DataFrame(COLUMNS, dtype=float)
    expected = pandas_df[list(SPEC.numeric)].agg(["mean", "median", "std", "skew"]).T
    assert_rows(stats_df.select("feature", *expected.columns), expected.itertuples())
    skewed_df = exploration.most_skewed(stats_df, 2).drop("skew")
    assert_rows(
        skewed_df,
        [("amount", 1, 2 / 8, 1 / 8, 1 / 7), ("mirror", 2, 2 / 8, 4 / 8, 1 / 7)],
    )
    outlier_rates_df = exploration.most_outliers(stats_df, 4).select(
        "feature_rank", "feature", "iqr_outlier_rate"
    )
    assert_rows(
        outlier_rates_df,
        [
            (1, "age", 1 / 7),
            (2, "amount", 1 / 7),
            (3, "mirror", 1 / 7),
            (4, "flat", 0.0),
        ],
    )


def test_class_summaries_histograms_and_box_stats_count_duplicate_values(source):
    summary_df = exploration.compute_mean_median_by_class(source, ["amount"], "label")
    assert_rows(
        summary_df, [("amount", "mean", 0.25, 107 / 3), ("amount", "median", 0.0, 4.0)]
    )
    histograms_df = exploration.compute_histograms_by_class(
        source, [KeyFeature("age")], "label", bins=3
    )
    assert [row.n for row in histograms_df.orderBy("y_true", "bin_no").collect()] == [
        3,
        1,
        0,
        1,
        1,
        1,
    ]
    box_stats_df = exploration.compute_box_stats_by_class(
        source, [KeyFeature("amount", cap=0.75)], "label"
    )
    assert_rows(
        box_stats_df.drop("feature"),
        [(0, 4, -0.25, 0.0, 0.5, -1.0, 0.5), (1, 3, 3.25, 3.5, 3.5, 3.0, 3.5)],
    )


def test_log_scale_floors_at_zero_and_keeps_nulls(table):
    scaled_df = table.where(col("id").isin(1, 2, 5, 8)).select(
        "id", log_scale(col("amount"))
    )
    assert_rows(scaled_df, [(1, 0.0), (2, 0.0), (5, math.log(4)), (8, None)])


def test_correlations_rank_by_magnitude_then_name_with_constant_columns_last(table):
    pandas_corr = (
        pd.DataFrame(COLUMNS, dtype=float).corr().replace(np.nan, None).to_dict()
    )
    expected_ranking = [
        (name, pandas_corr["label"][name], rank)
        for rank, name in enumerate(["age", "amount", "mirror", "flat"], 1)
    ]
    corr_matrix = exploration.correlate_columns(table, [*SPEC.numeric, "label"])
    assert_rows(
        exploration.correlate_with_label(table, SPEC.numeric, "label"), expected_ranking
    )
    assert_rows(
        exploration.extract_label_correlations(corr_matrix, "label"), expected_ranking
    )
    columns = dict(
        enumerate([expected_ranking[0][0], expected_ranking[1][0], "label"], 1)
    )
    expected = [
        (columns[i], columns[j], i, j, pandas_corr[columns[i]][columns[j]])
        for i in columns
        for j in columns
    ]
    assert_rows(
        exploration.select_top_correlation_submatrix(corr_matrix, "label", top=2),
        expected,
    )


def test_tied_configs_rank_by_index_but_are_selected_by_secondary_metrics(spark):
    rows = [
        (1, "a", 3, 0.6, 0.8, 0.7, 0.1),
        (2, "a", 1, 0.6, 0.7, 0.9, 0.1),
        (3, "a", 2, 0.6, 0.8, 0.7, 0.2),
    ]
    rows += [
        (4, "a", 4, None, 0.9, 0.9, 0.0),
        (5, "b", 2, 0.5, None, 0.5, 0.3),
        (6, "b", 1, 0.5, None, 0.5, 0.3),
    ]
    metrics_schema = (
        "pr_auc double, roc_auc double, balanced_accuracy double, brier_score double"
    )
    results_df = create_df(
        spark, f"run_id int, model_name string, config_idx int, {metrics_schema}", rows
    )
    assert_rows(
        evaluation.rank_within_family(results_df).select("run_id", "config_rank"),
        enumerate([3, 1, 2, 4, 2, 1], 1),
    )
    assert_rows(
        evaluation.select_best_configs(results_df).select("run_id"), [(1,), (6,)]
    )


def test_tuning_gain_wide_csv_compares_default_and_tuned_thresholds(scored, out):
    output_dir = Path(evaluation.report_tuning_gain(scored, out).folder.path)
    wide_df = pd.concat(map(pd.read_csv, output_dir.glob("wide/*.csv"))).sort_values(
        "run_id"
    )
    actual_df = wide_df[
        ["default_threshold", "default_f1", "tuned_threshold", "tuned_f1"]
    ]
    np.testing.assert_allclose(
        actual_df, [[0.5, 2 / 7, 0.11, 2 / 3], [0.5, 0, 0.11, 1]]
    )


def test_ranking_summary_reports_best_run(scored, runs, out):
    output_dir = Path(evaluation.lock_best_run(scored, runs, out).folder.path)
    summary = json.loads(
        "".join(
            part_file.read_text() for part_file in output_dir.glob("summary/*.json")
        )
    )
    assert summary["winner"] == {
        "model_name": "b",
        "run_id": 2,
        "params_json": '{"depth": 2}',
        "threshold": 0.11,
    }
    assert [family["run_id"] for family in summary["families"]] == [2, 1]


def test_exported_scores_are_partitioned_by_run_and_split(scored, runs, out):
    output_dir = Path(
        evaluation.export_scores(scored, runs, out).folder.path, "predictions"
    )
    partition_dirs = {
        str(part_file.parent.relative_to(output_dir))
        for part_file in output_dir.rglob("*.csv")
    }
    assert partition_dirs == {
        "run_id=1/split=validation",
        "run_id=2/split=validation",
        "run_id=2/split=test",
    }
    (part_file,) = output_dir.glob("run_id=2/split=test/*.csv")
    assert (
        part_file.read_text()
        == "id,y_true,y_prob,y_pred_default,locked_threshold,y_pred_locked\n9,,0.25,0,0.25,1\n"
    )

"""Exploratory data analysis of a labelled table before model training.

Jobs read ``accounts.parquet`` from the credit card data directory. Shared transformations accept any DataFrame
and use all of its rows, so pass only the training split to avoid leaking holdout data.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    rint,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from riskloom.cards import ACCOUNTS
from riskloom.functions.columns import (
    column,
    count_true,
    highest,
    log_scale,
    unpivot_features,
    named,
    nan_as_null,
    numbers,
    rank_by,
)
from riskloom.functions.scores import class_balance, safe_divide
from riskloom.operators.distributions import box_stats, fences, histogram, is_outlier
from riskloom.operators.quantiles import QUARTILES, estimated_quantiles, exact_quantiles
from riskloom.runtime import (
    join_group_statistics,
    checkpoint,
    run_concurrently,
    create_local_table,
    materialize_statistics,
    records,
)
from riskloom.sources.folders import Folder, Published
from riskloom.spec import Bands, KeyFeature, TableSpec, band_label

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOP_FINDINGS = 10
PREVIEW_ROWS = 5

# HyperLogLog sketches use 2 ** SKETCH_BITS registers, for a standard error below 0.6%.
SKETCH_BITS = 15


# Data profiling: shape, missing values, duplicates and class balance


def preview_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five accounts, ordered by ID so that the preview does not depend on the file layout."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    return accounts.orderBy(ACCOUNTS.id).limit(PREVIEW_ROWS)


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts with identical features and flag those with conflicting labels."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    groups = accounts.groupBy(*ACCOUNTS.features).agg(
        F.min(ACCOUNTS.id).alias("first_id"),
        count("*").alias("n_accounts"),
        count_if(col(ACCOUNTS.label) == 1).alias("n_positive"),
    )
    n_accounts = col("n_accounts")
    n_positive = col("n_positive")
    labels_differ = (n_positive > 0) & (n_positive < n_accounts)
    return groups.where(n_accounts > 1).select(
        "first_id", n_accounts, n_positive, labels_differ.alias("labels_differ")
    )


def summarise_imbalance(df: DataFrame, label: str) -> DataFrame:
    """Return one row with the class balance and the baseline metrics of a naive classifier."""
    counts = df.agg(count("*").alias("n_samples"), *class_balance(column(label)))
    return counts.withColumns(
        {
            "majority_class": (col("count_1") > col("count_0")).cast("bigint"),
            "majority_accuracy": try_divide(
                greatest("count_0", "count_1"), "n_samples"
            ),
            "baseline_pr_auc": col("positive_rate"),
            "baseline_balanced_accuracy": lit(0.5),
        }
    )


def class_imbalance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance and baseline metrics for account defaults."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    return summarise_imbalance(accounts, ACCOUNTS.label)


def summarise_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, missing count and exact distinct count. Missing counts as one distinct value."""
    column_exprs = {name: nan_as_null(df, name) for name in df.columns}
    if len({dtype for _, dtype in df.dtypes}) > 1:
        column_exprs = {
            name: expr.cast("string") for name, expr in column_exprs.items()
        }
    counts = (
        unpivot_features(df, column_exprs)
        .groupBy("feature", "value")
        .count()
        .groupBy(col("feature").alias("column_name"))
        .agg(
            F.sum(when(col("value").isNull(), col("count"))).alias("n_missing"),
            count("*").alias("n_unique"),
        )
    )
    dtype_rows = ({"column_name": name, "dtype": dtype} for name, dtype in df.dtypes)
    all_columns = create_local_table(
        df.sparkSession, dtype_rows, "column_name string, dtype string"
    )
    return all_columns.join(counts, "column_name", "left").fillna(0)


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account column's type, missing count and exact distinct count."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    return summarise_columns(accounts)


def approx_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's missing count, range and approximate distinct count in a single pass."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    numeric_columns = [
        field.name
        for field in accounts.schema
        if isinstance(field.dataType, NumericType)
    ]
    value = col("value")
    n_missing = count_if(value.isNull())
    sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)
    long_df = unpivot_features(accounts, numeric_columns)
    stats = long_df.groupBy(col("feature").alias("column_name")).agg(
        n_missing.alias("n_missing"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        (hll_sketch_estimate(sketch) + (n_missing > 0).cast("bigint")).alias(
            "approx_unique"
        ),
    )
    all_columns = create_local_table(
        spark, ({"column_name": name} for name in numeric_columns), "column_name string"
    )
    return all_columns.join(stats, "column_name", "left").fillna(
        0, ["n_missing", "approx_unique"]
    )


def duplicate_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row counting duplicates on ``columns``, excluding first occurrences. Nulls compare equal."""
    groups = df.groupBy(*map(column, columns or df.columns)).agg(
        count("*").alias("_copies")
    )
    return groups.agg(
        coalesce(F.sum(col("_copies") - 1), lit(0)).alias("duplicate_rows")
    )


def profile_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row with the table's shape, missing value count, duplicate counts and class balance."""
    spec.check(df)
    # Duplicate rows must share a key, so find duplicate keys first, which shuffles far less data.
    duplicate_keys = df.groupBy(spec.id).count().where(col("count") > 1).select(spec.id)
    duplicate_count = duplicate_rows(
        join_group_statistics(df, duplicate_keys, [spec.id])
    )
    missing_per_row = count_true(nan_as_null(df, name).isNull() for name in df.columns)
    totals = df.agg(
        count("*").alias("n_rows"),
        coalesce(F.sum(missing_per_row), lit(0)).alias("missing_cells"),
        *class_balance(column(spec.label)),
    )
    return totals.select(
        "n_rows",
        lit(len(df.columns)).alias("n_columns"),
        "missing_cells",
        duplicate_count.scalar().alias("duplicate_rows"),
        duplicate_rows(df.drop(spec.id)).scalar().alias("duplicate_rows_without_id"),
        "count_0",
        "count_1",
        "positive_rate",
    )


def profile(df: DataFrame, spec: TableSpec, out: Folder) -> Published:
    """Publish the table profile, column summary and preview, and return the profile."""
    spec.check(df)
    reports = {
        "column_summary": lambda: summarise_columns(df),
        "preview": lambda: df.orderBy(column(spec.id)).limit(PREVIEW_ROWS),
    }
    with out.new_version() as folder:
        summary, _ = run_concurrently(
            out.spark,
            lambda: materialize_statistics(profile_table(df, spec)),
            lambda: folder.write_reports(reports),
        )
        folder.write_document(
            "profile.json", {**records(summary)[0], "columns": dict(df.dtypes)}
        )
    return Published(folder, summary)


def profile_accounts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the accounts profile, column summary and preview, and return the profile."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    return profile(accounts, ACCOUNTS, Folder.at(spark, out)).table


# Value counts, from which all univariate reports can be computed


class ValueCounts(NamedTuple):
    """A source table and its row counts (``copies``) by class (``y_true``), ``feature`` and ``value``."""

    table: DataFrame
    counts: DataFrame

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str], label: str) -> "ValueCounts":
        """Compute and checkpoint value counts in one scan, so that reports do not rescan the source."""
        long_df = stacked(df, list(dict.fromkeys(columns)), label)
        return cls(
            df,
            checkpoint(
                long_df.groupBy("y_true", "feature", "value").agg(
                    F.sum("copies").alias("copies")
                )
            ),
        )


# Univariate reports accept a DataFrame, or precomputed value counts shared between reports.
Source = DataFrame | ValueCounts


def stacked(
    source: Source, columns: Sequence[str], label: str | None = None
) -> DataFrame:
    """Unpivot to ``feature`` and ``value`` rows weighted by ``copies``, including ``y_true`` if a label is given."""
    if isinstance(source, ValueCounts):
        schema = stacked(source.table, columns, label).schema
        selected_counts = source.counts.where(col("feature").isin(*columns))
        return selected_counts.select(
            *[col(field.name).cast(field.dataType) for field in schema]
        )
    label_columns = [column(label).alias("y_true")] if label else []
    return unpivot_features(source, columns, keep=label_columns).withColumn(
        "copies", lit(1).cast("bigint")
    )


# Default rates by code, status and band


def _aggregate_default_rates(long_df: DataFrame) -> DataFrame:
    weight, label = col("copies"), col("y_true")
    rate = F.sum(label * weight) / F.sum(when(label.isNotNull(), weight))
    return long_df.groupBy("feature", "value").agg(
        F.sum(weight).alias("n"), rate.alias("default_rate")
    )


def rate_by_code(source: Source, columns: Sequence[str], label: str) -> DataFrame:
    """Compute the row count and positive rate per column and code. Null codes form their own group."""
    rates = _aggregate_default_rates(stacked(source, columns, label)).withColumnRenamed(
        "value", "code"
    )
    return rates.withColumn("default_rate_pct", col("default_rate") * 100)


def default_rate_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account count and default rate for each sex, education and marriage code."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    return rate_by_code(accounts, list(ACCOUNTS.documented_codes), ACCOUNTS.label)


def rate_by_status(
    source: Source, columns: Sequence[str], label: str, min_support: int = 50
) -> DataFrame:
    """Compute the count and positive rate per period and non-null status, flagging groups that meet ``min_support``."""
    return (
        _aggregate_default_rates(stacked(source, columns, label))
        .where(col("value").isNotNull())
        .withColumnsRenamed({"feature": "pay_col", "value": "status"})
        .withColumn("is_supported", col("n") >= min_support)
    )


def default_rate_by_pay_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by repayment status for each of the six months."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    return rate_by_status(accounts, ACCOUNTS.status_columns, ACCOUNTS.label)


def rate_by_band(source: Source, band_specs: Sequence[Bands], label: str) -> DataFrame:
    """Compute the count and positive rate of every band, even if empty. Unmatched rows go to band 0, ``missing``."""
    long_df = stacked(source, [bands.column for bands in band_specs], label)
    band = lit(None).cast("string")
    for bands in band_specs:
        band = when(
            col("feature") == bands.column, band_label(col("value"), bands)
        ).otherwise(band)
    band_rows = (
        {"feature": bands.column, "bin_label": name, "bin_no": bin_no}
        for bands in band_specs
        for bin_no, name in enumerate(bands.labels, start=1)
    )
    all_bands = create_local_table(
        long_df.sparkSession, band_rows, "feature string, bin_label string, bin_no int"
    )
    rates = _aggregate_default_rates(
        long_df.withColumn("value", band)
    ).withColumnRenamed("value", "bin_label")
    return all_bands.join(rates, ["feature", "bin_label"], "full").fillna(
        {"bin_label": "missing", "bin_no": 0, "n": 0}
    )


def default_rate_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account count and default rate for each credit limit band and age band."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    return rate_by_band(accounts, ACCOUNTS.bands, ACCOUNTS.label)


def find_undocumented_codes(
    source: Source, documented_codes: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Return each undocumented code found in the data with its row count."""
    long_df = stacked(source, list(documented_codes)).where(col("value").isNotNull())
    for name, codes in documented_codes.items():
        long_df = long_df.where((col("feature") != name) | ~col("value").isin(*codes))
    return long_df.groupBy("feature", col("value").alias("code")).agg(
        F.sum("copies").alias("n")
    )


def unexpected_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in the accounts table that are not listed in the data dictionary."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    return find_undocumented_codes(accounts, ACCOUNTS.documented_codes)


# Descriptive statistics and outliers for numeric features


def _weighted_count(condition: Column) -> Column:
    return F.sum(when(condition, col("copies")).otherwise(0))


def _weighted_mean(value: Column) -> Column:
    return try_divide(
        F.sum(value.cast("double") * col("copies")),
        _weighted_count(col("value").isNotNull()),
    )


def describe(source: Source, features: Sequence[str]) -> DataFrame:
    """Compute descriptive statistics and the zero, negative and outlier rates for each feature.

    Standard deviation and skewness are sample statistics. Zero and negative rates are relative to
    all rows; the outlier rate is relative to non-null rows.
    """
    long_df = stacked(source, features)
    value = col("value")
    n = _weighted_count(value.isNotNull()).cast("double")
    # The median is within one standard deviation of the mean, so moments around it are numerically stable.
    offset = value - col("median")
    m1 = _weighted_mean(offset)
    m2 = _weighted_mean(offset * offset)
    m3 = _weighted_mean(offset * offset * offset)
    variance = m2 - m1 * m1
    sample_skew = (
        (m3 - 3 * m1 * m2 + 2 * m1**3) / variance**1.5 * sqrt(n * (n - 1)) / (n - 2)
    )
    agg_exprs = {
        "mean": _weighted_mean(value),
        "median": F.max("median"),
        "std": when(n >= 2, sqrt(variance * n / (n - 1))),
        "min_value": F.min(value),
        "max_value": F.max(value),
        "skew": when(n >= 3, when(variance > 0, sample_skew).otherwise(0.0)),
        "zero_rate": _weighted_count(value == 0) / F.sum("copies"),
        "negative_rate": _weighted_count(value < 0) / F.sum("copies"),
        "iqr_outlier_rate": safe_divide(_weighted_count(is_outlier()), n),
    }
    with_quartiles = join_group_statistics(
        long_df, exact_quantiles(long_df, ["feature"], QUARTILES), ["feature"], "left"
    )
    feature_stats = with_quartiles.groupBy("feature").agg(*named(agg_exprs))
    all_features = create_local_table(
        long_df.sparkSession, ({"feature": name} for name in features), "feature string"
    )
    return all_features.join(feature_stats, "feature", "left").fillna(
        0.0, ["iqr_outlier_rate"]
    )


def continuous_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics and the zero, negative and outlier rates for each numeric account feature."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    return describe(accounts, ACCOUNTS.numeric)


def most_skewed(feature_stats: DataFrame, top: int = 10) -> DataFrame:
    """Return the top features from :func:`describe`, ranked by absolute skewness."""
    ranked = feature_stats.withColumn(
        "feature_rank", rank_by(highest(F.abs("skew")), "feature")
    )
    return ranked.where(col("feature_rank") <= top).select(
        "feature",
        "feature_rank",
        "skew",
        "zero_rate",
        "negative_rate",
        "iqr_outlier_rate",
    )


def top_skewed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most skewed numeric features, which motivate the use of robust scaling."""
    return most_skewed(continuous_diagnostics(spark, data_dir))


def compute_outlier_rates(
    df: DataFrame, features: Sequence[str], exact: bool = True
) -> DataFrame:
    """Compute each feature's quartiles, IQR fences and outlier rate. Counts are exact even for estimated quartiles."""
    long_df = unpivot_features(df, numbers(df, features))
    quantile_fn = exact_quantiles if exact else estimated_quantiles
    counts = (
        join_group_statistics(
            long_df,
            quantile_fn(long_df, ["feature"], {"q1": 0.25, "q3": 0.75}),
            ["feature"],
        )
        .groupBy("feature", "n", "q1", "q3")
        .agg(count_if(is_outlier()).alias("n_outliers"))
    )
    lower, upper = fences()
    rate = safe_divide(col("n_outliers"), col("n"))
    all_features = create_local_table(
        long_df.sparkSession, ({"feature": name} for name in features), "feature string"
    )
    return (
        all_features.join(counts, "feature", "left")
        .fillna(0, ["n", "n_outliers"])
        .withColumns(
            {"lower_fence": lower, "upper_fence": upper, "iqr_outlier_rate": rate}
        )
    )


def most_outliers(rates: DataFrame, top: int = 12) -> DataFrame:
    """Return the top features from :func:`compute_outlier_rates` or :func:`describe`, ranked by outlier rate."""
    ranked = rates.withColumn(
        "feature_rank", rank_by(desc("iqr_outlier_rate"), "feature")
    )
    return ranked.where(col("feature_rank") <= top)


def top_outlier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve numeric features with the highest outlier rates, along with their IQR fences."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    rates = compute_outlier_rates(accounts, ACCOUNTS.numeric)
    return most_outliers(rates).select(
        "feature",
        "feature_rank",
        "lower_fence",
        "upper_fence",
        "n_outliers",
        "iqr_outlier_rate",
    )


def approx_outlier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's outlier rate using IQR fences from approximate quartiles."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    rates = compute_outlier_rates(accounts, ACCOUNTS.numeric, exact=False)
    return rates.drop("lower_fence", "upper_fence")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and clipping percentiles of each numeric feature, overall and by class."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    populations = explode(array(lit("all"), col(ACCOUNTS.label).cast("string"))).alias(
        "population"
    )
    long_df = unpivot_features(
        accounts, numbers(accounts, ACCOUNTS.numeric), keep=[populations]
    )
    probabilities = {str(percent): percent / 100 for percent in (1, 25, 50, 75, 99)}
    return (
        estimated_quantiles(long_df, ["feature", "population"], probabilities)
        .unpivot(
            ["feature", "population", "n"], list(probabilities), "pct", "approx_value"
        )
        .select("feature", "population", col("pct").cast("int"), "n", "approx_value")
    )


# Heavy-tailed features and per-class distributions


def log_scaled_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform each account's heavy-tailed key amounts."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    amount_columns = [
        feature.column for feature in ACCOUNTS.key_features if feature.log_scale
    ]
    log_exprs = [log_scale(col(name)).alias(f"{name}_log") for name in amount_columns]
    return accounts.select(ACCOUNTS.id, *log_exprs)


def _compute_clip_bounds(
    source: Source, features: Sequence[KeyFeature]
) -> dict[str, tuple[float, float]]:
    """Return the floor and cap quantiles of each feature with at least one non-null value."""
    if not features:
        return {}
    probabilities = sorted(
        {bound for feature in features for bound in (feature.floor, feature.cap)}
    )
    aliases = {bound: f"bound_{index}" for index, bound in enumerate(probabilities)}
    specs = {feature.column: feature for feature in features}
    quantiles = exact_quantiles(
        stacked(source, list(specs)),
        ["feature"],
        dict(zip(aliases.values(), probabilities)),
    )
    rows = {row.feature: row for row in quantiles.collect()}
    return {
        name: (row[aliases[specs[name].floor]], row[aliases[specs[name].cap]])
        for name, row in rows.items()
    }


def _clip(value: Column, floor: float, cap: float) -> Column:
    return when(value < floor, floor).when(value > cap, cap).otherwise(value)


def clip_to_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each account's key features to percentiles computed over the whole table."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    column_exprs = numbers(
        accounts, (feature.column for feature in ACCOUNTS.key_features)
    )
    for name, (floor, cap) in _compute_clip_bounds(
        accounts, ACCOUNTS.key_features
    ).items():
        column_exprs[name] = _clip(column_exprs[name], floor, cap)
    return accounts.withColumns(column_exprs).select(ACCOUNTS.id, *column_exprs)


def compute_mean_median_by_class(
    source: Source, features: Sequence[str], label: str
) -> DataFrame:
    """Compute the mean and exact median of each feature, pivoted to one column per class."""
    group_keys = ["feature", "y_true"]
    long_df = stacked(source, features, label)
    means = long_df.groupBy(*group_keys).agg(_weighted_mean(col("value")).alias("mean"))
    class_stats = means.join(
        exact_quantiles(long_df, group_keys, {"median": 0.5}), group_keys, "left"
    )
    all_features = create_local_table(
        long_df.sparkSession, ({"feature": name} for name in features), "feature string"
    )
    return (
        all_features.join(class_stats, "feature", "left")
        .unpivot(group_keys, ["mean", "median"], "stat", "value")
        .groupBy("feature", "stat")
        .agg(
            *[
                F.max(when(col("y_true") == y, col("value"))).alias(f"target_{y}")
                for y in (0, 1)
            ]
        )
    )


def summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's mean and median for non-defaulting and defaulting accounts."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    return compute_mean_median_by_class(accounts, ACCOUNTS.numeric, ACCOUNTS.label)


def compute_histograms_by_class(
    source: Source, features: Sequence[KeyFeature], label: str, bins: int = 40
) -> DataFrame:
    """Compute per-class histograms of each feature, using the same bin edges for both classes."""
    value = col("value").cast("double")
    use_log = col("feature").isin([f.column for f in features if f.log_scale])
    long_df = stacked(source, [feature.column for feature in features], label)
    scaled_df = long_df.withColumn(
        "value", when(use_log, log_scale(value)).otherwise(value)
    )
    return histogram(scaled_df, ["feature"], bins, series=["y_true"])


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class histograms of each key feature, using 40 shared bins."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    return compute_histograms_by_class(accounts, ACCOUNTS.key_features, ACCOUNTS.label)


def compute_box_stats_by_class(
    source: Source, features: Sequence[KeyFeature], label: str
) -> DataFrame:
    """Compute box plot statistics per feature and class, after clipping as in :func:`clip_to_quantiles`."""
    clipped = value = col("value").cast("double")
    for name, bounds in _compute_clip_bounds(source, features).items():
        clipped = when(col("feature") == name, _clip(value, *bounds)).otherwise(clipped)
    long_df = stacked(source, [feature.column for feature in features], label)
    return box_stats(long_df.withColumn("value", clipped), ["feature", "y_true"])


def class_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per key feature and class, after clipping extreme values."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    return compute_box_stats_by_class(accounts, ACCOUNTS.key_features, ACCOUNTS.label)


# Pearson correlations over pairwise-complete rows


def _pearson(co_moment: Column, sum_sq_a: Column, sum_sq_b: Column) -> Column:
    """Compute Pearson's r from sums of centred products. Return null for a constant column, where ``corr`` raises."""
    ratio = try_divide(co_moment, sqrt(sum_sq_a * sum_sq_b))
    return when(ratio > 1, 1.0).when(ratio < -1, -1.0).otherwise(ratio)


def _rank_correlations(correlations: DataFrame) -> DataFrame:
    return correlations.withColumn(
        "feature_rank", rank_by(highest(F.abs("correlation")), "feature")
    )


def correlate_with_label(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute each feature's signed correlation with the label, ranked by absolute value."""
    long_df = unpivot_features(
        df, numbers(df, features), keep=[column(label).cast("double").alias("y_true")]
    )
    pair = ("y_true", "value")
    correlation = _pearson(regr_sxy(*pair), regr_sxx(*pair), regr_syy(*pair))
    return _rank_correlations(
        long_df.groupBy("feature").agg(correlation.alias("correlation"))
    )


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all account features by absolute correlation with the label."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    return correlate_with_label(accounts, ACCOUNTS.features, ACCOUNTS.label)


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry ``[a, b]`` describes column ``a`` over rows where both a and b are non-null."""

    n: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    joint: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Moments":
        data = np.array(
            [values.to_numpy(zero_copy_only=False) for values in batch.columns]
        )
        is_valid = ~np.isnan(data)
        # Centre on the median to keep the sums of squares numerically stable for large, similar values.
        medians = np.array(
            [
                [np.median(row[mask]) if mask.any() else 0.0]
                for row, mask in zip(data, is_valid)
            ]
        )
        centred = np.where(is_valid, data - medians, 0.0)
        indicators = is_valid.astype(float)
        n = indicators @ indicators.T
        sums = centred @ indicators.T
        mean_offset = sums / np.maximum(n, 1)
        mins, maxs = np.empty_like(n), np.empty_like(n)
        for b, mask in enumerate(is_valid):
            paired_values = data.compress(mask, axis=1)
            mins[:, b] = np.fmin.reduce(paired_values, axis=1, initial=np.inf)
            maxs[:, b] = np.fmax.reduce(paired_values, axis=1, initial=-np.inf)
        sum_sq = centred**2 @ indicators.T - sums * mean_offset
        co_moment = centred @ centred.T - sums * mean_offset.T
        return cls(n, medians + mean_offset, sum_sq, co_moment, mins, maxs)

    def merge(self, other: "_Moments") -> "_Moments":
        n = self.n + other.n
        delta = other.mean - self.mean
        other_weight = other.n / np.maximum(n, 1)
        return _Moments(
            n,
            np.where(self.n > 0, self.mean + delta * other_weight, other.mean),
            self.spread + other.spread + delta * delta * self.n * other_weight,
            self.joint + other.joint + delta * delta.T * self.n * other_weight,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )


_MOMENT_COLUMNS = [f"{moment}_{side}" for moment in _Moments._fields for side in "ab"]


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into one row per column pair ``a <= b``, with the moments of both columns."""
    total = None
    for moments in map(_Moments.of, batches):
        total = moments if total is None else total.merge(moments)
    if total is not None:
        a, b = np.triu_indices(len(total.n))
        moment_arrays = [
            values for matrix in total for values in (matrix[a, b], matrix[b, a])
        ]
        yield pa.record_batch([a, b, *moment_arrays], ["a", "b", *_MOMENT_COLUMNS])


def correlate_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered column pair, with ``n_pairs`` and ``correlation``.

    One SQL aggregate per pair makes the plan too wide for code generation. Instead, each task computes partial
    moments with a few matrix products, and Spark merges them around each pair's global means.
    """
    schema = ", ".join(
        ["a bigint", "b bigint", *(f"{name} double" for name in _MOMENT_COLUMNS)]
    )
    partials = df.select(
        *[value.alias(f"c{i}") for i, value in enumerate(numbers(df, columns).values())]
    )
    partials = partials.mapInArrow(_compute_partition_moments, schema)

    n = col("n_a")
    pair_window = Window.partitionBy("a", "b")
    mean_offsets, sums_of_squares = {}, []
    for side in "ab":
        mean = col(f"mean_{side}")
        mean_offset = col(f"drift_{side}")
        mean_offsets[f"drift_{side}"] = mean - try_divide(
            F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)
        )
        has_variance = F.min(f"low_{side}") < F.max(f"high_{side}")
        sums_of_squares.append(
            when(
                has_variance,
                F.sum(col(f"spread_{side}") + n * mean_offset * mean_offset),
            )
        )
    correlation = _pearson(
        F.sum(col("joint_a") + n * col("drift_a") * col("drift_b")), *sums_of_squares
    )
    on_diagonal = col("a") == col("b")
    correlations = (
        partials.withColumns(mean_offsets)
        .groupBy("a", "b")
        .agg(
            F.sum(n).cast("bigint").alias("n_pairs"),
            when(on_diagonal, rint(correlation))
            .otherwise(correlation)
            .alias("correlation"),
        )
    )

    a, b = (get(lit(list(columns)), side) for side in "ab")
    ordered_pairs = [
        struct(x.alias("column_a"), y.alias("column_b")) for x, y in ((a, b), (b, a))
    ]
    return correlations.select(
        inline(array_distinct(array(*ordered_pairs))), "n_pairs", "correlation"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of all account features and the label."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    return correlate_columns(accounts, [*ACCOUNTS.features, ACCOUNTS.label])


def extract_label_correlations(matrix: DataFrame, label: str) -> DataFrame:
    """Extract the :func:`correlate_with_label` result from a :func:`correlate_columns` matrix including the label."""
    label_pairs = matrix.where((col("column_a") == label) & (col("column_b") != label))
    return _rank_correlations(
        label_pairs.select(col("column_b").alias("feature"), "correlation")
    )


def select_top_correlation_submatrix(
    matrix: DataFrame, label: str, top: int = 12
) -> DataFrame:
    """Select the submatrix for the label and its most strongly correlated features, with the label ranked last."""
    matrix = materialize_statistics(matrix)
    columns = [
        *(
            row.feature
            for row in extract_label_correlations(matrix, label)
            .orderBy("feature_rank")
            .take(top)
        ),
        label,
    ]
    ranks = {
        f"rank_{x}": array_position(lit(columns), col(f"column_{x}")).cast("int")
        for x in "ab"
    }
    ranked_pairs = matrix.select("column_a", "column_b", *named(ranks), "correlation")
    return ranked_pairs.where((col("rank_a") > 0) & (col("rank_b") > 0))


def top_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the label and its twelve most strongly correlated features."""
    return select_top_correlation_submatrix(
        correlation_matrix(spark, data_dir), ACCOUNTS.label
    )


# Combined exploration report


def publish_exploration_report(
    df: DataFrame, spec: TableSpec, out: Folder
) -> Published:
    """Publish the class, code, distribution and correlation tables, and return the main findings.

    The input is scanned three times: for class balance, value counts and correlations.
    """
    spec.check(df)
    label = spec.label
    report_columns = [
        column_spec.column for column_spec in (*spec.key_features, *spec.bands)
    ]
    counts, imbalance, matrix = run_concurrently(
        out.spark,
        lambda: ValueCounts.of(
            df,
            [
                *spec.numeric,
                *spec.documented_codes,
                *spec.status_columns,
                *report_columns,
            ],
            label,
        ),
        lambda: materialize_statistics(summarise_imbalance(df, label)),
        lambda: materialize_statistics(correlate_columns(df, [*spec.features, label])),
    )
    undocumented_codes, feature_stats, correlations = run_concurrently(
        out.spark,
        lambda: materialize_statistics(
            find_undocumented_codes(counts, spec.documented_codes)
        ),
        lambda: materialize_statistics(describe(counts, spec.numeric)),
        lambda: materialize_statistics(extract_label_correlations(matrix, label)),
    )
    top_correlations = correlations.where(col("feature_rank") <= TOP_FINDINGS)
    top_skewed = most_skewed(feature_stats, TOP_FINDINGS)
    findings = _combine_findings(
        imbalance, undocumented_codes, top_correlations, top_skewed
    )
    with out.new_version() as folder:
        folder.write_reports(
            {
                "class_box_stats": lambda: compute_box_stats_by_class(
                    counts, spec.key_features, label
                ),
                "class_histograms": lambda: compute_histograms_by_class(
                    counts, spec.key_features, label
                ),
                "summary_by_class": lambda: compute_mean_median_by_class(
                    counts, spec.numeric, label
                ),
                "top_correlation_matrix": lambda: select_top_correlation_submatrix(
                    matrix, label
                ),
                "rate_by_code": lambda: rate_by_code(
                    counts, list(spec.documented_codes), label
                ),
                "rate_by_status": lambda: rate_by_status(
                    counts, spec.status_columns, label
                ),
                "rate_by_band": lambda: rate_by_band(counts, spec.bands, label),
                "class_imbalance": lambda: imbalance,
                "unexpected_codes": lambda: undocumented_codes,
                "numeric_diagnostics": lambda: feature_stats,
                "most_outliers": lambda: most_outliers(feature_stats),
                "label_correlations": lambda: correlations,
            }
        )
        # The number of undocumented codes is unbounded, so collect only their counts. Spark writes the full list.
        code_counts = undocumented_codes.groupBy("feature").agg(
            count("*").alias("n_codes"), F.sum("n").alias("n_rows")
        )
        document = {
            "class_imbalance": records(imbalance)[0],
            "unexpected_codes": records(code_counts.orderBy("feature")),
            "top_correlations": records(top_correlations.orderBy("feature_rank")),
            "most_skewed": records(top_skewed.orderBy("feature_rank")),
        }
        folder.write_document("findings.json", document)
        nested_findings = findings.select(
            "section", struct("item", "value", "item_rank").alias("finding")
        )
        nested_findings.write.json(f"{folder.path}/findings", ignoreNullFields=False)
    return Published(folder, findings)


def _combine_findings(
    imbalance: DataFrame,
    undocumented_codes: DataFrame,
    top_correlations: DataFrame,
    top_skewed: DataFrame,
) -> DataFrame:
    """Union the findings into a long-format table of ``section``, ``item``, ``value`` and ``item_rank``."""

    def build_section(
        name: str, df: DataFrame, item: Column, value_column: str
    ) -> DataFrame:
        rank = (
            col("feature_rank")
            if "feature_rank" in df.columns
            else lit(None).cast("int")
        )
        section_df = df.select(lit(name), item, col(value_column).cast("double"), rank)
        return section_df.toDF("section", "item", "value", "item_rank")

    imbalance_metrics = unpivot_features(
        imbalance, ["n_samples", "positive_rate", "majority_class", "majority_accuracy"]
    )
    sections = [
        build_section("imbalance", imbalance_metrics, col("feature"), "value"),
        build_section(
            "unexpected_code",
            undocumented_codes,
            concat_ws("_", "feature", "code"),
            "code",
        ),
        build_section("correlation", top_correlations, col("feature"), "correlation"),
        build_section("skew", top_skewed, col("feature"), "skew"),
    ]
    return reduce(DataFrame.unionByName, sections)


def explore_accounts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the accounts report and return the findings on imbalance, undocumented codes, correlation and skew."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    return publish_exploration_report(accounts, ACCOUNTS, Folder.at(spark, out)).table

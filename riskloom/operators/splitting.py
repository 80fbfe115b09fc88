"""Split labelled rows into train, validation and test sets, and validate saved splits."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    when,
)

from riskloom.functions.columns import (
    column,
    count_true,
    named,
    require_columns,
    shuffle_key,
)
from riskloom.functions.scores import class_balance
from riskloom.operators.quantiles import values_at_ranks
from riskloom.runtime import join_group_statistics, checkpoint
from riskloom.spec import TableSpec

SEED = 42
TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
# Splits used for fitting: "train" during model selection, and "refit" once the selection is final.
FIT_SETS = {"train": (TRAIN,), "refit": (TRAIN, VALIDATION)}
SPLIT_VIOLATIONS = (
    "null_ids",
    "repeated_ids",
    "missing_ids",
    "extra_ids",
    "label_mismatches",
    "bad_splits",
)


class SplitMismatchError(ValueError):
    """Raised when a saved split does not match the table it is applied to."""


@dataclass(frozen=True)
class SplitShares:
    """Fractions of all rows assigned to the test and validation sets. The remainder is used for training."""

    test: float = 0.2
    validation: float = 0.2

    def __post_init__(self) -> None:
        if not (0 < self.test < 1 and 0 < self.validation < 1):
            raise ValueError(
                "The test and validation shares must each lie strictly between 0 and 1"
            )
        if _to_exact_fraction(self.test) + _to_exact_fraction(self.validation) >= 1:
            raise ValueError(
                "The test and validation shares leave no rows for training"
            )


def _to_exact_fraction(value: float) -> Fraction:
    """Convert via the decimal string to avoid floating-point error, so that 0.2 of 15 rows is exactly 3."""
    return Fraction(str(value))


def class_sizes(df: DataFrame, label_col: str) -> tuple[int, int]:
    """Return the row counts for labels 0 and 1. Raise ``ValueError`` if any label is null or has another value."""
    counts = df.agg(F.count("*").alias("n"), *class_balance(column(label_col))).first()
    n_invalid = counts.n - counts.count_0 - counts.count_1
    if n_invalid:
        raise ValueError(f"{n_invalid} rows have a {label_col} that is neither 0 nor 1")
    return counts.count_0, counts.count_1


def remaining_class_sizes(sizes: Sequence[int], fraction: Fraction) -> list[int]:
    """Return the class sizes left after removing ``fraction`` of all rows, rounded up.

    Remaining rows are allocated proportionally by the largest remainder method. Ties go to the lower class index.
    """
    total = sum(sizes)
    n_remaining = total - math.ceil(fraction * total)
    quotas = [Fraction(n_remaining * size, total or 1) for size in sizes]
    allocated = [math.floor(quota) for quota in quotas]
    labels_by_remainder = sorted(
        range(len(sizes)), key=lambda label: allocated[label] - quotas[label]
    )
    for label in labels_by_remainder[: n_remaining - sum(allocated)]:
        allocated[label] += 1
    return allocated


def _assign_stratified_splits(
    df: DataFrame,
    key: str,
    sizes: Sequence[int],
    fractions: Mapping[str, Fraction],
    default_split: str,
    seed: int,
) -> DataFrame:
    """Add a ``split`` column. Each split in turn takes its fraction of the remaining rows, stratified by class.

    Rows in a class are ranked by a hash of the key without a full sort: only the hashes at the split
    boundaries are looked up, and each row's hash is compared with them.
    """
    key_hash = shuffle_key(column(key), seed, "+".join(fractions))
    start_ranks = {}
    for name, fraction in fractions.items():
        sizes = remaining_class_sizes(sizes, fraction)
        start_ranks[f"_{name}_from"] = when(col("y_true") == 0, sizes[0]).otherwise(
            sizes[1]
        )
    bounds = values_at_ranks(
        df.select("y_true", key_hash.alias("value")), ["y_true"], start_ranks
    )
    split_cases = [
        when(key_hash >= col(bound), name)
        for name, bound in zip(fractions, start_ranks)
    ]
    split = coalesce(*split_cases, lit(default_split))
    return (
        join_group_statistics(df, bounds.drop("n"), ["y_true"], "left")
        .withColumn("split", split)
        .drop(*start_ranks)
    )


def _select_keys_and_labels(df: DataFrame, spec: TableSpec) -> DataFrame:
    require_columns(df, [spec.id, spec.label], "The labelled table")
    return df.select(column(spec.id), column(spec.label).alias("y_true"))


def stratified_split(
    df: DataFrame,
    spec: TableSpec,
    fractions: SplitShares = SplitShares(),
    seed: int = SEED,
) -> DataFrame:
    """Return each row's key, ``y_true`` and ``split``, with exact counts per class and split.

    The assignment depends on the keys, the labels and the seed, not on row order or partitioning.
    """
    labels = _select_keys_and_labels(df, spec)
    test = _to_exact_fraction(fractions.test)
    validation = _to_exact_fraction(fractions.validation)
    relative_fractions = {TEST: test, VALIDATION: validation / (1 - test)}
    return _assign_stratified_splits(
        labels, spec.id, class_sizes(df, spec.label), relative_fractions, TRAIN, seed
    )


def extend_split(
    df: DataFrame,
    splits: DataFrame,
    spec: TableSpec,
    fractions: SplitShares = SplitShares(),
    seed: int = SEED,
) -> DataFrame:
    """Extend a saved split to new rows, returning each row's key, current ``y_true``, ``is_new`` and ``split``.

    Keys already in ``splits`` keep their assignment, even if their label has changed. New rows are split separately
    with :func:`stratified_split`, and saved keys that are no longer in ``df`` are dropped.
    """
    require_columns(splits, [spec.id, "split"], "The saved split")
    saved_splits = splits.select(column(spec.id), lit(False).alias("is_new"), "split")
    joined = checkpoint(
        _select_keys_and_labels(df, spec).join(saved_splits, spec.id, "left")
    )
    new_rows = joined.where(col("is_new").isNull()).select(
        column(spec.id), col("y_true").alias(spec.label)
    )
    new_splits = stratified_split(new_rows, spec, fractions, seed).withColumn(
        "is_new", lit(True)
    )
    return joined.where(~col("is_new")).unionByName(new_splits)


def add_holdout_flag(
    df: DataFrame, key: str, sizes: Sequence[int], fraction: float, seed: int = SEED
) -> DataFrame:
    """Add a ``held_out`` flag that is true for an exact fraction of each ``y_true`` class, given their ``sizes``."""
    assigned = _assign_stratified_splits(
        df, key, sizes, {"holdout": _to_exact_fraction(fraction)}, TRAIN, seed
    )
    return assigned.withColumn("held_out", col("split") != TRAIN).drop("split")


def assign_stratified_folds(
    df: DataFrame, key: str, n_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold`` without shuffling the rows. Fold sizes differ by at most one per ``y_true`` class."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    key_hash = shuffle_key(column(key), seed, "folds")
    start_ranks = {
        f"_cut_{i}": call_function("div", i * col("n"), lit(n_folds))
        for i in range(1, n_folds)
    }
    bounds = values_at_ranks(
        df.select("y_true", key_hash.alias("value")), ["y_true"], start_ranks
    )
    fold = 1 + count_true(key_hash >= col(bound) for bound in start_ranks)
    return (
        join_group_statistics(df, bounds.drop("n"), ["y_true"], "left")
        .withColumn("fold", fold)
        .drop(*start_ranks)
    )


def join_splits(
    df: DataFrame, splits: DataFrame, spec: TableSpec, split_names: Sequence[str] = ()
) -> DataFrame:
    """Inner join rows to their split assignments, optionally filtered to ``split_names``.

    Returns only the key, ``split``, ``y_true`` and feature columns. The label comes from ``df``, not ``splits``.
    """
    spec.check(df)
    require_columns(splits, [spec.id, "split"], "The saved split")
    if split_names:
        splits = splits.where(col("split").isin(*split_names))
    return df.join(splits.select(column(spec.id), "split"), spec.id).select(
        column(spec.id),
        "split",
        column(spec.label).alias("y_true"),
        *map(column, spec.features_of(df)),
    )


def count_split_violations(
    df: DataFrame, splits: DataFrame, spec: TableSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Count each type of mismatch between a saved split and ``df``, returning one row per group of ``splits``.

    Both sides are first aggregated to one row per key, so duplicate and null keys cannot skew the join. If
    ``df`` itself has duplicate keys, the extra rows count as ``missing_ids``.
    """
    require_columns(splits, [*by, spec.id, "y_true", "split"], "The saved split")
    labels = (
        _select_keys_and_labels(df, spec)
        .groupBy(column(spec.id))
        .agg(F.max("y_true").alias("label"))
    )
    labels = labels.withColumn("known", lit(True))
    key_counts = splits.groupBy(*by, column(spec.id)).agg(
        F.count("*").alias("rows"),
        count_if(col("y_true") == 0).alias("zeros"),
        count_if(col("y_true") == 1).alias("ones"),
        count_if(col("split").isin(*SPLITS)).alias("well_named"),
    )
    key = column(spec.id)
    n_rows = col("rows")
    is_matched = col("known").isNotNull()
    label = col("label")
    n_label_matches = (
        when(label == 0, col("zeros")).when(label == 1, col("ones")).otherwise(0)
    )
    n_accounts = lit(df.count()).cast("bigint")
    aggs = {
        "n_rows": F.sum(n_rows),
        "n_accounts": n_accounts,
        "null_ids": F.sum(when(key.isNull(), n_rows)),
        "repeated_ids": count_if(key.isNotNull() & (n_rows > 1)),
        "missing_ids": n_accounts - count_if(is_matched),
        "extra_ids": count_if(key.isNotNull() & ~is_matched),
        "label_mismatches": F.sum(when(is_matched, n_rows - n_label_matches)),
        "bad_splits": F.sum(n_rows - col("well_named")),
    }
    violations = (
        key_counts.join(labels, spec.id, "left")
        .groupBy(*by)
        .agg(*named(aggs))
        .fillna(0, list(aggs))
    )
    return violations.withColumn("is_aligned", greatest(*SPLIT_VIOLATIONS) == 0)


def _raise_on_violations(violations: Mapping[str, int | None]) -> None:
    if details := ", ".join(
        f"{name}={count}" for name, count in violations.items() if count
    ):
        raise SplitMismatchError(f"The saved split does not match the table: {details}")


def validate_split_alignment(df: DataFrame, splits: DataFrame, spec: TableSpec) -> None:
    """Raise :class:`SplitMismatchError` unless every row has exactly one valid split and matches its saved label."""
    _raise_on_violations(
        count_split_violations(df, splits, spec)
        .select(*SPLIT_VIOLATIONS)
        .first()
        .asDict()
    )


def validate_one_split_per_key(splits: DataFrame, spec: TableSpec) -> None:
    """Validate a split just derived row by row from the table, without the join in :func:`validate_split_alignment`."""
    key = column(spec.id)
    is_valid_split = col("split").isin(*SPLITS)
    key_counts = splits.groupBy(key).agg(
        F.count("*").alias("rows"), count_if(is_valid_split).alias("named")
    )
    violations = {
        "null_ids": F.sum(when(key.isNull(), col("rows"))),
        "repeated_ids": count_if(key.isNotNull() & (col("rows") > 1)),
        "bad_splits": F.sum(col("rows") - col("named")),
    }
    _raise_on_violations(key_counts.agg(*named(violations)).first().asDict())

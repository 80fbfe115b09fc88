import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from riskloom import TableSpec
from riskloom.operators.splitting import (
    SplitMismatchError,
    SplitShares,
    add_holdout_flag,
    validate_split_alignment,
    remaining_class_sizes,
    stratified_split,
)
from tests.support import assert_rows, create_df

SPEC = TableSpec(id="key", label="is late", numeric=("x",), codes=())


def make_labelled_df(spark, n_negative, n_positive):
    return spark.range(n_negative + n_positive).selectExpr(
        "id AS key", f"bigint(id >= {n_negative}) AS `is late`"
    )


def count_by_split_and_label(splits_df):
    return Counter((row.split, row.y_true) for row in splits_df.collect())


def test_counts_per_class_and_split_are_exact(spark):
    assert count_by_split_and_label(
        stratified_split(make_labelled_df(spark, 23_364, 6_636), SPEC)
    ) == {
        ("train", 0): 14_018,
        ("train", 1): 3_982,
        ("validation", 0): 4_673,
        ("validation", 1): 1_327,
        ("test", 0): 4_673,
        ("test", 1): 1_327,
    }


@pytest.mark.parametrize(
    ("zeros", "ones", "expected"),
    [
        (15, 0, {("train", 0): 9, ("validation", 0): 3, ("test", 0): 3}),
        (
            9,
            1,
            {("train", 0): 5, ("train", 1): 1, ("validation", 0): 2, ("test", 0): 2},
        ),
        (1, 1, {("validation", 0): 1, ("test", 1): 1}),
        (0, 0, {}),
    ],
)
def test_split_handles_tiny_and_empty_classes(spark, zeros, ones, expected):
    assert (
        count_by_split_and_label(
            stratified_split(make_labelled_df(spark, zeros, ones), SPEC)
        )
        == expected
    )


@settings(database=None)
@given(
    st.integers(0, 10**13),
    st.integers(1, 10**13),
    st.fractions(Fraction(1, 100), Fraction(99, 100)),
)
def test_split_sizes_match_fraction_and_preserve_class_proportions(
    n_negative, n_positive, fraction
):
    remaining = remaining_class_sizes([n_negative, n_positive], fraction)
    assert n_negative + n_positive - sum(remaining) == math.ceil(
        fraction * (n_negative + n_positive)
    )
    assert abs(
        remaining[1] - Fraction(sum(remaining) * n_positive, n_negative + n_positive)
    ) <= Fraction(1, 2)


def test_split_assignment_depends_on_seed_not_partitioning_or_key_order(spark):
    df = make_labelled_df(spark, 3000, 1000)
    baseline = sorted(stratified_split(df, SPEC).collect())
    assert baseline == sorted(
        stratified_split(df.orderBy(desc("key")).repartition(5), SPEC).collect()
    )
    assert baseline != sorted(stratified_split(df, SPEC, seed=7).collect())
    assert (
        abs(
            np.corrcoef(
                [(row.key, row.split == "test") for row in baseline], rowvar=False
            )[0, 1]
        )
        < 0.05
    )


def test_holdout_takes_a_tenth_of_each_class(spark):
    df = make_labelled_df(spark, 800, 201).withColumnRenamed("is late", "y_true")
    holdout_df = add_holdout_flag(df, "key", (800, 201), 0.1).where(col("held_out"))
    assert_rows(holdout_df.groupBy("y_true").count(), [(0, 81), (1, 20)])


@pytest.mark.parametrize(
    ("test", "validation"),
    [(0, 0.2), (0.2, 1), (-0.1, 0.2), (0.7, 0.3), (math.nan, 0.2)],
)
def test_rejects_invalid_split_fractions(test, validation):
    with pytest.raises(ValueError, match="shares"):
        SplitShares(test, validation)


def test_rejects_null_and_non_binary_labels(spark):
    with pytest.raises(ValueError, match="2 rows have a is late that is neither"):
        stratified_split(
            create_df(
                spark, "key bigint, `is late` bigint", [(1, 0), (2, None), (3, 2)]
            ),
            SPEC,
        )


def test_split_alignment_reports_each_mismatch_type(spark):
    df = make_labelled_df(spark, 2, 1)
    schema = "key bigint, y_true bigint, split string"
    validate_split_alignment(
        df,
        create_df(spark, schema, [(2, 1, "test"), (1, 0, "train"), (0, 0, "train")]),
        SPEC,
    )
    with pytest.raises(
        SplitMismatchError, match="missing_ids=1, extra_ids=1, label_mismatches=1$"
    ):
        validate_split_alignment(
            df,
            create_df(spark, schema, [(1, 1, "train"), (2, 1, "test"), (9, 0, "test")]),
            SPEC,
        )
    with pytest.raises(SplitMismatchError, match="missing_ids=3"):
        validate_split_alignment(df, create_df(spark, schema, []), SPEC)
    with pytest.raises(ValueError, match="lacks the columns: split"):
        validate_split_alignment(df, create_df(spark, schema, []).drop("split"), SPEC)

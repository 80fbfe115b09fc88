import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import col, sin, xxhash64

from riskloom import Bands, TableSpec
from riskloom.models.fitted import FittedModel, fit_model
from riskloom.models.training import Logistic
from riskloom.operators import preparation
from riskloom.operators.preparation import (
    PreparationEstimator,
    fit_categorical_rules,
    fit_numeric_rules,
)
from tests.support import assert_rows, create_df

SPEC = TableSpec(
    id="key", label="label", numeric=("net amount", "empty"), codes=("pay.status",)
)
SCHEMA = "key bigint, `net amount` double, empty double, `pay.status` int"
TRAIN = [
    (1, 1.0, None, 10),
    (2, 2.0, None, 2),
    (3, math.nan, None, -1),
    (4, 9.0, None, -2),
    (5, None, None, 2),
]


def test_scale_is_iqr_after_median_imputation(spark):
    rng = np.random.default_rng(6)
    columns = {
        f"known_{n}": [*rng.integers(-50, 50, n).tolist(), *[None] * (13 - n)]
        for n in range(1, 14)
    }
    df = create_df(
        spark, ", ".join(f"{name} bigint" for name in columns), zip(*columns.values())
    )
    rules = fit_numeric_rules(df, list(columns))
    assert list(rules) == list(columns)
    for name, values in columns.items():
        values = np.array(values, float)
        q1, median, q3 = np.quantile(
            np.nan_to_num(values, nan=np.nanmedian(values)), [0.25, 0.5, 0.75]
        )
        assert rules[name] == (median, q3 - q1 or 1)


def test_mode_tie_resolves_to_smallest_category(spark):
    df = create_df(
        spark, "code int", [(2,), (2,), (1,), (1,), (3,), (None,), (None,), (None,)]
    )
    assert fit_categorical_rules(df, ["code"]) == {"code": (1, [1, 2, 3])}


def test_numeric_features_precede_numerically_sorted_categories(spark):
    model = PreparationEstimator(SPEC).fit(create_df(spark, SCHEMA, TRAIN))
    assert model.feature_names() == [
        "net amount",
        *(f"pay.status_{code}" for code in (-2, -1, 2, 10)),
    ]
    df = create_df(
        spark,
        SCHEMA,
        [
            (1, 9.0, 4.0, 10),
            (2, math.nan, None, None),
            (3, 0.0, None, 7),
            (4, 2.0, None, -2),
        ],
    )
    expected = [[7, 0, 0, 0, 1], [0, 0, 0, 1, 0], [-2, 0, 0, 0, 0], [0, 1, 0, 0, 0]]
    assert [row.features for row in model.transform(df).collect()] == expected


@pytest.mark.parametrize("scanned_codes", [0, preparation.SCANNED_CODES])
@pytest.mark.parametrize("code_type", ["int", "double", "string"])
def test_vectors_match_dense_features_for_each_lookup_strategy(
    spark, monkeypatch, scanned_codes, code_type
):
    def create_typed_df(rows):
        return create_df(spark, SCHEMA, rows).withColumn(
            "pay.status", col("`pay.status`").cast(code_type)
        )

    model = PreparationEstimator(SPEC).fit(create_typed_df(TRAIN))
    df = create_typed_df(
        [(n, n / 2, None, code) for n, code in enumerate([None, *range(-3, 12)])]
    )
    dense_features = [row.features for row in model.transform(df).collect()]
    monkeypatch.setattr(preparation, "SCANNED_CODES", scanned_codes)
    vectors_df = model.vectorize(df)
    assert vectors_df.columns == [*df.columns, "features"]
    assert [
        list(row.features.toArray()) for row in vectors_df.collect()
    ] == dense_features


def test_linear_model_fits_high_cardinality_feature(spark, out):
    spec = TableSpec("id", "label", numeric=("amount",), codes=("shop",))
    shop = col("id") % 50_000 * 7
    label = (xxhash64(shop) % 3 == 0).cast("int").alias("y_true")
    df = spark.range(100_000).select(
        "id", label, sin("id").alias("amount"), shop.alias("shop")
    )
    fit_model(df, spec, Logistic(max_iterations=10)).save(out)
    model = FittedModel.load(out)
    vector = model.preparation.vectorize(df).first().features
    assert vector.size == 50_001 and len(vector.indices) <= 2
    assert model.score(df).where(col("y_pred") != col("y_true")).count() == 0


def test_preparation_stage_round_trips_in_saved_pipeline(spark, out):
    df = create_df(spark, SCHEMA, TRAIN)
    pipeline_model = Pipeline(stages=[PreparationEstimator(SPEC)]).fit(df)
    pipeline_model.save(out.path)
    expected = pipeline_model.transform(df).select("key", "features").collect()
    assert_rows(
        PipelineModel.load(out.path).transform(df).select("key", "features"), expected
    )


@pytest.mark.parametrize(
    ("numeric", "codes", "width"), [(("net amount",), (), 1), ((), ("pay.status",), 4)]
)
def test_supports_numeric_only_or_categorical_only_features(
    spark, numeric, codes, width
):
    df = create_df(spark, SCHEMA, TRAIN)
    model = PreparationEstimator(TableSpec("key", "label", numeric, codes)).fit(df)
    assert (
        len(model.transform(df).first().features)
        == len(model.vectorize(df).first().features)
        == width
    )


def test_rejects_categorical_column_above_cardinality_limit(spark, monkeypatch):
    monkeypatch.setattr(preparation, "MAX_INDICATORS", 10)
    with pytest.raises(ValueError, match="more than 10 distinct values"):
        fit_categorical_rules(spark.range(11), ["id"])


def test_rejects_overlapping_roles_missing_columns_and_unsorted_edges(spark):
    with pytest.raises(ValueError, match="more than one role: key, x"):
        TableSpec("key", "label", numeric=("x", "key"), codes=("x",))
    with pytest.raises(ValueError, match="lacks the columns: label"):
        SPEC.check(create_df(spark, SCHEMA, []))
    with pytest.raises(ValueError, match="rising edges"):
        Bands("x", (0, 2, 1), ("a", "b"))

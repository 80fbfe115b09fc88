"""Reason codes for flagged records: the features whose ablation most reduces a saved model's predicted probability."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    explode_outer,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from riskloom.cards import ACCOUNTS
from riskloom.functions.columns import (
    COMPARISON_DECIMALS,
    column,
    nan_as_null,
    require_columns,
)
from riskloom.models.catalog import DEFAULT_LOCK
from riskloom.models.fitted import FittedModel
from riskloom.models.training import BoostedTrees
from riskloom.models.tree_paths import feature_ablation_drops
from riskloom.queries.modelling import publish_model, read_model
from riskloom.sources.folders import Folder, Published

MAX_REASONS = 4


def _build_reason_struct(feature: Column, prob_drop: Column) -> Column:
    """Build a struct that sorts by descending probability drop, then feature name; null unless the drop is positive."""
    rounded_drop = F.round(prob_drop, COMPARISON_DECIMALS)
    return when(
        rounded_drop > 0,
        struct(
            (-rounded_drop).alias("order"),
            feature.alias("feature"),
            prob_drop.alias("drop"),
        ),
    )


def _compute_reasons_by_rescoring(scored: DataFrame, model: FittedModel) -> DataFrame:
    """Compute reasons by rescoring flagged records once per non-missing feature that differs from its typical value."""
    typical_values = model.preparation.typical_values()
    feature = col("_feature")
    atypical_features = array_compact(
        array(
            *[
                when(nan_as_null(scored, name) != typical_values[name], name)
                for name in typical_values
            ]
        )
    )
    ablated = scored.withColumn(
        "_feature", explode_outer(when(col("y_pred") == 1, atypical_features))
    ).withColumns(
        {
            name: when(feature == name, value).otherwise(column(name))
            for name, value in typical_values.items()
        }
    )
    prob_drop = when(feature.isNotNull(), col("_decided.y_prob") - col("y_prob"))
    prob_drops = model.score(ablated).select(
        "_decided", feature, prob_drop.alias("drop")
    )
    return prob_drops.select(
        "_decided", _build_reason_struct(feature, col("drop")).alias("reason")
    )


def _compute_reasons_from_tree_paths(
    scored: DataFrame, model: FittedModel, max_reasons: int
) -> DataFrame:
    """Compute all of a flagged record's probability drops in one tree traversal, and emit only its top reasons."""
    prob_drops = feature_ablation_drops(
        scored, col("y_pred") == 1, model.fit.model, model.preparation
    )
    feature_names = lit(list(model.preparation.typical_values()))
    reasons = array_compact(
        transform(
            "drops",
            lambda prob_drop, i: _build_reason_struct(feature_names[i], prob_drop),
        )
    )
    top_reasons = explode_outer(F.slice(sort_array(reasons), 1, max_reasons))
    return scored.select("_decided", prob_drops.alias("drops")).select(
        "_decided", top_reasons.alias("reason")
    )


def predict_with_reasons(
    records: DataFrame,
    keys: Sequence[str],
    model: FittedModel,
    max_reasons: int = MAX_REASONS,
) -> DataFrame:
    """Return each record's keys, ``y_prob``, ``y_pred``, ``reasons`` and ``reason_drops``, with duplicates removed.

    A feature's drop is the decrease in predicted probability when only that feature is replaced with its typical
    training value. A flagged record's reasons are the features with the largest positive drops, with ties broken by
    name. Unflagged records have no reasons.

    Map-side aggregation reduces the drops to one row per record before the single shuffle.
    """
    scored = model.score(records).withColumn(
        "_decided", struct(*map(column, keys), "y_prob", "y_pred")
    )
    if isinstance(model.learner, BoostedTrees):
        reasons = _compute_reasons_from_tree_paths(scored, model, max_reasons)
    else:
        reasons = _compute_reasons_by_rescoring(scored, model)
    top_reasons = reasons.groupBy("_decided").agg(
        F.slice(sort_array(collect_set("reason")), 1, max_reasons).alias("main")
    )
    return top_reasons.select(
        "_decided.*",
        col("main.feature").alias("reasons"),
        col("main.drop").alias("reason_drops"),
    )


def explain_records(
    records: DataFrame, keys: Sequence[str], model_folder: Folder, out: Folder
) -> Published:
    """Publish and return the saved model's ``decisions``, and write its metadata and typical feature values."""
    model = read_model(model_folder)
    require_columns(
        records, [*keys, *model.preparation.inputs()], "The table to explain"
    )
    with out.new_version() as folder:
        predict_with_reasons(records, keys, model).write.parquet(
            f"{folder.path}/decisions"
        )
        folder.write_document(
            "model.json",
            {**model.describe(), "typical_values": model.preparation.typical_values()},
        )
    return Published(folder, out.spark.read.parquet(f"{folder.path}/decisions"))


def explain_flagged_records(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score incoming records with the saved ``DEFAULT_LOCK`` model, adding up to four reasons per flagged record."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    splits = spark.read.parquet(f"{data_dir}/saved_splits.parquet")
    incoming = spark.read.parquet(f"{data_dir}/incoming_accounts.parquet")
    folder = Folder.at(spark, out)
    model_folder = publish_model(
        accounts, splits, ACCOUNTS, DEFAULT_LOCK, folder / "model"
    )
    return explain_records(
        incoming, ["record_id", ACCOUNTS.id], model_folder, folder / "explained"
    ).table
